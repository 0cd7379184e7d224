"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Every conversation gets the cheapest edits that make it
sound: Keep costs nothing, Rerole (to user or assistant) 2, Insert (an empty turn) 2,
Delete 3; blank turns and duplicates must go, and a cut-off turn that stays costs 1
more. Among equally cheap repairs the one whose initials D, I, K, R come first in
alphabetical order is taken.

The costs of finishing from each of the four states that a conversation can be in
form a vector. Less its minimum, only a few such vectors exist, so what every block
of ``BLOCK`` turns does to every vector is worked out once (the Four-Russians way). A
conversation is then processed from its end, one table lookup per block, and traced
from its beginning: each block is expanded backward into the vectors between its
turns, which tell all cheapest edits, ties included.

Turns are sorted by range over conversation and turn, so a very long conversation
is dealt over many tasks. Such a part is summed up as a function from the vector at
its end to the vector at its beginning; these functions are composed to find where
each part starts and ends, and then the parts are repaired on their own.

Defined results: null roles and texts count as one space; turns without a number
come first; turns of equal number go by role, then by text. A role other than system,
user or assistant (told by its first letter) can't be kept. Repeated rows are
duplicates. An empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.session import stage

BLOCK = 4
BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

# What a conversation may end with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
TURNED = (USER, USER, ASSISTANT, USER)  # where an inserted or reroled turn leads
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINISHED = (0, 2 * INSERT, INSERT, 0)

# Kinds of turns: none (fills up a block), one that must go, then whole and cut-off turns by first letter.
NO_TURN, MUST_GO, WHOLE, CUT = 0, 1, 2, 6
LETTERS = "sua?"
KINDS = 10


def _earlier(kind: int, after: tuple) -> tuple:
    """Least costs of finishing before a turn of ``kind``, from those after it."""
    if kind == NO_TURN:
        return after
    costs = []
    for state in range(4):
        choices = [DELETE + after[state]]
        if kind != MUST_GO:
            extra = CUT_OFF if kind >= CUT else 0
            kept = AFTER.get((state, LETTERS[(kind - WHOLE) % 4]))
            choices += [REROLE + extra + after[TURNED[state]]] + ([extra + after[kept]] if kept is not None else [])
        costs.append(min(choices))
    return tuple(min(costs[s], INSERT + costs[TURNED[s]], 2 * INSERT + costs[TURNED[TURNED[s]]]) for s in range(4))


@lru_cache(1)
def block_tables() -> tuple[list[tuple], list[list[int]]]:
    """All cost vectors less their minimum, and by block code and number the number of the vector before the block."""
    vectors, numbers = [FINISHED], {FINISHED: 0}
    steps = []
    for vector in vectors:  # grows while it is read
        steps.append([])
        for kind in range(KINDS):
            costs = _earlier(kind, vector)
            earlier = tuple(c - min(costs) for c in costs)
            if earlier not in numbers:
                numbers[earlier] = len(vectors)
                vectors.append(earlier)
            steps[-1].append(numbers[earlier])
    one_turn, codes = np.array(steps), np.arange(KINDS ** BLOCK)
    found = np.repeat(np.arange(len(vectors))[None, :], len(codes), axis=0)
    for place in range(BLOCK):  # the last turn of a block comes first
        found = one_turn[found, (codes // KINDS ** place % KINDS)[:, None]]
    return vectors, found.tolist()


@lru_cache(1 << 18)
def expand(code: int, goal: int, state: int) -> tuple[str, int]:
    """First of the cheapest edits of a block in alphabetical order, and the state they lead to."""
    kinds = [code // KINDS ** place % KINDS for place in reversed(range(BLOCK))]
    costs = [block_tables()[0][goal]]
    for kind in reversed(kinds):
        costs.append(_earlier(kind, costs[-1]))
    edits = ""
    for kind, after, here in zip(kinds, costs[-2::-1], costs[:0:-1]):
        if kind == NO_TURN:
            continue
        while here[state] != DELETE + after[state] and here[state] == INSERT + here[TURNED[state]]:
            edits, state = edits + "I", TURNED[state]
        extra = CUT_OFF if kind >= CUT else 0
        kept = AFTER.get((state, LETTERS[(kind - WHOLE) % 4])) if kind != MUST_GO else None
        if here[state] == DELETE + after[state]:
            edits += "D"
        elif kept is not None and here[state] == extra + after[kept]:
            edits, state = edits + "K", kept
        else:
            edits, state = edits + "R", TURNED[state]
    return edits, state


def _codes(kinds: list[int]) -> list[int]:
    """Numbers of the blocks that the turns fill."""
    filled = np.array(kinds + [NO_TURN] * (-len(kinds) % BLOCK), np.int64).reshape(-1, BLOCK)
    return (filled @ KINDS ** np.arange(BLOCK)[::-1]).tolist()


def _goals(codes: list[int], goal: int) -> tuple[list[int], int]:
    """Cost vectors after each block, and the one before the first."""
    table, goals = block_tables()[1], []
    for code in reversed(codes):
        goals.append(goal)
        goal = table[code][goal]
    return goals[::-1], goal


def _trace(codes: list[int], goals: list[int], state: int) -> tuple[str, int]:
    edits = []
    for code, goal in zip(codes, goals):
        some, state = expand(code, goal, state)
        edits.append(some)
    return "".join(edits), state


def turn_key(role: str, text: str) -> str:
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "replace")).hexdigest()


def find_faults(roles: list[str], texts: list[str], earlier: frozenset = frozenset()) -> tuple[list[int], list[int]]:
    """Kind of every turn, and how many turns are blank, duplicates and cut off by their first fault.

    ``earlier`` holds keys of turns in parts of the conversation before this one.
    """
    kinds, counts, seen = [], [0, 0, 0], set()
    for role, text in zip(roles, texts):
        shown = text.rstrip(BLANKS)
        turn = (role, text)
        if not shown:
            kinds.append(MUST_GO)
            counts[0] += 1
        elif turn in seen or earlier and turn_key(role, text) in earlier:
            kinds.append(MUST_GO)
            counts[1] += 1
        else:
            cut = shown[-1] not in ".!?"
            kinds.append((CUT if cut else WHOLE) + (LETTERS.index(role[0]) if role[:1] in ("s", "u", "a") else 3))
            counts[2] += cut
        seen.add(turn)
    return kinds, counts


def repair_part(turns: list, roles: list[str], texts: list[str], earlier: frozenset = frozenset(),
                start: int = NOTHING, goal: int = 0, last: bool = True, role_before: str | None = None,
                turn_before: int | None = None) -> dict:
    """Measures and repaired turns of a conversation, or of one part of it.

    ``start`` is the state before the part, ``goal`` the number of the cost vector after
    it; ``role_before`` and ``turn_before`` are those of the turn that precedes it.
    """
    kinds, (blank, duplicate, cut_off) = find_faults(roles, texts, earlier)
    codes = _codes(kinds)
    audit, state = _trace(codes, _goals(codes, goal)[0], start)
    if last:
        audit += "I" * (FINISHED[state] // INSERT)
    cost, state, rows, kept_roles, kept_texts = 0, start, iter(zip(kinds, roles, texts)), [], []
    for edit in audit:
        kind, role, text = (NO_TURN, "", "") if edit == "I" else next(rows)
        if edit == "D":
            cost += DELETE
            continue
        cost += (0 if edit == "K" else REROLE if edit == "R" else INSERT) + (CUT_OFF if kind >= CUT else 0)
        state = AFTER[state, role[0]] if edit == "K" else TURNED[state]
        kept_roles.append(role if edit == "K" else NAMES[state])
        kept_texts.append(text)
    initials = [r[:1] for r in ([] if role_before is None else [role_before]) + roles]
    numbered = {t for t in turns if t is not None}
    return {"first_turn": min(numbered, default=None), "last_turn": max(numbered, default=None),
            "n_turns": len(numbered - {turn_before}), "blank": blank, "duplicate": duplicate, "truncated": cut_off,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "roles": kept_roles, "texts": kept_texts}


MEASURES = ["first_turn", "last_turn", "n_turns", "blank", "duplicate", "truncated", "illegal", "cost"]
PARTS = [*[(m, pa.int64()) for m in MEASURES], ("audit", pa.string()), ("roles", pa.list_(pa.string())),
         ("texts", pa.list_(pa.string())), ("segment", pa.int64()), ("turns", pa.list_(pa.int64()))]


def _rows(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([("id", id_type), *PARTS]))


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations that lie within a task's sorted turns.

    The first and the last one may go on in other tasks and are passed on as they are,
    with a segment number that grows along the order of all turns.
    """
    segment = 2 * TaskContext.get().partitionId()
    held, flushed, id_type = None, False, None
    for batch in batches:
        found, id_type = [], batch.schema.field("id").type
        for key, turns in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
            columns = [list(c) for c in zip(*turns)][1:]
            if held is not None and held[0] == key:
                for column, more in zip(held[1], columns):
                    column += more
                continue
            if held is not None:
                found.append({"id": held[0], **(repair_part(*held[1]) if flushed else _unfinished(held[1], segment))})
                flushed = True
            held = key, columns
        yield _rows(found, id_type)
    if held is not None:
        yield _rows([{"id": held[0], **_unfinished(held[1], segment + 1)}], id_type)


def _unfinished(columns: list[list], segment: int) -> dict:
    return {"segment": segment, **dict(zip(("turns", "roles", "texts"), columns))}


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part does to every cost vector (from its end) and every state (from its beginning)."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            codes = _codes(find_faults(row["roles"], row["texts"], frozenset(row["earlier"] or ()))[0])
            effects = []
            for goal in range(len(block_tables()[0])):
                goals, first = _goals(codes, goal)
                effects += [first, *(_trace(codes, goals, state)[1] for state in range(4))]
            found.append({"id": row["id"], "segment": row["segment"], "effects": effects, "role": row["roles"][-1],
                          "turn": max((t for t in row["turns"] if t is not None), default=None)})
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("id", batch.schema.field("id").type), ("segment", pa.int64()), ("effects", pa.list_(pa.int32())),
            ("role", pa.string()), ("turn", pa.int64())]))


def _place(parts: pd.DataFrame) -> pd.DataFrame:
    """Where each part of one conversation starts and what follows it."""
    parts = parts.sort_values("segment", ignore_index=True)
    effects, goals, starts, state = [e.reshape(-1, 5) for e in parts["effects"]], [0], [], NOTHING
    for effect in effects[:0:-1]:
        goals.append(int(effect[goals[-1], 0]))
    goals.reverse()
    for effect, goal in zip(effects, goals):
        starts.append(state)
        state = int(effect[goal, 1 + state])
    return pd.DataFrame({"segment": parts["segment"], "start": starts, "goal": goals,
                         "last": parts.index == len(parts) - 1, "role_before": parts["role"].shift(),
                         "turn_before": parts["turn"].astype("Int64").shift()})


def _repair_placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            key, segment, earlier = row.pop("id"), row.pop("segment"), frozenset(row.pop("earlier") or ())
            found.append({"id": key, "segment": segment, **repair_part(earlier=earlier, **row)})
        yield _rows(found, batch.schema.field("id").type)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation of ``turns``: its measures, edits and repaired turns.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal``
    the neighbours whose roles don't follow each other. ``audit`` holds the initials of
    the edits, ``cost`` what they cost, ``roles`` and ``texts`` the repaired turns.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    id_type = rows.schema["id"].dataType
    fields = [T.StructField("id", id_type), *[T.StructField(m, T.LongType()) for m in MEASURES]]
    fields += T.StructType.fromDDL("audit string, roles array<string>, texts array<string>, segment long, turns array<long>")
    done = T.StructType(fields)
    ordered = rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions(
        "id", "turn", "role", "text")
    found = stage(ordered.mapInArrow(_repair_sorted, done), "repaired-conversations")

    parts = found.where("segment is not null").select("id", "segment", "turns", "roles", "texts")
    keys = parts.select("id", "segment", F.explode(F.arrays_zip("roles", "texts")).alias("t")).select(
        "id", "segment", F.sha2(F.concat(F.length("t.roles"), F.lit(":"), "t.roles", "t.texts"), 256).alias("key"))
    earlier = keys.groupBy("id", "key").agg(F.array_sort(F.collect_set("segment")).alias("held")).select(
        "key", F.explode(F.slice("held", 2, F.greatest(F.size("held"), F.lit(1)))).alias("segment"))
    parts = parts.join(earlier.groupBy("segment").agg(F.collect_list("key").alias("earlier")), "segment", "left")
    effects = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL(
        "segment long, effects array<int>, role string, turn long")])
    placed = parts.mapInArrow(_sum_up, effects).groupBy("id").applyInPandas(
        _place, "segment long, start int, goal int, last boolean, role_before string, turn_before long")
    pieces = parts.join(placed, "segment").mapInArrow(_repair_placed, done)

    def in_order(column: str):
        return F.transform(F.array_sort(F.collect_list(F.struct("segment", column))), lambda part: part[column])

    joined = pieces.groupBy("id").agg(
        F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"),
        *[F.sum(m).alias(m) for m in MEASURES[2:]], F.array_join(in_order("audit"), "").alias("audit"),
        F.flatten(in_order("roles")).alias("roles"), F.flatten(in_order("texts")).alias("texts"))
    result = found.where("segment is null").select(joined.columns).unionByName(joined)
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0)).cast("long")
    return result.select(F.col("id").alias(id_col), gaps.alias("gaps"), *MEASURES[3:], "audit", "roles", "texts")
