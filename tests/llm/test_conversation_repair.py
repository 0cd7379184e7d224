"""Conversation repair against a search over all edits, on conversations made up for the test."""

import random
import re

import pytest

from logscope.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")
TEXTS = ["Hello there.", "Why?", "no end", " ", "", "Yes!  ", "Fine.\n", "…"]


def made_up(n, rng):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(TEXTS))
            for _ in range(n)]


def cheapest(turns):
    """(cost, initials of the edits, roles, texts) by dynamic programming over whole strings."""
    seen, faults = set(), []
    for role, text in turns:
        shown = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    best = {"": (0, "", (), ())}

    def with_inserts(best):
        for _ in range(3):
            for last, (cost, edits, roles, texts) in list(best.items()):
                for new in follow[last].replace("s", ""):
                    option = (cost + 2, edits + "I", (*roles, names[new]), (*texts, ""))
                    best[new] = min(best.get(new, option), option)
        return best

    best = with_inserts(best)
    for (role, text), fault in zip(turns, faults):
        options = {}

        def offer(last, option):
            options[last] = min(options.get(last, option), option)

        for last, (cost, edits, roles, texts) in best.items():
            offer(last, (cost + 3, edits + "D", roles, texts))
            if fault in ("", "truncated"):
                extra = int(fault == "truncated")
                if role[:1] and role[:1] in follow[last]:
                    offer(role[:1], (cost + extra, edits + "K", (*roles, role), (*texts, text)))
                for new in follow[last].replace("s", ""):
                    offer(new, (cost + 2 + extra, edits + "R", (*roles, names[new]), (*texts, text)))
        best = with_inserts(options)
    found = min(best[last] for last in ("", "a") if last in best)
    assert SOUND.fullmatch("".join(r[0] for r in found[2]))
    return found, [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    for _ in range(4000):
        turns = made_up(rng.randint(1, 11), rng)
        (cost, audit, roles, texts), faults = cheapest(turns)
        found = repair.repair_part([None] * len(turns), *map(list, zip(*turns)))
        assert (found["cost"], found["audit"], tuple(found["roles"]), tuple(found["texts"])) == (
            cost, audit, roles, texts), turns
        assert [found["blank"], found["duplicate"], found["truncated"]] == faults


@pytest.mark.parametrize("partitions", [1, 7])
def test_conversations_split_over_tasks(spark, partitions):
    """One conversation holds a third of all turns; with many partitions it lies in several of them."""
    rng = random.Random(8)
    rows, expected = [], {}
    for conv in range(60):
        turns = made_up(300 if conv == 30 else rng.randint(1, 9), rng)
        numbers = sorted(rng.sample(range(2 * len(turns)), len(turns)))
        (cost, audit, roles, texts), faults = cheapest(turns)
        pairs = list(zip(turns, turns[1:]))
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in pairs)
        expected[conv] = (numbers[-1] - numbers[0] + 1 - len(numbers), *faults, illegal, cost, audit, [*roles], [*texts])
        rows += [(n, conv, *t, 5) for n, t in zip(numbers, turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "turn int, conv_id long, role string, text string, segment int").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert found == expected


def test_odd_rows(spark):
    rows = [("a", None, None, None), ("a", 3, "user", "Hi."), ("a", 3, "user", "Hi."), ("a", 5, "assistant", "Yo."),
            (None, None, "user", "Why?")]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.repair_conversations(table).collect()}
    a = found["a"]
    assert (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal, a.cost, a.audit) == (1, 1, 1, 0, 2, 6, "DKDK")
    assert (found[None].audit, found[None].cost, found[None].gaps, found[None].roles) == ("KI", 2, 0, ["user", "assistant"])
    assert repair.repair_conversations(table.limit(0)).count() == 0
