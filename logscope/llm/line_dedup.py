"""Remove lines that repeat, exactly or almost, anywhere in a corpus.

Two lines are near copies when at most ``max_edits`` insertions, deletions or
substitutions of characters turn one into the other. Every distinct line is split
into ``max_edits + 1`` segments, one of which any near copy must hold unchanged
close to its old place. The segments form an index by line length; each line
probes it with the few substrings that can be such a segment, and what it finds is
verified with a banded bit-parallel edit distance. Everything is DataFrame code.

A line goes if an equal or near line occurs earlier, in the order of document id
and line number; that earlier line need not have stayed itself.

Defined results: lines without a visible character always stay and are never
compared. Lines shorter than ``min_chars`` must be equal to count as copies. Null
texts stay null. Rows without an id are left as they are. Rows with equal ids are
copies and are cleaned alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.joins import sized
from logscope.session import stage

MAX_EDITS = 2
MIN_CHARS = 40

# One edit changes the number of characters of any fixed set by at most one, so
# these counts rule out most pairs that share a segment but differ elsewhere.
COUNTED = ("aeiou", "nrstl", "dhcmg", " .,-", "eth", "ao", "nis")


def _visible_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, ranked): the lines to compare as (line, pos), sorted so that equal ones are neighbours."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("pos")))
    return docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.sort_array(F.filter(lines, lambda x: x["line"].rlike(r"\S"))).alias("ranked"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """0-based start and length of segment ``i`` of an even split; longer segments come last."""
    short = F.floor(length / parts).cast("int")
    n_short = parts - (length - short * parts)
    return (short * i + F.greatest(F.lit(0), F.lit(i) - n_short)).cast("int"), (
        short + (F.lit(i) >= n_short).cast("int")).cast("int")


def _wide(line: Column) -> Column:
    """The line with two bytes per character, so that lengths and substrings need no search for characters.

    Characters that need four bytes become one and the same; that brings lines no
    further apart, so no near copy is missed.
    """
    return F.encode(F.regexp_replace(line, r"[\x{10000}-\x{10FFFF}]", "\ufffd"), "UTF-16BE")


def _segment_keys(wide: Column, places: list[tuple[int, int, int]], parts: int) -> Column:
    """Hashes of substrings that may equal a segment of a line: (how much shorter it is, segment, how far moved).

    ``wide`` comes from ``_wide``.
    """
    n = F.shiftright(F.octet_length(wide), 1)
    found = []
    for shorter, i, move in places:
        start, size = segment(n - shorter, i, parts)
        found.append(F.xxhash64(n - shorter, F.lit(i), F.substring(wide, 2 * (start + move) + 1, 2 * size)))
    return F.array(*found)


def _index_keys(wide: Column, max_edits: int) -> Column:
    return _segment_keys(wide, [(0, i, 0) for i in range(max_edits + 1)], max_edits + 1)


def _probe_keys(wide: Column, max_edits: int) -> Column:
    """Keys of every segment that a near copy of equal or smaller length can hold.

    If the copy is ``shorter`` characters shorter, segment ``i`` can have moved by at
    most ``i`` places counted from the front and ``max_edits - i`` from the back, or an
    earlier or later segment is unchanged too.
    """
    places = [(shorter, i, move) for shorter in range(max_edits + 1) for i in range(max_edits + 1)
              for move in range(max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i)) + 1)]
    return _segment_keys(wide, places, max_edits + 1)


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """True if at most ``max_edits`` edits turn string ``a`` into ``b``.

    ``reach[e]`` is a bit set over the diagonals of the edit matrix, at most
    ``max_edits`` away from the main one: bit d is set if, after the characters of
    ``b`` read so far, ``e`` edits reach that diagonal. One pass over ``b`` updates
    all diagonals of a set at once.
    """
    n_left, n_right = F.length(a), F.length(b)
    width = 2 * max_edits + 1
    band = (1 << width) - 1
    start = F.struct(*[F.lit(sum(1 << (max_edits + i) for i in range(e + 1))).alias(f"e{e}")
                       for e in range(max_edits + 1)])

    def read(chars: Column, reach: Column, j: Column) -> Column:
        left, here = chars["a"], F.get(chars["b"], j)
        same = F.lit(0)
        for d in range(width):
            # F.get gives null outside the string, which is no match.
            same = same + F.when(F.get(left, j + (d - max_edits)) == here, F.lit(1 << d)).otherwise(F.lit(0))
        return _let(same, lambda match: step(reach, match))

    def step(reach: Column, match: Column) -> Column:
        new = [reach["e0"].bitwiseAND(match)]
        for e in range(1, max_edits + 1):
            fewer = reach[f"e{e - 1}"]
            new.append(reach[f"e{e}"].bitwiseAND(match)  # equal characters
                       .bitwiseOR(fewer)  # substitution
                       .bitwiseOR(F.shiftright(fewer, 1))  # a character of b only
                       .bitwiseOR(F.shiftleft(new[-1], 1)).bitwiseAND(band))  # a character of a only
        return F.struct(*[x.alias(f"e{e}") for e, x in enumerate(new)])

    last = _let(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")), lambda chars: F.aggregate(
        F.sequence(F.lit(0), n_right - 1), start, lambda reach, j: read(chars, reach, j)))
    return F.when(F.abs(n_left - n_right) > max_edits, False).when(n_right == 0, True).otherwise(
        F.getbit(last[f"e{max_edits}"], n_left - n_right + max_edits) == 1)


def _shared_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Keys that occur in two different lines; ``lines`` is (line_id, wide) and may hold copies."""
    # The probes of a line include its own segments.
    return lines.select("line_id", F.explode(_probe_keys(F.col("wide"), max_edits)).alias("key")).groupBy("key").agg(
        F.min("line_id").alias("a"), F.max("line_id").alias("b")).where("a <> b").select("key")


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line_id, n_links) of the lines with an earlier near copy, and how many they have.

    ``lines`` holds the occurrences (id, pos, line, line_id). Most lines share no key
    with another one, so the keys alone are matched first, and only lines with a
    shared key carry their text into the join that compares them.
    """
    long_lines = lines.where(F.length("line") >= min_chars).withColumn("wide", _wide(F.col("line")))
    shared = sized(_shared_keys(long_lines, max_edits), "line-keys")

    def with_shared(keys) -> DataFrame:
        found = long_lines.select("line_id", "id", "pos", "line", F.explode(keys).alias("key")).join(
            shared, "key", "left_semi")
        # Copies of a line are one line; it stands where it occurs first.
        return found.groupBy("key", "line_id").agg(
            F.min(F.struct("id", "pos")).alias("first"), F.first("line").alias("line"))

    counts = F.array(*[F.length("line") - F.length(F.translate("line", chars, "")) for chars in COUNTED])
    index = with_shared(_index_keys(F.col("wide"), max_edits)).withColumn("counts", counts)
    probes = with_shared(_probe_keys(F.col("wide"), max_edits)).withColumn("counts", counts)
    a, b = probes.alias("a"), index.alias("b")
    close = F.forall(F.zip_with("a.counts", "b.counts", lambda x, y: F.abs(x - y)), lambda d: d <= max_edits)
    links = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.line_id") != F.col("b.line_id")) & close
                   & within_edits(F.col("a.line"), F.col("b.line"), max_edits))
    later = F.col("a.first") > F.col("b.first")
    return links.select(F.when(later, F.col("a.line_id")).otherwise(F.col("b.line_id")).alias("line_id"),
                        F.when(later, F.col("b.line_id")).otherwise(F.col("a.line_id")).alias("earlier")
                        ).distinct().groupBy("line_id").agg(F.count("*").alias("n_links"))


def clean_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, removed, n_near) for every document that loses a line.

    ``removed`` lists the 0-based numbers of the removed lines; ``n_near`` of them
    have no exact copy before them, only a near one.
    """
    ranked = _visible_lines(docs, id_col, text_col)
    # Of equal lines in one text only the first is compared further.
    first = F.filter("ranked", lambda x, i: (i == 0) | (x["line"] != F.get("ranked", i - 1)["line"]))
    again = F.filter("ranked", lambda x, i: (i > 0) & (x["line"] == F.get("ranked", i - 1)["line"]))
    lines = ranked.select("id", F.explode(first).alias("x")).select(
        "id", F.col("x.pos").alias("pos"), F.col("x.line").alias("line"), F.xxhash64("x.line").alias("line_id"))
    places = stage(lines.select("id", "pos", "line_id"), "line-places")
    near = near_lines(lines, max_edits, min_chars)
    repeated = places.groupBy("line_id").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).join(
        near, "line_id", "left").where("n > 1 or n_links is not null").select(
        "line_id", "first_id", F.col("n_links").isNotNull().alias("near"))
    across = places.join(repeated, "line_id").where("near or id > first_id").select(
        "id", "pos", (F.col("id") == F.col("first_id")).alias("only_near"))
    within = ranked.select("id", F.explode(F.transform(again, lambda x: x["pos"])).alias("pos"), F.lit(False).alias("only_near"))
    return across.unionByName(within).distinct().groupBy("id").agg(
        F.collect_list("pos").alias("removed"), F.count_if("only_near").alias("n_near")).select(
        F.col("id").alias(id_col), "removed", "n_near")


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and (n_lines, n_removed, n_near) in ``line_dedup``."""
    found = sized(clean_lines(docs, max_edits, min_chars, id_col, text_col).select(
        F.col(id_col).alias("__id"), F.struct("removed", "n_near").alias("__found")), "removed-lines", 500_000)
    lines = F.split(F.col(text_col), "\n")
    removed = F.col("__found.removed")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    joined = docs.join(found, docs[id_col] == found["__id"], "left")
    text = F.when(removed.isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n"))
    others = [c for c in docs.columns if c != text_col]
    return joined.withColumn("__lines", F.when(removed.isNotNull(), lines)).select(
        *others, text.alias(text_col),
        F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                 F.when(removed.isNull(), 0).otherwise(F.size(removed)).alias("n_removed"),
                 F.coalesce("__found.n_near", F.lit(0)).alias("n_near")).alias("line_dedup")).select(
        *docs.columns, "line_dedup")
