"""Interleave sources so that every stretch of a corpus meets target weights.

Each source is cut into blocks of equal size. A source of weight w must have had
its j-th block by time j / w and cannot have it before (j - 1) / w; always taking
the block that is due first keeps every source within one block of its exact share
at every moment, however long the corpus is. The weights are used as they are, as
whole numbers in proportion to them. The timetable has one entry per block and is
worked out up front, and every document finds its slot with a join.

Defined results: no document is dropped or repeated. When a source runs out, its
slots stay empty and the others go on in their proportions; ``on_target`` marks
the slots before that. A null source is a source named ''. Rows with equal ids are
copies and share a place; rows without an id have a place each. Null and empty
texts have size zero. An empty table gives an empty result. Columns other than the
id, the source and the text are ignored.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.session import stage

BLOCK_CHARS = 1 << 16
ROWS_PER_BUCKET = 50_000
# A timetable of at most this many blocks is sent to every task; a longer one is shuffled.
SENT_BLOCKS = 500_000


def exact_shares(weights: Mapping[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of the weights."""
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = lcm(*(x.denominator for x in exact.values()))
    return {s: int(x * unit) for s, x in exact.items()}


def timetable(shares: Mapping[str, int], blocks: Mapping[str, int]) -> dict[str, array]:
    """The slots of the first ``blocks`` blocks of every source: of the released blocks the earliest deadline goes first.

    A source that has had its blocks keeps its turns, which stay empty.
    """
    total = sum(shares.values())
    slots = {s: array("q") for s in shares}
    waiting = [(0, -(-total // n), s, 1) for s, n in sorted(shares.items())]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready, now, missing = [], 0, sum(blocks.values())
    while missing:
        while waiting and waiting[0][0] <= now:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        if block <= blocks[source]:
            slots[source].append(now)
            missing -= 1
        n = shares[source]
        heapq.heappush(waiting, (block * total // n, -(-(block + 1) * total // n), source, block + 1))
        now += 1
    return slots


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                block_chars: int = BLOCK_CHARS, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, source, block, slot, place, on_target) of every document.

    Reading the documents by (slot, place) gives the mixture. ``weights`` maps every
    source to its share of the text; without it a source's weight is its size to the
    power ``smoothing``, which lifts small sources. Within a source the order is
    shuffled by a hash of the id.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.length(F.col(text_col)), F.lit(0)).cast("long").alias("size"),
        # Tells rows without an id apart.
        F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()).alias("row")).withColumn(
        "draw", F.xxhash64(F.lit("mix"), "id", "row")).dropDuplicates(["id", "row"])
    sized = stage(sized, "sized-documents")
    totals = {r["source"]: (r["rows"], r["size"]) for r in sized.groupBy("source").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")).collect()}  # one row per source
    if weights is None:
        weights = {s: max(size, 1) ** smoothing for s, (_, size) in totals.items()}
    if missing := sorted(set(totals) - set(weights)):
        raise ValueError(f"sources without a weight: {missing[:5]}")
    # One block more than a source fills: its slot is the first that stays empty.
    blocks = {s: -(-max(size, 1) // block_chars) + 1 for s, (_, size) in totals.items()}
    slots = timetable(exact_shares({s: weights[s] for s in totals}), blocks)
    plan = spark.createDataFrame(pa.table({
        "source": pa.array([s for s, n in blocks.items() for _ in range(n)], pa.string()),
        "block": pa.array([j for n in blocks.values() for j in range(n)], pa.int64()),
        "slot": pa.array([slot for s in blocks for slot in slots[s]], pa.int64())}))
    if sum(blocks.values()) <= SENT_BLOCKS:
        plan = F.broadcast(plan)

    # Running sizes within a source come from sums per bucket plus a running sum inside
    # each bucket, so a source of any size is spread over many tasks.
    buckets = 1 + max((rows for rows, _ in totals.values()), default=0) // ROWS_PER_BUCKET
    dealt = sized.withColumn("bucket", F.pmod(F.col("draw"), F.lit(max(64, buckets))))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("size")).select(
        "source", "bucket", F.coalesce(before, F.lit(0)).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("draw", "id", "row")
                                .rowsBetween(Window.unboundedPreceding, -1))
    placed = dealt.withColumn("inside", F.coalesce(inside, F.lit(0))).join(offsets, ["source", "bucket"]).withColumn(
        "start", F.col("offset") + F.col("inside")).withColumn("block", F.floor(F.col("start") / block_chars))

    first_empty = min((x[-1] for x in slots.values()), default=0)
    return placed.join(plan, ["source", "block"]).select(
        F.col("id").alias(id_col), "source", "block", "slot", F.col("start").alias("place"),
        (F.col("slot") < first_empty).alias("on_target"))
