"""Exact quantiles that stay distributed at any size.

``grouped_exact_quantile`` finds, per group, the linearly interpolated
quantile at position q * (n - 1) of the ascending values by histogram
refinement: each round splits every group's current value range into
``BUCKETS`` equal-width buckets with one distributed ``groupBy`` (at most
groups x BUCKETS result rows) and narrows the range to the exact minimum and
maximum of the bucket holding the needed ranks. Two ranks in different buckets
are the maximum of one and the minimum of the next, so every round narrows the
range or ends. When a range holds few enough values they are sorted directly. No task and no driver step ever sees
a whole column, and no single task merges per-partition buffers of the
whole input (as an exact or approximate global percentile aggregate would).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ..session import stage

BUCKETS = 4096
FINAL_VALUES = 100_000


def grouped_exact_quantile(df: DataFrame, value: str, q: float, groups: Sequence[str] = (),
                           nearest: bool = False) -> DataFrame:
    """Per group: ``n`` (non-null values) and ``quantile``; with ``nearest`` the value at the rank
    nearest to q * (n - 1) instead of an interpolated one."""
    spark = df.sparkSession
    groups = list(groups)
    vals = stage(df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()),
                 "quantile-values")
    stats = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"),
                                      F.max("_v").alias("hi")).collect()
    state = {}
    for r in stats:
        key = tuple(r[g] for g in groups)
        pos = round(q * (r["n"] - 1)) if nearest else q * (r["n"] - 1)
        k = int(math.floor(pos))
        state[key] = {"n": r["n"], "pos": pos, "k": k, "k2": min(k + 1, r["n"] - 1), "lo": r["lo"],
                      "hi": r["hi"], "below": 0, "count": r["n"]}
    found = {key: st["lo"] for key, st in state.items() if st["lo"] == st["hi"]}
    types = [f"`{g}` {vals.schema[g].dataType.simpleString()}" for g in groups]

    def inside(keys: list[tuple]) -> DataFrame:
        """The values within the current ranges of some groups."""
        ranges = F.broadcast(spark.createDataFrame([key + (state[key]["lo"], state[key]["hi"]) for key in keys],
                                                   ", ".join(types + ["_lo double", "_hi double"])))
        joined = vals.join(ranges, groups) if groups else vals.crossJoin(ranges)
        return joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))

    def between(st: dict, low: float, high: float) -> float:
        frac = st["pos"] - st["k"]
        return low + (high - low) * frac if frac else low

    while open_keys := [key for key, st in state.items() if key not in found and st["count"] > FINAL_VALUES]:
        # The smallest positive double keeps a range of very close values divisible.
        width = F.greatest((F.col("_hi") - F.col("_lo")) / F.lit(float(BUCKETS)), F.lit(math.ulp(0.0)))
        bucket = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(BUCKETS - 1))
        by_key: dict = {}
        for r in inside(open_keys).groupBy(*groups, bucket.alias("_b")).agg(
                F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"), F.max("_v").alias("mx")).collect():
            by_key.setdefault(tuple(r[g] for g in groups), []).append(r)
        for key in open_keys:
            st, buckets = state[key], sorted(by_key[key], key=lambda r: r["_b"])
            for i, r in enumerate(buckets):
                if st["below"] + r["c"] > st["k"]:
                    break
                st["below"] += r["c"]
            if st["below"] + r["c"] <= st["k2"]:
                # The two ranks lie on both sides of a bucket edge.
                found[key] = between(st, r["mx"], buckets[i + 1]["mn"])
            elif r["mn"] == r["mx"]:
                found[key] = r["mn"]
            else:
                st.update(lo=r["mn"], hi=r["mx"], count=r["c"])
    pending = [key for key in state if key not in found]
    if pending:
        order = Window.partitionBy(*groups).orderBy("_v") if groups else Window.orderBy("_v")
        wanted = {key: (state[key]["k"] - state[key]["below"], state[key]["k2"] - state[key]["below"])
                  for key in pending}
        ranks = spark.createDataFrame([key + (r,) for key in pending for r in set(wanted[key])],
                                      ", ".join(types + ["_r long"]))
        picked = {(tuple(r[g] for g in groups), r["_r"]): r["_v"] for r in inside(pending).withColumn(
            "_r", F.row_number().over(order) - 1).join(F.broadcast(ranks), [*groups, "_r"]).collect()}
        for key in pending:
            found[key] = between(state[key], *[picked[key, r] for r in wanted[key]])
    return spark.createDataFrame([key + (st["n"], found[key]) for key, st in state.items()],
                                 ", ".join(types + ["n long", "quantile double"]))


def exact_quantile(df: DataFrame, value: str, q: float) -> tuple[float | None, int]:
    """(quantile, n) of a whole column; (None, 0) when it has no values."""
    row = grouped_exact_quantile(df, value, q).first()
    if row is None:
        return None, 0
    return row["quantile"], int(row["n"])


def percentile_by_value(df: DataFrame, value: str, q: float, groups: Sequence[str] = (),
                        alias: str | None = None) -> DataFrame:
    """Exact interpolated percentile per group, computed over (value, count)
    pairs: the counts are aggregated in a distributed step first, so the
    final percentile merge handles distinct values only, not one buffer per
    input partition of the raw rows."""
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(*groups).agg(F.percentile(value, q, F.col("_c")).alias(alias or f"p{q}"))


def weighted_rank_value(df: DataFrame, value: str, weight: str, q: float,
                        batch: Sequence[str] = ()) -> DataFrame:
    """Per batch, the value at rank round(q * (n - 1)) of the ascending values,
    each repeated ``weight`` times (n = total weight), without expanding rows.

    Works on the distinct values only, so its size is bounded by the number of
    distinct values, not by the weights.
    """
    batch = list(batch)
    per_value = df.groupBy(*batch, value).agg(F.sum(weight).alias("_w"))
    base = Window.partitionBy(*batch) if batch else Window.partitionBy(F.lit(0))
    ranked = per_value.select(*batch, value,
                              F.sum("_w").over(base.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
                              .alias("_cum"), F.sum("_w").over(base).alias("_n"))
    target = F.round(F.lit(q) * (F.col("_n") - 1)).cast("long")
    return ranked.where(F.col("_cum") > target).groupBy(*batch).agg(F.min(value).alias(value))


def nearest_rank_values(df: DataFrame, value: str, qs: Sequence[float], groups: Sequence[str],
                        names: Sequence[str], weight: str | None = None) -> DataFrame:
    """Per group, for each q the value at rank round(q * (n - 1)) of the
    ascending values, each taken ``weight`` times. Values are counted first, so each group's window spans
    its distinct values only."""
    groups = list(groups)
    per_value = df.groupBy(*groups, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_w"))
    base = Window.partitionBy(*groups)
    ranked = per_value.select(*groups, value,
                              F.sum("_w").over(base.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
                              .alias("_cum"), F.sum("_w").over(base).alias("_n"))
    picks = [F.min(F.when(F.col("_cum") > F.round(F.lit(q) * (F.col("_n") - 1)), F.col(value))).alias(name)
             for q, name in zip(qs, names)]
    return ranked.groupBy(*groups).agg(*picks)


def rank_value(df: DataFrame, value: str, q: float) -> tuple[float | None, int]:
    """(the value of the column nearest to rank q * (n - 1), n); (None, 0) when it has no values."""
    row = grouped_exact_quantile(df, value, q, nearest=True).first()
    return (None, 0) if row is None else (float(row["quantile"]), int(row["n"]))
