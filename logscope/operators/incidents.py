"""Incidents: runs of reported requests of one group with no long pause between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import stage
from .joins import attach

PAUSE_SECONDS = 300


def with_incidents(reported: DataFrame, group: str, ts: str = "ts", pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Add ``start_ts``, the first instant of the incident that each row belongs to.

    An incident goes on while each row comes at most ``pause_seconds`` after the one before.
    Rows without an instant are left out. Runs are found within each hour first and then
    joined across hours, so that no task holds all rows of a busy group.
    """
    hour = F.date_trunc("hour", ts)
    rows = reported.where(F.col(ts).isNotNull()).withColumn("_hour", hour)

    def number(start, end, order) -> Column:
        """Runs of intervals from ``start`` to ``end``, numbered in order."""
        pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        return F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1)

    within = Window.partitionBy(group, "_hour").orderBy(ts)
    rows = rows.withColumn("_new", number(F.col(ts), F.col(ts), within)).withColumn("_run", F.sum("_new").over(within))
    runs = rows.groupBy(group, "_hour", "_run").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across = Window.partitionBy(group).orderBy("_first")
    runs = runs.withColumn("_new", number(F.col("_first"), F.col("_last"), across)).withColumn(
        "_incident", F.sum("_new").over(across))
    runs = runs.withColumn("start_ts", F.min("_first").over(Window.partitionBy(group, "_incident")))
    found = attach(rows, runs.select(group, "_hour", "_run", "start_ts"), [group, "_hour", "_run"], how="inner",
                   label="incidents")
    return found.drop("_hour", "_new", "_run")


def distinctive_values(requests: DataFrame, incidents: DataFrame, fields: Sequence[str], group: str,
                       id_col: str = "log_id") -> DataFrame:
    """Per incident and field, the text value that sets it apart from all requests of its group.

    ``incidents`` holds the id and ``start_ts`` of requests that belong to one. The value with
    the greatest share of the incident less its share of the group is taken, the least of equals.
    Nulls count in both totals but are no value; a field without one gives no row.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    usual_total = requests.groupBy(group).agg(F.count(F.lit(1)).alias("_usual_total"))
    usual = requests.select(group, F.inline(entries)).where("value is not null").groupBy(group, "field", "value").agg(
        F.count(F.lit(1)).alias("_usual"))
    own = stage(attach(requests, incidents, [id_col], how="inner", label="incident-requests").select(
        group, "start_ts", *fields), "incident-fields")
    total = own.groupBy(group, "start_ts").agg(F.count(F.lit(1)).alias("_total"))
    counted = own.select(group, "start_ts", F.inline(entries)).where("value is not null").groupBy(
        group, "start_ts", "field", "value").agg(F.count(F.lit(1)).alias("requests"))
    compared = attach(counted.join(usual, [group, "field", "value"]).join(total, [group, "start_ts"]), usual_total, [group])
    # requests / total - usual / usual total, times both totals, which are the same for all values of an incident.
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("requests", "_total", "_usual", "_usual_total")}
    excess = whole["requests"] * whole["_usual_total"] - whole["_usual"] * whole["_total"]
    best = compared.groupBy(group, "start_ts", "field").agg(F.min(F.struct(
        (-excess).alias("_order"), "value", "requests", (F.col("requests") / F.col("_total")).alias("share"),
        (F.col("_usual") / F.col("_usual_total")).alias("usual_share"))).alias("_best"))
    return best.select(group, "start_ts", "field", "_best.value", "_best.requests", "_best.share", "_best.usual_share")
