"""Traffic features over tumbling time buckets of all traffic in a batch.

Each feature aggregates one bucket of a fixed width, aligned to the UTC
epoch, over every request of the batch (not per endpoint or client). Buckets
are built with ``groupBy`` on an integer-derived bucket key, so partial
aggregation happens before the shuffle and a burst that lands in one bucket
costs one small hash entry per task, not a hot partition. Requests with a
null instant belong to no bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def _grouped(df: DataFrame, batch: Sequence[str], bucket: str):
    return df.where(F.col(bucket).isNotNull()).groupBy(*batch, F.col(bucket).alias("bucket_start"))


def minute_counts(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Per 1-minute bucket: ``requests`` and ``requests_per_minute``, the
    requests whose ``remote_addr`` is not null (so it can be 0)."""
    return _grouped(df, batch, "bucket_1m").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("remote_addr").alias("requests_per_minute"))


def five_minute_stats(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Per 5-minute bucket: ``requests``, ``error_rate_5min`` and
    ``redirect_rate_5min`` (shares of errors and redirects), and
    ``endpoint_variance_5min``, which despite its name is the number of
    distinct endpoints ('unknown' counting as one)."""
    return _grouped(df, batch, "bucket_5m").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("is_error").alias("error_rate_5min"),
        F.count_distinct("endpoint").alias("endpoint_variance_5min"),
        F.avg("is_redirect").alias("redirect_rate_5min"))


def ten_minute_clients(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Per 10-minute bucket: ``unique_ips_10min``, the distinct client
    addresses, where a missing address counts as one more value."""
    return _grouped(df, batch, "bucket_10m").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_distinct("remote_addr")
         + F.max(F.col("remote_addr").isNull().cast("long"))).alias("unique_ips_10min"))
