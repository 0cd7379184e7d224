"""Request enrichment: one row out per request in, widened with traffic,
error, redirect, client and per-endpoint latency features.

A *batch* is the set of requests whose statistics are shared: the whole input
by default, or each group of ``batch`` columns (for example site and day).
Rare agents, endpoint statistics, buckets and thresholds never cross a batch,
and a bucket that spans two batches is split between them.

Plan: the prepared requests are written once to the shared folder; five small
aggregates are worked out from that columnar copy, written once too, and attached back
with size-checked broadcast joins, so the wide request table is scanned once and never
shuffled again after de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ..session import stage, stage_all
from .buckets import five_minute_stats, minute_counts, ten_minute_clients
from .joins import attach, attach_all
from .prepare import with_buckets, with_request_columns

# An agent is rare when it carries fewer than this share of a batch's requests.
RARE_AGENT_SHARE_DENOMINATOR = 200  # i.e. 0.5 %


@dataclass
class Enrichment:
    """The prepared requests and their aggregates; ``requests`` (the widened
    table) is assembled on first use, so jobs that need only the aggregates
    never pay for the joins."""

    prepared: DataFrame
    minute: DataFrame
    five: DataFrame
    ten: DataFrame
    endpoints: DataFrame
    frequent_agents: DataFrame
    batch: tuple[str, ...]
    _requests: DataFrame | None = None

    @property
    def requests(self) -> DataFrame:
        if self._requests is None:
            self._requests = _widen(self)
        return self._requests


def endpoint_latency_stats(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Per endpoint: ``requests``, ``mean_rt`` and the sample standard deviation
    ``std_rt`` (0 for a single request) of ``request_time``."""
    return df.groupBy(*batch, "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("request_time").alias("mean_rt"),
        F.coalesce(F.stddev_samp("request_time"), F.lit(0.0)).alias("std_rt"))


def user_agent_counts(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Requests per non-null user agent (exact text)."""
    return (df.where(F.col("http_user_agent").isNotNull())
              .groupBy(*batch, "http_user_agent").agg(F.count(F.lit(1)).alias("requests")))


def _batch_totals(df: DataFrame, batch: Sequence[str]) -> DataFrame:
    return df.groupBy(*batch).agg(F.count(F.lit(1)).alias("batch_requests"))


def _with_totals(counts: DataFrame, df: DataFrame, batch: Sequence[str]) -> DataFrame:
    totals = _batch_totals(df, batch)
    if not batch:
        return counts.crossJoin(F.broadcast(totals))
    return attach(counts, totals, batch, how="inner", label="batch-totals")


def rare_user_agents(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Agents seen in fewer than 0.5 % of their batch's requests (null agents
    count in the total). With 200 requests or fewer nothing is rare."""
    counts = _with_totals(user_agent_counts(df, batch), df, batch)
    rare = F.col("requests") * RARE_AGENT_SHARE_DENOMINATOR < F.col("batch_requests")
    return counts.where(rare).drop("batch_requests")


def frequent_user_agents(df: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """The complement of the rare agents: at most 200 agents per batch can
    carry 0.5 % or more of it, so this side of the membership test is small
    by construction and is what gets broadcast."""
    counts = _with_totals(user_agent_counts(df, batch), df, batch)
    frequent = F.col("requests") * RARE_AGENT_SHARE_DENOMINATOR >= F.col("batch_requests")
    return counts.where(frequent).select(*batch, "http_user_agent", F.lit(1).alias("_frequent"))


def enrich(df: DataFrame, batch: Sequence[str] = (), materialize: bool = True) -> Enrichment:
    """Widen each request with the detector's features.

    ``df`` carries the raw request fields (text) plus any key columns, which
    pass through unchanged.
    """
    batch = tuple(batch)
    prepared = with_buckets(with_request_columns(df))
    if materialize:
        prepared = stage(prepared, "prepared-requests")
    return Enrichment(prepared, minute_counts(prepared, batch), five_minute_stats(prepared, batch),
                      ten_minute_clients(prepared, batch), endpoint_latency_stats(prepared, batch),
                      frequent_user_agents(prepared, batch), batch)


AGGREGATES = ["minute", "five", "ten", "endpoints", "frequent_agents"]


def _widen(en: Enrichment) -> DataFrame:
    batch = en.batch
    # Their sizes, the joins and the thresholds all read what is written here.
    for name, written in stage_all({name: getattr(en, name) for name in AGGREGATES}).items():
        setattr(en, name, written)
    out = attach_all(en.prepared, [
        (en.minute.select(*batch, F.col("bucket_start").alias("bucket_1m"), "requests_per_minute"),
         [*batch, "bucket_1m"]),
        (en.five.select(*batch, F.col("bucket_start").alias("bucket_5m"), "error_rate_5min",
                        "endpoint_variance_5min", "redirect_rate_5min"), [*batch, "bucket_5m"]),
        (en.ten.select(*batch, F.col("bucket_start").alias("bucket_10m"), "unique_ips_10min"),
         [*batch, "bucket_10m"]),
        (en.endpoints.select(*batch, "endpoint", "mean_rt", "std_rt"), [*batch, "endpoint"]),
        (en.frequent_agents, [*batch, "http_user_agent"]),
    ])
    rare = F.when(F.col("http_user_agent").isNull(), 0).when(F.col("_frequent").isNull(), 1).otherwise(0)
    zscore = F.when(F.col("std_rt") == 0, F.lit(0.0)).otherwise(
        (F.col("request_time") - F.col("mean_rt")) / F.col("std_rt"))
    return out.withColumns({"is_rare_ua": rare, "endpoint_zscore": zscore}).drop("_frequent")


# Column order of the enriched request table.
ENRICHED_COLUMNS = [
    "ts", "endpoint", "request_time", "body_bytes_sent", "response_status",
    "requests_per_minute", "error_rate_5min", "endpoint_variance_5min", "is_rare_ua",
    "mean_rt", "std_rt", "endpoint_zscore", "is_suspicious_endpoint", "is_redirect",
    "redirect_rate_5min", "unique_ips_10min",
]

# The detector's 12 features, in feature-position order 0..11.
FEATURE_COLUMNS = [
    "request_time", "body_bytes_sent", "response_status", "requests_per_minute",
    "error_rate_5min", "endpoint_variance_5min", "is_rare_ua", "endpoint_zscore",
    "is_suspicious_endpoint", "is_redirect", "redirect_rate_5min", "unique_ips_10min",
]


def feature_matrix(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys plus the 12 features as doubles; nulls (bucket features of requests
    without an instant) become 0."""
    return enriched.select(*keys, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                    for c in FEATURE_COLUMNS])
