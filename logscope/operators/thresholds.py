"""The batch's 98th-percentile thresholds used by the explanation rules.

Each is the linearly interpolated 98th percentile of a per-request value over
every request of the batch that has one (not only outliers), so a busy bucket
weighs as many times as it has requests. The bucket features are taken from
the bucket tables with the bucket's request count as frequency, which gives
the same percentile as expanding them to requests without doing so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .enrich import Enrichment
from .quantiles import percentile_by_value

P98 = 0.98


def p98_thresholds(enrichment: Enrichment) -> DataFrame:
    """One row per batch: ``p98_request_time``, ``p98_requests_per_minute`` and
    ``p98_error_rate_5min``."""
    batch = list(enrichment.batch)
    rt = percentile_by_value(enrichment.prepared, "request_time", P98, batch, "p98_request_time")
    rpm = enrichment.minute.groupBy(*batch).agg(
        F.percentile("requests_per_minute", P98, F.col("requests")).alias("p98_requests_per_minute"))
    err = enrichment.five.groupBy(*batch).agg(
        F.percentile("error_rate_5min", P98, F.col("requests")).alias("p98_error_rate_5min"))
    if not batch:
        return rt.crossJoin(rpm).crossJoin(err)
    return rt.join(rpm, batch, "left").join(err, batch, "left")


def attach_thresholds(requests: DataFrame, thresholds: DataFrame, batch: tuple[str, ...]) -> DataFrame:
    """Make the batch thresholds visible on each request row. A whole-input
    batch has exactly one threshold row, so that side is broadcast."""
    if not batch:
        return requests.crossJoin(F.broadcast(thresholds))
    from .joins import attach
    return attach(requests, thresholds, list(batch), label="thresholds")
