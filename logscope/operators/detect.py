"""Detection over batches: enrich, score with a saved detector, compute the
batch thresholds and explain the outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ..sources.detector import Detector
from .enrich import FEATURE_COLUMNS, Enrichment, enrich
from .forest.score import score
from .report import report_table
from .rules import explained_outliers, unexplained, with_explanations
from .thresholds import attach_thresholds, p98_thresholds


@dataclass
class Detection:
    enrichment: Enrichment
    scored: DataFrame
    thresholds: DataFrame

    @property
    def batch(self) -> tuple[str, ...]:
        return self.enrichment.batch

    def explained(self) -> DataFrame:
        """Outliers meeting at least one rule, with reasons."""
        outliers = self.scored.where(F.col("anomaly") == -1)
        return explained_outliers(attach_thresholds(outliers, self.thresholds, self.batch))

    def judged(self) -> DataFrame:
        """Every scored request with ``reported``: whether it is an outlier that meets a rule."""
        rows = with_explanations(attach_thresholds(self.scored, self.thresholds, self.batch))
        return rows.withColumn("reported", (F.col("anomaly") == -1) & (F.size("reason_codes") > 0)).drop("anomaly_reason")

    def unexplained(self) -> DataFrame:
        outliers = self.scored.where(F.col("anomaly") == -1)
        return unexplained(attach_thresholds(outliers, self.thresholds, self.batch))

    def report(self, keys: Sequence[str]) -> DataFrame:
        return report_table(self.explained(), [*self.batch, *keys])


def score_enriched(enriched: DataFrame, detector: Detector, raw_column: str | None = None) -> DataFrame:
    return score(enriched, detector.forest, detector.means, detector.scales, detector.offset,
                 FEATURE_COLUMNS, raw_column=raw_column)


def detect(requests: DataFrame, detector: Detector, batch: Sequence[str] = ()) -> Detection:
    """Run enrichment, scoring and thresholds over ``requests`` split into
    batches by ``batch`` columns (the whole input when empty)."""
    enrichment = enrich(requests, batch)
    scored = score_enriched(enrichment.requests, detector)
    return Detection(enrichment, scored, p98_thresholds(enrichment))


def rule_table(enrichment: Enrichment, keys: Sequence[str]) -> DataFrame:
    """Every request with its thresholds, ``reason_codes`` and rule messages."""
    th = p98_thresholds(enrichment)
    return with_explanations(attach_thresholds(enrichment.requests, th, enrichment.batch))


def rule_hit_counts(enrichment: Enrichment) -> DataFrame:
    """Ten rows: requests meeting each rule R1..R9 (0 when none), and 'none'
    for the requests that meet no rule."""
    from .rules import RULE_CODES
    table = rule_table(enrichment, [])
    aggs = [F.sum(F.array_contains("reason_codes", code).cast("long")).alias(code) for code in RULE_CODES]
    aggs.append(F.sum((F.size("reason_codes") == 0).cast("long")).alias("none"))
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(name), F.lit(0)).alias("requests"))
                     for name in RULE_CODES + ["none"]])
    return table.agg(*aggs).select(F.inline(rows))


def latency_outliers(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requests with |endpoint_zscore| > 2, with their endpoint statistics."""
    return (enriched.where(F.abs("endpoint_zscore") > 2)
                    .select(*keys, "endpoint", "request_time", "mean_rt", "std_rt", "endpoint_zscore"))


BUCKET_FEATURES = ["requests_per_minute", "error_rate_5min", "endpoint_variance_5min", "redirect_rate_5min",
                   "unique_ips_10min"]


def bucket_features(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each request's five time-bucket features (null without an instant)."""
    return enriched.select(*keys, *BUCKET_FEATURES)
