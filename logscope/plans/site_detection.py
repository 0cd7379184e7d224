"""Detection of each site's requests with the site's own saved detector: drift,
what drove each outlier's score, and incidents with their likely causes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import extract_endpoint
from ..operators.detect import Detection
from ..operators.enrich import FEATURE_COLUMNS, enrich
from ..operators.forest.score import effects_by_group, raw_scores_by_group, with_labels
from ..operators.incidents import distinctive_values, with_incidents
from ..operators.thresholds import p98_thresholds
from ..session import stage
from ..sources.access_records import FEATURE_FIELDS, read_requests
from ..sources.detector import load_site_detectors

SITE_DAY = ("site", "log_date")


def _site_scores(enriched: DataFrame, tables_dir: str, with_effects: bool = False) -> DataFrame:
    """Rows of sites that have a detector, with its ``version``, their score and label.

    With ``with_effects`` only the outliers, with the ``effects`` of their features.
    """
    spark = enriched.sparkSession
    found = []
    for detectors in load_site_detectors(spark, tables_dir):
        scorers = {site: (d.forest, d.means, d.scales) for site, d in detectors.items()}
        own = spark.createDataFrame([(site, d.version, d.offset) for site, d in detectors.items()],
                                    "site string, version long, _offset double")
        rows = enriched.join(F.broadcast(own), "site")
        scored = with_labels(raw_scores_by_group(rows, scorers, FEATURE_COLUMNS, "site", "_raw_score"), F.col("_offset"))
        if with_effects:
            scored = effects_by_group(scored.where(F.col("anomaly") == -1), scorers, FEATURE_COLUMNS, "site")
        found.append(scored.drop("_offset"))
    if not found:  # no site has a detector
        null = F.lit(None)
        columns = {"version": null.cast("long"), "anomaly_score": null.cast("double"), "anomaly": null.cast("int")}
        return enriched.limit(0).withColumns(columns | ({"effects": null.cast("array<double>")} if with_effects else {}))
    return reduce(DataFrame.unionByName, found)


def _site_requests(spark: SparkSession, tables_dir: str):
    return enrich(read_requests(spark, tables_dir, [*SITE_DAY, *FEATURE_FIELDS]), SITE_DAY)


def detector_drift_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: mean anomaly score and flagged share under the site's own detector."""
    scored = _site_scores(_site_requests(spark, tables_dir).requests, tables_dir)
    return scored.groupBy("site", "log_date", "version").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("anomaly_score").alias("mean_score"),
        F.count_if(F.col("anomaly") == -1).alias("flagged")).withColumn(
        "flagged_share", F.col("flagged") / F.col("requests"))


def outlier_feature_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlier and feature: by how much the feature lowered the score, against its mean in training."""
    requests = _site_requests(spark, tables_dir).requests.select("log_id", "site", *FEATURE_COLUMNS)
    outliers = _site_scores(requests, tables_dir, with_effects=True)
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"),
                              F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value"),
                              F.get("effects", F.lit(i)).alias("effect")) for i, name in enumerate(FEATURE_COLUMNS)])
    return outliers.select("log_id", F.inline(rows))


def detect_sites(requests: DataFrame, tables_dir: str, batch: tuple[str, ...] = SITE_DAY) -> Detection:
    """Detection of ``requests`` in batches, each site's with its own detector; ``batch`` includes the site."""
    enrichment = enrich(requests, batch)
    return Detection(enrichment, _site_scores(enrichment.requests, tables_dir), p98_thresholds(enrichment))


def _incident_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported requests of all site-days with the start of their incident."""
    detection = detect_sites(read_requests(spark, tables_dir, [*SITE_DAY, *FEATURE_FIELDS]), tables_dir)
    reported = detection.explained().select("log_id", "site", "ts", "remote_addr", "endpoint", "anomaly_score",
                                            "reason_codes")
    return with_incidents(stage(reported, "reported-requests"), "site")


def anomaly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's reported requests in incidents, runs without a pause of over five minutes."""
    return _incident_requests(spark, tables_dir).groupBy("site", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("requests"), F.count_distinct("remote_addr").alias("clients"),
        F.count_distinct("endpoint").alias("endpoints"), F.min("anomaly_score").alias("lowest_score"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reason_codes")))).alias("reason_codes"))


CAUSE_FIELDS = ["remote_addr", "endpoint", "http_user_agent", "upstream_addr", "response_status"]


def incident_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident and field: the value whose share most exceeds its share of the site's usual requests."""
    incidents = stage(_incident_requests(spark, tables_dir).select("log_id", "start_ts"), "incident-requests")
    fields = [f for f in CAUSE_FIELDS if f != "endpoint"]
    requests = read_requests(spark, tables_dir, ["site", "request", *fields]).withColumn(
        "endpoint", extract_endpoint(F.col("request")))
    return distinctive_values(requests, incidents, CAUSE_FIELDS, "site")
