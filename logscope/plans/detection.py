"""Scoring, explanation and reporting jobs over ``access_records`` with a
saved detector (default: the greatest version in ``forest_meta``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.detect import detect, rule_hit_counts as _rule_hit_counts, score_enriched
from ..operators.enrich import FEATURE_COLUMNS, enrich, feature_matrix
from ..operators.forest.scaler import scale_columns
from ..operators.forest.score import leaf_assignments as _leaf_assignments
from ..operators.quantiles import exact_quantile
from ..operators.report import REPORT_COLUMNS, alert_lines as _alert_lines, html_rows
from ..operators.rules import RULE_CODES, rule_matches_column
from ..operators.thresholds import p98_thresholds as _p98
from ..session import stage
from ..sources.access_records import FEATURE_FIELDS, REQUEST_FIELDS, read_requests
from ..sources.detector import forest_meta, forest_nodes, load_detector
from .oracle import REQUESTS_CTE, rule_hit_counts_sql


def _detection(spark: SparkSession, tables_dir: str, batch=(), version: int | None = None, keys=(), report=False):
    """Detection with the fields that its features need, ``keys``, and with ``report`` all fields of a request."""
    detector = load_detector(spark, tables_dir, version)
    fields = [*dict.fromkeys([*batch, *keys, *(REQUEST_FIELDS if report else FEATURE_FIELDS)])]
    return detect(read_requests(spark, tables_dir, fields), detector, batch)


def p98_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three 98th-percentile rule thresholds of the whole table."""
    fields = ["timestamp", "remote_addr", "response_status", "request_time"]
    return _p98(enrich(read_requests(spark, tables_dir, fields)))


P98_THRESHOLDS_SQL = REQUESTS_CTE + "SELECT p98_request_time, p98_requests_per_minute, p98_error_rate_5min FROM p98"


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's 12 features standardised with the saved scaler."""
    detector = load_detector(spark, tables_dir)
    matrix = feature_matrix(enrich(read_requests(spark, tables_dir, FEATURE_FIELDS)).requests, ["log_id"])
    return matrix.select("log_id", *scale_columns(FEATURE_COLUMNS, detector.means, detector.scales))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's anomaly score and label."""
    return _detection(spark, tables_dir).scored.select("log_id", "anomaly_score", "anomaly")


def calibrate_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the score offset so that 1 % of the batch scores below 0."""
    detector = load_detector(spark, tables_dir)
    enrichment = enrich(read_requests(spark, tables_dir, FEATURE_FIELDS))
    scored = stage(score_enriched(enrichment.requests.select("log_id", *FEATURE_COLUMNS), detector,
                                  raw_column="s").select((-F.col("s")).alias("neg_s")), "calibration-scores")
    offset, n = exact_quantile(scored, "neg_s", detector.contamination)
    flagged = scored.where(F.col("neg_s") - F.lit(offset) < 0).count() if n else 0
    return spark.createDataFrame([(detector.version, n, offset, flagged)],
                                 "version int, rows bigint, offset double, flagged bigint")


def saved_detector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural validation of every saved detector version."""
    nodes = forest_nodes(spark, tables_dir)
    meta = forest_meta(spark, tables_dir).select("version", "n_trees", "sample_size")
    key = ["version", "tree_id"]
    child = nodes.select(*key, F.col("node_id").alias("child_id"), F.col("depth").alias("c_depth"),
                         F.col("n_samples").alias("c_n"))
    splits = nodes.where(F.col("feature").isNotNull())
    left = child.select(*key, F.col("child_id").alias("left_id"), F.col("c_depth").alias("l_depth"),
                        F.col("c_n").alias("l_n"))
    right = child.select(*key, F.col("child_id").alias("right_id"), F.col("c_depth").alias("r_depth"),
                         F.col("c_n").alias("r_n"))
    checked = splits.join(left, [*key, "left_id"], "left").join(right, [*key, "right_id"], "left")
    bad_split = (F.col("threshold").isNull() | F.col("l_depth").isNull() | F.col("r_depth").isNull()
                 | (F.col("l_depth") != F.col("depth") + 1) | (F.col("r_depth") != F.col("depth") + 1)
                 | (F.col("l_n") + F.col("r_n") != F.col("n_samples")))
    split_bad = checked.groupBy("version").agg(F.sum(bad_split.cast("int")).alias("bad_splits"))
    refs = (splits.select(*key, F.col("left_id").alias("node_id"))
                  .unionByName(splits.select(*key, F.col("right_id").alias("node_id"))).distinct()
                  .withColumn("_ref", F.lit(1)))
    non_root = nodes.where(F.col("node_id") != 0).join(refs, [*key, "node_id"], "left")
    orphan = non_root.groupBy("version").agg(F.sum(F.col("_ref").isNull().cast("int")).alias("orphans"))
    leaf_bad = (F.col("feature").isNull() & (F.col("threshold").isNotNull() | F.col("left_id").isNotNull()
                                             | F.col("right_id").isNotNull()))
    roots = nodes.where(F.col("node_id") == 0).join(meta, "version").groupBy("version").agg(
        F.sum(((F.col("depth") != 0) | (F.col("n_samples") != F.col("sample_size"))).cast("int")).alias("bad_roots"),
        F.count(F.lit(1)).alias("roots"))
    summary = nodes.groupBy("version").agg(
        F.count_distinct("tree_id").alias("trees"), F.count(F.lit(1)).alias("nodes"),
        F.sum(F.col("feature").isNull().cast("long")).alias("leaves"), F.max("depth").alias("max_depth"),
        F.sum(leaf_bad.cast("int")).alias("bad_leaves"))
    out = (meta.join(summary, "version", "left").join(roots, "version", "left")
               .join(split_bad, "version", "left").join(orphan, "version", "left"))
    valid = ((F.coalesce(F.col("trees"), F.lit(0)) == F.col("n_trees"))
             & (F.coalesce(F.col("roots"), F.lit(0)) == F.col("trees"))
             & (F.coalesce(F.col("bad_roots"), F.lit(0)) == 0)
             & (F.coalesce(F.col("bad_splits"), F.lit(0)) == 0)
             & (F.coalesce(F.col("orphans"), F.lit(0)) == 0)
             & (F.coalesce(F.col("bad_leaves"), F.lit(0)) == 0))
    return out.select("version", F.coalesce("trees", F.lit(0)).alias("trees"),
                      F.coalesce("nodes", F.lit(0)).alias("nodes"), F.coalesce("leaves", F.lit(0)).alias("leaves"),
                      F.col("max_depth").cast("int").alias("max_depth"), valid.alias("valid"))


def leaf_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each outlier, the leaf reached and path length in every tree."""
    detector = load_detector(spark, tables_dir)
    detection = detect(read_requests(spark, tables_dir, FEATURE_FIELDS), detector)
    outliers = detection.scored.where(F.col("anomaly") == -1).select("log_id", *FEATURE_COLUMNS)
    return _leaf_assignments(outliers, detector.forest, detector.means, detector.scales, FEATURE_COLUMNS,
                             ["log_id"])


def compare_detector_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests on which detector versions 1 and 2 disagree."""
    v1, v2 = load_detector(spark, tables_dir, 1), load_detector(spark, tables_dir, 2)
    enriched = enrich(read_requests(spark, tables_dir, FEATURE_FIELDS)).requests.select("log_id", *FEATURE_COLUMNS)
    first = score_enriched(enriched, v1).withColumnsRenamed({"anomaly_score": "score_v1", "anomaly": "anomaly_v1"})
    both = score_enriched(first, v2).withColumnsRenamed({"anomaly_score": "score_v2", "anomaly": "anomaly_v2"})
    return (both.where(F.col("anomaly_v1") != F.col("anomaly_v2"))
                .select("log_id", "score_v1", "score_v2", "anomaly_v1", "anomaly_v2"))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of anomaly scores per log day, in buckets of 0.05."""
    scored = _detection(spark, tables_dir, keys=["log_date"]).scored
    low = F.lit(0.05) * F.floor(F.col("anomaly_score") / F.lit(0.05))
    return scored.groupBy("log_date", low.alias("bucket_low")).agg(F.count(F.lit(1)).alias("requests"))


def flagged_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests labelled outliers per site and day."""
    scored = _detection(spark, tables_dir, keys=["site", "log_date"]).scored
    return (scored.groupBy("site", "log_date")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.sum((F.col("anomaly") == -1).cast("long")).alias("flagged"))
                  .withColumn("share", F.col("flagged") / F.col("requests")))


def explain_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers with the codes and messages of the rules they meet."""
    return _detection(spark, tables_dir).explained().select("log_id", "anomaly_score", "reason_codes",
                                                            "anomaly_reason")


def unexplained_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers that meet no rule and are left out of the report."""
    return _detection(spark, tables_dir).unexplained().select("log_id", "endpoint", "anomaly_score")


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table: explained outliers with the 28 report columns."""
    return _detection(spark, tables_dir, report=True).report(["log_id"])


def alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pipe-separated alert line per reported anomaly."""
    return _alert_lines(anomaly_report(spark, tables_dir), ["log_id"])


def report_html_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One escaped HTML table row per reported anomaly."""
    return html_rows(anomaly_report(spark, tables_dir), ["log_id"])


def detect_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained outliers of every (site, log_date) batch, computed in one job."""
    return _detection(spark, tables_dir, batch=("site", "log_date"), report=True).report(["log_id"])


def daily_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, outliers and reported anomalies per site and day."""
    detection = _detection(spark, tables_dir, batch=("site", "log_date"))
    scored = stage(detection.scored, "daily-scored")
    detection.scored = scored
    counts = scored.groupBy("site", "log_date").agg(
        F.count(F.lit(1)).alias("requests"), F.sum((F.col("anomaly") == -1).cast("long")).alias("outliers"))
    reported = detection.explained().groupBy("site", "log_date").agg(F.count(F.lit(1)).alias("reported"))
    return (counts.join(reported, ["site", "log_date"], "left")
                  .select("site", "log_date", "requests", "outliers",
                          F.coalesce("reported", F.lit(0)).alias("reported")))


def top_anomalous_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 endpoints with the most reported anomalies across site-day batches."""
    rows = _detection(spark, tables_dir, batch=("site", "log_date")).explained()
    per_endpoint = rows.groupBy("endpoint").agg(F.count(F.lit(1)).alias("reported"),
                                                F.count_distinct("site").alias("sites"))
    top = per_endpoint.orderBy(F.desc("reported"), F.asc("endpoint")).limit(20)
    rank = F.row_number().over(Window.orderBy(F.desc("reported"), F.asc("endpoint")))
    return top.select(rank.alias("rank"), "endpoint", "reported", "sites")


def rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (request, rule met) with the rule's message, without a model."""
    enrichment = enrich(read_requests(spark, tables_dir, FEATURE_FIELDS))
    from ..operators.thresholds import attach_thresholds
    table = attach_thresholds(enrichment.requests, _p98(enrichment), enrichment.batch)
    return table.select("log_id", F.explode(rule_matches_column()).alias("m")).select(
        "log_id", F.col("m.rule").alias("rule"), F.col("m.message").alias("message"))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests meeting each rule R1..R9, and those meeting none."""
    return _rule_hit_counts(enrich(read_requests(spark, tables_dir, FEATURE_FIELDS)))


RULE_HIT_COUNTS_SQL = rule_hit_counts_sql(REQUESTS_CTE)

__all__ = [name for name in dir() if not name.startswith("_")] + ["REPORT_COLUMNS"]
