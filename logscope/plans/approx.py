"""Variants for very large batches, each with a bounded error: percentiles as the
value at the nearest rank, found by counting, distinct counts from HyperLogLog++ and
heavy hitters from frequent-item sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.detect import score_enriched
from ..operators.enrich import FEATURE_COLUMNS, enrich, rare_user_agents
from ..operators.joins import attach
from ..operators.quantiles import nearest_rank_values, rank_value, weighted_rank_value
from ..session import stage
from ..sources.access_records import FEATURE_FIELDS, read_requests
from ..sources.detector import load_detector
from .features import prepared_requests

HLL_RSD = 0.01


def approx_p98_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three p98 rule thresholds, each the value of its column at the nearest
    rank. Latency is narrowed down by histograms; the bucket features are
    ranked over their distinct values weighted by requests (bounded by the
    number of distinct values, whatever the traffic)."""
    en = enrich(read_requests(spark, tables_dir, ["timestamp", "remote_addr", "response_status",
                                                  "request_time"]), materialize=False)
    p98_rt, _ = rank_value(en.prepared, "request_time", 0.98)
    rt = spark.createDataFrame([(p98_rt,)], "p98_request_time double")
    rpm = weighted_rank_value(en.minute, "requests_per_minute", "requests", 0.98) \
        .select(F.col("requests_per_minute").cast("double").alias("p98_requests_per_minute"))
    err = weighted_rank_value(en.five, "error_rate_5min", "requests", 0.98) \
        .select(F.col("error_rate_5min").alias("p98_error_rate_5min"))
    one = spark.range(1)
    return (one.join(rt, how="cross").join(rpm, how="left_outer", on=F.lit(True))
               .join(err, how="left_outer", on=F.lit(True))
               .select("p98_request_time", "p98_requests_per_minute", "p98_error_rate_5min"))


def approx_endpoint_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: exact requests and the latencies nearest to p50, p95 and p99 in rank.

    Latencies are counted by value first; they are logged in milliseconds, so even the
    busiest endpoint has few different ones to rank.
    """
    df = prepared_requests(spark, tables_dir, ["request", "request_time"]).select("endpoint", "request_time")
    counts = stage(df.groupBy("endpoint", "request_time").agg(F.count(F.lit(1)).alias("requests")), "endpoint-latencies")
    names = ["p50_rt", "p95_rt", "p99_rt"]
    ranked = nearest_rank_values(counts, "request_time", [0.5, 0.95, 0.99], ["endpoint"], names, "requests")
    return counts.groupBy("endpoint").agg(F.sum("requests").alias("requests")).join(ranked, "endpoint").select(
        "endpoint", "requests", *names)


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: exact requests and HyperLogLog++ distinct clients."""
    df = read_requests(spark, tables_dir, ["site", "log_date", "remote_addr"])
    return df.groupBy("site", "log_date").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("remote_addr", HLL_RSD).alias("clients"))


SMALL_BUCKET_ESTIMATE = 20


def approx_unique_ips_10min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-minute bucket: estimated distinct client addresses (a missing one
    counting once), exact where the estimate is small so the many-address
    rule decides as on exact values."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "remote_addr"]).where(F.col("bucket_10m").isNotNull())
    est = df.groupBy(F.col("bucket_10m").alias("bucket_start")).agg(
        (F.approx_count_distinct("remote_addr", HLL_RSD)
         + F.max(F.col("remote_addr").isNull().cast("long"))).alias("estimate"))
    small = est.where(F.col("estimate") <= SMALL_BUCKET_ESTIMATE).select(
        F.col("bucket_start").alias("bucket_10m"))
    exact = (attach(df, small, ["bucket_10m"], how="left_semi", label="small-buckets")
             .groupBy(F.col("bucket_10m").alias("bucket_start"))
             .agg((F.count_distinct("remote_addr") + F.max(F.col("remote_addr").isNull().cast("long")))
                  .alias("exact")))
    return (est.join(exact, "bucket_start", "left")
               .select("bucket_start", F.coalesce("exact", "estimate").alias("unique_ips_10min")))


REPORTED_PER_10K = 75
TRACKED_ENDPOINTS = 10_000


def approx_top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints carrying at least 1 % of requests, with counts from a sketch
    of the most frequent items (off by less than 0.1 % of requests); reported
    from 0.75 %, so at most 133 endpoints can qualify."""
    df = prepared_requests(spark, tables_dir, ["request"])
    most = 10_000 // REPORTED_PER_10K + 1
    top = df.agg(F.count(F.lit(1)).alias("_n"),
                 F.expr(f"approx_top_k(endpoint, {most}, {TRACKED_ENDPOINTS})").alias("_top"))
    return (top.select("_n", F.inline("_top").alias("endpoint", "requests"))
               .where(F.col("requests") * 10_000 >= F.col("_n") * REPORTED_PER_10K).select("endpoint", "requests"))


def approx_rare_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents under 0.5 % of requests. Every rare agent is a row of the result, so
    a plain grouped count is cheaper than any sketch, and exact."""
    return rare_user_agents(read_requests(spark, tables_dir, ["http_user_agent"]))


def approx_calibrate_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1 % score offset of the saved detector as the value of -s at the nearest rank."""
    detector = load_detector(spark, tables_dir)
    enriched = enrich(read_requests(spark, tables_dir, FEATURE_FIELDS)).requests.select("log_id", *FEATURE_COLUMNS)
    scored = score_enriched(enriched, detector, raw_column="s").select((-F.col("s")).alias("neg_s"))
    offset, n = rank_value(scored, "neg_s", detector.contamination)
    return spark.createDataFrame([(detector.version, n, offset)], "version int, rows bigint, offset double")
