"""Per-request columns, time-bucket traffic features, agent and endpoint
statistics, and the enriched request table, each over ``access_records`` taken
as one batch (rows with equal ``log_id`` are one request)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.buckets import five_minute_stats, minute_counts, ten_minute_clients
from ..operators.enrich import (ENRICHED_COLUMNS, endpoint_latency_stats as _endpoint_stats, enrich,
                                feature_matrix, rare_user_agents as _rare_agents,
                                user_agent_counts as _agent_counts)
from ..operators.prepare import with_buckets, with_request_columns
from ..sources.access_records import read_requests
from .oracle import REQUESTS_CTE


def prepared_requests(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Distinct requests with instant, endpoint, numbers, flags and buckets."""
    return with_buckets(with_request_columns(read_requests(spark, tables_dir, columns)))


def enriched_requests(spark: SparkSession, tables_dir: str, columns=None):
    return enrich(read_requests(spark, tables_dir, columns))


_BASIC = ["timestamp", "remote_addr", "request", "response_status", "request_time",
          "body_bytes_sent", "http_user_agent"]


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's logged time as an instant; unreadable times give null."""
    return prepared_requests(spark, tables_dir, ["timestamp"]).select("log_id", "ts")


PARSE_TIMESTAMP_SQL = REQUESTS_CTE + "SELECT log_id, ts FROM flags"


def extract_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's path (query string kept), or 'unknown'."""
    return prepared_requests(spark, tables_dir, ["request"]).select("log_id", "endpoint")


EXTRACT_ENDPOINT_SQL = REQUESTS_CTE + "SELECT log_id, endpoint FROM flags"


def coerce_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency, bytes and status as doubles; unreadable values are 0."""
    return prepared_requests(spark, tables_dir, ["request_time", "body_bytes_sent", "response_status"]) \
        .select("log_id", "request_time", "body_bytes_sent", "response_status")


COERCE_NUMERICS_SQL = REQUESTS_CTE + "SELECT log_id, request_time, body_bytes_sent, response_status FROM flags"


def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_error (status >= 400) and is_redirect (300 <= status < 400)."""
    return prepared_requests(spark, tables_dir, ["response_status"]).select("log_id", "is_error", "is_redirect")


STATUS_FLAGS_SQL = REQUESTS_CTE + "SELECT log_id, is_error, is_redirect FROM flags"


def suspicious_endpoint_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose endpoint, lower-cased, is a watch-listed admin or shell path."""
    return (prepared_requests(spark, tables_dir, ["request", "remote_addr"])
            .where(F.col("is_suspicious_endpoint") == 1).select("log_id", "endpoint", "remote_addr"))


SUSPICIOUS_ENDPOINT_HITS_SQL = REQUESTS_CTE + \
    "SELECT log_id, endpoint, remote_addr FROM flags WHERE is_suspicious_endpoint = 1"


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 1-minute bucket: requests with a client address."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "remote_addr"])
    return minute_counts(df).select("bucket_start", "requests_per_minute")


REQUESTS_PER_MINUTE_SQL = REQUESTS_CTE + "SELECT b1 AS bucket_start, requests_per_minute FROM m1"


def error_rate_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-minute bucket: requests and the share of errors."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "response_status"])
    return _five(df).select("bucket_start", "requests", "error_rate_5min")


ERROR_RATE_5MIN_SQL = REQUESTS_CTE + "SELECT b5 AS bucket_start, requests, error_rate_5min FROM m5"


def endpoint_variance_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-minute bucket: the number of distinct endpoints."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "request"])
    return (df.where(F.col("bucket_5m").isNotNull())
              .groupBy(F.col("bucket_5m").alias("bucket_start"))
              .agg(F.count_distinct("endpoint").alias("endpoint_variance_5min")))


ENDPOINT_VARIANCE_5MIN_SQL = REQUESTS_CTE + "SELECT b5 AS bucket_start, endpoint_variance_5min FROM m5"


def redirect_rate_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-minute bucket: requests and the share of redirects."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "response_status"])
    return _five(df).select("bucket_start", "requests", "redirect_rate_5min")


REDIRECT_RATE_5MIN_SQL = REQUESTS_CTE + "SELECT b5 AS bucket_start, requests, redirect_rate_5min FROM m5"


def _five(df: DataFrame) -> DataFrame:
    return (df.where(F.col("bucket_5m").isNotNull())
              .groupBy(F.col("bucket_5m").alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("requests"), F.avg("is_error").alias("error_rate_5min"),
                   F.avg("is_redirect").alias("redirect_rate_5min")))


def unique_ips_10min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-minute bucket: distinct client addresses (a missing one counts once)."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "remote_addr"])
    return ten_minute_clients(df).select("bucket_start", "unique_ips_10min")


UNIQUE_IPS_10MIN_SQL = REQUESTS_CTE + "SELECT b10 AS bucket_start, unique_ips_10min FROM m10"


def user_agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per non-null user agent."""
    return _agent_counts(read_requests(spark, tables_dir, ["http_user_agent"]))


USER_AGENT_COUNTS_SQL = REQUESTS_CTE + "SELECT http_user_agent, requests FROM agents"


def rare_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents carrying fewer than 0.5 % of all requests."""
    return _rare_agents(read_requests(spark, tables_dir, ["http_user_agent"]))


RARE_USER_AGENTS_SQL = REQUESTS_CTE + "SELECT http_user_agent, requests FROM rare"


def endpoint_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of latency per endpoint."""
    df = with_request_columns(read_requests(spark, tables_dir, ["request", "request_time"]))
    return _endpoint_stats(df)


ENDPOINT_LATENCY_STATS_SQL = REQUESTS_CTE + "SELECT endpoint, requests, mean_rt, std_rt FROM eps"


def latency_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose latency z-score against their endpoint exceeds 2 in size."""
    df = with_request_columns(read_requests(spark, tables_dir, ["request", "request_time"]))
    stats = _endpoint_stats(df).select("endpoint", "mean_rt", "std_rt")
    from ..operators.joins import attach
    out = attach(df.select("log_id", "endpoint", "request_time"), stats, ["endpoint"], label="endpoint-stats")
    z = F.when(F.col("std_rt") == 0, F.lit(0.0)).otherwise(
        (F.col("request_time") - F.col("mean_rt")) / F.col("std_rt"))
    return (out.withColumn("endpoint_zscore", z).where(F.abs("endpoint_zscore") > 2)
               .select("log_id", "endpoint", "request_time", "mean_rt", "std_rt", "endpoint_zscore"))


LATENCY_ZSCORE_OUTLIERS_SQL = REQUESTS_CTE + """
SELECT log_id, endpoint, request_time, mean_rt, std_rt, endpoint_zscore FROM enriched WHERE abs(endpoint_zscore) > 2"""


def enrich_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request, widened with the detector's features."""
    return enriched_requests(spark, tables_dir, _BASIC).requests.select("log_id", *ENRICHED_COLUMNS)


ENRICH_REQUESTS_SQL = REQUESTS_CTE + """
SELECT log_id, ts, endpoint, request_time, body_bytes_sent, response_status, requests_per_minute, error_rate_5min,
       endpoint_variance_5min, is_rare_ua, mean_rt, std_rt, endpoint_zscore, is_suspicious_endpoint, is_redirect,
       redirect_rate_5min, unique_ips_10min FROM enriched"""


def build_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id and the 12 detector features as non-null doubles."""
    return feature_matrix(enriched_requests(spark, tables_dir, _BASIC).requests, ["log_id"])


BUILD_FEATURE_MATRIX_SQL = REQUESTS_CTE + """
SELECT log_id, request_time, body_bytes_sent, response_status,
       coalesce(CAST(requests_per_minute AS DOUBLE), 0) AS requests_per_minute,
       coalesce(error_rate_5min, 0) AS error_rate_5min,
       coalesce(CAST(endpoint_variance_5min AS DOUBLE), 0) AS endpoint_variance_5min,
       CAST(is_rare_ua AS DOUBLE) AS is_rare_ua, endpoint_zscore,
       CAST(is_suspicious_endpoint AS DOUBLE) AS is_suspicious_endpoint, CAST(is_redirect AS DOUBLE) AS is_redirect,
       coalesce(redirect_rate_5min, 0) AS redirect_rate_5min,
       coalesce(CAST(unique_ips_10min AS DOUBLE), 0) AS unique_ips_10min
FROM enriched"""
