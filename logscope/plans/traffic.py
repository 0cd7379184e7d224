"""Traffic summaries over ``access_records`` (rows with equal ``log_id`` are
one request): per endpoint, client, hour, site-day and bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..operators.buckets import five_minute_stats, minute_counts, ten_minute_clients
from ..operators.joins import attach
from ..operators.thresholds import P98
from ..session import stage
from ..sources.access_records import read_requests
from .features import prepared_requests
from .oracle import REQUESTS_CTE

TOP_CLIENTS = 20
TOP_ENDPOINTS_PER_DAY = 3
BUSY_CLIENT_REQUESTS = 20


def endpoint_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: requests, errors, bytes and exact latency percentiles."""
    df = prepared_requests(spark, tables_dir, ["request", "response_status", "request_time", "body_bytes_sent"])
    # Latencies are first counted per (endpoint, value), so the percentile
    # merge of a hot endpoint handles its distinct latencies, not its rows.
    per_value = df.groupBy("endpoint", "request_time").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("is_error").alias("_e"), F.sum("body_bytes_sent").alias("_b"))
    return per_value.groupBy("endpoint").agg(
        F.sum("_c").alias("requests"), F.sum("_e").cast("long").alias("errors"), F.sum("_b").alias("bytes"),
        F.percentile("request_time", 0.5, F.col("_c")).alias("p50_rt"),
        F.percentile("request_time", 0.95, F.col("_c")).alias("p95_rt"))


ENDPOINT_TRAFFIC_SUMMARY_SQL = REQUESTS_CTE + """
SELECT endpoint, count(*) AS requests, sum(is_error) AS errors, sum(body_bytes_sent) AS bytes,
       quantile_cont(request_time, 0.5) AS p50_rt, quantile_cont(request_time, 0.95) AS p95_rt
FROM flags GROUP BY endpoint"""


def _ranked_top(counts: DataFrame, order, k: int) -> DataFrame:
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_client_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest client addresses with their share of all requests."""
    df = read_requests(spark, tables_dir, ["remote_addr"])
    counts = (df.where(F.col("remote_addr").isNotNull()).groupBy("remote_addr")
                .agg(F.count(F.lit(1)).alias("requests")))
    top = _ranked_top(counts, [F.desc("requests"), F.asc("remote_addr")], TOP_CLIENTS)
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (top.crossJoin(F.broadcast(total))
               .select("rank", "remote_addr", "requests", (F.col("requests") / F.col("_n")).alias("share")))


TOP_CLIENT_ADDRESSES_SQL = REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, remote_addr) AS INTEGER) AS rank, remote_addr, requests,
       requests / (SELECT count(*) FROM flags) AS share
FROM (SELECT remote_addr, count(*) AS requests FROM flags WHERE remote_addr IS NOT NULL GROUP BY remote_addr)
ORDER BY requests DESC, remote_addr LIMIT 20"""


def status_mix_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour and status class (1xx..5xx, other)."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "response_status"]).where(F.col("ts").isNotNull())
    status = F.col("response_status")
    klass = F.when((status >= 100) & (status < 600),
                   F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))).otherwise(F.lit("other"))
    hour = F.date_trunc("hour", F.col("ts"))
    return df.groupBy(hour.alias("hour_start"), klass.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"))


STATUS_MIX_HOURLY_SQL = REQUESTS_CTE + """
SELECT date_trunc('hour', ts) AS hour_start,
       CASE WHEN response_status >= 100 AND response_status < 600
            THEN CAST(CAST(floor(response_status / 100) AS BIGINT) AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       count(*) AS requests
FROM flags WHERE ts IS NOT NULL GROUP BY ALL"""


def _above_p98(buckets: DataFrame, value: str) -> DataFrame:
    """The buckets whose value exceeds its 98th percentile over all requests."""
    threshold = buckets.agg(F.percentile(value, P98, F.col("requests")).alias("_p98"))
    return buckets.crossJoin(F.broadcast(threshold)).where(F.col(value) > F.col("_p98")).drop("_p98")


def error_burst_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute buckets whose error share exceeds the batch's p98 threshold."""
    five = five_minute_stats(prepared_requests(spark, tables_dir, ["timestamp", "response_status"]))
    return _above_p98(five.select("bucket_start", "requests", "error_rate_5min"), "error_rate_5min")


ERROR_BURST_WINDOWS_SQL = REQUESTS_CTE + """
SELECT b5 AS bucket_start, requests, error_rate_5min FROM m5, p98 WHERE error_rate_5min > p98_error_rate_5min"""


def traffic_spike_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose request count exceeds the p98 of per-request minute counts."""
    minutes = minute_counts(prepared_requests(spark, tables_dir, ["timestamp", "remote_addr"]))
    return _above_p98(minutes, "requests_per_minute").select("bucket_start", "requests_per_minute")


TRAFFIC_SPIKE_MINUTES_SQL = REQUESTS_CTE + """
SELECT b1 AS bucket_start, requests_per_minute FROM m1, p98 WHERE requests_per_minute > p98_requests_per_minute"""


def redirect_burst_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute buckets where more than 30 % of responses were redirects."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "response_status", "request"])
    return (five_minute_stats(df).where(F.col("redirect_rate_5min") > 0.3)
            .select("bucket_start", "requests", "redirect_rate_5min"))


REDIRECT_BURST_WINDOWS_SQL = REQUESTS_CTE + """
SELECT b5 AS bucket_start, requests, redirect_rate_5min FROM m5 WHERE redirect_rate_5min > 0.3"""


def many_ip_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute buckets with more than ten distinct client addresses."""
    df = prepared_requests(spark, tables_dir, ["timestamp", "remote_addr"])
    return ten_minute_clients(df).where(F.col("unique_ips_10min") > 10).select("bucket_start", "unique_ips_10min")


MANY_IP_WINDOWS_SQL = REQUESTS_CTE + "SELECT b10 AS bucket_start, unique_ips_10min FROM m10 WHERE unique_ips_10min > 10"


def site_day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: requests, distinct clients, bytes and error share."""
    df = prepared_requests(spark, tables_dir, ["site", "log_date", "remote_addr", "response_status",
                                               "body_bytes_sent"])
    return df.groupBy("site", "log_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("remote_addr").alias("clients"),
        F.sum("body_bytes_sent").alias("bytes"), (F.sum("is_error") / F.count(F.lit(1))).alias("error_share"))


SITE_DAY_VOLUME_SQL = REQUESTS_CTE + """
SELECT site, log_date, count(*) AS requests, count(DISTINCT remote_addr) AS clients, sum(body_bytes_sent) AS bytes,
       sum(is_error) / count(*) AS error_share FROM flags GROUP BY site, log_date"""


def client_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy client addresses (20+ requests) by error share and endpoint spread."""
    df = prepared_requests(spark, tables_dir, ["remote_addr", "response_status", "request"])
    return (df.where(F.col("remote_addr").isNotNull()).groupBy("remote_addr")
              .agg(F.count(F.lit(1)).alias("requests"), F.sum("is_error").cast("long").alias("errors"),
                   F.count_distinct("endpoint").alias("endpoints"))
              .where(F.col("requests") >= BUSY_CLIENT_REQUESTS)
              .select("remote_addr", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_share"),
                      "endpoints"))


CLIENT_ERROR_PROFILE_SQL = REQUESTS_CTE + """
SELECT remote_addr, count(*) AS requests, sum(is_error) AS errors, sum(is_error) / count(*) AS error_share,
       count(DISTINCT endpoint) AS endpoints
FROM flags WHERE remote_addr IS NOT NULL GROUP BY remote_addr HAVING count(*) >= 20"""


def hot_endpoint_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site-day's three busiest endpoints and their share of its traffic."""
    df = prepared_requests(spark, tables_dir, ["site", "log_date", "request"])
    counts = df.groupBy("site", "log_date", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    # With the totals kept out of the window, each task drops all but its own top three before the shuffle.
    busiest_first = Window.partitionBy("site", "log_date").orderBy(F.desc("requests"), F.asc("endpoint"))
    top = counts.withColumn("rank", F.row_number().over(busiest_first)).where(F.col("rank") <= TOP_ENDPOINTS_PER_DAY)
    totals = counts.groupBy(F.col("site").alias("_site"), F.col("log_date").alias("_date")).agg(
        F.sum("requests").alias("_total"))
    same_day = F.col("site").eqNullSafe(F.col("_site")) & F.col("log_date").eqNullSafe(F.col("_date"))
    return top.join(totals, same_day).select("site", "log_date", "rank", "endpoint", "requests",
                                             (F.col("requests") / F.col("_total")).alias("share"))


HOT_ENDPOINT_SHARE_SQL = REQUESTS_CTE + """
SELECT site, log_date, CAST(rank AS INTEGER) AS rank, endpoint, requests, requests / total AS share FROM (
  SELECT site, log_date, endpoint, requests,
         row_number() OVER (PARTITION BY site, log_date ORDER BY requests DESC, endpoint) AS rank,
         sum(requests) OVER (PARTITION BY site, log_date) AS total
  FROM (SELECT site, log_date, endpoint, count(*) AS requests FROM flags GROUP BY ALL)) WHERE rank <= 3"""


def suspicious_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses that requested watch-listed paths, with their activity."""
    df = prepared_requests(spark, tables_dir, ["remote_addr", "request", "timestamp"]) \
        .where(F.col("remote_addr").isNotNull())
    hit = F.col("is_suspicious_endpoint") == 1
    per_client = df.groupBy("remote_addr").agg(
        F.sum(hit.cast("long")).alias("hits"),
        F.count_distinct(F.when(hit, F.col("endpoint"))).alias("endpoints"),
        F.count(F.lit(1)).alias("requests"),
        F.min(F.when(hit, F.col("ts"))).alias("first_ts"), F.max(F.when(hit, F.col("ts"))).alias("last_ts"))
    return per_client.where(F.col("hits") > 0)


SUSPICIOUS_CLIENTS_SQL = REQUESTS_CTE + """
SELECT remote_addr, count(*) FILTER (WHERE is_suspicious_endpoint = 1) AS hits,
       count(DISTINCT endpoint) FILTER (WHERE is_suspicious_endpoint = 1) AS endpoints, count(*) AS requests,
       min(ts) FILTER (WHERE is_suspicious_endpoint = 1) AS first_ts, max(ts) FILTER (WHERE is_suspicious_endpoint = 1) AS last_ts
FROM flags WHERE remote_addr IS NOT NULL GROUP BY remote_addr HAVING count(*) FILTER (WHERE is_suspicious_endpoint = 1) > 0"""


def hourly_traffic_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's requests per hour beside the median of the same hour on all other days, silent hours included."""
    requests = prepared_requests(spark, tables_dir, ["site", "timestamp"]).where(F.col("ts").isNotNull())
    counts = requests.groupBy("site", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"))
    counts = stage(counts, "hourly-counts")  # one short row per site and hour
    days = counts.agg(F.collect_set(F.to_date("hour_start")).alias("_days"))
    hours = counts.select("site").distinct().crossJoin(F.broadcast(days)).select("site", F.explode("_days").alias("_day"))
    hours = hours.select("site", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_hour"), "_day").select(
        "site", "_hour", (F.to_timestamp("_day") + F.make_dt_interval(hours=F.col("_hour"))).alias("hour_start"))
    filled = hours.join(counts, ["site", "hour_start"], "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
    same_hour = filled.groupBy("site", "_hour").agg(
        F.array_sort(F.collect_list("requests")).alias("_all"), F.collect_list(F.struct("hour_start", "requests")).alias("_own"))
    rows = same_hour.select("site", "_all", F.inline("_own"))
    own, others = F.array_position("_all", F.col("requests")) - 1, F.size("_all") - 1

    def other(place: Column) -> Column:
        """The value at ``place`` of the ascending values without the row's own."""
        return F.get("_all", (place + F.when(place >= own, 1).otherwise(0)).cast("int"))

    usual = F.when(others > 0, (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2)
    rows = rows.select("site", "hour_start", "requests", usual.alias("usual"))
    return rows.withColumn("ratio", F.when(F.col("usual") > 0, F.col("requests") / F.col("usual")))


HOURLY_TRAFFIC_BASELINE_SQL = REQUESTS_CTE + """, seen AS (
  SELECT site, date_trunc('day', ts) AS day, hour(ts) AS hour FROM flags WHERE ts IS NOT NULL
), grid AS (
  SELECT site, day, hour, (SELECT count(*) FROM seen s WHERE (s.site, s.day, s.hour) = (g.site, g.day, g.hour)) AS requests
  FROM (SELECT * FROM (SELECT DISTINCT site FROM seen), (SELECT DISTINCT day FROM seen), range(24) t(hour)) g
)
SELECT g.site, g.day + to_hours(CAST(g.hour AS BIGINT)) AS hour_start, any_value(g.requests) AS requests,
       CAST(median(o.requests) AS DOUBLE) AS usual, any_value(g.requests) / nullif(median(o.requests), 0) AS ratio
FROM grid g LEFT JOIN grid o ON o.site = g.site AND o.hour = g.hour AND o.day <> g.day
GROUP BY g.site, g.day, g.hour"""
