"""Upserting daily loads of access records into a request table keyed by log_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import hadoop_path, scratch_path, stage
from ..sources.access_records import ACCESS_RECORD_COLUMNS
from ..tables import read_table


def merge_records(records: DataFrame, target: str) -> DataFrame:
    """Upsert ``records`` into the Parquet table at ``target`` and return the table.

    Rows with equal log_id are copies of one request, log_date included, so only
    the days of the load change: each keeps its stored requests that the load does
    not hold. The new state of those days is written out first and then replaces
    their partitions in one commit, so a repeated or stopped run does no harm.
    """
    spark = records.sparkSession
    load = stage(records.select(*ACCESS_RECORD_COLUMNS).distinct(), "merge-load")
    system, path = hadoop_path(spark, target)
    if system.exists(path):
        stored = spark.read.schema(load.schema).parquet(target).select(*ACCESS_RECORD_COLUMNS)
        days = load.select("log_date").distinct()
        kept = stored.join(days, "log_date", "left_semi").join(load.select("log_id"), "log_id", "left_anti")
        load = stage(load.unionByName(kept.select(*ACCESS_RECORD_COLUMNS)), "merged-days")
    (load.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(target))
    return spark.read.schema(load.schema).parquet(target).select(*ACCESS_RECORD_COLUMNS)


def merge_access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated request table after merging every day of access_records."""
    records = read_table(spark, tables_dir, "access_records").select(*ACCESS_RECORD_COLUMNS)
    return merge_records(records, scratch_path(spark, "merged-access-records"))


MERGE_ACCESS_RECORDS_SQL = """
SELECT log_id, site, log_date, "timestamp", remote_addr, request, request_method, response_status, request_time,
       body_bytes_sent, http_user_agent, upstream_addr, http_x_real_ip, http_x_forwarded_for, http_referrer,
       http_version, nginx_access
FROM (SELECT *, row_number() OVER (PARTITION BY log_id) AS rn FROM access_records) WHERE rn = 1"""
