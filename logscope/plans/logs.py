"""Jobs over the raw log tree (``log_lines``): file listing and health,
re-deliveries, late lines, rejected lines, schema discovery and parsing into
request records, and detection on one file or the whole tree."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import parse_timestamp
from ..operators.detect import detect
from ..session import stage
from ..sources.access_records import REQUEST_FIELDS
from ..sources.detector import load_detector
from ..sources.log_lines import distinct_lines, eligible, member_kinds, parse_lines, read_log_lines


def _eligible_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_lines(eligible(read_log_lines(spark, tables_dir)))


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of eligible files with validity, reason and fields."""
    return parse_lines(_eligible_distinct(spark, tables_dir))


def scan_log_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible files with their number of distinct lines."""
    return (eligible(read_log_lines(spark, tables_dir)).groupBy("path")
            .agg(F.count_distinct("line_no").alias("lines")))


SCAN_LOG_TREE_SQL = """
SELECT path, count(DISTINCT line_no) AS lines FROM log_lines
WHERE regexp_matches(path, '\\.(log|txt)$') AND NOT regexp_matches(path, '(^|/)[_.]')
GROUP BY path"""


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no) pairs delivered more than once."""
    lines = read_log_lines(spark, tables_dir)
    return (lines.groupBy("path", "line_no")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"), F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("deliveries") > 1))


REDELIVERED_LINES_SQL = """
SELECT path, line_no, count(*) AS deliveries, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM log_lines GROUP BY path, line_no HAVING count(*) > 1"""


def file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible file: lines, valid and rejected lines, deliveries and arrival span."""
    lines = parse_lines(_eligible_distinct(spark, tables_dir))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("valid").cast("long")).alias("valid"),
        F.sum((~F.col("valid")).cast("long")).alias("rejected"), F.sum("deliveries").alias("deliveries"),
        F.min("received_at").alias("first_received"), F.max("last_received").alias("last_received"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line of an eligible file with its reason."""
    lines = parse_lines(_eligible_distinct(spark, tables_dir))
    return lines.where(~F.col("valid")).select("path", "line_no", "value", "reason")


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that arrived more than ten minutes after their request time."""
    lines = parse_lines(_eligible_distinct(spark, tables_dir)).where("valid")
    ts = parse_timestamp(F.col("timestamp"))
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    return (lines.withColumn("ts", ts).withColumn("lag_seconds", lag)
            .where(F.col("ts").isNotNull() & (F.col("lag_seconds") > 600))
            .select("path", "line_no", "ts", "received_at", "lag_seconds"))


def infer_log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of top-level member names over distinct valid lines, with counts and value kinds."""
    valid = parse_lines(_eligible_distinct(spark, tables_dir)).where("valid").select("value")
    kinds = member_kinds(valid)
    return kinds.groupBy("name").agg(F.count(F.lit(1)).alias("lines"),
                                     F.array_sort(F.collect_set("kind")).alias("kinds"))


def ingest_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records parsed from every valid line of the eligible files."""
    lines = parse_lines(_eligible_distinct(spark, tables_dir)).where("valid")
    return lines.select("path", "line_no", *REQUEST_FIELDS)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one ingest-and-detect run over the whole log tree as one batch."""
    lines = stage(parse_lines(_eligible_distinct(spark, tables_dir)), "run-lines")
    counts = lines.agg(F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"),
                       F.sum(F.col("valid").cast("long")).alias("records"),
                       F.sum((~F.col("valid")).cast("long")).alias("rejected"),
                       F.sum("deliveries").alias("deliveries")).first()
    detector = load_detector(spark, tables_dir)
    valid = lines.where("valid").select("path", "line_no", *REQUEST_FIELDS)
    reported = detect(valid, detector).explained().count() if counts["records"] else 0
    row = [int(counts[k] or 0) for k in ("files", "lines", "records", "rejected", "deliveries")] + [reported]
    return spark.createDataFrame([tuple(row)], "files bigint, lines bigint, records bigint, rejected bigint, "
                                               "deliveries bigint, reported bigint")


def busiest_file(spark: SparkSession, tables_dir: str) -> str:
    """The eligible file with the most distinct lines (ties: smallest path)."""
    row = scan_log_tree(spark, tables_dir).orderBy(F.desc("lines"), F.asc("path")).first()
    if row is None:
        raise ValueError("the log tree has no eligible file")
    return row["path"]


def detect_file(spark: SparkSession, tables_dir: str, path: str, version: int | None = None) -> DataFrame:
    """Explained outliers of one log file, with statistics of that file alone."""
    lines = distinct_lines(read_log_lines(spark, tables_dir).where(F.col("path") == path))
    valid = parse_lines(lines).where("valid").select("line_no", *REQUEST_FIELDS)
    return detect(valid, load_detector(spark, tables_dir, version)).report(["line_no"])


def detect_file_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection on the busiest eligible file of the tree (see ``detect_file``)."""
    return detect_file(spark, tables_dir, busiest_file(spark, tables_dir))
