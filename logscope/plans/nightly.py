"""Jobs of a day's end: retrain on the past and judge the new day, and correct
reports once late lines have arrived."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import parse_timestamp
from ..operators.detect import detect
from ..operators.enrich import FEATURE_COLUMNS, enrich, feature_matrix
from ..operators.forest.estimator import IsolationForest, IsolationForestModel
from ..session import scratch_path, stage
from ..sources.access_records import FEATURE_FIELDS, read_requests
from ..sources.detector import load_detector
from ..sources.log_lines import distinct_lines, eligible, parse_lines, read_log_lines
from .jobs import replace_partitions

TRAININGS_AT_ONCE = 4


def retrain_and_detect_daily(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                             report_dir: str | None = None) -> DataFrame:
    """For every day but the first: train on all earlier days, save and load the model, and detect the day.

    Models go to ``model_dir``, report rows to ``report_dir`` by day and site (default: scratch
    folders). Returns the counts of every site and day.
    """
    model_dir, report_dir = model_dir or scratch_path(spark, "daily-models"), report_dir or scratch_path(spark, "daily-reports")
    requests = stage(read_requests(spark, tables_dir, ["site", "log_date", *FEATURE_FIELDS]), "daily-requests")
    days = sorted(r["log_date"] for r in requests.select("log_date").distinct().collect())

    def train(day) -> int:
        """Save the model of all days before ``day``; returns how many requests it has learned from."""
        matrix = stage(feature_matrix(enrich(requests.where(F.col("log_date") < day)).requests, ["log_id"]), "daily-matrix")
        IsolationForest(FEATURE_COLUMNS).fit(matrix).write().overwrite().save(f"{model_dir}/before={day}")
        return matrix.count()

    # No training needs another one's result, and a single one leaves most of a cluster idle between its steps.
    with ThreadPoolExecutor(TRAININGS_AT_ONCE) as pool:
        trained = {day: pool.submit(inheritable_thread_target(spark)(train), day) for day in days[1:]}
    found = []
    for day, training in trained.items():
        learned = training.result()
        detection = detect(requests.where(F.col("log_date") == day),
                           IsolationForestModel.load(f"{model_dir}/before={day}"), ["site"])
        judged = stage(detection.judged(), "daily-judged")
        replace_partitions(judged.where("reported"), report_dir, ["log_date", "site"], judged)
        found.append(judged.groupBy("site", "log_date").agg(
            F.lit(learned).cast("long").alias("train_requests"), F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("anomaly") == -1).alias("outliers"), F.count_if("reported").alias("reported")))
    if not found:
        return spark.createDataFrame([], "site string, log_date date, train_requests long, requests long, "
                                         "outliers long, reported long")
    return reduce(DataFrame.unionByName, found)


LATE_SECONDS = 600


def late_line_corrections(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Lines that late arrivals add to or withdraw from the report of a site's day.

    A day is first reported from the lines received up to ten minutes after its end, then again
    with all its lines. The first report is written to ``report_dir`` (default: a scratch
    folder) by site and day; then the days with late lines are replaced by their second one.
    """
    report_dir = report_dir or scratch_path(spark, "corrected-reports")
    lines = parse_lines(distinct_lines(eligible(read_log_lines(spark, tables_dir)))).where("valid").select(
        "path", "line_no", "received_at", *FEATURE_FIELDS).withColumns(
        {"site": F.split("path", "/")[0], "day": F.to_date(parse_timestamp(F.col("timestamp")))}).where("day is not null")
    end = F.unix_micros(F.to_timestamp(F.date_add("day", 1))) + LATE_SECONDS * 1_000_000
    lines = stage(lines.withColumn("late", F.unix_micros("received_at") > end).drop("received_at"), "day-lines")
    detector, keys = load_detector(spark, tables_dir), ["site", "day", "path", "line_no"]

    def judge(rows: DataFrame) -> DataFrame:
        found = detect(rows, detector, ["site", "day"]).judged()
        return stage(found.select(*keys, "late", "anomaly_score", "reported"), "day-judged")

    first = judge(lines.where(~F.col("late")))
    replace_partitions(first.where("reported"), report_dir, ["site", "day"], first)
    changed = lines.where("late").select("site", "day").distinct()
    second = judge(lines.join(F.broadcast(changed), ["site", "day"], "left_semi"))
    replace_partitions(second.where("reported"), report_dir, ["site", "day"], second)
    before = first.select(*keys, F.col("reported").alias("_before"))
    compared = second.join(before, keys, "left").withColumn("_before", F.coalesce("_before", F.lit(False)))
    return compared.where(F.col("reported") != F.col("_before")).select(
        *keys, F.when(F.col("reported"), "added").otherwise("withdrawn").alias("change"), "late", "anomaly_score")
