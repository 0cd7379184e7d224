"""Repeated and partial runs of the jobs that write tables; all rows are made up for the tests."""

import datetime

import numpy as np
from pyspark.sql import functions as F
from logscope.plans.merge import merge_records
from logscope.sources.access_records import ACCESS_RECORD_COLUMNS


def _requests(spark, ids, day):
    rows = spark.createDataFrame([(i,) for i in ids], "log_id long").withColumn("log_date", F.lit(day))
    return rows.select(*[F.col(c) if c in ("log_id", "log_date") else F.lit("x").alias(c) for c in ACCESS_RECORD_COLUMNS])


def test_partial_loads_of_a_day_keep_all_requests(spark, tmp_path):
    day, target = datetime.date(2025, 6, 3), f"{tmp_path}/requests"
    merge_records(_requests(spark, [1, 2, 2], day), target)
    merge_records(_requests(spark, [9], datetime.date(2025, 6, 4)), target)
    table = merge_records(_requests(spark, [2, 3], day), target)
    assert sorted((r.log_id, r.log_date.day) for r in table.collect()) == [(1, 3), (2, 3), (3, 3), (9, 4)]
