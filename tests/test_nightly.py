"""Jobs of a day's end, and the saved model that they rely on."""

import threading

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from logscope.operators.forest.estimator import IsolationForest, IsolationForestModel
from logscope.plans import nightly

from .conftest import tables


@pytest.fixture(scope="module")
def points(spark):
    return spark.range(600).select("id", (F.col("id") % 20).cast("double").alias("a"),
                                   F.when(F.col("id") == 7, 90.0).otherwise((F.col("id") % 7).cast("double")).alias("b"))


def scores(model, points):
    return {r.id: (r.anomaly_score, r.anomaly) for r in model.transform(points).collect()}


def test_saved_model_gives_equal_scores(points, tmp_path):
    model = IsolationForest(["a", "b"], idCol="id", numTrees=30).fit(points)
    model.save(str(tmp_path / "model"))
    loaded = IsolationForestModel.load(str(tmp_path / "model"))
    assert loaded.uid == model.uid and scores(loaded, points) == scores(model, points)
    assert {label for _, label in scores(loaded, points).values()} == {1, -1}
    with pytest.raises(Exception, match="exist"):
        loaded.save(str(tmp_path / "model"))
    loaded.write().overwrite().save(str(tmp_path / "copy"))
    assert scores(IsolationForestModel.load(str(tmp_path / "copy")), points) == scores(model, points)


def test_pipeline_with_the_model(points, tmp_path):
    pipeline = Pipeline(stages=[IsolationForest(["a", "b"], idCol="id", numTrees=30)])
    pipeline.save(str(tmp_path / "pipeline"))
    model = Pipeline.load(str(tmp_path / "pipeline")).fit(points)
    model.save(str(tmp_path / "fitted"))
    assert scores(PipelineModel.load(str(tmp_path / "fitted")), points) == scores(model, points)


def test_each_day_is_judged_by_the_days_before(spark, tmp_path, monkeypatch):
    source = spark.read.parquet(f"{tables('sf0.001')}/access_records.parquet")
    three = source.where("log_date < '2025-06-05'").distinct()
    three.write.parquet(str(tmp_path / "access_records.parquet"))
    monkeypatch.setattr(nightly, "IsolationForest", lambda features: IsolationForest(features, numTrees=30))
    found = nightly.retrain_and_detect_daily(spark, str(tmp_path), str(tmp_path / "m"), str(tmp_path / "r")).collect()
    days = {r.log_date: r["count"] for r in three.groupBy("log_date").count().collect()}
    first, second, third = sorted(days)
    assert {(r.log_date, r.train_requests) for r in found} == {(second, days[first]), (third, days[first] + days[second])}
    assert sum(r.requests for r in found) == days[second] + days[third]
    assert all(r.reported <= r.outliers <= r.requests for r in found)
    assert spark.read.parquet(str(tmp_path / "r")).count() == sum(r.reported for r in found)


def test_corrections_turn_the_first_report_into_the_second(spark, tmp_path):
    """The corrected reports hold what detection of all lines at once reports."""
    reports = str(tmp_path / "reports")
    changes = nightly.late_line_corrections(spark, tables("sf0.01"), reports).collect()
    assert all(r.change in ("added", "withdrawn") and not (r.late and r.change == "withdrawn") for r in changes)
    stored = {(r.path, r.line_no) for r in spark.read.parquet(reports).collect()}
    assert {(r.path, r.line_no) for r in changes if r.change == "added"} <= stored
    assert not {(r.path, r.line_no) for r in changes if r.change == "withdrawn"} & stored


def test_days_are_trained_side_by_side(spark, tmp_path, monkeypatch):
    two_trainings = threading.Barrier(2, timeout=60)

    class Met(Exception):
        pass

    class Forest:
        def __init__(self, features):
            pass

        def fit(self, matrix):
            two_trainings.wait()
            raise Met

    monkeypatch.setattr(nightly, "IsolationForest", Forest)
    source = spark.read.parquet(f"{tables('sf0.001')}/access_records.parquet")
    source.where("log_date < '2025-06-05'").write.parquet(str(tmp_path / "access_records.parquet"))
    with pytest.raises(Met):
        nightly.retrain_and_detect_daily(spark, str(tmp_path))
