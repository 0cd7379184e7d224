"""The size check before a derived table is broadcast."""

from logscope.operators.joins import _bytes, attach


def test_wide_lookup_is_not_broadcast(spark):
    rows = spark.range(10).selectExpr("id", "repeat('x', 1000) AS endpoint")
    assert rows.agg(_bytes(rows)).first()[0] == 10 * (16 + 16 + 1000)
    plan = attach(spark.range(10), rows, ["id"], most_bytes=5_000)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan
