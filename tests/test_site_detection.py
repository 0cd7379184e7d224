"""Per-site detection: incidents and causes on rows worked out by hand, effects against a walk of every tree."""

import math
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from logscope.operators.enrich import FEATURE_COLUMNS
from logscope.operators.forest.score import effects_by_group
from logscope.operators.incidents import distinctive_values, with_incidents
from logscope.plans import site_detection
from logscope.sources.detector import load_site_detectors

from .conftest import tables

NIGHT = datetime(2025, 6, 3, 23, 58)


def test_incidents_end_after_five_minutes_without_a_request(spark):
    seconds = {"a": [0, 0, 300, 600, 901, 7200], "b": [299, 598]}  # 300 still joins, 301 does not
    rows = [(site, NIGHT + timedelta(seconds=s)) for site, found in seconds.items() for s in found] + [("a", None)]
    found = with_incidents(spark.createDataFrame(rows, "site string, ts timestamp"), "site")
    counts = found.groupBy("site", "start_ts").count().collect()
    assert {(r.site, (r.start_ts - NIGHT).seconds): r["count"] for r in counts} == {
        ("a", 0): 4, ("a", 901): 1, ("a", 7200): 1, ("b", 299): 2}


def test_values_that_set_an_incident_apart(spark):
    # Half of the site's traffic is GET, so POST (all of one incident) stands out; null is no value.
    requests = [(1, "s", "POST", "x"), (2, "s", "POST", None), (3, "s", "GET", "é"), (4, "s", "GET", "e"),
                (5, "s", "GET", None), (6, "t", "GET", "x")]
    table = spark.createDataFrame(requests, "log_id long, site string, method string, agent string")
    incidents = spark.createDataFrame([(1, NIGHT), (2, NIGHT), (3, NIGHT + timedelta(1)), (4, NIGHT + timedelta(1)),
                                       (5, NIGHT + timedelta(2))], "log_id long, start_ts timestamp")
    found = distinctive_values(table, incidents, ["method", "agent"], "site").collect()
    assert {((r.start_ts - NIGHT).days, r.field): (r.value, r.requests, r.share, r.usual_share) for r in found} == {
        (0, "method"): ("POST", 2, 1.0, 0.4), (0, "agent"): ("x", 1, 0.5, 0.2), (1, "method"): ("GET", 2, 1.0, 0.6),
        (1, "agent"): ("e", 1, 0.5, 0.2), (2, "method"): ("GET", 1, 1.0, 0.6)}


def walk(nodes, scaled):
    """Path length in one tree, node by node."""
    node = nodes[0]
    while not pd.isna(node.feature):
        node = nodes[int(node.left_id if scaled[int(node.feature)] <= node.threshold else node.right_id)]
    m = node.n_samples
    return node.depth + (0 if m < 2 else 1 if m == 2 else 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


def test_effects_equal_a_walk_of_every_tree(spark):
    tables_dir = tables("sf0.001")
    detectors = next(load_site_detectors(spark, tables_dir))
    site, detector = next(iter(sorted(detectors.items())))
    rows = [(i, site, *[float(m + (i + f) % 5 * s) for f, (m, s) in enumerate(zip(detector.means, detector.scales))])
            for i in range(6)]
    table = spark.createDataFrame([*rows, (9, "no such site", *[0.0] * 12)],
                                  "log_id long, site string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    scorers = {s: (d.forest, d.means, d.scales) for s, d in detectors.items()}
    found = {r.log_id: r.effects for r in effects_by_group(table, scorers, FEATURE_COLUMNS, "site").collect()}
    assert set(found[9]) == {None}
    nodes = spark.read.parquet(f"{tables_dir}/site_forest_nodes.parquet").where(F.col("version") == detector.version)
    trees = [{n.node_id: n for n in tree.itertuples()} for _, tree in nodes.toPandas().groupby("tree_id")]
    normal = 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256

    def anomaly_score(scaled):
        return -2 ** (-sum(walk(t, scaled) for t in trees) / len(trees) / normal)

    for log_id, _, *values in rows:
        scaled = [(v - m) / s for v, m, s in zip(values, detector.means, detector.scales)]
        for f, effect in enumerate(found[log_id]):
            changed = [0.0 if f == i else x for i, x in enumerate(scaled)]
            assert math.isclose(effect, anomaly_score(changed) - anomaly_score(scaled), abs_tol=1e-9)


def test_sites_without_a_detector_and_small_groups_of_detectors(spark):
    whole = [d for d in load_site_detectors(spark, tables("sf0.001"))]
    each = [d for d in load_site_detectors(spark, tables("sf0.001"), most_nodes=60_000)]
    assert len(whole) == 1 and len(each) > 1
    assert {s: d.version for g in each for s, d in g.items()} == {s: d.version for s, d in whole[0].items()}


def test_no_detectors_give_no_rows(spark, monkeypatch):
    monkeypatch.setattr(site_detection, "load_site_detectors", lambda *_: iter(()))
    for query in (site_detection.detector_drift_by_site, site_detection.outlier_feature_effects,
                  site_detection.anomaly_incidents):
        assert query(spark, tables("sf0.001")).collect() == []


def test_results_agree_with_each_other(spark):
    tables_dir = tables("sf0.01")
    drift = site_detection.detector_drift_by_site(spark, tables_dir).toPandas()
    effects = site_detection.outlier_feature_effects(spark, tables_dir)
    assert effects.count() == 12 * drift["flagged"].sum() > 0
    incidents = site_detection.anomaly_incidents(spark, tables_dir).toPandas()
    causes = site_detection.incident_causes(spark, tables_dir).toPandas()
    assert 0 < incidents["requests"].sum() <= drift["flagged"].sum()
    assert set(zip(causes["site"], causes["start_ts"])) == set(zip(incidents["site"], incidents["start_ts"]))
