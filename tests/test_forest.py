"""Isolation forest: a hand-made forest, brute-force tree walks, and the laws
of sampling and growth."""

import math
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from logscope.operators.enrich import FEATURE_COLUMNS
from logscope.operators.forest import forest_from_nodes, score
from logscope.operators.forest.model import raw_scores, score_changes
from logscope.plans import features
from logscope.sources.detector import load_detector

from .conftest import tables

TWO_TREES = pd.DataFrame(
    [(0, 0, 0, 5.0, 1, 2, 0, 4), (0, 1, None, None, None, None, 1, 3), (0, 2, None, None, None, None, 1, 1),
     (1, 0, 1, 0.5, 1, 2, 0, 4), (1, 1, 0, 2.0, 3, 4, 1, 3), (1, 2, None, None, None, None, 1, 1),
     (1, 3, None, None, None, None, 2, 2), (1, 4, None, None, None, None, 2, 1)],
    columns=["tree_id", "node_id", "feature", "threshold", "left_id", "right_id", "depth", "n_samples"])


def test_fixed_forest_scores(spark):
    forest = forest_from_nodes(TWO_TREES, 4)
    pts = [(1.0, 0.0), (5.0, 0.5), (9.0, 1.0)]
    df = spark.createDataFrame([(i, a, b) + (0.0,) * 10 for i, (a, b) in enumerate(pts)],
                               ", ".join(["k int"] + [f"{c} double" for c in FEATURE_COLUMNS]))
    out = {r.k: r for r in score(df, forest, [0.0] * 12, [1.0] * 12, -0.5, FEATURE_COLUMNS).collect()}
    assert [round(out[i].anomaly_score, 6) for i in range(3)] == [0.122681, 0.045017, -0.187744]
    assert [out[i].anomaly for i in range(3)] == [1, 1, -1]


def _c(m):
    return 0.0 if m <= 1 else 1.0 if m == 2 else 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m


def test_scores_match_brute_force_walk(spark):
    d = tables("sf0.001")
    det = load_detector(spark, d)
    matrix = features.build_feature_matrix(spark, d)
    scored = {r.log_id: r.anomaly_score for r in
              score(matrix, det.forest, det.means, det.scales, det.offset, FEATURE_COLUMNS).collect()}
    nodes = spark.read.parquet(f"{d}/forest_nodes.parquet").where(F.col("version") == det.version).toPandas()
    trees = {t: g.set_index("node_id") for t, g in nodes.groupby("tree_id")}
    for row in matrix.limit(40).collect():
        x = [(row[c] - det.means[j]) / det.scales[j] for j, c in enumerate(FEATURE_COLUMNS)]
        hs = []
        for g in trees.values():
            n = g.loc[0]
            while not pd.isna(n.feature):
                n = g.loc[int(n.left_id)] if x[int(n.feature)] <= n.threshold else g.loc[int(n.right_id)]
            hs.append(n.depth + _c(n.n_samples))
        expected = -(2 ** (-np.mean(hs) / _c(det.sample_size))) - det.offset
        assert math.isclose(scored[row.log_id], expected, rel_tol=1e-12, abs_tol=1e-12)


def test_estimator_fit_and_transform(spark):
    from logscope.operators.forest.estimator import IsolationForest
    rng = np.random.default_rng(5)
    data = [(i,) + tuple(float(v) for v in rng.normal(size=12)) for i in range(400)]
    data += [(400 + i,) + (25.0,) * 12 for i in range(3)]  # far-away rows, made up for the test
    df = spark.createDataFrame(data, ", ".join(["log_id long"] + [f"{c} double" for c in FEATURE_COLUMNS]))
    model = IsolationForest(featureCols=FEATURE_COLUMNS, numTrees=50, maxSamples=64).fit(df)
    scored = model.transform(df)
    flagged = scored.where("anomaly = -1").count()
    assert abs(flagged - 0.01 * df.count()) <= 2
    worst = [r.log_id for r in scored.orderBy("anomaly_score").limit(3).collect()]
    assert sorted(worst) == [400, 401, 402]


def test_score_changes_are_those_of_rows_at_the_mean():
    forest = forest_from_nodes(TWO_TREES, 4)
    x = np.array([[1.0, 0.0], [6.0, 0.5], [9.0, 1.0], [-3.0, 0.7], [np.nan, np.inf]])
    at_mean = [np.where(np.arange(2) == feature, 0.0, x) for feature in range(2)]
    want = np.column_stack([raw_scores(forest, x) - raw_scores(forest, changed) for changed in at_mean])
    assert want.any() and np.array_equal(score_changes(forest, x), want)


def test_scoring_keeps_few_values_per_row_and_tree():
    trees, rows = 200, 2000
    forest = forest_from_nodes(pd.concat([TWO_TREES[TWO_TREES.tree_id == 1].assign(tree_id=t) for t in range(trees)]), 4)
    x = np.random.default_rng(1).normal(size=(rows, 2))
    tracemalloc.start()
    raw_scores(forest, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * 8 * trees * rows
