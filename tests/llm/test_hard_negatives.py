"""Hard negatives against scoring all pairs, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import hard_negatives


def expected(rows, anchors):
    rows = {i: (label, [math.floor(256 * x) for x in v] + [0] * (8 - len(v))) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & rows.keys():
        label, vector = rows[a]
        near = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [n for n in near if n[2] == label][:5]:
            fitting = [n for n in near if n[2] != label and 30 * -p <= 100 * -n[0] <= 90 * -p][:10]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Clusters, a third of the rows equal, zeros, short vectors, and rows that take no part."""
    random.seed(6)
    centres = [[random.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    made_up = [[c + random.gauss(0, 0.3) for c in random.choice(centres)] for _ in range(400)]
    made_up += [centres[0]] * 200 + [[0.0] * 8, [1.0, 2.0], [], None, [math.nan] * 8, [1.0, None], [math.inf] + [0.0] * 7]
    random.shuffle(made_up)
    return [(i, v, None if i % 97 == 5 else i % 3, 1.0) for i, v in enumerate(made_up)]


@pytest.mark.parametrize("group", [16_384, 10])
def test_matches_scoring_all_pairs(spark, rows, monkeypatch, group):
    monkeypatch.setattr(hard_negatives, "ANCHORS", group)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, angles double").repartition(4)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, set(range(0, len(rows), 20)))


def test_no_rows_and_no_anchors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, angles double")
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_blocks_out_of_reach_are_not_scored():
    """Anchors whose windows a block's bounds miss cost no scores."""
    vectors = np.array([[256, 0]] * 50 + [[0, 256]] * 50)
    angles = hard_negatives.angles_to(vectors, np.array([[1.0, 0.0]]))
    anchors = hard_negatives.Anchors(np.array([-1]), np.array([0]), vectors[:1], np.array([256.0]), angles[:1],
                                     np.array([0]), np.array([30_000]), np.array([60_000]))
    best = hard_negatives.BestRows(1, 3)
    ids, labels = np.arange(100), np.ones(100, int)
    for block in (slice(0, 50), slice(50, 100)):
        assert hard_negatives.search_block(anchors, best, False, ids[block], labels[block], vectors[block],
                                           angles[block]) == 0
    anchors.high[:] = 65_536
    assert hard_negatives.search_block(anchors, best, False, ids[:50], labels[:50], vectors[:50], angles[:50]) == 50
    assert best.ids.tolist() == [[0, 1, 2]]
