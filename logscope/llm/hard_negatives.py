"""Hard negatives for contrastive training, found exactly behind an angular filter.

An anchor's positives are its nearest rows of the same label. For each of them the
anchor gets the nearest rows of other labels whose score lies in a window below the
positive's: near enough to teach something, not so near that they may be unlabelled
positives. Scores are inner products of vectors rounded down to integers.

Every row stores its angles to a few reference directions. By the triangle inequality
for angles, the angle between two vectors lies between the difference and the sum of
their angles to any direction, which bounds their cosine and, with their norms, their
score. Rows are searched in blocks of similar direction; a block meets only anchors
with a window that its bounds overlap, and the windows shrink as better rows are found.
How much this saves depends on how far the vectors cluster; the result does not.

Anchors are sent to all rows in groups of at most ``ANCHORS``, so no task and no
broadcast grows with their number.

Defined results: rows with a null id, label, vector or component, or one that is not
finite, take no part. Vectors that are shorter than others are filled up with zeros. Repeated
rows are rows of their own, but never partners of their copies. Equal scores go by
the smaller id. Positives below zero have no window. Scores must fit in 64 bits. An
empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.session import stage

REFERENCES = 16
ANCHORS = 16_384
BLOCK_ROWS = 512
PAIRS_AT_ONCE = 1 << 22
NONE = -(1 << 62)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating-point arithmetic where that is exact."""
    largest = int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * rows.shape[1]
    if largest < 1 << 53:
        return (rows.astype(float) @ anchors.astype(float).T).astype(np.int64)
    return rows @ anchors.T


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every unit vector of ``directions``; rows of zeros count as aligned."""
    norms = np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    cosines = rows @ directions.T / np.where(norms == 0, 1, norms)
    return np.where(norms == 0, 0, np.arccos(np.clip(cosines, -1, 1)))


@dataclass
class Anchors:
    """A group of anchors, and score windows that each belong to one of them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    owner: np.ndarray  # anchor of each window
    low: np.ndarray
    high: np.ndarray

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with rows of such angles and norms."""
        first, last = angles.min(axis=0), angles.max(axis=0)
        nearest = np.maximum(np.maximum(first - self.angles, self.angles - last), 0).max(axis=1, initial=0)
        least, most = first + self.angles, last + self.angles
        farthest = np.where(most <= np.pi, most, np.where(least >= np.pi, 2 * np.pi - least, np.pi))
        cosines = np.cos(nearest), np.cos(farthest.min(axis=1, initial=np.pi))
        slack = 1 + 1e-6 * self.norms * norms.max()  # more than rounding can add up to
        products = [self.norms[:, None] * np.array([norms.min(), norms.max()]) * c[:, None] for c in cosines]
        return products[1].min(axis=1) - slack, products[0].max(axis=1) + slack


class BestRows:
    """The ``size`` best rows of every window so far."""

    def __init__(self, windows: int, size: int):
        self.scores = np.full((windows, size), NONE, np.int64)
        self.ids = np.zeros((windows, size), np.int64)

    def add(self, window: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        size, touched = self.scores.shape[1], np.unique(window)
        window = np.concatenate([window, np.repeat(touched, size)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        row = np.concatenate([row, self.ids[touched].ravel()])
        order = np.lexsort((row, -score, window))
        window, score, row = window[order], score[order], row[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        best = place < size
        self.scores[window[best], place[best]] = score[best]
        self.ids[window[best], place[best]] = row[best]


def search_block(anchors: Anchors, best: BestRows, same_label: bool, ids: np.ndarray, labels: np.ndarray,
                 vectors: np.ndarray, angles: np.ndarray) -> int:
    """Add a block's rows to the windows they fall into; returns how many pairs were scored."""
    least, greatest = anchors.bounds(angles, np.linalg.norm(vectors.astype(float), axis=1))
    low = np.maximum(anchors.low, best.scores[:, -1])
    overlap = np.flatnonzero((greatest[anchors.owner] >= low) & (least[anchors.owner] <= anchors.high))
    scored = 0
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for some in (overlap[i: i + step] for i in range(0, len(overlap), step)):
        met, column = np.unique(anchors.owner[some], return_inverse=True)
        found = scores(vectors, anchors.vectors[met])
        scored += found.size
        fits = ((labels[:, None] == anchors.labels[met]) == same_label) & (ids[:, None] != anchors.ids[met])
        found = found[:, column]
        row, window = np.nonzero(fits[:, column] & (found >= low[some]) & (found <= anchors.high[some]))
        if len(row):
            best.add(some[window], found[row, window], ids[row])
    return scored


def _search(shared, same_label: bool, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's best rows for every window of the broadcast anchors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        if not len(anchors.owner):
            return
        best = BestRows(len(anchors.owner), size)
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            vectors, angles = _matrix(batch.column("vector")), _matrix(batch.column("angles"))
            nearest = angles.argmin(axis=1)
            order = np.lexsort((angles.min(axis=1), nearest))
            for some in (order[i: i + BLOCK_ROWS] for i in range(0, len(order), BLOCK_ROWS)):
                search_block(anchors, best, same_label, ids[some], labels[some], vectors[some], angles[some])
        window, place = np.nonzero(best.scores > NONE)
        for i in range(0, len(window), 1 << 16):
            w, p = window[i: i + (1 << 16)], place[i: i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(w), pa.array(best.ids[w, p]), pa.array(best.scores[w, p])],
                                             ["window", "id", "score"])

    return search


def _best(index: DataFrame, anchors: Anchors, same_label: bool, size: int) -> DataFrame:
    """(window, rank, id, score) of the best rows of all tasks."""
    shared = index.sparkSession.sparkContext.broadcast(anchors)
    found = index.select("id", "label", "vector", "angles").mapInArrow(
        _search(shared, same_label, size), "window long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _indexed(rows: DataFrame) -> DataFrame:
    """``rows`` with angles to reference directions, some of the rows themselves."""
    chosen = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(REFERENCES)
    directions = np.array([r.vector for r in chosen.select("vector").collect()], float)
    directions = directions / np.linalg.norm(directions, axis=1, keepdims=True) if len(directions) else None

    def add_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            angles = np.zeros((len(vectors), 1)) if directions is None else angles_to(vectors, directions)
            yield batch.append_column("angles", pa.array(list(angles), pa.list_(pa.float64())))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return stage(rows.mapInArrow(add_angles, f"{fields}, angles array<double>"), "vectors-with-angles")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for
    each anchor and each of its ``positives`` best rows of the same label the first
    ``negatives`` rows of other labels that score within ``window``, in per cent of the
    positive's score. Components are multiplied by ``scale`` and rounded down.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), is_anchor.alias("is_anchor"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    shortest, width, n_anchors = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.count_if("is_anchor")).first()
    if shortest != width:
        rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))
    index = _indexed(rows)
    groups = max(1, -(-n_anchors // ANCHORS))
    found = [_mine_group(index, index.where("is_anchor").where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group),
                         positives, negatives, window) for group in range(groups)]
    return reduce(DataFrame.unionByName, found if groups == 1 else [stage(f, "hard-negatives") for f in found])


def _mine_group(index: DataFrame, chosen: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    rows = chosen.dropDuplicates(["id"]).select("id", "label", "vector", "angles").toArrow().combine_chunks()
    columns = {c: rows.column(c).combine_chunks() for c in rows.column_names}
    n = rows.num_rows
    vectors = _matrix(columns["vector"]) if n else np.zeros((0, 0), np.int64)
    anchors = Anchors(columns["id"].to_numpy(), columns["label"].to_numpy(zero_copy_only=False), vectors,
                      np.linalg.norm(vectors.astype(float), axis=1), _matrix(columns["angles"]) if n else np.zeros((0, 0)),
                      np.arange(n), np.full(n, NONE + 1), np.full(n, -NONE))
    near = _best(index, anchors, True, positives).where("score >= 0").toArrow()
    score, (low, high) = near.column("score").to_numpy(), window
    anchors.owner = near.column("window").to_numpy()
    anchors.low, anchors.high = -(-low * score // 100), high * score // 100
    names = index.sparkSession.createDataFrame(pa.table({
        "window": np.arange(len(score)), "anchor_id": anchors.ids[anchors.owner], "positive_id": near.column("id"),
        "positive_score": score}))
    return _best(index, anchors, False, negatives).join(F.broadcast(names), "window").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
