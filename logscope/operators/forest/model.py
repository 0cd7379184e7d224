"""In-memory form of a forest for scoring: one row of node arrays per tree."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Euler-Mascheroni constant as used in the average path length c(m).
EULER_GAMMA = 0.5772156649

# Trees deeper than this cannot come from the growth rule (depth limit
# ceil(log2(psi)) for psi up to 2^30) and are refused before broadcasting.
MAX_SUPPORTED_DEPTH = 30


def average_path_length(m) -> np.ndarray:
    """c(m): average path length of an unsuccessful search in a binary search
    tree of m points; c(1) = 0, c(2) = 1."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    out = np.where(m == 2, 1.0, out)
    mb = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb, out)
    return out


@dataclass
class Forest:
    """Node arrays of shape (trees, nodes); leaves have feature -1."""

    tree_ids: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    depth: np.ndarray
    leaf_h: np.ndarray
    sample_size: int
    max_depth: int

    def to_parts(self) -> dict:
        """Plain arrays and numbers, for broadcasting."""
        return dict(self.__dict__)

    @classmethod
    def from_parts(cls, parts: dict) -> "Forest":
        return cls(**parts)

    @property
    def n_trees(self) -> int:
        return int(self.tree_ids.shape[0])

    @property
    def normaliser(self) -> float:
        return float(average_path_length(self.sample_size))


def forest_from_nodes(nodes: pd.DataFrame, sample_size: int) -> Forest:
    """Build the arrays from node rows (tree_id, node_id, feature, threshold,
    left_id, right_id, depth, n_samples)."""
    if nodes.empty:
        raise ValueError("the detector has no nodes")
    nodes = nodes.drop_duplicates(["tree_id", "node_id"])
    max_depth = int(nodes["depth"].max())
    if max_depth > MAX_SUPPORTED_DEPTH:
        raise ValueError(f"tree depth {max_depth} exceeds {MAX_SUPPORTED_DEPTH}")
    tree_ids = np.sort(nodes["tree_id"].unique()).astype(np.int64)
    t_index = np.searchsorted(tree_ids, nodes["tree_id"].to_numpy())
    width = int(nodes["node_id"].max()) + 1
    shape = (len(tree_ids), width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.full(shape, np.nan)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    depth = np.zeros(shape, dtype=np.int64)
    leaf_h = np.zeros(shape)
    nid = nodes["node_id"].to_numpy().astype(np.int64)
    # A node splits only when its feature and both children are present and
    # the children exist in the same tree; anything else is walked as a leaf.
    # A missing threshold compares false, so such a split always goes right.
    present = set(zip(nodes["tree_id"].to_numpy().tolist(), nid.tolist()))
    tid = nodes["tree_id"].to_numpy().tolist()
    lft = nodes["left_id"].to_numpy(dtype=object)
    rgt = nodes["right_id"].to_numpy(dtype=object)
    is_split = np.array([
        not pd.isna(f) and not pd.isna(a) and not pd.isna(b) and (t, int(a)) in present and (t, int(b)) in present
        for f, a, b, t in zip(nodes["feature"].to_numpy(dtype=object), lft, rgt, tid)], dtype=bool)
    feature[t_index[is_split], nid[is_split]] = nodes["feature"].to_numpy()[is_split].astype(np.int64)
    threshold[t_index, nid] = nodes["threshold"].to_numpy(dtype=np.float64, na_value=np.nan)
    left[t_index[is_split], nid[is_split]] = nodes["left_id"].to_numpy()[is_split].astype(np.int64)
    right[t_index[is_split], nid[is_split]] = nodes["right_id"].to_numpy()[is_split].astype(np.int64)
    d = nodes["depth"].to_numpy().astype(np.int64)
    depth[t_index, nid] = d
    leaf_h[t_index, nid] = d + average_path_length(nodes["n_samples"].to_numpy().astype(np.float64))
    return Forest(tree_ids, feature, threshold, left, right, depth, leaf_h, int(sample_size), max_depth)


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places that are known to exist, which need no check first."""
    return values.take(places, mode="clip")


class _Walk:
    """Follows the rows of the scaled matrix ``x`` (rows, features) down one tree after the other.

    The arrays of one tree and one column of values stay in the processor's cache.
    """

    def __init__(self, forest: Forest, x: np.ndarray) -> None:
        n, width = x.shape
        # A last column of zeros stands in for a feature at its mean.
        self.values, self.n, self.zeros = np.append(x.T.ravel(), np.zeros(n)), n, width * n
        leaf, own = forest.feature < 0, np.arange(forest.feature.shape[1])
        # Nodes are counted in twos: a row's next node stands at its node, plus 1 if it goes left.
        steps = [np.where(leaf, own, forest.right), np.where(leaf, own, forest.left)]
        self.next = 2 * np.stack(steps, axis=2).reshape(len(leaf), -1)
        self.column = np.repeat(np.where(leaf, 0, forest.feature) * n, 2, axis=1)
        self.threshold = np.repeat(forest.threshold, 2, axis=1)
        self.levels = forest.max_depth

    def leaves(self, tree: int, rows: np.ndarray, at_mean: int | None = None) -> np.ndarray:
        """The leaf of each of ``rows``, with the feature ``at_mean`` at its mean."""
        column, threshold, following = self.column[tree], self.threshold[tree], self.next[tree]
        if at_mean is not None:
            column = np.where(column == at_mean * self.n, self.zeros, column)
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(self.levels):
            node = _at(following, node + (_at(self.values, _at(column, node) + rows) <= _at(threshold, node)))
        return node >> 1

    def turned(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """A bit for each feature whose mean would turn a row elsewhere on its way."""
        column, threshold, following = self.column[tree], self.threshold[tree], self.next[tree]
        bit, mean_goes_left = np.left_shift(1, column // max(self.n, 1)), 0 <= threshold
        split = following[::2].repeat(2) != following[1::2].repeat(2)
        node, found = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        for _ in range(self.levels):
            left = _at(self.values, _at(column, node) + rows) <= _at(threshold, node)
            found |= np.where((left != _at(mean_goes_left, node)) & _at(split, node), _at(bit, node), 0)
            node = _at(following, node + left)
        return found


def walk(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Leaf node reached in every tree by every row of the scaled matrix
    ``x`` (rows, 12): an array of shape (rows, trees)."""
    way, rows = _Walk(forest, x), np.arange(len(x))
    return np.stack([way.leaves(t, rows) for t in range(forest.n_trees)], axis=1)


def _from_lengths(forest: Forest, lengths: np.ndarray) -> np.ndarray:
    """Raw scores from the path lengths (trees, rows)."""
    c = forest.normaliser
    if c == 0:
        return np.full(lengths.shape[1], 0.5)
    # A few rows at a time stay in the processor's cache while they are turned.
    means = [np.ascontiguousarray(lengths[:, i: i + 64].T).mean(axis=1) for i in range(0, max(lengths.shape[1], 1), 64)]
    return np.power(2.0, -np.concatenate(means) / c)


def _lengths(forest: Forest, way: _Walk) -> np.ndarray:
    found, rows = np.empty((forest.n_trees, way.n)), np.arange(way.n)
    for t in range(forest.n_trees):
        found[t] = _at(forest.leaf_h[t], way.leaves(t, rows))
    return found


def raw_scores(forest: Forest, x: np.ndarray) -> np.ndarray:
    """s = 2^(-mean path length / c(psi)) for each row; higher is more unusual."""
    return _from_lengths(forest, _lengths(forest, _Walk(forest, x)))


def score_changes(forest: Forest, x: np.ndarray) -> np.ndarray:
    """For each row and feature: how much lower the raw score is with that feature at its mean.

    A row is only followed again in the trees where the mean turns it elsewhere.
    """
    way, rows = _Walk(forest, x), np.arange(len(x))
    lengths = _lengths(forest, way)
    turned = np.stack([way.turned(t, rows) for t in range(forest.n_trees)])
    own, found = _from_lengths(forest, lengths), np.empty(x.shape)
    for feature in range(x.shape[1]):
        changed = lengths.copy()
        for t in range(forest.n_trees):
            again = np.flatnonzero(turned[t] & (1 << feature))
            changed[t, again] = forest.leaf_h[t][way.leaves(t, again, feature)]
        found[:, feature] = own - _from_lengths(forest, changed)
    return found


def forest_depth_limit(psi: int) -> int:
    """Depth limit ceil(log2(max(psi, 2)))."""
    return int(math.ceil(math.log2(max(psi, 2))))
