"""Isolation forest on Spark: standardiser, per-tree sampling, tree growth,
scoring and calibration.

Trees are grown in parallel (one group per tree) and scored with the whole
forest broadcast to every task as NumPy arrays, walking all trees one level at
a time over Arrow batches.
"""

from .model import Forest, average_path_length, forest_from_nodes
from .score import leaf_assignments, score

__all__ = ["Forest", "average_path_length", "forest_from_nodes", "leaf_assignments", "score",
           ]
