"""Saved detectors: the standardiser, the forest nodes and the metadata of
each version, stored as three tables (forest_scaler, forest_nodes, forest_meta)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.enrich import FEATURE_COLUMNS
from ..operators.forest.model import Forest, forest_from_nodes
from ..session import hadoop_path
from ..tables import read_table

# A version's forest is collected to the driver and broadcast for scoring.
# It is refused beyond this many nodes (500 trees of depth 8 have at most
# 255,500), so an oversized or corrupt table cannot flood the driver.
MAX_FOREST_NODES = 5_000_000

NODE_COLUMNS = ["version", "tree_id", "node_id", "feature", "threshold", "left_id", "right_id",
                "depth", "n_samples"]


def forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forest_nodes").dropDuplicates(["version", "tree_id", "node_id"])


def forest_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forest_scaler").dropDuplicates(["version", "position"])


def forest_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forest_meta")


@dataclass
class Detector:
    version: int
    n_trees: int
    sample_size: int
    contamination: float
    offset: float
    means: np.ndarray
    scales: np.ndarray
    forest: Forest


def saved_versions(spark: SparkSession, model_dir: str) -> dict[int, str]:
    """Detector versions that training saved below ``model_dir``, each with its folder."""
    system, pattern = hadoop_path(spark, f"{model_dir}/*/forest_meta.parquet")
    found = {}
    for status in system.globStatus(pattern) or []:
        folder = status.getPath().getParent().toString()
        if not folder.rpartition("/")[2].startswith("_"):  # not a run that has yet to finish
            for row in forest_meta(spark, folder).select("version").distinct().collect():
                found[int(row["version"])] = folder
    return found


def latest_version(spark: SparkSession, tables_dir: str) -> int:
    row = forest_meta(spark, tables_dir).agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise ValueError("no saved detector in forest_meta")
    return int(row["v"])


def load_detector(spark: SparkSession, tables_dir: str, version: int | None = None) -> Detector:
    """Load one detector version (default: the greatest) for scoring.

    ``tables_dir`` holds the detector tables, or is a folder of saved models.
    """
    system, meta_table = hadoop_path(spark, f"{tables_dir}/forest_meta.parquet")
    if not system.exists(meta_table):
        saved = saved_versions(spark, tables_dir)
        version = version or max(saved, default=0)
        if version not in saved:
            raise ValueError(f"no saved detector version in {tables_dir}")
        tables_dir = saved[version]
    if version is None:
        version = latest_version(spark, tables_dir)
    meta = forest_meta(spark, tables_dir).where(F.col("version") == version).first()
    if meta is None:
        raise ValueError(f"detector version {version} is not in forest_meta")
    scaler = (forest_scaler(spark, tables_dir).where(F.col("version") == version)
              .orderBy("position").collect())
    if len(scaler) != len(FEATURE_COLUMNS):
        raise ValueError(f"detector version {version} has {len(scaler)} scaler rows, "
                         f"expected {len(FEATURE_COLUMNS)}")
    nodes = forest_nodes(spark, tables_dir).where(F.col("version") == version).drop("version")
    # At most one node past the limit is fetched, so an oversized table is
    # refused without being pulled to the driver.
    fetched = nodes.limit(MAX_FOREST_NODES + 1).toPandas()
    if len(fetched) > MAX_FOREST_NODES:
        raise ValueError(f"detector version {version} has more than {MAX_FOREST_NODES} nodes")
    forest = forest_from_nodes(fetched, int(meta["sample_size"]))
    return Detector(version=int(version), n_trees=int(meta["n_trees"]),
                    sample_size=int(meta["sample_size"]), contamination=float(meta["contamination"]),
                    offset=float(meta["offset"]),
                    means=np.array([r["mean"] for r in scaler], dtype=np.float64),
                    scales=np.array([r["scale"] for r in scaler], dtype=np.float64),
                    forest=forest)


def load_site_detectors(spark: SparkSession, tables_dir: str, most_nodes: int = MAX_FOREST_NODES
                        ) -> Iterator[dict[str, Detector]]:
    """Every site's own detector, the greatest version saved for exactly that site.

    They come in groups that have at most ``most_nodes`` nodes together, so that any
    number of sites can be scored with one group after another sent to the tasks.
    """
    meta = read_table(spark, tables_dir, "site_forest_meta").where(F.col("site").isNotNull())
    newest = {r["site"]: r for r in meta.orderBy("version").collect()}  # one short row per detector
    nodes = read_table(spark, tables_dir, "site_forest_nodes")
    sizes = {r["version"]: r["count"] for r in nodes.groupBy("version").count().collect()}
    groups, held = [], 0
    for site, row in sorted(newest.items()):
        size = sizes.get(row["version"], 0)
        if size > most_nodes:
            raise ValueError(f"the detector of {site} has more than {most_nodes} nodes")
        if not groups or held + size > most_nodes:
            groups.append([])
            held = 0
        groups[-1].append((site, row))
        held += size
    for group in groups:
        versions = [row["version"] for _, row in group]
        found = nodes.where(F.col("version").isin(versions)).toPandas()
        scalers = read_table(spark, tables_dir, "site_forest_scaler").where(F.col("version").isin(versions)).dropDuplicates(
            ["version", "position"]).orderBy("position").toPandas()
        detectors = {}
        for site, row in group:
            scaler = scalers[scalers["version"] == row["version"]]
            if len(scaler) != len(FEATURE_COLUMNS):
                raise ValueError(f"detector version {row['version']} of {site} has {len(scaler)} scaler rows")
            detectors[site] = Detector(
                int(row["version"]), int(row["n_trees"]), int(row["sample_size"]), float(row["contamination"]),
                float(row["offset"]), scaler["mean"].to_numpy(float), scaler["scale"].to_numpy(float),
                forest_from_nodes(found[found["version"] == row["version"]].drop(columns="version"), int(row["sample_size"])))
        yield detectors
