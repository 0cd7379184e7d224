"""Scoring requests with a broadcast forest over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from .model import Forest, raw_scores, score_changes, walk

# Rows walked through the forest at once inside a task; bounds the size of the
# (rows x trees) work arrays.
CHUNK_ROWS = 8192

# Smaller changes of a score come from rounding.
SMALLEST_EFFECT = 1e-12


def _matrix(batch: pa.RecordBatch, features: Sequence[str], means: np.ndarray,
            scales: np.ndarray) -> np.ndarray:
    cols = []
    for name in features:
        arr = batch.column(batch.schema.get_field_index(name))
        arr = pc.fill_null(arr.cast(pa.float64()), 0.0)
        cols.append(arr.to_numpy(zero_copy_only=False))
    x = np.column_stack(cols) if cols else np.zeros((batch.num_rows, 0))
    return (x - means) / scales


def _feature_row(features: Sequence[str]) -> Column:
    """The features as one value, so that nothing else of a row is sent to Python."""
    return F.struct(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f{i}") for i, c in enumerate(features)])


def _in_chunks(rows: pd.DataFrame, evaluate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    x = rows.to_numpy(np.float64)
    return np.concatenate([evaluate(x[i: i + CHUNK_ROWS]) for i in range(0, max(len(x), 1), CHUNK_ROWS)])


def score(df: DataFrame, forest: Forest, means: Sequence[float], scales: Sequence[float],
          offset: float, features: Sequence[str], raw_column: str | None = None) -> DataFrame:
    """Append ``anomaly_score`` (= -s - offset; lower is more unusual) and
    ``anomaly`` (-1 when the score is below 0, else 1) to every row.

    Null features count as 0. With ``raw_column`` the raw score s is kept too.
    The forest is shipped once per executor as a broadcast variable.
    """
    shipped = df.sparkSession.sparkContext.broadcast(
        (forest.to_parts(), np.asarray(means, dtype=np.float64), np.asarray(scales, dtype=np.float64)))

    @F.pandas_udf("double")
    def raw_score(rows: pd.DataFrame) -> pd.Series:
        parts, mu, sd = shipped.value
        model = Forest.from_parts(parts)
        return pd.Series(_in_chunks(rows, lambda x: raw_scores(model, (x - mu) / sd)))

    scored = df.withColumn("_raw_score", _once(raw_score)(_feature_row(features)))
    return with_labels(scored, F.lit(float(offset)), raw_column)


def _once(evaluate: Callable[..., Column]) -> Callable[..., Column]:
    """Work out each row a single time.

    Spark copies a deterministic function into every filter on its result, and would walk the forest again there.
    """
    return evaluate.asNondeterministic()


def with_labels(scored: DataFrame, offset: Column, raw_column: str | None = None) -> DataFrame:
    """Replace ``_raw_score`` by the score and label that ``offset`` gives."""
    shifted = -F.col("_raw_score") - offset
    scored = scored.withColumns({"anomaly_score": shifted, "anomaly": F.when(shifted < 0, -1).otherwise(1)})
    return scored.withColumnRenamed("_raw_score", raw_column) if raw_column else scored.drop("_raw_score")


def leaf_assignments(df: DataFrame, forest: Forest, means: Sequence[float], scales: Sequence[float],
                     features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per (request, tree): ``tree_id``, ``leaf_id``, ``depth`` and the
    path length ``h`` = depth + c(leaf size) of the leaf the request reaches."""
    spark = df.sparkSession
    shipped = spark.sparkContext.broadcast((forest.to_parts(), np.asarray(means, dtype=np.float64),
                                            np.asarray(scales, dtype=np.float64)))
    key_names = list(keys)
    feature_names = list(features)
    key_fields = [df.schema[k] for k in key_names]
    schema = StructType(key_fields + [StructField("tree_id", IntegerType()), StructField("leaf_id", IntegerType()),
                                      StructField("depth", IntegerType()), StructField("h", DoubleType())])

    def run(batches):
        parts, mu, sd = shipped.value
        model = Forest.from_parts(parts)
        trees = np.arange(model.n_trees)[None, :]
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                if part.num_rows == 0:
                    continue
                node = walk(model, _matrix(part, feature_names, mu, sd))
                n, t = node.shape
                rows = np.repeat(np.arange(n), t)
                arrays = [pc.take(part.column(part.schema.get_field_index(k)), pa.array(rows)) for k in key_names]
                arrays += [pa.array(np.tile(model.tree_ids, n).astype(np.int32)),
                           pa.array(node.reshape(-1).astype(np.int32)),
                           pa.array(model.depth[trees, node].reshape(-1).astype(np.int32)),
                           pa.array(model.leaf_h[trees, node].reshape(-1))]
                names = key_names + ["tree_id", "leaf_id", "depth", "h"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.select(*key_names, *feature_names).mapInArrow(run, schema)


Scorer = tuple[Forest, Sequence[float], Sequence[float]]  # a forest with the means and scales of its features


def _by_group(df: DataFrame, scorers: dict[str, Scorer], returns: str, width: int,
              evaluate: Callable[[Forest, np.ndarray], np.ndarray]) -> Callable[[Column, Column], Column]:
    """A column function that evaluates each row's scaled features with its group's forest.

    Rows of a group without a forest get NaN.
    """
    shipped = df.sparkSession.sparkContext.broadcast(
        {k: (f.to_parts(), np.asarray(m, float), np.asarray(s, float)) for k, (f, m, s) in scorers.items()})

    @F.pandas_udf(returns)
    def run(groups: pd.Series, rows: pd.DataFrame) -> pd.Series:
        found = np.full((len(rows), width), np.nan)
        for key in set(groups) & shipped.value.keys():
            parts, mu, sd = shipped.value[key]
            model, chosen = Forest.from_parts(parts), (groups == key).to_numpy()
            found[chosen] = _in_chunks(rows[chosen], lambda x: evaluate(model, (x - mu) / sd).reshape(-1, width))
        return pd.Series(found[:, 0] if width == 1 else list(found))

    return _once(run)


def raw_scores_by_group(df: DataFrame, scorers: dict[str, Scorer], features: Sequence[str], group: str,
                        out_column: str = "s") -> DataFrame:
    """Append the raw score s of each row from its group's forest; null for groups without one."""
    run = _by_group(df, scorers, "double", 1, raw_scores)
    return df.withColumn(out_column, F.nanvl(run(F.col(group), _feature_row(features)), F.lit(None).cast("double")))


def effects_by_group(df: DataFrame, scorers: dict[str, Scorer], features: Sequence[str], group: str,
                     out_column: str = "effects") -> DataFrame:
    """Append, for every feature, how much higher the anomaly score would be with that feature at its mean."""

    def effects(forest: Forest, x: np.ndarray) -> np.ndarray:
        found = score_changes(forest, x)
        return np.where(np.abs(found) < SMALLEST_EFFECT, 0.0, found)

    run = _by_group(df, scorers, "array<double>", len(features), effects)
    return df.withColumn(out_column, run(F.col(group), _feature_row(features)))
