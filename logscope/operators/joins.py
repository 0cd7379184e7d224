"""Attaching small, derived tables (bucket, endpoint and batch statistics) to
the request table.

The derived side is measured first (an aggregate over the columnar, staged
request table, so it reads only the few columns it needs). Only a side whose
rows take at most ``BROADCAST_BYTES``, long endpoints included, is broadcast; a larger one
(for example statistics of millions of distinct endpoints) falls back to a
shuffle join, where adaptive execution splits skewed keys such as a hot
endpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


BROADCAST_BYTES = 128 << 20
ROW_BYTES = 16  # kept per row beside its values


def _bytes(df: DataFrame) -> Column:
    """The memory that all rows of ``df`` take: text by its length, other values 8 bytes each."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    row = F.lit(ROW_BYTES + 8 * len(df.columns))
    for c in texts:
        row = row + F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0))
    return F.coalesce(F.sum(row), F.lit(0))


def attach(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
           label: str = "lookup", most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``small`` onto ``big`` by ``keys``, broadcasting it only when its
    measured size is within ``most_bytes``. ``label`` names the step in
    plans and logs."""
    if small.agg(_bytes(small)).first()[0] <= most_bytes:
        small = F.broadcast(small)
    return big.join(small, list(keys), how)


def attach_all(big: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]], how: str = "left",
               most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``attach`` for several derived tables, sizing all of them in a single
    Spark job (one total per table, combined into one row)."""
    if not lookups:
        return big
    counts = None
    for i, (small, _) in enumerate(lookups):
        c = small.agg(_bytes(small).alias(f"n{i}"))
        counts = c if counts is None else counts.crossJoin(c)
    sizes = counts.first()
    for i, (small, keys) in enumerate(lookups):
        side = F.broadcast(small) if sizes[f"n{i}"] <= most_bytes else small
        big = big.join(side, list(keys), how)
    return big
