"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all rows of a smaller one.

    A row is taken when a hash of its id falls below its label's share, so the
    sample needs only the label counts, no sort, and is the same on every run.
    Rows without a label or an id are left out.
    """
    labelled = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    counts = labelled.groupBy(label_col).count().collect()
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000))
    share = F.lit(0)
    for row in counts:
        share = F.when(F.col(label_col) == row[0], F.lit(-(-per_label * 1_000_000 // row[1]))).otherwise(share)
    return labelled.where(draw < share)
