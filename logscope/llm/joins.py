"""Joins of wide document rows with short lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import stage

SENT_ROWS = 2_000_000


def sized(narrow: DataFrame, label: str, sent_rows: int = SENT_ROWS) -> DataFrame:
    """``narrow`` written out, and marked to be sent to every task if it has at most ``sent_rows`` rows.

    For tables of a few numbers per row; a longer one is joined by a shuffle. The
    check comes first because a shuffle of the documents' texts costs far more than
    counting a narrow table.
    """
    written = stage(narrow, label)
    return F.broadcast(written) if written.count() <= sent_rows else written


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``; rows without an id stay."""
    return docs.join(sized(ids.select(id_col).distinct(), "removed-ids"), id_col, "left_anti").select(docs.columns)
