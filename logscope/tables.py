"""Reading the input tables of a tables folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .session import prepare_session


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; projections and filters applied
    later are pushed into the Parquet scan by Catalyst."""
    prepare_session(spark)
    return spark.read.parquet(table_path(tables_dir, name))
