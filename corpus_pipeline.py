"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with
the columns of the documents table; the last one adds each document's place in the
training mixture. A stage's result is written as Parquet in the shared checkpoint
folder and read back as the next stage's input, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.decontamination import drop_contaminated
from logscope.llm.line_dedup import dedup_lines
from logscope.llm.mixing import mix_sources
from logscope.llm.simhash import drop_near_duplicates
from logscope.llm.toxicity import drop_toxic
from logscope.session import prepare_session, stage


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic, judged by the labelled ones."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat earlier lines of the corpus."""
    return dedup_lines(docs).drop("line_dedup").withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in a mixture that lifts small sources."""
    # Rows without an id are numbered once, so that each finds its own place again.
    unnamed = stage(docs.where("doc_id is null").withColumn("__row", F.monotonically_increasing_id()), "rows-without-id")
    keyed = docs.where("doc_id is not null").withColumn("__row", F.lit(None).cast("long")).unionByName(
        unnamed).withColumn("__key", F.struct("doc_id", "__row"))
    places = mix_sources(keyed, id_col="__key").select("__key", "slot", "place", "on_target")
    return keyed.join(places, "__key", "left").select(*docs.columns, "slot", "place", "on_target")


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = prepare_session(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
