"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from logscope.llm.decontamination import find_contamination
from logscope.llm.language_id import fit_language_model, identify_language
from logscope.llm.line_dedup import dedup_lines
from logscope.llm.mixing import mix_sources
from logscope.llm.quality_classifier import score_quality
from logscope.llm.quality_rules import apply_quality_rules
from logscope.llm.repeated_spans import cut_repeated_spans
from logscope.llm.simhash import near_duplicate_groups
from logscope.llm.toxicity import score_toxicity
from logscope.llm.warc import archive_pages
from logscope.session import prepare_session


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """A fixed split of documents into ``n`` parts, to hold labelled rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every page after a round trip through WARC archives."""
    return archive_pages(_table(spark, tables_dir, "pages"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return apply_quality_rules(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the rows that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_language(docs, fit_language_model(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    found = score_toxicity(_table(spark, tables_dir, "documents"),
                           _table(spark, tables_dir, "labels").where(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    found = score_quality(_table(spark, tables_dir, "documents"),
                          _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones, and how many went."""
    return dedup_lines(_table(spark, tables_dir, "documents")).select("doc_id", "line_dedup.*", "text")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return cut_repeated_spans(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the bytes that they decode to.

    ``tokenizer_dir`` holds the rank file; the environment variable TOKENIZER_DIR names it by default.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
