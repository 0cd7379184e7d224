"""Benchmark decontamination by winnowing.

Texts are cut into words and hashed in k-grams. Of every ``window_words``
consecutive words only the k-grams with the smallest hash are kept as
fingerprints, on both sides, so any shared span of that length shares a
fingerprint. Training and benchmark fingerprints are joined; around every hit the
complete windows are compared, which extends the hit to the full shared span.

Defined results: null texts have no words; a benchmark item shorter than a
window is one window of its own length, an item without words none. Repeated
benchmark rows count once by their id; an item without an id marks words but is
not listed. Rows of ``docs`` with the same id must be copies. Empty tables give
an empty result or no hits. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.joins import sized, without_ids
from logscope.session import stage

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Up to this many benchmark fingerprints (8 bytes each) are sent to the tasks, which
# then drop fingerprints that cannot join before they are written.
SENT_FINGERPRINTS = 1_000_000

# ASCII letters (lower-cased), digits and all non-ASCII bytes form words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of every word of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` word hashes; the length is part of the hash."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * _BASE + words[j: j + n]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions holding the smallest hash of any ``width`` consecutive ones (ties included)."""
    n = len(grams) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = grams[:n]
    for j in range(1, width):
        least = np.minimum(least, grams[j: j + n])
    chosen = np.zeros(len(grams), bool)
    for j in range(width):
        chosen[j: j + n] |= grams[j: j + n] == least
    return np.flatnonzero(chosen)


def _fingerprints(words: np.ndarray, lengths: list[int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(window length, gram positions, gram hashes) of the fingerprints for windows of each length."""
    found = []
    for length in lengths:
        k = min(GRAM_WORDS, length) if length == WINDOW_WORDS else length
        grams = gram_hashes(words, k)
        at = winnow(grams, length - k + 1)
        found.append((length, at, grams[at]))
    return found


def _benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, length, window hash, fingerprints of the item) per benchmark window."""

    @F.pandas_udf("array<struct<length:int,win:long>>")
    def windows(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = word_hashes(text)
            length = min(WINDOW_WORDS, len(words))
            hashes = np.unique(gram_hashes(words, length)) if length else []
            found.append([(length, int(h)) for h in np.asarray(hashes, np.uint64).view(np.int64)])
        return pd.Series(found)

    return benchmark.select(F.col(id_col).cast("string").alias("item"), F.explode(windows(F.col(text_col))).alias("w")
                            ).select("item", "w.*")


def _benchmark_fingerprints(benchmark: DataFrame, text_col: str) -> DataFrame:
    @F.pandas_udf("array<long>")
    def prints(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = word_hashes(text)
            lengths = [min(WINDOW_WORDS, len(words))] if len(words) else []
            found.append([int(h) for _, _, hashes in _fingerprints(words, lengths) for h in hashes.view(np.int64)])
        return pd.Series(found)

    return benchmark.select(F.explode(prints(F.col(text_col))).alias("fp")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       sent_fingerprints: int = SENT_FINGERPRINTS) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from.

    Returns (id, n_words, n_hit, items, contaminated); ``items`` is a sorted array
    of item ids as strings.
    """
    spark = docs.sparkSession
    windows = stage(_benchmark_windows(benchmark, item_col, item_text_col), "benchmark-windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())  # at most WINDOW_WORDS values
    wanted = stage(_benchmark_fingerprints(benchmark, item_text_col), "benchmark-fingerprints")
    known = None
    if wanted.count() <= sent_fingerprints:
        known = np.sort(wanted.toPandas()["fp"].to_numpy(np.int64)).view(np.int64)
    shared = spark.sparkContext.broadcast(known)

    @F.pandas_udf("n_words long, fps array<long>")
    def document_prints(texts: pd.Series) -> pd.DataFrame:
        keep, counts, found = shared.value, [], []
        for text in texts:
            words = word_hashes(text)
            prints = [hashes for _, _, hashes in _fingerprints(words, lengths)]
            fps = np.unique(np.concatenate(prints).view(np.int64)) if prints else np.zeros(0, np.int64)
            if keep is not None and len(fps):
                fps = fps[np.isin(fps, keep)] if len(keep) else fps[:0]
            counts.append(len(words))
            found.append(fps)
        return pd.DataFrame({"n_words": counts, "fps": found})

    prints = stage(docs.select(F.col(id_col).alias("id"), document_prints(F.col(text_col)).alias("p"))
                   .select("id", "p.*"), "document-fingerprints")
    shared_prints = prints.select("id", F.explode("fps").alias("fp")).join(wanted, "fp")
    candidates = sized(shared_prints.groupBy("id").agg(F.collect_set("fp").alias("hits")), "candidates", 200_000)

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """All complete windows of a text that hold one of its shared fingerprints."""
        for batch in batches:
            for doc, text, hits in zip(batch["id"], batch["body"], batch["hits"]):
                words = word_hashes(text)
                hits = np.asarray(hits, np.int64)
                for length, at, hashes in _fingerprints(words, lengths):
                    k = GRAM_WORDS if length == WINDOW_WORDS else length
                    at = at[np.isin(hashes.view(np.int64), hits)]
                    starts = np.unique((at[:, None] - np.arange(length - k + 1)).ravel())
                    full = gram_hashes(words, length).view(np.int64)
                    starts = starts[(starts >= 0) & (starts < len(full))]
                    if len(starts):
                        yield pd.DataFrame({"id": doc, "length": np.int32(length), "start": starts.astype(np.int64),
                                            "win": full[starts]})

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(candidates, "id")
    spans = texts.mapInPandas(extend, f"id {id_type}, length int, start long, win long")
    items = windows.groupBy("length", "win").agg(F.collect_set("item").alias("items"))
    matched = spans.join(items, ["length", "win"]).groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end")))["n"]
    return prints.select("id", "n_words").join(
        matched.select("id", covered.alias("n_hit"), "items"), "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark; rows without an id stay."""
    found = find_contamination(docs, benchmark, id_col, text_col, item_col, item_text_col)
    return without_ids(docs, found.where("contaminated"), id_col)
