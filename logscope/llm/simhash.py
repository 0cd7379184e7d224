"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints are
cut into segments; two fingerprints within ``max_bits`` differing bits agree on
some segment up to a small radius, so each fingerprint looks up the small Hamming
ball around each of its segments in a table of all segments and verifies the
complete distance of what it finds.

Defined results: null and word-free texts have fingerprint zero and are linked
like any other; a text shorter than a shingle is one shingle. Repeated rows get
the same group. An empty table gives an empty result. Only the id and the text
are read, so other columns may have any name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.joins import without_ids
from logscope.session import stage

SEED = 42
SEGMENT_BITS = 32
SEGMENTS = 64 // SEGMENT_BITS
HOT_SEGMENT = 1_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles (XXH64 of their UTF-8 bytes)."""
    # bytes.lower() changes A-Z only, and bytes.split() cuts at ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):  # bounds the memory of very long texts
        stop = min(n, start + (1 << 16))
        parts = [words[start + k: stop + k] for k in range(min(shingle_words, len(words)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*parts)),
                             np.uint64, stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fp) for every row; ``fp`` is the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fp"))


def _segment_value(fp: str, segment: int):
    return F.shiftrightunsigned(F.col(fp), segment * SEGMENT_BITS).bitwiseAND(2 ** SEGMENT_BITS - 1)


def _flipped_up(value, bits: int):
    """All values got by setting one clear bit. Of two values one bit apart, exactly
    one reaches the other this way, so every such pair is found once."""
    single = F.array(*[F.lit(1 << b) for b in range(bits)])
    return F.transform(F.filter(single, lambda bit: value.bitwiseAND(bit) == 0), lambda bit: value.bitwiseOR(bit))


def hamming_links(classes: DataFrame, max_bits: int = 2, hot_segment: int = HOT_SEGMENT) -> DataFrame:
    """(a, b) class ids of distinct fingerprints at most ``max_bits`` (0 to 3) bits apart.

    ``classes`` holds (fp, rep), one row per distinct fingerprint. Two fingerprints
    within three bits differ by at most one bit in one of their two segments. Where
    more than ``hot_segment`` fingerprints share a segment, comparing them pairwise
    would grow with the square of their number; those look up the ball around their
    complete fingerprint instead, which finds links and nothing else.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with balls of one bit cover distances of 0 to 3 bits")
    table = classes.select("fp", "rep", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), _segment_value("fp", s).alias("key")) for s in range(SEGMENTS)
    ])).alias("entry")).select("fp", "rep", "entry.*")
    hot = table.groupBy("segment", "key").count().where(F.col("count") > hot_segment).select("segment", "key")
    other = table.join(hot, ["segment", "key"], "left_anti").select(
        "segment", "key", F.col("fp").alias("other_fp"), F.col("rep").alias("b"))
    ball = table.select("segment", "fp", "rep", F.explode(F.concat(
        F.array("key"), _flipped_up(F.col("key"), SEGMENT_BITS))).alias("key"))
    near = ball.join(other, ["segment", "key"]).where(
        (F.col("fp") != F.col("other_fp"))
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other_fp"))) <= max_bits))
    links = near.select(F.col("rep").alias("a"), "b")

    crowded = stage(table.join(hot, ["segment", "key"], "left_semi").select("fp", "rep").distinct(), "crowded")
    reach = crowded.select("rep", "fp", F.lit(-1).alias("last"))
    masks = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    for _ in range(max_bits):
        # Bits are flipped in ascending order, so every fingerprint of the ball is made once.
        reach = reach.select("rep", F.col("fp").alias("from_fp"), "last", F.posexplode(masks).alias("bit", "mask")).where(
            "bit > last").select("rep", F.col("from_fp").bitwiseXOR(F.col("mask")).alias("fp"), F.col("bit").alias("last"))
        links = links.unionByName(reach.join(classes.select("fp", F.col("rep").alias("b")), "fp")
                                  .select(F.col("rep").alias("a"), "b"))
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest id reachable over links of at most ``max_bits`` differing bits.
    """
    prints = stage(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = stage(prints.groupBy("fp").agg(F.min(id_col).alias("rep")), "classes")
    found = connected_components(hamming_links(classes, max_bits))
    grouped = classes.join(found, classes["rep"] == found["node"], "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(grouped, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of every group stays.

    An id that occurs in several rows keeps one of them. Rows without an id are
    never removed.
    """
    groups = stage(near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col), "groups")
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    kept = without_ids(docs, groups.where(F.col(id_col) != F.col("component_id")), id_col)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").unionByName(
        kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(docs.columns)
