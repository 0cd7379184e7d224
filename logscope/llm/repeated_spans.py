"""Cut out every byte that belongs to a long string occurring more than once.

Every string of ``span`` bytes is assigned to an anchor inside it: the place of its
smallest k-gram hash. Equal strings have equal anchors at equal offsets, so they can
only be found among strings whose anchor k-gram repeats. Neighbouring strings that
share an anchor are handled together as a run, which has two hashes: one of the bytes
that all of its strings contain, one of all its bytes.

* The common bytes occur once in the corpus: none of the strings repeats.
* All bytes occur again as a run: every string repeats.
* Otherwise one copy of the run is split into pieces of neighbouring strings, and
  undecided pieces into single strings, which are judged in the same way.

Splitting is needed only near the ends of repeated passages, so nearly all text is
settled with one small row per hundred bytes or so, and no text is compared pairwise.

Defined results: texts are UTF-8 bytes, a null text is empty; strings never cross
documents and are judged on the input. Rows with equal ids are copies of a document
and repeat each other. Rows without an id are left as they are. An empty table gives
an empty result. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import stage

SPAN_BYTES = 400
GRAM_BYTES = 100
PIECE = 16

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class TextHashes:
    """Hashes of any substrings of one text from prefix sums."""

    def __init__(self, data: bytes):
        values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
        self.size = len(data)
        self.prefix = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, self.size), out=self.prefix[1:])
        self.inverse = _powers(_INVERSE, self.size + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.prefix[ends] - self.prefix[starts]) * self.inverse[starts]
        return _mix(h)

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        n = self.size - length + 1
        return _mix((self.prefix[length:] - self.prefix[:n]) * self.inverse[:n])


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1: n])


def anchor_runs(data: bytes, span: int, gram: int) -> dict[str, np.ndarray] | None:
    """Runs of consecutive strings (first to last start) that share an anchor."""
    if len(data) < span:
        return None
    hashes = TextHashes(data)
    grams = hashes.all_of(gram)
    # The upper half of a hash decides; of equal ones the leftmost is the anchor.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(ranked, span - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    return _rows(hashes, first, last, anchors[first], grams[anchors[first]], span)


def _rows(hashes: TextHashes, first: np.ndarray, last: np.ndarray, at: np.ndarray, inner: np.ndarray, span: int
          ) -> dict[str, np.ndarray]:
    """Runs with starts ``first`` to ``last`` and their hashes; ``place`` packs first, last and anchor."""
    shape = ((last - first) << 10) | (at - first)
    whole = _mix(hashes.of(first, last + span) + shape.astype(np.uint64) * np.uint64(_BASE))
    return {"inner": inner.view(np.int64), "whole": whole.view(np.int64), "place": (first << 20) | shape}


def split_run(hashes: TextHashes, place: int, width: int, span: int) -> dict[str, np.ndarray]:
    """Pieces of at most ``width`` strings of a run, cut at fixed distances from its anchor."""
    start, end, at = place >> 20, (place >> 20) + ((place >> 10) & 1023), (place >> 20) + (place & 1023)
    piece = np.arange((at - end) // width, (at - start) // width + 1)
    first, last = np.maximum(start, at - piece * width - width + 1), np.minimum(end, at - piece * width)
    common = at - piece * width  # the strings of a whole piece share span - width + 1 bytes from here on
    inner = _mix(hashes.of(common, common + span - width + 1) + piece.astype(np.uint64) * np.uint64(_BASE))
    return _rows(hashes, first, last, np.full(len(piece), at), inner, span)


def _intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted half-open intervals with overlapping or touching ones joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def _frames(parts: Iterator[dict[str, np.ndarray]], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Frames of at least ``rows`` rows from the columns found in each text."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part["id"])
        if n >= rows:
            yield _stacked(held)
            held, n = [], 0
    if held:
        yield _stacked(held)


def _stacked(parts: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({k: np.concatenate([p[k] for p in parts]) for k in parts[0]})


def repeated_runs(docs: DataFrame, span: int, gram: int) -> DataFrame:
    """(id, place) of the runs whose strings all occur more than once; ``docs`` is (id, text)."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, inner long, whole long, place long, copies long"

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                found = anchor_runs((text or "").encode("utf-8", "surrogatepass"), span, gram)
                if found:
                    n = len(found["place"])
                    yield {"id": np.full(n, doc), **found, "copies": np.ones(n, np.int64)}

    rows = stage(docs.mapInPandas(lambda batches: _frames(anchored(batches)), schema), "runs")
    repeated = None
    for width in (PIECE, 1, None):
        groups = rows.groupBy("inner").agg(F.sum("copies").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        live = stage(rows.join(groups.where("n > 1").select("inner", F.expr("low <> high").alias("mixed")), "inner"), "live-runs")
        # One row per distinct run; the smallest id stands for all copies.
        classes = live.groupBy("inner", "whole", "mixed").agg(
            F.sum("copies").alias("n"), F.min("id").alias("first_id"), F.min_by("place", "id").alias("first_place"))
        settled = live.where("copies = 1").join(classes.where("n > 1").select("inner", "whole"), ["inner", "whole"], "left_semi"
                                                ).select("id", "place")
        repeated = settled if repeated is None else repeated.unionByName(settled)
        if width is None:
            return repeated
        by_doc = classes.where("mixed").groupBy(F.col("first_id").alias("id")).agg(
            F.collect_list(F.struct(F.col("first_place").alias("place"), F.col("n").alias("copies"))).alias("runs"))

        def split(batches: Iterator[pd.DataFrame], width: int = width) -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for doc, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
                    hashes = TextHashes((text or "").encode("utf-8", "surrogatepass"))
                    for run in runs:
                        found = split_run(hashes, run["place"], width, span)
                        n = len(found["place"])
                        yield {"id": np.full(n, doc), **found, "copies": np.full(n, run["copies"])}

        rows = stage(docs.join(by_doc, "id").mapInPandas(
            lambda batches, split=split: _frames(split(batches)), schema), "run-pieces")


def cut_repeated_spans(docs: DataFrame, span: int = SPAN_BYTES, gram: int = GRAM_BYTES, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): every text without its repeated strings.

    ``kept`` is binary, as a cut may fall inside a character.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = repeated_runs(texts.where("id is not null"), span, gram).groupBy("id").agg(
        F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch["id"], batch["text"], batch["places"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                if places is None or not len(places):
                    rows.append((doc, len(data), 0, 0, data))
                    continue
                places = np.asarray(places, np.int64)
                starts, ends = _intervals(places >> 20, (places >> 20) + ((places >> 10) & 1023) + span)
                kept = b"".join(data[a:b] for a, b in zip(np.append(0, ends), np.append(starts, len(data))))
                rows.append((doc, len(data), len(data) - len(kept), len(starts), kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(found, "id", "left").mapInPandas(
        cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
