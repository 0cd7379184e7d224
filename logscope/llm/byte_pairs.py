"""Byte-level BPE encoding and decoding of whole texts, given a tokenizer's rank file.

Pre-tokenisation needs no regular expression. Every code point is looked up in an
array of character classes; a small automaton reads the classes and says where a
piece begins. Each class is a function from automaton state to state, and functions
compose associatively, so the states before all characters come from a prefix scan
over blocks instead of a loop over characters. The pieces then go through pair
merging, whose results are cached, and every token's byte offset is kept: decoding
copies each token's bytes to its offset.

The pieces are those of the split pattern that rank files of this kind are used with:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Defined results: null and empty texts have no tokens and decode to no bytes; texts
of special tokens are ordinary text. Repeated rows get equal tokens, an empty table
gives an empty result. Only the text is read and the other columns stay as they are;
a column that has the name of a new one is replaced. Long texts are encoded in parts
cut at white space, so memory follows the longest run without any.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS_AT_ONCE = 500
PART_CHARS = 1 << 20
CACHED_PIECES = 1 << 18
CACHED_CHARS = 64
LONG_PIECE = 200

# Character classes. White space is told apart by what follows it, an apostrophe by
# the letters after it: they make a contraction of two or three characters.
LETTER, NUMBER, OTHER, SHORT, LONG, INNER_SPACE, LAST_BLANK, LAST_SPACE, END = range(9)

# Letters and numbers of Unicode 16, for Python versions that know an older one.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
# Code points with the property White_Space.
SPACES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, INNER_SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first: last + 1] = kind
    table[SPACES] = INNER_SPACE
    return table


# Automaton states: at a certain beginning; in a run of letters, numbers, others or
# white space; after a blank that joins the next run; one or two letters before a contraction's end.
FRESH, LETTERS, NUMBERS, OTHERS, SPACING, BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """Next state, and whether a piece begins at a character of class ``kind``."""
    if kind in (SHORT, LONG):  # no contraction if the apostrophe continues a piece
        return (OTHERS, False) if state in (OTHERS, BLANK) else (ONE_LEFT if kind == SHORT else TWO_LEFT, True)
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if kind in (LETTER, NUMBER, OTHER):
        run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}[kind]
        return run, state not in (run, BLANK)
    if kind == INNER_SPACE:
        return SPACING, state != SPACING
    return (BLANK if kind == LAST_BLANK else FRESH), True


STEP = np.array([[_step(s, k)[0] for s in range(8)] for k in range(9)], np.uint8)
BEGINS = np.array([[_step(s, k)[1] for s in range(8)] for k in range(9)])


def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of classes amount to, numbered.

    Returns each function's values, the number of every class's function and the
    table of compositions (first, then second).
    """
    functions = [tuple(range(8))]
    numbers = {functions[0]: 0}
    for f in functions:  # grows while it is read
        for step in STEP.tolist():
            g = tuple(step[s] for s in f)
            if g not in numbers:
                numbers[g] = len(functions)
                functions.append(g)
    then = [[numbers[tuple(g[s] for s in f)] for g in functions] for f in functions]
    return (np.array(functions, np.uint8), np.array([numbers[tuple(s)] for s in STEP.tolist()], np.uint16),
            np.array(then, np.uint16))


FUNCTION, OF_CLASS, THEN = _compositions()


def _scan(steps: np.ndarray) -> np.ndarray:
    """Composition of all functions before each position."""
    n = len(steps)
    if n <= 32:
        before = np.zeros(n, np.uint16)
        for i in range(1, n):
            before[i] = THEN[before[i - 1], steps[i - 1]]
        return before
    width = min(256, int(n ** 0.5))
    blocks = -(-n // width)
    padded = np.zeros(blocks * width, np.uint16)  # function 0 changes nothing
    padded[:n] = steps
    columns = np.ascontiguousarray(padded.reshape(blocks, width).T)
    within = np.zeros((width + 1, blocks), np.uint16)
    for i in range(width):
        within[i + 1] = THEN[within[i], columns[i]]
    return THEN[_scan(within[width])[None, :], within[:width]].T.reshape(-1)[:n]


def piece_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Positions where pieces begin; ``ends`` are positions that separate texts, pieces of their own."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_classes()[codes]
    kinds[ends] = END
    space, following = kinds == INNER_SPACE, np.append(kinds[1:], END)
    last = space & (following != INNER_SPACE) & (following != END)
    kinds[last] = np.where(codes[last] == 32, LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    if len(marks):
        after = np.append(codes, [0, 0]).astype(np.uint32)
        first, second = after[marks + 1], after[marks + 2]
        kinds[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
        pair = np.isin(first.astype(np.int64) << 32 | second, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        kinds[marks[pair]] = LONG
        kinds[ends] = END
    return np.flatnonzero(BEGINS[kinds, FUNCTION[_scan(OF_CLASS[kinds]), FRESH]])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    none = 1 << 32
    parts = [piece[i: i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i: i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of pairs, so that time does not grow with the square of the length."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the first byte of each part

    def candidate(a: int) -> tuple[int, int, int] | None:
        b = end[a]
        rank = ranks.get(piece[a: end[b]]) if b < n else None
        return None if rank is None else (rank, a, end[b])

    heap = [c for c in map(candidate, range(n)) if c]
    heapq.heapify(heap)
    while heap:
        _, a, z = heapq.heappop(heap)
        b = end[a]
        if b < 0 or b >= n or end[b] != z:  # one of the two parts has changed since
            continue
        end[a], end[b] = z, -1
        if z < n:
            before[z] = a
        for changed in (before[a], a):
            if changed >= 0 and (c := candidate(changed)):
                heapq.heappush(heap, c)
    tokens, a = [], 0
    while a < n:
        tokens.append(ranks[piece[a: end[a]]])
        a = end[a]
    return tokens


class BytePairs:
    """Encoder and decoder of one rank file; token ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces: dict[str, bytes] = {}
        size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __reduce__(self):
        return BytePairs, (self.ranks,)

    def piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            found = np.array(merge_pairs(piece.encode("utf-8", "replace"), self.ranks), "<u4").tobytes()
            if len(piece) <= CACHED_CHARS:
                if len(self.pieces) >= CACHED_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            for part in _parts(text):
                parts.append(part)
                owner.append(i)
        found: list[list[bytes]] = [[] for _ in texts]
        first = 0
        while first < len(parts):
            last, chars = first + 1, len(parts[first])
            while last < len(parts) and chars + len(parts[last]) <= PART_CHARS:
                chars += len(parts[last])
                last += 1
            for i, ids in zip(owner[first:last], self._encode_parts(parts[first:last])):
                found[i].append(ids)
            first = last
        return [b"".join(ids) for ids in found]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        text = "\n".join(parts) + "\n"
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = piece_starts(text, ends)
        stops = np.searchsorted(starts, ends)  # each end is a piece of its own
        places = starts.tolist()
        ids = [self.piece(text[a:b]) for a, b in zip(places, places[1:])]
        return [b"".join(ids[a:b]) for a, b in zip([0, *(stops[:-1] + 1).tolist()], stops.tolist())]

    def offsets(self, ids: bytes) -> bytes:
        """First byte of every token in the text's UTF-8 form, packed like the ids."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of all tokens, each at its offset."""
        tokens, begins = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        text = np.zeros(begins[-1] + self.lengths[tokens[-1]], np.uint8)
        for i in range(0, len(tokens), PART_CHARS):
            some = tokens[i: i + PART_CHARS]
            lengths = self.lengths[some]
            place = np.arange(begins[i], begins[i] + lengths.sum())
            text[place] = self.bytes[place + np.repeat(self.places[some] - begins[i: i + PART_CHARS], lengths)]
        return text.tobytes()


def _parts(text: str):
    """A text in parts of about ``PART_CHARS``, cut before white space that follows something else."""
    start, cut = 0, PART_CHARS
    while cut < len(text):
        if text[cut] in " \n" and character_classes()[ord(text[cut - 1])] != INNER_SPACE:
            yield text[start:cut]
            start, cut = cut, cut + PART_CHARS
        else:
            cut += 1
    yield text[start:]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with_columns(table: DataFrame, names: list[str], make: Callable[[pa.RecordBatch], list[list[bytes]]]) -> DataFrame:
    """``table`` with new binary columns, worked out for a few rows at a time to bound a task's memory."""
    old = table.columns
    kept = [i for i, name in enumerate(old) if name.lower() not in names]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                made = [pa.array(values, pa.binary()) for values in make(some.rename_columns(old))]
                yield pa.RecordBatch.from_arrays([*(some.column(i) for i in kept), *made], schema.names)

    # Numbered columns, as this way of passing rows to Python can't take every name.
    numbered = table.toDF(*(f"c{i}" for i in range(len(old))))
    schema = T.StructType([*(numbered.schema[i] for i in kept), *(T.StructField(n, T.BinaryType()) for n in names)])
    return numbered.mapInArrow(add, schema).toDF(*(old[i] for i in kept), *names)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` and ``offsets`` (packed 32-bit integers) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    def encode(rows: pa.RecordBatch) -> list[list[bytes]]:
        ids = shared.value.encode([t or "" for t in rows.column(text_col).to_pylist()])
        return [ids, [shared.value.offsets(i) for i in ids]]

    return _with_columns(docs, ["ids", "offsets"], encode)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: each row's bytes, put together again from ids and offsets."""
    shared = encoded.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    def decode(rows: pa.RecordBatch) -> list[list[bytes]]:
        pairs = zip(rows.column("ids").to_pylist(), rows.column("offsets").to_pylist())
        return [[shared.value.decode(i, o) for i, o in pairs]]

    return _with_columns(encoded, ["decoded"], decode)
