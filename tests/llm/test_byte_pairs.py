"""Byte-level BPE against the tokenizer library, with a small rank file made up for the test."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from logscope.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MERGES = ["th", "the", " the", "re", "'re", "'s", "  ", "    ", "\n\n", "ll", "ab", "abab", "é", " é", "漢", "11", "!!", "aa"]


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    tokens = [bytes([b]) for b in range(256)] + [m.encode() for m in MERGES if len(m.encode()) > 1]
    path = tmp_path_factory.mktemp("tokens") / "small.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    return byte_pairs.read_ranks(str(path))


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    letters = "'strevmldhe  \n\t 　aé漢1²!.😀S\r\x00"
    made_up = ["".join(random.choice(letters) for _ in range(random.randint(0, 40))) for _ in range(3000)]
    return ["", " ", "'s", "''s", "  'll x", "x're're", "a  ", "ab" * 3000, " " * 900 + "\n", *made_up]


def expected(texts, ranks):
    library = tiktoken.Encoding("small", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [library.encode_ordinary(t) for t in texts]


def test_tokens_equal_the_librarys(texts, ranks):
    found = byte_pairs.BytePairs(ranks).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected(texts, ranks)


def test_long_texts_in_parts(texts, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 50)
    whole = "".join(texts)
    pairs = byte_pairs.BytePairs(ranks)
    ids = pairs.encode([whole, "", whole[:49]])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == expected([whole, "", whole[:49]], ranks)
    assert pairs.decode(ids[0], pairs.offsets(ids[0])) == whole.encode()


def test_every_character_is_classed_like_the_librarys(ranks):
    texts = ["".join(chr(c) for c in range(a, min(a + 4096, 0x110000)) if not 0xD800 <= c < 0xE000)
             for a in range(0, 0x110000, 4096)]
    found = byte_pairs.BytePairs(ranks).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected(texts, ranks)


def test_round_trip_of_a_table(spark, texts, ranks):
    rows = [(i, t, "x", 7) for i, t in enumerate([None, *texts, texts[20], texts[20]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, `a.b` int").repartition(3)
    encoded = byte_pairs.encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "a.b", "ids", "offsets"]
    found = byte_pairs.decode_tokens(encoded, ranks).collect()
    assert len(found) == len(rows)
    assert all(r.decoded.decode() == (r.text or "") and len(r.ids) == len(r.offsets) for r in found)
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(docs.limit(0), ranks), ranks).count() == 0
