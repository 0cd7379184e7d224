"""Corpus operators against brute-force versions on small tables made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from logscope.llm import (decontamination, language_id, line_dedup, mixing, quality_classifier, quality_rules,
                          repeated_spans, simhash, toxicity, warc)

random.seed(5)
WORDS = ["".join(random.choice("abcdefghijklmnoprstu") for _ in range(random.randint(1, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) + random.choice(["", "", "", ".\n", ","]) for _ in range(n))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        i = random.randrange(len(chars))
        random.choice([lambda: chars.insert(i, "é"), lambda: chars.pop(i), lambda: chars.__setitem__(i, "x")])()
    return "".join(chars)


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with copies, near copies, shared passages, nulls, empty and long texts; columns with clashing names."""
    shared = prose(120)
    texts = [None, "", " \t\n", "One", "a b", "É à ü", "x" * 3000, prose(6000)]
    texts += [prose(random.randint(1, 200)) for _ in range(40)]
    texts += [texts[20]] * 4 + [texts[21] + " tail"] + [prose(30) + shared + prose(20) for _ in range(4)]
    texts += ["the same passage of eight words is here again " * 5]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, fp int, n_words int").repartition(3)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts_of(corpus):
    return {r.doc_id: r.text for r in corpus.collect()}


def test_simhash_groups_match_pairwise_comparison(corpus):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts_of(corpus).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = rows_of(simhash.near_duplicate_groups(corpus))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {
        i: (prints[i], group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(corpus.unionByName(corpus))
    assert kept.columns == corpus.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("hot", [0, 1_000])
def test_hamming_links_are_complete_for_crowded_segments(spark, hot):
    base = random.getrandbits(64)
    values = {base} | {base ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(60)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    classes = spark.createDataFrame(list(zip(signed, range(len(signed)))), "fp long, rep long")
    links = {tuple(sorted(r)) for r in simhash.hamming_links(classes, 2, hot_segment=hot).collect()}
    mask = (1 << 64) - 1
    assert links == {(i, j) for i in range(len(signed)) for j in range(i + 1, len(signed))
                     if ((signed[i] ^ signed[j]) & mask).bit_count() <= 2}


def test_repeated_spans_match_brute_force(corpus):
    span = 60
    data = {i: (t or "").encode() for i, t in texts_of(corpus).items()}
    seen = collections.Counter(b[p:p + span] for b in data.values() for p in range(len(b) - span + 1))
    found = rows_of(repeated_spans.cut_repeated_spans(corpus, span=span, gram=20))
    for i, b in data.items():
        covered = set()
        for p in range(len(b) - span + 1):
            if seen[b[p:p + span]] > 1:
                covered.update(range(p, p + span))
        assert bytes(found[i].kept) == bytes(c for k, c in enumerate(b) if k not in covered)
        assert found[i].n_removed == len(covered)
        assert found[i].n_spans == sum(1 for k in covered if k - 1 not in covered)


def test_quality_measures_match_plain_python(corpus):
    found = rows_of(quality_rules.apply_quality_rules(corpus))
    for i, text in texts_of(corpus).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_contamination_matches_window_comparison(spark, corpus):
    texts = texts_of(corpus)
    long = texts[7].split()
    items = [("1", " ".join(long[50:75])), ("2", " ".join(long[60:66])), ("3", None), ("4", prose(20)), ("5", "ONE"),
             ("6", " ".join(long[50:75]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = cut(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(item)
    for sent in (0, 1_000_000):
        found = rows_of(decontamination.find_contamination(corpus, benchmark, sent_fingerprints=sent))
        for i, text in texts.items():
            words, hit, hits = cut(text), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        hits |= owners
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(hits))


def test_near_lines_match_pairwise_distance(spark):
    base = [" ".join(random.choice(WORDS) for _ in range(5))[:30] for _ in range(40)]
    lines = list(dict.fromkeys(x for b in base for x in [b, *(changed(b, random.randint(0, 3)) for _ in range(4))]
                               if x.strip()))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.clean_lines(docs, max_edits=2, min_chars=12).collect()}
    assert found == {i for i, a in enumerate(lines) if len(a) >= 12 and any(
        len(b) >= 12 and edit_distance(a, b) <= 2 for b in lines[:i])}


def test_line_dedup_keeps_first_occurrences(spark):
    rows = [(1, "a\n\nb\na"), (2, "b\nc"), (3, None), (None, "a"), (4, "a"), (5, "")]
    found = rows_of(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.text for i, r in found.items()} == {1: "a\n\nb", 2: "c", 3: None, None: "a", 4: "", 5: ""}


def test_mixture_stays_within_one_block_of_target_weights(corpus):
    many = {str(i): 1.0 for i in range(199)} | {"large": 21.0}
    for weights in [{"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}, many] + [
            {str(i): random.random() + 0.01 for i in range(random.randint(1, 20))} for _ in range(20)]:
        total = sum(weights.values())
        slots = mixing.timetable(mixing.exact_shares(weights), {s: int(10_000 * w / total) for s, w in weights.items()})
        assert len({now for x in slots.values() for now in x}) == sum(map(len, slots.values()))
        for s, w in weights.items():  # the share is furthest off just before and just after a block
            assert all(abs(n - now * w / total) < 1 + 1e-9 and abs(n + 1 - (now + 1) * w / total) < 1 + 1e-9
                       for n, now in enumerate(slots[s]))
    placed = mixing.mix_sources(corpus, block_chars=500).collect()
    assert sorted(r.doc_id for r in placed) == sorted(texts_of(corpus))
    blocks = {(r.source, r.block, r.slot) for r in placed}
    assert len({slot for _, _, slot in blocks}) == len(blocks)  # no slot holds two blocks


def test_documents_without_an_id_have_places_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a" * 9, "s"), (1, "a" * 9, "s"), (None, "b" * 9, "s"), (None, "c" * 9, "t"),
                                  (None, "c" * 9, "t")], "doc_id long, text string, source string")
    placed = mixing.mix_sources(docs, block_chars=9).collect()
    assert sorted(str(r.doc_id) for r in placed) == ["1", "None", "None", "None"]
    assert len({r.slot for r in placed}) == 4
    mixed = corpus_pipeline.mixing(spark, docs, "").collect()
    assert len(mixed) == 5 and len({(r.source, r.place) for r in mixed}) == 4
    assert all(r.slot is not None for r in mixed)


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "short", "short", "é" * 80, "é" * 80, "é" * 80, "<p>" + prose(3000), "\x1f\x8b\x08" * 50]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x.example/ü?{i}\n", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, id string").repartition(2)
    for split in (97, 1 << 20):  # records start in other tasks' ranges
        found = rows_of(warc.archive_pages(pages, f"file://{tmp_path}/{split}", split_bytes=split), "page_id")
        for i, h in enumerate(html):
            body = (h or "").encode()
            first = html.index(h)
            revisit = len(body) >= 100 and first != i
            assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
            assert (found[i].record_type, found[i].refers_to) == (
                ("revisit", first) if revisit else ("response", None))


def test_learned_operators_on_held_out_texts(spark):
    """Made-up languages, insults and junk with clear signals; half of the rows are held out."""
    kinds = {"en": "the of and thing with", "fr": "les des dans vous être", "de": "der und nicht schön über"}
    rows = []
    for i in range(240):
        lang = list(kinds)[i % 3]
        words = [random.choice(kinds[lang].split() + WORDS[:40]) for _ in range(random.randint(15, 90))]
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            words[3:3] = ["vilefool", "rottenscum"]
        rows.append((i, " ".join(w + ("" if good else "$$%") for w in words), lang, toxic, good))
    rows += [(900, None, "en", 1, 1), (901, "", None, None, None), (902, "12 34", "fr", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    train, truth = docs.where("doc_id % 2 = 0"), {r[0]: r for r in rows}
    lang = rows_of(language_id.identify_language(docs, language_id.fit_language_model(train)))
    toxic = rows_of(toxicity.score_toxicity(docs, train))
    good = rows_of(quality_classifier.score_quality(docs, train))
    held_out = [i for i in truth if i < 900 and i % 2]
    right = lambda test: sum(map(test, held_out)) / len(held_out)
    assert right(lambda i: lang[i].lang_pred == truth[i][2]) > 0.95
    assert right(lambda i: (toxic[i].score >= 0.7) == bool(truth[i][3])) > 0.95
    assert right(lambda i: (good[i].score >= 0.5) == bool(truth[i][4])) > 0.95
    assert [lang[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= s[i].score <= 1 for s in (lang, toxic, good) for i in truth)


def test_rare_insults_and_common_words_count_as_evidence(spark):
    """Made-up insults, each in few of the examples; the other texts have words of their own but no insults."""
    insults = [f"scum{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    rows = [(i, " ".join(random.sample(WORDS, 12) + (random.sample(insults, 6) if i % 2 else [])), i % 2)
            for i in range(300)]
    rows += [(1000 + i, " ".join(random.sample(WORDS, 12) + (random.sample(insults, 6) if i % 2 else [])), None)
             for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = rows_of(toxicity.score_toxicity(docs, docs.where("toxic is not null")))
    assert sum((found[1000 + i].score >= 0.7) == bool(i % 2) for i in range(60)) >= 57
    assert all(len(r.evidence) == 3 for r in found.values())


def test_nearest_examples_equal_full_search():
    rng = np.random.default_rng(1)
    vectors = []
    for _ in range(700):
        words = np.unique(np.minimum(rng.geometric(0.15, rng.integers(1, 6)), 30) - 1)  # common and rare ones
        weights = rng.random(len(words))
        vectors.append((words, weights / np.linalg.norm(weights)))
    index, dense = toxicity.ExampleIndex(vectors, 30), np.zeros((700, 30))
    for i, (w, x) in enumerate(vectors):
        dense[i, w] = x
    assert 0 < (index.row >= 0).sum() < 30
    for (words, weights), cosines in zip(vectors[:50], index.cosines(vectors[:50])):
        near, cosine = index.nearest(cosines, 20)
        full = np.sort(dense[:, words] @ weights)[::-1][:20]
        assert np.allclose(cosine, full[: len(cosine)]) and not full[len(cosine):].any()
        assert np.allclose(cosine, dense[near][:, words] @ weights)


def test_empty_tables(spark, corpus):
    none, labels = corpus.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash.near_duplicate_groups(none), repeated_spans.cut_repeated_spans(none),
                   quality_rules.apply_quality_rules(none), line_dedup.dedup_lines(none), mixing.mix_sources(none),
                   toxicity.score_toxicity(none, labels), quality_classifier.score_quality(none, labels),
                   decontamination.find_contamination(none, benchmark),
                   language_id.identify_language(none, language_id.fit_language_model(none)),
                   warc.archive_pages(none.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"),
                                                  F.col("text").alias("html")))):
        assert result.collect() == []
    assert not any(r.contaminated for r in decontamination.find_contamination(corpus, benchmark).collect())
    assert all(r.score < 1e-6 for r in toxicity.score_toxicity(corpus, labels).collect())


def test_number_signs_are_no_letters():
    model = language_id.LanguageModel.fit(np.eye(3, language_id.DIMENSIONS, dtype=np.float32), np.array(["en", "de", "fr"], object))
    assert [model.predict(t)[0] for t in (None, "", "½ ² 12 _", "…")] == ["und"] * 4
    assert model.predict("½ é")[0] != "und"
