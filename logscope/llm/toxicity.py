"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Every word of the labelled examples is indexed with its weight. A text's words look
up their examples in the inverted index, which gives the cosine with every example
that shares a word, and the nearest ones are returned as evidence. The score joins
their votes with how surely the text's words lean towards toxic examples; both are
calibrated on the examples themselves, each one judged without itself.

Defined results: texts without an indexed word, null and empty ones included, get
the score of a text without evidence. Without labelled examples of both kinds
every score is the share of toxic examples (zero without any). Whole texts are
read, repeated rows get equal scores, an empty table gives an empty result, and
only the id and the text are used, so other columns may have any name. Words that no
example holds have no weight.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.joins import without_ids
from logscope.llm.sampling import sample_per_label
from logscope.session import stage

EXAMPLES_PER_LABEL = 5_000
NEIGHBOURS = 20
# Words of more than one in so many examples are common.
COMMON_SHARE = 10
TEXTS_AT_ONCE = 64
# Standard errors taken off a word's lean, so that rare words count by what is known of them.
CAUTION = 1.5

# Digits and ASCII punctuation separate words.
_SEPARATED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8 bytes."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SEPARATED).split()


class ExampleIndex:
    """Inverted index over example vectors, lists of (word numbers, weights) with unit length.

    Words that many examples share would make up most of the work; their weights are kept as a
    matrix, which is multiplied with many texts at once.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_words: int):
        self.size = len(vectors)
        example = np.repeat(np.arange(self.size), [len(w) for w, _ in vectors])
        word = np.concatenate([w for w, _ in vectors] or [np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([x for _, x in vectors] or [np.zeros(0)])
        order = np.argsort(word, kind="stable")
        self.example, self.weight = example[order], weight[order]
        self.starts = np.searchsorted(word[order], np.arange(n_words + 1))
        common = np.flatnonzero(np.diff(self.starts) * COMMON_SHARE > self.size)
        self.row = np.full(n_words, -1)
        self.row[common] = np.arange(len(common))
        self.common = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"common": None}  # each task builds the matrix anew instead of receiving it

    def _common_words(self) -> np.ndarray:
        if self.common is None:
            words = np.flatnonzero(self.row >= 0)
            self.common = np.zeros((len(words), self.size))
            for i, word in enumerate(words):
                part = slice(self.starts[word], self.starts[word + 1])
                self.common[i, self.example[part]] = self.weight[part]
        return self.common

    def cosines(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosine of every text, a row each, with every example."""
        common = self._common_words()
        queries = np.zeros((len(texts), len(common)))
        for query, (words, weights) in zip(queries, texts):
            row = self.row[words]
            query[row[row >= 0]] = weights[row >= 0]
        found = queries @ common
        for cosine, (words, weights) in zip(found, texts):
            rare = self.row[words] < 0
            starts, ends = self.starts[words[rare]], self.starts[words[rare] + 1]
            parts = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
            if parts:
                shares = np.concatenate([self.weight[part] for part in parts]) * np.repeat(weights[rare], ends - starts)
                cosine += np.bincount(np.concatenate([self.example[part] for part in parts]), shares, self.size)
        return found

    def nearest(self, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples (fewer if fewer share a word) and their cosines."""
        if not self.size:
            return np.zeros(0, np.int64), np.zeros(0)
        least = np.partition(cosine, self.size - k)[self.size - k] if k < self.size else 0
        near = np.flatnonzero((cosine >= least) & (cosine > 0))
        near = near[np.lexsort((near, -cosine[near]))[:k]]  # ties go to the first example
        return near, cosine[near]


@dataclass
class ToxicityModel:
    """Indexed examples, word weights and the calibration of their votes."""

    idf: np.ndarray
    index: ExampleIndex
    labels: np.ndarray
    ids: list[str]
    with_word: np.ndarray  # different example texts of label 0 and 1 that hold each word
    n_texts: np.ndarray  # different example texts of label 0 and 1
    usual_length: float
    coefficients: np.ndarray

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.asarray(words, np.int64)
        weights = (1 + np.log(np.asarray(counts, float))) * self.idf[words] if len(words) else np.zeros(0)
        return words, weights / max(float(np.sqrt((weights ** 2).sum())), 1e-12)

    def leans(self, words: np.ndarray, own: int | None = None) -> np.ndarray:
        """How much more often each word occurs in toxic examples, at the cautious end; 0 if that is unsure.

        ``own`` is the label under which the text itself was counted, if it was.
        """
        clean, toxic = self.with_word[0, words] - (own == 0), self.with_word[1, words] - (own == 1)
        odds = np.log((toxic + 0.5) / (self.n_texts[1] + 1)) - np.log((clean + 0.5) / (self.n_texts[0] + 1))
        return np.maximum(odds - CAUTION * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), 0)

    def evidence(self, words: np.ndarray, n_words: int, cosine: np.ndarray, own: int | None = None) -> tuple:
        """Features of the score, and the examples behind it."""
        near, cosine = self.index.nearest(cosine, NEIGHBOURS)
        if not len(words):
            return np.array([1.0, 0, 0, 0, 0, 0]), near, cosine
        toxic = cosine * self.labels[near]
        vote = toxic.sum() / cosine.sum() if len(near) else 0.0
        ahead = toxic.max(initial=0) - (cosine - toxic).max(initial=0)
        leans = self.leans(words, own)
        return np.array([1.0, vote, ahead, leans.sum(), leans.max(), np.log1p(n_words) - self.usual_length]), near, cosine

    def score(self, texts: list[tuple[np.ndarray, np.ndarray, int]]) -> list[tuple[float, list[tuple[str, int, float]]]]:
        """Score and evidence of texts, given as (words, counts, number of words)."""
        found = []
        for some in (texts[i: i + TEXTS_AT_ONCE] for i in range(0, len(texts), TEXTS_AT_ONCE)):
            vectors = [self.vector(words, counts) for words, counts, _ in some]
            for (words, _), (_, _, n_words), cosines in zip(vectors, some, self.index.cosines(vectors)):
                features, near, cosine = self.evidence(words, n_words, cosines)
                score = 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -30, 30)))
                found.append((float(score), [(self.ids[i], int(self.labels[i]), float(c))
                                             for i, c in zip(near[:3], cosine)]))
        return found


def _fit_calibration(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a weak penalty, fitted by Newton's method."""
    beta, penalty = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - y) + penalty @ beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        beta = beta - step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def example_words(texts: DataFrame) -> list[str]:
    """Every word of the column ``text``, in order."""

    @F.pandas_udf("array<string>")
    def distinct_words(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: [w.decode("utf-8", "replace") for w in set(words_of(t))])

    found = texts.select(F.explode(distinct_words("text")).alias("word")).distinct()
    return sorted(found.toArrow()["word"].to_pylist())


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", examples_per_label: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """(id, score, evidence) for every row of ``docs``.

    ``labels`` holds (id, label 0 or 1) of the rows to learn from; about
    ``examples_per_label`` texts of each label are indexed. Word weights come
    from the document frequencies of the whole table. ``evidence`` lists the three
    nearest examples with their labels and cosines.
    """
    spark = docs.sparkSession
    sample = sample_per_label(labels.where(F.col(label_col).isin(0, 1)), label_col, id_col, examples_per_label)
    # At most about 2 x examples_per_label short rows, so the texts need not move to meet them.
    sample = F.broadcast(sample.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("long").alias("label")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = example_words(texts.join(sample, "id"))
    number = spark.sparkContext.broadcast({w.encode(): i for i, w in enumerate(vocabulary)})

    @F.pandas_udf("n_words int, words array<int>, counts array<int>")
    def known_words(batch: pd.Series) -> pd.DataFrame:
        known, lengths, words, counts = number.value, [], [], []
        for text in batch:
            all_words = words_of(text)
            times = Counter(all_words)  # far fewer words to look up
            w = np.fromiter((known.get(w, -1) for w in times), np.int32, len(times))
            order = np.argsort(w)[np.count_nonzero(w < 0):]
            lengths.append(len(all_words))
            words.append(w[order])
            counts.append(np.fromiter(times.values(), np.int32, len(times))[order])
        return pd.DataFrame({"n_words": lengths, "words": words, "counts": counts})

    vectors = stage(texts.select("id", known_words("text").alias("v")).select("id", "v.*"), "toxicity-vectors")
    n_docs = vectors.count()
    idf = np.full(len(vocabulary), np.log(1.0 + n_docs) + 1)
    held = vectors.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()  # vocabulary rows
    idf[held["word"].to_numpy()] = np.log((1 + n_docs) / (1 + held["count"].to_numpy())) + 1
    examples = vectors.join(sample, "id").dropDuplicates(["id"]).orderBy("id").toArrow().to_pandas()
    model = _fit(examples, idf)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<struct<id:string,label:int,cosine:double>>")
    def score(words: pd.Series, counts: pd.Series, n_words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.score(list(zip(words, counts, n_words))), columns=["score", "evidence"])

    return vectors.select(F.col("id").alias(id_col), score("words", "counts", "n_words").alias("s")).select(id_col, "s.*")


def _fit(examples: pd.DataFrame, idf: np.ndarray) -> ToxicityModel:
    labels = examples["label"].to_numpy(float)
    lengths = np.log1p(examples["n_words"].to_numpy(float))
    model = ToxicityModel(idf, ExampleIndex([], len(idf)), labels, [str(i) for i in examples["id"]],
                          np.zeros((2, len(idf))), np.zeros(2), lengths.mean() if len(lengths) else 0.0, np.zeros(6))
    vectors = [model.vector(w, c) for w, c in zip(examples["words"], examples["counts"])]
    model.index = ExampleIndex(vectors, len(idf))
    # Copies of a text share all its words and say no more about them than one text.
    counted_as, own = {}, []
    for (words, weights), label in zip(vectors, labels.astype(int)):
        key = (words.tobytes(), weights.tobytes())
        if key not in counted_as:
            counted_as[key] = label
            model.with_word[label, words] += 1
            model.n_texts[label] += 1
        own.append(counted_as[key])
    if 0 < labels.sum() < len(labels):
        features = []
        for first in range(0, len(vectors), TEXTS_AT_ONCE):
            for i, cosine in enumerate(model.index.cosines(vectors[first: first + TEXTS_AT_ONCE]), first):
                cosine[i] = 0  # an example is no evidence for itself
                features.append(model.evidence(vectors[i][0], examples["n_words"].iloc[i], cosine, own[i])[0])
        model.coefficients = _fit_calibration(np.array(features), labels)
    else:
        share = labels.mean() if len(labels) else 0.0
        model.coefficients[0] = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
    return model


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; rows without an id stay."""
    toxic = score_toxicity(docs, labels, id_col, text_col, label_col).where(F.col("score") >= threshold)
    return without_ids(docs, toxic, id_col)
