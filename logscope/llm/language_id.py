"""Language identification in two steps: family first, then language.

A text becomes a unit vector of hashed byte trigrams. Linear support vector
machines first tell language families apart, then one machine per pair of
languages votes inside the chosen family, where the differences are fine.

Defined results: null texts and texts without a letter are ``und`` with score
zero, as is everything when no training text was given. Whole texts are read,
however long. Repeated rows get equal answers; an empty table gives an empty
result. Only the id and the text are used, so other columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.sampling import sample_per_label

UNKNOWN = "und"
DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 500

# Families of common language codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "hr", "sr", "sl"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# Digits and ASCII punctuation say nothing about the language and become spaces.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_vector(text: str) -> np.ndarray:
    """Unit vector of a text's hashed byte trigrams, damped by square roots."""
    data = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY).split())
    codes = np.frombuffer(b" " + data + b" ", np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(codes) - 2, 1 << 20):  # bounds the memory of very long texts
        part = codes[start: start + (1 << 20) + 2].astype(np.uint32)
        grams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        # Multiplicative hashing: the top bits of the product spread best.
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    vector = np.sqrt(counts, dtype=np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def fit_linear_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    weights = np.zeros(x.shape[1], x.dtype)
    ahead, rate = weights, 1.0 / (1.0 + 4.0 * cost)  # rows have norm sqrt(2)
    for step in range(steps):  # accelerated gradient descent
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * cost * ((share * y * gap) @ x))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class PairwiseVote:
    """One linear machine per pair of classes."""

    classes: list[str]
    weights: np.ndarray  # one row per pair, in the order of combinations(classes, 2)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        classes = sorted(set(labels))
        rows = []
        for a, b in combinations(classes, 2):
            chosen = (labels == a) | (labels == b)
            rows.append(fit_linear_svm(x[chosen], labels[chosen] == a))
        return cls(classes, np.array(rows, np.float32).reshape(len(rows), x.shape[1] + 1))

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """The class with the most pairwise support and its share of it."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        chance = 1 / (1 + np.exp(-4 * (self.weights[:, :-1] @ vector + self.weights[:, -1])))
        support = dict.fromkeys(self.classes, 0.0)
        weakest = dict.fromkeys(self.classes, 1.0)
        for (a, b), p in zip(combinations(self.classes, 2), chance):
            support[a] += p
            support[b] += 1 - p
            weakest[a] = min(weakest[a], p)
            weakest[b] = min(weakest[b], 1 - p)
        best = max(self.classes, key=support.get)
        return best, float(weakest[best])


@dataclass
class LanguageModel:
    """A vote among families and, per family, a vote among its languages."""

    families: PairwiseVote
    languages: dict[str, PairwiseVote]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(code, code) for code in labels], object)
        return cls(PairwiseVote.fit(x, family),
                   {f: PairwiseVote.fit(x[family == f], labels[family == f]) for f in set(family)})

    def predict(self, text: str | None) -> tuple[str, float]:
        if not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        vector = trigram_vector(text)
        family, family_score = self.families.predict(vector)
        language, score = self.languages[family].predict(vector)
        return language, family_score * score


def fit_language_model(training: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of every language; None without any text.

    Vectors are made in Spark tasks; the driver gets at most ``per_language``
    vectors of fixed length per language and fits the machines on them.
    """

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_vector(t).astype(np.float16).tobytes())

    readable = training.where(F.col(text_col).rlike(r"\p{L}"))
    rows = sample_per_label(readable, lang_col, id_col, per_language).select(
        F.col(lang_col).alias("label"), vectors(F.col(text_col)).alias("vector")).toPandas()
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["vector"]), np.float16).astype(np.float32).reshape(len(rows), DIMENSIONS)
    return LanguageModel.fit(x, rows["label"].to_numpy(object))


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        fitted = shared.value
        found = [fitted.predict(t) if fitted else (UNKNOWN, 0.0) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select(F.col(id_col), predict(F.col(text_col)).alias("found")).select(id_col, "found.*")
