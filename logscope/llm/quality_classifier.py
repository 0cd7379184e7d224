"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its make-up
(characters by kind, word lengths, repetition); a small network learns gated
attention weights over the passages from document labels alone, and scores the
weighted passage representation. So one bad passage can decide about a long text,
and a short text is judged by what it has.

Defined results: null and word-free texts are one empty passage. Without labelled
examples of both kinds the score is the share of good examples (zero without
any). Whole texts are read, repeated rows get equal scores, an empty table gives
an empty result, and only the id and the text are used, so other columns may have
any name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.sampling import sample_per_label

SAMPLE_PER_LABEL = 1_500
PASSAGE_WORDS = 64
HIDDEN = 16

# Kinds of bytes: 0 lower-case and non-ASCII letters, 1 upper case, 2 digits,
# 3 sentence marks, 4 other marks, 5 white space.
_KIND = np.array([5 if b <= 32 else 1 if 65 <= b <= 90 else 0 if b >= 128 or 97 <= b <= 122 else
                  2 if 48 <= b <= 57 else 3 if chr(b) in ".,;:'\"?()-" else 4 for b in range(256)], np.uint8)
KINDS = 5
FEATURES = KINDS + 4


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of ``PASSAGE_WORDS`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    first = np.arange(0, len(words), PASSAGE_WORDS)
    sizes = np.diff(np.append(first, len(words)))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])[first]
    kinds = _KIND[np.frombuffer(b" ".join(words), np.uint8)]
    n_bytes = np.add.reduceat(lengths, first)
    rows = np.empty((len(first), FEATURES), np.float32)
    for kind in range(KINDS):
        rows[:, kind] = np.add.reduceat(kinds == kind, begins, dtype=np.int64) / n_bytes
    rows[:, KINDS] = np.minimum(n_bytes / sizes, 40) / 10
    rows[:, KINDS + 1] = [len(set(words[i: i + PASSAGE_WORDS])) / n for i, n in zip(first, sizes)]
    rows[:, KINDS + 2] = np.add.reduceat(lengths == 1, first) / sizes
    rows[:, KINDS + 3] = sizes / PASSAGE_WORDS
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict]:
        """Score per document; ``starts`` marks each document's first passage in ``x``."""
        w = self.weights
        x = (x - self.mean) / self.scale
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attend"]
        sizes = np.diff(np.append(starts, len(x)))
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        score = _sigmoid(pooled @ w["out"] + w["out_bias"])
        return score, {"x": x, "hidden": hidden, "content": content, "gate": gate, "attention": attention,
                       "pooled": pooled, "sizes": sizes}

    def gradients(self, score: np.ndarray, kept: dict, y: np.ndarray, share: np.ndarray, starts: np.ndarray) -> dict:
        """Gradients of the weighted log loss."""
        w, g = self.weights, {}
        d_out = (score - y) * share
        g["out"], g["out_bias"] = kept["pooled"].T @ d_out, np.array([d_out.sum()])
        d_pooled = np.repeat(d_out[:, None] * w["out"], kept["sizes"], axis=0)
        d_hidden = kept["attention"][:, None] * d_pooled
        d_attention = (d_pooled * kept["hidden"]).sum(axis=1)
        mean = np.add.reduceat(kept["attention"] * d_attention, starts)
        d_energy = kept["attention"] * (d_attention - np.repeat(mean, kept["sizes"]))
        content, gate = kept["content"], kept["gate"]
        g["attend"] = (content * gate).T @ d_energy
        d_content = d_energy[:, None] * w["attend"] * gate * (1 - content ** 2)
        d_gate = d_energy[:, None] * w["attend"] * content * gate * (1 - gate)
        g["content"], g["gate"] = kept["hidden"].T @ d_content, kept["hidden"].T @ d_gate
        d_hidden += d_content @ w["content"].T + d_gate @ w["gate"].T
        d_hidden *= 1 - kept["hidden"] ** 2
        g["encode"], g["encode_bias"] = kept["x"].T @ d_hidden, d_hidden.sum(axis=0)
        return g


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02,
                  seed: int = 7) -> AttentionModel:
    """Train on bags of passages with document labels; both labels count equally."""
    x, y = np.concatenate(bags).astype(np.float64), labels.astype(float)
    starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]]).astype(np.int64)
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-3,
                           {k: random.normal(0, 0.3, s) for k, s in shapes.items()})
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):  # Adam with weight decay
        gradients = model.gradients(*model.forward(x, starts), y, share, starts)
        for k, g in gradients.items():
            g = g + 1e-4 * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g ** 2
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_per: int = SAMPLE_PER_LABEL) -> DataFrame:
    """(id, score) for every row of ``docs``.

    ``labels`` holds (id, label 0 or 1) of the rows to learn from; the network is
    fitted on about ``sample_per`` texts of each label.
    """
    spark = docs.sparkSession

    @F.pandas_udf("binary")
    def passages(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode_passages(t).tobytes())

    sample = sample_per_label(labels.where(F.col(label_col).isin(0, 1)), label_col, id_col, sample_per)
    # At most about 2 x sample_per short rows, so the texts need not move to meet them.
    sample = F.broadcast(sample.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")))
    examples = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id").select(
        "label", passages("text").alias("bag")).toPandas()
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in examples["bag"]]
    y = examples["label"].to_numpy(float)
    model = fit_attention(bags, y) if 0 < y.sum() < len(y) else None
    share = float(y.mean()) if len(y) else 0.0
    shared = spark.sparkContext.broadcast((model, share))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted, base = shared.value
        if fitted is None or not len(texts):
            return pd.Series(np.full(len(texts), base))
        bags = [encode_passages(t) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]]).astype(np.int64)
        return pd.Series(fitted.forward(np.concatenate(bags), starts)[0])

    return docs.select(F.col(id_col), score(F.col(text_col)).alias("score"))
