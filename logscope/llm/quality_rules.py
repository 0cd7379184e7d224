"""Rule-based quality filter: one threshold table compiled into one projection.

Every rule is a row of ``RULES``: a measure of the text and the range it must
lie in. ``apply_quality_rules`` turns the table into plain column expressions,
so a document is judged in a single pass over its row, without user functions,
shuffles or driver work.

Defined results: a null text counts as a text without words; texts without
words have zero in every measure and are not kept. Repeated rows are judged
each on its own, an empty table gives an empty result, and columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The commonest function words of the languages the filter serves.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "on", "as", "was", "for",  # English
    "der", "die", "das", "und", "den", "zu", "von", "ein", "mit", "nicht",  # German
    "le", "la", "les", "de", "des", "et", "un", "que", "dans", "pour", "est",  # French
    "el", "los", "las", "y", "en", "una", "con", "del", "se", "al",  # Spanish
)


@dataclass(frozen=True)
class Rule:
    """A measure must lie in [low, high] for the document to stay; None is unbounded."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("duplicate_line_share", None, 0.5),
)


def _hash_windows(words: DataFrame) -> DataFrame:
    """Add ``hashes``: one hash per 8-word window of ``words``.

    Hashes of 1, 2, 4 and then 8 words are built by doubling, each in a column of
    its own so that it is computed once.
    """
    n_windows = F.greatest(F.size("words") - WINDOW + 1, F.lit(0))
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    for reach in (1, 2, 4):
        hashed = hashed.withColumn("hashes", F.zip_with(
            "hashes", F.slice("hashes", reach + 1, F.size("words")), lambda a, b: F.xxhash64(a, b)))
    return hashed.withColumn("hashes", F.slice("hashes", F.lit(1), n_windows))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once.

    ``windows`` is an array of (hash, start) sorted by hash. Windows equal to a
    neighbour are repeats; each covers the words up to the next repeat's start.
    """
    repeats = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"])
                       | (w["hash"] == F.get(windows, i + 1)["hash"]))
    starts = F.sort_array(F.transform(repeats, lambda w: w["start"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + s + WINDOW - F.greatest(s, acc["end"])).alias("n"),
                                (s + WINDOW).alias("end")))
    return covered["n"]


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated passages per document.

    A word is a run of characters other than ASCII white space. Repeated words
    are those inside any 8-word window that the text holds at least twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    words = docs.select(
        F.col(id_col),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))
        .otherwise(F.array().cast("array<string>")).alias("words"))
    n_words = F.size("words")
    hashed = _hash_windows(words).select(
        id_col, "n_symbols", n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        "hashes")
    # Only texts that repeat a window at all pay for sorting their windows.
    repeating = F.size(F.array_distinct("hashes")) < F.size("hashes")
    sorted_windows = hashed.withColumn("windows", F.when(repeating, F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))))
    return sorted_windows.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
        F.when(F.col("windows").isNotNull(), _repeated_words(F.col("windows")))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"))


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean column over the measures of a text."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    kept = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            kept = kept & (measures[rule.measure] >= rule.low)
        if rule.high is not None:
            kept = kept & (measures[rule.measure] <= rule.high)
    return kept


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                        max_repeat_percent: int = 30, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent repeated words; ``kept`` also needs every
    rule of the table to hold.
    """
    measures = text_measures(docs, id_col, text_col)
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measures.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & compile_rules(rules))
