"""Quality rules: a table of thresholds compiled into one projection.

Every metric is a built-in expression over the whole text, so a document
is judged inside the scan, without a shuffle or a user function.  A NULL
or empty text has no words: all its counts are 0 and it is rejected.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import WORD, bind, split_words, whole_text

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Shorter texts may well hold no function word.
STOP_WORD_TEXT = 50

#: Frequent function words of the four corpus languages.
STOP_WORDS = [
    "the", "and", "of", "to", "in", "is", "that", "for",
    "der", "die", "und", "das", "den", "von", "zu", "mit",
    "le", "la", "les", "et", "un", "une", "des", "du",
    "el", "los", "que", "y", "en", "por", "con", "de",
]


class Threshold(NamedTuple):
    """Reject a document when ``metric`` is below ``low`` or above ``high``."""

    metric: str
    low: float
    high: float


THRESHOLDS = [
    Threshold("mean_word_chars", 2.0, 20.0),
    Threshold("symbols_per_word", 0.0, 0.3),
    Threshold("shouts_per_word", 0.0, 0.5),
    Threshold("stop_word_share", 0.01, 1.0),
    Threshold("repeated_line_share", 0.0, 0.5),
]


def _characters(text: Column, chosen: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chosen, ""))).cast("long")


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or more.

    Runs are compared by 64-bit hashes within one text.  Texts without a
    repeated run stop at the comparison of distinct hashes.
    """

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(placed, lambda p: F.filter(p, lambda e, i: (
            F.coalesce(F.get(p, i - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["h"] == e["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(again, lambda e: e["i"]))
        state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            starts, state,
            lambda s, at: F.struct(
                (s["words"] + at + width - F.greatest(s["end"], at)).alias("words"), (at + width).alias("end")),
            lambda s: s["words"])

    counted = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: bind(
        windows(hashes),
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)))
    return F.when(F.size(words) < width, 0).otherwise(counted).cast("long")


def _measures(text: Column) -> Column:
    """All counts of one text, as a struct."""
    either_case = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return bind(split_words(text), lambda words: bind(lines, lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            _characters(text, SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            _characters(text, "!").alias("n_shouts"),
            F.size(F.filter(words, lambda w: w.isin(either_case))).cast("long").alias("n_stop_words"),
        )))

    return bind(text, of)


def _metrics() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "shouts_per_word": F.col("n_shouts") / words,
        "stop_word_share": F.when(words < STOP_WORD_TEXT, 1.0).otherwise(F.col("n_stop_words") / words),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def compiled(thresholds: list[Threshold]) -> Column:
    """One Boolean expression that holds when every threshold of the table does."""
    metrics = _metrics()
    return reduce(lambda a, b: a & b, (metrics[t.metric].between(t.low, t.high) for t in thresholds), F.lit(True))


def quality_rules(docs: DataFrame, thresholds: list[Threshold] = THRESHOLDS) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and texts of which
    more than a fifth repeats itself.  ``kept`` also asks for every
    threshold.
    """
    counts = docs.select("doc_id", _measures(whole_text()).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & compiled(thresholds)).alias("kept"))
