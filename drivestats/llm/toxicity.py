"""Grade how toxic a text is by cumulative-link ordinal regression.

Severity has ordered grades: 0 clean, 1 toxic, 2 strongly toxic.  One set
of weights over sparse text features (words and the beginnings of words)
gives a score; one threshold per grade turns it into the chance of
reaching that grade.  The expected severity is the sum of those chances.

A feature counts once for every distinct word of the text that has it,
so repeating a text does not change its grade.  A NULL or empty text has
severity 0.  Repeated rows are graded one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import with_fields

#: The model is fitted on at most so many labelled rows of each class, chosen by hash.
SAMPLE_ROWS = 2_000
#: Features kept: the best signs of a toxic text.
FEATURES = 1_000
#: A feature needs so many texts of the sample.
LEAST_TEXTS = 5
#: Evidence, as half the likelihood ratio statistic, that a feature is not there by chance.
LEAST_GAIN = 5.0
PREFIXES = range(4, 8)
EDGE = ".,;:!?\"'()[]*#$%&|<>-"
#: Expected severity from which a text is rejected.
REJECT_FROM = 0.3
STEPS = 400
RIDGE = 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` per feature and one threshold per grade above 0."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    @cached_property
    def _beginnings(self) -> set[str]:
        return {f[:PREFIXES.start] for f in self.weights}

    def score(self, text: str | None) -> float:
        """The weights of all features of the distinct words, added up."""
        total = 0.0
        for token in set((text or "").lower().split()):
            word = token.strip(EDGE) if token[0] in EDGE or token[-1] in EDGE else token
            if f"{word}$"[:PREFIXES.start] in self._beginnings:
                total += sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade: the chances of reaching each grade, added up."""
        return sum(_sigmoid(score - t) for t in self.thresholds)


def word_features(token: str) -> list[str]:
    """A lower-case word, closed by a mark, and its beginnings."""
    word = token.strip(EDGE)
    return [word[:n] for n in PREFIXES if n <= len(word)] + ([f"{word}$"] if word else [])


def text_features(text: str | None) -> Counter[str]:
    return Counter(f for token in set((text or "").lower().split()) for f in word_features(token))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(rows: list[Counter[str]], toxic: np.ndarray) -> list[str]:
    """The features that toxic texts hold most beyond chance, by likelihood ratio."""
    held = [Counter(f for row, t in zip(rows, toxic, strict=True) if t == side for f in row) for side in (0, 1)]
    total = np.array([max((toxic == side).sum(), 1) for side in (0, 1)])
    names = [f for f in held[0] | held[1] if held[0][f] + held[1][f] >= LEAST_TEXTS]
    if not names:
        return []
    seen = np.array([[held[0][f], held[1][f]] for f in names], float)
    expected = seen.sum(1, keepdims=True) * total / total.sum()
    gain = (seen * np.log(np.maximum(seen, 0.5) / expected)).sum(1)
    gain[seen[:, 1] <= expected[:, 1]] = 0
    return [names[i] for i in np.lexsort((names, -gain))[:FEATURES] if gain[i] > LEAST_GAIN]


def severity_grades(rows: list[Counter[str]], toxic: np.ndarray) -> np.ndarray:
    """Grades from two-way labels: toxic texts with more than the median of toxic-only features are grade 2."""
    clean = {f for row, t in zip(rows, toxic, strict=True) if not t for f in row}
    spread = Counter(f for row, t in zip(rows, toxic, strict=True) if t for f in row)
    marks = {f for f, n in spread.items() if n >= LEAST_TEXTS and f not in clean}
    density = np.array([sum(n for f, n in row.items() if f in marks) for row in rows], float)
    middle = np.median(density[toxic == 1]) if toxic.any() else 0
    return np.where(toxic == 1, 1 + (density > middle), 0)


def fit_ordinal(rows: list[Counter[str]], grades: np.ndarray, features: list[str]) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model, by gradient steps with a ridge."""
    place = {f: i for i, f in enumerate(features)}
    cells = [(r, place[f], n) for r, row in enumerate(rows) for f, n in row.items() if f in place]
    row, col, value = (np.array(x) for x in zip(*cells, strict=True)) if cells else (np.zeros(0, int),) * 3
    value = value.astype(float)
    top = int(max(grades.max(initial=0), 1))
    weights, cuts = np.zeros(len(features)), np.arange(3.0, top + 3)
    speed_w, speed_c = np.zeros_like(weights), np.zeros_like(cuts)
    seen_w, seen_c = np.zeros_like(weights), np.zeros_like(cuts)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, value * weights[col], len(rows))
        reach = _sigmoid(score - cuts[:, None])
        edge = np.vstack([np.ones(len(rows)), reach, np.zeros(len(rows))])
        chance = np.maximum(edge[grades, np.arange(len(rows))] - edge[grades + 1, np.arange(len(rows))], 1e-9)
        slope = reach * (1 - reach)
        lower = np.array([grades == k for k in range(1, top + 1)], float)
        upper = np.array([grades == k - 1 for k in range(1, top + 1)], float)
        pull = slope * (lower - upper) / chance / len(rows)
        for at, grad, speed, seen in (
            (weights, np.bincount(col, value * pull.sum(0)[row], len(features)) - RIDGE * weights, speed_w, seen_w),
            (cuts, -pull.sum(1), speed_c, seen_c),
        ):
            speed += 0.1 * (grad - speed)
            seen += 0.01 * (grad**2 - seen)
            at += 0.1 * speed / (1 - 0.9**step) / (np.sqrt(seen / (1 - 0.99**step)) + 1e-8)
        cuts.sort()
    return OrdinalModel(dict(zip(features, weights.tolist(), strict=True)), tuple(cuts.tolist()))


def train(texts: Iterable[str | None], toxic: Iterable[int]) -> OrdinalModel:
    rows = [text_features(t) for t in texts]
    toxic = np.array(list(toxic), int)
    return fit_ordinal(rows, severity_grades(rows, toxic), _telling(rows, toxic))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents of each class."""
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == side).select("doc_id", "toxic").orderBy(order, "doc_id").limit(SAMPLE_ROWS)
              for side in (0, 1)]
    rows = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade of each text, and ``toxic``, whether it is rejected."""
    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(text.as_py()) for text in batch.column("text")], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.severity(scores))], names=[*batch.schema.names, "severity"])

    columns = docs.select([c for c in docs.columns if c not in ("severity", "toxic")])
    return columns.mapInArrow(graded, with_fields(columns, "severity double")).withColumn("toxic", F.col("severity") >= REJECT_FROM)
