"""Scores texts for quality by a ranking learned from pairs of texts.

Of two texts, one with the label 1 is preferred to one with the label 0. The Bradley-Terry
model gives every text a strength, so that the difference of two strengths tells how likely
one is preferred. Strengths are weighted sums of a text's measures; the weights minimise the
logistic loss on the measures' differences, where each labelled text meets the mean of all texts
with the other label. A quantile of the strengths is the threshold, and a text's score is how
likely it is preferred to a text at the threshold. All of this takes sums over the labelled
texts only, which Spark adds up where the texts are.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import fresh_dir

#: The threshold is searched by counting strengths in so many cells at once.
CELLS = 4096
#: Measures are cut off at so many standard deviations, so that odd texts don't run away.
WIDEST = 6.0

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:!?", "white": b" \t\n\x0b\f\r", "line": b"\n"}
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _KINDS["stop"])
_OF_KIND = np.array([[b in kind for b in range(256)] for kind in (*_KINDS.values(), _MARKS)], np.int64)
N_MEASURES = len(_OF_KIND) + 10


def measures(text: str | None) -> list[float]:
    """What a text looks like, whatever its language: kinds of characters, lengths and repeats.

    A NULL text counts as an empty one.
    """
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n = max(1, len(words))
    shares = _OF_KIND @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    counts = Counter(words)
    longest = max(map(len, words), default=0)
    return [
        *np.sqrt(shares).tolist(),
        math.log1p(len(words)),
        math.log1p(longest),
        (len(raw) - len(words)) / n,
        len(counts) / n,
        len(counts) / n**0.7,
        max(counts.values(), default=0) / n,
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / max(1, len(lines)),
        math.log1p(len(words) / max(1, len(lines))),
        len(zlib.compress(raw, 1)) / (len(raw) + 100),
    ]


@dataclass
class Ranking:
    """``weights`` of the measures, each less its ``middle`` and divided by its ``spread``."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def standardised(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -WIDEST, WIDEST)

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return self.standardised(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strengths(rows) - self.threshold, -500, 500)))


#: Adds up a function of measures and labels over all labelled rows, part by part.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _loss_sums(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rows' number, and the slope and the curvature of their loss."""
    p = 1 / (1 + np.exp(-np.clip(differences @ weights, -500, 500)))
    return np.concatenate([[len(differences)], differences.T @ (1 - p), ((differences.T * (p * (1 - p))) @ differences).ravel()])


def _fit(sums: Callable[[np.ndarray], np.ndarray], size: int, penalty: float) -> np.ndarray:
    """Weights with the least loss, by Newton's method."""
    weights = np.zeros(size)
    for _ in range(50):
        n, slope, curvature = np.split(sums(weights), [1, 1 + size])
        shrink = penalty * n * np.eye(size)
        step = np.linalg.solve(curvature.reshape(size, size) + shrink, slope - shrink @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_preferences(differences: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights for which ``differences @ weights`` is most likely positive."""
    return _fit(lambda weights: _loss_sums(differences, weights), differences.shape[1], penalty)


def _rank(total: Total, penalty: float = 1e-3) -> Ranking:
    ranking = Ranking(np.zeros(N_MEASURES), np.ones(N_MEASURES), np.zeros(N_MEASURES))
    n_bad, n_good = total(lambda rows, labels: np.bincount(labels, minlength=2))
    if not n_good or not n_bad:
        return ranking
    middle = total(lambda rows, labels: rows.sum(axis=0)) / (n_bad + n_good)
    spread = np.sqrt(total(lambda rows, labels: ((rows - middle) ** 2).sum(axis=0)) / (n_bad + n_good)) + 1e-6
    ranking = Ranking(middle, spread, ranking.weights)
    good = total(lambda rows, labels: ranking.standardised(rows[labels == 1]).sum(axis=0)) / n_good
    bad = total(lambda rows, labels: ranking.standardised(rows[labels == 0]).sum(axis=0)) / n_bad

    def differences(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        rows = ranking.standardised(rows)
        return np.where(labels[:, None] == 1, rows - bad, good - rows)

    weights = _fit(lambda weights: total(lambda rows, labels: _loss_sums(differences(rows, labels), weights)), N_MEASURES, penalty)
    ranking = Ranking(middle, spread, weights)
    high = WIDEST * np.abs(weights).sum() + 1
    low = -high
    while high - low > 1e-12 * (1 + abs(low)):
        edges = np.linspace(low, high, CELLS + 1)
        cells = total(lambda rows, labels: np.bincount(np.searchsorted(edges, ranking.strengths(rows), "right"), minlength=CELLS + 2))
        # As many strengths as there are rows with the label 0 are below the threshold.
        cell = int(np.argmax(np.cumsum(cells) > n_bad))
        low, high = edges[cell - 1], edges[cell]
    return Ranking(middle, spread, weights, float(low))


def rank_labelled(rows: np.ndarray, labels: np.ndarray) -> Ranking:
    """The ranking that prefers rows with the label 1.

    The threshold is the quantile of strengths that leaves as many rows above it as have
    the label 1. Without both labels, all texts are equally strong.
    """
    return _rank(lambda function: function(rows, labels))


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``measures`` of every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([measures(text.as_py()) for text in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "measures"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, measures array<double>")


def learn_ranking(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Ranking:
    """A ranking learned from all documents with the labels 1 (good) and 0 (bad).

    Rows with another label, or with a NULL id or label, are left out. The documents' measures
    are stored in the shared folder; only sums over them come to the driver.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("bigint").alias("label")).where("label in (0, 1) and id is not null")
    path = fresh_dir(docs.sparkSession, "measures")
    known = _measured(docs, id_col, text_col).join(labels, "id").select("measures", "label")
    known.sortWithinPartitions("label", "measures").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    def total(function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [function(b.column(0).flatten().to_numpy().reshape(-1, N_MEASURES), b.column(1).to_numpy()) for b in batches if b.num_rows]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0, dtype=float)], pa.list_(pa.float64()))], ["sums"])

        none = function(np.empty((0, N_MEASURES)), np.empty(0, np.int64)).astype(float)
        return sum((np.array(r.sums) for r in rows.mapInArrow(run, "sums array<double>").collect()), none)

    return _rank(total)


def score_quality(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every row; at 0.5 a text is at the threshold.

    NULL texts score as empty ones. Repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(text.as_py()) for text in batch.column(1)]).reshape(-1, N_MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking.scores(found))], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
