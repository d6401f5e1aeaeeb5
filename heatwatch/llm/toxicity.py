"""Scores texts for toxicity with a weighted lexicon.

Terms are beginnings of words, so that one entry covers a word's inflections. Texts and terms
are folded alike first: look-alike letters of other scripts, digits and signs that stand for
letters become those letters. An Aho-Corasick automaton finds all terms in one pass over a
text; terms inside an exception phrase don't count. The sum of their weights, normalised by
the text's length, gives the score.

The lexicon, its weights, its exceptions and the scale of the score are learned from labels.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import shared_dir

#: Letters of other scripts, digits and signs by the Latin letter that they look like.
LOOKALIKES = {
    "a": "аαɑ4@", "b": "вьβ8", "c": "сϲ", "d": "ԁ", "e": "еєε3", "g": "ɡ", "h": "һн", "i": "іιıl1", "j": "јϳ", "k": "кκ",
    "m": "м", "n": "пη", "o": "оοσ0", "p": "рρ", "q": "ԛ", "s": "ѕ5$", "t": "тτ7", "u": "υц", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
SHORTEST, LONGEST = 3, 8
#: Labelled rows that the lexicon is learned from; more are sampled down to about so many.
TRAINING_ROWS = 20_000


class _Folding(dict):
    """Maps letters to folded letters and everything else to a blank."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        self[code] = folded = char if char.isalpha() else " "
        return folded


_FOLDING = _Folding({ord(x): letter for letter, looks in LOOKALIKES.items() for look in looks for x in (look, look.upper())})


def fold(text: str | None) -> str:
    """The text's words in folded letters, with blanks before, between and after them."""
    return f" {(text or '').translate(_FOLDING)} "


@dataclass
class Lexicon:
    """``terms``: the weight of each (folded) beginning of a word. ``exceptions``: pairs of
    (folded) words in which terms don't count. ``slope`` and ``offset`` turn the normalised
    sum of weights into a probability.
    """

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    slope: float = 4.0
    offset: float = -4.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-self.slope * density - self.offset))


class Matcher:
    """Finds a lexicon's terms in folded texts."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for term, weight in lexicon.terms.items():
            self.automaton.add_word(" " + term, (len(term), weight))
        if lexicon.terms:
            self.automaton.make_automaton()

    def hits(self, folded: str) -> Iterator[tuple[float, set[str]]]:
        """Each term's weight, and the pairs that its word forms with its neighbours."""
        for end, (length, weight) in self.automaton.iter(folded) if self.lexicon.terms else ():
            start, stop = end - length + 1, folded.index(" ", end)
            word, before, after = folded[start:stop], folded[max(0, start - 40) : start].split(), folded[stop : stop + 40].split()
            yield weight, {" ".join(pair) for pair in ([*before[-1:], word], [word, *after[:1]]) if len(pair) == 2}

    def pairs(self, folded: str) -> set[str]:
        return {pair for _, pairs in self.hits(folded) for pair in pairs}

    def density(self, folded: str) -> float:
        """The sum of the weights found, over the logarithm of the number of words."""
        total = sum(weight for weight, pairs in self.hits(folded) if self.lexicon.exceptions.isdisjoint(pairs))
        return total / math.log2(16 + folded.count(" "))


def _beginnings(folded: str) -> set[str]:
    return {word[:n] for word in set(folded.split()) for n in range(SHORTEST, min(LONGEST, len(word)) + 1)}


def _in_texts(known: DataFrame, finder: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """For each string that ``finder()`` finds in a text: how many toxic and clean texts have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text"), batch.column("label")):
                counts[label.as_py()].update(find(fold(text.as_py())))
            for label, own in counts.items():
                columns = [pa.array(list(own), pa.string()), pa.array([label] * len(own), pa.int64()), pa.array(list(own.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["term", "label", "texts"])

    counts = known.mapInArrow(run, "term string, label bigint, texts bigint").groupBy("term")
    return counts.agg(F.sum(F.col("texts") * F.col("label")).alias("toxic"), F.sum(F.col("texts") * (1 - F.col("label"))).alias("clean"))


def _densities(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``key`` and ``density`` of rows with ``key`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = pa.array([matcher.density(fold(t.as_py())) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), found], ["key", "density"])

    return rows.select("key", "text").mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, density double")


def _fit(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, penalised so that separable labels have an answer too."""
    x, w, penalty = np.column_stack((x, np.ones(len(x)))), np.zeros(2), np.array([1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """A lexicon learned from documents with labels 1 (toxic) and 0 (clean).

    Rows with another label, or with a NULL id or label, are left out. If there are more
    than ``TRAINING_ROWS`` labels, about so many are drawn by a hash of their ids. Without
    both kinds of labels the lexicon has no terms.

    A term is kept if the toxic texts that have it are more than chance explains, given how
    many candidates there are. Pairs of words with a term that only clean texts have become
    exceptions.
    """
    shared_dir(docs.sparkSession)
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("bigint").alias("label")).where("label in (0, 1) and id is not null")
    share = TRAINING_ROWS / max(TRAINING_ROWS, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(1_000_000 * share))
    # TRAINING_ROWS bounds what is broadcast, counted and, at the end, fitted.
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id").select("text", "label").checkpoint()
    n = dict(known.groupBy("label").count().collect())
    if len(n) < 2:
        return Lexicon()

    counted = _in_texts(known, lambda: _beginnings).checkpoint()
    expected = (F.col("clean") + 1) * F.lit(n[1] / n[0])
    surprise = F.col("toxic") * F.log(F.col("toxic") / expected) - (F.col("toxic") - expected)
    telling = counted.where(F.col("toxic") > 2 * expected).where(surprise > math.log(counted.count()))
    # Of beginnings with equal evidence, such as "idio" and "idiot", the longest is the term.
    terms: dict[str, float] = {}
    begun: set[str] = set()  # all beginnings of the terms
    for r in telling.orderBy(surprise.desc(), F.length("term").desc(), "term").collect():
        beginnings = {r.term[:k] for k in range(SHORTEST, len(r.term) + 1)}
        if r.term not in begun and beginnings.isdisjoint(terms):
            begun |= beginnings
            terms[r.term] = math.log((r.toxic + 0.5) / (n[1] + 1)) - math.log((r.clean + 0.5) / (n[0] + 1))
    lexicon = Lexicon(terms)

    harmless = _in_texts(known, lambda: Matcher(Lexicon(terms)).pairs).where("toxic = 0 and clean >= 3")
    lexicon.exceptions = {r.term for r in harmless.select("term").collect()}
    seen = np.array(_densities(known.withColumnRenamed("label", "key"), lexicon).collect(), float)
    lexicon.slope, lexicon.offset = _fit(seen[:, 1], seen[:, 0])
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every row.

    Texts without terms, empty and NULL ones included, get the lexicon's lowest score.
    Repeated rows stay repeated.
    """
    rows = _densities(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")), lexicon)
    score = 1 / (1 + F.exp(-(F.col("density") * lexicon.slope + lexicon.offset)))
    return rows.select(F.col("key").alias(id_col), score.alias("score"))


def without_toxic(docs: DataFrame, lexicon: Lexicon, least: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts score below ``least``. Nothing is shuffled."""
    rank = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            scores = (lexicon.score(matcher.density(fold(text.as_py()))) for text in batch.column(rank))
            yield batch.filter(pa.array([score < least for score in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
