"""Tells the language of a text by sets of character sequences.

Each language has a Bloom filter of the four-character sequences typical of it. The filters
are bit-sliced: the same place of all filters is one mask with a bit for each language, so
one lookup returns all languages that have a sequence. The hits of each language, less those
that its filter's false positives explain, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4
HASHES = 2
UNKNOWN = "und"
#: Labelled rows that each language is learned from; of more, about so many are drawn.
TRAINING_ROWS = 5_000
#: A language's typical sequences make up at least this share of its text each, so there are 50,000 at most,
#: and are at least this fraction as frequent as in the language where they are most frequent.
LEAST_SHARE, LEAST_RATIO = 2e-5, 0.3
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint64)


def grams(text: str) -> np.ndarray:
    """A hash for every sequence of four characters; a run of digits, signs or blanks is one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    plain = codes < 128
    codes[plain] = _BLANKS[codes[plain]]
    blank = codes == 32
    codes = codes[np.concatenate(([True], ~(blank[1:] & blank[:-1])))]
    n = max(0, len(codes) - GRAM + 1)
    # Four code points of 21 bits don't fit in 64 bits, so the first is mixed in by multiplication.
    packed = codes[:n] * _MULTIPLIER ^ codes[1 : n + 1] << np.uint64(42) ^ codes[2 : n + 2] << np.uint64(21) ^ codes[3 : n + 3]
    mixed = packed * _MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


class LanguageFilters:
    """``members``: for each language, the hashes of its typical sequences."""

    def __init__(self, members: dict[str, np.ndarray]):
        self.names = sorted(members)
        largest = max((len(x) for x in members.values()), default=0)
        self.bits = max(10, int(np.ceil(np.log2(8 * largest + 1))))
        # One row for each 64 languages.
        self.slots = np.zeros((-(-len(self.names) // 64), 1 << self.bits), np.uint64)
        for k, name in enumerate(self.names):
            for at in self._places(members[name]):
                self.slots[k // 64, at] |= np.uint64(1 << k % 64)
        self.false_positives = (self._popcounts(self.slots) / (1 << self.bits)) ** HASHES

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64((1 << self.bits) - 1)
        return [(hashes >> np.uint64(k * 32) & mask).astype(np.int64) for k in range(HASHES)]

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        """In how many of the masks each language has its bit."""
        return np.array([np.count_nonzero(masks[k // 64] & np.uint64(1 << k % 64)) for k in range(len(self.names))])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and its share of the corrected hits of all languages."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = grams(text)
        first, second = self._places(found)
        hits = self._popcounts(self.slots[:, first] & self.slots[:, second])
        real = np.maximum(0.0, (hits - self.false_positives * len(found)) / (1 - self.false_positives))
        best = int(np.argmax(real))
        return self.names[best], float(real[best] / real.sum()) if real[best] else 0.0


def learn_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Filters for all languages of the labelled rows; rows with a NULL text or language are left out.

    If a language has more than ``TRAINING_ROWS`` rows, about so many are drawn by a hash of their texts.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("rows") < 1_000_000 * TRAINING_ROWS
    # One row for each language, as many as the filters hold.
    known = known.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                own.setdefault(lang.as_py(), []).append(grams(text.as_py()))
            for lang, parts in own.items():
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counts = known.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(total, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"), "n").where(F.col("share") >= LEAST_SHARE)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    typical = shares.join(most, "gram").where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram")
    members: dict[str, list[int]] = {}
    for lang, gram in typical.toLocalIterator():
        members.setdefault(lang, []).append(gram)
    return LanguageFilters({lang: np.array(own, np.int64).view(np.uint64) for lang, own in members.items()})


def predict_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Texts without a letter, NULL ones included, get ``und`` and 0. Repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.predict(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    predicted = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return predicted.withColumnRenamed("id", id_col)
