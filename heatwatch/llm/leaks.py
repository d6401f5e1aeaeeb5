"""Finds benchmark items in training documents.

A document leaks an item if one of its windows, as many words long as the item, has nearly
the same word sequences. Windows and items get SimHash fingerprints. Items are indexed by
blocks of their fingerprint's bits, each block also under all values one bit away: two
fingerprints that differ in at most ``RADIUS`` bits agree within one bit in some block, so
looking up a window's blocks returns every item that close. The exact similarity of their
weighted sequences then decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import shared_dir

BLOCKS, BLOCK_BITS = 8, 8
#: One more differing bit could leave two in every block.
RADIUS = 2 * BLOCKS - 1
#: Items are matched in blocks of so many words, which bounds what each task holds.
BLOCK_WORDS = 1_000_000
_WORD = re.compile(r"\w+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Remembers the hashes of words, and forgets them all before they take much memory."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def word_hashes(text: str | None, known: dict) -> np.ndarray:
    """A hash for every word; case and what stands between words don't matter."""
    return np.fromiter(map(known.__getitem__, _WORD.findall((text or "").lower())), np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every sequence of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + n]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` sequences from each start, repeats counting as often as they occur."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    majority = (sums[starts + size] - sums[starts]) * 2 > size
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of sequences, each weighing its number of occurrences."""
    values, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    in_a, in_b = np.bincount(place[: len(a)], minlength=len(values)), np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class ItemIndex:
    """Items by fingerprint block, for each window length."""

    def __init__(self, items: list[tuple], shingle_words: int, threshold: float):
        self.threshold, self.sequences = threshold, []
        self.ids = [i for i, _ in items]
        self.blocks: dict[tuple[int, int], dict] = defaultdict(lambda: defaultdict(list))
        seen = defaultdict(list)
        known = _WordHashes()
        for number, (_, text) in enumerate(items):
            words = word_hashes(text, known)
            size = min(shingle_words, len(words))
            own = shingles(words, size) if size else words
            self.sequences.append(own)
            if not size:
                continue
            seen[size].append(own)
            fingerprint = int(window_fingerprints(own, np.zeros(1, np.int64), len(own))[0])
            lookup = self.blocks[size, len(own)]
            for block in range(BLOCKS):
                value = fingerprint >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1
                for near in (value, *(value ^ 1 << bit for bit in range(BLOCK_BITS))):
                    lookup[block, near].append((number, fingerprint))
        self.blocks = {k: dict(v) for k, v in self.blocks.items()}
        self.seen = {size: np.unique(np.concatenate(parts)) for size, parts in seen.items()}

    def matches(self, text: str | None, known: dict) -> dict:
        """Items found in a text: item id to the highest similarity of any window."""
        best: dict = {}
        words = word_hashes(text, known)
        for size, values in self.seen.items():
            hashes = shingles(words, size)
            at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
            hit = values[at] == hashes
            if not hit.any():
                continue
            hits = np.concatenate(([0], np.cumsum(hit)))
            for (of, length), lookup in self.blocks.items():
                if of != size or length > len(hashes):
                    continue
                # A window as similar as asked shares at least this many sequences with its item,
                # so windows with fewer sequences of any item need no fingerprint.
                least = 2 * self.threshold / (1 + self.threshold) * length - 1e-9
                starts = np.flatnonzero(hits[length:] - hits[:-length] >= least)
                if len(starts):
                    self._verify(best, hashes, starts, length, lookup)
        return best

    def _verify(self, best: dict, hashes: np.ndarray, starts: np.ndarray, length: int, lookup: dict) -> None:
        for part in np.split(starts, range(4096, len(starts), 4096)):
            low = int(part[0])
            own = hashes[low : int(part[-1]) + length]
            for start, fingerprint in zip(part.tolist(), window_fingerprints(own, part - low, length).tolist()):
                near = {
                    number
                    for block in range(BLOCKS)
                    for number, other in lookup.get((block, fingerprint >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1), ())
                    if (fingerprint ^ other).bit_count() <= RADIUS
                }
                for number in near:
                    alike = similarity(hashes[start : start + length], self.sequences[number])
                    if alike >= self.threshold:
                        best[number] = max(alike, best.get(number, 0.0))


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    block, words = [], 0
    for item_id, text in items.select(id_col, text_col).toLocalIterator():
        block.append((item_id, text))
        words += len(text or "") // 5 + 1
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` for every item that a document contains.

    ``similarity`` is that of the most similar window, at least ``threshold``. Items with
    fewer than ``shingle_words`` words are one sequence and match only in whole. Texts
    without words, NULL ones included, neither leak nor are leaked. Repeated documents or
    items give repeated rows; empty tables give none.

    Documents are read once for each block of ``BLOCK_WORDS`` words of benchmark text and
    never shuffled; only a block of items is sent to the tasks.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text"))
    doc_type, item_type = rows.schema["doc"].dataType, items.schema[item_id].dataType
    arrow_type = items.select(item_id).limit(0).toArrow().schema.field(0).type
    schema = f"doc {doc_type.simpleString()}, item {item_type.simpleString()}, similarity double"
    found = spark.createDataFrame([], schema)
    for block in _item_blocks(items, item_id, text_col):
        index = spark.sparkContext.broadcast(ItemIndex(block, shingle_words, threshold))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known, ids = _WordHashes(), index.value.ids
            for batch in batches:
                out = [
                    (row, ids[number], alike)
                    for row, text in enumerate(batch.column(1))
                    for number, alike in sorted(index.value.matches(text.as_py(), known).items())
                ]
                if out:
                    at, item, alike = zip(*out)
                    columns = [batch.column(0).take(pa.array(at)), pa.array(item, arrow_type), pa.array(alike, pa.float64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "item", "similarity"])

        found = found.unionByName(rows.mapInArrow(run, schema).checkpoint())
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "similarity")
