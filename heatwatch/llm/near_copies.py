"""Groups of near-copies among documents, by SimHash fingerprints.

A document's fingerprint has 64 bits; documents whose texts share most word sequences get
fingerprints that differ in few bits. Every pair of fingerprints within the wanted distance
is found with multi-index hashing: the bits are cut into segments, so few differing bits
leave at least one segment with at most one of them. Each fingerprint therefore looks up,
in an index by segment, its own segments and all those one bit away, and the complete
distance of every match is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.components import connected_components
from heatwatch.session import shared_dir

HASH_SEED = 42
BITS = 64
# Bit patterns of all byte values, lowest bit first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_PLACES = np.arange(8, dtype=np.uint16) * 256


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text (UTF-8), as an unsigned number; 0 for a text without words.

    Words are separated by ASCII white space and A-Z count as a-z. Each sequence of
    ``shingle_words`` words, repeats included, is hashed with XXH64; a bit is set if it is
    set in more than half of the hashes. A text with fewer words is one sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts.tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), np.dtype("<u8"))
    # Counting byte values first, then their bits, is far less work than counting every bit.
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a BIGINT) of every row, NULL texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    hashed = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")
    return hashed.withColumnRenamed("id", id_col)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of segments so many that one always holds at most one differing bit."""
    n = max(2, max_bits // 2 + 1)
    edges = [BITS * k // n for k in range(n + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct ``fingerprint`` values at ``max_bits`` or fewer differing bits.

    A pair may be listed more than once. No fingerprint has more partners than there are
    patterns of ``max_bits`` bits, so the result grows with the number of fingerprints.
    """
    fingerprint = F.col("fingerprint")

    def key(number: int, low: int, width: int) -> Column:
        return F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << width) - 1) + F.lit(number << 40)

    own, ball = [], []
    for number, (low, width) in enumerate(_segments(max_bits)):
        own.append(key(number, low, width))
        # Of two segments one bit apart, one has that bit set: clearing set bits finds every pair once.
        ball += [F.when(F.getbit(fingerprint, F.lit(low + i)) == 1, own[-1] - F.lit(1 << i)) for i in range(width)]
    index = prints.select(F.explode(F.array(*own)).alias("key"), fingerprint.alias("b"))
    wanted = prints.select(F.explode(F.array(*own, *ball)).alias("key"), fingerprint.alias("a")).where("key is not null")
    return wanted.join(index, "key").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)).select("a", "b")


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Every row's ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are linked, and
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Documents with equal fingerprints are linked through one of them, so a huge group of
    copies adds no pairs. Texts without words (NULL and empty ones too) have fingerprint
    zero and are linked like any other. NULL ids never name a component unless all ids in
    it are NULL; repeated rows stay repeated.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).withColumnRenamed(id_col, "id").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(first, "root").select("fingerprint", "component_id")
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(components, "fingerprint").select(F.col("id").alias(id_col), hexadecimal, "component_id")
