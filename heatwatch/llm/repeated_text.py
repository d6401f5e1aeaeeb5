"""Removes passages that repeat across documents, by content-defined chunks.

A rolling hash of the last characters decides where a text is cut, so equal passages are cut
alike wherever they stand, whatever was inserted before them. Chunks with equal digests are
copies: the first stays and the others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from heatwatch.session import shared_dir

#: The gear hash gives every byte a random number; that of a place adds up the last 16, each shifted by its distance.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
DOUBLINGS = 4
#: A text may be cut after white space, there in one of 4 places, but no chunk is shorter than 16 bytes.
ONE_IN_BITS, SHORTEST = 2, 16
#: After so many bytes without white space, as in Chinese, it may be cut after any character, in one of 16 places.
LONG_RUN, RUN_ONE_IN_BITS = 64, 4
#: Copied passages shorter than this are left alone.
LEAST_BYTES = 80
#: Digests that occur more than once are marked in a map of 2**26 bits (8 MB), however many there are.
MAP_BITS, WORD_BITS = 26, 6
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def chunk_starts(text: bytes) -> list[int]:
    """Where the chunks of a text start, and its end."""
    raw = np.frombuffer(text, np.uint8)
    rolling = GEAR[raw]
    for k in range(DOUBLINGS):
        step = 1 << k
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    white, places = _WHITE[raw], np.arange(len(raw))
    run = places - np.maximum.accumulate(np.where(white, places, -1))
    ends_character = np.append(raw[1:] & 0xC0 != 0x80, True)[: len(raw)]
    cut = white & (rolling >> np.uint32(32 - ONE_IN_BITS) == 0)
    cut |= (run >= LONG_RUN) & ends_character & (rolling >> np.uint32(32 - RUN_ONE_IN_BITS) == 0)
    starts = [0]
    for at in (np.flatnonzero(cut) + 1).tolist():
        if at - starts[-1] >= SHORTEST and len(text) - at >= SHORTEST:
            starts.append(at)
    return [*starts, len(text)] if text else [0]


def text_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", marked: np.ndarray | None = None) -> DataFrame:
    """``doc``, ``start``, ``bytes`` and the digest (``high``, ``low``) of every chunk of at least ``SHORTEST`` bytes.

    With a map from ``marked_digests``, only chunks whose digests it marks are listed.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                of, starts, sizes, digests = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    text = text.as_py() or b""
                    cuts = chunk_starts(text)
                    for start, end in zip(cuts, cuts[1:]):
                        if end - start >= SHORTEST:
                            of.append(row)
                            starts.append(start)
                            sizes.append(end - start)
                            digests.append(xxhash.xxh3_128_digest(text[start:end].strip()))
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                columns = [part.column(0).take(pa.array(of, pa.int64())), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
                chunks = pa.RecordBatch.from_arrays([*columns, *(pa.array(halves[:, k].copy()) for k in (0, 1))], ["doc", "start", "bytes", "high", "low"])
                yield chunks if marked is None else chunks.filter(pa.array(_is_marked(marked, halves[:, 1])))

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, start bigint, bytes bigint, high bigint, low bigint")


def _is_marked(marked: np.ndarray, low: np.ndarray) -> np.ndarray:
    bit = low & ((1 << MAP_BITS) - 1)
    return marked[bit >> WORD_BITS] >> (bit & ((1 << WORD_BITS) - 1)) & 1 == 1


def marked_digests(chunks: DataFrame) -> np.ndarray:
    """A map with a bit set for every digest that occurs more than once.

    Others share these bits, the more the more digests repeat, so a set bit proves nothing.
    """
    repeated = chunks.groupBy("low").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.col("low").bitwiseAND((1 << MAP_BITS) - 1)
    words = repeated.groupBy(F.shiftright(bit, WORD_BITS).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND((1 << WORD_BITS) - 1).cast("int"))).alias("bits"))
    found, marked = words.toArrow(), np.zeros(1 << (MAP_BITS - WORD_BITS), np.int64)
    marked[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marked


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chunks that copy an earlier one: ``id_col``, ``start``, ``bytes`` and ``first_id``.

    The earliest chunk is that of the smallest document id, then the smallest position;
    ``first_id`` names its document. Positions count UTF-8 bytes. Texts shorter than
    ``SHORTEST`` bytes, NULL texts and rows with a NULL id have no chunks. Rows with the
    same id count as one document.

    Texts are cut twice: first only the digests are counted, then the chunks that may be
    repeated are stored.
    """
    shared_dir(docs.sparkSession)
    chunks = text_chunks(docs, id_col, text_col, marked_digests(text_chunks(docs, id_col, text_col))).checkpoint()
    at = F.struct("doc", "start")
    firsts = chunks.groupBy("high", "low").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last").drop("last")
    copies = chunks.join(firsts, ["high", "low"]).where(at != F.col("first"))
    return copies.select(F.col("doc").alias(id_col), "start", "bytes", F.col("first.doc").alias("first_id")).distinct()


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with repeated passages: ``id_col``, the ``text`` left, ``removed_bytes`` and ``first_ids``.

    A passage is a run of copied chunks; only those of ``LEAST_BYTES`` or more are removed.
    ``first_ids`` lists the documents that keep them. Documents that lose nothing are not listed.
    """
    found = repeated_chunks(docs, id_col, text_col).groupBy(F.col(id_col).alias("doc"))
    found = found.agg(F.sort_array(F.collect_list(F.struct("start", "bytes", "first_id"))).alias("spans")).where(F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["bytes"]) >= LEAST_BYTES)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text")).join(found, "doc").select("doc", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(text.as_py(), spans.as_py()) for text, spans in zip(batch.column(1), batch.column(2))]
            columns = [batch.column(0), *(pa.array(x, field.type) for x, field in zip(zip(*cut), output))]
            kept = pa.RecordBatch.from_arrays(columns, ["doc", "text", "removed_bytes", "first_ids"])
            yield kept.filter(pa.array([x[1] > 0 for x in cut], pa.bool_()))

    id_type = rows.schema["doc"].dataType
    output = [pa.field("text", pa.string()), pa.field("removed_bytes", pa.int64()), pa.field("first_ids", pa.list_(to_arrow_type(id_type)))]
    name = id_type.simpleString()
    return rows.mapInArrow(run, f"doc {name}, text string, removed_bytes bigint, first_ids array<{name}>").withColumnRenamed("doc", id_col)


def _cut(text: bytes, spans: list[dict]) -> tuple[str, int, list]:
    """The text without its copied passages, how many bytes went, and who keeps them."""
    passages: list[list] = []
    for span in spans:
        if not passages or passages[-1][1] != span["start"]:
            passages.append([span["start"], span["start"], set()])
        passages[-1][1] += span["bytes"]
        passages[-1][2].add(span["first_id"])
    left, at, firsts = [], 0, set()
    for start, end, own in passages:
        if end - start >= LEAST_BYTES:
            left.append(text[at:start])
            at = end
            firsts |= own
    left.append(text[at:])
    return b"".join(left).decode("utf-8", "replace"), len(text) - sum(map(len, left)), sorted(firsts)
