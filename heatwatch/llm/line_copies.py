"""Removes lines that repeat, exactly or nearly, anywhere in a set of documents.

A line's shingles are all its sequences of five characters; the exact Jaccard similarity of
these decides whether two lines are copies. Minima of the hashes of longer shingles, in bands,
find the lines to compare. Of every connected group of copies, the first line stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.components import connected_components
from heatwatch.session import fresh_dir, shared_dir

#: A shingle has so many characters.
SHINGLE_CHARS = 5
#: Those for the minima have more, as unrelated lines of one language share many sequences of five.
BAND_CHARS = 8
#: The shingles of a line are dealt over so many bands by their hashes. Lines that agree in the
#: minima of a band are compared. At a similarity of 0.8, with changes of single letters or of
#: words, they do so in at least one band in about 99 of 100 cases.
BANDS = 16
#: A band's minima are those of the hashes XOR each of these, which puts them in other orders. As
#: the first two bits differ, the minima are different shingles if there are enough.
ORDERS = [0x1F3A5C7896B4D2E1, 0x5B6C9D2E4F718A35, -0x62C5E1970A3B4D8F]
#: Short lines have too few shingles for all bands, so each goes to so many bands of their own. Lines
#: of a length in between have both kinds of bands, as those they resemble may be on either side.
SHORT_CHARS, LONG_CHARS, SHORT_COPIES = 64, 48, 6
#: In buckets of up to so many lines, each two are compared at once.
SMALL_BUCKET = 32
#: Lines of so many bytes are long enough even if few blanks are in them, as in Chinese.
LONG_BYTES = 30


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with ``value`` computed once however often the function uses it.

    An expression used inside ``transform`` would be computed again for each element.
    """
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _lines(docs: DataFrame, id_col: str, text_col: str, fewest_words: int) -> DataFrame:
    """``doc``, ``place``, ``digest`` and ``plain`` text of every line that is long enough.

    Case and the white space around a line make no difference.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.posexplode(F.split(F.lower(text_col), "\n")).alias("place", "line"))
    plain = lines.select("doc", "place", F.trim("line", F.lit(" \t\r")).alias("plain"))
    long = plain.where((F.octet_length("plain") >= LONG_BYTES) | (F.size(F.split("plain", " ", fewest_words)) >= fewest_words))
    return long.select("doc", "place", F.xxhash64("plain").alias("digest"), "plain")


def _units(plain: str) -> Column:
    """The text with four bytes for each character, so that any character is found at once."""
    return F.encode(plain, "UTF-32")


def _starts(units: Column) -> Column:
    """Where each shingle starts, in bytes from 1. A text shorter than a shingle has one, too."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(units) - 4 * SHINGLE_CHARS + 1, F.lit(1)), F.lit(4))


def _shingle(units: str | Column, start: Column, chars: int) -> Column:
    return F.xxhash64(F.substring(units, start, 4 * chars))


def _shingles(plain: str) -> Column:
    """The distinct hashed shingles of a text."""
    return F.array_distinct(once(_units(plain), lambda units: F.transform(_starts(units), lambda start: _shingle(units, start, SHINGLE_CHARS))))


def _buckets(lines: DataFrame) -> DataFrame:
    """``digest`` and ``key``, one row for each band of each different line.

    The texts are dealt out by digest first, so the minima are taken where each text is.
    """
    texts = lines.select("digest", "plain").repartition("digest").select("digest", _units("plain").alias("units"), F.length("plain").alias("length"))
    texts = texts.withColumn("n", F.greatest(F.col("length") - BAND_CHARS + 1, F.lit(1)))
    first, last = F.when(F.col("length") < LONG_CHARS, F.col("n")).otherwise(0), F.when(F.col("length") > SHORT_CHARS, F.col("n")).otherwise(F.col("n") * (SHORT_COPIES + 1))
    shingles = texts.select("digest", "units", "n", F.explode(F.sequence(first, last - 1)).alias("at"))
    hashes = shingles.select("digest", F.expr("int(at div n)").alias("copy"), _shingle("units", F.col("at") % F.col("n") * 4 + 1, BAND_CHARS).alias("hash"))
    band = F.expr(f"(hash >> (4 * copy)) & {BANDS - 1}") + F.when(F.col("copy") > 0, BANDS).otherwise(0)
    banded = hashes.select("digest", band.alias("band"), "hash")
    least = [F.min(F.col("hash").bitwiseXOR(F.lit(order))) for order in ORDERS]
    return banded.groupBy("digest", "band").agg(F.xxhash64("band", *least).alias("key")).select("digest", "key")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes rows to the shared folder and reads them again, which takes less space than a checkpoint."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those pairs ``a``, ``b`` of digests whose lines are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a", "n_a"), "a").join(texts.toDF("b", "text_b", "n_b"), "b")
    # Lines share no more shingles than the one with fewer has.
    both = both.where(F.least("n_a", "n_b") * (1 + threshold) >= threshold * (F.col("n_a") + F.col("n_b")))

    def alike(sets: Column) -> Column:
        shared = F.size(F.array_intersect(sets["a"], sets["b"]))
        return shared * (1 + threshold) >= threshold * (F.size(sets["a"]) + F.size(sets["b"]))

    return both.where(once(F.struct(_shingles("text_a").alias("a"), _shingles("text_b").alias("b")), alike)).select("a", "b")


def similar_groups(lines: DataFrame, threshold: float) -> DataFrame:
    """Groups of similar lines: ``root``, the smallest digest of a group, of every other ``node``.

    In each bucket, some lines are pivots: each is compared with all lines of the bucket that no
    chain of links joins to it yet, and then leaves. There is one pivot at first, the smallest
    digest. In small buckets all other lines are pivots next; in larger ones there are up to
    eight times as many in each turn, linked lines before others, until every bucket has lines of
    one group only. So each two lines of a bucket are compared or already in one group, but a
    large group of copies is not turned into all its pairs. The texts of lines to compare are
    looked up once, before that.
    """
    bucket = Window.partitionBy("key")
    ends = _buckets(lines).withColumns({"low": F.min("digest").over(bucket), "high": F.max("digest").over(bucket), "n_lines": F.count(F.lit(1)).over(bucket)})
    shared = _stored(ends.where("low < high"), "line-buckets")
    texts = _stored(lines.select("digest", "plain").join(shared.select("digest").distinct(), "digest").dropDuplicates(["digest"]).withColumn("n", F.size(_shingles("plain"))), "line-texts")
    left = shared.where("digest > low").select("key", "digest", F.col("n_lines") <= SMALL_BUCKET)
    left = left.toDF("key", "digest", "small")
    pairs = shared.where("digest > low").select(F.col("digest").alias("a"), F.col("low").alias("b")).distinct()
    roots, parts = None, 8
    while True:
        links = _stored(_similar(pairs, texts, threshold), "line-links")
        if roots is None or not links.isEmpty():
            roots = connected_components(links if roots is None else links.unionByName(roots.toDF("a", "b")))
        grouped = left.join(roots.toDF("digest", "root"), "digest", "left").select("key", "digest", "small", F.coalesce("root", "digest").alias("group"))
        # Buckets with lines of one group are done.
        ends = grouped.withColumns({"low": F.min("group").over(bucket), "high": F.max("group").over(bucket)}).where("low < high").drop("low", "high")
        part = Window.partitionBy("key", F.when(F.col("small"), F.col("digest")).otherwise(F.pmod(F.xxhash64("digest"), F.lit(parts))))
        first = F.min(F.struct(F.col("group") == F.col("digest"), "digest")).over(part)
        grouped = _stored(ends.withColumn("pivot", first["digest"] == F.col("digest")), "line-groups")
        if grouped.isEmpty():
            return roots
        pivots = grouped.where("pivot").select("key", F.col("digest").alias("b"), F.col("group").alias("b_group"))
        unlinked = grouped.join(pivots, "key").where("group <> b_group").where("not pivot or digest > b")
        pairs = unlinked.select(F.greatest("digest", "b").alias("a"), F.least("digest", "b").alias("b")).distinct()
        left = grouped.where("not pivot").select("key", "digest", "small")
        parts *= 8


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, fewest_words: int = 3) -> DataFrame:
    """``id_col`` and ``places``, the positions (from 0) of its lines that copy an earlier line.

    Lines with fewer than ``fewest_words`` words and ``LONG_BYTES`` bytes say too little to be
    copies and count as new, as do all lines of rows with a NULL id. The first line of a group is the one with the
    smallest document id, then the smallest position. Documents without such lines are not
    listed. Rows with the same id count as one document.
    """
    shared_dir(docs.sparkSession)
    lines = _lines(docs, id_col, text_col, fewest_words)
    roots = similar_groups(lines, threshold).withColumnRenamed("node", "digest")
    grouped = lines.select("doc", "place", "digest").join(roots, "digest", "left")
    grouped = grouped.select(F.struct("doc", "place").alias("at"), F.coalesce("root", "digest").alias("group")).checkpoint()
    firsts = grouped.groupBy("group").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").drop("last")
    copies = grouped.join(firsts, "group").where("at <> first").select("at.*").distinct()
    return copies.groupBy(F.col("doc").alias(id_col)).agg(F.collect_list("place").alias("places"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without its lines at ``places``; as it is if that is NULL."""

    def joined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.when(places.isNull(), text).otherwise(once(F.split(text, "\n"), joined))
