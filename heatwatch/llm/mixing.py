"""Mixes documents of several sources so that each contributes its target share of words.

Documents are ordered by a hash of their ids. For each source, the words in each range of
hashes are summed, the budget falls into one of those ranges, and only that range is split
further. The result is one threshold for each source: documents with smaller hashes are in.
Nothing is sorted, reruns agree, and a smaller budget's documents are part of a larger one's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.operators.ranking import global_rank
from heatwatch.session import shared_dir

#: No document is taken more often than this.
MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
#: Hashes have so many bits, and each histogram splits a range by so many of them.
HASH_BITS, STEP_BITS = 60, 10
#: Sources are broadcast up to this number.
FEW_SOURCES = 100_000


def word_count(text):
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _hash(id_col: str):
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows with ``source`` and ``size``.

    Sources in code-point order, NULL last, get the weights in turn and share all words in
    proportion to them. A target stops at ``MOST_COPIES`` times its source's size, and the
    others share what is left over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.asc_nulls_last("source")])
    cycle = F.array(*map(F.lit, weights))
    ranked = ranked.select("source", "source_size", F.get(cycle, (F.col("rank") - 1) % len(weights)).cast("double").alias("weight")).checkpoint()
    most, level, full = F.col("source_size") * MOST_COPIES, 0.0, -1
    while True:
        # What a unit of weight gets. It only rises, and with it the number of full sources.
        at_most = F.col("weight") * level >= most
        r = ranked.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(at_most, most)).alias("given"),
            F.sum(F.when(~at_most, F.col("weight"))).alias("open"),
            F.count_if(at_most).alias("full"),
        ).first()
        if r.full == full or not r.open:
            break
        level, full = (r.words - (r.given or 0)) / r.open, r.full
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, most.cast("double")).alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole ``copies`` of it to take, and the ``below`` that hashes of one more copy stay under."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", F.least(whole, F.lit(MOST_COPIES)).cast("bigint"))
    plan = plan.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("below", F.lit(0).cast("bigint"))
    open_ranges, done = plan.checkpoint(), None
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        # ``below`` is where the source's open range begins; its width is 2 ** (bits + STEP_BITS).
        edge = open_ranges.select(F.col("source").alias("of"), "below", "budget")
        inside = sizes.join(small(edge), F.col("source").eqNullSafe(F.col("of")))
        inside = inside.where(F.shiftright(F.col("hash"), bits + STEP_BITS) == F.shiftright(F.col("below"), bits + STEP_BITS))
        bucket = F.shiftright(F.col("hash"), bits).alias("bucket")
        sums = inside.groupBy("of", bucket).agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
        # At most 2 ** STEP_BITS rows for each source.
        before = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")
        ahead = sums.withColumn("before", before).where("before <= budget")
        last = ahead.groupBy("of").agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("last"))
        moved = open_ranges.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        start = F.coalesce(F.shiftleft(F.col("last.bucket"), bits), F.col("below"))
        left = F.col("budget") - F.coalesce(F.col("last.before"), F.lit(0))
        if not bits:  # one hash is left: it is in if that comes nearer to the budget
            start = start + F.when(left * 2 >= F.col("last.words"), 1).otherwise(0)
        open_ranges = moved.select("source", "source_size", "target", "copies", left.alias("budget"), start.alias("below")).checkpoint()
    return open_ranges.drop("budget")


def small(sources: DataFrame) -> DataFrame:
    """A table with a row for each source, broadcast if there are few of them."""
    return F.broadcast(sources) if sources.count() <= FEW_SOURCES else sources


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words of the text), ``source_size``, ``target`` (words that
    the mix should take from the document's source) and ``copies`` (0 to ``MOST_COPIES``).
    Each source's taken words differ from its target by less than one document. Documents
    without words, NULL texts included, have size 0; NULL is a source of its own. Rows with
    the same id are taken alike.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    plan = _thresholds(sizes, source_targets(sizes, weights)).withColumnRenamed("source", "of")
    chosen = sizes.join(small(plan), F.col("source").eqNullSafe(F.col("of")))
    copies = F.col("copies") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    return rows.withColumn("hash", _hash("id")).checkpoint()


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as ``mix`` takes it, numbered from 1 by ``copy``.

    All columns are kept; one named ``copy`` is replaced. Texts are not shuffled unless
    there are more than ``FEW_SOURCES`` sources.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    plan = _thresholds(sizes, source_targets(sizes, weights)).select(F.struct("source", "copies", "below").alias("_plan"))
    chosen = docs.join(small(plan), docs[source_col].eqNullSafe(plan["_plan.source"]))
    copies = F.col("_plan.copies") + F.when(_hash(id_col) < F.col("_plan.below"), 1).otherwise(0)
    taken = chosen.withColumn("_copies", copies).where("_copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_plan", "_copies")
