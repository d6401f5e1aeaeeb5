"""What the ledger of archive merges says about the topic's records.

A ledger row covers the offsets ``first_offset`` to ``last_offset`` of one topic partition.
Merges that were never committed added nothing and do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ("topic", "partition")
#: Offsets are matched with the ledger in blocks of this many records.
BLOCK = 4096


def _with_archived(messages: DataFrame, merges: DataFrame) -> DataFrame:
    """Adds ``archived_offset``, the highest merged offset of the record's partition.

    The broadcast side has one row per topic partition, however much either table grows.
    """
    highest = merges.where(F.col("committed_at").isNotNull()).groupBy(*PARTITION).agg(F.max("last_offset").alias("archived_offset"))
    return messages.select(*PARTITION, "offset").join(F.broadcast(highest), list(PARTITION), "left")


def _is_waiting():
    return F.col("archived_offset").isNull() | (F.col("offset") > F.col("archived_offset"))


def archive_lag(messages: DataFrame, merges: DataFrame) -> DataFrame:
    """Per topic partition, the highest archived offset and the number of records beyond it."""
    records = _with_archived(messages, merges)
    return records.groupBy(*PARTITION, "archived_offset").agg(F.count_if(_is_waiting()).alias("lag"))


def _coverage(merges: DataFrame) -> DataFrame:
    """Ranges ``start`` to ``end`` of offsets that the same number of ``merges`` covers.

    They run from offset 0 to the highest merged offset of each partition.
    """
    covers = F.when(F.col("first_offset") <= F.col("last_offset"), 1).otherwise(0)
    edge = [F.struct(at.cast("bigint").alias("start"), change.alias("change")) for at, change in (
        (F.lit(0), F.lit(0)), (F.col("first_offset"), covers), (F.col("last_offset") + 1, -covers))]
    edges = merges.where(F.col("committed_at").isNotNull()).select(*PARTITION, F.inline(F.array(*edge)))
    in_order = Window.partitionBy(*PARTITION).orderBy("start")
    return edges.groupBy(*PARTITION, "start").agg(F.sum("change").alias("change")).select(
        *PARTITION, "start", (F.lead("start").over(in_order) - 1).alias("end"), F.sum("change").over(in_order).alias("merges")
    )


def merge_faults(messages: DataFrame, merges: DataFrame) -> DataFrame:
    """Records that were not merged exactly once, with the number of merges and the problem.

    ``repeated`` records are in the archive more than once, ``lost`` ones were passed over,
    and ``waiting`` ones lie beyond everything merged so far. Ranges of the first two kinds
    are cut into blocks of offsets, so the join has many small keys even for one partition.
    """
    records = _with_archived(messages, merges)
    waiting = records.where(_is_waiting()).select(*PARTITION, "offset", F.lit(0).cast("bigint").alias("merges"), F.lit("waiting").alias("problem"))
    faulty = _coverage(merges).where((F.col("merges") != 1) & (F.col("start") <= F.col("end")))
    first, last = (F.floor(F.col(end) / BLOCK) for end in ("start", "end"))
    blocks = faulty.withColumn("block", F.explode(F.sequence(first, last)))
    passed = records.where(~_is_waiting()).withColumn("block", F.floor(F.col("offset") / BLOCK))
    met = passed.join(blocks, [*PARTITION, "block"]).where(F.col("offset").between(F.col("start"), F.col("end")))
    problem = F.when(F.col("merges") > 1, "repeated").otherwise("lost")
    return met.select(*PARTITION, "offset", "merges", problem.alias("problem")).unionByName(waiting)
