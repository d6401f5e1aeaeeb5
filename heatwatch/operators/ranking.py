"""Consecutive global ranks without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.session import shared_dir


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order`` (which must be a total order).

    ``row_number`` over an unpartitioned window moves every row into one task. Instead
    the rows are range-partitioned by the order, numbered within each partition, and
    shifted by the row counts of all earlier partitions (one row per partition, a
    bounded table). The sorted rows are checkpointed first so that both uses see the
    same partitioning.
    """
    shared_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = placed.withColumn("_i", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c")).select(
        "_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off")
    )
    ranked = local.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_i")).cast("int"))
    return ranked.drop("_pid", "_i", "_off")
