"""Order-dependent views of each machine's readings: status changes and overheat runs.

A window over a whole machine would put a machine that sends a large share of all
readings into one task. Instead each machine's timeline is cut into chunks of
``chunk_s`` seconds of event time: (machine, chunk) is the window partition, so a hot
machine is spread over many tasks. What crosses a chunk edge is carried by a chunk
summary (first and last reading, one row per chunk) and stitched with a second, small
window over those summaries. The answer does not depend on ``chunk_s``; it only sets
how much work one task gets.

Readings are ordered by timestamp, then temperature with NaN highest (Spark's float
order); equal repeats are adjacent and never change the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.exact import DEFAULT_THRESHOLD, is_alert, is_finite

DEFAULT_CHUNK_S = 3600


def chunk_seconds(rows: int, span_s: int, target_rows: int = 2_000_000, hot_share: float = 1 / 3, max_s: int = DEFAULT_CHUNK_S) -> int:
    """Chunk width that keeps one (machine, chunk) window near ``target_rows`` rows even
    if a single machine sent ``hot_share`` of all ``rows`` evenly over ``span_s``."""
    hot_rate = max(rows * hot_share, 1) / max(span_s, 1)
    return int(max(1, min(max_s, target_rows // max(hot_rate, 1e-9))))


def _chunked(readings: DataFrame, chunk_s: int, threshold: float) -> DataFrame:
    return readings.select(
        "machine_id",
        "timestamp",
        "temperature",
        is_alert(F.col("temperature"), threshold).alias("crit"),
        F.floor(F.col("timestamp") / F.lit(chunk_s)).cast("bigint").alias("chunk"),
    )


def _chunk_edges(chunked: DataFrame) -> DataFrame:
    """Per (machine, chunk): whether the previous non-empty chunk ended critical."""
    last = chunked.groupBy("machine_id", "chunk").agg(
        F.max(F.struct("timestamp", "temperature", "crit")).alias("_last")
    )
    w = Window.partitionBy("machine_id").orderBy("chunk")
    return last.select("machine_id", "chunk", F.lag(F.col("_last.crit")).over(w).alias("prev_chunk_crit"))


def status_changes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Readings whose critical state differs from the machine's previous reading.

    A machine's first reading gives a row only if it is critical.
    """
    chunked = _chunked(readings, chunk_s, threshold)
    w = Window.partitionBy("machine_id", "chunk").orderBy("timestamp", "temperature")
    local = chunked.withColumn("_prev", F.lag("crit").over(w))
    inner = local.where(F.col("_prev").isNotNull() & (F.col("crit") != F.col("_prev")))
    heads = local.where(F.col("_prev").isNull()).join(_chunk_edges(chunked), ["machine_id", "chunk"])
    heads = heads.where(F.col("crit") != F.coalesce(F.col("prev_chunk_crit"), F.lit(False)))
    cols = ["machine_id", "timestamp", "temperature", F.col("crit").alias("critical")]
    return inner.select(*cols).unionByName(heads.select(*cols))


def overheat_episodes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Maximal runs of consecutive alerting readings per machine.

    Columns: machine_id, start_ts, end_ts, readings (repeats counted), peak_temp (largest
    finite temperature of the run, NULL if none).
    """
    chunked = _chunked(readings, chunk_s, threshold)
    w = Window.partitionBy("machine_id", "chunk").orderBy("timestamp", "temperature")
    cool = F.when(F.col("crit"), 0).otherwise(1)
    numbered = chunked.withColumn(
        "_grp", F.sum(cool).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_cool_total", F.sum(cool).over(Window.partitionBy("machine_id", "chunk")))
    runs = (
        numbered.where(F.col("crit"))
        .groupBy("machine_id", "chunk", "_grp")
        .agg(
            F.min(F.struct("timestamp", "temperature")).alias("_first"),
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.max(F.when(is_finite(F.col("temperature")), F.col("temperature"))).alias("peak_temp"),
            F.first("_cool_total").alias("_cool_total"),
        )
        .select(
            "machine_id",
            "chunk",
            F.col("_first.timestamp").alias("start_ts"),
            F.col("_first.temperature").alias("_start_temp"),
            "end_ts",
            "readings",
            "peak_temp",
            (F.col("_grp") == 0).alias("_at_begin"),
            (F.col("_grp") == F.col("_cool_total")).alias("_at_end"),
        )
    )
    cols = ["machine_id", "start_ts", "end_ts", "readings", "peak_temp"]
    closed = runs.where(~F.col("_at_begin") & ~F.col("_at_end")).select(*cols)

    # Runs touching a chunk edge (at most two per chunk) are merged across chunks.
    edge = runs.where(F.col("_at_begin") | F.col("_at_end")).join(_chunk_edges(chunked), ["machine_id", "chunk"])
    starts_new = ~(F.col("_at_begin") & F.coalesce(F.col("prev_chunk_crit"), F.lit(False)))
    order = Window.partitionBy("machine_id").orderBy("chunk", "start_ts", "_start_temp")
    grouped = edge.withColumn(
        "_episode", F.sum(F.when(starts_new, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = grouped.groupBy("machine_id", "_episode").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"),
        F.max("peak_temp").alias("peak_temp"),
    )
    return closed.unionByName(merged.select(*cols))
