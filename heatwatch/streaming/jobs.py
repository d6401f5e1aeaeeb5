"""Streaming jobs over topic records (any streaming DataFrame with a ``value`` column).

Each job is a plain streaming plan with a checkpoint; the Parquet file sink's commit
log plus the source offsets in the checkpoint make every restart resume exactly where
the last committed batch ended, without losing or repeating a record.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwatch.functions.calendar import bucket_start, event_date, with_calendar
from heatwatch.functions.codec import decode
from heatwatch.functions.exact import DEFAULT_THRESHOLD, mean_of_parts, mean_parts, named
from heatwatch.operators.readings import alerts as alert_filter
from heatwatch.operators.readings import complete, latest_of
from heatwatch.sources.archive import DAY, RECORD, STREAM

ALERT_TRIGGER = "5 seconds"
ARCHIVE_TRIGGER = "10 seconds"
STATE_TRIGGER = "5 seconds"
#: Keeps state on the executors' disks and saves only its changes with each batch.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: After so many batches, the changes of an upsert table are folded into one folder.
FOLD_EVERY = 20


def _trigger(writer, trigger: str | None):
    """``None`` or ``"available-now"`` processes what is there and stops; else an interval."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def alert_readings(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Decoded readings strictly above the threshold; no debounce, no de-duplication."""
    return alert_filter(decode(messages), threshold)


def start_alerting(messages: DataFrame, alerts_path: str, checkpoint: str, threshold: float = DEFAULT_THRESHOLD, trigger: str | None = ALERT_TRIGGER, console: bool = True) -> list[StreamingQuery]:
    """The speed layer: decode, filter, append to an unpartitioned Parquet alert table.

    With ``console`` a second, independent query prints each batch of alerts
    untruncated. Returns the Parquet query first.
    """
    alerts = alert_readings(messages, threshold)
    writer = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", f"{checkpoint}/alerts")
    )
    queries = [_trigger(writer, trigger).start()]
    if console:
        monitor = (
            alerts.writeStream.outputMode("append")
            .format("console")
            .option("truncate", "false")
            .option("checkpointLocation", f"{checkpoint}/console")
        )
        # The monitor runs on the default trigger: a new batch as soon as data is there.
        if trigger in (None, "available-now"):
            monitor = monitor.trigger(availableNow=True)
        queries.append(monitor.start())
    return queries


def start_archiving(messages: DataFrame, archive_path: str, checkpoint: str, trigger: str | None = ARCHIVE_TRIGGER) -> StreamingQuery:
    """The archive feed: append every record to the archive's day partitions.

    Rows without a calendar day (NULL or out-of-range timestamp, undecodable payloads)
    go to the default NULL partition. A late reading lands in its own event day. Each row
    keeps its record's topic, partition and offset, so that a backfill knows what is there.
    """
    rows = with_calendar(decode(messages, keep=RECORD))
    writer = rows.writeStream.format("parquet").partitionBy(*DAY).option("path", f"{archive_path}/{STREAM}").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started inside; a query keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_dedup(messages: DataFrame, output_path: str, checkpoint: str, trigger: str | None = STATE_TRIGGER) -> StreamingQuery:
    """Append each distinct complete reading once, however often and late it is resent.

    Without a lateness cut-off the de-duplication state keeps every distinct reading, so it
    lies on disk and not in the executors' memory.
    """
    readings = complete(decode(messages)).dropDuplicates(["timestamp", "machine_id", "temperature"])
    writer = (
        readings.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    with _settings(messages.sparkSession, LARGE_STATE):
        return _trigger(writer, trigger).start()


# Stateful aggregates are emitted in update mode. Each batch's changed rows are written to
# their own folder, ``changes/batch=<id>`` (overwritten if the batch is retried, so a restart
# repeats nothing). From time to time the newest version of every key goes to
# ``folded/batch=<id>``. The current table is the last complete fold and the changes after it.


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches whose folders are complete."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")) or []
    return sorted(int(one.getPath().getParent().getName().removeprefix("batch=")) for one in found)


def _newest(spark: SparkSession, table_path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest version of every key, from the last fold (one before ``before``, if given) and later changes."""
    folds = [n for n in _batches(spark, f"{table_path}/folded") if before is None or n < before]
    paths = [f"{table_path}/folded/batch={n}" for n in folds[-1:]]
    paths += [f"{table_path}/changes/batch={n}" for n in _batches(spark, f"{table_path}/changes") if not folds or n > folds[-1]]
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/batch(?:=|%3D)(\d+)/[^/]*$", 1).cast("bigint")
    versions = spark.read.parquet(*paths).withColumn("_batch", number)
    values = [c for c in versions.columns if c not in (*keys, "_batch")]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_upserts(aggregated: DataFrame, table_path: str, keys: list[str], checkpoint: str, trigger: str | None = STATE_TRIGGER, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep a table of the newest version of every key while the stream runs.

    A fold makes the folders before the last fold superfluous. Those that this run wrote are
    then removed; readers that began before this fold still find theirs.
    """
    written: list[tuple[int, str]] = []

    def write(rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{table_path}/{kind}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        written.append((batch_id, path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write(batch, "changes", batch_id)
        if (batch_id + 1) % fold_every:
            return
        write(_newest(spark, table_path, keys, before=batch_id), "folded", batch_id)
        needed_from = batch_id - fold_every  # the last fold
        for old in [one for one in written if one[0] < needed_from or one[0] == needed_from and "/changes/" in one[1]]:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old[1])
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            written.remove(old)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_upserts(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The current version of an upsert table."""
    return _newest(spark, table_path, keys)


def alert_counts(messages: DataFrame, step_s: int = 60, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts per event-time bucket; late records still add to their own bucket."""
    hot = alert_filter(complete(decode(messages), calendar_range=True), threshold)
    return hot.groupBy(bucket_start(F.col("timestamp"), step_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("alerts")
    )


def daily_mean_state(messages: DataFrame) -> DataFrame:
    """Running per-date readings count and exact sums (the mean is derived on read)."""
    readings = complete(decode(messages), calendar_range=True)
    return readings.groupBy(event_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), *named(mean_parts(F.col("temperature")))
    )


def daily_mean_view(state: DataFrame) -> DataFrame:
    return state.select("date", "readings", mean_of_parts().alias("avg_temp"))


def machine_status_state(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One state row per machine: its latest reading and how many readings it sent.

    The latest reading is the greatest timestamp (ties to the hotter, NaN highest), so a
    late record never replaces a newer one, whatever the arrival order.
    """
    readings = complete(decode(messages))
    agg = readings.groupBy("machine_id").agg(
        latest_of(F.col("timestamp"), F.col("temperature")).alias("_l"), F.count(F.lit(1)).alias("readings")
    )
    return agg.select(
        "machine_id",
        F.col("_l.ts").alias("latest_ts"),
        F.col("_l.temperature").alias("latest_temp"),
        (F.col("_l.temperature") > F.lit(float(threshold)).cast("float")).alias("critical"),
        "readings",
    )
