"""The archive of readings, and the other tables that batch jobs write.

The archive is two tables of Parquet files partitioned by event day: ``stream``, which the
streaming feed appends to, and ``batch``, for imports and backfills. A folder that a
streaming query writes is read by that query's log, so batch jobs cannot add to it. Each row
keeps the topic, partition and offset of its record, so a job can tell what is there already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.calendar import MAX_EPOCH, in_whole_seconds, with_calendar
from heatwatch.functions.codec import decode
from heatwatch.operators.quality import is_rejected, measurements
from heatwatch.session import advised_partitions, is_there

DAY = ("year", "month", "day")
ARCHIVE_COLUMNS = ("timestamp", "machine_id", "temperature", "date", *DAY)
RECORD = ("topic", "partition", "offset")
_SCHEMA = "timestamp bigint, machine_id string, temperature float, date timestamp, topic string, partition int, offset bigint, year int, month int, day int"
READING = "timestamp bigint, machine_id string, temperature float"
CLEAN = "machine_id string, timestamp bigint, temperature float, copies bigint"
ROWS_PER_FILE = 4_000_000
#: What a reading and its record take in a shuffle, besides the machine id.
BYTES_PER_READING = 26
STREAM, BATCH = "stream", "batch"


def _part(spark: SparkSession, path: str, part: str) -> DataFrame:
    """One of the archive's tables; it has no rows before its first write is complete."""
    complete = {STREAM: "_spark_metadata", BATCH: "_SUCCESS"}[part]
    if not is_there(spark, f"{path}/{part}/{complete}"):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(f"{path}/{part}")


def archived_records(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the archive with the record that each came from (NULL if none is known)."""
    return _part(spark, path, STREAM).unionByName(_part(spark, path, BATCH))


def read_archive_at(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the archive stored under ``path``."""
    return archived_records(spark, path).select(*ARCHIVE_COLUMNS)


def by_time(readings: DataFrame) -> DataFrame:
    """Readings and their records laid out by ranges of time of about Spark's advisory partition size.

    Written to the archive, small days get one or two files, and large ones are split, even if
    they come from one part of the topic. ``readings`` are read three times, so they should be stored.
    """
    size = readings.agg(F.sum(F.octet_length("machine_id") + BYTES_PER_READING)).first()[0] or 0
    return readings.repartitionByRange(advised_partitions(readings.sparkSession, size), "timestamp", "offset")


def add_rows(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, laid_out: bool = False) -> None:
    """Append rows with the archive's columns, and those of their records if they have them.

    Rebalancing gives small days one file and splits large ones, whatever their rows hold. Rows
    that are ``laid_out`` already are written as they lie.
    """
    known = {c: F.lit(None).cast("string" if c == "topic" else "bigint" if c == "offset" else "int") for c in RECORD if c not in rows.columns}
    stored = rows.withColumns(known).select(*ARCHIVE_COLUMNS, *RECORD)
    stored = stored if laid_out else stored.hint("rebalance", *map(F.col, DAY))
    stored.write.mode("append").option("maxRecordsPerFile", rows_per_file).partitionBy(*DAY).parquet(f"{path}/{BATCH}")


def backfill(messages: DataFrame, path: str, feed_runs: bool = False) -> None:
    """Add the topic records that the archive does not hold yet, one row for each.

    A job that stopped part-way is just run again. While the feed runs (``feed_runs``), it will
    still add what lies beyond its last record of each topic partition, so only records
    before that are added.
    """
    spark = messages.sparkSession
    missing = messages.join(archived_records(spark, path).select(*RECORD).where("offset is not null"), [*RECORD], "left_anti")
    if feed_runs:
        # One row for each partition of the topic.
        reached = _part(spark, path, STREAM).groupBy("topic", "partition").agg(F.max("offset").alias("_reached"))
        missing = missing.join(F.broadcast(reached), ["topic", "partition"]).where("offset <= _reached")
    add_rows(with_calendar(decode(missing, keep=RECORD)), path)


def compact(spark: SparkSession, path: str, new_path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the archive anew, with few large files for each day.

    Readers go on with the old one until the new one is complete. Stop the feed before, and
    start it with the new path and its old checkpoint afterwards.
    """
    add_rows(archived_records(spark, path), new_path, rows_per_file)


def repair_times(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the archive anew, with readings sent in milliseconds or finer units on their true day.

    The feed and readers change over as for ``compact``.
    """
    add_rows(_in_seconds(archived_records(spark, path)), new_path)


def _in_seconds(rows: DataFrame) -> DataFrame:
    """Archive rows with times beyond the calendar taken as fractions of a second; others as they are."""
    wrong = F.col("timestamp") > MAX_EPOCH
    right = with_calendar(rows.where(wrong).withColumn("timestamp", in_whole_seconds(F.col("timestamp"))).drop("date", *DAY))
    return rows.where(wrong.isNull() | ~wrong).unionByName(right)


# The alert table: the streaming job's file-sink output plus backfilled history.
# A Parquet folder written by a streaming file sink lists its files in a commit log,
# and readers trust only that log; batch output therefore goes to its own folder.

ALERTS_STREAM = "stream"
ALERTS_HISTORY = "history"


def backfill_alerts(alerts: DataFrame, alerts_root: str) -> None:
    """Append alerts found in history next to the streamed alerts."""
    alerts.select("timestamp", "machine_id", "temperature").write.mode("append").parquet(f"{alerts_root}/{ALERTS_HISTORY}")


def read_alert_table(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Streamed and backfilled alerts; either part may still be missing."""
    alerts = spark.createDataFrame([], "timestamp bigint, machine_id string, temperature float")
    for part in (f"{alerts_root}/{part}" for part in (ALERTS_STREAM, ALERTS_HISTORY)):
        if is_there(spark, part):
            alerts = alerts.unionByName(spark.read.schema(alerts.schema).parquet(part))
    return alerts


def route_validated(validated: DataFrame, archive_path: str, quarantine_path: str) -> None:
    """Write valid readings to the archive and other records, with the reason, to quarantine.

    ``validated`` holds records with ``topic``, ``partition``, ``offset``, ``value``, reading
    fields, ``valid`` and ``reason`` (see :func:`heatwatch.operators.quality.validate`). Records
    that are there already are not added again.
    """
    spark = validated.sparkSession
    archived = archived_records(spark, archive_path).select(*RECORD).where("offset is not null")
    valid = validated.where("valid").select("timestamp", "machine_id", "temperature", *RECORD)
    if archived.isEmpty():
        # Nothing to compare with: readings are shuffled once, before they get calendar columns.
        add_rows(with_calendar(by_time(valid)), archive_path, laid_out=True)
    else:
        add_rows(with_calendar(valid.join(archived, [*RECORD], "left_anti")), archive_path)
    invalid = validated.where(~F.col("valid")).select(*RECORD, "value", "reason")
    if is_there(spark, f"{quarantine_path}/_SUCCESS"):
        invalid = invalid.join(spark.read.schema(invalid.schema).parquet(quarantine_path).select(*RECORD), [*RECORD], "left_anti")
    invalid.write.mode("append").parquet(quarantine_path)


def write_clean(readings: DataFrame, path: str) -> DataFrame:
    """Store a clean history under ``path`` and read it back.

    The rows as they were sent are written once, to ``source``, split by whether they are rejected:
    its folder ``rejected=true`` is the quarantine. ``clean`` holds each measurement once,
    partitioned by event day.
    """
    spark = readings.sparkSession
    readings.withColumn("rejected", is_rejected()).write.partitionBy("rejected").parquet(f"{path}/source")
    sent = spark.read.schema(f"{READING}, rejected boolean").parquet(f"{path}/source")
    clean = with_calendar(measurements(sent.where(~F.col("rejected")))).drop("date")
    clean.hint("rebalance", *map(F.col, DAY)).write.partitionBy(*DAY).parquet(f"{path}/clean")
    return spark.read.schema(f"{CLEAN}, year int, month int, day int").parquet(f"{path}/clean").drop(*DAY)


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Store an hourly rollup as a table partitioned by its UTC day (``day`` DATE).

    Days that the table already has are replaced, so a rerun adds nothing. Rows are
    range-partitioned by (day, machine) before writing: each day gets few files, and a day
    too large for one task is split between several.
    """
    day = F.date_from_unix_date(F.floor(F.col("hour_start") / 86400).cast("int"))
    laid_out = rollup.withColumn("day", day).repartitionByRange("day", "machine_id")
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
