"""Batch readers for the stored tables.

Each reader selects only the columns its callers use, so Parquet scans read just those
columns, and expresses filters on stored columns so they are pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.codec import decode
from heatwatch.session import use_utc

MESSAGES = "temp_messages"
ARCHIVE = "temp_archive"
API_CALLS = "api_calls"
MERGES = "archive_merges"

ARCHIVE_COLUMNS = ("timestamp", "machine_id", "temperature", "date", "year", "month", "day")
READING_COLUMNS = ("timestamp", "machine_id", "temperature")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table. Days and calendar parts are defined in UTC, so the session's
    time zone is set to UTC for the jobs that follow."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-distribute a small input that arrives in fewer splits than there are cores.

    A table stored as one large row group is read by one task, and decoding its JSON
    payloads would then use one core. Spreading it by its record key lets the decode
    run on every core; an input large enough to have as many splits as cores (every
    large table) is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records as a topic source delivers them (key, value, partition, offset, ...)."""
    return read_table(spark, data_dir, MESSAGES)


def topic_readings(spark: SparkSession, data_dir: str, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Every topic record decoded to one reading.

    The record's own ``timestamp`` (arrival time) is carried as ``arrival`` when kept.
    """
    messages = read_messages(spark, data_dir)
    cols = [F.col(c).alias("arrival") if c == "timestamp" else F.col(c) for c in keep]
    keys = [c for c in ("partition", "offset") if c not in keep]
    payload = [] if "value" in keep else ["value"]
    spread_out = spread(messages.select(*keys, *cols, *payload), ["partition", "offset"])
    keep_names = tuple("arrival" if c == "timestamp" else c for c in keep)
    return decode(spread_out, keep=keep_names)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive table, all seven columns."""
    return read_table(spark, data_dir, ARCHIVE)


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir).select(*READING_COLUMNS)


def all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived history plus the decoded topic, as one (multiset) readings table."""
    return archive_readings(spark, data_dir).unionByName(topic_readings(spark, data_dir, keep=()))


def read_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_CALLS)


def days_predicate(first_day: dt.date, last_day: dt.date):
    """A predicate on the stored ``year``/``month``/``day`` partition values.

    Written over the partition columns only, so a partitioned archive prunes every
    directory outside the range and a flat file skips row groups by statistics.
    """
    coarse = F.col("year").between(first_day.year, last_day.year)
    # The guard keeps make_date away from years it cannot represent (old millisecond rows).
    stored = F.when(coarse, F.make_date(F.col("year"), F.col("month"), F.col("day")))
    return coarse & stored.between(F.lit(first_day), F.lit(last_day))


def read_archive_days(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Archive rows whose stored day lies in ``first_day..last_day`` (inclusive)."""
    return spark.read.parquet(path).where(days_predicate(first_day, last_day))
