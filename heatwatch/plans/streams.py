"""Streaming jobs run over a stored topic dump until it is consumed, then read back.

Each run uses new output and checkpoint folders under the session's shared folder, so
runs never interfere; the same functions drive the Kafka-fed applications in
``heatwatch.apps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.plans import topic
from heatwatch.session import fresh_dir
from heatwatch.sources.archive import read_archive_at
from heatwatch.sources.tables import MESSAGES
from heatwatch.sources.topic import read_topic_files
from heatwatch.streaming import jobs


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored topic table, a file or a folder of files, as a stream source.

    A stream cannot start from the path of a single file, but from a pattern that matches it.
    """
    return read_topic_files(spark, f"{data_dir.rstrip('/')}/{{{MESSAGES}.parquet}}")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def alert_stream(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    """The speed layer over the whole topic: the alert table once everything is consumed."""
    run = fresh_dir(spark, "alert-stream")
    queries = jobs.start_alerting(topic_stream(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint", threshold, trigger=None, console=False)
    _await(*queries)
    return spark.read.parquet(f"{run}/alerts")


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive feed over the whole topic, read back from the partitioned archive."""
    run = fresh_dir(spark, "archive-stream")
    _await(jobs.start_archiving(topic_stream(spark, data_dir), f"{run}/archive", f"{run}/checkpoint", trigger=None))
    return read_archive_at(spark, f"{run}/archive")


def dedup_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct complete reading once, after the whole topic is consumed."""
    run = fresh_dir(spark, "dedup-stream")
    _await(jobs.start_dedup(topic_stream(spark, data_dir), f"{run}/readings", f"{run}/checkpoint", trigger=None))
    return spark.read.parquet(f"{run}/readings")


def alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alert counts per event minute, as of the end of the topic."""
    run = fresh_dir(spark, "alert-counts")
    _await(jobs.start_upserts(jobs.alert_counts(topic_stream(spark, data_dir)), f"{run}/counts", ["window_start"], f"{run}/checkpoint", trigger=None))
    return jobs.read_upserts(spark, f"{run}/counts", ["window_start"])


def daily_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily fleet mean by event date, as of the end of the topic."""
    run = fresh_dir(spark, "daily-mean")
    _await(jobs.start_upserts(jobs.daily_mean_state(topic_stream(spark, data_dir)), f"{run}/state", ["date"], f"{run}/checkpoint", trigger=None))
    return jobs.daily_mean_view(jobs.read_upserts(spark, f"{run}/state", ["date"]))


def live_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's latest temperature and critical flag, kept current by a stream."""
    run = fresh_dir(spark, "live-status")
    _await(jobs.start_upserts(jobs.machine_status_state(topic_stream(spark, data_dir)), f"{run}/status", ["machine_id"], f"{run}/checkpoint", trigger=None))
    return jobs.read_upserts(spark, f"{run}/status", ["machine_id"])


# Reference SQL for the streams' final results (DuckDB).
ALERT_STREAM_SQL = f"""
SELECT timestamp, machine_id, temperature FROM ({topic.DECODED_TOPIC_SQL}) WHERE {topic.SQL_ALERT}
"""

ARCHIVE_STREAM_SQL = f"""
WITH r AS (
  SELECT timestamp, machine_id, temperature,
         CASE WHEN {topic.SQL_IN_CALENDAR} THEN make_timestamp(timestamp * 1000000) END AS date
  FROM ({topic.DECODED_TOPIC_SQL})
)
SELECT timestamp, machine_id, temperature, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM r
"""

ALERT_COUNTS_STREAM_SQL = f"""
SELECT timestamp // 60 * 60 AS window_start, count(*) AS alerts FROM ({topic.DECODED_TOPIC_SQL})
WHERE {topic.SQL_COMPLETE} AND {topic.SQL_IN_CALENDAR} AND {topic.SQL_ALERT} GROUP BY timestamp // 60
"""

DAILY_MEAN_STREAM_SQL = f"""
SELECT {topic.SQL_EVENT_DATE} AS date, count(*) AS readings, {topic.sql_mean("ct")} AS avg_temp
FROM (SELECT *, {topic.SQL_CENTS} AS ct FROM ({topic.DECODED_TOPIC_SQL}) WHERE {topic.SQL_COMPLETE} AND {topic.SQL_IN_CALENDAR})
GROUP BY 1
"""

DEDUP_READING_STREAM_SQL = f"""
SELECT DISTINCT timestamp, machine_id, temperature FROM ({topic.DECODED_TOPIC_SQL}) WHERE {topic.SQL_COMPLETE}
"""

LIVE_MACHINE_STATUS_SQL = f"""
WITH c AS (SELECT * FROM ({topic.DECODED_TOPIC_SQL}) WHERE {topic.SQL_COMPLETE}),
n AS (SELECT machine_id, count(*) AS readings FROM c GROUP BY machine_id),
l AS (SELECT machine_id, timestamp AS latest_ts, temperature AS latest_temp, {topic.SQL_ALERT} AS critical FROM c
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, temperature DESC) = 1)
SELECT machine_id, latest_ts, latest_temp, critical, readings FROM l JOIN n USING (machine_id)
"""
