"""Analytics over all history: the archive plus the decoded topic.

Machine ids are exact strings throughout: case, spacing or hyphen variants are
separate machines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.calendar import event_date
from heatwatch.functions.exact import MEAN_PARTS, mean_of_parts, mean_parts, named
from heatwatch.operators import sequences, series, stats
from heatwatch.operators.readings import alerts, complete
from heatwatch.operators.serving import history_panel, latest_per_machine
from heatwatch.plans import defaults, topic
from heatwatch.session import fresh_dir
from heatwatch.sources.archive import write_rollup
from heatwatch.sources.tables import all_readings, archive_readings, read_archive, read_messages, topic_readings



# Reference SQL (DuckDB, over views named like the tables) restating three archive jobs.
# ``c`` is the exact value in hundredths; means round half up to one decimal.
SERIES_BATCH_TRENDS_SQL = """
WITH r AS (
  SELECT timestamp, CASE WHEN isfinite(temperature) THEN CAST(round(CAST(temperature AS DOUBLE) * 100) AS BIGINT) END AS c FROM temp_archive
  WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND temperature IS NOT NULL
    AND timestamp BETWEEN 0 AND 253402300799
)
SELECT 'batch_trends' AS metric, 'fleet' AS series, (timestamp // 86400) * 86400000 AS ts_ms,
       CASE WHEN count(c) = 0 THEN NULL ELSE sign(sum(c)) * ((2 * abs(sum(c)) + 10 * count(c)) // (20 * count(c))) / 10.0 END AS value
FROM r GROUP BY timestamp // 86400
"""

MACHINE_TYPE_DAILY_TREND_SQL = """
WITH r AS (
  SELECT DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER) AS date,
         regexp_replace(machine_id, '_[0-9]+$', '') AS machine_type,
         temperature, CASE WHEN isfinite(temperature) THEN CAST(round(CAST(temperature AS DOUBLE) * 100) AS BIGINT) END AS c
  FROM temp_archive
  WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND temperature IS NOT NULL
    AND timestamp BETWEEN 0 AND 253402300799
)
SELECT date, machine_type, count(*) AS readings,
       count(*) FILTER (WHERE (temperature > CAST(80.0 AS FLOAT) OR isnan(temperature))) AS alerts,
       CASE WHEN count(c) = 0 THEN NULL ELSE sign(sum(c)) * ((2 * abs(sum(c)) + 10 * count(c)) // (20 * count(c))) / 10.0 END AS avg_temp
FROM r GROUP BY date, machine_type
"""

# The seven days ending 2025-05-31 (the default), with their unweighted mean.
HISTORY_TREND_PANEL_SQL = """
WITH days AS (SELECT DATE '2025-05-25' + CAST(i AS INTEGER) AS date FROM range(7) t(i)),
r AS (
  SELECT DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER) AS date,
         CASE WHEN isfinite(temperature) THEN CAST(round(CAST(temperature AS DOUBLE) * 100) AS BIGINT) END AS c
  FROM temp_archive
  WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND temperature IS NOT NULL
    AND timestamp BETWEEN 1748131200 AND 1748735999
),
m AS (
  SELECT date, CASE WHEN count(c) = 0 THEN NULL
                    ELSE sign(sum(c)) * ((2 * abs(sum(c)) + 10 * count(c)) // (20 * count(c))) / 10.0 END AS avg_temp
  FROM r GROUP BY date
),
t AS (SELECT days.date, m.avg_temp FROM days LEFT JOIN m USING (date)),
p AS (
  SELECT sum(CAST(round(avg_temp * 10) AS BIGINT)) AS s, count(avg_temp) AS n FROM t
)
SELECT t.date, t.avg_temp,
       CASE WHEN p.n = 0 THEN NULL ELSE sign(p.s) * ((2 * abs(p.s) + p.n) // (2 * p.n)) / 10.0 END AS period_mean
FROM t, p
"""

ARCHIVE_PARTITION_STATS_SQL = """
SELECT year, month, day, count(*) AS rows,
       count(*) FILTER (WHERE timestamp IS NULL OR machine_id IS NULL OR temperature IS NULL) AS incomplete,
       count(DISTINCT machine_id) AS machines, min(timestamp) AS min_ts, max(timestamp) AS max_ts,
       count(*) FILTER (WHERE (temperature > CAST(80.0 AS FLOAT) OR isnan(temperature))) AS alerts
FROM temp_archive GROUP BY year, month, day
"""

def _complete_history(spark, data_dir, calendar_range=False) -> DataFrame:
    return complete(all_readings(spark, data_dir), calendar_range=calendar_range)


def machine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: readings, mean and maximum temperature, and the last reading."""
    return stats.machine_stats(_complete_history(spark, data_dir))


def alert_share_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and percent of all alerts per machine over all history."""
    return stats.alert_share(alerts(_complete_history(spark, data_dir)))


def alert_share_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and percent of all alerts per machine type."""
    return stats.alert_share(alerts(_complete_history(spark, data_dir)), key="machine_type")


def alert_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: each machine's alerts and share of that day's alerts."""
    return stats.alert_share_daily(alerts(_complete_history(spark, data_dir, calendar_range=True)))


def daily_machine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and event day: readings, alerts, mean, maximum and last temperature."""
    return stats.daily_machine_stats(_complete_history(spark, data_dir, calendar_range=True))


def hourly_machine_rollup(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Per machine and hour: readings, alerts, mean, minimum and maximum.

    The rollup is written as a table partitioned by day (to ``table_path``, or a new
    folder under the shared folder) and read back.
    """
    path = table_path or fresh_dir(spark, "hourly-rollup")
    write_rollup(stats.hourly_machine_rollup(_complete_history(spark, data_dir, calendar_range=True)), path)
    return spark.read.parquet(path).select("machine_id", "hour_start", "readings", "alerts", "avg_temp", "min_temp", "max_temp")


def machine_type_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and machine type over the archive: readings, alerts, mean."""
    return stats.machine_type_daily_trend(complete(archive_readings(spark, data_dir), calendar_range=True))


def archive_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day partition: rows, incomplete rows, machines, time bounds, alerts."""
    return stats.partition_stats(read_archive(spark, data_dir))


def approx_active_machines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting machines per event day."""
    return stats.approx_active_machines(_complete_history(spark, data_dir, calendar_range=True))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per machine."""
    return stats.approx_quantiles(_complete_history(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's latest reading over archive and topic, with its critical flag."""
    latest = latest_per_machine(_complete_history(spark, data_dir, calendar_range=True))
    return latest.select(
        "machine_id",
        F.col("ts").alias("latest_ts"),
        F.col("temperature").alias("latest_temp"),
        (F.col("temperature") > F.lit(80.0).cast("float")).alias("critical"),
    )


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows and decoded topic records as one table, tagged by source."""
    return archive_readings(spark, data_dir).select(F.lit("archive").alias("source"), "*").unionByName(
        topic_readings(spark, data_dir, keep=()).select(F.lit("topic").alias("source"), "*")
    )


def _volume(spark: SparkSession, data_dir: str, with_archive: bool) -> tuple[int, int]:
    """(rows, seconds spanned) of the inputs, from cheap column aggregates (no decoding)."""
    topic = read_messages(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), F.unix_seconds(F.min("timestamp")).alias("lo"), F.unix_seconds(F.max("timestamp")).alias("hi")
    ).first()
    rows, lo, hi = topic["n"], topic["lo"], topic["hi"]
    if with_archive:
        arch = read_archive(spark, data_dir).agg(F.count(F.lit(1)).alias("n"), F.unix_seconds(F.min("date")).alias("lo")).first()
        rows += arch["n"]
        lo = min(x for x in (lo, arch["lo"]) if x is not None) if (lo is not None or arch["lo"] is not None) else None
    span = (hi - lo) if (lo is not None and hi is not None) else 86400
    return rows, max(span, 1)


def overheat_episodes(spark: SparkSession, data_dir: str, chunk_s: int | None = None) -> DataFrame:
    """Runs of consecutive alerting readings per machine over all history.

    The chunk width follows the data volume (see ``sequences.chunk_seconds``) unless given.
    """
    if chunk_s is None:
        chunk_s = sequences.chunk_seconds(*_volume(spark, data_dir, with_archive=True))
    return sequences.overheat_episodes(_complete_history(spark, data_dir, calendar_range=True), chunk_s=chunk_s)


def machine_status_changes(spark: SparkSession, data_dir: str, chunk_s: int | None = None) -> DataFrame:
    """Moments when a machine turns critical or recovers (decoded topic)."""
    if chunk_s is None:
        chunk_s = sequences.chunk_seconds(*_volume(spark, data_dir, with_archive=False))
    return sequences.status_changes(complete(topic_readings(spark, data_dir, keep=())), chunk_s=chunk_s)


def series_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature metric for all history: per machine and minute, the mean."""
    return series.temperature_series(series.series_readings(all_readings(spark, data_dir)))


def series_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts metric for all history: alerts per minute."""
    return series.alert_series(series.series_readings(all_readings(spark, data_dir)))


def series_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine_status metric for all history: per machine and minute, 1 or 0."""
    return series.status_series(series.series_readings(all_readings(spark, data_dir)))


def series_batch_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch_trends metric over the archive: daily fleet means at UTC midnight."""
    return series.trend_series(series.series_readings(archive_readings(spark, data_dir)))


def history_trend_panel(spark: SparkSession, data_dir: str, last_day: dt.date = defaults.HISTORY_LAST_DAY) -> DataFrame:
    """Daily archive means of the seven days ending ``last_day`` and their mean."""
    return history_panel(spark, complete(archive_readings(spark, data_dir)), last_day)


def trend_restatement(spark: SparkSession, data_dir: str, topic_first_day: dt.date = defaults.TOPIC_FIRST_DAY) -> DataFrame:
    """How late topic readings change archived daily means, per affected day.

    Late readings are complete topic readings whose event day is before the topic's
    first day. Only the affected days' archive rows are aggregated: the (small) set of
    affected days filters the archive through a semi-join before its aggregate.
    """
    first_epoch = int(dt.datetime(topic_first_day.year, topic_first_day.month, topic_first_day.day, tzinfo=dt.timezone.utc).timestamp())
    late = complete(topic_readings(spark, data_dir, keep=())).where(
        F.col("timestamp").between(0, first_epoch - 1)
    )
    late_sums = _day_sums(late)
    archived = complete(archive_readings(spark, data_dir)).where(F.col("timestamp").between(0, first_epoch - 1))
    affected = archived.withColumn("_d", event_date(F.col("timestamp"))).join(
        late_sums.select(F.col("date").alias("_d")), "_d", "left_semi"
    )
    archived_sums = _day_sums(affected).select("date", *MEAN_PARTS, mean_of_parts().alias("archived_avg"))
    late_sums = late_sums.withColumnsRenamed({part: f"_late{part}" for part in MEAN_PARTS})
    joined = late_sums.join(archived_sums, "date", "left")
    both = {part: F.coalesce(part, F.lit(0)) + F.coalesce(f"_late{part}", F.lit(0)) for part in MEAN_PARTS}
    return joined.withColumns(both).select("date", F.col("readings").alias("late_rows"), "archived_avg", mean_of_parts().alias("restated_avg"))


def _day_sums(readings: DataFrame) -> DataFrame:
    """Per event date, the number of readings and the parts of their mean."""
    return readings.groupBy(event_date(F.col("timestamp")).alias("date")).agg(F.count(F.lit(1)).alias("readings"), *named(mean_parts(F.col("temperature"))))


# Reference SQL for the jobs over archive plus decoded topic (DuckDB).
_HISTORY = f"""SELECT timestamp, machine_id, temperature FROM temp_archive
UNION ALL SELECT timestamp, machine_id, temperature FROM ({topic.DECODED_TOPIC_SQL})"""
_COMPLETE = f"SELECT *, {topic.SQL_CENTS} AS ct FROM ({_HISTORY}) WHERE {topic.SQL_COMPLETE}"
_COMPLETE_CAL = f"{_COMPLETE} AND {topic.SQL_IN_CALENDAR}"
_LATEST_ORDER = "ORDER BY timestamp DESC, temperature DESC"

MACHINE_STATS_SQL = f"""
WITH c AS ({_COMPLETE}),
l AS (SELECT machine_id, temperature AS last_temp, timestamp AS last_ts FROM c
      QUALIFY row_number() OVER (PARTITION BY machine_id {_LATEST_ORDER}) = 1),
a AS (SELECT machine_id, count(*) AS readings, {topic.sql_mean("ct")} AS mean_temp, max(ct) / 100.0 AS max_temp
      FROM c GROUP BY machine_id)
SELECT a.machine_id, readings, mean_temp, max_temp, last_temp, last_ts FROM a JOIN l USING (machine_id)
"""

ALERT_SHARE_MACHINE_SQL = f"""
WITH a AS (SELECT machine_id, count(*) AS alerts FROM ({_COMPLETE}) WHERE {topic.SQL_ALERT} GROUP BY machine_id)
SELECT machine_id, alerts, {topic.sql_percent("alerts", "(SELECT sum(alerts) FROM a)")} AS percent FROM a
"""

ALERT_SHARE_TYPE_SQL = f"""
WITH a AS (SELECT regexp_replace(machine_id, '_[0-9]+$', '') AS machine_type, count(*) AS alerts
           FROM ({_COMPLETE}) WHERE {topic.SQL_ALERT} GROUP BY 1)
SELECT machine_type, alerts, {topic.sql_percent("alerts", "(SELECT sum(alerts) FROM a)")} AS percent FROM a
"""

ALERT_SHARE_DAILY_SQL = f"""
WITH a AS (SELECT {topic.SQL_EVENT_DATE} AS date, machine_id, count(*) AS alerts
           FROM ({_COMPLETE_CAL}) WHERE {topic.SQL_ALERT} GROUP BY 1, 2),
t AS (SELECT date, sum(alerts) AS total FROM a GROUP BY date)
SELECT a.date, machine_id, alerts, {topic.sql_percent("alerts", "total")} AS percent FROM a JOIN t USING (date)
"""

DAILY_MACHINE_STATS_SQL = f"""
WITH c AS (SELECT *, {topic.SQL_EVENT_DATE} AS date FROM ({_COMPLETE_CAL})),
l AS (SELECT machine_id, date, temperature AS last_temp FROM c
      QUALIFY row_number() OVER (PARTITION BY machine_id, date {_LATEST_ORDER}) = 1),
a AS (SELECT machine_id, date, count(*) AS readings, count(*) FILTER (WHERE {topic.SQL_ALERT}) AS alerts,
             {topic.sql_mean("ct")} AS avg_temp, max(ct) / 100.0 AS max_temp FROM c GROUP BY machine_id, date)
SELECT a.machine_id, a.date, readings, alerts, avg_temp, max_temp, last_temp FROM a JOIN l USING (machine_id, date)
"""

HOURLY_MACHINE_ROLLUP_SQL = f"""
SELECT machine_id, timestamp // 3600 * 3600 AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE {topic.SQL_ALERT}) AS alerts, {topic.sql_mean("ct")} AS avg_temp,
       min(ct) / 100.0 AS min_temp, max(ct) / 100.0 AS max_temp
FROM ({_COMPLETE_CAL}) GROUP BY machine_id, timestamp // 3600
"""

LATEST_READINGS_SQL = f"""
SELECT machine_id, timestamp AS latest_ts, temperature AS latest_temp, {topic.SQL_ALERT} AS critical
FROM ({_COMPLETE_CAL}) QUALIFY row_number() OVER (PARTITION BY machine_id {_LATEST_ORDER}) = 1
"""

SERIES_TEMPERATURE_SQL = f"""
SELECT 'temperature' AS metric, machine_id AS series, timestamp // 60 * 60000 AS ts_ms, {topic.sql_mean("ct")} AS value
FROM ({_COMPLETE_CAL}) GROUP BY machine_id, timestamp // 60
"""

SERIES_ALERTS_SQL = f"""
SELECT 'alerts' AS metric, 'fleet' AS series, timestamp // 60 * 60000 AS ts_ms, CAST(count(*) AS DOUBLE) AS value
FROM ({_COMPLETE_CAL}) WHERE {topic.SQL_ALERT} GROUP BY timestamp // 60
"""

SERIES_MACHINE_STATUS_SQL = f"""
SELECT 'machine_status' AS metric, machine_id AS series, timestamp // 60 * 60000 AS ts_ms,
       CASE WHEN {topic.SQL_ALERT} THEN 1.0 ELSE 0.0 END AS value
FROM ({_COMPLETE_CAL}) QUALIFY row_number() OVER (PARTITION BY machine_id, timestamp // 60 {_LATEST_ORDER}) = 1
"""

MACHINE_STATUS_CHANGES_SQL = f"""
WITH r AS (
  SELECT machine_id, timestamp, temperature, {topic.SQL_ALERT} AS critical,
         lag({topic.SQL_ALERT}) OVER (PARTITION BY machine_id ORDER BY timestamp, temperature) AS prev
  FROM ({topic.DECODED_TOPIC_SQL}) WHERE {topic.SQL_COMPLETE}
)
SELECT machine_id, timestamp, temperature, critical FROM r WHERE critical != coalesce(prev, false)
"""

OVERHEAT_EPISODES_SQL = f"""
WITH r AS (
  SELECT machine_id, timestamp, temperature, {topic.SQL_ALERT} AS hot,
         sum(CASE WHEN {topic.SQL_ALERT} THEN 0 ELSE 1 END) OVER (
           PARTITION BY machine_id ORDER BY timestamp, temperature ROWS UNBOUNDED PRECEDING) AS grp
  FROM ({_COMPLETE_CAL})
)
SELECT machine_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS readings,
       max(CASE WHEN isfinite(temperature) THEN temperature END) AS peak_temp
FROM r WHERE hot GROUP BY machine_id, grp
"""

TREND_RESTATEMENT_SQL = f"""
WITH late AS (
  SELECT {topic.SQL_EVENT_DATE} AS date, {topic.SQL_CENTS} AS ct FROM ({topic.DECODED_TOPIC_SQL})
  WHERE {topic.SQL_COMPLETE} AND timestamp BETWEEN 0 AND 1748735999
),
arch AS (
  SELECT {topic.SQL_EVENT_DATE} AS date, {topic.SQL_CENTS} AS ct FROM temp_archive
  WHERE {topic.SQL_COMPLETE} AND timestamp BETWEEN 0 AND 1748735999
),
days AS (SELECT date, count(*) AS late_rows FROM late GROUP BY date),
a AS (SELECT date, ct FROM arch WHERE date IN (SELECT date FROM days)),
b AS (SELECT date, ct FROM a UNION ALL SELECT date, ct FROM late),
am AS (SELECT date, {topic.sql_mean("ct")} AS archived_avg FROM a GROUP BY date),
bm AS (SELECT date, {topic.sql_mean("ct")} AS restated_avg FROM b GROUP BY date)
SELECT days.date, late_rows, archived_avg, restated_avg FROM days LEFT JOIN am USING (date) LEFT JOIN bm USING (date)
"""
