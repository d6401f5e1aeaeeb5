"""The monitoring API's answers and the dashboard's panels over the stored data.

Endpoint jobs take the API's arguments plus an explicit clock (``as_of``); panel jobs
take the dashboard's time range. Defaults are the dashboard's: the last hour of the
topic's week.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.bands import CURVE_STEPS, band
from heatwatch.operators import series, stats
from heatwatch.operators.readings import alerts, complete, in_range
from heatwatch.operators.serving import (
    ALERT_LIMIT_DEFAULT,
    SNAPSHOT_LOOKBACK_S,
    TREND_DAYS_DEFAULT,
    alert_count_panel,
    critical_machines,
    daily_trend,
    fleet_snapshot,
    recent_alerts,
    snapshot_history,
)
from heatwatch.plans import defaults, topic
from heatwatch.sources.tables import all_readings, topic_readings


def _topic(spark, data_dir) -> DataFrame:
    return complete(topic_readings(spark, data_dir, keep=()))


def alerts_endpoint(spark: SparkSession, data_dir: str, limit: int = ALERT_LIMIT_DEFAULT, as_of: int = defaults.AS_OF) -> DataFrame:
    """GET /api/alerts: the newest alerts (at most 20 rows), ranked, with the row count."""
    return recent_alerts(_topic(spark, data_dir), as_of, limit)


def realtime_metrics_endpoint(spark: SparkSession, data_dir: str, as_of: int = defaults.AS_OF, lookback: int = SNAPSHOT_LOOKBACK_S) -> DataFrame:
    """GET /api/metrics/realtime: the fleet snapshot of the hour before ``as_of``."""
    return fleet_snapshot(_topic(spark, data_dir), as_of, lookback)


def batch_trends_endpoint(spark: SparkSession, data_dir: str, days: int = TREND_DAYS_DEFAULT, as_of: int = defaults.AS_OF) -> DataFrame:
    """GET /api/batch/trends: fleet mean per day for the last ``days`` days."""
    return daily_trend(spark, complete(all_readings(spark, data_dir)), as_of, days)


def fleet_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The realtime snapshot backfilled for the last second of every hour of the week."""
    grid = (defaults.HISTORY_FIRST_AS_OF, defaults.HISTORY_STEP_S, defaults.HISTORY_HOURS)
    return snapshot_history(spark, _topic(spark, data_dir), grid)


def grafana_query_endpoint(spark: SparkSession, data_dir: str, body: str = defaults.DEFAULT_QUERY_BODY, step_s: int = series.DEFAULT_STEP_S) -> DataFrame:
    """POST /api/grafana/query: one metric's points over the body's range.

    Only the first target is read (a missing target means ``alerts``). An unknown metric,
    an unparsable body or range is an argument error (``ValueError``).
    """
    start, end, metric = parse_request(body)
    readings = in_range(complete(all_readings(spark, data_dir)), start, end)
    return series.newest_first(series.metric_series(readings, metric, step_s))


def parse_request(body: str) -> tuple[int, int, str]:
    """(from_s, to_s, metric) of a dashboard query body, validated like the service."""
    import datetime as dt

    try:
        data = json.loads(body)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"request body is not JSON: {exc}") from exc
    if not isinstance(data, dict):
        raise ValueError("request body must be a JSON object")
    targets = data.get("targets", [{}])
    if not isinstance(targets, list) or not targets:
        raise ValueError("targets must be a non-empty list")
    first = targets[0] if isinstance(targets[0], dict) else {}
    metric = first.get("target", "alerts")
    if metric not in series.METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    rng = data.get("range") or {}
    try:
        bounds = [dt.datetime.fromisoformat(str(rng[k]).replace("Z", "+00:00")) for k in ("from", "to")]
    except (KeyError, ValueError) as exc:
        raise ValueError(f"range.from and range.to must be ISO-8601 instants: {exc}") from exc
    start, end = (int(b.replace(tzinfo=b.tzinfo or dt.timezone.utc).timestamp() // 1) for b in bounds)
    return start, end, metric


def critical_alerts_panel(spark: SparkSession, data_dir: str, start: int = defaults.RANGE_START, end: int = defaults.RANGE_END) -> DataFrame:
    """Stat panel: alerts in the range, graded green, yellow from 5, red from 10."""
    return alert_count_panel(_topic(spark, data_dir), start, end)


def critical_machines_panel(spark: SparkSession, data_dir: str, start: int = defaults.RANGE_START, end: int = defaults.RANGE_END, threshold: float = 80.0) -> DataFrame:
    """Gauge: machines whose latest temperature in the range is critical, hottest first."""
    return critical_machines(_topic(spark, data_dir), start, end, threshold)


def temperature_curve_panel(spark: SparkSession, data_dir: str, start: int = defaults.RANGE_START, end: int = defaults.RANGE_END) -> DataFrame:
    """Curve: per machine and minute the mean temperature, with its colour."""
    points = series.temperature_series(in_range(_topic(spark, data_dir), start, end))
    return points.select(
        F.col("series").alias("machine_id"),
        "ts_ms",
        "value",
        band(F.col("value"), CURVE_STEPS, as_float_compare=False).alias("band"),
    )


def alert_distribution_panel(spark: SparkSession, data_dir: str, start: int = defaults.RANGE_START, end: int = defaults.RANGE_END) -> DataFrame:
    """Pie: alert count and percent of all alerts per machine in the range."""
    return stats.alert_share(alerts(in_range(_topic(spark, data_dir), start, end)))


# Reference SQL for the default answers (DuckDB). The clock is 2025-06-07T23:59:59Z and
# the panels' range the hour ending then.
_TOPIC_COMPLETE = f"SELECT *, {topic.SQL_CENTS} AS ct FROM ({topic.DECODED_TOPIC_SQL}) WHERE {topic.SQL_COMPLETE}"
_IN_RANGE = f"{_TOPIC_COMPLETE} AND timestamp BETWEEN 1749337200 AND 1749340799"
_ALERT_ORDER = "ORDER BY timestamp DESC, machine_id ASC, temperature DESC"

ALERTS_ENDPOINT_SQL = f"""
WITH a AS (
  SELECT timestamp, machine_id, temperature FROM ({_TOPIC_COMPLETE})
  WHERE {topic.SQL_ALERT} AND timestamp <= 1749340799 {_ALERT_ORDER} LIMIT 20
)
SELECT CAST(row_number() OVER ({_ALERT_ORDER}) AS INTEGER) AS rank, timestamp, machine_id, temperature,
       CAST(count(*) OVER () AS INTEGER) AS count
FROM a
"""

CRITICAL_ALERTS_PANEL_SQL = f"""
SELECT count(*) AS alerts,
       CASE WHEN count(*) >= 10 THEN 'red' WHEN count(*) >= 5 THEN 'yellow' ELSE 'green' END AS band
FROM ({_IN_RANGE}) WHERE {topic.SQL_ALERT}
"""

CRITICAL_MACHINES_PANEL_SQL = f"""
WITH l AS (
  SELECT machine_id, temperature FROM ({_IN_RANGE})
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, temperature DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY temperature DESC, machine_id ASC) AS INTEGER) AS rank, machine_id, temperature,
       'red' AS band
FROM l WHERE {topic.SQL_ALERT}
"""

TEMPERATURE_CURVE_PANEL_SQL = f"""
WITH p AS (
  SELECT machine_id, timestamp // 60 * 60000 AS ts_ms, {topic.sql_mean("ct")} AS value
  FROM ({_IN_RANGE}) GROUP BY machine_id, timestamp // 60
)
SELECT machine_id, ts_ms, value,
       CASE WHEN value IS NULL THEN NULL WHEN value >= 80 THEN 'red' WHEN value >= 75 THEN 'orange' ELSE 'green' END AS band
FROM p
"""

ALERT_DISTRIBUTION_PANEL_SQL = f"""
WITH a AS (SELECT machine_id, count(*) AS alerts FROM ({_IN_RANGE}) WHERE {topic.SQL_ALERT} GROUP BY machine_id)
SELECT machine_id, alerts, {topic.sql_percent("alerts", "(SELECT sum(alerts) FROM a)")} AS percent FROM a
"""

BATCH_TRENDS_ENDPOINT_SQL = f"""
WITH r AS (
  SELECT {topic.SQL_EVENT_DATE} AS date, {topic.SQL_CENTS} AS ct FROM (
    SELECT timestamp, machine_id, temperature FROM temp_archive
    UNION ALL SELECT timestamp, machine_id, temperature FROM ({topic.DECODED_TOPIC_SQL})
  ) WHERE {topic.SQL_COMPLETE} AND timestamp BETWEEN 1748736000 AND 1749340799
),
m AS (SELECT date, {topic.sql_mean("ct")} AS avg_temp FROM r GROUP BY date),
cal AS (SELECT CAST(i + 1 AS INTEGER) AS rank, DATE '2025-06-07' - CAST(i AS INTEGER) AS date FROM range(7) t(i))
SELECT rank, strftime(cal.date, '%Y-%m-%d') AS date, avg_temp FROM cal LEFT JOIN m USING (date)
"""

REALTIME_METRICS_ENDPOINT_SQL = f"""
WITH w AS (SELECT * FROM ({_TOPIC_COMPLETE}) WHERE timestamp BETWEEN 1749337200 AND 1749340799),
l AS (SELECT machine_id, {topic.SQL_ALERT} AS crit FROM w
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, temperature DESC) = 1)
SELECT (SELECT count(*) FROM w WHERE {topic.SQL_ALERT}) AS total_alerts,
       coalesce((SELECT list_sort(list(machine_id)) FROM l WHERE crit), []) AS machines_critical,
       (SELECT {topic.sql_mean("ct")} FROM w) AS avg_temperature,
       (SELECT CASE WHEN max(ct) IS NULL THEN NULL ELSE (2 * max(ct) + 10) // 20 / 10.0 END FROM w) AS max_temperature,
       '2025-06-07T23:59:59' AS timestamp
"""

FLEET_SNAPSHOT_HISTORY_SQL = f"""
WITH g AS (SELECT 1748739599 + 3600 * i AS as_of FROM range(168) t(i)),
w AS (SELECT g.as_of, r.* FROM g JOIN ({_TOPIC_COMPLETE}) r ON r.timestamp BETWEEN g.as_of - 3600 AND g.as_of),
l AS (SELECT as_of, machine_id, {topic.SQL_ALERT} AS crit FROM w
      QUALIFY row_number() OVER (PARTITION BY as_of, machine_id ORDER BY timestamp DESC, temperature DESC) = 1),
c AS (SELECT as_of, list_sort(list(machine_id)) AS ids FROM l WHERE crit GROUP BY as_of),
a AS (SELECT as_of, count(*) FILTER (WHERE {topic.SQL_ALERT}) AS total_alerts, {topic.sql_mean("ct")} AS avg_temperature,
             CASE WHEN max(ct) IS NULL THEN NULL ELSE (2 * max(ct) + 10) // 20 / 10.0 END AS max_temperature
      FROM w GROUP BY as_of)
SELECT g.as_of, coalesce(a.total_alerts, 0) AS total_alerts, coalesce(c.ids, []) AS machines_critical,
       CAST(len(coalesce(c.ids, [])) AS INTEGER) AS critical_count, a.avg_temperature, a.max_temperature
FROM g LEFT JOIN a USING (as_of) LEFT JOIN c USING (as_of)
"""

# The default dashboard query: the temperature metric over the last hour, archive and topic.
GRAFANA_QUERY_ENDPOINT_SQL = f"""
SELECT 'temperature' AS metric, machine_id AS series, timestamp // 60 * 60000 AS ts_ms, {topic.sql_mean("ct")} AS value
FROM (
  SELECT *, {topic.SQL_CENTS} AS ct FROM (
    SELECT timestamp, machine_id, temperature FROM temp_archive
    UNION ALL SELECT timestamp, machine_id, temperature FROM ({topic.DECODED_TOPIC_SQL})
  ) WHERE {topic.SQL_COMPLETE} AND timestamp BETWEEN 1749337200 AND 1749340799
) GROUP BY machine_id, timestamp // 60
"""
