"""Jobs on the clean history: alert triage, rule tests, machine groups and the weekly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.operators import alerting, grouping
from heatwatch.plans import defaults, topic
from heatwatch.session import fresh_dir
from heatwatch.sources.archive import write_clean
from heatwatch.sources.tables import all_readings

# Reference SQL (DuckDB) for the jobs below.
CLEAN_READINGS_SQL = f"""
WITH s AS (
  SELECT translate(regexp_replace(machine_id, '[\\p{{Z}}\\p{{Cc}}\\p{{Cf}}]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_') AS machine_id,
         CASE WHEN timestamp <= 253402300799 THEN timestamp WHEN timestamp // 1000 <= 253402300799 THEN timestamp // 1000
              WHEN timestamp // 1000000 <= 253402300799 THEN timestamp // 1000000 ELSE timestamp // 1000000000 END AS timestamp,
         temperature
  FROM ({topic.UNIFIED_READINGS_SQL}))
SELECT machine_id, timestamp, temperature, count(*) AS copies FROM s
WHERE machine_id <> '' AND timestamp >= 0 AND isfinite(temperature) GROUP BY ALL
"""

ALERT_TRIAGE_SQL = f"""
WITH n AS (SELECT machine_id, timestamp, temperature, round(CAST(temperature AS DOUBLE) * 100) AS c,
                  median(round(CAST(temperature AS DOUBLE) * 100)) OVER (PARTITION BY machine_id ORDER BY timestamp, temperature
                    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS m
           FROM ({CLEAN_READINGS_SQL}))
SELECT machine_id, timestamp, temperature, m / 100 AS usual, coalesce(c - m > 6000, false) AS fault FROM n WHERE temperature > 80
"""

ALERT_RULE_BACKTEST_SQL = f"""
WITH r AS (SELECT machine_id, timestamp, temperature, row_number() OVER (PARTITION BY machine_id ORDER BY timestamp, temperature) AS place
           FROM ({CLEAN_READINGS_SQL})),
h AS (SELECT r.*, CAST(threshold AS INTEGER) AS threshold, place - row_number() OVER (PARTITION BY machine_id, threshold ORDER BY place) AS spell
      FROM r JOIN range(70, 91) t(threshold) ON temperature > threshold),
n AS (SELECT *, row_number() OVER w AS nth, timestamp - first_value(timestamp) OVER w AS delay
      FROM h WINDOW w AS (PARTITION BY machine_id, threshold, spell ORDER BY place))
SELECT CAST(t.threshold AS INTEGER) AS threshold, CAST(min_readings AS INTEGER) AS min_readings,
       count(n.place) AS notifications, count(DISTINCT machine_id) AS machines, avg(delay) AS delay_s
FROM range(70, 91) t(threshold) CROSS JOIN range(1, 11) m(min_readings) LEFT JOIN n ON n.threshold = t.threshold AND nth = min_readings
GROUP BY ALL
"""

MAINTENANCE_REPORT_SQL = f"""
WITH s AS (SELECT machine_id, timestamp, temperature, {topic.SQL_CENTS} AS ct FROM ({CLEAN_READINGS_SQL})
           ANTI JOIN (SELECT * FROM ({ALERT_TRIAGE_SQL}) WHERE fault) USING (machine_id, timestamp, temperature)),
w AS (SELECT * FROM s WHERE timestamp BETWEEN 1748736000 AND 1749340799),
x AS (SELECT machine_id, timestamp, max(temperature) AS top FROM w GROUP BY ALL),
h AS (SELECT *, least(lead(timestamp, 1, 1749340800) OVER (PARTITION BY machine_id ORDER BY timestamp), timestamp + 3600, 1749340800) - timestamp AS held FROM x),
hot AS (SELECT machine_id, CAST(coalesce(sum(held) FILTER (WHERE top > 80), 0) AS BIGINT) AS hot_seconds FROM h GROUP BY ALL),
a AS (SELECT machine_id, count(*) AS readings, max(temperature) AS max_temp, {topic.sql_mean("ct")} AS avg_temp FROM w GROUP BY ALL),
p AS (SELECT machine_id, {topic.sql_mean("ct")} AS prior_avg FROM s WHERE timestamp < 1748736000 GROUP BY ALL)
SELECT row_number() OVER (ORDER BY hot_seconds DESC, machine_id) AS rank, machine_id, readings, hot_seconds, max_temp, avg_temp, prior_avg
FROM a JOIN hot USING (machine_id) LEFT JOIN p USING (machine_id)
"""


def clean_readings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each measurement once, from archive and topic, with tidy ids and true times.

    The clean table and the quarantine are written under ``path``, or a new folder.
    """
    return write_clean(all_readings(spark, data_dir), path or fresh_dir(spark, "clean-readings"))


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert, with whether it is a fault of the sensor."""
    return alerting.triage(clean_readings(spark, data_dir).drop("copies"))


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each threshold from 70 to 90 degrees, with 1 to 10 hot readings in a row, would have sent."""
    return alerting.backtest_rules(clean_readings(spark, data_dir).drop("copies"), range(70, 91), 10)


def maintenance_report(spark: SparkSession, data_dir: str, start: int = defaults.WEEK_START) -> DataFrame:
    """The week's machines, the longest too hot first."""
    return alerting.maintenance_report(clean_readings(spark, data_dir).drop("copies"), start)


def machine_groups(spark: SparkSession, data_dir: str, groups: int = 8) -> DataFrame:
    """Machines whose temperature runs alike over the day."""
    return grouping.machine_groups(clean_readings(spark, data_dir), groups)
