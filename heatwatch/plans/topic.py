"""Jobs over the topic's records: decoding, validation and data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.functions.calendar import with_calendar
from heatwatch.operators import quality
from heatwatch.operators.readings import alerts, in_range, with_bands
from heatwatch.plans import defaults
from heatwatch.session import fresh_dir
from heatwatch.sources.archive import route_validated
from heatwatch.sources.tables import archive_readings, read_messages, topic_readings



# Reference SQL (DuckDB) for the two jobs over raw topic records.
TOPIC_OFFSETS_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min(timestamp) AS first_time,
       max(timestamp) AS last_time, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM temp_messages GROUP BY topic, "partition"
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM temp_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record as one reading with the fixed schema, keyed by partition/offset."""
    return topic_readings(spark, data_dir, keep=("partition", "offset"))


def threshold_alerts(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    """Batch alert filter over the topic: readings strictly above ``threshold``."""
    return alerts(decode_messages(spark, data_dir), threshold)


def time_range_readings(spark: SparkSession, data_dir: str, start: int = defaults.RANGE_START, end: int = defaults.RANGE_END) -> DataFrame:
    """Readings whose event time lies within ``start..end`` (inclusive)."""
    return in_range(decode_messages(spark, data_dir), start, end)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the archive's event-time columns: date, year, month, day (UTC)."""
    return with_calendar(decode_messages(spark, data_dir))


def temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's colour on the curve and gauge scales."""
    return with_bands(decode_messages(spark, data_dir)).select(
        "partition", "offset", "temperature", "curve_band", "gauge_band"
    )


def validate_readings(spark: SparkSession, data_dir: str, archive_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Each record's decoded reading with ``valid`` and the first rule it breaks.

    Valid readings are written onward to the archive (day-partitioned) and invalid
    records, with their raw value, partition, offset and reason, to a quarantine folder
    (by default new folders under the shared folder). Returns the validation table.
    """
    run = None if (archive_path and quarantine_path) else fresh_dir(spark, "validated")
    checked = quality.validate(topic_readings(spark, data_dir, keep=("topic", "partition", "offset", "value"))).checkpoint()
    route_validated(checked, archive_path or f"{run}/archive", quarantine_path or f"{run}/quarantine")
    return checked.select("partition", "offset", "timestamp", "machine_id", "temperature", "valid", "reason")


def decode_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts by arrival day."""
    return quality.decode_quality_daily(topic_readings(spark, data_dir, keep=("timestamp",)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived on a later day than their event day."""
    return quality.late_arrivals(topic_readings(spark, data_dir, keep=("timestamp",)))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once, byte for byte."""
    return quality.duplicate_payloads(read_messages(spark, data_dir).select("value", "timestamp"))


def topic_offsets_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset and time bounds, gaps and tombstones."""
    return quality.topic_offsets(read_messages(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value"))


def nonstandard_machine_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine ids that break the TYPE_NUMBER form, counted per table."""
    return quality.nonstandard_ids(
        archive_readings(spark, data_dir).select("machine_id"), topic_readings(spark, data_dir, keep=()).select("machine_id")
    )

# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the tables). The decoder restated in
# SQL: the first complete JSON object of the UTF-8 payload, bare NaN read as the
# string "NaN", integer timestamps only, a numeric machine id kept as its text,
# quoted NaN/Infinity/INF spellings and out-of-range numbers as FLOAT specials.
DECODED_TOPIC_SQL = r"""
WITH m AS (
  SELECT "partition", "offset", timestamp AS arrival, value,
         CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) END AS txt
  FROM temp_messages
), o AS (
  SELECT *, regexp_replace(
              CASE WHEN json_valid(txt) THEN txt ELSE regexp_extract(txt, '^\s*(\{[^{}]*\})', 1) END,
              ':\s*NaN\b', ': "NaN"', 'g') AS obj
  FROM m
), v AS (
  SELECT *, CASE WHEN obj IS NOT NULL AND json_valid(obj) THEN obj ELSE '[]' END AS vobj FROM o
), j AS (
  SELECT *, json_type(vobj) = 'OBJECT' AS is_obj FROM v
), k AS (
  SELECT "partition", "offset", arrival, value, is_obj, CASE WHEN is_obj THEN vobj ELSE '{}' END AS obj FROM j
)
SELECT "partition", "offset", arrival, value,
  CASE WHEN is_obj AND json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(obj, '$.timestamp') AS BIGINT) END AS timestamp,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(obj, '$.machine_id') = 'VARCHAR' THEN json_extract_string(obj, '$.machine_id')
       WHEN json_type(obj, '$.machine_id') IN ('NULL') OR json_type(obj, '$.machine_id') IS NULL THEN NULL
       ELSE CAST(json_extract(obj, '$.machine_id') AS VARCHAR) END AS machine_id,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(obj, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN
         CASE WHEN CAST(json_extract(obj, '$.temperature') AS DOUBLE) > 3.4028235677973366e38 THEN CAST('inf' AS FLOAT)
              WHEN CAST(json_extract(obj, '$.temperature') AS DOUBLE) < -3.4028235677973366e38 THEN CAST('-inf' AS FLOAT)
              ELSE CAST(CAST(json_extract(obj, '$.temperature') AS DOUBLE) AS FLOAT) END
       WHEN json_type(obj, '$.temperature') = 'VARCHAR' THEN
         CASE json_extract_string(obj, '$.temperature')
              WHEN 'NaN' THEN CAST('nan' AS FLOAT)
              WHEN 'Infinity' THEN CAST('inf' AS FLOAT) WHEN '+Infinity' THEN CAST('inf' AS FLOAT)
              WHEN 'INF' THEN CAST('inf' AS FLOAT) WHEN '+INF' THEN CAST('inf' AS FLOAT)
              WHEN '-Infinity' THEN CAST('-inf' AS FLOAT) WHEN '-INF' THEN CAST('-inf' AS FLOAT) END
  END AS temperature
FROM k
"""

# Shared fragments: exact hundredths of a finite reading, the alert rule, complete
# readings, half-up means of hundredths, and the UTC event date.
SQL_CENTS = "CASE WHEN isfinite(temperature) THEN CAST(round(CAST(temperature AS DOUBLE) * 100) AS BIGINT) END"
SQL_ALERT = "(temperature > CAST(80.0 AS FLOAT) OR isnan(temperature))"
SQL_COMPLETE = "timestamp IS NOT NULL AND machine_id IS NOT NULL AND temperature IS NOT NULL"
SQL_IN_CALENDAR = "timestamp BETWEEN 0 AND 253402300799"
SQL_EVENT_DATE = "DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER)"


def sql_mean(c: str) -> str:
    return f"CASE WHEN count({c}) = 0 THEN NULL ELSE sign(sum({c})) * ((2 * abs(sum({c})) + 10 * count({c})) // (20 * count({c}))) / 10.0 END"


def sql_percent(part: str, whole: str) -> str:
    return f"((20000 * {part} + {whole}) // (2 * {whole})) / 100.0"


DECODE_MESSAGES_SQL = f"""
SELECT "partition", "offset", timestamp, machine_id, temperature FROM ({DECODED_TOPIC_SQL})
"""

THRESHOLD_ALERTS_SQL = f"""
SELECT "partition", "offset", timestamp, machine_id, temperature FROM ({DECODED_TOPIC_SQL}) WHERE {SQL_ALERT}
"""

TIME_RANGE_READINGS_SQL = f"""
SELECT "partition", "offset", timestamp, machine_id, temperature FROM ({DECODED_TOPIC_SQL})
WHERE timestamp BETWEEN 1749337200 AND 1749340799
"""

CALENDAR_COLUMNS_SQL = f"""
WITH r AS (
  SELECT "partition", "offset", timestamp, machine_id, temperature,
         CASE WHEN {SQL_IN_CALENDAR} THEN make_timestamp(timestamp * 1000000) END AS date
  FROM ({DECODED_TOPIC_SQL})
)
SELECT "partition", "offset", timestamp, machine_id, temperature, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM r
"""

TEMPERATURE_BANDS_SQL = f"""
SELECT "partition", "offset", temperature,
  CASE WHEN temperature IS NULL THEN NULL WHEN temperature >= 80 OR isnan(temperature) THEN 'red'
       WHEN temperature >= 75 THEN 'orange' ELSE 'green' END AS curve_band,
  CASE WHEN temperature IS NULL THEN NULL WHEN temperature >= 80 OR isnan(temperature) THEN 'red'
       WHEN temperature >= 70 THEN 'orange' ELSE 'green' END AS gauge_band
FROM ({DECODED_TOPIC_SQL})
"""

VALIDATE_READINGS_SQL = f"""
WITH r AS (
  SELECT "partition", "offset", timestamp, machine_id, temperature,
    CASE WHEN timestamp IS NULL AND machine_id IS NULL AND temperature IS NULL THEN 'undecodable'
         WHEN timestamp IS NULL THEN 'no_timestamp'
         WHEN machine_id IS NULL THEN 'no_machine_id'
         WHEN temperature IS NULL THEN 'no_temperature'
         WHEN NOT ({SQL_IN_CALENDAR}) THEN 'bad_timestamp'
         WHEN NOT isfinite(temperature) THEN 'bad_temperature' END AS reason
  FROM ({DECODED_TOPIC_SQL})
)
SELECT "partition", "offset", timestamp, machine_id, temperature, reason IS NULL AS valid, reason FROM r
"""

DECODE_QUALITY_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', arrival) AS DATE) AS arrival_date, count(*) AS records,
  count(*) FILTER (WHERE timestamp IS NULL AND machine_id IS NULL AND temperature IS NULL) AS undecodable,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
  count(*) FILTER (WHERE machine_id IS NULL) AS null_machine_id,
  count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
  count(*) FILTER (WHERE temperature IS NOT NULL AND NOT isfinite(temperature)) AS non_finite,
  count(*) FILTER (WHERE {SQL_ALERT}) AS alerts
FROM ({DECODED_TOPIC_SQL}) GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT {SQL_EVENT_DATE} AS event_date, CAST(timezone('UTC', arrival) AS DATE) AS arrival_date,
         epoch_ms(arrival) // 1000 - timestamp AS lag
  FROM ({DECODED_TOPIC_SQL}) WHERE {SQL_IN_CALENDAR}
)
SELECT event_date, arrival_date, count(*) AS rows, max(lag) AS max_lag_s
FROM r WHERE event_date < arrival_date GROUP BY event_date, arrival_date
"""

UNIFIED_READINGS_SQL = f"""
SELECT 'archive' AS source, timestamp, machine_id, temperature FROM temp_archive
UNION ALL
SELECT 'topic' AS source, timestamp, machine_id, temperature FROM ({DECODED_TOPIC_SQL})
"""

NONSTANDARD_MACHINE_IDS_SQL = f"""
WITH ids AS (
  SELECT machine_id, 1 AS a, 0 AS t FROM temp_archive
  UNION ALL SELECT machine_id, 0, 1 FROM ({DECODED_TOPIC_SQL})
)
SELECT machine_id, CAST(sum(a) AS BIGINT) AS archive_rows, CAST(sum(t) AS BIGINT) AS topic_rows
FROM ids WHERE machine_id IS NOT NULL AND NOT regexp_full_match(machine_id, '[A-Z]+_[0-9]+')
GROUP BY machine_id
"""
