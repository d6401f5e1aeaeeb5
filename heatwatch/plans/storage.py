"""Jobs that read and maintain stored tables: range scans, compaction, backfills,
republishing and the wire-format round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.codec import decode, encode
from heatwatch.operators.readings import alerts
from heatwatch.plans import defaults
from heatwatch.session import fresh_dir
from heatwatch.sources.archive import add_rows, backfill_alerts, compact, read_alert_table, read_archive_at, repair_times
from heatwatch.sources.tables import ARCHIVE, READING_COLUMNS, archive_readings, read_archive, read_archive_days, table_path
from heatwatch.sources.topic import DEFAULT_TOPIC, publish



# Reference SQL (DuckDB) for the range scan with its default days and the alert backfill.
ARCHIVE_RANGE_SCAN_SQL = """
SELECT timestamp, machine_id, temperature, date, year, month, day FROM temp_archive
WHERE year * 10000 + month * 100 + day BETWEEN 20250501 AND 20250507
"""

# Compaction changes files, never rows: the answer is the archive itself.
ARCHIVE_COMPACTION_SQL = """
SELECT timestamp, machine_id, temperature, date, year, month, day FROM temp_archive
"""

# Times beyond the calendar are in thousandths, millionths or billionths of a second.
ARCHIVE_REPAIR_SQL = """
WITH s AS (SELECT *, CASE WHEN timestamp <= 253402300799 THEN timestamp WHEN timestamp // 1000 <= 253402300799 THEN timestamp // 1000
                          WHEN timestamp // 1000000 <= 253402300799 THEN timestamp // 1000000 ELSE timestamp // 1000000000 END AS seconds
           FROM temp_archive),
r AS (SELECT *, timestamp > 253402300799 AS wrong, CASE WHEN timestamp > 253402300799 THEN make_timestamp(seconds * 1000000) END AS true_date FROM s)
SELECT seconds AS timestamp, machine_id, temperature, CASE WHEN wrong THEN true_date ELSE date END AS date,
       CAST(CASE WHEN wrong THEN year(true_date) ELSE year END AS INTEGER) AS year,
       CAST(CASE WHEN wrong THEN month(true_date) ELSE month END AS INTEGER) AS month,
       CAST(CASE WHEN wrong THEN day(true_date) ELSE day END AS INTEGER) AS day
FROM r
"""

# A lossless round trip gives back every triple as often as it went in.
WIRE_ROUNDTRIP_SQL = """
SELECT timestamp, machine_id, temperature, count(*) AS copies_in, count(*) AS copies_out
FROM temp_archive GROUP BY timestamp, machine_id, temperature
"""

ALERT_BACKFILL_SQL = """
SELECT timestamp, machine_id, temperature FROM temp_archive WHERE (temperature > CAST(80.0 AS FLOAT) OR isnan(temperature))
"""

def archive_range_scan(spark: SparkSession, data_dir: str, first_day: dt.date = defaults.SCAN_FIRST_DAY, last_day: dt.date = defaults.SCAN_LAST_DAY) -> DataFrame:
    """Archive rows whose stored day lies in the range (partition-pruned on a day-partitioned archive)."""
    return read_archive_days(spark, table_path(data_dir, ARCHIVE), first_day, last_day)


def archive_compaction(spark: SparkSession, data_dir: str, rows_per_file: int = 4_000_000) -> DataFrame:
    """The stored archive table as an archive with few large files per day partition."""
    old, new = _imported(spark, data_dir), fresh_dir(spark, "compacted")
    compact(spark, old, new, rows_per_file)
    return read_archive_at(spark, new)


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored archive with readings sent in milliseconds or finer units moved to their true day."""
    old, new = _imported(spark, data_dir), fresh_dir(spark, "repaired")
    repair_times(spark, old, new)
    return read_archive_at(spark, new)


def _imported(spark: SparkSession, data_dir: str) -> str:
    """A new archive with the rows of the stored archive table."""
    path = fresh_dir(spark, "archive")
    add_rows(read_archive(spark, data_dir), path)
    return path


def alert_backfill(spark: SparkSession, data_dir: str, threshold: float = 80.0, alerts_root: str | None = None) -> DataFrame:
    """Alerts of the archived history, with the streaming job's rule, appended to an alert table.

    The table is the one at ``alerts_root``, whose ``stream`` folder the alerting job writes,
    or a new one.
    """
    root = alerts_root or fresh_dir(spark, "alert-table")
    backfill_alerts(alerts(archive_readings(spark, data_dir), threshold), root)
    return read_alert_table(spark, root)


def publish_readings(spark: SparkSession, data_dir: str, servers: str | None = None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Archived readings as keyless JSON messages, published to the topic if ``servers`` are given."""
    messages = encode(archive_readings(spark, data_dir))
    if servers:
        publish(messages, servers, topic)
    return messages


def wire_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode then decode every archived reading; count copies in and out per triple.

    Triples are compared null-safely (NaN equals NaN), so a lossless codec gives
    ``copies_in == copies_out`` on every row and no row with ``copies_in`` NULL.
    """
    original = archive_readings(spark, data_dir)
    decoded = decode(encode(original.withColumn("sent", F.struct(*READING_COLUMNS)), keep=("sent",)), keep=("sent",))
    return count_copies(decoded)


def count_copies(decoded: DataFrame) -> DataFrame:
    """How often each triple was ``sent`` (a struct) and how often it came back as the reading beside it.

    Both are counted together, so a task adds them up before anything is shuffled.
    """
    sent = [F.col(f"sent.{k}") for k in READING_COLUMNS]
    sides = F.stack(F.lit(2), *sent, F.lit(1), F.lit(0), *map(F.col, READING_COLUMNS), F.lit(0), F.lit(1))
    rows = decoded.select(sides.alias(*READING_COLUMNS, "copies_in", "copies_out"))
    return rows.groupBy(*READING_COLUMNS).agg(F.sum("copies_in").alias("copies_in"), F.sum("copies_out").alias("copies_out"))
