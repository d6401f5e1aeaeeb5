"""Jobs that watch the fleet and the archive's progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions.calendar import bucket_start
from heatwatch.functions.exact import is_finite, mean_temperature
from heatwatch.operators import fleet, forecast, merges
from heatwatch.operators.readings import complete
from heatwatch.plans import defaults
from heatwatch.sources.tables import MERGES, all_readings, archive_readings, read_messages, read_table, topic_readings

ARCHIVE_LAG_SQL = """
WITH a AS (SELECT topic, partition, max(last_offset) AS archived_offset FROM archive_merges WHERE committed_at IS NOT NULL GROUP BY ALL)
SELECT m.topic, m.partition, archived_offset, count(*) FILTER (WHERE archived_offset IS NULL OR m."offset" > archived_offset) AS lag
FROM temp_messages m LEFT JOIN a USING (topic, partition) GROUP BY ALL
"""

MERGE_FAULTS_SQL = """
WITH c AS (SELECT * FROM archive_merges WHERE committed_at IS NOT NULL),
a AS (SELECT topic, partition, max(last_offset) AS top FROM c GROUP BY ALL),
n AS (SELECT m.topic, m.partition, m."offset", count(c.merge_id) AS merges
      FROM temp_messages m LEFT JOIN c ON m.topic = c.topic AND m.partition = c.partition AND m."offset" BETWEEN first_offset AND last_offset
      GROUP BY ALL)
SELECT n.topic, n.partition, n."offset", merges,
       CASE WHEN merges > 1 THEN 'repeated' WHEN top > n."offset" THEN 'lost' ELSE 'waiting' END AS problem
FROM n LEFT JOIN a USING (topic, partition) WHERE merges <> 1
"""


def archive_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the archive has got in each topic partition, and what it still has to take."""
    return merges.archive_lag(read_messages(spark, data_dir), read_table(spark, data_dir, MERGES))


def archive_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that the archive lost, holds more than once, or still has to take."""
    return merges.merge_faults(read_messages(spark, data_dir), read_table(spark, data_dir, MERGES))


def silent_machines(spark: SparkSession, data_dir: str, as_of: int = defaults.AS_OF, silence: int = 3600) -> DataFrame:
    """Times in which a machine sent nothing for longer than ``silence`` seconds."""
    return fleet.silent_periods(complete(all_readings(spark, data_dir)), as_of, silence)


def machine_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machines that sent readings, each with all spellings of its id."""
    return fleet.machine_registry(all_readings(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str, start: int = defaults.FORECAST_START, hours: int = defaults.FORECAST_HOURS) -> DataFrame:
    """Each machine's mean temperature in the hours from ``start``, forecast from the archive before it.

    ``actual`` is what the topic's readings say; it has no part in the forecast.
    """
    usable = [complete(r).where(is_finite(F.col("temperature"))) for r in (archive_readings(spark, data_dir), topic_readings(spark, data_dir, keep=()))]
    predicted = forecast.hourly_forecast(usable[0].where(F.col("timestamp").between(0, start - 1)), start, hours)
    sent = usable[1].where(F.col("timestamp").between(start, start + 3600 * hours - 1))
    hour = bucket_start(F.col("timestamp"), 3600).alias("hour_ts")
    actual = sent.groupBy("machine_id", hour).agg(mean_temperature(F.col("temperature")).alias("actual"))
    return predicted.join(actual, ["machine_id", "hour_ts"], "left")
