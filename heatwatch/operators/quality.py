"""Data-quality views of the topic and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.calendar import event_date, in_epoch_range, in_whole_seconds
from heatwatch.functions.exact import DEFAULT_THRESHOLD, is_alert, is_finite
from heatwatch.functions.ids import clean_id, is_standard_id

REASONS = ("undecodable", "no_timestamp", "no_machine_id", "no_temperature", "bad_timestamp", "bad_temperature")


def _fields_null():
    return F.col("timestamp").isNull() & F.col("machine_id").isNull() & F.col("temperature").isNull()


def reject_reason():
    """The first rule a decoded reading breaks, or NULL for a valid reading.

    machine_id text is not judged: spaces or case do not make a reading invalid.
    """
    ts, t = F.col("timestamp"), F.col("temperature")
    return (
        F.when(_fields_null(), "undecodable")
        .when(ts.isNull(), "no_timestamp")
        .when(F.col("machine_id").isNull(), "no_machine_id")
        .when(t.isNull(), "no_temperature")
        .when(~in_epoch_range(ts), "bad_timestamp")
        .when(~is_finite(t), "bad_temperature")
    )


def validate(readings: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` (first failed rule) to decoded readings."""
    return readings.withColumn("reason", reject_reason()).withColumn("valid", F.col("reason").isNull())


def is_rejected() -> Column:
    """Whether a reading is no measurement: a field is missing, or its time, temperature or clean id means nothing."""
    usable = in_epoch_range(in_whole_seconds(F.col("timestamp"))) & is_finite(F.col("temperature")) & (clean_id(F.col("machine_id")) != "")
    return ~F.coalesce(usable, F.lit(False))


def measurements(readings: DataFrame) -> DataFrame:
    """Each measurement once, with tidy machine id and time in seconds; ``copies`` counts its readings."""
    tidy = readings.select(clean_id(F.col("machine_id")).alias("machine_id"), in_whole_seconds(F.col("timestamp")).alias("timestamp"), "temperature")
    return tidy.groupBy("machine_id", "timestamp", "temperature").agg(F.count(F.lit(1)).alias("copies"))


def decode_quality_daily(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC arrival date: records, undecodable, NULL fields, non-finite values, alerts.

    ``readings`` are decoded records carrying ``arrival`` (the record timestamp).
    """
    t = F.col("temperature")
    return readings.groupBy(F.to_date("arrival").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_fields_null()).alias("undecodable"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("machine_id").isNull()).alias("null_machine_id"),
        F.count_if(t.isNull()).alias("null_temperature"),
        F.count_if(t.isNotNull() & ~is_finite(t)).alias("non_finite"),
        F.count_if(is_alert(t, threshold)).alias("alerts"),
    )


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Readings that arrived on a later UTC day than their event day."""
    ts = F.col("timestamp")
    dated = readings.where(in_epoch_range(ts)).select(
        event_date(ts).alias("event_date"),
        F.to_date("arrival").alias("arrival_date"),
        (F.unix_seconds(F.col("arrival")) - ts).alias("_lag"),
    )
    return (
        dated.where(F.col("event_date") < F.col("arrival_date"))
        .groupBy("event_date", "arrival_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_lag").alias("max_lag_s"))
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Message values (byte for byte) seen in two or more records, with first/last time.

    Grouping on the raw value aggregates partially per task, so a payload repeated
    millions of times (a stuck sender) costs one partial row per task.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
    )


def nonstandard_ids(archive_ids: DataFrame, topic_ids: DataFrame) -> DataFrame:
    """Ids that break ``TYPE_NUMBER``, with occurrence counts in the archive and topic."""
    tagged = archive_ids.select("machine_id", F.lit(1).alias("_a"), F.lit(0).alias("_t")).unionByName(
        topic_ids.select("machine_id", F.lit(0).alias("_a"), F.lit(1).alias("_t"))
    )
    odd = tagged.where(F.col("machine_id").isNotNull() & ~is_standard_id(F.col("machine_id")))
    return odd.groupBy("machine_id").agg(
        F.sum("_a").cast("bigint").alias("archive_rows"), F.sum("_t").cast("bigint").alias("topic_rows")
    )


def topic_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset and time bounds, gaps and tombstones."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )
    return agg.select(
        "topic",
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "first_time",
        "last_time",
        "tombstones",
    )
