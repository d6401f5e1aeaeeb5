"""The topic as a source: Kafka in production, stored topic dumps (Parquet) otherwise.

Both give the same columns a Kafka source delivers (key, value, topic, partition,
offset, timestamp, timestampType), so every downstream transform is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwatch.session import is_there, use_utc

DEFAULT_TOPIC = "machine_temps"

# Columns of a record as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def kafka_options(servers: str, topic: str = DEFAULT_TOPIC, starting: str | None = None, **extra: str) -> dict[str, str]:
    """Options of a Kafka topic subscription.

    ``starting=None`` keeps Kafka's default for a new query (newest offsets, so a first
    run sees only records arriving after it starts); ``"earliest"`` replays the topic.
    A restarted query always resumes from its checkpoint instead.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if starting:
        opts["startingOffsets"] = starting
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, starting: str | None = None, **extra: str) -> DataFrame:
    """Subscribe to a topic (needs the spark-sql-kafka connector on the classpath)."""
    use_utc(spark)
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting, **extra)).load()


def read_topic_files(spark: SparkSession, directory: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic records in ``directory`` as a stream; new files are new records.

    The file source remembers the files it has processed in its checkpoint, so a
    restarted query neither repeats nor skips a file.
    """
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def read_new_topic_files(spark: SparkSession, directory: str, start_path: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The records that come to stored topic files after the first start, as a stream.

    That is what Kafka's newest offsets are. The last offset of each topic partition at the
    first start is kept in a table at ``start_path``, so a restart goes on from its checkpoint
    and misses nothing that came in between. Use a path for each query.
    """
    use_utc(spark)
    keys = ["topic", "partition"]
    stored = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern).parquet(directory)
    # Leaves a complete table as it is, and writes one that is not there yet.
    stored.groupBy(*keys).agg(F.max("offset").alias("_start")).coalesce(1).write.mode("ignore").parquet(start_path)
    if not is_there(spark, f"{start_path}/_SUCCESS"):
        raise ValueError(f"{start_path} is not complete; remove it to start from the newest records again")
    start = spark.read.schema("topic string, partition int, _start bigint").parquet(start_path)
    records = read_topic_files(spark, directory, pattern, max_files_per_trigger)
    # One row for each partition of the topic.
    return records.join(F.broadcast(start), keys, "left").where("_start is null or offset > _start").select(*MESSAGE_SCHEMA.names)


def publish_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Producer options for publishing: acknowledgement from all replicas, 3 retries."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all", "kafka.retries": "3"}


def publish(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC, checkpoint: str | None = None):
    """Write ``key``/``value`` messages to a topic (batch, or a stream when streaming)."""
    opts = publish_options(servers, topic)
    if messages.isStreaming:
        return messages.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    messages.write.format("kafka").options(**opts).save()
    return None
