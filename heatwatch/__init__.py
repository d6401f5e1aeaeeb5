"""Machine-temperature telemetry analytics on Spark.

Sensors publish one JSON reading per message to a topic. This package decodes those
messages, raises threshold alerts, keeps a day-partitioned Parquet archive that survives
restarts, and answers monitoring questions (alerts, fleet snapshots, trends, metric series,
API replays) over the archive and the topic. Every job is a Spark DataFrame or Structured
Streaming plan built from built-in expressions, so the same transforms serve batch and
streaming input and scale with the cluster.
"""

__version__ = "0.1.0"
