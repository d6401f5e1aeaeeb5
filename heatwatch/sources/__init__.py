"""Sources and sinks: stored tables, the topic (Kafka or files), Parquet and console sinks."""
