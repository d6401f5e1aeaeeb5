"""Stand-alone streaming applications (one Spark application each).

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 --py-files heatwatch.zip \\
        heatwatch/apps.py alerting --servers kafka:9092 --topic machine_temps \\
        --alerts-path hdfs:///iot/alerts/stream --checkpoint hdfs:///spark/checkpoint/alerts

``alerting`` subscribes from the newest offsets on its first run (a restart resumes
from its checkpoint), appends alerts every 5 seconds and prints them to the console.
``archiving`` replays the topic from the earliest offset into the day-partitioned
archive every 10 seconds. ``--source-dir`` reads stored topic files instead of Kafka.
``publishing`` sends the archived readings of a data folder to the topic once.
"""

from __future__ import annotations

import argparse

from heatwatch.plans.storage import publish_readings
from heatwatch.session import build_session
from heatwatch.sources.topic import DEFAULT_TOPIC, read_kafka_stream, read_new_topic_files, read_topic_files
from heatwatch.streaming import jobs


def _source(spark, args, starting):
    if args.source_dir and args.new_records_only:
        return read_new_topic_files(spark, args.source_dir, f"{args.checkpoint}/start")
    if args.source_dir:
        return read_topic_files(spark, args.source_dir)
    limit = {"maxOffsetsPerTrigger": args.max_records} if args.max_records else {}
    return read_kafka_stream(spark, args.servers, args.topic, starting, **limit)


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="heatwatch.apps")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("alerting", "archiving"):
        s = sub.add_parser(name)
        s.add_argument("--servers", default="localhost:9092")
        s.add_argument("--topic", default=DEFAULT_TOPIC)
        s.add_argument("--source-dir", default=None)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--max-records", type=int, help="records per batch at most, for the first replay of a large topic")
        s.add_argument(
            "--trigger",
            default=jobs.ALERT_TRIGGER if name == "alerting" else jobs.ARCHIVE_TRIGGER,
            help="an interval such as '5 seconds', or 'available-now' to process what is there and stop",
        )
    sub.choices["alerting"].add_argument("--alerts-path", required=True)
    sub.choices["alerting"].add_argument("--threshold", type=float, default=80.0)
    sub.choices["alerting"].add_argument("--no-console", action="store_true")
    sub.choices["alerting"].add_argument("--new-records-only", action="store_true", help="with --source-dir: skip records stored before the first start, as with Kafka")
    sub.choices["archiving"].add_argument("--archive-path", required=True)
    sub.choices["archiving"].set_defaults(new_records_only=False)
    publishing = sub.add_parser("publishing")
    publishing.add_argument("--servers", default="localhost:9092")
    publishing.add_argument("--topic", default=DEFAULT_TOPIC)
    publishing.add_argument("--data-dir", required=True)
    return p.parse_args(argv)


def run(spark, args: argparse.Namespace) -> None:
    """Start the chosen job and wait until it ends (a stop, a failure, or available-now)."""
    if args.job == "publishing":
        publish_readings(spark, args.data_dir, args.servers, args.topic)
    elif args.job == "alerting":
        queries = jobs.start_alerting(
            _source(spark, args, None), args.alerts_path, args.checkpoint, args.threshold, args.trigger, not args.no_console
        )
        queries[0].awaitTermination()
        for q in queries[1:]:
            if args.trigger == "available-now":
                q.awaitTermination()
    else:
        jobs.start_archiving(_source(spark, args, "earliest"), args.archive_path, args.checkpoint, args.trigger).awaitTermination()


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(f"heatwatch-{args.job}")
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
