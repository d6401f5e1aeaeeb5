"""The stand-alone streaming applications and the topic connection options."""

import shutil
import tempfile

from heatwatch.apps import parse_args, run
from heatwatch.sources.archive import read_archive_at
from heatwatch.sources.topic import kafka_options, publish_options


def test_archiving_app_over_topic_files(spark, small_dir):
    run_dir = tempfile.mkdtemp(prefix="run-")
    shutil.copy(f"{small_dir}/temp_messages.parquet", f"{run_dir}/topic.parquet")
    args = parse_args(["archiving", "--source-dir", run_dir, "--archive-path", f"{run_dir}-archive",
                       "--checkpoint", f"{run_dir}-ck", "--trigger", "available-now"])
    run(spark, args)
    assert read_archive_at(spark, f"{run_dir}-archive").count() == spark.read.parquet(f"{small_dir}/temp_messages.parquet").count()


def test_alerting_app_over_topic_files(spark, small_dir):
    run_dir = tempfile.mkdtemp(prefix="run-")
    shutil.copy(f"{small_dir}/temp_messages.parquet", f"{run_dir}/topic.parquet")
    args = parse_args(["alerting", "--source-dir", run_dir, "--alerts-path", f"{run_dir}-alerts",
                       "--checkpoint", f"{run_dir}-ck", "--trigger", "available-now", "--no-console"])
    run(spark, args)
    msgs = spark.read.parquet(f"{small_dir}/temp_messages.parquet")
    from heatwatch.streaming.jobs import alert_readings

    assert spark.read.parquet(f"{run_dir}-alerts").count() == alert_readings(msgs).count()


def test_publishing_app_sends_every_archived_reading(spark, small_dir, monkeypatch):
    sent = []
    monkeypatch.setattr("heatwatch.plans.storage.publish", lambda messages, servers, topic: sent.append((messages.count(), servers, topic)))
    run(spark, parse_args(["publishing", "--data-dir", small_dir, "--servers", "k:9092"]))
    assert sent == [(spark.read.parquet(f"{small_dir}/temp_archive.parquet").count(), "k:9092", "machine_temps")]


def test_defaults_of_the_applications():
    a = parse_args(["alerting", "--alerts-path", "a", "--checkpoint", "c"])
    assert (a.trigger, a.threshold, a.topic) == ("5 seconds", 80.0, "machine_temps")
    b = parse_args(["archiving", "--archive-path", "a", "--checkpoint", "c"])
    assert b.trigger == "10 seconds"


def test_kafka_options():
    assert kafka_options("k:9092", "machine_temps") == {"kafka.bootstrap.servers": "k:9092", "subscribe": "machine_temps"}
    assert kafka_options("k:9092", starting="earliest")["startingOffsets"] == "earliest"
    assert publish_options("k:9092") == {
        "kafka.bootstrap.servers": "k:9092", "topic": "machine_temps", "kafka.acks": "all", "kafka.retries": "3"}
