"""Archive maintenance: range scans prune, compaction keeps every row, backfills are exactly once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from heatwatch.functions.calendar import with_calendar
from heatwatch.functions.codec import decode, encode
from heatwatch.operators.quality import validate
from heatwatch.plans.storage import alert_backfill, count_copies, wire_roundtrip
from heatwatch.sources.archive import READING, add_rows, backfill, compact, read_alert_table, read_archive_at, repair_times, route_validated, write_rollup
from heatwatch.sources.tables import days_predicate
from heatwatch.sources.topic import read_topic_files
from heatwatch.streaming.jobs import start_alerting, start_archiving


def _multiset(df):
    cols = ["timestamp", "machine_id", "temperature", "date", "year", "month", "day"]
    key = F.struct(*cols)
    return df.select(key.alias("k")).groupBy("k").count()


def _same(a, b):
    x, y = _multiset(a), _multiset(b)
    return x.join(y, x.k.eqNullSafe(y.k), "full").where(x["count"].isNull() | y["count"].isNull() | (x["count"] != y["count"])).count() == 0


@pytest.fixture
def archive():
    return tempfile.mkdtemp(prefix="run-") + "/archive"


def test_range_scan_prunes_partitions(spark, small_dir, archive, capsys):
    rows = spark.read.parquet(f"{small_dir}/temp_archive.parquet")
    add_rows(rows, archive)
    scan = read_archive_at(spark, archive).where(days_predicate(dt.date(2025, 5, 1), dt.date(2025, 5, 7)))
    scan.explain(mode="formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert filters and "make_date" in filters[0]
    expected = rows.where(F.col("year") == 2025).where((F.col("month") == 5) & F.col("day").between(1, 7))
    assert _same(scan, expected)


def test_compaction_keeps_every_row_in_its_partition(spark, odd_dir, archive):
    rows = spark.read.parquet(f"{odd_dir}/temp_archive.parquet")
    for part in rows.randomSplit([1.0] * 4, 7):
        add_rows(part, archive)
    compact(spark, archive, f"{archive}-2")
    assert len(read_archive_at(spark, f"{archive}-2").inputFiles()) < len(read_archive_at(spark, archive).inputFiles())
    assert _same(read_archive_at(spark, f"{archive}-2"), rows)


def test_compaction_splits_rows_without_any_value(spark, archive):
    add_rows(with_calendar(spark.range(4000).selectExpr("cast(null as bigint) timestamp", "cast(null as string) machine_id", "cast(null as float) temperature")), archive)
    compact(spark, archive, f"{archive}-2", rows_per_file=100)
    sizes = [r["count"] for r in read_archive_at(spark, f"{archive}-2").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 100 and len(sizes) < 60


def test_unfinished_archives_have_no_rows(spark, small_dir, archive):
    add_rows(spark.read.parquet(f"{small_dir}/temp_archive.parquet"), archive)
    os.remove(f"{archive}/batch/_SUCCESS")
    assert read_archive_at(spark, archive).count() == 0


def test_backfill_beside_the_running_feed(spark, small_dir, archive):
    rows = spark.read.parquet(f"{small_dir}/temp_archive.parquet")
    messages = spark.read.parquet(f"{small_dir}/temp_messages.parquet")
    add_rows(rows, archive)
    run = tempfile.mkdtemp(prefix="run-")

    def feed(part):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{run}/topic")
        start_archiving(read_topic_files(spark, f"{run}/topic"), archive, f"{run}/checkpoint", trigger=None).awaitTermination()

    # The feed starts in the middle of the topic and leaves gaps.
    feed("offset between 200 and 500 and offset % 7 > 0")
    backfill(messages, archive, feed_runs=True)
    assert 0 < read_archive_at(spark, archive).count() - rows.count() <= messages.where("offset <= 500").count()
    feed("offset > 500 and offset < 700")
    for _ in range(2):
        backfill(messages, archive)
    assert _same(read_archive_at(spark, archive), rows.unionByName(with_calendar(decode(messages))))
    compact(spark, archive, f"{archive}-2")
    backfill(messages, f"{archive}-2")
    assert _same(read_archive_at(spark, f"{archive}-2"), read_archive_at(spark, archive))


def test_repair_moves_only_wrong_times(spark, archive):
    day = 1748736000
    times = [day, day * 1000 + 999, day * 10**6, day * 10**9 + 1, 2**63 - 1, 253402300799, 253402300800, -1, None]
    add_rows(with_calendar(spark.createDataFrame([(t, "A", 70.0) for t in times], "timestamp bigint, machine_id string, temperature float")), archive)
    for k in range(2):
        repair_times(spark, archive + "-r" * k, archive + "-r" * (k + 1))
        got = read_archive_at(spark, archive + "-r" * (k + 1)).collect()
        assert len(got) == len(times)
        assert {(r.timestamp, r.year) for r in got} == {(day, 2025), (9223372036, 2262), (253402300799, 9999), (253402300, 1978), (-1, None), (None, None)}


def test_archive_without_rows(spark, archive):
    compact(spark, archive, f"{archive}-2")
    repair_times(spark, f"{archive}-2", f"{archive}-3")
    assert read_archive_at(spark, f"{archive}-3").count() == 0


def test_alert_table_keeps_streamed_and_backfilled_parts(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-")
    topic = read_topic_files(spark, small_dir, pattern="temp_messages.parquet")
    start_alerting(topic, f"{root}/stream", f"{root}/checkpoint", trigger=None, console=False)[0].awaitTermination()
    streamed = read_alert_table(spark, root).count()
    hot = spark.read.parquet(f"{small_dir}/temp_archive.parquet").where(F.col("temperature") > F.lit(80.0).cast("float"))
    assert streamed > 0 and alert_backfill(spark, small_dir, alerts_root=root).count() == streamed + hot.count()


def test_route_validated(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-")
    msgs = spark.read.parquet(f"{small_dir}/temp_messages.parquet")
    validated = validate(decode(msgs, keep=("topic", "partition", "offset", "value")))
    for _ in range(2):  # a second run adds nothing
        route_validated(validated, f"{run}/archive", f"{run}/quarantine")
    good = read_archive_at(spark, f"{run}/archive").count()
    bad = spark.read.parquet(f"{run}/quarantine")
    assert good + bad.count() == msgs.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_rollup_written_twice_is_the_same(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/rollup"
    rollup = spark.range(100).selectExpr("id * 3600 as hour_start", "'A' as machine_id")
    for _ in range(2):
        write_rollup(rollup, path)
    assert spark.read.parquet(path).count() == 100


def test_publish_round_trip_on_archive(spark, odd_dir):
    archive = spark.read.parquet(f"{odd_dir}/temp_archive.parquet").select("timestamp", "machine_id", "temperature")
    back = decode(encode(archive)).select("timestamp", "machine_id", "temperature")
    key = F.struct("timestamp", "machine_id", "temperature")
    a = archive.groupBy(key.alias("k")).count()
    b = back.groupBy(key.alias("k")).count()
    assert a.join(b, a.k.eqNullSafe(b.k), "full").where(a["count"].isNull() | b["count"].isNull() | (a["count"] != b["count"])).count() == 0


def test_round_trip_counts_lost_and_changed_readings(spark):
    nan = float("nan")
    sent_and_back = [
        ((1, "a", 0.5), (1, "a", 0.5)),
        ((1, "a", 0.5), (1, "a", 0.5)),
        ((2, "a", nan), (2, "a", nan)),
        ((None, None, None), (None, None, None)),
        ((3, None, 1.5), (3, "null", 1.5)),
        ((4, "", -0.0), (4, "", 0.0)),
    ]
    decoded = spark.createDataFrame([(s, *b) for s, b in sent_and_back], f"sent struct<{READING}>, {READING}")
    got = {(r.timestamp, r.machine_id, str(r.temperature)): (r.copies_in, r.copies_out) for r in count_copies(decoded).collect()}
    assert got == {
        (1, "a", "0.5"): (2, 2), (2, "a", "nan"): (1, 1), (None, None, "None"): (1, 1),
        (3, None, "1.5"): (1, 0), (3, "null", "1.5"): (0, 1), (4, "", "0.0"): (1, 1),
    }


def test_round_trip_shuffles_once(spark, small_dir, capsys):
    wire_roundtrip(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def _routed(spark, rows, run):
    """Readings (timestamp, machine_id, temperature) routed as records of one topic partition, and the archive's files."""
    readings = rows.selectExpr("'t' as topic", "0 as partition", "id as offset", "cast(null as binary) as value", "timestamp", "machine_id", "temperature")
    route_validated(validate(readings), f"{run}/archive", f"{run}/quarantine")
    return read_archive_at(spark, f"{run}/archive")


def test_routing_splits_large_days_and_keeps_small_ones_together(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        # One input partition with two small days and a large one, whose readings all have the same time.
        rows = spark.range(0, 6000, 1, 1).selectExpr("id", "least(id div 100, 2) * 86400 as timestamp", "'A_1' as machine_id", "cast(1.5 as float) as temperature")
        archive = _routed(spark, rows, tempfile.mkdtemp(prefix="run-"))
        files = archive.groupBy("day", F.input_file_name().alias("file")).count().collect()
    finally:
        spark.conf.set(size, before)
    assert sum(f["count"] for f in files) == 6000
    assert len([f for f in files if f.day < 3]) <= 4 and max(f["count"] for f in files) < 2000


def test_routing_adds_only_missing_records(spark):
    run = tempfile.mkdtemp(prefix="run-")
    # Every tenth reading has no machine id, every record from 50 on comes twice.
    rows = spark.range(100).selectExpr("id", "id * 3600 as timestamp", "if(id % 10 = 0, null, 'A_1') as machine_id", "cast(id as float) as temperature")
    _routed(spark, rows.where("id < 30"), run)
    archive = _routed(spark, rows.unionByName(rows.where("id >= 50")), run)
    got = {r.timestamp: r["count"] for r in archive.groupBy("timestamp").count().collect()}
    assert got == {i * 3600: 1 if i < 50 else 2 for i in range(100) if i % 10}
    assert spark.read.parquet(f"{run}/quarantine").count() == 15


def test_routing_without_valid_readings(spark):
    rows = spark.range(3).selectExpr("id", "cast(null as bigint) as timestamp", "'A_1' as machine_id", "cast(1 as float) as temperature")
    assert _routed(spark, rows, tempfile.mkdtemp(prefix="run-")).count() == 0
