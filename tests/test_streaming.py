"""Streaming jobs over files of topic records: restarts, late rows, stream equals batch."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows_multiset

from heatwatch.functions.codec import decode
from heatwatch.plans import streams
from heatwatch.sources.archive import read_archive_at
from heatwatch.sources.topic import read_new_topic_files, read_topic_files
from heatwatch.streaming import jobs

ARROW_SCHEMA = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
)


def _write_topic_file(folder, name, payloads, first_offset=0):
    import datetime as dt

    n = len(payloads)
    table = pa.table(
        {
            "key": [None] * n,
            "value": [None if p is None else p.encode() for p in payloads],
            "topic": ["machine_temps"] * n,
            "partition": [0] * n,
            "offset": list(range(first_offset, first_offset + n)),
            "timestamp": [dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)] * n,
            "timestampType": [0] * n,
        },
        schema=ARROW_SCHEMA,
    )
    pq.write_table(table, os.path.join(folder, name))


def _reading(ts, temp=81.5, mid="ROTOR_01"):
    return f'{{"timestamp": {ts}, "machine_id": "{mid}", "temperature": {temp}}}'


def test_archive_restart_and_late_rows(spark):
    run = tempfile.mkdtemp(prefix="run-")
    src, archive, ck = f"{run}/topic", f"{run}/archive", f"{run}/ck"
    os.makedirs(src)
    _write_topic_file(src, "a.parquet", [_reading(1704067200), _reading(1704067200), _reading(1704153600), "not json"])
    jobs.start_archiving(read_topic_files(spark, src), archive, ck, trigger=None).awaitTermination()
    assert read_archive_at(spark, archive).count() == 4
    days = {path.split("/day=")[0].split("/")[-2] for path in read_archive_at(spark, archive).inputFiles()}
    assert days == {"year=2024", "year=__HIVE_DEFAULT_PARTITION__"}
    # Restart with no new file: nothing is repeated.
    jobs.start_archiving(read_topic_files(spark, src), archive, ck, trigger=None).awaitTermination()
    assert read_archive_at(spark, archive).count() == 4
    # A late reading arrives: it lands in its own event day.
    _write_topic_file(src, "b.parquet", [_reading(1703980800)], first_offset=4)
    jobs.start_archiving(read_topic_files(spark, src), archive, ck, trigger=None).awaitTermination()
    back = read_archive_at(spark, archive)
    assert back.count() == 5
    assert back.where("year = 2023 AND month = 12 AND day = 31").count() == 1


def test_alert_stream_equals_batch_and_survives_restart(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-")
    src = f"{run}/topic"
    os.makedirs(src)
    messages = spark.read.parquet(f"{small_dir}/temp_messages.parquet")
    parts = messages.withColumn("_half", (F.col("offset") % 2)).toPandas()
    for half in (0, 1):
        chunk = parts[parts._half == half].drop(columns="_half")
        pq.write_table(pa.Table.from_pandas(chunk, schema=ARROW_SCHEMA, preserve_index=False), f"{src}/part{half}.parquet")
    stream = read_topic_files(spark, src, max_files_per_trigger=1)
    qs = jobs.start_alerting(stream, f"{run}/alerts", f"{run}/ck", trigger=None, console=False)
    for q in qs:
        q.awaitTermination()
    qs = jobs.start_alerting(read_topic_files(spark, src), f"{run}/alerts", f"{run}/ck", trigger=None, console=False)
    for q in qs:
        q.awaitTermination()
    streamed = spark.read.parquet(f"{run}/alerts")
    batch = jobs.alert_readings(messages)
    key = F.struct("timestamp", "machine_id", "temperature")
    a = streamed.groupBy(key.alias("k")).count()
    b = batch.groupBy(key.alias("k")).count()
    assert a.join(b, a.k.eqNullSafe(b.k), "full").where(a["count"].isNull() | b["count"].isNull() | (a["count"] != b["count"])).count() == 0
    assert streamed.count() == batch.count()


def test_state_streams_match_batch(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-")
    src = f"{run}/topic"
    os.makedirs(src)
    pdf = spark.read.parquet(f"{small_dir}/temp_messages.parquet").toPandas()
    for i in range(3):
        pq.write_table(pa.Table.from_pandas(pdf.iloc[i::3], schema=ARROW_SCHEMA, preserve_index=False), f"{src}/p{i}.parquet")
    msgs = spark.read.parquet(f"{small_dir}/temp_messages.parquet")

    jobs.start_upserts(jobs.machine_status_state(read_topic_files(spark, src, max_files_per_trigger=1)), f"{run}/status", ["machine_id"], f"{run}/ck1", trigger=None).awaitTermination()
    live = jobs.read_upserts(spark, f"{run}/status", ["machine_id"])
    batch = jobs.machine_status_state(msgs)
    assert sorted(map(tuple, live.select(*batch.columns).collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)

    jobs.start_upserts(jobs.alert_counts(read_topic_files(spark, src, max_files_per_trigger=1)), f"{run}/counts", ["window_start"], f"{run}/ck2", trigger=None).awaitTermination()
    counts = jobs.read_upserts(spark, f"{run}/counts", ["window_start"])
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, jobs.alert_counts(msgs).collect()))

    jobs.start_dedup(read_topic_files(spark, src, max_files_per_trigger=1), f"{run}/dedup", f"{run}/ck3", trigger=None).awaitTermination()
    dedup = spark.read.parquet(f"{run}/dedup")
    complete = decode(msgs).where("timestamp IS NOT NULL AND machine_id IS NOT NULL AND temperature IS NOT NULL")
    distinct = complete.dropDuplicates()
    assert dedup.count() == distinct.count()
    assert dedup.dropDuplicates().count() == dedup.count()


@pytest.mark.parametrize("job", [streams.alert_stream, streams.archive_stream, streams.live_machine_status])
def test_topic_stored_as_a_folder(spark, small_dir, job):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{small_dir}/temp_messages.parquet").repartition(3).write.parquet(f"{folder}/temp_messages.parquet")
    assert rows_multiset(job(spark, folder)) == rows_multiset(job(spark, small_dir))


def test_upserts_are_folded(spark):
    run = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{run}/topic")

    def consume(files):
        for i in files:
            _write_topic_file(f"{run}/topic", f"{i:03}.parquet", [_reading(1000 + i, 50.0 + i, f"M_{m}") for m in {i % 3, 7}], i)
        stream = read_topic_files(spark, f"{run}/topic", max_files_per_trigger=1)
        jobs.start_upserts(jobs.machine_status_state(stream), f"{run}/status", ["machine_id"], f"{run}/ck", trigger=None, fold_every=4).awaitTermination()
        return {r.machine_id: (r.latest_ts, r.readings) for r in jobs.read_upserts(spark, f"{run}/status", ["machine_id"]).collect()}

    assert consume(range(18)) == {"M_0": (1015, 6), "M_1": (1016, 6), "M_2": (1017, 6), "M_7": (1017, 18)}
    assert len(os.listdir(f"{run}/status/changes")) + len(os.listdir(f"{run}/status/folded")) <= 2 * 4 + 2
    # A run that stopped while it folded leaves a folder that is not complete.
    os.makedirs(f"{run}/status/folded/batch=17")
    assert consume(range(18, 21)) == {"M_0": (1018, 7), "M_1": (1019, 7), "M_2": (1020, 7), "M_7": (1020, 21)}


def test_restart_keeps_the_state_of_deduplication(spark):
    run = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{run}/topic")
    for i, times in enumerate([(1, 2, 2), (2, 3), (1, 3, 4)]):
        _write_topic_file(f"{run}/topic", f"{i}.parquet", [_reading(t) for t in times], 10 * i)
        jobs.start_dedup(read_topic_files(spark, f"{run}/topic"), f"{run}/out", f"{run}/ck", trigger=None).awaitTermination()
    assert sorted(r.timestamp for r in spark.read.parquet(f"{run}/out").collect()) == [1, 2, 3, 4]
    assert any(name.endswith((".changelog", ".zip")) for _, _, names in os.walk(f"{run}/ck/state") for name in names)


def test_only_records_after_the_start_alert(spark):
    run = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{run}/topic")
    _write_topic_file(f"{run}/topic", "a.parquet", [_reading(1), _reading(2)])

    def alerts():
        stream = read_new_topic_files(spark, f"{run}/topic", f"{run}/start")
        jobs.start_alerting(stream, f"{run}/alerts", f"{run}/ck", trigger=None, console=False)[0].awaitTermination()
        return sorted(r.timestamp for r in spark.read.schema("timestamp bigint").parquet(f"{run}/alerts").collect())

    assert alerts() == []
    _write_topic_file(f"{run}/topic", "b.parquet", [_reading(3), _reading(4, 79.0)], 2)
    assert alerts() == [3]
    _write_topic_file(f"{run}/topic", "c.parquet", [_reading(5)], 4)
    assert alerts() == [3, 5]
