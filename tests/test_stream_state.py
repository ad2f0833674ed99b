"""Streams with replays, late records and restarts, on rows made up here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flowlens.operators.drift import detect_drift
from flowlens.sources.messages import MESSAGE_SCHEMA_DDL
from flowlens.sources.store import STORE_SCHEMA_DDL
from flowlens.sources.tables import flow_messages
from flowlens.streaming import jobs
from flowlens.streaming.sinks import append_new

START = dt.datetime(2026, 5, 4)


def message(offset, second, rate, label="BENIGN"):
    body = {"Rate": rate, "Header_Length": 10.0, "Tot sum": 5.0, "Label": label}
    return (0, offset, START + dt.timedelta(seconds=second), None, json.dumps(body))


def test_a_replay_counts_once_and_a_late_record_of_an_open_window_counts(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "stats")
    batches = [
        [message(0, 1, 1.0), message(1, 2, None), message(2, 18, 4.0)],     # then the watermark is at second 8
        [message(0, 1, 1.0), message(3, 5, 3.0), message(4, 19, float("nan"))],     # a replay, and a late record of the first window
        [message(5, 60, 1.0)], [message(6, 3, 100.0), message(7, 90, 1.0)],         # the first window is closed: offset 6 comes too late
    ]
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_SCHEMA_DDL).coalesce(1).write.mode("append").parquet(source)
        jobs.start_window_stats(spark, source, out, checkpoint=str(tmp_path / "ck")).awaitTermination()
    got = {(r["window_start"] - START).total_seconds(): r for r in spark.read.parquet(out).collect()}
    assert got[0]["count"] == 3 and got[0]["avg_rate"] == 2.0       # 1, null and 3
    assert got[10]["count"] == 2 and got[10]["avg_rate"] != got[10]["avg_rate"]
    assert set(got) == {0, 10, 60}


def test_drift_reports_survive_a_restart(spark, tmp_path):
    source, out = str(tmp_path / "store"), str(tmp_path / "drift")
    error = lambda device, k, v: (START + dt.timedelta(seconds=k), "flow_traffic", "reconstruction_error", v, None, "TCP", None, device, "Pump", "x")
    rows = [error("10.0.0.1", k, float(k >= 100)) for k in range(200)] + [error("10.0.0.2", k, 0.3) for k in range(200)]
    rows += [rows[40], rows[110]]                                           # copies
    for first, last in ((0, 90), (90, 130), (130, 200)):
        part = [r for r in rows if first <= (r[0] - START).total_seconds() < last]
        spark.createDataFrame(part, STORE_SCHEMA_DDL).coalesce(1).write.mode("append").parquet(source)
        jobs.start_drift_watch(spark, source, out, checkpoint=str(tmp_path / "ck")).awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    whole = detect_drift(spark.createDataFrame(rows, STORE_SCHEMA_DDL).distinct(), "device_ip", "value", ["point_time", "value"])
    assert got == {tuple(r) for r in whole.collect()} and [r[:2] for r in got] == [("10.0.0.1", 109)]


@pytest.fixture(scope="module")
def topic(spark, odd, tmp_path_factory):
    """The landed messages in three files; each also repeats some of the first."""
    path = str(tmp_path_factory.mktemp("topic") / "messages")
    raw = flow_messages(spark, odd)
    for k in range(3):
        raw.where((F.col("kafka_offset") % 3 == k) | (F.col("kafka_offset") % 9 == 0)).coalesce(1).write.mode("append").parquet(path)
    return path


def test_a_batch_that_runs_again_adds_only_what_is_missing(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(0, k, START) for k in range(10)], "kafka_partition int, kafka_offset long, msg_ts timestamp")
    write = lambda part, number: append_new(part, number, "job", path, ["kafka_partition", "kafka_offset"], "msg_ts")
    write(rows.where("kafka_offset < 4"), 0)
    write(rows.where("kafka_offset < 6"), 0)        # the same batch, whose first run stored a part
    write(rows, 1)
    write(rows, 1)
    assert sorted(r["kafka_offset"] for r in spark.read.parquet(path).collect()) == list(range(10))


def test_a_block_of_keys_is_one_file(spark, tmp_path):
    """Many tasks hold keys of the same two blocks."""
    rows = spark.range(40, numPartitions=8).selectExpr("cast(id % 2 as int) as part", "id as number", "timestamp_seconds(id) as at")
    append_new(rows.repartition(8), 0, "rows", str(tmp_path / "table"), ["part", "number"], "at")
    assert len(list((tmp_path / "table-keys").rglob("*.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "table-keys" / "rows")).count() == 40
