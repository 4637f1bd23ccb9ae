"""Incidents, exposure, repaired lines, merged channels and current readings on small made-up rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from streamlytics.operators import history, reports
from streamlytics.session import checkpoint_root
from streamlytics.sources import lines
from streamlytics.streaming import jobs
from streamlytics.streaming.runner import finish, merge_table, newest_rows, read_batches, read_parquet_stream, write_batch

READINGS = "seq long, id string, ts long, temperature double"
FAR = (1 << 63) - 1


def folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_incidents_end_after_a_quiet_minute(spark):
    # Jumps at 100, 160 (60 s later: same incident) and 221 (61 s later: a new one).
    rows = [(0, "a", 99, 0.0), (1, "a", 100, 20.0), (2, "a", 160, 0.0), (3, "a", 221, -20.0), (4, "b", 5, 1.0)]
    for slice_rows in (1 << 21, 2):
        found = reports.sensor_incidents(spark.createDataFrame(rows, READINGS), slice_rows=slice_rows)
        got = sorted(tuple(r) for r in found.where("jumps > 0").collect())
        assert [r[:4] for r in got] == [("a", 100, 160, 2), ("a", 221, 221, 1)]
        assert [r[5] for r in got] == [20.0, 20.0]


def test_exposure_splits_hours_and_allows_any_time(spark):
    rows = [(0, "a", 3590, 31.0), (1, "a", 3590, 40.0), (2, "a", 3620, 10.0), (3, "far", FAR, 1.0),
            (4, "far", -FAR - 1, 1.0)]
    for slice_rows in (1 << 21, 1):
        got = reports.hourly_exposure(spark.createDataFrame(rows, READINGS), slice_rows=slice_rows)
        kept = sorted(tuple(r) for r in got.where("id = 'a'").collect())
        assert kept == [("a", 0, 10, 10, 40.0), ("a", 3600, 80, 20, (20 * 40.0 + 60 * 10.0) / 80)]
        assert got.where("seconds > 3600 OR hot_seconds > seconds").isEmpty()


@pytest.mark.parametrize("line,expected", [
    ("a;5;1.5", ("a", 5, 1.5)), ("a, 5\t,1.5,more", ("a", 5, 1.5)),
    ("a,1970-01-02T00:00:01,1.5", ("a", 86401, 1.5)), (";1970-01-01T00:00:00 ; 2", ("", 0, 2.0)),
    ("a,1970-02-30T00:00:00,1.5", None), ("a,1970-01-01 00:00:00,1.5", None), ("a,1970-01-01T24:00:00,1.5", None),
    ("a;b,5;1.5", None), ("a;5", None), ("a;5;NaN", None), ("", None), ("a;99999999999999999999;1", None)])
def test_lenient_lines(spark, line, expected):
    rows = lines.repaired_readings(spark.createDataFrame([(1, line)], "seq long, line string")).collect()
    assert [tuple(r)[1:] for r in rows] == ([expected] if expected else [])


def test_repair_moves_lines_out_of_quarantine_once(spark):
    root = folder(spark, "repair")
    landed = spark.createDataFrame(
        [(1, "f", "a,1,2.0"), (2, "f", "a;1;2.0"), (3, "f", "junk")], "seq long, file_name string, line string")
    checked = lines.check_reading_lines(landed)
    write_batch(lines.valid_readings(checked), f"{root}/readings", 0)
    write_batch(lines.quarantined_lines(checked), f"{root}/quarantine", 0)
    for _ in range(2):
        jobs.repair_quarantine(spark, f"{root}/readings", f"{root}/quarantine")
        assert sorted(r.seq for r in read_batches(spark, f"{root}/readings").collect()) == [1, 2]
        left = jobs.open_quarantine(spark, f"{root}/readings", f"{root}/quarantine")
        assert [r.seq for r in left.collect()] == [3]


def test_history_counts_channels_and_reruns_add_nothing(spark):
    feed = spark.sql("SELECT 1L seq, 'sensor_7' id, 5L ts, -0.0D temperature, timestamp_seconds(9) received_at")
    landed = spark.sql("SELECT 1L seq, 'f' file_name, timestamp_seconds(8) landed_at, "
                       "explode(array('sensor_7,5,0.0', 'sensor_7,5,0.1', 'junk')) line")
    records = spark.sql("SELECT 't' topic, 0 partition, 0L offset, timestamp_seconds(7) timestamp, "
                        "binary('7') key, binary('7,5,0.0') value")
    merged = history.measurements(feed, landed, records)
    path = folder(spark, "history")
    for _ in range(2):
        merge_table(merged, path, history.KEYS)
        rows = newest_rows(spark, path, merged.schema, history.KEYS).orderBy("temperature").collect()
        assert [tuple(r)[:6] for r in rows] == [("sensor_7", 5, 0.0, 1, 1, 1), ("sensor_7", 5, 0.1, 0, 1, 0)]
        assert str(rows[0].temperature) == "0.0" and rows[0].first_at.timestamp() == 7
    assert read_batches(spark, path).count() == 2
    merge_table(merged.limit(0), folder(spark, "empty"), history.KEYS)


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5), (5, 3, 1, 0, 2, 4)])
def test_current_readings_do_not_depend_on_read_order(spark, order):
    # Key a is replaced in another partition, b is deleted; junk changes nothing.
    records = [(0, 0, 10, "a", "1,1,1.0"), (1, 0, 20, "a", "1,0,2.0"), (0, 1, 30, "b", "2,1,1.0"),
               (1, 1, 40, "b", None), (0, 2, 50, "a", "junk"), (1, 2, 60, None, "3,1,1.0")]
    root = folder(spark, "current")
    for i in order:
        part, offset, at, key, value = records[i]
        spark.createDataFrame([("t", part, offset, key, value, at)],
                              "topic string, partition int, offset long, key string, value string, at long").select(
            "topic", "partition", "offset", F.timestamp_seconds("at").alias("timestamp"),
            F.col("key").cast("binary"), F.col("value").cast("binary")).write.mode("append").parquet(f"{root}/in")
        if i % 2:
            continue  # several records in some micro-batches, one in others
        stream = read_parquet_stream(spark, f"{root}/in", jobs.TOPIC_SCHEMA)
        for query in jobs.current_readings_table(stream, f"{root}/table", f"{root}/bad", f"{root}/ck"):
            finish(query)
    stream = read_parquet_stream(spark, f"{root}/in", jobs.TOPIC_SCHEMA)
    for query in jobs.current_readings_table(stream, f"{root}/table", f"{root}/bad", f"{root}/ck"):
        finish(query)
    rows = jobs.keyed_table(spark, f"{root}/table", jobs.CURRENT).collect()
    assert [(bytes(r.key), r.partition, r.offset, r.timestamp, r.tempture) for r in rows] == [(b"a", 1, 0, 0, 2.0)]
    assert [(r.partition, r.offset) for r in spark.read.parquet(f"{root}/bad").collect()] == [(0, 2)]
