"""Streaming jobs on small made-up inputs: restarts, micro-batch cuts, fail
mode and replayed micro-batches."""

from __future__ import annotations

import uuid

import pytest
from compare import diff
from pyspark.sql import functions as F
from streamlytics.sources import lines
from streamlytics.streaming import jobs
from streamlytics.streaming.runner import (
    append_files,
    finish,
    read_batches,
    read_parquet_stream,
    write_batch,
)
from streamlytics.session import checkpoint_root

SCHEMA = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, received_at TIMESTAMP"


def folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def readings(spark, n=120):
    # Made-up readings: three sensors, one hot, some jumps and disorder.
    rows = []
    for i in range(n):
        sid = "hot" if i % 3 else ("a" if i % 2 else "b")
        ts = 1000 + i - (15 if i % 17 == 0 else 0)
        t = float((i * 37) % 50) - 5.0
        rows.append((i * 10, sid, ts, t, None))
    return spark.createDataFrame(rows, SCHEMA)


def replay(df, landing, cuts):
    edges = [int(x) for x in cuts]
    lo = None
    for hi in [*edges, None]:
        part = df
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.write.mode("append").parquet(landing)
        lo = hi
        yield


def test_rise_timers_pending_at_end_come_from_state(spark):
    rows = [(0, "a", 100, 5.0), (1, "b", 100, 5.0), (2, "c", 100, -5.0), (3, "a", 104, 5.0),
            (4, "b", 105, 4.0), (5, "a", 108, 6.0), (6, "a", 111, 7.0), (7, "a", 121, 1.0)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    root = folder(spark, "rise")
    for _ in replay(df, f"{root}/landing", [3]):
        src = read_parquet_stream(spark, f"{root}/landing", SCHEMA)
        finish(append_files(jobs.rising_alerts_stream(jobs.stream_readings(src)), f"{root}/out",
                            f"{root}/ck"))
    fired = spark.read.parquet(f"{root}/out").unionByName(jobs.pending_rises(spark, f"{root}/ck"))
    assert sorted((r.id, r.fire_ts) for r in fired.collect()) == [("a", 110), ("a", 121)]


def test_ingest_fail_mode_stops_at_bad_batch_and_keeps_earlier_ones(spark):
    # Made-up lines: the second chunk holds a malformed line.
    good = [(i, "f", None, f"s{i % 2},{100 + i},{i}.5") for i in range(6)]
    bad = [(6, "f", None, "s0,oops,1.0"), (7, "f", None, "s1,107,2.0")]
    schema = jobs.READING_LINES_SCHEMA
    root = folder(spark, "fail")
    spark.createDataFrame(good, schema).write.mode("append").parquet(f"{root}/landing")
    src = read_parquet_stream(spark, f"{root}/landing", schema)
    finish(jobs.ingest_lines(src, f"{root}/readings", f"{root}/bad", f"{root}/ck", on_error="fail"))
    spark.createDataFrame(bad, schema).write.mode("append").parquet(f"{root}/landing")
    src = read_parquet_stream(spark, f"{root}/landing", schema)
    with pytest.raises(Exception):
        finish(jobs.ingest_lines(src, f"{root}/readings", f"{root}/bad", f"{root}/ck", on_error="fail"))
    kept = read_batches(spark, f"{root}/readings").select("seq").collect()
    assert sorted(r.seq for r in kept) == list(range(6))
    # A restart replays the failed batch and fails again rather than skipping it.
    src = read_parquet_stream(spark, f"{root}/landing", schema)
    with pytest.raises(Exception):
        finish(jobs.ingest_lines(src, f"{root}/readings", f"{root}/bad", f"{root}/ck", on_error="fail"))
    assert read_batches(spark, f"{root}/readings").count() == 6


def test_replayed_batch_rewrites_its_own_output(spark):
    root = folder(spark, "replay")
    df = spark.createDataFrame([(1, "x")], "seq BIGINT, v STRING")
    write_batch(df, root, 3)
    write_batch(df, root, 3)
    assert read_batches(spark, root).count() == 1


def test_quarantine_partitions_lines(spark):
    # Made-up lines, valid and invalid.
    texts = ["a,1,2.0", "", "a,b,c", "a,1", "b,2,3.5,x", "c,+3, 1e1 "]
    df = spark.createDataFrame([(i, "f", None, t) for i, t in enumerate(texts)], jobs.READING_LINES_SCHEMA)
    checked = lines.check_reading_lines(df)
    ok = {r.seq for r in lines.valid_readings(checked).collect()}
    bad = {r.seq for r in lines.quarantined_lines(checked).collect()}
    assert ok | bad == set(range(len(texts))) and not ok & bad
    assert ok == {0, 4, 5}


def test_wall_clock_rise_timer_fires(spark):
    import time

    root = folder(spark, "wall")
    rows = [(0, "w", 100, 1.0, None), (1, "w", 101, 2.0, None), (2, "v", 100, -1.0, None)]
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{root}/landing")
    src = read_parquet_stream(spark, f"{root}/landing", SCHEMA)
    query = append_files(jobs.rising_alerts_wall_clock(jobs.stream_readings(src), interval_s=1),
                         f"{root}/out", f"{root}/ck", processing_time="1 second")
    try:
        deadline = time.time() + 60
        fired = []
        while time.time() < deadline and not fired:
            time.sleep(2)
            try:
                fired = spark.read.parquet(f"{root}/out").collect()
            except Exception:
                fired = []
        assert [r.id for r in fired] == ["w"]
    finally:
        query.stop()


def test_poison_line_fails_then_quarantine_resumes_exactly_once(spark):
    # Made-up text lines; the second chunk holds a poison line.
    schema = jobs.TEXT_LINES_SCHEMA
    root = folder(spark, "poison")
    first = [(i, None, f"line {i}") for i in range(4)]
    second = [(4, None, "mkl boom"), (5, None, "MKL fine"), (6, None, " mkl fine")]
    spark.createDataFrame(first, schema).write.mode("append").parquet(f"{root}/landing")
    src = read_parquet_stream(spark, f"{root}/landing", schema)
    finish(jobs.guarded_lines(src, "poison", f"{root}/out", f"{root}/bad", f"{root}/ck", on_error="fail"))
    spark.createDataFrame(second, schema).write.mode("append").parquet(f"{root}/landing")
    src = read_parquet_stream(spark, f"{root}/landing", schema)
    with pytest.raises(Exception):
        finish(jobs.guarded_lines(src, "poison", f"{root}/out", f"{root}/bad", f"{root}/ck", on_error="fail"))
    # Restarting the same checkpoint in quarantine mode replays the failed batch.
    src = read_parquet_stream(spark, f"{root}/landing", schema)
    finish(jobs.guarded_lines(src, "poison", f"{root}/out", f"{root}/bad", f"{root}/ck"))
    out = sorted(r.seq for r in read_batches(spark, f"{root}/out").collect())
    bad = [r.seq for r in read_batches(spark, f"{root}/bad").collect()]
    assert out == [0, 1, 2, 3, 5, 6] and bad == [4]
