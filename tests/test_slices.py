"""Sliced scans give the same rows as one ordered pass.

Each operator runs once with a single slice (one ordered window per key) and
once cut into many small slices, whose carries must reproduce the same result.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from compare import diff

from pyspark.sql import functions as F

from streamlytics.operators import alerts
from streamlytics.operators.slices import SLICE, add_slices
from streamlytics.plans import batch

SMALL = 97  # rows per slice: forces dozens of slices and hot keys split across them


def both(fn, df, **kw):
    whole = fn(df, **kw).collect()
    sliced = fn(df, slice_rows=SMALL, **kw).collect()
    return whole, sliced


@pytest.mark.parametrize("bucket_s", [10, 25, 600])
def test_rise_chains_do_not_depend_on_bucket_size(spark, data_dir, bucket_s):
    df = batch.sensor_readings(spark, os.path.join(data_dir, "sf0.01"))
    whole = alerts.rising_alerts(df).collect()
    small = alerts.rising_alerts(df, bucket_s=bucket_s, slice_rows=SMALL * 50).collect()
    assert len(whole) > 0
    assert diff(small, whole) == ""


@pytest.mark.parametrize("keys", [["id"], []])
def test_a_far_out_time_does_not_fill_one_slice(spark, keys):
    # Made-up times: a dense run, a gap, and one value at each end of 64 bits.
    times = F.when(F.col("id") < 3000, F.col("id")).otherwise(F.col("id") * 1000)
    df = spark.range(6000).select(F.lit("hot").alias("id"), times.alias("ts"))
    df = df.union(spark.createDataFrame([("hot", 2**63 - 1), ("hot", -(2**63)), ("cold", 5)], df.schema))
    sliced, heavy = add_slices(df, keys, "ts", 500)
    sizes = sliced.groupBy(*keys, SLICE).agg(F.count("*").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    rows = sizes.where("hi > 5 OR hi < 0").orderBy("lo").collect()
    assert heavy and len(rows) >= 12 and max(r.n for r in rows) <= 750
    assert all(a.hi < b.lo for a, b in zip(rows, rows[1:], strict=False))


FAR = [(1, "a", 100, 1.0), (2, "a", 10**16, 2.0), (3, "a", 101, 3.0), (4, "b", -(2**63), 4.0),
       (5, "b", 2**63 - 1, 5.0), (6, "a", 10**16 + 1, 6.0)]


def test_rises_are_sorted_once(spark):
    df = spark.createDataFrame([(1, "a", 100, 1.0)], "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE")
    plan = alerts.rising_alerts(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_only_readings_that_matter_to_a_timer_are_gone_through():
    # Made-up readings: a saw of 2-second climbs, one climb of 20 seconds, the saw again, another sensor.
    n = 400
    value = [float(i % 2) for i in range(n)]
    value[200:220] = map(float, range(20))
    batch = pa.RecordBatch.from_pydict({
        "_key": ["a"] * n + ["b"], SLICE: [0] * (n + 1), "_heavy": [False] * (n + 1), "ts": [*range(n), 7],
        "seq": [*range(n + 1)], "_value": [*value, 1.0], "_state": [False] * (n + 1)})
    at = set(alerts._timer_rows(batch, 10).tolist())
    assert {*range(201, 221), n} <= at and len(at) < 30
    fired = [r for out in alerts._fold_timers(10)([batch]) for r in out.to_pylist()]
    assert [(r["_key"], r["ts"], r["seq"]) for r in fired] == [("a", 211, 201), ("a", 409, 399), ("b", 17, n)]


def test_timers_of_many_batches_are_handed_back_together():
    # Made-up readings: each batch is one sensor with one rise.
    batches = [pa.RecordBatch.from_pydict({
        "_key": [f"s{i}"], SLICE: [0], "_heavy": [False], "ts": [i], "seq": [i], "_value": [1.0], "_state": [False]})
        for i in range(50)]
    out = list(alerts._fold_timers(10)(iter(batches)))
    assert [r["ts"] for b in out for r in b.to_pylist()] == [i + 10 for i in range(50)] and len(out) == 1


def test_a_timer_runs_on_through_slices_without_a_fall(spark):
    # Made-up readings: 400 seconds of rising and equal values, then a fall before the last timer is due.
    value = F.when(F.col("id") < 400, F.floor(F.col("id") / 3) + 1.0).otherwise(0.0)
    df = spark.range(401).select(F.col("id").alias("seq"), F.lit("hot").alias("id"), F.col("id").alias("ts"),
                                 value.alias("temperature"))
    whole = alerts.rising_alerts(df).select("fire_ts", "armed_seq").collect()
    assert sorted(r.fire_ts for r in whole)[:3] == [10, 22, 34] and len(whole) == 33
    for order in (("ts", "seq"), ("seq",)):
        cut = alerts.rising_alerts(df, order=order, slice_rows=20).select("fire_ts", "armed_seq").collect()
        assert diff(cut, whole) == ""
