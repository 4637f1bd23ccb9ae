"""Means, snapshots and reports on small made-up inputs with expected values by hand
or by a sequential model."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from pyspark.sql import functions as F
from streamlytics.operators import reports, routing
from streamlytics.plans.batch import read_routed, write_routed

READINGS = "seq bigint, id string, ts bigint, temperature double"


def readings_of(spark, values, sensor="a"):
    return spark.createDataFrame([(i, sensor, i, v) for i, v in enumerate(values)], READINGS)


def test_router_without_high_readings(spark, tmp_path):
    write_routed(routing.route_threshold(readings_of(spark, [1.0, 2.0])), str(tmp_path / "routed"))
    assert read_routed(spark, str(tmp_path / "routed"), routing.MAIN).count() == 0
    assert read_routed(spark, str(tmp_path / "routed"), routing.SIDE).count() == 2


def test_outages(spark):
    rows = [("a", 300), ("a", 100), ("a", 160), ("a", 160), ("b", 200), ("c", 240), (None, 900), ("a", None)]
    df = spark.createDataFrame(rows, "id string, ts bigint")
    for slice_rows in (1 << 21, 2):
        got = {tuple(r) for r in reports.sensor_outages(df, slice_rows=slice_rows).collect()}
        assert got == {("a", 160, 300), ("b", 200, None)}


def test_redelivery_audit(spark):
    rows = [(0, 1, "x", 5), (1, 1, "x", 5), (2, 2, "x", 1), (3, 2, "y", 7), (4, 3, None, 1), (5, 4, "x", None)]
    df = spark.createDataFrame(rows, "seq bigint, order_id bigint, category string, qty int")
    got = {tuple(r) for r in reports.redelivery_audit(df).collect()}
    assert got == {("x", 3, 2, 11, 6, 5), ("y", 1, 0, 7, 0, 7)}


def test_landing_files(spark):
    far = -(1 << 63)
    rows = [(0, "f", "a,100,1"), (1, "f", "a,x,1"), (2, "g", "a,40,1"), (3, "g", "a,999,NaN"),
            (4, "g", "a"), (5, "h", ""), (6, "i", f"a,{far},1")]
    df = spark.createDataFrame(rows, "seq bigint, file_name string, line string")
    got = {r.file_name: tuple(r)[1:] for r in reports.landing_files(df).collect()}
    assert got == {
        "f": (2, 1, 0, 1, 0, 100, 100, Decimal(0)), "g": (3, 1, 1, 0, 1, 40, 40, Decimal(60)),
        "h": (1, 0, 1, 0, 0, None, None, None), "i": (1, 1, 0, 0, 0, far, far, Decimal(100 - far))}


def test_sensor_status(spark):
    df = spark.createDataFrame(
        [(0, "a", 100, 5.0), (1, "a", 90, 20.0), (2, "b", 100, -1.0)], READINGS)
    got = {r.id: tuple(r)[1:] for r in reports.sensor_status(df).collect()}
    # In event-time order sensor a starts with 20.0, and its fall comes at second 100: the alert is due then.
    assert got == {"a": (2, 90, 20.0, 5.0, 12.5, 1, 1), "b": (1, 100, -1.0, -1.0, -1.0, 0, 0)}


def test_sensor_status_reads_the_readings_three_times(spark):
    seen = spark.sparkContext.accumulator(0)

    def look(sensor):
        seen.add(1)
        return True

    df = readings_of(spark, [float(i) for i in range(50)]).where(F.udf(look, "boolean")("id"))
    assert [tuple(r) for r in reports.sensor_status(df).collect()] == [("a", 50, 49, 49.0, 0.0, 24.5, 0, 5)]
    assert seen.value == 150  # for the status, the jumps and the rises
