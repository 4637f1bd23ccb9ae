"""Physical plans: filters and columns reach the scan, keyed work is spread by
key, and the row-level paths stay in the JVM."""

from __future__ import annotations

import os

import pytest

from streamlytics.operators import alerts, slices, windows
from streamlytics.plans import batch
from streamlytics.sources import topic
from streamlytics.sources.lines import check_reading_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = batch.tumble_count_mean(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(ts), IsNotNull(temperature)]" in plan
    assert "ReadSchema: struct<id:string,ts:bigint,temperature:double>" in plan
    # Partial aggregation before the shuffle.
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "build",
    [alerts.jump_alerts, windows.moving_count_mean],
)
def test_keyed_windows_are_partitioned_and_native(spark, data_dir, build):
    readings = batch.sensor_readings(spark, os.path.join(data_dir, "sf0.001"))
    for slice_rows in (1 << 21, 97):
        plan = plan_of(build(readings, slice_rows=slice_rows))
        assert "SinglePartition" not in plan
        assert "hashpartitioning(id" in plan
        assert "Python" not in plan


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_on_landed_lines_does_not_split_them_again(spark):
    lines = spark.createDataFrame([("a,1, 2.5 ",), ("b,x,3",), ("",)], "line string")
    valid = check_reading_lines(lines).where("reason IS NULL").select("id", "ts", "temperature")
    assert optimized(valid).count("split(") == 1
    assert list(map(tuple, valid.collect())) == [("a", 1, 2.5)]


def test_a_filter_on_topic_records_does_not_split_them_again(spark):
    records = spark.createDataFrame([(0, 0, b"7,5,1.5"), (0, 1, b"7,5"), (0, 2, None)],
                                    "partition int, offset long, value binary")
    decoded = topic.check_topic_records(records).where("reason IS NULL").select("decoded_id", "tempture")
    assert optimized(decoded).count("split(") == 1
    assert list(map(tuple, decoded.collect())) == [(7, 1.5)]


def test_rows_in_one_global_order_are_spread_over_slices(spark):
    rows = spark.range(3 * slices.GLOBAL_SLICE_ROWS)
    sliced, cut = slices.add_slices(rows, [], "id")
    assert cut and sliced.select(slices.SLICE).distinct().count() == 3
