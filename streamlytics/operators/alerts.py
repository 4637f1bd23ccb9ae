"""Stateful per-key alerts: jumps, first-reading markers and sustained rises."""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlytics.functions.batches import value_lists
from streamlytics.functions.text import double_text
from streamlytics.operators.slices import (
    DEFAULT_SLICE_ROWS,
    HEAVY,
    SLICE,
    add_slices,
    previous_values,
)
from streamlytics.session import cut_lineage

# Marker emitted in place of the id on a sensor's first reading ("first time").
FIRST_MARKER = "第一次"
# Sustained-rise alert text: "sensor {id}'s temperature rose continuously for {n} seconds".
RISE_MESSAGE_PARTS = ("传感器", "的温度连续", "秒连续上升")


def jumped_readings(
    readings: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
    value: str = "temperature", slice_rows: int = DEFAULT_SLICE_ROWS, counts: DataFrame | None = None,
) -> DataFrame:
    """Whole readings that differ from the key's previous one by more than ``threshold``,
    with the previous value as ``prev_<value>``. ``counts``: readings per key, if known."""
    p = previous_values(readings, [key], order, [value], slice_rows, counts=counts)
    return p.where(F.col("has_prev") & (F.abs(F.col(value) - F.col(f"prev_{value}")) > F.lit(threshold)))


def jump_alerts(
    readings: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
    value: str = "temperature", slice_rows: int = DEFAULT_SLICE_ROWS, counts: DataFrame | None = None,
) -> DataFrame:
    """``seq, id, previous, current`` whenever a reading differs from the key's
    previous one by more than ``threshold`` (double arithmetic). The first
    reading is silent; the previous value advances on every reading. ``counts``:
    readings per key, if known."""
    return jumped_readings(readings, threshold, key, order, value, slice_rows, counts).select(
        order, key, F.col(f"prev_{value}").alias("previous"), F.col(value).alias("current")
    )


def jump_alerts_first_marker(
    readings: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
    value: str = "temperature", slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """As :func:`jump_alerts`, and each key's first reading emits
    ``(seq, FIRST_MARKER, 0.0, 0.0)``: the marker replaces the id."""
    p = previous_values(readings, [key], order, [value], slice_rows)
    prev, cur, first = F.col(f"prev_{value}"), F.col(value), ~F.col("has_prev")
    return p.where(first | (F.abs(cur - prev) > F.lit(threshold))).select(
        order,
        F.when(first, F.lit(FIRST_MARKER)).otherwise(F.col(key)).alias(key),
        F.when(first, F.lit(0.0)).otherwise(prev).alias("previous"),
        F.when(first, F.lit(0.0)).otherwise(cur).alias("current"),
    )


def previous_value_text(
    readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """``seq, id, previous``: the key's previous value as text (``'32.0'``),
    or ``'0.0'`` on its first reading."""
    p = previous_values(readings, [key], order, [value], slice_rows)
    return p.select(
        order,
        key,
        F.when(F.col("has_prev"), double_text(f"prev_{value}")).otherwise(F.lit("0.0")).alias("previous"),
    )


def jump_records(decoded: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``append_us, partition, offset, key, value``: one CSV alert
    ``id,previous,current`` per jump, keyed by the topic record that jumped.

    ``decoded`` are readings of a topic, taken per id by append time, partition
    and offset.
    """
    found = previous_values(decoded, ["id"], ["append_us", "partition", "offset"], ["tempture"])
    jump = F.abs(F.col("tempture") - F.col("prev_tempture")) > F.lit(threshold)
    key = F.col("id").cast("string")
    return found.where(F.col("has_prev") & jump).select(
        "append_us", "partition", "offset", key.alias("key"),
        F.concat_ws(",", key, double_text("prev_tempture"), double_text("tempture")).alias("value"))


# What :func:`_fold_timers` tells of a slice: a fired timer, a reading that only the slices
# before it can judge, or the state at its end.
FIRED, READING, STATE = "fired", "reading", "state"
# Rows that it hands back at a time: many small batches take longer than the rows in them.
TOLD_ROWS = 10_000


def _timer_rows(batch: pa.RecordBatch, interval: int) -> np.ndarray:
    """The rows of a sorted batch of :func:`_fold_timers` that can matter to a timer.

    Each fall leaves no timer pending. So the rows after one fall up to the next
    say nothing if their times lie less than ``interval`` apart. The first such
    stretch of the batch and of each slice continues what was before, and is kept.
    """
    key, part, _, ts, _, value, is_state = batch.columns
    n = batch.num_rows
    if n < 2 or pc.any(is_state).as_py():
        return np.arange(n)
    same = [pc.fill_null(pc.equal(c.slice(1), c.slice(0, n - 1)), False) for c in (key, part)]
    new = np.ones(n, bool)
    new[1:] = ~pc.and_(*same).to_numpy(zero_copy_only=False)
    values, times = value.to_numpy(), ts.to_numpy().astype(np.int64)
    fall = np.zeros(n, bool)
    fall[1:] = ~new[1:] & (values[1:] < values[:-1])
    begins = new.copy()
    begins[1:] |= fall[:-1]
    first = np.flatnonzero(begins)
    lengths = np.diff(first, append=n)
    # Unsigned, as two 64-bit times may lie further apart than a signed number holds.
    spread = np.maximum.reduceat(times, first).view(np.uint64) - np.minimum.reduceat(times, first).view(np.uint64)
    idle = ~new[first] & fall[first + lengths - 1] & (spread < max(interval, 0))
    return np.flatnonzero(~np.repeat(idle, lengths))


def _fold_timers(interval: int):
    """A function that runs the timers of :func:`rising_alerts` over sorted batches of
    ``key, slice, heavy, ts, seq, value, is_state``, one slice after the other.

    A slice of a heavy key may begin with a timer pending. Its first fall ends
    that, so the readings up to there are handed on, and so is the state at its end.
    """
    names = ["_key", SLICE, "_at", "ts", "seq", "_value", "_kind"]

    def fold(batches):
        group, heavy, head, last, due, armed = None, False, False, None, None, None
        out, at = [], itertools.count()

        def tell(ts, seq, value, kind):
            out.append((*group, next(at), ts, seq, value, kind))

        def end_slice():
            if heavy and not head:
                tell(due, armed, last, STATE)
            elif not heavy and due is not None:
                tell(due, armed, last, FIRED)

        def told():
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 4, pa.float64(), pa.string()]
            values = batch.column(5).to_numpy()
            at_rows = _timer_rows(batch, interval)  # the first row is always among them
            # The value before each row, also where the row that had it is left out.
            before = [last, *values[at_rows[1:] - 1].tolist()]
            rows = value_lists(batch.take(pa.array(at_rows)))
            for last, key, part, cut, ts, seq, value, is_state in zip(before, *rows, strict=True):
                if (key, part) != group:
                    if group is not None:
                        end_slice()
                    group, heavy, head, due = (key, part), cut, cut, None
                    last = None if cut else 0.0
                if is_state:
                    due, armed, last = ts, seq, value
                    continue
                if head:
                    if value != last:
                        tell(ts, seq, value, READING)
                        head = last is None or value > last
                    last = value
                    continue
                if due is not None and ts >= due:
                    tell(due, armed, last, FIRED)
                    due = None
                if value > last:
                    if due is None:
                        due, armed = ts + interval, seq
                elif value < last:
                    due = None
            last = float(values[-1])
            if len(out) >= TOLD_ROWS:
                yield told()
        if group is not None:
            end_slice()
            yield told()

    return fold


def rising_alerts(
    readings: DataFrame,
    interval: int = 10,
    order: tuple[str, ...] = ("ts", "seq"),
    key: str = "id",
    value: str = "temperature",
    slice_rows: int = DEFAULT_SLICE_ROWS,
    bucket_s: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Sustained-rise alerts on the event clock: ``id, fire_ts, armed_seq, message``.

    Per key, rows are taken in ``order`` with state ``last`` (0.0 at first)
    and at most one timer. Before a row, a timer due at or before its ``ts``
    fires. Then a value above ``last`` with no timer arms one due at
    ``ts + interval``; a value below ``last`` cancels; ``last`` advances. At the
    end of input pending timers fire.

    Rows are sorted once and pass by one at a time. Slices of a heavy key run in
    parallel: after a fall no timer is pending, so only the few readings up to a
    slice's first fall depend on the slices before it. These readings and the
    states at the ends of slices are then gone through key by key.
    ``bucket_s`` has no effect; it is accepted for callers that still give it.
    ``counts``: readings per key, if known.
    """
    order = list(order)
    # NaN is above every other value, as in SQL.
    rows = readings.select(F.col(key).alias("_key"), *dict.fromkeys([*order, "ts", "seq"]),
                           F.nanvl(F.col(value).cast("double"), F.lit(float("inf"))).alias("_value"))
    timed = rows.where("ts IS NOT NULL AND _value IS NOT NULL")
    sliced, sliced_any = add_slices(timed, ["_key"], order[0], slice_rows, counts)
    told = T.StructType([
        T.StructField("_key", readings.schema[key].dataType), T.StructField(SLICE, T.LongType()),
        *[T.StructField(c, T.LongType()) for c in ("_at", "ts", "seq")],
        T.StructField("_value", T.DoubleType()), T.StructField("_kind", T.StringType())])

    def run(df: DataFrame, by: list[str], within: list[str], part: Column, heavy: Column, state: Column) -> DataFrame:
        # Numbers are sorted faster than names that begin alike.
        near = df.repartition(*by).withColumn("_near", F.xxhash64(*by))
        staged = near.sortWithinPartitions("_near", *by, *within)
        return staged.select("_key", part.alias(SLICE), heavy.alias(HEAVY), "ts", "seq", "_value",
                             state.alias("_state")).mapInArrow(_fold_timers(interval), told)

    told_rows = run(sliced, ["_key", SLICE], order, F.col(SLICE), F.col(HEAVY), F.lit(False))
    if sliced_any:
        told_rows = cut_lineage(told_rows)  # read twice: few rows beside the readings
    fired = told_rows.where(F.col("_kind") == FIRED)
    if sliced_any:
        fired = fired.unionByName(
            run(told_rows.where(F.col("_kind") != FIRED), ["_key"], [SLICE, "_at"], F.lit(0).cast("bigint"),
                F.lit(False), F.col("_kind") == STATE)
            .where(F.col("_kind") == FIRED))
    head, mid, tail = RISE_MESSAGE_PARTS
    return fired.select(
        F.col("_key").alias(key), F.col("ts").alias("fire_ts"), F.col("seq").alias("armed_seq"),
        F.concat(F.lit(head), F.col("_key"), F.lit(f"{mid}{interval}{tail}")).alias("message"))


# Code of this module runs in Python workers; it travels with each task by
# value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
