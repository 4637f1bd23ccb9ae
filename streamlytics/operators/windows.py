"""Event-time windows: tumbling aggregates and row-count moving frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.numeric import mean_of
from streamlytics.operators.slices import DEFAULT_SLICE_ROWS, HALO, with_lookback
from streamlytics.session import cut_lineage


def window_end(ts: str = "ts", size: int = 10) -> Column:
    """End (exclusive, epoch seconds) of the epoch-aligned ``size``-second
    tumbling window holding ``ts``; windows are half-open ``[start, end)``.
    NULL where it would pass 64 bits: such a ``ts`` belongs to no window."""
    return F.try_add(F.col(ts), F.lit(size) - F.pmod(F.col(ts), F.lit(size)))


def tumble_count_mean(
    readings: DataFrame, size: int = 10, key: str = "id", ts: str = "ts", value: str = "temperature",
) -> DataFrame:
    """``id, window_end, n, mean`` per key and non-empty tumbling window.

    A plain grouped aggregate: partial counts and sums are combined map-side
    before the shuffle, and a hot key is spread over its windows.
    """
    return readings.groupBy(key, window_end(ts, size).alias("window_end")).agg(
        F.count(F.lit(1)).alias("n"), mean_of(value).alias("mean")
    ).where("window_end IS NOT NULL")


def tumble_reduce(
    readings: DataFrame, size: int = 10, key: str = "id", ts: str = "ts", order: str = "seq",
    value: str = "temperature",
) -> DataFrame:
    """``id, window_end, ts, temperature`` per key and window: the ``ts`` of the
    last-arrived reading (largest ``seq``, not largest ``ts``) and the lowest value."""
    return readings.groupBy(key, window_end(ts, size).alias("window_end")).agg(
        F.max_by(F.col(ts), F.col(order)).alias(ts), F.min(value).alias(value)
    ).where("window_end IS NOT NULL")


def moving_count_mean(
    readings: DataFrame, rows: int = 3, key: str = "id", order: tuple[str, ...] = ("ts", "seq"),
    value: str = "temperature", seq: str = "seq", slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """``seq, id, n, mean`` over each reading and up to ``rows - 1`` readings
    directly before it in its key's event-time order (ties on ``seq``).

    Each slice of event time gets the key's last ``rows - 1`` earlier readings
    as halo rows, so frames at slice starts are complete.
    """
    framed, w = with_lookback(readings.select(key, value, *dict.fromkeys([*order, seq])),
                              [key], list(order), rows - 1, slice_rows)
    frame = w.rowsBetween(-(rows - 1), 0)
    return framed.select(
        seq, key, HALO,
        F.count(F.col(value)).over(frame).alias("n"),
        mean_of(value, frame).alias("mean"),
    ).where(~F.col(HALO)).drop(HALO)


def moving_count_mean_watermarked(
    readings: DataFrame, rows: int = 3, delay_s: int = 2, slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """:func:`moving_count_mean` over the readings an event-time-ordered stream
    keeps under a ``delay_s`` watermark (see
    :func:`streamlytics.operators.lateness.kept_under_watermark`): the batch
    result of the streaming over-window."""
    from streamlytics.operators.lateness import kept_under_watermark

    # The kept rows feed a counting pass and the window pass; a reliable
    # checkpoint (under spark.checkpoint.dir) computes them once.
    kept = cut_lineage(kept_under_watermark(readings.select("seq", "id", "ts", "temperature"),
                                            delay_s, slice_rows=slice_rows))
    return moving_count_mean(kept, rows, slice_rows=slice_rows)
