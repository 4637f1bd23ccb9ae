"""Monitoring reports over readings, orders and landed lines: one row per thing to watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.numeric import exact, mean_of
from streamlytics.operators.alerts import jump_alerts, jumped_readings, rising_alerts
from streamlytics.operators.lateness import with_prior_max
from streamlytics.operators.slices import DEFAULT_SLICE_ROWS, add_slices, previous_values, running
from streamlytics.session import cut_lineage
from streamlytics.sources.lines import (
    REASON_FIELDS,
    REASON_TEMPERATURE,
    REASON_TS,
    check_reading_lines,
)


def sensor_status(readings: DataFrame) -> DataFrame:
    """One row per sensor: its latest-arrived reading, lowest and mean temperature,
    and how many jump and sustained-rise alerts it raised."""
    # Kept in files: one row per sensor, whose counts also tell both kinds of alerts which sensors are hot.
    status = cut_lineage(readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.max_by("temperature", "seq").alias("last_temperature"),
        F.min("temperature").alias("min_temperature"),
        mean_of("temperature").alias("mean"),
    ))
    counts = status.select("id", "n")
    jumps = jump_alerts(readings, counts=counts).groupBy("id").agg(F.count(F.lit(1)).alias("jumps"))
    rises = rising_alerts(readings, counts=counts).groupBy("id").agg(F.count(F.lit(1)).alias("rises"))
    return status.join(jumps, "id", "left").join(rises, "id", "left").fillna(0, ["jumps", "rises"])


def sensor_outages(
    signals: DataFrame, silence_s: int = 60, slice_rows: int = DEFAULT_SLICE_ROWS
) -> DataFrame:
    """``id, from_ts, to_ts`` of every stretch of event time longer than ``silence_s``
    in which a sensor sent nothing.

    ``to_ts`` is NULL for a sensor that is still silent at the largest event
    time of all signals. Arrival order and repeated signals do not matter.
    """
    sent = signals.where("id IS NOT NULL AND ts IS NOT NULL").select("id", "ts")
    gaps = previous_values(sent, ["id"], "ts", ["ts"], slice_rows).where(
        F.col("has_prev") & (F.col("ts") - F.col("prev_ts") > silence_s)
    )
    last = sent.groupBy("id").agg(F.max("ts").alias("from_ts"))
    now = sent.agg(F.max("ts")).first()[0]
    silent = last.where(F.lit(now) - F.col("from_ts") > silence_s)
    return gaps.select("id", F.col("prev_ts").alias("from_ts"), F.col("ts").alias("to_ts")).unionByName(
        silent.select("id", "from_ts", F.lit(None).cast("bigint").alias("to_ts"))
    )


def sensor_incidents(
    readings: DataFrame, quiet_s: int = 60, slice_rows: int = DEFAULT_SLICE_ROWS
) -> DataFrame:
    """Jump and sustained-rise alerts of each sensor, grouped into incidents.

    An incident ends when its sensor raises no alert for more than ``quiet_s``
    seconds of event time. ``id, start_ts, end_ts, jumps, rises, max_change``:
    the alerts of each kind and the largest jump (NULL without jumps).
    """
    change = F.abs(F.col("temperature") - F.col("prev_temperature"))
    jumps = jumped_readings(readings, slice_rows=slice_rows).select("id", "ts", change.alias("change"))
    rises = rising_alerts(readings, slice_rows=slice_rows).select(
        "id", F.col("fire_ts").alias("ts"), F.lit(None).cast("double").alias("change"))
    # One row for each second with alerts, so that their order within it cannot matter.
    # Kept in files: finding the slices, and each of the ordered passes, reads them again.
    seconds = cut_lineage(jumps.unionByName(rises).groupBy("id", "ts").agg(
        F.count("change").alias("jumps"), F.count_if(F.col("change").isNull()).alias("rises"),
        F.max("change").alias("change")))
    gap = F.coalesce(F.try_subtract("ts", "prev_ts") > quiet_s, F.lit(True))
    sliced, heavy = add_slices(seconds, ["id"], "ts", slice_rows)
    starts = previous_values(sliced, ["id"], "ts", ["ts"], presliced=heavy, keep_slices=True).withColumn("starts", gap)
    numbered = running(starts, ["id"], "ts", {"incident": ("count", F.when(F.col("starts"), 1))}, presliced=heavy)
    return numbered.groupBy("id", "incident").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("jumps").alias("jumps"),
        F.sum("rises").alias("rises"), F.max("change").alias("max_change")).drop("incident")


def hourly_exposure(
    readings: DataFrame, limit: float = 30.0, hold_s: int = 60, slice_rows: int = DEFAULT_SLICE_ROWS
) -> DataFrame:
    """Per sensor and UTC hour: seconds observed, seconds above ``limit`` and the time-weighted mean.

    A reading holds until the sensor's next event time, for ``hold_s`` seconds at
    most; of readings at the same time the last to arrive counts. Holds are split
    at the hour. An hour whose start lies outside 64 bits is left out.
    """
    latest = readings.groupBy("id", "ts").agg(F.max_by("temperature", "seq").alias("temperature"))
    # Backwards in time, the previous row is the next reading.
    backwards = latest.withColumn("back", F.bitwise_not("ts"))
    gap = F.coalesce(F.try_subtract("prev_ts", "ts"), F.lit(hold_s))
    held = previous_values(backwards, ["id"], "back", ["ts"], slice_rows).select(
        "id", "ts", "temperature", F.least(gap, F.lit(hold_s)).alias("held"),
        F.pmod("ts", F.lit(3600)).alias("second"))
    here = F.least("held", 3600 - F.col("second"))
    start = F.try_subtract("ts", "second")
    parts = held.select("id", "temperature", F.explode(F.array(
        F.struct(start.alias("hour_start"), here.alias("s")),
        F.struct(F.try_add(start, F.lit(3600)).alias("hour_start"), (F.col("held") - here).alias("s")),
    )).alias("part")).select("id", "temperature", "part.*").where("s > 0 AND hour_start IS NOT NULL")
    decimal, seconds = exact("temperature"), F.sum("s")
    # Decimals add up to the same sum in any order; values that do not fit one are summed as doubles.
    total = F.when(F.count(decimal) == F.count("s"), F.sum(decimal * F.col("s")).cast("double")).otherwise(
        F.sum(F.col("temperature") * F.col("s")))
    return parts.groupBy("id", "hour_start").agg(
        seconds.alias("seconds"),
        F.sum(F.when(F.col("temperature") > limit, F.col("s")).otherwise(0)).alias("hot_seconds"),
        (total / seconds).alias("mean"))


def hourly_sales(deliveries: DataFrame) -> DataFrame:
    """Per category and UTC hour of ordering, each order counted once as first delivered:
    ``hour, category, orders, qty``, the ``change`` since the hour before, the running
    ``total`` and the category's ``place`` in that hour (equal quantities share one)."""
    known = deliveries.where("category IS NOT NULL AND qty IS NOT NULL").select(
        "seq", "order_id", "category", F.col("qty").cast("bigint").alias("qty"),
        F.floor(F.unix_seconds("placed_at") / 3600).alias("h"))
    first = known.groupBy("order_id").agg(F.min_by(F.struct("category", "qty", "h"), "seq").alias("o"))
    hours = first.groupBy("o.category", "o.h").agg(F.count(F.lit(1)).alias("orders"), F.sum("o.qty").alias("qty"))
    # From here on there is one row for each category and hour.
    by_hour = Window.partitionBy("category").orderBy("h")
    before = F.when(F.lag("h").over(by_hour) == F.col("h") - 1, F.lag("qty").over(by_hour)).otherwise(0)
    place = F.rank().over(Window.partitionBy("h").orderBy(F.desc("qty")))
    return hours.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "category", "orders", "qty",
        (F.col("qty") - before).alias("change"), F.sum("qty").over(by_hour).alias("total"),
        place.cast("bigint").alias("place"))


def redelivery_audit(deliveries: DataFrame) -> DataFrame:
    """Per category, the live total over all deliveries against the total that
    counts each ``order_id`` once, as first delivered."""
    known = deliveries.where("category IS NOT NULL AND qty IS NOT NULL").select(
        "seq", "order_id", "category", F.col("qty").cast("bigint").alias("qty")
    )
    live = known.groupBy("category").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("qty").alias("live_total")
    )
    first = known.groupBy("order_id").agg(F.min_by(F.struct("category", "qty"), "seq").alias("o"))
    net = first.groupBy(F.col("o.category").alias("category")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o.qty").alias("net_total")
    )
    return live.join(net, "category", "left").fillna(0, ["orders", "net_total"]).select(
        "category", "deliveries", "orders", "live_total", "net_total",
        (F.col("live_total") - F.col("net_total")).alias("excess"),
    )


def landing_files(lines: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Per landing file: its lines by outcome, the span of its event times, and the
    most seconds that one of its readings trails the largest earlier event time."""
    valid = F.col("reason").isNull()
    checked = check_reading_lines(lines).select(
        "seq", "file_name", "reason", F.when(valid, F.col("ts")).alias("ts")
    )
    # Event times may lie anywhere in 64 bits, so their differences need a decimal.
    before, ts = (F.col(c).cast("decimal(20,0)") for c in ("max_before", "ts"))
    late = F.when(valid, F.greatest(F.lit(0).cast("decimal(20,0)"), F.coalesce(before - ts, F.lit(0))))
    return with_prior_max(checked, slice_rows=slice_rows).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(valid).alias("valid"),
        *[F.count_if(F.col("reason") == reason).alias(reason)
          for reason in (REASON_FIELDS, REASON_TS, REASON_TEMPERATURE)],
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(late).cast("decimal(20,0)").alias("max_lateness"),
    )
