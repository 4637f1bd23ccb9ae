"""Streaming jobs: line ingestion, per-key state, keyed tables and topics.

Every job takes a streaming DataFrame (for example from
:func:`streamlytics.streaming.runner.read_parquet_stream`) plus output and
checkpoint folders, starts its query or queries and returns them. With the
default ``availableNow`` trigger a query processes everything available and
stops; run it again on the same checkpoint to continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.functions.numeric import exact
from streamlytics.operators.alerts import RISE_MESSAGE_PARTS
from streamlytics.sources import lines as line_checks
from streamlytics.sources import topic
from streamlytics.streaming import processors
from streamlytics.streaming.runner import (
    BATCH,
    append_files,
    newest_rows,
    read_batches,
    start_changes,
    trigger,
    use_rocksdb,
    write_batch,
    write_changes,
)

SENSOR_FEED_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, received_at TIMESTAMP"
READING_LINES_SCHEMA = "seq BIGINT, file_name STRING, landed_at TIMESTAMP, line STRING"
ORDER_FEED_SCHEMA = (
    "seq BIGINT, order_id BIGINT, category STRING, qty INT, placed_at TIMESTAMP, received_at TIMESTAMP"
)
TOPIC_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
REPAIRED = -1  # stands for the batch id of repaired readings
READINGS_SCHEMA = f"seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, {BATCH} BIGINT"
QUARANTINE_SCHEMA = f"seq BIGINT, file_name STRING, line STRING, reason STRING, {BATCH} BIGINT"
TEXT_LINES_SCHEMA = "seq BIGINT, received_at TIMESTAMP, line STRING"


def stream_readings(feed: DataFrame) -> DataFrame:
    """Readings of a feed stream: id, ts and temperature present."""
    return feed.where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()
    ).select("seq", "id", "ts", "temperature")


# --- ingestion -------------------------------------------------------------

def ingest_lines(
    lines: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
    on_error: str = "quarantine", processing_time: str | None = None,
) -> StreamingQuery:
    """Parse landed reading lines into a readings table, one micro-batch at a time.

    One scan per micro-batch feeds both outputs: valid readings go to
    ``readings_path`` and invalid lines with their first failed check to
    ``quarantine_path``, each line to exactly one of them. With
    ``on_error="fail"`` the first micro-batch holding an invalid line fails the
    query; earlier batches stay committed and a restart resumes there.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = line_checks.check_reading_lines(batch)
        if on_error == "fail":
            write_batch(line_checks.fail_on_invalid(checked).select("seq", "id", "ts", "temperature"),
                        readings_path, batch_id)
            return
        checked = checked.persist()
        try:
            write_batch(line_checks.valid_readings(checked), readings_path, batch_id)
            write_batch(line_checks.quarantined_lines(checked), quarantine_path, batch_id)
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return trigger(writer, processing_time).start()


def repair_quarantine(spark: SparkSession, readings_path: str, quarantine_path: str) -> None:
    """Add the readings that a second, more lenient look recovers from the quarantine
    of :func:`ingest_lines` to its readings table, each once however often this runs."""
    left = open_quarantine(spark, readings_path, quarantine_path)
    line_checks.repaired_readings(left).write.mode("append").parquet(f"{readings_path}/{BATCH}={REPAIRED}")


def open_quarantine(spark: SparkSession, readings_path: str, quarantine_path: str) -> DataFrame:
    """The lines still in quarantine. A line leaves it in the moment in which its reading
    is in the readings table: both follow from one write, and no file is rewritten."""
    done = read_batches(spark, readings_path, READINGS_SCHEMA).where(F.col(BATCH) == REPAIRED).select("seq")
    lines = read_batches(spark, quarantine_path, QUARANTINE_SCHEMA).drop(BATCH)
    return lines.join(done, "seq", "left_anti")


def valid_line_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the valid lines of a line stream."""
    return line_checks.valid_readings(line_checks.check_reading_lines(lines))


def quarantine_lines(
    lines: DataFrame, path: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Append the invalid lines of a line stream, with their first failed check."""
    bad = line_checks.quarantined_lines(line_checks.check_reading_lines(lines))
    return append_files(bad, path, checkpoint, processing_time=processing_time)


def guarded_lines(
    lines: DataFrame, kind: str, out: str, quarantine_path: str | None, checkpoint: str,
    on_error: str = "quarantine", prefix: str = "mkl", processing_time: str | None = None,
) -> StreamingQuery:
    """Integer lines (``kind="int"``) or poison-guarded text lines (``kind="poison"``).

    Quarantine mode writes accepted rows to ``out`` and rejected lines to
    ``quarantine_path`` from one scan per micro-batch; fail mode fails the
    micro-batch holding the first bad line, so a restart resumes right there.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if kind == "int":
            checked = line_checks.check_int_lines(batch)
            cols = ["seq", "value"]
        else:
            checked = line_checks.check_poison(batch, prefix)
            cols = ["seq", "line"]
        if on_error == "fail":
            write_batch(line_checks.fail_on_invalid(checked).select(*cols), out, batch_id)
            return
        checked = checked.persist()
        try:
            write_batch(checked.where(F.col("reason").isNull()).select(*cols), out, batch_id)
            if quarantine_path:
                write_batch(checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason"),
                            quarantine_path, batch_id)
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return trigger(writer, processing_time).start()


# --- per-key state ---------------------------------------------------------

def rise_message(interval: int = 10):
    head, mid, tail = RISE_MESSAGE_PARTS
    return F.concat(F.lit(head), F.col("id"), F.lit(f"{mid}{interval}{tail}"))


def rising_alerts_stream(readings: DataFrame, interval: int = 10) -> DataFrame:
    """Streaming sustained-rise alerts on the event clock, in arrival order:
    ``armed_seq, id, fire_ts, message``. Timers pending when the input ends are
    read from the state store with :func:`pending_rises`."""
    use_rocksdb(readings.sparkSession)
    fired = readings.groupBy("id").transformWithStateInPandas(
        statefulProcessor=processors.RiseTimerProcessor(interval),
        outputStructType="armed_seq long, id string, fire_ts long",
        outputMode="Append",
        timeMode="None",
    )
    return fired.select("armed_seq", "id", "fire_ts", rise_message(interval).alias("message"))


def rising_alerts_wall_clock(readings: DataFrame, interval_s: int = 10) -> DataFrame:
    """Sustained-rise alerts on the wall clock: ``id, fire_at, message``, from
    processing-time timers in the state store. Unlike the event-clock job the
    result depends on arrival timing, so it suits live monitoring, not replay."""
    use_rocksdb(readings.sparkSession)
    fired = readings.groupBy("id").transformWithStateInPandas(
        statefulProcessor=processors.WallClockRiseProcessor(interval_s * 1000),
        outputStructType="id string, fire_ms long",
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    return fired.select("id", F.timestamp_millis("fire_ms").alias("fire_at"),
                        rise_message(interval_s).alias("message"))


def pending_rises(spark: SparkSession, checkpoint: str, interval: int = 10) -> DataFrame:
    """Timers still pending in a rise query's state: they fire at end of input."""
    state = spark.read.format("statestore").option("stateVarName", "timer").load(checkpoint)
    return state.select(
        F.col("value.armed_seq").alias("armed_seq"),
        F.col("key.id").alias("id"),
        F.col("value.due").alias("fire_ts"),
    ).select("armed_seq", "id", "fire_ts", rise_message(interval).alias("message"))


# --- keyed tables ----------------------------------------------------------

MEANS, TOTALS = "id STRING, mean DOUBLE", "category STRING, total BIGINT"
CURRENT = ("key BINARY, partition INT, offset BIGINT, id INT, timestamp BIGINT, tempture DOUBLE, "
           "gone BOOLEAN")


def sensor_means_table(
    readings: DataFrame, table: str, checkpoint: str, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a keyed table of per-sensor mean temperatures current.

    A streaming aggregate holds ``count`` and an exact sum per sensor in the
    state store and emits only the sensors a micro-batch changed (update mode).
    Their new means are appended under the batch id, so a replayed batch changes
    nothing. Read the table with :func:`keyed_table`.
    """
    d = exact("temperature")
    n, nd = F.count(F.lit(1)), F.count(d)
    mean = F.when(nd == n, F.sum(d).cast("double") / n).otherwise(F.sum("temperature") / n)
    return _upsert(readings.groupBy("id").agg(mean.alias("mean")), table, ["id"], checkpoint, processing_time)


def publish_category_totals(
    orders: DataFrame, table: str, checkpoint: str, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a table of the total per category, and of all orders (category NULL), current.

    Read it with :func:`keyed_table`.
    """
    totals = orders.rollup("category").agg(F.sum(F.col("qty").cast("bigint")).alias("total"))
    return _upsert(totals, table, ["category"], checkpoint, processing_time)


def current_readings_table(
    records: DataFrame, table: str, quarantine_path: str, checkpoint: str, processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep a table of each topic key's current reading, and set invalid values aside.

    The state store holds the newest record of each key by append time, partition
    and offset, so neither the cut into micro-batches nor the order in which
    partitions are read matters. A tombstone removes its key's row. Read the
    table with ``keyed_table(spark, table, CURRENT)``.
    """
    bad = topic.quarantined_records(records.where(F.col("value").isNotNull()))
    return (_upsert(topic.newest_by_key(records), table, ["key"], f"{checkpoint}/table", processing_time),
            append_files(bad, quarantine_path, f"{checkpoint}/quarantine", processing_time=processing_time))


def _upsert(
    rows: DataFrame, table: str, keys: list[str], checkpoint: str, processing_time: str | None,
) -> StreamingQuery:
    use_rocksdb(rows.sparkSession)
    start_changes(rows.sparkSession, table, rows.schema)

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, table, keys, batch_id)

    writer = rows.writeStream.outputMode("update").foreachBatch(handle)
    return trigger(writer.option("checkpointLocation", checkpoint), processing_time).start()


def keyed_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table kept current by a stream; its first column is the key."""
    return newest_rows(spark, table, schema, [schema.split()[0]])


# --- topics ----------------------------------------------------------------

def decode_topic_stream(
    records: DataFrame, out: str, quarantine_path: str, checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode topic records to typed readings and quarantine the invalid ones
    (with partition and offset), from one scan per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = topic.check_topic_records(batch).persist()
        try:
            write_batch(
                checked.where(F.col("reason").isNull()).select(
                    "partition", "offset", F.col("decoded_id").alias("id"),
                    F.col("decoded_timestamp").alias("timestamp"), "tempture",
                ),
                out, batch_id,
            )
            write_batch(checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"),
                        quarantine_path, batch_id)
        finally:
            checked.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return trigger(writer, processing_time).start()


def to_topic(
    records: DataFrame, topic_path: str, checkpoint: str, processing_time: str | None = None,
) -> StreamingQuery:
    """Append ``partition, offset, key, value`` records to an output topic.

    The topic here is a folder written through the exactly-once file sink; on
    a cluster with a broker, ``writeStream.format("kafka")`` takes the same
    ``key``/``value`` columns.
    """
    shaped = records.select(
        "partition", "offset",
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    )
    return append_files(shaped, topic_path, checkpoint, processing_time=processing_time)


def stream_orders(feed: DataFrame) -> DataFrame:
    """Orders of an order stream: category and quantity present."""
    return feed.where(F.col("category").isNotNull() & F.col("qty").isNotNull()).select(
        "seq", "category", "qty"
    )


def with_time_attributes(readings: DataFrame, view: str | None = None, delay: str = "1 second") -> DataFrame:
    """Add ``rt`` (event time from ``ts``, watermarked ``delay`` behind the
    largest seen) and ``proctime`` (the wall-clock time of processing), and
    optionally register the result as a view."""
    timed = readings.select(
        "seq", "id", "ts", "temperature",
        F.timestamp_seconds("ts").alias("rt"),
        F.current_timestamp().alias("proctime"),
    ).withWatermark("rt", delay)
    if view:
        timed.createOrReplaceTempView(view)
    return timed


def encode_topic_stream(records: DataFrame) -> DataFrame:
    """Valid records decoded and encoded back to CSV: ``partition, offset, key, value``."""
    decoded = topic.decode_readings(records)
    return decoded.select(
        "partition", "offset", F.col("id").cast("string").alias("key"),
        topic.encoded_value().alias("value"),
    )


def read_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    """Records of a topic folder as ``partition, offset, value`` text."""
    return spark.read.parquet(topic_path).select(
        "partition", "offset", F.col("value").cast("string").alias("value")
    )
