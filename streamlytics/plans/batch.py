"""Ready-made batch jobs over the standard tables in a folder.

Each job takes ``(spark, folder)`` -- the folder holding ``sensor_feed``,
``order_feed``, ``reading_lines``, ``topic_messages``, ``int_lines`` and
``text_lines`` as ``<name>.parquet`` -- and returns a DataFrame. Jobs that
write files write them under a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.functions import sql as sqlfn
from streamlytics.operators import alerts, history, lateness, reports, rolling, routing, windows
from streamlytics.session import cut_lineage, job_folder, run_folder
from streamlytics.sources import files, lines, topic
from streamlytics.sources.tables import orders, read_table, readings, stream_to_table
from streamlytics.streaming.runner import merge_table, newest_rows



def sensor_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_feed")


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with id, ts and temperature present."""
    return readings(sensor_feed(spark, folder))


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return orders(read_table(spark, folder, "order_feed"))


def line_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings parsed from the landed reading lines (bad lines skipped)."""
    return lines.parse_reading_lines(read_table(spark, folder, "reading_lines"))


def topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic records decoded to ``partition, offset, id, timestamp, tempture``."""
    return topic.decode_readings(read_table(spark, folder, "topic_messages"))


# --- windows ---------------------------------------------------------------

def tumble_count_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean temperature per sensor per 10 s event-time window."""
    return windows.tumble_count_mean(sensor_readings(spark, folder))


def tumble_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s window: last-arrived ts and lowest temperature."""
    return windows.tumble_reduce(sensor_readings(spark, folder))


def moving_count_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean over each reading and its sensor's two previous ones in event time."""
    return windows.moving_count_mean(sensor_readings(spark, folder))


def lines_to_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean per sensor per 10 s window, from raw landed lines."""
    return windows.tumble_count_mean(line_readings(spark, folder))


def topic_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean per integer sensor id per 10 s window, from topic records."""
    decoded = topic_readings(spark, folder)
    return windows.tumble_count_mean(decoded, ts="timestamp", value="tempture")


# --- alerts ----------------------------------------------------------------

def jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 10 degrees away from the sensor's previous one."""
    return alerts.jump_alerts(sensor_readings(spark, folder))


def jump_alerts_first_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts plus a first-time marker for each sensor's first reading."""
    return alerts.jump_alerts_first_marker(sensor_readings(spark, folder))


def previous_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's previous temperature for its sensor, as text."""
    return alerts.previous_value_text(sensor_readings(spark, folder))


def rising_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sustained 10 s rises per sensor on the event clock, in (ts, seq) order."""
    return alerts.rising_alerts(sensor_readings(spark, folder)).select("id", "fire_ts", "message")


def topic_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts over decoded topic records as CSV alert records.

    Records are taken per id in append-time order (``timestamp`` column of the
    record, then partition and offset).
    """
    records = read_table(spark, folder, "topic_messages")
    return alerts.jump_records(topic.appended_readings(records)).select("partition", "offset", "value")


# --- rolling aggregates ----------------------------------------------------

def rolling_min_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the record with the sensor's lowest temperature so far."""
    return rolling.rolling_min_record(sensor_readings(spark, folder))


def rolling_min_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, its own ts and the sensor's lowest temperature so far."""
    return rolling.rolling_min_reduce(sensor_readings(spark, folder))


def user_reducer_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The sample two-record reducer applied per sensor in arrival order."""
    return rolling.reduce_per_key(
        sensor_readings(spark, folder), rolling.min_reducer, merge=rolling.min_reducer)


def lines_rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling minimum record per sensor over readings parsed from landed lines."""
    return rolling.rolling_min_record(line_readings(spark, folder))


def order_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running quantity per category after each order."""
    return rolling.running_totals(order_rows(spark, folder))


def order_category_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """After each order, the map of every category seen so far to its total."""
    return rolling.category_snapshot(order_rows(spark, folder))


def order_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total of all quantities after each order."""
    return rolling.grand_total(order_rows(spark, folder))


def sensor_mean_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor running mean as retractions and additions."""
    return rolling.mean_changelog(sensor_readings(spark, folder))


# --- reports ---------------------------------------------------------------

def sensor_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per sensor: latest reading, lowest and mean temperature, alert counts."""
    return reports.sensor_status(sensor_readings(spark, folder))


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of event time in which a sensor fell silent for more than a minute."""
    return reports.sensor_outages(sensor_feed(spark, folder))


def sensor_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Jump and sustained-rise alerts of each sensor grouped into incidents."""
    return reports.sensor_incidents(sensor_readings(spark, folder))


def hourly_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and hour: time observed, time above 30 degrees, time-weighted mean."""
    return reports.hourly_exposure(sensor_readings(spark, folder))


def hourly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per category and hour of ordering, each order counted once."""
    return reports.hourly_sales(read_table(spark, folder, "order_feed"))


def measurement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every measurement once, whichever of the three channels delivered it and how often.

    All runs over the tables of ``folder`` keep one history table, to which a
    run adds what is new.
    """
    merged = history.measurements(
        feed=sensor_feed(spark, folder), lines=read_table(spark, folder, "reading_lines"),
        records=read_table(spark, folder, "topic_messages"))
    path = job_folder(spark, "measurement_history", folder)
    merge_table(merged, path, history.KEYS)
    return newest_rows(spark, path, merged.schema, history.KEYS)


def order_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far redelivered orders inflate each category's live total."""
    return reports.redelivery_audit(read_table(spark, folder, "order_feed"))


def landing_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: parsed and failed lines, and how late its readings are."""
    return reports.landing_files(read_table(spark, folder, "reading_lines"))


# --- SQL -------------------------------------------------------------------

def sensor_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor through the registered SQL aggregate."""
    sensor_readings(spark, folder).createOrReplaceTempView("readings")
    sqlfn.register_mean_function(spark)
    return spark.sql(sqlfn.mean_query("readings", "id", "temperature"))


def sensor_id_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The registered hash function called on every sensor id in SQL.

    Ids repeat, so the form that hashes each id of a batch once is the faster one.
    """
    sensor_feed(spark, folder).createOrReplaceTempView("sensor_feed")
    fn = sqlfn.register_hash_function(spark, vectorized=True)
    return spark.sql(f"SELECT seq, id, {fn}(id) AS id_hash FROM sensor_feed")


def sensor_id_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor id joined laterally with its underscore-separated words."""
    sensor_feed(spark, folder).createOrReplaceTempView("sensor_feed")
    fn = sqlfn.register_token_function(spark)
    return spark.sql(
        f"SELECT t.seq, t.id, x.word, x.length FROM sensor_feed t, LATERAL {fn}(t.id) x"
    )


def sql_filter(spark: SparkSession, df: DataFrame, view: str, threshold: float = 10.0) -> DataFrame:
    """Register ``df`` as ``view`` and select its readings above ``threshold`` in SQL."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, temperature FROM {view} WHERE temperature > {float(threshold)!r}")


def lines_id_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The registered hash on each sensor id parsed from landed lines."""
    line_readings(spark, folder).createOrReplaceTempView("line_readings")
    fn = sqlfn.register_hash_function(spark)
    return spark.sql(f"SELECT seq, id, {fn}(id) AS id_hash FROM line_readings")


def lines_id_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed sensor id joined laterally with its words."""
    line_readings(spark, folder).createOrReplaceTempView("line_readings")
    fn = sqlfn.register_token_function(spark)
    return spark.sql(
        f"SELECT t.seq, t.id, x.word, x.length FROM line_readings t, LATERAL {fn}(t.id) x"
    )


# --- routing ---------------------------------------------------------------

def project_id_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Only id and temperature (with seq) of every feed row."""
    return routing.project_id_temperature(sensor_feed(spark, folder))


def sql_filter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows above 10 degrees, selected in SQL over a view."""
    return sql_filter(spark, sensor_feed(spark, folder), "sensor_readings_view")


def split_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row tagged high (above 30) or low."""
    return routing.split_tags(sensor_feed(spark, folder).select("seq", "id", "ts", "temperature"))


def select_high_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Rows tagged high."""
    return routing.select_tags(split_tags(spark, folder), routing.HIGH)


def select_tags_union(spark: SparkSession, folder: str) -> DataFrame:
    """Rows tagged high or low, recombined: every row once."""
    return routing.select_tags(split_tags(spark, folder), routing.HIGH, routing.LOW)


def connect_warning_healthy(spark: SparkSession, folder: str) -> DataFrame:
    """High and low branches merged as warnings and healthy notes."""
    return routing.connect_branches(sensor_feed(spark, folder))


def write_routed(routed: DataFrame, path: str) -> None:
    """Write main and side outputs from one scan, as ``output=main`` and
    ``output=side`` folders."""
    routed.write.mode("overwrite").partitionBy("output").parquet(path)


def read_routed(spark: SparkSession, path: str, output: str) -> DataFrame:
    """One output of :func:`write_routed`; without rows it has no folder and is empty."""
    schema = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, output STRING"
    return spark.read.schema(schema).parquet(path).where(F.col("output") == output).drop("output")


def _routed_run(spark: SparkSession, folder: str) -> str:
    path = run_folder(spark, "threshold_router")
    write_routed(routing.route_threshold(sensor_feed(spark, folder)), path)
    return path


def high_main_output(spark: SparkSession, folder: str) -> DataFrame:
    """Main output of the threshold router, read back from its folder."""
    return read_routed(spark, _routed_run(spark, folder), routing.MAIN)


def low_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the threshold router (temperatures only), read back."""
    return read_routed(spark, _routed_run(spark, folder), routing.SIDE).select("seq", "temperature")


# --- lateness --------------------------------------------------------------

def event_time_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Event time and the 30 ms watermark before each feed row."""
    return lateness.event_time_watermark(sensor_feed(spark, folder))


def lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """On time, late but allowed, or too late, for every reading."""
    return lateness.lateness_classes(sensor_readings(spark, folder))


def _lateness_run(spark: SparkSession, folder: str) -> str:
    """Write the window reduces and, beside them, the readings too late for any."""
    path = run_folder(spark, "window_lateness")
    windows_out = lateness.window_reduce_with_lateness(
        sensor_readings(spark, folder), late_path=f"{path}/too_late")
    windows_out.write.parquet(f"{path}/windows")
    return path


def window_reduce_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """10 s window reduces, re-emitted on each allowed late reading."""
    return spark.read.parquet(f"{_lateness_run(spark, folder)}/windows")


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for their window, as written beside the window reduces."""
    return spark.read.parquet(f"{_lateness_run(spark, folder)}/too_late")


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that too-late readings change, before and after.

    Publishes the windows without those readings, then replays the side output
    into them and publishes the corrected windows beside them.
    """
    path = run_folder(spark, "window_corrections")
    classified = cut_lineage(lateness.classify_lateness(sensor_readings(spark, folder)))
    too_late = F.col("class") == lateness.TOO_LATE
    classified.where(too_late).select("seq", "id", "ts", "temperature").write.parquet(f"{path}/too_late")
    lateness.window_contents(classified.where(~too_late)).write.parquet(f"{path}/published")
    corrected = cut_lineage(lateness.correct_windows(
        spark.read.parquet(f"{path}/published"), spark.read.parquet(f"{path}/too_late")))
    corrected.select("id", "window_end", "n", "seq", "ts", "temperature").write.parquet(f"{path}/corrected")
    return corrected.where("late_n > 0").select(
        "id", "window_end", "late_n", "old_ts", "old_temperature", "ts", "temperature")


# --- ingestion -------------------------------------------------------------

def quarantined_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that fails validation, with its first failed check."""
    return lines.quarantined_lines(lines.check_reading_lines(read_table(spark, folder, "reading_lines")))


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the quarantined lines that only differ in notation."""
    return lines.repaired_readings(quarantined_reading_lines(spark, folder))


def parse_int_lines(spark: SparkSession, folder: str) -> DataFrame:
    """32-bit integers parsed from the integer line stream."""
    return lines.parse_int_lines(read_table(spark, folder, "int_lines"))


def poison_guard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text lines without the poison prefix, unchanged."""
    return lines.poison_guard(read_table(spark, folder, "text_lines"))


def topic_readings_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings decoded from topic records."""
    return topic_readings(spark, folder)


def topic_current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The current reading of each topic key that has one."""
    newest = topic.newest_by_key(read_table(spark, folder, "topic_messages"))
    return newest.where(~F.col("gone")).select("partition", "offset", "id", "timestamp", "tempture")


def topic_readings_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings encoded back into CSV records."""
    return topic.encode_readings(topic_readings(spark, folder))


def table_time_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed line readings with an event-time column and a processing-time column."""
    parsed = line_readings(spark, folder)
    return parsed.select(
        "seq", "id", "ts", "temperature",
        F.timestamp_seconds("ts").alias("rt"),
        F.current_timestamp().alias("proctime"),
    )


def stream_table_time_view(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as a table with renamed columns and an event-time column."""
    return stream_to_table(sensor_feed(spark, folder), view="sensor_time_view")


# --- files -----------------------------------------------------------------

def readings_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Record text of readings in hourly bucket folders, read back.

    All runs over the tables of ``folder`` write to one place, where the files of
    a run take that of the files before.
    """
    out = job_folder(spark, "readings_text", folder)
    files.write_bucketed_text(files.record_lines(sensor_feed(spark, folder)), out)
    return files.read_bucketed_text(spark, out)


# --- landed lines, whole jobs ----------------------------------------------

def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed lines typed as readings (bad lines set aside)."""
    return line_readings(spark, folder)


def lines_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts over readings parsed from landed lines."""
    return alerts.jump_alerts(line_readings(spark, folder))


def lines_rising_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sustained-rise alerts over readings parsed from landed lines."""
    return alerts.rising_alerts(line_readings(spark, folder)).select("id", "fire_ts", "message")


def lines_threshold_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings routed to the main or side output at 30 degrees."""
    return routing.route_threshold(line_readings(spark, folder))


def lines_split_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings split at 30 degrees and merged as warnings and healthy notes."""
    return routing.connect_branches(line_readings(spark, folder))


def lines_sql_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings above 10 degrees, selected in SQL over a view."""
    return sql_filter(spark, line_readings(spark, folder), "line_readings_view")


def lines_sensor_mean_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean changelog over readings parsed from landed lines."""
    return rolling.mean_changelog(line_readings(spark, folder))


def lines_window_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Window reduces with lateness over readings parsed from landed lines."""
    return lateness.window_reduce_with_lateness(line_readings(spark, folder))


def lines_to_bucketed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Record text of parsed readings in hourly event-time bucket folders, read back."""
    out = run_folder(spark, "lines_text")
    files.write_bucketed_text(files.record_lines(line_readings(spark, folder)), out)
    return files.read_bucketed_text(spark, out)


def rising_alerts_in_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sustained-rise alerts with rows taken in arrival (seq) order, the event
    clock being each reading's own ts: ``armed_seq, id, fire_ts, message``."""
    return alerts.rising_alerts(sensor_readings(spark, folder), order=("seq",)).select(
        "armed_seq", "id", "fire_ts", "message"
    )


def moving_count_mean_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Over-window count and mean over the readings kept under a 2 s watermark,
    in event-time order: what the streaming over-window emits, as a table job."""
    return windows.moving_count_mean_watermarked(sensor_readings(spark, folder))
