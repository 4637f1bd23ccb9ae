"""Topic records carrying CSV readings: decode to typed rows, encode back.

Works on any DataFrame with the topic record columns (``topic, partition,
offset, timestamp, key, value``), such as ``readStream.format("kafka")``
output or a landed copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.text import double_text
from streamlytics.sources.lines import finite_number, integer_field, with_once


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    quoted = F.startswith(field, F.lit('"')) & field.rlike(r'^".*"\z') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_extract(field, r'^"(.*)"\z', 1)).otherwise(field)


def check_topic_records(records: DataFrame) -> DataFrame:
    """Adds ``decoded_id INT, decoded_timestamp BIGINT, tempture DOUBLE`` and ``reason``.

    A record is valid when ``value`` is UTF-8 text of exactly three
    comma-separated fields, each optionally in double quotes and none empty:
    a 32-bit id, a 64-bit timestamp and a finite temperature; no trimming.
    """
    text = F.col("value").cast("string")
    split = with_once(records, _parts=F.split(text, ",", -1))
    fields = with_once(split, **{f"_f{i}": unquote(F.get("_parts", i)) for i in range(3)})
    f = [F.col(f"_f{i}") for i in range(3)]
    typed = with_once(fields, decoded_id=integer_field(f[0], "int"), decoded_timestamp=integer_field(f[1], "bigint"),
                      tempture=finite_number(f[2]))
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.size("_parts") != 3, F.lit("field_count"))
        .when((f[0] == "") | (f[1] == "") | (f[2] == ""), F.lit("empty_field"))
        .when(F.col("decoded_id").isNull(), F.lit("bad_id"))
        .when(F.col("decoded_timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("tempture").isNull(), F.lit("bad_tempture"))
    )
    return typed.select("*", reason.alias("reason")).drop("_parts", "_f0", "_f1", "_f2")


def decode_readings(records: DataFrame) -> DataFrame:
    """``partition, offset, id, timestamp, tempture`` for each valid record.

    Copies of a value at other offsets stay separate rows.
    """
    return (
        check_topic_records(records)
        .where(F.col("reason").isNull())
        .select(
            "partition",
            "offset",
            F.col("decoded_id").alias("id"),
            F.col("decoded_timestamp").alias("timestamp"),
            "tempture",
        )
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """``partition, offset, reason`` for each record that fails decoding."""
    return (
        check_topic_records(records)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason")
    )


ORDER = ["timestamp", "partition", "offset"]  # append time, then place in the topic


def newest_by_key(records: DataFrame) -> DataFrame:
    """``key``, the newest record that sets or deletes its reading (``partition, offset,
    id, timestamp, tempture``) and ``gone``: whether that record is a tombstone.

    Records without a key or with an invalid value change nothing. An aggregate,
    so it works on batch tables and, in update mode, on streams.
    """
    checked = check_topic_records(records).where(
        F.col("key").isNotNull() & (F.col("reason").isNull() | (F.col("reason") == "tombstone")))
    reading = F.struct("partition", "offset", F.col("decoded_id").alias("id"),
                       F.col("decoded_timestamp").alias("timestamp"), "tempture",
                       F.col("value").isNull().alias("gone"))
    return checked.groupBy("key").agg(F.max_by(reading, F.struct(*ORDER)).alias("r")).select("key", "r.*")


def encoded_value(id_col: str = "id", ts_col: str = "timestamp", temp_col: str = "tempture") -> Column:
    """``id,timestamp,tempture`` as CSV text: plain integers and the shortest
    round-trip decimal of the temperature, no quotes."""
    return F.concat_ws(
        ",", F.col(id_col).cast("string"), F.col(ts_col).cast("string"), double_text(temp_col)
    )


def encode_readings(decoded: DataFrame) -> DataFrame:
    """One CSV record per reading, keyed by the source ``partition, offset``;
    decoding its ``value`` gives the row back."""
    return decoded.select("partition", "offset", encoded_value().alias("value"))


def appended_readings(records: DataFrame) -> DataFrame:
    """``partition, offset, append_us, id, tempture`` of the valid records, with
    their append time in microseconds."""
    return check_topic_records(records).where(F.col("reason").isNull()).select(
        "partition", "offset", F.unix_micros("timestamp").alias("append_us"),
        F.col("decoded_id").alias("id"), "tempture")
