"""Typed tables of keyed events and the clean views every operator starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.session import table_path

READING_COLUMNS = ["seq", "id", "ts", "temperature"]
ORDER_COLUMNS = ["seq", "category", "qty"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def readings(feed: DataFrame) -> DataFrame:
    """Readings: feed rows with id, ts and temperature all present.

    Ids are kept byte for byte (case, spaces and Unicode form distinguish
    sensors) and repeated deliveries stay separate readings.
    """
    return feed.where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()
    ).select(*READING_COLUMNS)


def orders(feed: DataFrame) -> DataFrame:
    """Orders with a category and a quantity; redeliveries count again."""
    return feed.where(F.col("category").isNotNull() & F.col("qty").isNotNull()).select(
        *ORDER_COLUMNS
    )


def event_time(ts: str | Column = "ts") -> Column:
    """Epoch seconds as a UTC ``TIMESTAMP``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(c)


def stream_to_table(df: DataFrame, view: str | None = None) -> DataFrame:
    """Expose a reading stream as a table: ``seq, id, ts, temp, rt``.

    ``temperature`` is renamed ``temp`` and ``rt`` is the event-time column
    (NULL when ``ts`` is NULL). Works on batch and streaming DataFrames; with
    ``view`` the result is also registered for SQL.
    """
    out = df.select(
        "seq", "id", "ts", F.col("temperature").alias("temp"), event_time("ts").alias("rt")
    )
    if view:
        out.createOrReplaceTempView(view)
    return out
