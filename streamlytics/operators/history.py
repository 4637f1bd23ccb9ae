"""One history of measurements out of several channels that deliver the same readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.sources.lines import check_reading_lines
from streamlytics.sources.topic import check_topic_records

KEYS = ["id", "ts", "temperature"]
CHANNELS = ["feed", "file", "topic"]


def _deliveries(rows: DataFrame, channel: str, at: str, id_: Column | str = "id",
                ts: str = "ts", temperature: str = "temperature") -> DataFrame:
    value = F.col(temperature)
    return rows.select(
        (F.col(id_) if isinstance(id_, str) else id_).alias("id"), F.col(ts).alias("ts"),
        F.when(value == 0, 0.0).otherwise(value).alias("temperature"),  # -0.0 is 0.0
        F.lit(channel).alias("channel"), F.col(at).alias("at"))


def measurements(feed: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """``id, ts, temperature, feed_n, file_n, topic_n, first_at``: each measurement once.

    ``feed`` are typed readings, ``lines`` landed reading lines and ``records``
    topic records; invalid ones do not count. Deliveries that agree in id, ts and
    temperature are one measurement. The counts are its deliveries by each
    channel, ``first_at`` the earliest arrival. Topic ids are numbers: id 7 is
    ``sensor_7``. Copies combine before the shuffle, however many there are.
    """
    valid = F.col("reason").isNull()
    every = (
        _deliveries(feed.where("id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL"),
                    "feed", "received_at")
        .unionByName(_deliveries(check_reading_lines(lines).where(valid), "file", "landed_at"))
        .unionByName(_deliveries(
            check_topic_records(records).where(valid), "topic", "timestamp",
            F.concat(F.lit("sensor_"), F.col("decoded_id").cast("string")), "decoded_timestamp", "tempture"))
    )
    return every.groupBy(*KEYS).agg(
        *[F.count_if(F.col("channel") == c).alias(f"{c}_n") for c in CHANNELS], F.min("at").alias("first_at"))
