"""Projections, threshold filters, tags, side outputs and branch merges.

All stateless: the same functions serve batch tables and streams. Thresholds
are strict and compare doubles; a NULL temperature is above nothing, so it
takes the "otherwise" branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH, LOW = "high", "low"
WARNING, HEALTHY = "warning", "healthy"
MAIN, SIDE = "main", "side"


def project_id_temperature(df: DataFrame) -> DataFrame:
    """Keep ``seq, id, temperature``."""
    return df.select("seq", "id", "temperature")


def above(df: DataFrame, threshold: float = 10.0, value: str = "temperature") -> DataFrame:
    """Rows whose value is strictly above ``threshold``."""
    return df.where(F.col(value) > F.lit(threshold))


def split_tags(df: DataFrame, threshold: float = 30.0, value: str = "temperature") -> DataFrame:
    """Add ``tags``: ``['high']`` above the threshold, else ``['low']``."""
    tag = F.when(F.col(value) > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(LOW))
    return df.withColumn("tags", F.array(tag))


def select_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """Rows carrying any of ``tags``: one scan, no union, so no row is repeated."""
    wanted = F.array(*[F.lit(t) for t in tags])
    return tagged.where(F.arrays_overlap(F.col("tags"), wanted)).drop("tags")


def connect_branches(df: DataFrame, threshold: float = 30.0, value: str = "temperature") -> DataFrame:
    """Merge the high and low branches into one stream: ``seq, status, id,
    temperature``. High rows become warnings with their id; low rows are
    healthy notes with no id (NULL), as the low branch carries none."""
    high = F.col(value) > F.lit(threshold)
    return df.select(
        "seq",
        F.when(high, F.lit(WARNING)).otherwise(F.lit(HEALTHY)).alias("status"),
        F.when(high, F.col("id")).alias("id"),
        F.col(value),
    )


def route_threshold(df: DataFrame, threshold: float = 30.0, value: str = "temperature") -> DataFrame:
    """Tag each row with the ``output`` it belongs to: ``main`` (whole row,
    above the threshold) or ``side`` (temperature only).

    Writing the result partitioned by ``output`` feeds both outputs from one scan.
    """
    high = F.col(value) > F.lit(threshold)
    return df.select(
        "seq",
        F.when(high, F.lit(MAIN)).otherwise(F.lit(SIDE)).alias("output"),
        F.when(high, F.col("id")).alias("id"),
        F.when(high, F.col("ts")).alias("ts"),
        F.col(value),
    )


def main_output(routed: DataFrame) -> DataFrame:
    """Whole readings routed to the main output."""
    return routed.where(F.col("output") == MAIN).select("seq", "id", "ts", "temperature")


def side_output(routed: DataFrame) -> DataFrame:
    """Temperatures routed to the side output."""
    return routed.where(F.col("output") == SIDE).select("seq", "temperature")
