"""Laws between jobs, checked on whole tables: round trips and consistency."""

from __future__ import annotations

import os

from compare import diff
from pyspark.sql import functions as F

from streamlytics.plans import batch
from streamlytics.sources import topic


def test_topic_encode_then_decode_round_trips(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    decoded = batch.topic_readings_decode(spark, folder)
    encoded = batch.topic_readings_encode(spark, folder)
    as_records = encoded.select(
        F.lit("sensor-readings").alias("topic"), "partition", "offset",
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    assert diff(topic.decode_readings(as_records).collect(), decoded.collect()) == ""


def test_grand_total_is_the_sum_of_the_snapshot(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    snap = batch.order_category_snapshot(spark, folder).select(
        "seq", F.aggregate(F.map_values("totals"), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("s")
    )
    total = batch.order_grand_total(spark, folder)
    joined = snap.join(total, "seq", "full")
    assert joined.where(F.col("s").isNull() | F.col("grand_total").isNull()).count() == 0
    assert joined.where(F.col("s") != F.col("grand_total")).count() == 0


def test_changelog_replays_to_the_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    changes = batch.sensor_mean_changelog(spark, folder).collect()
    state: dict[str, float] = {}
    for c in sorted(changes, key=lambda r: (r.seq, r.is_add)):
        if c.is_add:
            assert c.id not in state
            state[c.id] = c.mean
        else:
            assert state.pop(c.id) == c.mean
    means = {r.id: r.mean for r in batch.sensor_mean(spark, folder).collect()}
    assert state.keys() == means.keys()
    assert all(abs(state[k] - means[k]) <= 1e-9 * max(1.0, abs(means[k])) for k in means)


def test_every_line_has_one_outcome(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    good = batch.ingest_reading_lines(spark, folder).select("seq")
    bad = batch.quarantined_reading_lines(spark, folder).select("seq")
    lines = batch.read_table(spark, folder, "reading_lines").select("seq")
    assert good.intersect(bad).count() == 0
    assert good.unionByName(bad).exceptAll(lines).count() == 0
    assert lines.exceptAll(good.unionByName(bad)).count() == 0
