"""Keyed streams against plain folds over small made-up inputs, for several cuts
into micro-batches, each of which is also a stop and restart."""

from __future__ import annotations

import random
from functools import partial

import pytest
from compare import diff
from pyspark.sql import functions as F
from test_streaming import SCHEMA, folder, replay
from streamlytics.streaming import jobs
from streamlytics.streaming.runner import (
    FULL_COPY,
    finish,
    newest_rows,
    read_batches,
    read_parquet_stream,
    start_changes,
    write_changes,
)

CUTS = [[], [100, 700, 1000]]


def run(spark, df, cuts, start, schema=SCHEMA):
    root = folder(spark, "keyed")
    for _ in replay(df, f"{root}/landing", cuts):
        src = read_parquet_stream(spark, f"{root}/landing", schema)
        finish(start(src, f"{root}/out", f"{root}/state", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/out").drop("batch_id").collect()


def orders(spark, n, categories):
    rng = random.Random(n)
    rows = [(i * 10, i, f"c{rng.randrange(categories)}" if i % 3 else "c0", rng.randrange(-2, 9), None, None)
            for i in range(n)]
    return spark.createDataFrame(rows, jobs.ORDER_FEED_SCHEMA)


def test_published_tables_hold_the_newest_rows(spark):
    df, root = orders(spark, 90, 5), folder(spark, "published")
    for _ in replay(df, f"{root}/landing", [200, 500]):
        src = read_parquet_stream(spark, f"{root}/landing", jobs.ORDER_FEED_SCHEMA)
        finish(jobs.publish_category_totals(jobs.stream_orders(src), f"{root}/table", f"{root}/checkpoint"))
    expected = df.rollup("category").agg(F.sum("qty")).collect()
    assert diff(jobs.keyed_table(spark, f"{root}/table", jobs.TOTALS).collect(), expected) == ""


def test_changes_survive_replays_and_full_copies(spark):
    root, schema = folder(spark, "changes"), "k STRING, v BIGINT, gone BOOLEAN"
    start_changes(spark, root, schema)
    known = partial(newest_rows, spark, root, schema, ["k"])

    def change(batch_id, *rows):
        write_changes(spark.createDataFrame(rows, schema), root, ["k"], batch_id)

    assert known(0).collect() == []
    change(0, ("a", 1, False), ("b", 1, False))
    change(1, ("a", 2, False))
    change(1, ("a", 3, False))  # replayed with other rows: the later attempt counts
    assert sorted(r.v for r in known(1).collect()) == [1, 1]
    change(FULL_COPY, ("b", 1, True), (None, 7, False))
    change(FULL_COPY + 1, ("c", 9, False))
    change(FULL_COPY + 2, ("c", 8, False))
    assert {(r.k, r.v) for r in known().collect()} == {("a", 3), (None, 7), ("c", 8)}
    # The full copy alone answers from then on.
    assert {r.k for r in spark.read.parquet(f"{root}/batch_id={FULL_COPY}").collect()} == {"a", None}
