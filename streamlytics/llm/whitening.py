"""Whitening of embeddings along the leading components of their exact covariance.

All entries become whole numbers, so sums, products and the scatter matrix are
exact; ``spectrum`` finds its components. Copies of a vector count once in the
statistics, so that a large group of them cannot turn the axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.spectrum import leading_components
from streamlytics.session import run_folder

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width or lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, by machine words wherever they hold the sums."""
    most = int(np.abs(x).max(initial=0))
    if most * most * len(x) < 2**53:
        x = x.astype(float)
        return (x.T @ x).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors ``x``, sums by dimension, and sums of products, all exact."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            x = _matrix(batch.column("x"))
            part = exact_products(np.column_stack([np.ones(len(x), np.int64), x]))  # row 0: number, sums
            small, large = sorted((total, part), key=len)
            large[:len(small), :len(small)] += small
            total = large
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype("i4")), pa.array(j.astype("i4")),
             pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "v"])

    sums = (vectors.select("x").mapInArrow(add, "i int, j int, v decimal(38, 0)")
            .groupBy("i", "j").agg(F.sum("v").alias("v")).collect())  # a row for two dimensions
    width = max((row["j"] for row in sums), default=0) + 1
    total = np.zeros((width, width), object)
    for i, j, v in sums:
        total[i, j] = total[j, i] = int(v)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def whiten(vectors: DataFrame, x: Column, k: int = 4) -> DataFrame:
    """Every vector along the k leading components, scaled to unit variance.

    ``x`` makes the vector's entries whole numbers below 2**31 in size, or null
    where a row takes no part. Returns for each such row and component
    ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    the number n of different vectors, which all statistics are over; the exact
    sum of ``(n * x - S)**2`` with their sums S (null beyond 64 bits); the
    centred vector on the unit component by its standard deviation; the
    component's share of the variance; and the furthest that any covariance of
    the whitened vectors is from the identity.

    Components without variance are left out, so there are no rows if all
    vectors are equal or none is left. Shorter vectors end in zeros. Repeated
    rows and null ids stay; other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where("x IS NOT NULL")
    folder = run_folder(spark, "vectors")
    rows.select("x").distinct().write.parquet(folder)
    fit = spark.read.schema("x array<long>").parquet(folder)

    n, sums, products = scatter(fit)
    scattered = n * products - np.outer(sums, sums)
    found = leading_components(spark, scattered, k)
    if not found:
        return spark.createDataFrame([], WHITENED)
    variance = int(np.trace(scattered)) / int(n) ** 2
    mean = np.array([s / n for s in sums], float)
    axes = np.array([unit / np.sqrt(share * variance) for share, unit in found]).T
    explained, wide = np.array([share for share, _ in found]), np.array([int(s) for s in sums], np.int64)
    shared = spark.sparkContext.broadcast((mean, axes))  # one number for each dimension and component

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = shared.value
        for batch in batches:
            y = (_matrix(batch.column("x"), len(mean)) - mean) @ axes
            yield pa.RecordBatch.from_arrays(
                [pa.array([(y.T @ y).ravel().tolist()]), pa.array([y.sum(axis=0).tolist()])], ["yy", "y"])

    size = len(found)
    at = [F.sum(F.col("yy")[i]) for i in range(size * size)] + [F.sum(F.col("y")[i]) for i in range(size)]
    moments = np.array(fit.mapInArrow(spread, "yy array<double>, y array<double>").agg(*at).first()) / n
    centre = moments[size * size:]
    covariance = moments[:size * size].reshape(size, size) - np.outer(centre, centre)
    error = float(np.abs(covariance - np.eye(size)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = shared.value
        for batch in batches:
            x = _matrix(batch.column("x"), len(mean))
            # Sums that fit in 64 bits are right even if steps on the way overflow.
            deviation = ((n * x - wide) ** 2).sum(axis=1)
            fits = ((float(n) * x - wide) ** 2).sum(axis=1) < 2.0**63
            count = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(count), size))),
                 pa.array(np.tile(np.arange(1, size + 1, dtype="i4"), count)),
                 pa.array(np.full(count * size, n)),
                 pa.array(np.repeat(deviation, size), mask=np.repeat(~fits, size)),
                 pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(explained, count)),
                 pa.array(np.full(count * size, error))],
                [field.split()[0] for field in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)
