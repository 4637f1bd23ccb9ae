"""Ordered per-key scans that do not put a hot key into one task.

A rolling operator needs each key's rows in order. A plain
``Window.partitionBy(key).orderBy(seq)`` sends all rows of a key to one task,
so a key holding a third of the data would hold a third of the work.

Here one aggregate counts the rows per key first. A *heavy* key -- more than
``slice_rows`` rows -- has its order column cut at quantiles into contiguous
*slices* of about ``slice_rows`` rows each, however uneven its values lie;
every other key is one slice. Windows then run
per ``(key, slice)``. What a slice needs from the rows before it is carried in
from a summary with one row per heavy slice:

* associative running aggregates (sum, count, min, max) take the aggregate of
  the key's earlier slices (:func:`running`);
* look-backs (the previous row, the previous ``k`` rows) take the last rows of
  earlier slices (:func:`previous_values`, :func:`with_lookback`).

Heavy keys and their slices number at most ``2 * rows / slice_rows``. Without
heavy keys no carry is computed at all and the plan is a plain window per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

SLICE = "_slice"
HEAVY = "_heavy"
# Rows per slice: the most rows of one key that one task orders at a time.
DEFAULT_SLICE_ROWS = 1 << 21
# The same without keys, where all rows are in one order: only slices spread them.
GLOBAL_SLICE_ROWS = 1 << 18
# Keys that are cut, and slices of a key, at most. Any further key has less than
# this share of all rows and stays whole; further slices would only be shorter.
MOST_HEAVY, MOST_SLICES = 100_000, 1 << 13

_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
_CARRY = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.sum}


def single_slice(df: DataFrame) -> DataFrame:
    """``df`` as one slice per key: for inputs already bounded in size, such as
    a micro-batch, pass it with ``presliced=False`` to skip the row count."""
    return df.withColumn(SLICE, F.lit(0).cast("bigint")).withColumn(HEAVY, F.lit(False))


def _slice_of(value: Column, bounds: Column, most: int) -> Column:
    """How many of the sorted ``bounds``, at most ``most``, lie below ``value``, by halving steps."""
    steps = [1 << i for i in reversed(range(most.bit_length()))]

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), advance).cast("bigint")


def add_slices(
    df: DataFrame, keys: list[str], order: str, slice_rows: int = DEFAULT_SLICE_ROWS,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Add ``_slice`` and ``_heavy``; return the frame and whether any key is heavy.

    Heavy keys are found with one aggregate per key (partial counts combine
    before the shuffle). A caller that knows the rows per key gives them as
    ``counts``: the keys, in their order, and a number. Rows with equal
    ``order`` are in the same slice.
    """
    if not keys:
        slice_rows = min(slice_rows, GLOBAL_SLICE_ROWS)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if counts is None else counts.toDF(*keys, "_n")
    heavy = counts.where(F.col("_n") > slice_rows).orderBy(F.desc("_n")).limit(MOST_HEAVY).collect()
    if not heavy:
        return single_slice(df), False
    parts = min(MOST_SLICES, -(-heavy[0]["_n"] // slice_rows))
    quantiles = F.percentile_approx(
        F.col(order).cast("bigint"), [i / parts for i in range(1, parts)], max(10_000, 10 * parts))
    if not keys:
        bounds = F.array(*map(F.lit, df.agg(quantiles).first()[0] or [])).cast(ArrayType(LongType()))
        return df.withColumn(SLICE, _slice_of(F.col(order), bounds, parts)).withColumn(HEAVY, F.lit(True)), True

    # Broadcast: at most MOST_HEAVY keys, and a number for each slice_rows of their rows.
    spark, schema = df.sparkSession, df.select(*keys).schema
    named = spark.createDataFrame([tuple(row[k] for k in keys) for row in heavy], schema)
    sizes = {tuple(row[k] for k in keys): row["_n"] for row in heavy}
    cuts = []
    for row in df.join(F.broadcast(named), keys, "left_semi").groupBy(*keys).agg(quantiles.alias("_cuts")).collect():
        key = tuple(row[k] for k in keys)
        step = max(1, parts * slice_rows // sizes[key])  # fewer slices for the smaller ones
        cuts.append((*key, (row["_cuts"] or [])[step - 1::step]))
    cut = spark.createDataFrame(cuts, schema.add("_cuts", ArrayType(LongType())))
    sliced = (
        df.join(F.broadcast(cut), keys, "left").withColumn(HEAVY, F.col("_cuts").isNotNull())
        .withColumn(SLICE, F.when(F.col(HEAVY), _slice_of(F.col(order), F.col("_cuts"), parts))
                    .otherwise(F.lit(0).cast("bigint")))
        .drop("_cuts")
    )
    return sliced, True


def _slices(
    df: DataFrame, keys: list[str], order: str, slice_rows: int, presliced: bool | None,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    if presliced is not None:
        return df, presliced
    return add_slices(df, keys, order, slice_rows, counts)


def _carry_join(out: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    # One row per heavy slice; the rows are already spread by the same columns.
    return out.join(carry, [*keys, SLICE], "left")


def running(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    specs: dict[str, tuple[str, Column]],
    slice_rows: int = DEFAULT_SLICE_ROWS,
    exclusive: bool = False,
    presliced: bool | None = None,
    keep_slices: bool = False,
) -> DataFrame:
    """Running aggregates per key in ``order``.

    ``specs`` maps an output name to ``(kind, column)`` with kind one of
    ``sum``, ``count``, ``min``, ``max``. With ``exclusive`` the current row is
    left out (NULL on a key's first row, or 0 for counts). ``keys`` may be
    empty for a global running value, still computed in parallel slices.

    ``presliced`` (whether any key is heavy) says ``df`` already carries the
    slice columns of an earlier step on the same keys and order, so they are
    reused instead of counted again; ``keep_slices`` keeps them for the next.
    """
    order = [order] if isinstance(order, str) else list(order)
    sliced, sliced_any = _slices(df, keys, order[0], slice_rows, presliced)
    upto = 0 if not exclusive else -1
    w = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    cols = [_AGG[kind](c).over(w).alias(name) for name, (kind, c) in specs.items()]
    out = sliced.select("*", *cols)
    if sliced_any:
        summary = sliced.where(F.col(HEAVY)).groupBy(*keys, SLICE).agg(
            *[_AGG[kind](c).alias(name) for name, (kind, c) in specs.items()]
        )
        prior = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(
            *keys, SLICE,
            *[_CARRY[kind](name).over(prior).alias(f"_carry_{name}") for name, (kind, _) in specs.items()],
        )
        out = _carry_join(out, carry, keys)
        for name, (kind, _) in specs.items():
            c, r = F.col(f"_carry_{name}"), F.col(name)
            if kind in ("sum", "count"):
                merged = F.when(c.isNull(), r).when(r.isNull(), c).otherwise(c + r)
            elif kind == "min":
                merged = F.least(c, r)
            else:
                merged = F.greatest(c, r)
            out = out.withColumn(name, merged).drop(f"_carry_{name}")
    if exclusive:
        for name, (kind, _) in specs.items():
            if kind == "count":
                out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
    return out if keep_slices else out.drop(SLICE, HEAVY)


def last_rows(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """``keys`` and ``cols`` of the last row in ``order`` for each of ``keys``.

    By a single column, each value is picked for itself: Spark aggregates plain
    values by hash, but sorts all rows first to aggregate structs.
    """
    if len(order) == 1:
        return df.groupBy(*keys).agg(*[F.max_by(c, order[0]).alias(c) for c in cols])
    last = F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(last).select(*keys, "_row.*")


def previous_values(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    cols: list[str],
    slice_rows: int = DEFAULT_SLICE_ROWS,
    prefix: str = "prev_",
    presliced: bool | None = None,
    keep_slices: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` (the key's previous row's value in ``order``) and
    ``has_prev`` (False on the key's first row). ``presliced`` and
    ``keep_slices`` are as for :func:`running`, ``counts`` as for :func:`add_slices`."""
    order = [order] if isinstance(order, str) else list(order)
    sliced, sliced_any = _slices(df, keys, order[0], slice_rows, presliced, counts)
    w = Window.partitionBy(*keys, SLICE).orderBy(*order)
    out = sliced.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
        (F.row_number().over(w) > 1).alias("has_prev"),
    )
    if sliced_any:
        last = last_rows(sliced.where(F.col(HEAVY)), [*keys, SLICE], order, cols).select(
            *keys, SLICE, F.struct(*cols).alias("_last"))
        kw = Window.partitionBy(*keys).orderBy(SLICE)
        carry = last.select(*keys, SLICE, F.lag("_last").over(kw).alias("_carry"))
        out = _carry_join(out, carry, keys)
        first = ~F.col("has_prev")
        for c in cols:
            out = out.withColumn(
                prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(prefix + c))
            )
        out = out.withColumn("has_prev", F.col("has_prev") | F.col("_carry").isNotNull()).drop("_carry")
    return out if keep_slices else out.drop(SLICE, HEAVY)


HALO = "_halo"


def with_lookback(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    k: int,
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> tuple[DataFrame, Window]:
    """Prepare a window over each key's rows in ``order`` whose frames reach
    back at most ``k`` rows.

    Returns the rows plus, for every slice of a heavy key, up to ``k`` *halo*
    rows (the key's last rows before the slice, flagged ``_halo``), and the
    window to use. Evaluate the frame functions, then drop halo rows with
    ``where(~col("_halo"))``.
    """
    sliced, sliced_any = add_slices(df, keys, order[0], slice_rows)
    w = Window.partitionBy(*keys, SLICE).orderBy(*order)
    base = sliced.withColumn(HALO, F.lit(False)).drop(HEAVY)
    if not sliced_any:
        return base, w
    cols = list(df.columns)
    last_first = Window.partitionBy(*keys, SLICE).orderBy(*[F.col(c).desc() for c in order])
    tail = (
        sliced.where(F.col(HEAVY))
        .withColumn("_rd", F.row_number().over(last_first))
        .where(F.col("_rd") <= k)
    )
    # The tail table holds the last k rows of every heavy slice: in key order,
    # the k rows before a slice's first tail row are the k rows before the slice.
    key_order = Window.partitionBy(*keys).orderBy(*order)
    rec = F.struct(*[F.col(c) for c in cols])
    looked = tail.select(
        SLICE,
        *keys,
        F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order)).alias("_ra"),
        F.array(*[F.lag(rec, i).over(key_order) for i in range(1, k + 1)]).alias("_back"),
    ).where(F.col("_ra") == 1)
    halo = (
        looked.select(SLICE, F.explode(F.filter("_back", lambda r: r.isNotNull())).alias("_h"))
        .select(*[F.col("_h")[c].alias(c) for c in cols], SLICE)
        .withColumn(HALO, F.lit(True))
    )
    return base.unionByName(halo), w
