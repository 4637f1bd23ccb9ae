"""Starting, finishing and sinking Structured Streaming queries.

Sinks are exactly-once across failures and restarts from the checkpoint:

* the parquet/text file sinks commit files through their metadata log;
* ``foreachBatch`` writers put each micro-batch into its own
  ``batch_id=<n>`` folder with ``overwrite``, so a replayed batch rewrites
  the same folder instead of adding rows;
* keyed tables are kept the same way as changes by batch id, of which a reader
  takes the newest row for each key (:func:`newest_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "batch_id"
FULL_COPY = 32


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (needed by ``transformWithStateInPandas``;
    also keeps large state off the JVM heap). Takes effect for new checkpoints."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """New parquet files landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def finish(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for a query started with an ``availableNow`` trigger to process all
    available input and stop; raise its failure, if any. With ``timeout_s`` a
    query that takes longer is stopped and raises."""
    done = query.awaitTermination(timeout_s)
    if timeout_s is not None and not done:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error


def trigger(writer: DataStreamWriter, processing_time: str | None = None) -> DataStreamWriter:
    """``availableNow`` (process what is there, then stop) unless a processing
    time interval such as ``"5 seconds"`` asks for a continuously running query."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def append_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
    partition_by: list[str] | None = None, processing_time: str | None = None,
    label: str | None = None,
) -> StreamingQuery:
    """Append a stream to files under ``path`` through the exactly-once file
    sink: each row of an insert-only result is written once. ``label`` adds a
    constant ``label`` column naming the output the rows belong to."""
    if label is not None:
        df = df.withColumn("label", F.lit(label))
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger(writer, processing_time).start()


def append_to_table(
    df: DataFrame, name: str, location: str, checkpoint: str, processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to the named parquet table ``name`` stored at
    ``location`` (declared if it does not exist yet), exactly once."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'"
    )
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return trigger(writer, processing_time).toTable(name)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>``, replacing any
    earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{BATCH}={batch_id}")


GONE = "gone"


def _newest(rows: DataFrame, keys: list[str], by: str) -> DataFrame:
    # Each value for itself: Spark would sort all rows to aggregate structs.
    values = [F.max_by(c, by).alias(c) for c in rows.columns if c not in (*keys, by)]
    newest = rows.groupBy(*keys).agg(*values)
    return newest.where(~F.col(GONE)) if GONE in rows.columns else newest


def _next_batch(changes: DataFrame) -> int:
    last = changes.agg(F.max(BATCH)).first()[0]
    return 0 if last is None else last + 1


def newest_rows(
    spark: SparkSession, path: str, schema: str | T.StructType, keys: list[str], before: int | None = None,
) -> DataFrame:
    """The newest row for each of ``keys`` among the changes under ``path``.

    ``before`` leaves out the changes of that micro-batch and later ones, so a
    replayed batch finds what it found the first time. With a column ``gone``,
    keys whose newest row sets it are left out. Without keys there is one row,
    of nulls before the first change.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    changes = spark.read.schema(T.StructType([*fields, T.StructField(BATCH, T.LongType())])).parquet(path)
    if before is None:
        before = _next_batch(changes)
    # From the last full copy but one: the newest batch may still be in writing.
    first = (before - 2) // FULL_COPY * FULL_COPY
    return _newest(changes.where(F.col(BATCH).between(first, before - 1)), keys, BATCH)


def start_changes(spark: SparkSession, path: str, schema: str | T.StructType) -> None:
    """Make ``path`` readable before the first micro-batch: a batch -1 without rows."""
    write_batch(spark.createDataFrame([], schema), path, -1)


def write_changes(changed: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Write the rows that a micro-batch changed. Every ``FULL_COPY``-th batch adds the
    rows of all other keys, so that reading needs few folders however long a stream runs."""
    if batch_id and batch_id % FULL_COPY == 0:
        old = newest_rows(changed.sparkSession, path, changed.schema, keys, before=batch_id)
        both = old.withColumn(BATCH, F.lit(0)).unionByName(changed.withColumn(BATCH, F.lit(1)))
        changed = _newest(both, keys, BATCH)
    write_batch(changed, path, batch_id)


def merge_table(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Bring the keyed table under ``path`` up to ``rows``, whose first columns are ``keys``.

    Only rows that the table lacks or holds with other values are appended, so a
    rerun appends nothing. Read it with :func:`newest_rows`.
    """
    spark = rows.sparkSession
    start_changes(spark, path, rows.schema)
    number = _next_batch(spark.read.parquet(path))
    old = newest_rows(spark, path, rows.schema, keys, before=number)
    write_changes(rows.subtract(old), path, keys, number)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path`` (with ``batch_id``)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
