"""Session-level helpers: where jobs keep their working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, published tables and lineage cuts live below it, so
    that every executor (and a restarted driver) sees the same files. A
    single-machine session (``local`` master) without one gets a fresh
    temporary folder; anywhere else the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamlytics-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/streamlytics/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the checkpoint root that all runs of ``job`` over ``source`` share."""
    return f"{checkpoint_root(spark)}/streamlytics/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under the checkpoint root and return it with its
    lineage cut: later passes read the files instead of recomputing, and a
    lost executor does not replay the whole chain."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
