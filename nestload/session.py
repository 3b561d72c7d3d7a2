"""Session helpers: where jobs keep their tables, and how they read input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INITIAL_CURSOR = "2026-01-01T00:00:00Z"
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables (`spark.checkpoint.dir`).

    Jobs write their warehouse tables, archives and streaming checkpoints below it, so
    every executor sees the same files and lost executors do not lose finished work.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, below the shared folder."""
    return f"{shared_dir(spark)}/nestload/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder with the SparkContext so `DataFrame.checkpoint()` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and return the reloaded DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` as Parquet below the shared folder and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a finished table of fixed-width rows for broadcast if it is small enough.

    Beyond that Spark joins by shuffle and splits skewed keys.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
