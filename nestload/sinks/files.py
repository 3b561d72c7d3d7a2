"""File sinks: gzipped JSON-lines table directories and the raw landing archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Suffixes of the JSON-lines files a table scan reads (Spark itself writes `.json.gz`).
JSONL_SUFFIXES = ("jsonl.gz", "json.gz")


def write_jsonl_tables(df: DataFrame, path: str, table_col: str, load_col: str) -> None:
    """Write one directory per table, one sub-directory per load, as gzipped JSON lines.

    Rows of all tables and loads go out in one parallel write; a re-run of a load replaces
    only that load's directories.
    """
    (df.hint("rebalance", table_col, load_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy(table_col, load_col).json(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType, suffixes=JSONL_SUFFIXES) -> DataFrame:
    """Every file below `path`, at any depth, whose name ends in one of `suffixes`."""
    glob = "*.{" + ",".join(suffixes) + "}"
    return (spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .json(path))


def archive_raw(df: DataFrame, path: str, load_col: str) -> None:
    """Keep raw responses untouched, partitioned by load; re-writing a load replaces it."""
    (df.hint("rebalance", load_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(load_col).parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
