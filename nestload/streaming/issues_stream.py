"""Streaming ingest of issue records: each micro-batch merges into the issue tables.

A stored row is replaced only by a row with a greater (updated_at, fetched_at), so the
final tables are the same however the stream is cut into batches, and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.functions.dates import iso_cursor
from nestload.operators import incremental
from nestload.operators.normalize import latest_per_key, normalize
from nestload.operators.profile import hints_from_profile, typed_profile
from nestload.session import INITIAL_CURSOR, new_run_dir
from nestload.sinks.warehouse import Warehouse
from nestload.streaming.loads import PART_FILES_PER_BATCH, as_loads, landed, run_available

ROOT = "issues"
CHILDREN = ("issues__labels", "issues__assignees")
ORDER = ["updated_at", "fetched_at", "page", "position"]
QUERY_NAME = "issues_stream"


def _stored_timestamps(wh: Warehouse) -> set:
    if ROOT not in wh.tables():
        return set()
    return {f.name for f in wh.raw(ROOT).schema.fields if f.dataType.simpleString() == "timestamp"}


def load_batch(wh: Warehouse):
    def load(batch: DataFrame, load_id: str, seq: int) -> int:
        b = batch.withColumn("_updated", F.to_timestamp("updated_at"))
        b = incremental.cursor_filter(b, F.col("_updated"), iso_cursor(INITIAL_CURSOR))
        b = latest_per_key(b, ["id"], [F.col("_updated"), F.col("fetched_at"), F.col("page"), F.col("position")])
        b = b.drop("_updated").persist()
        cols = [c for c in b.columns]
        prof = typed_profile(b, ROOT, cols)
        hints = hints_from_profile(prof)
        # Columns stored as timestamps stay timestamps, whatever this batch holds.
        for p in prof:
            if p["table_name"] == ROOT and p["column_name"] in _stored_timestamps(wh):
                hints.timestamps.add(p["_path"])
                hints.drop.discard(p["_path"])
        norm = normalize(b, ROOT, keys.merged_root_id(ROOT, F.col("id")), load_id=F.lit(load_id), hints=hints,
                         record_columns=cols)
        wh.write_all({name: norm[name] for name in (ROOT, *CHILDREN)})
        n = b.count()
        b.unpersist()
        return n
    return load


def current(wh: Warehouse) -> DataFrame:
    return wh.merged(ROOT, ["id"], order=[F.col(c) for c in ORDER])


def ingest(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = 1) -> Warehouse:
    """Run (or resume) the stream over `issue_records` until all available data is loaded."""
    root = root or new_run_dir(spark, "issues-stream")
    wh = Warehouse(spark, f"{root}/warehouse", dataset="github")
    run_available(landed(spark, data_dir, "issue_records", files_per_batch), as_loads(wh, QUERY_NAME, load_batch(wh)), f"{root}/checkpoint", QUERY_NAME)
    return wh


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archived issue records into merged tables; returns the root table."""
    root = new_run_dir(spark, "issues-stream")
    ingest(spark, data_dir, root, PART_FILES_PER_BATCH)
    wh = ingest(spark, data_dir, root, PART_FILES_PER_BATCH)  # a restart finds nothing new and changes nothing
    return current(wh).select("id", "repository", "job_run_id", "fetched_at", "number", "title", "state", "updated_at",
                              "closed_at", "comments", "_sys_load_id")
