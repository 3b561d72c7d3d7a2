"""Micro-batches as loads: Structured Streaming `foreachBatch` into the ledger-gated warehouse.

Every micro-batch is one load whose id is derived from the query name and the batch id, so a
batch replayed after a failure gets the same id. A batch whose id is already in the ledger
is skipped; a batch that failed before its ledger row is written again over its own
partitions. With the checkpoint in the shared folder, a restarted query resumes after the
last committed batch, and the final tables do not depend on where batches were cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nestload.sinks.warehouse import Warehouse


def landed(spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the files of `table` below `data_dir`, `files_per_batch` of them in a micro-batch.

    `<table>*.parquet` can be files or folders of part files, and further ones may land later.
    """
    path = f"{data_dir.rstrip('/')}/{table}*.parquet"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


# A table in many part files: a micro-batch costs the same few jobs for one file as for many.
PART_FILES_PER_BATCH = 64


def batch_load_id(query_name: str, batch_id: int) -> str:
    return f"{query_name}-{batch_id:012d}"


def as_loads(wh: Warehouse, query_name: str, load: Callable[[DataFrame, str, int], int]):
    """A `foreachBatch` function that runs `load(batch, load_id, load_seq)` once per batch id.

    `load` writes the batch's tables and returns the number of root rows it wrote; the
    ledger row is appended only after it returns.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(query_name, batch_id)
        if load_id in wh.committed_ids():
            return
        n = load(batch, load_id, batch_id + 1)
        wh.commit([{"_sys_load_id": load_id, "load_seq": batch_id + 1, "n_root_rows": n, "tag": str(batch_id)}])
    return run


def run_available(stream: DataFrame, fn, checkpoint: str, query_name: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    q = (stream.writeStream.queryName(query_name).foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
