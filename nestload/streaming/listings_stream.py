"""Streaming ingest of landed listing lines: each micro-batch is one merged load.

The stream carries raw text; every batch parses its payloads, quarantines bad lines and
profiles types itself. Columns already stored keep their stored type (values that do not
fit go to `__v_<type>` columns), new columns take the type of their first value, and a
stored row is replaced only by a record with a greater (updated_at, landed_at, line_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators import variant_schema as vs
from nestload.operators.normalize import SYS_LOAD_ID, latest_per_key, normalize
from nestload.plans import listings as L
from nestload.session import new_run_dir
from nestload.sinks.warehouse import Warehouse
from nestload.streaming.loads import PART_FILES_PER_BATCH, as_loads, landed, run_available

QUERY_NAME = "listings_stream"


def load_batch(wh: Warehouse):
    def load(batch: DataFrame, load_id: str, seq: int) -> int:
        parsed = L.parsed_lines(batch).persist()
        wh.write(L.QUARANTINE, L.quarantine_rows(parsed).withColumn(SYS_LOAD_ID, F.lit(load_id)))
        recs = parsed.filter("is_record").select(*L.LINE_COLUMNS, "rec")
        stored = vs.stored_types({t: wh.raw(t) for t in wh.tables() if t.startswith(L.ROOT + "__") or t == L.ROOT})
        schema = vs.discover(recs, "rec", L.record_order(), L.ROOT, stored=stored)
        typed = vs.to_struct(recs, "rec", schema, L.LINE_COLUMNS)
        fields = [c for c in typed.columns if c not in L.LINE_COLUMNS]
        upd = F.col("updated_at") if "updated_at" in typed.columns else F.lit(None).cast("timestamp")
        # A batch can lack ids, or any record; then it brings no `id` column, and a later batch gives its type.
        typed = typed.withColumn("_key", F.col("id") if "id" in fields else F.lit(None).cast("string"))
        survivors = latest_per_key(typed, ["_key"], [upd, F.col("landed_at"), F.col("line_id")]).persist()
        norm = normalize(survivors, L.ROOT, keys.merged_root_id(L.ROOT, F.col("_key")), load_id=F.lit(load_id),
                         record_columns=L.LINE_COLUMNS + fields)
        # Nor does an array of nothing but nulls tell the type of its values.
        untyped = {t.name for t in schema.tables.values() if all(c.data_type == "null" for c in t.columns.values())}
        wh.write_all({name: df.drop("value") if name in untyped else df for name, df in norm.tables.items()})
        n = survivors.count()
        survivors.unpersist()
        parsed.unpersist()
        return n
    return load


def ingest(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = 1) -> Warehouse:
    root = root or new_run_dir(spark, "listings-stream")
    wh = Warehouse(spark, f"{root}/warehouse", dataset="carvago")
    run_available(landed(spark, data_dir, "listing_lines", files_per_batch), as_loads(wh, QUERY_NAME, load_batch(wh)), f"{root}/checkpoint", QUERY_NAME)
    return wh


STREAM_COLUMNS = {"id": "string", "status": "string", "mileage": "bigint", "seller__rating_average": "bigint",
                  "seller__rating_average__v_double": "double", "fuel_consumption_urban": "double",
                  "updated_at": "timestamp", "sold_at": "timestamp", "price_information__price_data__price": "bigint"}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed lines into the merged listing tables; returns the root table."""
    root = new_run_dir(spark, "listings-stream")
    ingest(spark, data_dir, root, PART_FILES_PER_BATCH)
    wh = ingest(spark, data_dir, root, PART_FILES_PER_BATCH)  # a restart finds nothing new and changes nothing
    return L.with_columns(L.current(wh), STREAM_COLUMNS)
