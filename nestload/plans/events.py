"""Cursor-driven appends of events in two loads whose boundary overlaps.

Load 1 takes the events before a cut-off and, once committed, stores its bookmark (the
greatest `ts` it loaded). Load 2 starts at the bookmark inclusive, so a row sharing the
boundary timestamp is not lost, and appends only events whose id load 1 did not already
store (an anti-join), so the boundary row is not doubled either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.operators.normalize import SYS_LOAD_ID
from nestload.session import new_run_dir, read_table
from nestload.sinks.warehouse import Warehouse

TABLE = "events"
BOOKMARKS = "sys_bookmarks"
FIRST_LOAD_BEFORE = "2024-01-15 00:00:00"

INCREMENTAL_APPEND_SQL = """
SELECT event_type, count(*) AS n_rows, count(DISTINCT event_id) AS n_ids, max(ts) AS last_ts
FROM (
  SELECT * FROM events WHERE ts < TIMESTAMP '2024-01-15 00:00:00'
  UNION ALL
  SELECT * FROM events e
  WHERE ts >= (SELECT max(ts) FROM events WHERE ts < TIMESTAMP '2024-01-15 00:00:00')
    AND event_id NOT IN (SELECT event_id FROM events WHERE ts < TIMESTAMP '2024-01-15 00:00:00')
) GROUP BY event_type
"""


def stored_bookmark(wh: Warehouse) -> DataFrame:
    """The bookmark committed by the latest load, read back as a one-row table."""
    return wh.merged(BOOKMARKS, ["cursor"]).select("cursor", F.col("value").alias("_bookmark"))


def incremental_append(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "events"), dataset="events")
    events = read_table(spark, data_dir, "events")
    first = events.filter(F.col("ts") < F.lit(FIRST_LOAD_BEFORE).cast("timestamp_ntz"))
    wh.write(TABLE, first.withColumn(SYS_LOAD_ID, F.lit("events-1")))
    wh.write(BOOKMARKS, first.agg(F.max("ts").alias("value")).select(
        F.lit("events.ts").alias("cursor"), "value", F.lit("events-1").alias(SYS_LOAD_ID)))
    wh.commit([{SYS_LOAD_ID: "events-1", "load_seq": 1}])
    # One bookmark row per cursor, so the broadcast side has a fixed size.
    second = (events.withColumn("cursor", F.lit("events.ts")).join(F.broadcast(stored_bookmark(wh)), "cursor")
              .drop("cursor").filter(F.col("ts") >= F.col("_bookmark")))
    stored_ids = wh.appended(TABLE).select("event_id")
    new_rows = second.join(stored_ids.distinct(), "event_id", "left_anti")
    wh.write(TABLE, new_rows.drop("_bookmark").withColumn(SYS_LOAD_ID, F.lit("events-2")))
    wh.write(BOOKMARKS, second.agg(F.greatest(F.max("ts"), F.max("_bookmark")).alias("value"))
             .select(F.lit("events.ts").alias("cursor"), "value", F.lit("events-2").alias(SYS_LOAD_ID)))
    wh.commit([{SYS_LOAD_ID: "events-2", "load_seq": 2}])
    final = wh.appended(TABLE)
    return final.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.countDistinct("event_id").alias("n_ids"), F.max("ts").alias("last_ts"))
