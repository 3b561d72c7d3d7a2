"""A ledger-gated table store on files: append, replace and merge without rewriting in place.

Every load writes its rows into its own partition `_sys_load_id=<load>` of each table it
touches, and only afterwards appends its row to the ledger table `_sys_loads`. Readers join
the ledger, so a load that failed before its ledger row is invisible, and re-running a load
overwrites only its own partition (dynamic partition overwrite). Nothing that is being read
is ever overwritten.

A write that replays many loads at once puts them into one partition together, whose name the
ledger rows of those loads hold. So the number of folders follows the writes, not the loads, and
rows need not be moved to lie by load.

The current contents of a table follow from its write disposition:
  append   every row of every completed load
  replace  the rows of the latest completed load that replaced the table (an empty
           replacement is recorded in the ledger and gives an empty table)
  merge    one row per primary key, from the latest load holding it (or by a given order);
           child rows survive only with the load that wrote their root's surviving row, so a
           replaced root's old children disappear from every child table

The ledger is one row per load and stays small (loads are days or micro-batches, not rows);
Spark knows its size and broadcasts it as long as that is cheap.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestload.operators.normalize import SYS_ID, SYS_LOAD_ID, SYS_ROOT_ID, latest_per_key

LEDGER = "_sys_loads"
SCHEMA_ONLY = "schema-only"
# The partition that a row lies in, and the column that holds the row's load where loads share one.
STORED_IN = "_sys_stored_in"
LOAD_WITHIN = "_sys_load_within"
LEDGER_SCHEMA = T.StructType([
    T.StructField(SYS_LOAD_ID, T.StringType(), False),
    T.StructField("load_seq", T.LongType(), False),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("inserted_at", T.TimestampType(), True),
    T.StructField("replaces", T.ArrayType(T.StringType()), True),
    T.StructField("n_root_rows", T.LongType(), True),
    T.StructField("schema_hash", T.StringType(), True),
    T.StructField("tag", T.StringType(), True),
    T.StructField(STORED_IN, T.StringType(), True),
])


class Warehouse:
    """Tables of one dataset below `root`, plus its ledger."""

    def __init__(self, spark: SparkSession, root: str, dataset: str = "dataset"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dataset = dataset
        self._shared = self._new_shared()
        self._is_shared = False     # whether the loads of the next commit lie in `_shared`

    @staticmethod
    def _new_shared() -> str:
        return f"loads-{uuid.uuid4().hex}"

    # ---- paths and raw reads -------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def tables(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return []
        out = []
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if st.isDirectory() and name != LEDGER and not name.startswith((".", "_")):
                out.append(name)
        return sorted(out)

    def raw(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """All stored rows of `table`, ledgered or not, with schemas of all loads merged."""
        if not self._exists(table):
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        return self._stored(table).drop(STORED_IN)

    def _stored(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """`raw` with the partition that each row lies in."""
        if not self._exists(table):
            return self.raw(table, schema).withColumn(STORED_IN, F.col(SYS_LOAD_ID))
        df = self.spark.read.option("mergeSchema", "true").parquet(self.path(table)).withColumn(STORED_IN, F.col(SYS_LOAD_ID))
        if LOAD_WITHIN not in df.columns:
            return df
        return df.withColumn(SYS_LOAD_ID, F.coalesce(LOAD_WITHIN, SYS_LOAD_ID)).drop(LOAD_WITHIN)

    # ---- ledger --------------------------------------------------------------------------
    def ledger(self) -> DataFrame:
        if not self._exists(LEDGER):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path(LEDGER))

    def completed(self) -> DataFrame:
        """(load id, its partition, load_seq, replaces) of completed loads, one row per load id."""
        led = self.ledger().filter(F.col("status") == "completed")
        return led.groupBy(SYS_LOAD_ID).agg(
            F.coalesce(F.max_by(STORED_IN, F.struct("load_seq", "inserted_at")), SYS_LOAD_ID).alias(STORED_IN),
            F.max("load_seq").alias("load_seq"), F.first("replaces", ignorenulls=True).alias("replaces"))

    def commit(self, entries: DataFrame | list) -> None:
        """Append ledger rows; call only after every table of those loads is written."""
        if isinstance(entries, list):
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            rows = []
            for e in entries:
                rows.append((e[SYS_LOAD_ID], int(e["load_seq"]), e.get("dataset", self.dataset),
                             e.get("status", "completed"), e.get("inserted_at", now), e.get("replaces"),
                             e.get("n_root_rows"), e.get("schema_hash"), e.get("tag"), None))
            entries = self.spark.createDataFrame(rows, LEDGER_SCHEMA)
        cols = []
        for f in LEDGER_SCHEMA.fields:
            if f.name == STORED_IN:
                cols.append(F.lit(self._shared if self._is_shared else None).cast("string").alias(f.name))
            elif f.name in entries.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.name == "inserted_at":
                cols.append(F.current_timestamp().alias(f.name))
            elif f.name == "dataset":
                cols.append(F.lit(self.dataset).alias(f.name))
            elif f.name == "status":
                cols.append(F.lit("completed").alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        entries.select(*cols).coalesce(1).write.mode("append").parquet(self.path(LEDGER))
        self._shared, self._is_shared = self._new_shared(), False

    def last_seq(self) -> int:
        """Number of the latest load in the ledger, failed ones included; 0 before the first."""
        return self.ledger().agg(F.max("load_seq")).first()[0] or 0

    def committed_ids(self) -> set:
        """Load ids already in the ledger (schema-sized: one small row per load)."""
        return {r[0] for r in self.ledger().select(SYS_LOAD_ID).distinct().collect()}

    # ---- writes --------------------------------------------------------------------------
    def write(self, table: str, df: DataFrame, partition_by: tuple = (), many_loads: bool = False) -> None:
        """Write `df` (which carries `_sys_load_id`) into the partitions of its loads.

        Files are packed with zstd, since row ids are hex text, of which faster codecs save nothing.

        Only the partitions of the loads present in `df` are replaced, so a retried load
        never doubles its rows and other loads are untouched. `partition_by` adds leading
        partition columns, such as a routed table name, so many logical tables share one
        physical table and one parallel write.

        `many_loads` marks a write that replays many loads at once: they share one partition,
        named by the next commit, so a write that is never committed stays invisible. All tables
        of a commit are written the same way. `partition_by` is for single loads.
        """
        self._is_shared = many_loads
        if many_loads:
            # A few files per core, however finely the rows were dealt.
            files = 4 * self.spark.sparkContext.defaultParallelism
            (df.withColumnRenamed(SYS_LOAD_ID, LOAD_WITHIN).coalesce(files)
             .write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path(table)}/{SYS_LOAD_ID}={self._shared}"))
            return
        parts = [*partition_by, SYS_LOAD_ID]
        if not self._exists(table):
            # A schema-only file in a partition no ledger row names, so the table can be read
            # even when no load has written a row to it yet.
            sub = "/".join(f"{p}={SCHEMA_ONLY}" for p in parts)
            df.limit(0).drop(*parts).coalesce(1).write.mode("overwrite").parquet(f"{self.path(table)}/{sub}")
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(*parts).parquet(self.path(table)))

    def write_all(self, tables: dict, partition_by: tuple = (), many_loads: bool = False, parallel: int = 4) -> None:
        """Write several tables of the same loads as concurrent Spark jobs.

        The tables are independent projections of one (persisted) batch, so their jobs can
        share the cluster instead of running one after another. The ledger row still comes
        after all of them.
        """
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = [pool.submit(self.write, name, df, partition_by, many_loads) for name, df in tables.items()]
            for f in futures:
                f.result()

    # ---- current views -------------------------------------------------------------------
    def _with_seq(self, df: DataFrame, min_seq: int | None = None, max_seq: int | None = None) -> DataFrame:
        """Join the load order onto stored rows."""
        led = self.completed().drop("replaces")
        if min_seq is not None:
            led = led.filter(F.col("load_seq") >= min_seq)
        if max_seq is not None:
            led = led.filter(F.col("load_seq") <= max_seq)
        return df.join(led, [SYS_LOAD_ID, STORED_IN]).drop(STORED_IN)

    def with_load_seq(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Stored rows of completed loads with their `load_seq`."""
        return self._with_seq(self._stored(table, schema))

    def appended(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        return self._stored(table, schema).join(self.completed(), [SYS_LOAD_ID, STORED_IN], "left_semi").drop(STORED_IN)

    def replaced(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of the latest completed load that wrote `table`, or emptied it explicitly."""
        raw = self.appended(table, schema)
        seq = self.completed()
        written = raw.select(SYS_LOAD_ID).distinct().join(seq.select(SYS_LOAD_ID, "load_seq"), SYS_LOAD_ID)
        emptied = seq.filter(F.array_contains(F.col("replaces"), table)).select(SYS_LOAD_ID, "load_seq")
        latest = written.unionByName(emptied).agg(F.max_by(SYS_LOAD_ID, "load_seq").alias(SYS_LOAD_ID))
        # A global aggregate: exactly one row to broadcast.
        return raw.join(F.broadcast(latest), SYS_LOAD_ID, "left_semi")

    def current(self, table: str, disposition: str, key: list | None = None, order: list | None = None,
                root: DataFrame | None = None) -> DataFrame:
        """The table's contents under a write disposition (children follow `root` when given)."""
        if root is not None and disposition == "merge":
            return self.children_of(table, root)
        if disposition == "merge":
            return self.merged(table, key, order)
        if disposition == "replace":
            return self.replaced(table)
        return self.appended(table)

    def replaced_by(self, table: str, part: str, schema: T.StructType | None = None) -> DataFrame:
        """Replace disposition per value of the partition column `part` (a routed table).

        For each value, the rows of the latest completed load that wrote rows for it, unless
        a later load emptied it explicitly (its ledger row lists `<part value>` in `replaces`).
        """
        raw = self.appended(table, schema)
        seq = self.completed().select(SYS_LOAD_ID, "load_seq", "replaces")
        written = raw.select(part, SYS_LOAD_ID).distinct().join(seq.drop("replaces"), SYS_LOAD_ID)
        emptied = seq.select(F.explode("replaces").alias(part), SYS_LOAD_ID, "load_seq")
        latest = (written.unionByName(emptied).groupBy(part)
                  .agg(F.max_by(SYS_LOAD_ID, "load_seq").alias(SYS_LOAD_ID)))
        return raw.join(latest, [part, SYS_LOAD_ID], "left_semi")

    def merged(self, table: str, key: list, order: list | None = None,
               schema: T.StructType | None = None, min_seq: int | None = None,
               max_seq: int | None = None) -> DataFrame:
        """One row per key: greatest `order` first (if given), then the latest load.

        `min_seq` / `max_seq` restrict the view to a range of loads (as of a load, or the
        net change of a group of loads).
        """
        stored = self._stored(table, schema)
        rows = self._with_seq(stored, min_seq, max_seq)
        order_cols = list(order or []) + [F.col("load_seq")]
        return latest_per_key(rows, key, order_cols).select(*stored.drop(STORED_IN).columns)

    def children_of(self, child_table: str, roots: DataFrame, schema: T.StructType | None = None,
                    root_columns: dict | None = None) -> DataFrame:
        """Rows of a child table written together with the surviving version of their root.

        root_columns: {column of the root: its name here}, to have them from the same join.
        """
        live = roots.select(F.col(SYS_ID).alias(SYS_ROOT_ID), F.col(SYS_LOAD_ID),
                            *[F.col(c).alias(name) for c, name in (root_columns or {}).items()])
        return self.appended(child_table, schema).join(live, [SYS_ROOT_ID, SYS_LOAD_ID], "inner" if root_columns else "left_semi")
