"""Issue loads per run configuration, each into its own table under its own disposition.

A configuration names a repository and says how its loads treat its table: `append` keeps
every row, `replace` the rows of the last load, `merge` one row per issue. All configurations
load together. Their tables share one physical table with the columns `config_id` and
`disposition`, so hundreds of tables are one parallel write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators.normalize import SYS_ID, SYS_LOAD_ID, SYS_ROOT_ID, latest_per_key, normalize
from nestload.plans import issues
from nestload.plans.runs import RESOURCE_DISPOSITION
from nestload.session import new_run_dir, read_table
from nestload.sinks.warehouse import Warehouse

DISPOSITIONS = ["append", "replace", "merge"]
TARGET = ["config_id", "disposition"]


def load_configs(spark: SparkSession, data_dir: str) -> Warehouse:
    """Run every configuration in order over the archived runs of its repository.

    The ledger gets one row per configuration and run after the tables are written, and a
    failed one for each configuration whose disposition is unknown.
    """
    wh = Warehouse(spark, new_run_dir(spark, "config-runs"), dataset="github")
    configs = read_table(spark, data_dir, "repo_configs").select(
        "config_id", "ordinal", "repository", F.coalesce("disposition", F.lit(RESOURCE_DISPOSITION)).alias("disposition"))
    known = F.col("disposition").isin(DISPOSITIONS)
    archive = issues.records(spark, data_dir)
    rows = archive.join(configs.filter(known).drop("ordinal"), "repository")
    merging = F.col("disposition") == "merge"
    batch = rows.filter(~merging).unionByName(
        latest_per_key(rows.filter(merging), ["config_id", "job_run_id", "id"], issues.version_order()))
    load_id = "config-runs-1"
    row_id = keys.hash_id(F.lit(issues.ROOT), "config_id", "job_run_id", "id", "fetched_at", "page", "position")
    fields = [c for c in archive.columns if not c.startswith("_")]
    norm = normalize(batch, issues.ROOT, row_id, load_id=F.lit(load_id), carry=(*TARGET, "_updated"), record_columns=fields)
    wh.write_all(norm.tables)
    runs = archive.select("repository", "job_run_id").distinct()
    loads = configs.filter(known).join(runs, "repository").withColumn("status", F.lit("completed")).unionByName(
        configs.filter(~known).withColumn("job_run_id", F.lit(None).cast("bigint")).withColumn("status", F.lit("failed")))
    order = Window.orderBy("ordinal", "config_id", "job_run_id")    # one small row per configuration and run
    wh.commit(loads.select(F.lit(load_id).alias(SYS_LOAD_ID), F.row_number().over(order).alias("load_seq"), "status",
                           F.to_json(F.struct("config_id", "job_run_id", "disposition")).alias("tag")))
    return wh


def current_rows(wh: Warehouse) -> DataFrame:
    """The rows that every configuration's table holds after its last load."""
    rows = wh.appended(issues.ROOT)
    last = rows.groupBy("config_id").agg(F.max("job_run_id").alias("job_run_id"))
    of = {d: rows.filter(F.col("disposition") == d) for d in DISPOSITIONS}
    return (of["append"].unionByName(of["replace"].join(last, ["config_id", "job_run_id"], "left_semi"))
            .unionByName(latest_per_key(of["merge"], ["config_id", "id"], [F.col("job_run_id")])))


def current_children(wh: Warehouse, table: str) -> DataFrame:
    """Child rows of the current rows; those of replaced rows are gone."""
    live = current_rows(wh).select(F.col(SYS_ID).alias(SYS_ROOT_ID))
    return wh.appended(table).join(live, SYS_ROOT_ID, "left_semi")


def config_runs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all configurations' tables after the last load."""
    return current_rows(load_configs(spark, data_dir)).select(
        *TARGET, "id", "job_run_id", F.col("_updated").alias("updated_at"), "fetched_at")


CONFIG_RUNS_LOAD_SQL = """
WITH c AS (SELECT config_id, repository, coalesce(disposition, 'merge') AS disposition FROM repo_configs),
x AS (SELECT config_id, disposition, id, job_run_id, CAST(updated_at AS TIMESTAMPTZ) AS updated_at, fetched_at,
             max(job_run_id) OVER (PARTITION BY config_id) AS last_run,
             row_number() OVER (PARTITION BY config_id, id
                                ORDER BY job_run_id DESC, CAST(updated_at AS TIMESTAMPTZ) DESC, fetched_at DESC) AS rn
      FROM issue_records JOIN c USING (repository))
SELECT config_id, disposition, id, job_run_id, updated_at, fetched_at FROM x
WHERE disposition = 'append' OR (disposition = 'replace' AND job_run_id = last_run) OR (disposition = 'merge' AND rn = 1)
"""
