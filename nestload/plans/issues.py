"""Issue-tracker jobs: archived issue records to merged `issues` tables, and reports on them.

The main job, `incremental_merge_load`, replays the archived runs as loads in ascending run
id. Each repository carries its own bookmark from the initial cursor; a load keeps the rows
changed at or after the bookmark, deduplicates them to the latest version per issue and
merges them by issue id into `issues`, `issues__labels` and `issues__assignees`. All loads
are computed as one set of Spark jobs (bookmarks by a running-maximum window, dedup by a
pre-aggregating rank), written to their own load partitions, and then committed to the
ledger in run order. A later call on the same warehouse resumes: it skips the runs that the
ledger holds, starts from the saved bookmarks and numbers its loads on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.functions import dates, keys
from nestload.functions.dates import iso_cursor
from nestload.operators import incremental
from nestload.operators.normalize import (SYS_ID, SYS_LIST_IDX, SYS_LOAD_ID, SYS_PARENT_ID, SYS_ROOT_ID,
                                          Hints, latest_in_place, latest_per_key, normalize, with_columns)
from nestload.operators.profile import hints_from_profile, typed_profile
from nestload.operators.reconcile import RANGE, differences, snapshot
from nestload.session import INITIAL_CURSOR, cut_lineage, new_run_dir, read_table, small_side
from nestload.sinks.warehouse import Warehouse

ROOT = "issues"
LABELS = "issues__labels"
ASSIGNEES = "issues__assignees"
BOOKMARKS = "sys_bookmarks"
KEY = ["id"]
# Order of an issue's versions: the latest update, then the latest fetch; rows that still tie
# are told apart by their place in the response (highest page, then position).
def version_order() -> list:
    return [F.col("_updated"), F.col("fetched_at"), F.col("page"), F.col("position")]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived issue records with `_updated` (updated_at read as a UTC timestamp)."""
    return read_table(spark, data_dir, "issue_records").withColumn("_updated", F.to_timestamp("updated_at"))


PLACE = ["id", "_place"]


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """`records` with `_place`, a hash of file and row number, which with the id tells rows apart."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return read_table(spark, data_dir, "issue_records").select("*", F.to_timestamp("updated_at").alias("_updated"), place.alias("_place"))


# ---- single-step queries --------------------------------------------------------------------

def cursor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records changed at or after the initial cursor, compared as timestamps."""
    r = records(spark, data_dir)
    kept = incremental.cursor_filter(r, F.col("_updated"), iso_cursor(INITIAL_CURSOR))
    return kept.select("id", "repository", "job_run_id", "fetched_at", F.col("_updated").alias("updated_at"))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per issue: its latest version, with row and version counts."""
    r = records(spark, data_dir).select("id", "repository", "_updated", "fetched_at", "job_run_id", "state", "page",
                                        "position")
    counts = r.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_updated").alias("n_versions"))
    latest = latest_per_key(r, ["id"], version_order())
    return latest.join(counts, "id").select(
        "id", "repository", F.col("_updated").alias("updated_at"), "fetched_at", "job_run_id", "state",
        "n_rows", "n_versions")


MERGE_BATCH_FROM_RUN = 1045


def merge_batch(spark: SparkSession, data_dir: str, batch_from_run: int = MERGE_BATCH_FROM_RUN) -> DataFrame:
    """Upsert the runs from `batch_from_run` on into the target built from earlier runs.

    Batch rows replace target rows by id even when older; running the batch twice gives the
    same rows, because the result depends only on the two deduplicated sides.
    """
    r = records(spark, data_dir).select("id", "_updated", "fetched_at", "job_run_id", "state", "page", "position")
    order = version_order()
    target = latest_per_key(r.filter(F.col("job_run_id") < batch_from_run), KEY, order)
    batch = latest_per_key(r.filter(F.col("job_run_id") >= batch_from_run), KEY, order)
    merged = (target.join(batch, "id", "left_anti").withColumn("source", F.lit("target"))
              .unionByName(batch.withColumn("source", F.lit("batch"))))
    return merged.select("id", F.col("_updated").alias("updated_at"), "fetched_at", "job_run_id", "state", "source")


def _parent_identity(r: DataFrame) -> DataFrame:
    return r.select(
        F.col("id").alias("parent_id"), F.col("_updated").alias("parent_updated_at"),
        F.col("fetched_at").alias("parent_fetched_at"), "labels", "assignees",
        keys.hash_id(F.lit(ROOT), "id", "updated_at", "fetched_at", "job_run_id", "page", "position").alias("_rid"),
    )


def _unnest_one(spark: SparkSession, data_dir: str, array: str) -> DataFrame:
    parents = _parent_identity(records(spark, data_dir))
    carry = ("parent_id", "parent_updated_at", "parent_fetched_at")
    norm = normalize(parents, ROOT, F.col("_rid"), carry=carry, record_columns=[array])
    return norm[f"{ROOT}__{array}"]


def labels_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label of every archived record as a child row linked to its parent row."""
    t = _unnest_one(spark, data_dir, "labels")
    return t.select("parent_id", "parent_updated_at", "parent_fetched_at", SYS_LIST_IDX, "id", "node_id", "name",
                    "color", "default", "description", SYS_PARENT_ID)


def assignees_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assignee of every archived record as a child row linked to its parent row."""
    t = _unnest_one(spark, data_dir, "assignees")
    return t.select("parent_id", "parent_updated_at", "parent_fetched_at", SYS_LIST_IDX, "login", "id", "node_id",
                    "type", "site_admin")


def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct author ids per repository (HyperLogLog++, 1% error)."""
    r = read_table(spark, data_dir, "issue_records")
    return r.groupBy("repository").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.col("user.id"), rsd).cast("bigint").alias("n_authors"))


def bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bookmark per repository after replaying all archived runs in order."""
    r = records(spark, data_dir)
    return incremental.final_bookmarks(r, ["repository"], "job_run_id", F.col("_updated"), iso_cursor(INITIAL_CURSOR))


# ---- the incremental merge load ------------------------------------------------------------

@dataclass
class IssueLoad:
    """Result of the incremental merge job: its warehouse and the loads it ran."""

    warehouse: Warehouse
    kept: DataFrame          # records with `_bookmark` and `_kept`
    survivors: DataFrame     # per load, the latest version per id among kept rows
    schema_profile: list

    def roots(self) -> DataFrame:
        return self.warehouse.merged(ROOT, KEY)

    def children(self, table: str) -> DataFrame:
        return self.warehouse.children_of(table, self.roots()).drop(SYS_LOAD_ID)

    def children_with(self, table: str, roots: DataFrame, root_columns: dict) -> DataFrame:
        return self.warehouse.children_of(table, roots, root_columns=root_columns)


def _load_id(run):
    return F.concat(F.lit("issues-"), run.cast("string"))


def incremental_merge_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                           before_run: int | None = None) -> IssueLoad:
    """Load every archived run that `warehouse` does not hold yet, in ascending run id.

    Each run is one incremental merge load. `before_run` leaves that run and later ones for
    another call.
    """
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "issues"), dataset="github")
    r = archive(spark, data_dir)
    if before_run is not None:
        r = r.filter(F.col("job_run_id") < before_run)
    saved, last_seq = None, wh.last_seq()
    if last_seq:
        # Checkpointed as they are now: Spark takes scans of one path for the same, before and after a
        # commit. Both are small, with a row per run and one per repository.
        loaded = cut_lineage(wh.ledger().select(F.col("tag").try_cast("bigint").alias("job_run_id")))
        r = r.join(loaded, "job_run_id", "left_anti")
        saved = cut_lineage(wh.merged(BOOKMARKS, ["repository"]).select("repository", "bookmark"))
    marked = incremental.with_bookmarks(r, ["repository"], "job_run_id", F.col("_updated"), iso_cursor(INITIAL_CURSOR),
                                        saved)
    kept = marked.filter("_kept")
    # Not cached: each table reads its own columns of the archive again, which moves and keeps no records.
    survivors = latest_in_place(kept.drop("_bookmark", "_kept"), ["job_run_id", "id"], version_order(), PLACE)
    record_cols = [c for c in r.columns if not c.startswith("_")]
    prof = typed_profile(survivors, ROOT, record_cols)
    norm = normalize(survivors, ROOT, keys.merged_root_id(ROOT, F.col("id")), load_id=_load_id(F.col("job_run_id")),
                     hints=hints_from_profile(prof), record_columns=record_cols)
    # Bookmark per repository after each load that kept rows.
    bm = (kept.groupBy("repository", "job_run_id")
          .agg(F.greatest(F.max("_bookmark"), F.max("_updated")).alias("bookmark"))
          .withColumn(SYS_LOAD_ID, _load_id(F.col("job_run_id"))))
    wh.write_all({ROOT: norm[ROOT], LABELS: norm[LABELS], ASSIGNEES: norm[ASSIGNEES], BOOKMARKS: bm}, many_loads=True)
    runs = r.select("job_run_id").distinct()
    written = survivors.groupBy("job_run_id").agg(F.count(F.lit(1)).alias("n_root_rows"))
    ledger = (runs.join(written, "job_run_id", "left")
              .select(_load_id(F.col("job_run_id")).alias(SYS_LOAD_ID),
                      (F.lit(last_seq) + F.dense_rank().over(_run_order())).cast("bigint").alias("load_seq"),
                      F.coalesce("n_root_rows", F.lit(0)).cast("bigint").alias("n_root_rows"),
                      F.col("job_run_id").cast("string").alias("tag")))
    wh.commit(ledger)
    return IssueLoad(wh, marked, survivors, prof)


def _run_order():
    return Window.orderBy("job_run_id")


def merged_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `issues` root table after the incremental merge load of all archived runs."""
    return incremental_merge_load(spark, data_dir).roots()


def label_usage_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open current issues per repository and label name (case and spaces significant)."""
    load = incremental_merge_load(spark, data_dir)
    labels = load.children_with(LABELS, load.roots().filter(F.col("state") == "open"), {"id": "issue_id", "repository": "repository"})
    return (labels.groupBy("repository", F.col("name").alias("label_name"))
            .agg(F.countDistinct("issue_id").alias("n_open")))


def repo_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-repository counts over current issues."""
    roots = with_columns(incremental_merge_load(spark, data_dir).roots(), {
        "repository": "string", "state": "string", "pull_request__url": "string", "milestone__id": "bigint",
        "comments": "bigint", "updated_at": "timestamp"})
    return roots.groupBy("repository").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count_if(F.col("state") == "open").alias("n_open"),
        F.count_if(F.col("state") == "closed").alias("n_closed"),
        F.count("pull_request__url").alias("n_pull_requests"),
        F.count("milestone__id").alias("n_with_milestone"),
        F.sum("comments").cast("bigint").alias("total_comments"),
        F.max("updated_at").alias("last_updated"))


def close_time_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per repository."""
    roots = with_columns(incremental_merge_load(spark, data_dir).roots(), {
        "repository": "string", "state": "string", "created_at": "timestamp", "closed_at": "timestamp"})
    closed = roots.filter((F.col("state") == "closed") & F.col("closed_at").isNotNull())
    hours = (F.unix_micros("closed_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    return (closed.select("repository", hours.alias("hours")).groupBy("repository").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours")))


def labels_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current label child table joined to its root."""
    load = incremental_merge_load(spark, data_dir)
    labels = load.children_with(LABELS, load.roots(), {"id": "root_id"})
    return labels.select("root_id", SYS_LIST_IDX, "id", "name", "color", "default")


def renest(roots: DataFrame, children: dict) -> DataFrame:
    """Join root and child tables back into one row per root with ordered child lists.

    children: {output column: (child DataFrame, child field)}. Each child table is
    aggregated by its root before the join, so the join is one-to-one.
    """
    out = roots
    for out_col, (child, fld) in children.items():
        lists = (child.groupBy(SYS_PARENT_ID)
                 .agg(F.sort_array(F.collect_list(F.struct(SYS_LIST_IDX, fld))).alias("_l"))
                 .select(F.col(SYS_PARENT_ID).alias(SYS_ID), F.col("_l").getField(fld).alias(out_col)))
        out = out.join(lists, SYS_ID, "left").withColumn(out_col, F.coalesce(out_col, F.array().cast(lists.schema[out_col].dataType)))
    return out


def issues_renested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current issue with its label names and assignee logins, in list order."""
    load = incremental_merge_load(spark, data_dir)
    roots = load.roots().select(SYS_ID, "id", "repository", "state")
    out = renest(roots, {"label_names": (load.children(LABELS), "name"),
                         "assignee_logins": (load.children(ASSIGNEES), "login")})
    return out.select("id", "repository", "state", "label_names", "assignee_logins",
                      F.size("label_names").cast("bigint").alias("n_labels"))


def lineage_report(roots: DataFrame, children: dict, root_name: str = ROOT) -> DataFrame:
    """Row-id, parent-link and root-link checks of a root table and its child tables."""
    def duplicates(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(SYS_ID).count().filter("count > 1")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_duplicate_ids"))
                .withColumn("table_name", F.lit(name)))

    cols = ["table_name", "n_rows", "n_null_ids", "n_duplicate_ids", "n_orphans", "n_root_mismatch"]
    out = (roots.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(SYS_ID).isNull()).alias("n_null_ids"))
           .withColumn("table_name", F.lit(root_name)).join(duplicates(roots, root_name), "table_name")
           .withColumn("n_orphans", F.lit(0).cast("bigint")).withColumn("n_root_mismatch", F.lit(0).cast("bigint"))
           .select(*cols))
    root_ids = roots.select(F.col(SYS_ID).alias("_pid"))
    for name, df in children.items():
        nulls = (F.col(SYS_ID).isNull() | F.col(SYS_PARENT_ID).isNull() | F.col(SYS_ROOT_ID).isNull()
                 | F.col(SYS_LIST_IDX).isNull())
        linked = df.join(root_ids, df[SYS_PARENT_ID] == root_ids["_pid"], "left")
        base = linked.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(nulls).alias("n_null_ids"),
            F.count_if(F.col("_pid").isNull()).alias("n_orphans"),
            F.count_if(F.col("_pid").isNotNull() & ~F.col(SYS_ROOT_ID).eqNullSafe(F.col("_pid"))).alias("n_root_mismatch"))
        out = out.unionByName(base.withColumn("table_name", F.lit(name)).join(duplicates(df, name), "table_name")
                              .select(*cols))
    return out


def lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage checks of the current issue tables; the last four counts are 0 when correct."""
    load = incremental_merge_load(spark, data_dir)
    return lineage_report(load.roots(), {LABELS: load.children(LABELS), ASSIGNEES: load.children(ASSIGNEES)})


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-load counts of the incremental load: read, kept, written roots and children."""
    load = incremental_merge_load(spark, data_dir)
    read = load.kept.groupBy("job_run_id").agg(F.count(F.lit(1)).alias("n_read"),
                                               F.count_if("_kept").alias("n_kept"))
    written = load.survivors.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("n_written"),
        F.sum(size0("labels")).cast("bigint").alias("n_label_rows"),
        F.sum(size0("assignees")).cast("bigint").alias("n_assignee_rows"))
    return read.join(written, "job_run_id", "left").select(
        "job_run_id", "n_read", "n_kept", F.coalesce("n_written", F.lit(0)).alias("n_written"),
        F.coalesce("n_label_rows", F.lit(0)).cast("bigint").alias("n_label_rows"),
        F.coalesce("n_assignee_rows", F.lit(0)).cast("bigint").alias("n_assignee_rows"))


def size0(c: str):
    """Length of an array column, 0 when null."""
    return F.when(F.col(c).isNull(), 0).otherwise(F.size(c))


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of the incremental load: one completed row per run, in commit order."""
    wh = incremental_merge_load(spark, data_dir).warehouse
    return wh.ledger().select("load_seq", F.col("tag").cast("bigint").alias("job_run_id"), "status",
                              "n_root_rows", SYS_LOAD_ID)


def catalog(roots: DataFrame, children: dict, parent: str, primary_key: list) -> DataFrame:
    """One row per table and column with its type and hints, from the tables' schemas."""
    spark = roots.sparkSession
    rows = []
    for name, df, par in [(parent, roots, None)] + [(n, d, parent) for n, d in children.items()]:
        for f in df.schema.fields:
            pk = par is None and f.name in primary_key
            system = f.name.startswith("_sys_")
            rows.append((name, f.name, f.dataType.simpleString().lower(), not (pk or system), pk, par))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean, "
                                       "primary_key boolean, parent_table string")


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of the normalized issue tables."""
    load = incremental_merge_load(spark, data_dir)
    return catalog(load.roots(), {LABELS: load.children(LABELS), ASSIGNEES: load.children(ASSIGNEES)}, ROOT, KEY)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the bookmarks and reload every archived record into the existing tables."""
    load = incremental_merge_load(spark, data_dir)
    wh = load.warehouse
    r = records(spark, data_dir)
    kept = incremental.cursor_filter(r, F.col("_updated"), iso_cursor(INITIAL_CURSOR))
    survivors = latest_per_key(kept, KEY, version_order())
    seq = wh.last_seq() + 1
    load_id = f"issues-refresh-{seq}"
    record_cols = [c for c in r.columns if not c.startswith("_")]
    prof = typed_profile(survivors, ROOT, record_cols)
    norm = normalize(survivors, ROOT, keys.merged_root_id(ROOT, F.col("id")), load_id=F.lit(load_id),
                     hints=hints_from_profile(prof), record_columns=record_cols)
    bm = (kept.groupBy("repository").agg(F.greatest(iso_cursor(INITIAL_CURSOR), F.max("_updated")).alias("bookmark"))
          .withColumn("job_run_id", F.lit(None).cast("bigint")).withColumn(SYS_LOAD_ID, F.lit(load_id)))
    wh.write_all({ROOT: norm[ROOT], LABELS: norm[LABELS], ASSIGNEES: norm[ASSIGNEES], BOOKMARKS: bm})
    n = survivors.count()
    wh.commit([{SYS_LOAD_ID: load_id, "load_seq": seq, "n_root_rows": n, "tag": "refresh"}])
    return with_columns(wh.merged(ROOT, KEY), {
        "id": "bigint", "repository": "string", "job_run_id": "bigint", "fetched_at": "timestamp", "number": "bigint",
        "title": "string", "state": "string", "updated_at": "timestamp", "closed_at": "timestamp", "comments": "bigint",
        "body": "string", SYS_LOAD_ID: "string"})


def resumed_load(spark: SparkSession, data_dir: str, second_call_from: int = MERGE_BATCH_FROM_RUN) -> DataFrame:
    """Load the archive in two calls and report what each run asked for, inserted and replaced.

    The second call knows only the tables, bookmarks and ledger that the first one left.
    """
    root = new_run_dir(spark, "issues-resumed")
    calls = [incremental_merge_load(spark, data_dir, Warehouse(spark, root, dataset="github"), before_run)
             for before_run in (second_call_from, None)]
    wh = calls[-1].warehouse
    marked = calls[0].kept.withColumn("call", F.lit(1)).unionByName(calls[1].kept.withColumn("call", F.lit(2)))
    by_run = marked.groupBy("job_run_id", "repository", "call").agg(
        F.first("_bookmark").alias("since"), F.count(F.lit(1)).alias("n_read"), F.count_if("_kept").alias("n_kept"),
        F.max(F.when(F.col("_kept"), F.col("_updated"))).alias("_last"))
    inserted_by = wh.with_load_seq(ROOT).groupBy("id").agg(F.min_by("job_run_id", "load_seq").alias("_first_run"))
    merged = (marked.filter("_kept").select("job_run_id", "repository", "id").distinct().join(inserted_by, "id")
              .groupBy("job_run_id", "repository")
              .agg(F.count_if(F.col("_first_run") == F.col("job_run_id")).alias("n_inserted"),
                   F.count_if(F.col("_first_run") != F.col("job_run_id")).alias("n_replaced")))
    return by_run.join(merged, ["job_run_id", "repository"], "left").select(
        "job_run_id", "repository", "call", "since", "n_read", "n_kept",
        F.coalesce("n_inserted", F.lit(0)).alias("n_inserted"), F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"),
        F.greatest("since", "_last").alias("bookmark"))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every issue with the span in which it was current.

    Repeats and later fetches of a version are merged before the versions of an issue meet.
    """
    versions = records(spark, data_dir).groupBy("id", F.col("_updated").alias("valid_from")).agg(
        F.max_by("state", "fetched_at").alias("state"), F.min("fetched_at").alias("first_fetched_at"))
    next_from = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.withColumn("valid_to", next_from).select(
        "id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "state", "first_fetched_at")


REFRESH_CHANGES = "refresh_changes"


def _as_stored(wh: Warehouse, profile: list[dict]) -> Hints:
    """Hints of a batch's profile, but text columns of the root that are stored keep their stored type."""
    hints = hints_from_profile(profile)
    stored = dict(wh.raw(ROOT).dtypes)
    for p in profile:
        if p["table_name"] == ROOT and stored.get(p["column_name"]) == "timestamp":
            hints.timestamps.add(p["_path"])
        elif p["column_name"] in stored:
            hints.timestamps.discard(p["_path"])
    return hints


def refresh_differing(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Reload the archive, but write only the issues whose stored version differs; returns their list.

    Store and reload are compared by digests of key ranges, and only ranges that differ are
    read. Corrected issues are one more merge load, so their labels and assignees are replaced
    with them and other issues stay as they are. The list is kept in a table of its own.
    """
    folder = new_run_dir(spark, "issues-refresh")
    kept = incremental.cursor_filter(archive(spark, data_dir), F.col("_updated"), iso_cursor(INITIAL_CURSOR))
    # The snapshot knows where each version lies; the records themselves are read for corrections only.
    versions = latest_per_key(kept.select("id", "_updated", "fetched_at", "page", "position", "_place"), KEY,
                              [*version_order(), F.col("_place")]).select("id", "_updated", "_place")
    reload = snapshot(versions, f"{folder}/reload", KEY, ["_updated"])
    stored = wh.merged(ROOT, KEY).select("id", F.col("updated_at").alias("_updated"))
    changes = cut_lineage(differences(snapshot(stored, f"{folder}/stored", KEY, ["_updated"]), reload, KEY, ["_updated"]))
    seq = wh.last_seq() + 1
    load_id = f"issues-reconciled-{seq}"
    listed = changes.select("id", "change", F.col("old._updated").alias("stored_updated_at"),
                            F.col("new._updated").alias("reloaded_updated_at"))
    ranges = [r[0] for r in changes.select(RANGE).distinct().collect()]
    wanted = (reload.rows.where(F.col(RANGE).isin(ranges))
              .join(changes.where("new is not null").select("id"), "id", "left_semi").select(*PLACE).persist())
    corrected = kept.join(small_side(wanted, 16, 32 << 20), PLACE, "left_semi").drop("_updated", "_place")
    profile = typed_profile(corrected, ROOT)
    norm = normalize(corrected, ROOT, keys.merged_root_id(ROOT, F.col("id")), load_id=F.lit(load_id),
                     hints=_as_stored(wh, profile))
    wh.write_all({ROOT: norm[ROOT], LABELS: norm[LABELS], ASSIGNEES: norm[ASSIGNEES],
                  REFRESH_CHANGES: listed.withColumn(SYS_LOAD_ID, F.lit(load_id))})
    wh.commit([{SYS_LOAD_ID: load_id, "load_seq": seq, "n_root_rows": corrected.count(), "tag": "reconciled"}])
    wanted.unpersist()
    return listed


def reconciled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive run by run, then correct and list the issues that a full reload shows differently."""
    return refresh_differing(spark, data_dir, incremental_merge_load(spark, data_dir).warehouse)


def backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened, closed and still open at the end of each day, per repository.

    Changes are added up per day first; a running sum over the days of the calendar does the rest.
    """
    r = records(spark, data_dir)
    day = [dates.run_date(F.to_timestamp(c)).cast("date") for c in ("created_at", "closed_at")]
    fetched = dates.run_date(F.col("fetched_at")).cast("date")
    first, last = r.agg(F.min(fetched), F.max(fetched)).first()
    issues = latest_per_key(r.select("id", "repository", "created_at", "closed_at", "_updated", "fetched_at", "page", "position"),
                            KEY, version_order()).select("repository", day[0].alias("created"), day[1].alias("closed"))
    one, none = F.lit(1), F.lit(0)

    def change(on: Column, opened: Column, closed: Column, still_open: Column) -> Column:
        return F.struct(on.alias("day"), opened.alias("opened"), closed.alias("closed"), still_open.alias("open"))

    changes = issues.select("repository", F.inline(F.array(
        change(F.col("created"), one, none, one), change(F.col("closed"), none, one, none),
        change(F.greatest("created", F.when(F.col("closed").isNotNull(), F.col("closed"))), none, none,
               F.when(F.col("closed").isNotNull(), -1).otherwise(0))))).where(F.col("day") <= F.lit(last))
    before = F.col("day") < F.lit(first)
    daily = changes.groupBy("repository", F.greatest("day", F.lit(first)).alias("day")).agg(
        F.sum(F.when(before, 0).otherwise(F.col("opened"))).alias("n_opened"),
        F.sum(F.when(before, 0).otherwise(F.col("closed"))).alias("n_closed"), F.sum("open").alias("open"))
    calendar = issues.select("repository").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    until = Window.partitionBy("repository").orderBy("day")
    return calendar.join(daily, ["repository", "day"], "left").select(
        "repository", "day", F.coalesce("n_opened", F.lit(0)).alias("n_opened"), F.coalesce("n_closed", F.lit(0)).alias("n_closed"),
        F.coalesce(F.sum("open").over(until), F.lit(0)).alias("n_open"))


def people_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who occurs in any role in the archive, once, with current login and activity.

    Mentions are merged per person and issue first, so an account that writes a large share of
    all issues is counted by many tasks.
    """
    r = records(spark, data_dir)

    def person(who: Column, authored: bool, assigned: bool) -> Column:
        return F.struct(who["id"].alias("person_id"), who["login"].alias("login"), F.lit(authored).alias("authored"),
                        F.lit(assigned).alias("assigned"))

    assignees = F.transform(F.coalesce("assignees", F.array()), lambda a: person(a, False, True))
    people = F.concat(F.array(person(F.col("user"), True, False), person(F.col("assignee"), False, True),
                              person(F.col("milestone.creator"), False, False)), assignees)
    mentions = r.select("id", "fetched_at", F.inline(people)).where("person_id is not null")
    latest_first = F.struct((-F.unix_micros("fetched_at")).alias("age"), "login")
    per_issue = mentions.groupBy("person_id", "id").agg(
        F.max("authored").alias("authored"), F.max("assigned").alias("assigned"),
        F.min(F.when(F.col("login").isNotNull(), latest_first)).alias("login"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    return per_issue.groupBy("person_id").agg(
        F.min("login")["login"].alias("login"), F.count_if("authored").alias("n_authored"), F.count_if("assigned").alias("n_assigned"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


# ---- reference SQL (DuckDB) over the flat archive, used by the tests -----------------------

# Current issues after the incremental merge load: per-repository bookmarks as a running
# maximum, rows kept at or after them, and per id the row of the latest load holding it.
CURRENT_ISSUES_CTE = """
WITH r AS (SELECT *, CAST(updated_at AS TIMESTAMPTZ) AS u FROM issue_records),
pl AS (SELECT repository, job_run_id, max(u) AS m FROM r GROUP BY repository, job_run_id),
bm AS (SELECT repository, job_run_id,
              greatest(TIMESTAMPTZ '2026-01-01 00:00:00+00',
                       coalesce(max(m) OVER (PARTITION BY repository ORDER BY job_run_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS b
       FROM pl),
kept AS (SELECT r.* FROM r JOIN bm USING (repository, job_run_id) WHERE r.u >= bm.b),
survivors AS (SELECT * FROM kept
              QUALIFY row_number() OVER (PARTITION BY job_run_id, id ORDER BY u DESC, fetched_at DESC, page DESC, position DESC) = 1),
cur AS (SELECT * FROM survivors QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_run_id DESC) = 1)
"""

RESUMED_LOAD_SQL = CURRENT_ISSUES_CTE + """
, firsts AS (SELECT id, min(job_run_id) AS first_run FROM kept GROUP BY id),
k AS (SELECT job_run_id, repository, count(*) AS n_kept, max(u) AS last_u,
             count(DISTINCT CASE WHEN first_run = job_run_id THEN id END) AS n_inserted,
             count(DISTINCT CASE WHEN first_run < job_run_id THEN id END) AS n_replaced
      FROM kept JOIN firsts USING (id) GROUP BY job_run_id, repository),
n AS (SELECT job_run_id, repository, count(*) AS n_read FROM r GROUP BY job_run_id, repository)
SELECT job_run_id, repository, CASE WHEN job_run_id < 1045 THEN 1 ELSE 2 END AS call, b AS since, n_read,
       coalesce(n_kept, 0) AS n_kept, coalesce(n_inserted, 0) AS n_inserted, coalesce(n_replaced, 0) AS n_replaced,
       greatest(b, coalesce(last_u, b)) AS bookmark
FROM n JOIN bm USING (job_run_id, repository) LEFT JOIN k USING (job_run_id, repository)
"""

VERSION_HISTORY_SQL = """
WITH v AS (SELECT id, CAST(updated_at AS TIMESTAMPTZ) AS valid_from, arg_max(state, fetched_at) AS state,
                  min(fetched_at) AS first_fetched_at
           FROM issue_records GROUP BY ALL)
SELECT id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, state,
       first_fetched_at
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""

CURSOR_FILTER_SQL = """
SELECT id, repository, job_run_id, fetched_at, CAST(updated_at AS TIMESTAMPTZ) AS updated_at
FROM issue_records WHERE CAST(updated_at AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

LATEST_VERSIONS_SQL = """
WITH r AS (SELECT *, CAST(updated_at AS TIMESTAMPTZ) AS u FROM issue_records),
c AS (SELECT id, count(*) AS n_rows, count(DISTINCT u) AS n_versions FROM r GROUP BY id),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at DESC, page DESC, position DESC) = 1)
SELECT l.id, repository, u AS updated_at, fetched_at, job_run_id, state, n_rows, n_versions
FROM l JOIN c USING (id)
"""

MERGE_BATCH_SQL = """
WITH r AS (SELECT *, CAST(updated_at AS TIMESTAMPTZ) AS u FROM issue_records),
t AS (SELECT * FROM r WHERE job_run_id < 1045
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at DESC, page DESC, position DESC) = 1),
b AS (SELECT * FROM r WHERE job_run_id >= 1045
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at DESC, page DESC, position DESC) = 1)
SELECT id, u AS updated_at, fetched_at, job_run_id, state, 'batch' AS source FROM b
UNION ALL
SELECT id, u, fetched_at, job_run_id, state, 'target' FROM t WHERE id NOT IN (SELECT id FROM b)
"""

ASSIGNEES_UNNEST_SQL = """
SELECT parent_id, parent_updated_at, parent_fetched_at, _sys_list_idx,
       a.login AS login, a.id AS id, a.node_id AS node_id, a.type AS type, a.site_admin AS site_admin
FROM (SELECT id AS parent_id, CAST(updated_at AS TIMESTAMPTZ) AS parent_updated_at, fetched_at AS parent_fetched_at,
             unnest(assignees) AS a, unnest(range(len(assignees))) AS _sys_list_idx
      FROM issue_records)
"""

BOOKMARKS_SQL = """
WITH r AS (SELECT *, CAST(updated_at AS TIMESTAMPTZ) AS u FROM issue_records),
pl AS (SELECT repository, job_run_id, max(u) AS m FROM r GROUP BY repository, job_run_id),
bm AS (SELECT repository, job_run_id,
              greatest(TIMESTAMPTZ '2026-01-01 00:00:00+00',
                       coalesce(max(m) OVER (PARTITION BY repository ORDER BY job_run_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS b
       FROM pl),
kept AS (SELECT r.* FROM r JOIN bm USING (repository, job_run_id) WHERE r.u >= bm.b)
SELECT repository, greatest(TIMESTAMPTZ '2026-01-01 00:00:00+00', max(u)) AS bookmark,
       count(DISTINCT job_run_id) AS n_loads, count(*) AS n_kept
FROM kept GROUP BY repository
"""

LABEL_USAGE_CURRENT_SQL = CURRENT_ISSUES_CTE + """
SELECT repository, l.name AS label_name, count(DISTINCT id) AS n_open
FROM (SELECT repository, id, unnest(labels) AS l FROM cur WHERE state = 'open')
GROUP BY repository, l.name
"""

REPO_ISSUE_SUMMARY_SQL = CURRENT_ISSUES_CTE + """
SELECT repository, count(*) AS n_issues, count_if(state = 'open') AS n_open, count_if(state = 'closed') AS n_closed,
       count(pull_request.url) AS n_pull_requests, count(milestone.id) AS n_with_milestone,
       sum(comments) AS total_comments, max(u) AS last_updated
FROM cur GROUP BY repository
"""

LABELS_AFTER_MERGE_SQL = CURRENT_ISSUES_CTE + """
SELECT root_id, _sys_list_idx, l.id AS id, l.name AS name, l.color AS color, l."default" AS "default"
FROM (SELECT id AS root_id, unnest(labels) AS l, unnest(range(len(labels))) AS _sys_list_idx FROM cur)
"""

RENESTED_SQL = CURRENT_ISSUES_CTE + """
SELECT id, repository, state,
       coalesce(list_transform(labels, lambda x: x.name), []::VARCHAR[]) AS label_names,
       coalesce(list_transform(assignees, lambda x: x.login), []::VARCHAR[]) AS assignee_logins,
       CAST(coalesce(len(labels), 0) AS BIGINT) AS n_labels
FROM cur
"""

LINEAGE_CHECK_SQL = CURRENT_ISSUES_CTE + """
SELECT 'issues' AS table_name, count(*) AS n_rows, 0 AS n_null_ids, 0 AS n_duplicate_ids, 0 AS n_orphans,
       0 AS n_root_mismatch FROM cur
UNION ALL SELECT 'issues__labels', coalesce(sum(len(labels)), 0), 0, 0, 0, 0 FROM cur
UNION ALL SELECT 'issues__assignees', coalesce(sum(len(assignees)), 0), 0, 0, 0, 0 FROM cur
"""

LOAD_METRICS_SQL = CURRENT_ISSUES_CTE + """
, reads AS (SELECT r.job_run_id, count(*) AS n_read, count_if(r.u >= bm.b) AS n_kept
            FROM r JOIN bm USING (repository, job_run_id) GROUP BY r.job_run_id),
w AS (SELECT job_run_id, count(*) AS n_written, sum(coalesce(len(labels), 0)) AS n_label_rows,
             sum(coalesce(len(assignees), 0)) AS n_assignee_rows FROM survivors GROUP BY job_run_id)
SELECT job_run_id, n_read, n_kept, coalesce(n_written, 0) AS n_written, coalesce(n_label_rows, 0) AS n_label_rows,
       coalesce(n_assignee_rows, 0) AS n_assignee_rows
FROM reads LEFT JOIN w USING (job_run_id)
"""

LOAD_LEDGER_SQL = CURRENT_ISSUES_CTE + """
, runs AS (SELECT DISTINCT job_run_id FROM issue_records),
w AS (SELECT job_run_id, count(*) AS n FROM survivors GROUP BY job_run_id)
SELECT dense_rank() OVER (ORDER BY job_run_id) AS load_seq, job_run_id, 'completed' AS status,
       coalesce(n, 0) AS n_root_rows, 'issues-' || job_run_id AS _sys_load_id
FROM runs LEFT JOIN w USING (job_run_id)
"""

FULL_REFRESH_SQL = """
WITH r AS (SELECT *, CAST(updated_at AS TIMESTAMPTZ) AS u FROM issue_records),
k AS (SELECT * FROM r WHERE u >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at DESC, page DESC, position DESC) = 1)
SELECT id, repository, job_run_id, fetched_at, number, title, state, u AS updated_at,
       CAST(closed_at AS TIMESTAMPTZ) AS closed_at, comments, body,
       'issues-refresh-' || ((SELECT count(DISTINCT job_run_id) FROM issue_records) + 1) AS _sys_load_id
FROM k
"""

RECONCILED_REFRESH_SQL = CURRENT_ISSUES_CTE + """
, reload AS (SELECT id, u FROM r WHERE u >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, fetched_at DESC) = 1)
SELECT l.id, CASE WHEN c.id IS NULL THEN 'new' ELSE 'changed' END AS change, c.u AS stored_updated_at, l.u AS reloaded_updated_at
FROM reload l LEFT JOIN cur c ON c.id = l.id WHERE c.u IS DISTINCT FROM l.u
"""

BACKLOG_DAILY_SQL = """
WITH i AS (SELECT repository, CAST(CAST(created_at AS TIMESTAMPTZ) AS DATE) AS created, CAST(CAST(closed_at AS TIMESTAMPTZ) AS DATE) AS closed
           FROM issue_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC, fetched_at DESC) = 1),
d AS (SELECT CAST(unnest(generate_series(CAST(min(fetched_at) AS DATE), CAST(max(fetched_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
      FROM issue_records)
SELECT repository, day, count_if(created = day) AS n_opened, count_if(coalesce(closed = day, false)) AS n_closed,
       count_if(created <= day AND (closed IS NULL OR closed > day)) AS n_open
FROM i, d GROUP BY repository, day
"""

PEOPLE_DIMENSION_SQL = """
WITH m AS (SELECT id, fetched_at, "user".id AS person_id, "user".login AS login, true AS authored, false AS assigned FROM issue_records
           UNION ALL SELECT id, fetched_at, assignee.id, assignee.login, false, true FROM issue_records
           UNION ALL SELECT id, fetched_at, milestone.creator.id, milestone.creator.login, false, false FROM issue_records
           UNION ALL SELECT id, fetched_at, a.id, a.login, false, true FROM (SELECT id, fetched_at, unnest(assignees) AS a FROM issue_records)),
named AS (SELECT person_id, login FROM m WHERE person_id IS NOT NULL AND login IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC, login) = 1)
SELECT m.person_id, any_value(named.login) AS login, count(DISTINCT CASE WHEN authored THEN id END) AS n_authored,
       count(DISTINCT CASE WHEN assigned THEN id END) AS n_assigned, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM m LEFT JOIN named USING (person_id) WHERE m.person_id IS NOT NULL GROUP BY m.person_id
"""
