"""Car-listing jobs: landed JSON-lines files with drifting types to merged, linked tables.

A recursive scan reads the lines of files ending in `.jsonl.gz` or `.json.gz`; a line that
parses as a JSON object is a record, anything else goes to quarantine with its file and line
number. Records are ordered by (landed_at, file_path, line_no); that order decides column
types (see `operators.variant_schema`). Each UTC landing date is one load. Per listing id the
survivor has the greatest updated_at, then landed_at, then line_id, so late lines carrying an
older version never overwrite a newer one. The root table `listedcars` is merged by id and
its five child tables follow their root's surviving version.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.functions import dates, keys
from nestload.operators import variant_schema as vs
from nestload.operators.normalize import (SYS_ID, SYS_LIST_IDX, SYS_LOAD_ID, SYS_PARENT_ID, SYS_ROOT_ID,
                                          latest_per_key, nest, normalize, with_columns)
from nestload.session import new_run_dir, read_table
from nestload.sinks.files import JSONL_SUFFIXES
from nestload.sinks.warehouse import Warehouse
from nestload.sources.json_pages import allow_repeated_keys, parsed

ROOT = "listedcars"
CHILD_TABLES = ["listedcars__images", "listedcars__catalog_features", "listedcars__vehicle_tags",
                "listedcars__advertising_rules", "listedcars__price_score__uniform_price_percentiles"]
LINE_COLUMNS = ["line_id", "file_path", "line_no", "landed_at"]
QUARANTINE = "listedcars_quarantine"
SET_ASIDE = "listedcars_set_aside"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_table(spark, data_dir, "listing_lines")


def is_read_file(path: Column) -> Column:
    """True for files a table scan reads: names ending in .jsonl.gz or .json.gz."""
    cond = F.lit(False)
    for s in JSONL_SUFFIXES:
        cond = cond | path.endswith("." + s)
    return cond


def load_day() -> Column:
    """The load of a line: its landing date in UTC, whatever the session's time zone."""
    return dates.run_date(F.col("landed_at")).cast("date")


def record_order() -> Column:
    """Records in landing order; the load day comes first so that reports can read it off."""
    return F.struct(load_day().alias("day"), "landed_at", "file_path", "line_no")


def parsed_lines(df: DataFrame) -> DataFrame:
    """Read lines with `rec` (the payload as VARIANT) and `is_record` (a JSON object)."""
    read = df.filter(is_read_file(F.col("file_path")))
    v = parsed(F.col("payload"))
    return read.select("*", v.alias("rec")).withColumn(
        "is_record", F.coalesce(F.schema_of_variant("rec").startswith("OBJECT"), F.lit(False)))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Lines of read files that are not JSON objects, with a reason."""
    reason = F.when(F.col("payload").rlike(r"^\s*$"), F.lit("empty")).otherwise(F.lit("malformed"))
    return parsed.filter(~F.col("is_record")).select("line_id", "file_path", "line_no", reason.alias("reason"),
                                                     "payload", "landed_at")


def file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: whether the scan reads it, and its lines, records and rejects."""
    df = lines(spark, data_dir)
    read = is_read_file(F.col("file_path"))
    ok = F.coalesce(F.schema_of_variant(parsed(F.col("payload"))).startswith("OBJECT"), F.lit(False))
    return df.groupBy("file_path").agg(
        F.first(read).alias("read"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(read & ok).alias("n_records"),
        F.count_if(read & ~ok).alias("n_rejected"))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of the files a scan reads."""
    return quarantine_rows(parsed_lines(lines(spark, data_dir))).drop("landed_at")


@dataclass
class Listings:
    """Parsed records (persisted) and their inferred schema."""

    records: DataFrame
    schema: vs.RecordSchema

    def typed(self) -> DataFrame:
        """One row per record: line columns plus typed record fields."""
        return vs.to_struct(self.records, "rec", self.schema, LINE_COLUMNS)

    def record_fields(self) -> list:
        return [c for c in self.typed().columns if c not in LINE_COLUMNS]


def prepare(spark: SparkSession, data_dir: str) -> Listings:
    recs = parsed_lines(lines(spark, data_dir)).filter("is_record").select(*LINE_COLUMNS, "rec").persist()
    schema = vs.discover(recs, "rec", record_order(), ROOT)
    return Listings(recs, schema)


def _col_path_text(table: vs.TableSchema, schema: vs.RecordSchema, path: tuple) -> str:
    arrays = []
    t = table
    while t.parent is not None:
        arrays.append(t.path)
        t = schema.tables[t.parent]
    prefix = ".".join(".".join(a) + "[]" for a in reversed(arrays))
    tail = ".".join(path)
    return ".".join(p for p in (prefix, tail) if p)


def column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path seen in the records with its normalized table and column name."""
    ls = prepare(spark, data_dir)
    rows = []
    seen = {}
    for t, c in ls.schema.column_rows():
        path = _col_path_text(t, ls.schema, c.path)
        key = (t.name, c.column)
        if key in seen and seen[key] != path:
            raise ValueError(f"{seen[key]!r} and {path!r} both map to {t.name}.{c.column}")
        seen[key] = path
        rows.append((path, t.name, c.column))
    ls.records.unpersist()
    return spark.createDataFrame(rows, "path string, table_name string, column_name string")


def _profile_rows(schema: vs.RecordSchema):
    for t, c in schema.column_rows():
        yield (t.name, c.column, c.data_type, c.n_values, t.n_rows - c.n_values, c.first)
        for k in c.variants:
            n = c.variant_counts.get(k, 0)
            yield (t.name, f"{c.column}__v_{k}", k, n, t.n_rows - n, c.variant_first.get(k, ()))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred schema of all listing records: one row per table and column, with counts."""
    ls = prepare(spark, data_dir)
    rows = [r[:5] for r in _profile_rows(ls.schema)]
    ls.records.unpersist()
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, n_values bigint, "
                                       "n_nulls bigint")


def variant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed base and variant columns of the drifting fields, one row per record."""
    ls = prepare(spark, data_dir)
    typed = ls.typed()
    norm = normalize(typed, ROOT, F.lit(None).cast("string"), carry=("line_id",), record_columns=ls.record_fields())
    return with_columns(norm[ROOT], {"line_id": "bigint", "id": "string", "seller__rating_average": "bigint",
                                      "seller__rating_average__v_double": "double", "fuel_consumption_urban": "double",
                                      "mileage": "bigint"})


# ---- the merged load -----------------------------------------------------------------------

def current(wh: Warehouse) -> DataFrame:
    """The latest version of every listing; loads may have brought no `id` or `updated_at` yet."""
    known = wh.raw(ROOT).columns
    return wh.merged(ROOT, ["id"] if "id" in known else [], order=[F.col(c) for c in ("updated_at", "landed_at", "line_id") if c in known])


@dataclass
class ListingLoad:
    warehouse: Warehouse
    listings: Listings

    def roots(self) -> DataFrame:
        return current(self.warehouse)

    def children(self, table: str) -> DataFrame:
        return self.warehouse.children_of(table, self.roots())


def _load_id(day: Column) -> Column:
    return F.concat(F.lit("listings-"), F.date_format(day, "yyyyMMdd"))


def new_root_columns(ls: Listings) -> dict:
    """{column: path} of root columns without a value in the first load.

    The first load freezes the columns it fills. A value of a new type in one of them goes to
    a variant column, which is no new column.
    """
    first_day = ls.records.agg(F.min(load_day())).first()[0]
    return {c.column: c for c in ls.schema.tables[ROOT].columns.values()
            if c.data_type != "null" and c.first[0][0] != first_day}


def values_of(rec: Column, new: dict) -> Column:
    """(column_name, value) of the record's non-null values in the columns `new`, by name."""
    found = []
    for name in sorted(new):
        x = rec
        for key in new[name].path:
            x = vs.value_at(x, key)
        found.append(F.when(~vs.kind_of(x).isin("null", "object", "array"),
                            F.struct(F.lit(name).alias("column_name"), F.try_variant_get(x, "$", "string").alias("value"))))
    return F.array_compact(F.array(*found)).cast("array<struct<column_name:string,value:string>>")


def drift_merge_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                     new_columns: str = "evolve") -> ListingLoad:
    """Load all landed lines: quarantine, per-day loads, merge by id, children replaced.

    `new_columns` says what happens to root columns that the first load did not fill: `evolve`
    adds them; `discard_value` loads records without those values, `discard_row` does not load
    such records. The discarding modes write the values to the table `SET_ASIDE` and load no
    record without an id.
    """
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "listings"), dataset="carvago")
    ls = prepare(spark, data_dir)
    parsed = parsed_lines(lines(spark, data_dir))
    q = quarantine_rows(parsed).withColumn(SYS_LOAD_ID, _load_id(load_day()))
    typed = ls.typed().withColumn("_day", load_day())
    extra, dropped = {QUARANTINE: q}, []
    if new_columns != "evolve":
        new = new_root_columns(ls)
        dropped = [name for c in new.values() for name in c.flat_names()]
        marked = ls.records.withColumn("_new", values_of(F.col("rec"), new))
        extra[SET_ASIDE] = marked.select("line_id", F.try_variant_get("rec", "$.id", "string").alias("id"),
                                         _load_id(load_day()).alias(SYS_LOAD_ID), F.inline("_new"))
        if new_columns == "discard_row":
            marked = marked.filter(F.size("_new") == 0)
        typed = vs.to_struct(marked, "rec", ls.schema, LINE_COLUMNS).withColumn("_day", load_day())
        typed = typed.filter(F.col("id").isNotNull()) if "id" in typed.columns else typed.limit(0)
    updated = F.col("updated_at") if "updated_at" in typed.columns else F.lit(None).cast("timestamp")
    per_load = latest_per_key(typed, ["_day", "id"], [updated, F.col("landed_at"), F.col("line_id")]).persist()
    norm = normalize(per_load, ROOT, keys.merged_root_id(ROOT, F.col("id")), load_id=_load_id(F.col("_day")),
                     record_columns=LINE_COLUMNS + ls.record_fields())
    wh.write_all({**norm.tables, ROOT: norm[ROOT].drop(*dropped), **extra}, many_loads=True)
    days = parsed.select(load_day().alias("_day")).distinct()
    counts = per_load.groupBy("_day").agg(F.count(F.lit(1)).alias("n_root_rows"))
    schema_hash = _hash_columns([(c, t) for (tb, c, t, *_r) in _profile_rows(ls.schema) if tb == ROOT and t != "null"])
    wh.commit(days.join(counts, "_day", "left").select(
        _load_id(F.col("_day")).alias(SYS_LOAD_ID),
        F.dense_rank().over(Window.orderBy("_day")).cast("bigint").alias("load_seq"),
        F.coalesce("n_root_rows", F.lit(0)).alias("n_root_rows"),
        F.lit(schema_hash).alias("schema_hash"),
        F.date_format("_day", "yyyy-MM-dd").alias("tag")))
    per_load.unpersist()
    return ListingLoad(wh, ls)


ROOT_COLUMNS = {"id": "string", "title": "string", "status": "string", "mileage": "bigint",
                "seller__rating_average": "bigint", "seller__rating_average__v_double": "double",
                "fuel_consumption_urban": "double", "fuel_consumption_extra_urban": "double",
                "registration_date": "string", "updated_at": "timestamp", "sold_at": "timestamp",
                "created_at__date": "timestamp", "price_information__price_data__price": "bigint",
                "emission__co2": "bigint", "_sys_load_id": "string"}


def merged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged root table after loading every landed file."""
    return with_columns(drift_merge_load(spark, data_dir).roots(), ROOT_COLUMNS)


def _child_with_root(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    load = drift_merge_load(spark, data_dir)
    roots = load.roots().select(F.col(SYS_ID).alias(SYS_ROOT_ID), F.col("id").alias("root_id"))
    return load.children(table).join(roots, SYS_ROOT_ID)


def images_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _child_with_root(spark, data_dir, "listedcars__images")
    return with_columns(t, {"root_id": "string", SYS_LIST_IDX: "bigint", "id": "bigint", "path": "string",
                             "ordering": "bigint"})


def features_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _child_with_root(spark, data_dir, "listedcars__catalog_features")
    return with_columns(t, {"root_id": "string", SYS_LIST_IDX: "bigint", "const_key": "string", "label": "string",
                             "seo_label": "string", "category": "string", "category_label": "string",
                             SYS_PARENT_ID: "string"})


def price_percentiles_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _child_with_root(spark, data_dir, "listedcars__price_score__uniform_price_percentiles")
    return with_columns(t, {"root_id": "string", SYS_LIST_IDX: "bigint", "value": "bigint"})


def price_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary of current active listings per make."""
    roots = with_columns(drift_merge_load(spark, data_dir).roots(), {
        "status": "string", "make__label": "string", "price_information__price_data__price": "bigint"}).filter(F.col("status") == "ACTIVE")
    price = F.col("price_information__price_data__price")
    return roots.groupBy("make__label").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(price).cast("double").alias("avg_price"),
        F.min(price).cast("bigint").alias("min_price"), F.max(price).cast("bigint").alias("max_price"))


def children_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table: rows, expected rows from the survivors' arrays, and stale rows."""
    load = drift_merge_load(spark, data_dir)
    roots = load.roots()
    survivors = roots.select("line_id")
    recs = load.listings.records.join(survivors, "line_id", "left_semi")
    paths = {"listedcars__images": "$.images", "listedcars__catalog_features": "$.catalog_features",
             "listedcars__vehicle_tags": "$.vehicle_tags", "listedcars__advertising_rules": "$.advertising_rules",
             "listedcars__price_score__uniform_price_percentiles": "$.price_score.uniform_price_percentiles"}

    def n_elems(p):
        arr = F.try_variant_get(F.col("rec"), p, "array<variant>")
        return F.sum(F.when(arr.isNull(), 0).otherwise(F.size(arr))).cast("bigint")

    expected = recs.agg(*[n_elems(p).alias(t) for t, p in paths.items()]).first()
    live = roots.select(F.col(SYS_ID).alias(SYS_ROOT_ID))
    out = []
    for t in CHILD_TABLES:
        if t in load.warehouse.tables():
            child = load.children(t)
            stale = child.join(live, SYS_ROOT_ID, "left_anti").count()
            n = child.count()
        else:
            n, stale = 0, 0
        out.append((t, n, int(expected[t] or 0), stale))
    return spark.createDataFrame(out, "table_name string, n_rows bigint, n_expected bigint, n_stale bigint")


# ---- schema evolution by load -------------------------------------------------------------

def _hash_columns(cols) -> str:
    text = "\n".join(f"{c}\t{t}" for c, t in sorted(cols))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _root_first_appearance(ls: Listings):
    """(column, type, first order) of every root column, variant columns included."""
    out = []
    for t, c, dtype, n, _nulls, first in _profile_rows(ls.schema):
        if t == ROOT and dtype != "null" and first:
            out.append((c, dtype, first))
    return out


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root column, the load (UTC landing date) where it first has a value, and its type."""
    ls = prepare(spark, data_dir)
    rows = [(c, first[0][0], dtype) for c, dtype, first in _root_first_appearance(ls)]
    ls.records.unpersist()
    return spark.createDataFrame(rows, "column_name string, load_date date, data_type string")


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load date: schema version, column count, whether it changed, and a hash."""
    ls = prepare(spark, data_dir)
    cols = [(c, dtype, first[0][0]) for c, dtype, first in _root_first_appearance(ls)]
    days = sorted(r[0] for r in ls.records.select(load_day()).distinct().collect())
    ls.records.unpersist()
    rows, version, known = [], 0, []
    for i, d in enumerate(days):
        added = [(c, t) for c, t, day in cols if day == d]
        known.extend(added)
        changed = bool(added) or i == 0
        if changed:
            version += 1
        rows.append((d, version, len(known), changed, _hash_columns(known)))
    return spark.createDataFrame(rows, "load_date date, version bigint, n_columns bigint, changed boolean, "
                                       "version_hash string")


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root columns that each load adds, no longer fills, or fills with other types than the load before.

    The profile of all loads is joined to itself, each load to the next one.
    """
    recs = parsed_lines(lines(spark, data_dir)).where("is_record").select(load_day().alias("load_date"), "rec").persist()
    found = vs.places(recs, "rec")
    measured = vs.measure_all(recs, "rec", F.struct("load_date"), found, ("load_date",)).persist()
    names = spark.createDataFrame([(i, p.column()) for i, p in enumerate(found) if p.keys and not p.arrays and not p.opened],
                                  "no int, column_name string")
    loads = measured.where("n > 0").select("load_date").distinct().withColumn(
        "load", F.row_number().over(Window.orderBy("load_date")))        # one row per load
    seen = F.bit_or("seen")
    text, number = vs.OF_KIND["string"] | vs.MOMENT, vs.OF_KIND["bigint"] | vs.OF_KIND["double"]
    types = F.array_compact(F.array(
        F.when(seen.bitwiseAND(number & ~vs.FRACTION) != 0, F.when(seen.bitwiseAND(vs.FRACTION) == 0, F.lit("bigint"))),
        F.when(seen.bitwiseAND(vs.BOOLEAN) != 0, F.lit("boolean")), F.when(seen.bitwiseAND(vs.FRACTION) != 0, F.lit("double")),
        F.when(seen.bitwiseAND(text) != 0, F.lit("string"))))
    profile = (measured.where("n > 0").join(F.broadcast(names), "no").groupBy("load_date", "column_name")     # schema-sized
               .agg(types.alias("types"), F.sum("n").alias("n_records")).join(loads, "load_date"))
    later = profile.select("load", "column_name", F.col("types").alias("new_types"), "n_records")
    earlier = profile.select((F.col("load") + 1).alias("load"), "column_name", F.col("types").alias("old_types"))
    none = F.array().cast("array<string>")
    change = (F.when(F.col("old_types").isNull(), "added").when(F.col("new_types").isNull(), "vanished")
              .when(F.col("old_types") != F.col("new_types"), "retyped"))
    return (later.join(earlier, ["load", "column_name"], "full").withColumn("change", change)
            .where("change is not null and load > 1").join(loads, "load")
            .select("load_date", "column_name", "change", F.coalesce("old_types", none).alias("old_types"),
                    F.coalesce("new_types", none).alias("new_types"), F.coalesce("n_records", F.lit(0)).alias("n_records")))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of every listing, in the order of its versions, however late they landed."""
    recs = parsed_lines(lines(spark, data_dir)).where("is_record")
    price = vs.at_path(F.col("rec"), ("price_information", "price_data", "price"))
    price = F.when(vs.class_of(price).bitwiseAND(vs.HOLDS["double"] | vs.OF_KIND["bigint"] | vs.LONG_AS_TEXT) != 0,
                   vs.convert(price, "double"))
    versions = recs.select(F.try_variant_get("rec", "$.id", "string").alias("id"),
                           F.try_to_timestamp(F.try_variant_get("rec", "$.updated_at", "string")).alias("changed_at"),
                           price.alias("new_price"), "landed_at", "line_id").where("id is not null and changed_at is not null")
    versions = versions.groupBy("id", "changed_at").agg(F.max_by("new_price", F.struct("landed_at", "line_id")).alias("new_price"))
    order = Window.partitionBy("id").orderBy("changed_at")
    return (versions.where("new_price is not null").withColumn("old_price", F.lag("new_price").over(order))
            .withColumn("change_from_first", F.col("new_price") - F.first("new_price").over(order))
            .where("old_price != new_price").select("id", "changed_at", "old_price", "new_price", "change_from_first"))


def listings_renested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings as nested records again, with all their child tables folded in."""
    load = drift_merge_load(spark, data_dir)
    roots = load.roots()
    tables = {t: load.warehouse.children_of(t, roots) for t in load.warehouse.tables() if t.startswith(ROOT + "__")}
    return nest({ROOT: roots, **tables}, ROOT)


def contract_discard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with columns frozen by the first load; the records discarded for bringing new ones."""
    rejects = drift_merge_load(spark, data_dir, new_columns="discard_row").warehouse.appended(SET_ASIDE)
    return rejects.groupBy("line_id", "id").agg(F.min("column_name").alias("column_name"))


def discard_values_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with columns frozen by the first load; current listings with what was set aside from them."""
    load = drift_merge_load(spark, data_dir, new_columns="discard_value")
    aside = load.warehouse.appended(SET_ASIDE).groupBy("line_id").agg(
        F.array_sort(F.collect_set("column_name")).alias("dropped_columns"))
    current = with_columns(load.roots(), {"id": "string", "line_id": "bigint", "updated_at": "timestamp",
                                          "landed_at": "timestamp"})
    return current.join(aside, "line_id", "left").select(
        "id", "line_id", "updated_at", load_day().alias("load_date"),
        F.coalesce("dropped_columns", F.array().cast("array<string>")).alias("dropped_columns"))


# ---- reference SQL (DuckDB), used by the tests ---------------------------------------------

FILE_SCAN_SQL = """
SELECT file_path, (file_path LIKE '%.jsonl.gz' OR file_path LIKE '%.json.gz') AS read, count(*) AS n_lines,
       count_if((file_path LIKE '%.jsonl.gz' OR file_path LIKE '%.json.gz')
                AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) AS n_records,
       count_if((file_path LIKE '%.jsonl.gz' OR file_path LIKE '%.json.gz')
                AND NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) AS n_rejected
FROM listing_lines GROUP BY file_path
"""

QUARANTINE_SQL = """
SELECT line_id, file_path, line_no, CASE WHEN regexp_full_match(payload, '\\s*') THEN 'empty' ELSE 'malformed' END AS reason, payload
FROM listing_lines
WHERE (file_path LIKE '%.jsonl.gz' OR file_path LIKE '%.json.gz')
  AND NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""

PRICE_CHANGES_SQL = """
WITH l AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS payload, landed_at, line_id FROM listing_lines
           WHERE file_path LIKE '%.jsonl.gz' OR file_path LIKE '%.json.gz'),
r AS (SELECT json_extract_string(payload, '$.id') AS id, landed_at, line_id,
                  TRY_CAST(json_extract_string(payload, '$.updated_at') AS TIMESTAMPTZ) AS changed_at,
                  TRY_CAST(json_extract_string(payload, '$.price_information.price_data.price') AS DOUBLE) AS price
           FROM l WHERE json_type(payload) = 'OBJECT'),
v AS (SELECT * FROM r WHERE id IS NOT NULL AND changed_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY landed_at DESC, line_id DESC) = 1),
p AS (SELECT id, changed_at, lag(price) OVER w AS old_price, price AS new_price, price - first_value(price) OVER w AS change_from_first
      FROM v WHERE price IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY changed_at))
SELECT * FROM p WHERE old_price != new_price
"""
