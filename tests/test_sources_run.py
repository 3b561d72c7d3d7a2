"""Run-level dispositions, refreshes, re-nesting and schema changes, against rows written by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators.incremental import coverage
from nestload.operators.normalize import SYS_ID, nest, normalize
from nestload.operators.reconcile import differences, differing_ranges, snapshot
from nestload.plans import listings

# Made-up runs (table, run, key, record): repeats, a key without value, a table only the first run has.
RUNS = [("a", 9, "k1", '{"v": 1, "xs": [1, 2]}'), ("a", 9, "k1", '{"v": 1, "xs": [1, 2]}'), ("a", 9, "k2", '{"v": 2}'),
        ("b", 9, "k1", '{"v": 3, "xs": [3]}'), ("a", 10, "k1", '{"v": 4}'), ("a", 10, None, '{"v": 5, "xs": [5]}')]


def made_up_rows(spark, _):
    df = spark.createDataFrame(RUNS, "t string, r int, k string, body string")
    return df.select(F.col("t").alias("table_name"), F.col("r").cast("string").alias("run"), F.col("r").cast("bigint").alias("run_no"),
                     F.array("k").alias("key"), F.parse_json("body").alias("rec"))


def test_differences_read_only_ranges_that_differ(spark, tmp_path):
    old = spark.range(2000).select("id", F.lit(1).alias("v"), F.lit("x").alias("note"))
    new = old.where("id != 7").withColumn("v", F.when(F.col("id") == 11, None).otherwise(F.col("v"))).withColumn("note", F.lit("y")).union(
        spark.createDataFrame([(5000, 1, "z")], old.schema))
    a, b = (snapshot(df, str(tmp_path / name), ["id"], ["v"]) for name, df in (("a", old), ("b", new)))
    found = {r.id: r.change for r in differences(a, b, ["id"], ["v"]).collect()}
    assert found == {7: "vanished", 11: "changed", 5000: "new"}
    assert 1 <= len(differing_ranges(a, b)) <= 3
    assert differing_ranges(a, a) == [] and differences(b, b, ["id"], ["v"]).count() == 0


def test_nested_records_split_into_the_same_tables(spark):
    # Made-up records, three levels of arrays deep.
    bodies = ['{"id": 1, "o": {"p": {"q": "x"}, "ys": [1, 2]}, "cs": [{"n": "a", "ds": [{"e": [7, 8]}, {"e": []}]}, {"n": "b", "ds": []}]}',
              '{"id": 2, "o": {"p": {"q": null}, "ys": []}, "cs": []}']
    schema = "id bigint, o struct<p:struct<q:string>,ys:array<int>>, cs array<struct<n:string,ds:array<struct<e:array<int>>>>>"
    records = spark.createDataFrame([(b,) for b in bodies], "b string").select(F.from_json("b", schema).alias("r")).select("r.*")
    split = normalize(records, "t", keys.merged_root_id("t", F.col("id")))
    again = nest(split.tables, "t").persist()
    assert sorted((json.loads(r) for r in again.drop(SYS_ID).select("id", "o", "cs").toJSON().collect()), key=lambda r: r["id"]) == [
        json.loads(bodies[0]), {"id": 2, "o": {"p": {}, "ys": []}, "cs": []}]
    twice = normalize(again.drop(SYS_ID), "t", keys.merged_root_id("t", F.col("id")))
    assert set(twice.tables) == set(split.tables) == {"t", "t__o__ys", "t__cs", "t__cs__ds", "t__cs__ds__e"}
    for name, table in split.tables.items():
        columns = sorted(table.columns)
        assert twice[name].select(columns).exceptAll(table.select(columns)).count() == 0
        assert twice[name].count() == table.count()
    with pytest.raises(ValueError, match="no parent"):
        nest({"t": split["t"], "other__x": split["t__cs"]}, "t")


def test_coverage_spans(spark):
    day = dt.date(2026, 1, 1)
    windows = [("k", 0, 4, True), ("k", 3, 6, True), ("k", 3, 6, True), ("k", 9, 9, True), ("k", 7, 12, False), ("k", 5, 2, True),
               ("none", 1, 2, False), ("back", 0, 1, True), ("back", 2, 3, True)]
    df = spark.createDataFrame([(k, day + dt.timedelta(a), day + dt.timedelta(b), c) for k, a, b, c in windows],
                               "k string, a date, b date, c boolean")
    spans = coverage(df, ["k"], F.col("a"), F.col("b"), F.col("c")).collect()
    assert sorted((r.k, (r.span_start - day).days, (r.span_end - day).days, r.n_covering) for r in spans) == [
        ("back", 0, 3, 1), ("k", 0, 2, 1), ("k", 3, 4, 3), ("k", 5, 6, 2), ("k", 7, 8, 0), ("k", 9, 9, 1), ("k", 10, 12, 0),
        ("none", 1, 2, 0)]


def test_listing_schema_changes_between_loads(spark, tmp_path):
    # Made-up listing lines over three days.
    lines = [(1, '{"id": "a", "p": 1, "o": {"q": "x"}}'), (1, '{"id": "b", "p": 2.0}'), (2, '{"id": "a", "p": 2.5, "tags": [1]}'),
             (2, '{"id": "b", "p": "7", "n": null}'), (3, '{"id": "c", "p": true, "o": {"q": "2026-01-01T00:00:00Z"}}'), (3, "cut off {")]
    rows = [(i, "x.jsonl.gz", i, dt.datetime(2026, 1, day, 12), text) for i, (day, text) in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, landed_at timestamp, payload string").write.parquet(
        str(tmp_path / "listing_lines.parquet"))
    found = listings.schema_changes(spark, str(tmp_path)).collect()
    assert sorted((r.load_date.day, r.column_name, r.change, r.old_types, r.new_types, r.n_records) for r in found) == [
        (2, "o__q", "vanished", ["string"], [], 0), (2, "p", "retyped", ["bigint"], ["double", "string"], 2),
        (3, "o__q", "added", [], ["string"], 1), (3, "p", "retyped", ["double", "string"], ["boolean"], 1)]
