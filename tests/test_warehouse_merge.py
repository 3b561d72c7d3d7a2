"""Merge, replace and append through the ledger-gated warehouse."""

import os

from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators.normalize import latest_per_key, normalize
from nestload.sinks.warehouse import Warehouse

SCHEMA = "id bigint, updated_at string, labels array<struct<name: string>>"
# Made-up issue versions of two loads (see the merge rule: a later load replaces the row
# and all of its children, even when its array shrank or became empty).
LOAD1 = [(1, "2026-01-02T00:00:00Z", [("bug",), ("ui",)]), (2, "2026-01-03T00:00:00Z", [("docs",)])]
LOAD2 = [(1, "2026-01-04T00:00:00Z", [("bug",)]), (1, "2026-01-05T00:00:00Z", []),
         (3, "2026-01-03T00:00:00Z", [("tie",)])]


def _load(spark, wh, rows, load_id, seq, commit=True):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_u", F.to_timestamp("updated_at"))
    df = latest_per_key(df, ["id"], [F.col("_u")]).drop("_u")
    norm = normalize(df, "issues", keys.merged_root_id("issues", F.col("id")), load_id=F.lit(load_id))
    wh.write("issues", norm["issues"])
    wh.write("issues__labels", norm["issues__labels"])
    if commit:
        wh.commit([{"_sys_load_id": load_id, "load_seq": seq}])


def _labels(wh):
    roots = wh.merged("issues", ["id"])
    return sorted(r.name for r in wh.children_of("issues__labels", roots).collect())


def test_nested_merge_replaces_children(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _load(spark, wh, LOAD1, "l1", 1)
    assert _labels(wh) == ["bug", "docs", "ui"]
    _load(spark, wh, LOAD2, "l2", 2)
    assert sorted(r.id for r in wh.merged("issues", ["id"]).collect()) == [1, 2, 3]
    assert _labels(wh) == ["docs", "tie"]
    # Replaying load 2 changes nothing.
    _load(spark, wh, LOAD2, "l2", 2)
    assert _labels(wh) == ["docs", "tie"]
    assert wh.merged("issues", ["id"]).count() == 3


def test_uncommitted_load_is_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _load(spark, wh, LOAD1, "l1", 1)
    _load(spark, wh, LOAD2, "l2", 2, commit=False)
    assert _labels(wh) == ["bug", "docs", "ui"]
    assert wh.appended("issues").count() == 2


def test_replace_per_partition_with_explicit_empty(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df1 = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "t string, v int").withColumn("_sys_load_id", F.lit("r1"))
    wh.write("tbl", df1, partition_by=("t",))
    wh.commit([{"_sys_load_id": "r1", "load_seq": 1}])
    df2 = spark.createDataFrame([("a", 9)], "t string, v int").withColumn("_sys_load_id", F.lit("r2"))
    wh.write("tbl", df2, partition_by=("t",))
    wh.commit([{"_sys_load_id": "r2", "load_seq": 2}])
    got = sorted((r.t, r.v) for r in wh.replaced_by("tbl", "t").collect())
    assert got == [("a", 9), ("b", 3)]
    wh.commit([{"_sys_load_id": "r3", "load_seq": 3, "replaces": ["b"]}])
    got = sorted((r.t, r.v) for r in wh.replaced_by("tbl", "t").collect())
    assert got == [("a", 9)]
    assert os.path.isdir(wh.path("tbl"))


def _view(wh, max_seq=None):
    roots = wh.merged("issues", ["id"], max_seq=max_seq)
    got_roots = sorted((r.id, r.updated_at) for r in roots.collect())
    got_labels = sorted((r._sys_root_id, r.name) for r in wh.children_of("issues__labels", roots).collect())
    return got_roots, got_labels


def test_loads_replayed_together_share_a_folder(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(i, f"l{i % 50}") for i in range(100)], "id int, _sys_load_id string")
    loads = rows.select("_sys_load_id").distinct().selectExpr("_sys_load_id", "cast(substr(_sys_load_id, 2) as bigint) + 1 as load_seq")
    Warehouse(spark, wh.root).write("t", rows, many_loads=True)      # never committed, so its rows must not count
    assert wh.appended("t").count() == 0
    wh.write("t", rows, many_loads=True)
    wh.commit(loads)
    assert len([f for f in os.listdir(wh.path("t")) if f.startswith("_sys_load_id=")]) == 2
    assert sorted((r.id, r._sys_load_id) for r in wh.appended("t").collect()) == sorted(map(tuple, rows.collect()))
    assert sorted(r.id for r in wh.replaced("t").collect()) == [49, 99]
    wh.write("t", spark.createDataFrame([(7, "later")], rows.schema))
    wh.commit([{"_sys_load_id": "later", "load_seq": 51}])
    assert {r.id: r._sys_load_id for r in wh.merged("t", ["id"]).where("id in (7, 8)").collect()} == {7: "later", 8: "l8"}
