"""Whole loads on small made-up inputs, with results written by hand."""

import json

import pytest

from nestload.functions.names import NameCollision
from nestload.operators import variant_schema as vs
from nestload.plans import listings

PAGE_SCHEMA = ("page_fetch_id bigint, repository string, job_run_id bigint, request_url string, since string, "
               "per_page int, page int, attempt int, fetched_at timestamp, status int, body string")


def _pages(spark, folder, bodies):
    """One made-up response per (run, status, body)."""
    rows = spark.createDataFrame([(i, run, status, body) for i, (run, status, body) in enumerate(bodies)],
                                 "i bigint, run bigint, status int, body string")
    rows.selectExpr("i", "'o/r'", "run", "'https://api.example.test/issues?per_page=100'", "null", "100", "1", "1",
                    "timestamp'2026-01-01 00:00:00' + make_dt_interval(cast(run as int))", "status", "body").toDF(
        *[c.split()[0] for c in PAGE_SCHEMA.split(", ")]).write.parquet(f"{folder}/issue_pages.parquet")


def test_fields_that_share_a_column_name_stop_the_load(spark):
    records = spark.sql("""select 1 as n, parse_json('{"aB": 1, "a_b": 2}') as v""")
    with pytest.raises(NameCollision):
        vs.discover(records, "v", records["n"], "t")


def _lines(spark, folder):
    """Made-up listing lines of three days; `co2` and `seller.rating` are unknown on the first."""
    old, new = "2026-01-01T00:00:00Z", "2026-01-05T00:00:00Z"
    rows = [(1, "2026-01-01 23:30:00", {"id": "a", "km": 5, "updated_at": old, "tags": [{"k": 1}]}),
            (2, "2026-01-02 00:30:00", {"id": "a", "km": 4.5, "updated_at": new, "co2": 90, "seller": {"rating": 4}}),
            (3, "2026-01-02 01:00:00", {"id": "b", "km": 7, "updated_at": old, "co2": None}),
            (4, "2026-01-03 01:00:00", {"id": "b", "km": 8, "updated_at": new, "co2": "x", "tags": [{"k": 2}]}),
            (5, "2026-01-03 02:00:00", {"km": 9, "updated_at": new})]
    spark.createDataFrame([(i, at, json.dumps(r)) for i, at, r in rows], "line_id bigint, at string, payload string").selectExpr(
        "line_id", "'landing/x.jsonl.gz' as file_path", "cast(line_id as int) as line_no",
        "cast(at as timestamp) as landed_at", "payload").write.parquet(f"{folder}/listing_lines.parquet")


def test_values_of_new_columns_are_set_aside(spark, tmp_path):
    _lines(spark, tmp_path)
    got = {r.id: (r.line_id, str(r.load_date), r.dropped_columns)
           for r in listings.discard_values_load(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, "2026-01-02", ["co2", "seller__rating"]), "b": (4, "2026-01-03", ["co2"])}


def test_records_with_new_columns_are_rejected(spark, tmp_path):
    _lines(spark, tmp_path)
    load = listings.drift_merge_load(spark, str(tmp_path), new_columns="discard_row")
    assert {r.id: r.line_id for r in load.roots().collect()} == {"a": 1, "b": 3}
    assert not {"co2", "co2__v_string", "seller__rating"} & set(load.warehouse.raw("listedcars").columns)
    rejected = {(r.line_id, r.column_name, r.value) for r in load.warehouse.appended("listedcars_set_aside").collect()}
    assert rejected == {(2, "co2", "90"), (2, "seller__rating", "4"), (4, "co2", "x")}
