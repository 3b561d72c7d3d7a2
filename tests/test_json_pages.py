from pyspark.sql import functions as F

from nestload.plans import listings
from nestload.sources import json_pages

# Made-up bodies, and what they are as JSON: kind of value, or None if they are not one value.
BODIES = {
    '{"a": 1}': "OBJECT", ' [1, "x"]\n': "ARRAY", "[]": "ARRAY", '{"a": 1, "a": 2}': "OBJECT",
    '{"a": 1} xyz': None, "[1] tail": None, "1, 2": None, '{"a": 1}] x': None, '{"a": 1': None, "": None, " \t": None,
}


def test_only_whole_values_are_parsed(spark):
    json_pages.allow_repeated_keys(spark)
    df = spark.createDataFrame([(b,) for b in [*BODIES, None]], "body string").select(
        "body", json_pages.parsed(F.col("body")).alias("v"))
    found = {r.body: r.kind for r in df.select("body", F.schema_of_variant("v").alias("kind")).collect()}
    assert {b: k and k[:len(BODIES[b] or k)] for b, k in found.items() if b is not None} == BODIES
    assert found[None] is None
    assert df.where("body like '%\"a\": 2%'").select(F.try_variant_get("v", "$.a", "int")).first()[0] == 2


def test_blank_lines_are_empty(spark):
    lines = [(i, "d/x.jsonl.gz", i, p, None) for i, p in enumerate([" \t\r", "", "{", '{"a": 1} x', '{"a": 1}'])]
    df = spark.createDataFrame(lines, "line_id int, file_path string, line_no int, payload string, landed_at timestamp")
    found = listings.quarantine_rows(listings.parsed_lines(df)).orderBy("line_id").collect()
    assert [r.reason for r in found] == ["empty", "empty", "malformed", "malformed"]
