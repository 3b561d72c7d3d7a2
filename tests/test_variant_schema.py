"""Type inference and conformance over drifting JSON records."""

import datetime as dt

from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators import variant_schema as vs
from nestload.operators.normalize import normalize

# Made-up listing lines, in landing order, with drifting types.
LINES = [
    '{"id": "a", "seller": {"rating_average": 5}, "fuel": 6.5, "sold_at": null, "reg": "2020-05-01", '
    '"mileage": 10, "p": {"pct": [10, 20]}, "images": [{"id": 1}, {"id": 2}]}',
    '{"id": "b", "seller": {"rating_average": 4.5}, "fuel": 7, "sold_at": null, "reg": "2021-01-01", '
    '"mileage": "12", "p": {"pct": []}, "images": []}',
    '{"id": "c", "seller": {"rating_average": 4.0}, "fuel": 5, "sold_at": "2026-02-01T10:00:00Z", '
    '"reg": "2022-01-01", "mileage": 11, "p": null}',
]


def _records(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "n int, payload string")
    return df.select("n", F.parse_json("payload").alias("rec"))


def test_types_follow_first_value(spark):
    recs = _records(spark)
    schema = vs.discover(recs, "rec", F.struct("n"), "cars")
    cols = {(t.name, c.column): c for t, c in schema.column_rows()}
    assert cols[("cars", "seller__rating_average")].data_type == "bigint"
    assert cols[("cars", "seller__rating_average")].variants == ["double"]
    assert cols[("cars", "fuel")].data_type == "double" and cols[("cars", "fuel")].variants == []
    assert cols[("cars", "sold_at")].data_type == "timestamp"
    assert cols[("cars", "reg")].data_type == "string"
    assert cols[("cars", "mileage")].data_type == "bigint" and cols[("cars", "mileage")].variants == []
    assert cols[("cars__p__pct", "value")].data_type == "bigint"
    assert schema.tables["cars__images"].n_rows == 2


def test_conformed_values(spark):
    recs = _records(spark)
    schema = vs.discover(recs, "rec", F.struct("n"), "cars")
    typed = vs.to_struct(recs, "rec", schema, ["n"])
    fields = [c for c in typed.columns if c != "n"]
    norm = normalize(typed, "cars", keys.merged_root_id("cars", F.col("id")), carry=("n",), record_columns=fields)
    root = {r.n: r for r in norm["cars"].collect()}
    assert (root[0].seller__rating_average, root[0].seller__rating_average__v_double) == (5, None)
    assert (root[1].seller__rating_average, root[1].seller__rating_average__v_double) == (None, 4.5)
    assert root[2].seller__rating_average == 4
    assert [root[i].fuel for i in range(3)] == [6.5, 7.0, 5.0]
    assert root[1].mileage == 12
    assert root[2].sold_at == dt.datetime(2026, 2, 1, 10, 0)
    pct = sorted((r._sys_list_idx, r.value) for r in norm["cars__p__pct"].collect())
    assert pct == [(0, 10), (1, 20)]
    assert norm["cars__images"].count() == 2


def test_shape_changes_feed_column_subcolumns_and_table(spark):
    # Made-up records: `f` is a scalar, then an object, then an array.
    lines = ['{"id": 1, "f": 5}', '{"id": 2, "f": {"a": "x"}}', '{"id": 3, "f": [{"b": true}]}']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, payload string")
    recs = df.select("n", F.parse_json("payload").alias("rec"))
    schema = vs.discover(recs, "rec", F.struct("n"), "t")
    typed = vs.to_struct(recs, "rec", schema, ["n"])
    norm = normalize(typed, "t", keys.merged_root_id("t", F.col("id")), carry=("n",),
                     record_columns=[c for c in typed.columns if c != "n"])
    root = {r.n: r.asDict() for r in norm["t"].collect()}
    assert root[0]["f__v_bigint"] == 5 and root[1]["f__a"] == "x"
    assert [r.b for r in norm["t__f"].collect()] == [True]


def test_no_value_is_lost_to_range_calendar_or_names(spark):
    """Made-up records: each later value misfits the column that the first one opened."""
    deep = '{"a":' * 12 + "7" + "}" * 12
    rows = [(1, '{"n": 1, "t": "2026-01-02T00:00:00Z", "xs": [1, 2], "driver\'s": "x", "d": %s}' % deep),
            (2, '{"n": 99999999999999999999, "t": "2026-02-30T00:00:00Z", "xs": [4.5, "x"]}'),
            (3, '{"n": "99999999999999999999"}')]
    records = spark.createDataFrame(rows, "id int, body string").selectExpr("id", "parse_json(body) as v")
    schema = vs.discover(records, "v", F.col("id"), "r")
    out = {r["id"]: r for r in vs.to_struct(records, "v", schema, ["id"]).collect()}
    assert out[1]["n"] == 1 and out[1]["driver's"] == "x"
    assert out[2]["n__v_string"] == out[3]["n__v_string"] == "99999999999999999999"
    assert out[2]["t"] is None and out[2]["t__v_string"] == "2026-02-30T00:00:00Z"
    assert [x["value"] for x in out[1]["xs"]] == [1, 2]
    assert (out[2]["xs"][0]["value__v_double"], out[2]["xs"][1]["value__v_string"]) == (4.5, "x")
    inner = out[1]["d"]
    for _ in range(12):
        inner = inner["a"]
    assert inner == 7


def _conformed(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "n int, payload string").select("n", F.parse_json("payload").alias("rec"))
    schema = vs.discover(df, "rec", F.struct("n"), "t")
    return [r.asDict(recursive=True) for r in vs.to_struct(df, "rec", schema, ["n"]).orderBy("n").collect()], schema


def test_values_that_a_column_would_change_go_to_variant_columns(spark):
    rows, schema = _conformed(spark, [
        '{"i": 1, "d": 0.5}', '{"i": 1e20, "d": 9007199254740993}', '{"i": 3.0, "d": "1e999"}', '{"i": "7", "d": 9007199254740992}',
        '{"i": 4.5, "d": "2.5"}', '{"i": null, "d": "9007199254740993"}'])
    assert [r["i"] for r in rows] == [1, None, 3, 7, None, None]
    assert [r["i__v_double"] for r in rows] == [None, 1e20, None, None, 4.5, None]
    assert [r["d"] for r in rows] == [0.5, None, None, 9007199254740992.0, 2.5, None]
    assert [r["d__v_bigint"] for r in rows] == [None, 9007199254740993, None, None, None, None]
    assert [r["d__v_string"] for r in rows] == [None, None, "1e999", None, None, "9007199254740993"]
    i, d = schema.tables["t"].columns[("i",)], schema.tables["t"].columns[("d",)]
    assert (i.n_values, i.n_nulls, i.variant_counts) == (3, 3, {"double": 2})
    assert (d.n_values, d.variant_counts, d.variant_first["string"]) == (3, {"bigint": 1, "string": 2}, ((2,), (0,)))


def test_arrays_of_arrays_and_mixed_elements_keep_every_element(spark):
    rows, schema = _conformed(spark, ['{"w": [[1, 2], [], [3]]}', '{"w": [{"k": "x"}, 5, [4.5]], "z": [], "o": null}', '{"o": {"p": 1}}'])
    assert [e["list"] for e in rows[0]["w"]] == [[{"value": 1, "value__v_double": None}, {"value": 2, "value__v_double": None}], [],
                                                [{"value": 3, "value__v_double": None}]]
    assert [(e["k"], e["value"]) for e in rows[1]["w"]] == [("x", None), (None, 5), (None, None)]
    assert rows[1]["w"][2]["list"] == [{"value": None, "value__v_double": 4.5}]
    assert {t: s.n_rows for t, s in schema.tables.items()} == {"t": 3, "t__w": 6, "t__w__list": 4}
    assert schema.tables["t"].columns[("o",)].data_type == "null"


def test_no_records_give_an_empty_root(spark):
    rows, schema = _conformed(spark, [])
    assert rows == [] and list(schema.tables) == ["t"] and schema.tables["t"].n_rows == 0


def test_class_of_a_value_with_its_schema_at_hand(spark):
    """Values at the edges of each class, made up for the test."""
    expected = {
        '"abc"': vs.TEXT, '""': vs.TEXT, '"-"': vs.TEXT, '" +12 "': vs.INT_AS_TEXT, '"9007199254740993"': vs.LONG_AS_TEXT, '".5"': vs.NUMBER_AS_TEXT,
        '"-1e3"': vs.NUMBER_AS_TEXT, '"1e999"': vs.TEXT, '"2026-01-01T00:00:00Z"': vs.MOMENT, '"2026-02-30T00:00:00Z"': vs.TEXT,
        '"2026-01-01"': vs.TEXT, "9007199254740992": vs.INT, "-9007199254740993": vs.LONG, "9223372036854775808": vs.TEXT,
        "1.5": vs.FRACTION, "true": vs.BOOLEAN, "null": vs.NULL, "{}": 0, "[1]": 0}
    values = spark.createDataFrame([(v,) for v in [*expected, None]], "text string").withColumn("v", F.parse_json("text"))
    found = values.select("text", vs.class_of(F.col("v")).alias("alone"),
                          vs.class_of(F.col("v"), F.schema_of_variant("v")).alias("known")).collect()
    for text, alone, known in found:
        assert alone == known == expected.get(text, 0), text
