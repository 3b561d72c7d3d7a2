from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators.normalize import latest_in_place, latest_per_key

SCHEMA = ("id bigint, meta struct<priority: string, `+1`: bigint>, created string, gone string, "
          "lines array<struct<n: int, tags: array<string>>>, nums array<bigint>")
# Made-up records for the test: nested objects, empty and null arrays, arrays in arrays.
ROWS = [
    (1, ("HIGH", 3), "2026-01-02T00:00:00Z", None, [(1, ["a", "b"]), (2, [])], [10, 20]),
    (2, ("LOW", None), "2026-01-03T00:00:00Z", None, [], None),
    (3, None, None, None, None, [5]),
]


def test_latest_per_key_matches_brute_force(spark):
    rows = [(k % 7, v, (v * 37) % 11) for k, v in enumerate(range(200))]
    df = spark.createDataFrame(rows, "k int, v int, w int")
    got = {r.k: (r.v, r.w) for r in latest_per_key(df, ["k"], [F.col("w"), F.col("v")]).collect()}
    want = {}
    for k, v, w in rows:
        if k not in want or (w, v) > (want[k][1], want[k][0]):
            want[k] = (v, w)
    assert got == want


def test_latest_in_place_keeps_wide_rows_where_they_are(spark):
    rows = [(i % 40, i % 3, i, "x" * 50) for i in range(300)] + [(7, 2, 999, "repeat")] * 3 + [(1000, None, 1000, None)]
    df = spark.createDataFrame(rows, "id bigint, version int, n bigint, text string").withColumn("place", F.monotonically_increasing_id())
    order = [F.col("version"), F.col("n")]
    got = latest_in_place(df, ["id"], order, ["id", "place"])
    want = latest_per_key(df, ["id"], order)
    assert sorted(r.n for r in got.collect()) == sorted(r.n for r in want.collect()) and got.where("n = 999").count() == 1
    moved = got.select("text")._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "hashpartitioning" not in moved
