"""Properties of normalization and merge on generated records."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestload.functions import keys
from nestload.operators.normalize import latest_per_key, normalize
from nestload.sinks.warehouse import Warehouse

SCHEMA = "id bigint, v bigint, tags array<struct<name: string>>"
record = st.tuples(st.integers(0, 9), st.integers(0, 5),
                   st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(["a", "B", " c"])), max_size=3)))


def _norm(df):
    return normalize(df, "t", keys.merged_root_id("t", F.col("id")), load_id=F.lit("x"))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, max_size=30))
def test_children_equal_array_lengths_and_ignore_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    one = _norm(df.repartition(1))["t__tags"]
    many = _norm(df.repartition(5))["t__tags"]
    assert one.count() == sum(len(r[2] or []) for r in rows)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=20), st.lists(record, min_size=1, max_size=20))
def test_merge_is_idempotent_and_equals_one_load(spark, tmp_path_factory, first, second):
    def load(wh, rows, load_id, seq):
        df = latest_per_key(spark.createDataFrame(rows, SCHEMA), ["id"], [F.col("v")])
        n = _norm(df)
        wh.write("t", n["t"].withColumn("_sys_load_id", F.lit(load_id)))
        wh.write("t__tags", n["t__tags"].withColumn("_sys_load_id", F.lit(load_id)))
        wh.commit([{"_sys_load_id": load_id, "load_seq": seq}])

    def state(wh):
        roots = wh.merged("t", ["id"])
        return (sorted((r.id, r.v) for r in roots.collect()),
                sorted(r.name for r in wh.children_of("t__tags", roots).collect()))

    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    load(wh, first, "l1", 1)
    load(wh, second, "l2", 2)
    after = state(wh)
    load(wh, second, "l2", 2)
    assert state(wh) == after
    # The same result as keeping, per id, the second batch's row when it has one.
    latest = {}
    for rows in (first, second):
        batch = {}
        for i, v, tags in rows:
            if i not in batch or v > batch[i][0]:
                batch[i] = (v, tags)
        latest.update(batch)
    assert after[0] == sorted((i, v) for i, (v, _t) in latest.items())
