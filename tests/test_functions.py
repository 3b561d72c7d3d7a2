import datetime as dt

from pyspark.sql import functions as F

from nestload.functions import dates, keys, names


def test_snake_case_and_paths():
    assert names.snake_case("US_NY.GDP.MKTP.CD") == "us_ny_gdp_mktp_cd"
    assert names.join_path(["reactions", "+1"]) == "reactions__x1"
    assert names.join_path(["reactions", "-1"]) == "reactions___1"
    assert names.snake_case("ratingAverage") == "rating_average"
    assert names.snake_case("HTMLParser") == "html_parser"


def test_shorten_keeps_head_tag_tail():
    full = names.join_path(["performed_via_github_app", "permissions", "pull_requests_comment_only_reviews"])
    short = names.shorten(full)
    assert len(short) == 63
    assert short.startswith("performed_via_github_app__per")
    assert short.endswith("equests_comment_only_reviews")
    assert names.shorten("short") == "short"


def test_check_unique_raises_on_collision():
    names.check_unique([("a.b", "t", "a__b"), ("a.b", "t", "a__b")])
    try:
        names.check_unique([("a.b", "t", "a__b"), ("a__b", "t", "a__b")])
    except names.NameCollision:
        pass
    else:
        raise AssertionError("expected a collision")


def test_shift_dates_examples(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 30), 2, 0, 1, 0), (dt.date(2024, 2, 29), 0, 0, 1, 1),
                                (dt.date(2026, 1, 31), 0, 0, 1, 0)], "d date, days int, weeks int, months int, years int")
    out = df.select(dates.shift_date(F.col("d"), F.col("days"), F.col("weeks"), F.col("months"), F.col("years"))
                    .alias("s")).collect()
    assert [r.s for r in out] == [dt.date(2026, 3, 1), dt.date(2025, 3, 29), dt.date(2026, 2, 28)]


def test_date_range_label(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 17), 180)], "as_of date, n int")
    assert df.select(dates.date_range_label(F.col("as_of"), F.col("n"))).first()[0] == "2025-07-21 2026-01-17"


def test_stamps_are_utc_in_any_session(spark):
    # 02:30 on this day does not exist in New York, whose clocks skip it.
    df = spark.createDataFrame([(1772937005,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = df.select(dates.run_date(F.col("t")), dates.stamp14(F.col("t")), dates.file_stamp(F.col("t"))).first()
            assert tuple(row) == ("2026-03-08", "20260308023005", "20260308_023005")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_datetime_text_rule(spark):
    texts = ["2026-01-05T10:00:00Z", "2026-01-01 01:03:34.497952", "2026-01-01T01:03:34+00:00", "2026-01-05", "2020",
             "Jan 5, 2026"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.is_datetime_text(F.col("t"))).collect()]
    assert got == [True, True, True, False, False, False]


def test_composite_key_and_ids(spark):
    df = spark.createDataFrame([("SP.POP", "US", None), ("a|b", "c", "d"), ("a", "b|c", "d")], "a string, b string, c string")
    rows = df.select(keys.composite_key(F.col("a"), F.col("b"), F.col("c")).alias("k"),
                     keys.hash_id(F.col("a"), F.col("b"), F.col("c")).alias("h")).collect()
    assert rows[0].k == "SP.POP_US_None"
    assert len({r.h for r in rows}) == 3
    null_vs_text = spark.createDataFrame([(None,), ("-",), ("",)], "a string").select(keys.hash_id(F.col("a"))).collect()
    assert len({r[0] for r in null_vs_text}) == 3
