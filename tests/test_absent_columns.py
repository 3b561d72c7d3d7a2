"""Reports and loads on records, made up for the tests, that lack optional fields or bring clashing ones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nestload.functions.names import NameCollision
from nestload.operators.normalize import normalize
from nestload.plans import  issues, listings

AT = dt.datetime(2026, 1, 5)


def test_reports_on_issues_without_milestones_or_closing_times(spark, tiny, tmp_path):
    source = spark.read.parquet(os.path.join(tiny, "issue_records.parquet"))
    source.where("milestone is null and pull_request is null and closed_at is null").limit(20).write.parquet(
        str(tmp_path / "issue_records.parquet"))
    summary = issues.repo_issue_summary(spark, str(tmp_path)).agg(F.sum("n_with_milestone"), F.sum("n_pull_requests"), F.sum("n_issues")).first()
    assert summary[0] == summary[1] == 0 and summary[2] > 0
    assert issues.close_time_percentiles(spark, str(tmp_path)).count() == 0
    assert issues.full_refresh(spark, str(tmp_path)).where("closed_at is not null").count() == 0


def test_listings_without_prices(spark, tmp_path):
    spark.createDataFrame([(1, "a.jsonl.gz", 1, AT, '{"id": "x", "status": "ACTIVE", "make": {"label": "M"}}')],
                          "line_id bigint, file_path string, line_no int, landed_at timestamp, payload string").write.parquet(
        str(tmp_path / "listing_lines.parquet"))
    assert [tuple(r) for r in listings.price_by_make(spark, str(tmp_path)).collect()] == [("M", 1, None, None, None)]


def test_fields_that_give_one_column_name_are_an_error(spark):
    df = spark.createDataFrame([(1, ("x", "y"))], "id int, s struct<aB:string,a_b:string>")
    with pytest.raises(NameCollision):
        normalize(df, "t", F.lit("r"))
