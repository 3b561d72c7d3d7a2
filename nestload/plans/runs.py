"""Runs: parameter sets expanded into request rows, and one history over all API sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.plans import trends
from nestload.session import INITIAL_CURSOR, read_table
from nestload.sources import json_pages as jp
from nestload.sources import xml_pages

# The issue resource's own disposition, used when a parameter set names none.
RESOURCE_DISPOSITION = "merge"


def config_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed request row per parameter set; `per_page` may arrive as number or text."""
    c = read_table(spark, data_dir, "repo_configs")
    v = F.parse_json("params")
    order = Window.orderBy("ordinal", "config_id")
    return c.select(
        "config_id", F.row_number().over(order).cast("bigint").alias("run_order"), "repository",
        jp.integer_field(v, "$.per_page").cast("int").alias("per_page"),
        F.try_variant_get(v, "$.state", "string").alias("state"),
        jp.integer_field(v, "$.max_records").alias("max_records"),
        F.coalesce("disposition", F.lit(RESOURCE_DISPOSITION)).alias("disposition"),
        F.coalesce("initial_since", F.lit(INITIAL_CURSOR)).alias("since"))


def source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and run: attempts, failures, empty answers, records and duration."""
    jp.allow_repeated_keys(spark)
    issues, indicators, responses = (read_table(spark, data_dir, t)
                                     for t in ("issue_pages", "indicator_pages", "trend_responses"))
    attempts = [
        issues.select(F.lit("issues").alias("source"), F.col("job_run_id").alias("run_id"), "status", "fetched_at",
                      F.size(jp.as_array(jp.parsed(F.col("body")))).alias("n")),
        xml_pages.page_facts(indicators, ["job_id", "status", "fetched_at"]).select(
            F.lit("indicators").alias("source"), F.col("job_id").alias("run_id"), "status", "fetched_at",
            F.col("n_records").alias("n")),
        responses.select(F.lit("trends").alias("source"), F.col("job_run_id").alias("run_id"), "status", "fetched_at",
                         F.size(trends.timeline(F.col("body"))).alias("n")),
    ]
    answered = F.coalesce(F.col("status") == 200, F.lit(False))
    found = F.when(answered, F.greatest(F.col("n"), F.lit(0))).otherwise(F.lit(0))
    return (attempts[0].unionByName(attempts[1]).unionByName(attempts[2]).groupBy("source", "run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_if(~answered).alias("n_failed"),
        F.count_if(answered & (found == 0)).alias("n_empty"), F.sum(found).cast("bigint").alias("n_records"),
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at")))


CONFIG_REQUESTS_SQL = """
SELECT config_id, row_number() OVER (ORDER BY ordinal, config_id) AS run_order, repository,
       CAST(json_extract_string(params, '$.per_page') AS INTEGER) AS per_page,
       json_extract_string(params, '$.state') AS state,
       TRY_CAST(json_extract_string(params, '$.max_records') AS BIGINT) AS max_records,
       coalesce(disposition, 'merge') AS disposition, coalesce(initial_since, '2026-01-01T00:00:00Z') AS since
FROM repo_configs
"""

# Counts opening tags of records: right for well-formed pages, where no text holds such a tag.
SOURCE_HISTORY_SQL = r"""
WITH a AS (
  SELECT 'issues' AS source, job_run_id AS run_id, status, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS n
  FROM issue_pages
  UNION ALL
  SELECT 'indicators', job_id, status, fetched_at, greatest(len(regexp_extract_all(body, '<wb:data[ />]|<wb:data>')) - 1, 0)
  FROM indicator_pages
  UNION ALL
  SELECT 'trends', job_run_id, status, fetched_at,
         CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.interest_over_time.timeline_data'), 0) ELSE 0 END
  FROM trend_responses)
SELECT source, run_id, count(*) AS n_attempts, count_if(coalesce(status, 0) <> 200) AS n_failed,
       count_if(status = 200 AND n = 0) AS n_empty,
       CAST(coalesce(sum(n) FILTER (WHERE status = 200), 0) AS BIGINT) AS n_records,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at
FROM a GROUP BY source, run_id
"""
