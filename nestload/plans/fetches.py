"""Fetch jobs: requests sent from the executors, raw responses kept before anything parses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.session import new_run_dir, read_table
from nestload.sinks import files
from nestload.sources import http


def recorded_requests(exchanges: DataFrame) -> DataFrame:
    """One row per request, with the answers to the tries that its policy can make, in `answers`."""
    most = F.coalesce(*[F.when(F.col("retry_policy") == name, policy.attempts) for name, policy in http.POLICIES.items()],
                      F.lit(http.FIXED.attempts))
    return (exchanges.where(F.col("attempt").between(1, most)).groupBy("request_id", "request_url", "retry_policy")
            .agg(F.collect_list(F.struct("attempt", "status", "body")).alias("answers")))


def replay_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded request again and keep the last answer to each in a raw table, one partition per host.

    It goes through the same fetch as live requests, so it shows what a retry policy would have
    made of the recorded failures: how many tries it took and which answer was kept.
    """
    requests = recorded_requests(read_table(spark, data_dir, "http_exchanges"))
    fetched = http.fetch(requests, "request_url", "retry_policy", partitions=None, answers_col="answers").withColumn(
        "host", F.try_parse_url("request_url", F.lit("HOST")))
    path = f"{new_run_dir(spark, 'fetches')}/raw/responses"
    files.archive_raw(fetched, path, "host")
    return spark.read.schema(fetched.schema).parquet(path).drop("fetched_at")


# A null status is no response, whatever body was kept. The first success within the policy's tries ends a fetch; without one, its last try does.
REPLAY_EXCHANGES_SQL = """
WITH tries AS (SELECT *, CASE retry_policy WHEN 'backoff' THEN 3 ELSE 2 END AS most FROM http_exchanges),
ended AS (SELECT request_id, any_value(request_url) AS request_url, any_value(retry_policy) AS retry_policy,
                 coalesce(min(attempt) FILTER (WHERE status BETWEEN 200 AND 399 AND attempt <= most), any_value(most)) AS attempts
          FROM tries GROUP BY request_id)
SELECT e.request_id, e.request_url, e.retry_policy, t.status,
       CASE WHEN t.status IS NOT NULL THEN t.body END AS body, CAST(e.attempts AS INTEGER) AS attempts,
       CASE WHEN t.status IS NULL THEN 'ConnectionError: no response' END AS error,
       regexp_extract(e.request_url, '://([^/?#]+)', 1) AS host
FROM ended e LEFT JOIN http_exchanges t ON t.request_id = e.request_id AND t.attempt = e.attempts
"""
