"""Fetching request rows from HTTP APIs on the executors, with retry policies.

Requests are rows; `fetch` spreads them over `partitions` tasks (which bounds the number of
concurrent connections) and calls the transport for each, retrying by the policy. Each
request yields one response row with its status, body, number of attempts and the last
error, so failures are data instead of exceptions that would kill the whole task. The raw
responses are meant to be archived before anything parses them.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_SCHEMA = "status int, body string, attempts int, error string, fetched_at timestamp"
RESPONSE_TYPES = (pa.int32(), pa.string(), pa.int32(), pa.string(), pa.timestamp("us", "UTC"))
RESPONSES_HELD = 64         # responses that a task holds before it passes them on


@dataclass(frozen=True)
class RetryPolicy:
    """At most `attempts` tries with `waits[i]` seconds before try i+2; `retry_on` limits the statuses retried."""

    attempts: int
    waits: tuple
    retry_on: frozenset | None = None

    def wait_before(self, attempt: int) -> float:
        return self.waits[min(attempt - 2, len(self.waits) - 1)] if attempt >= 2 and self.waits else 0.0


# Two attempts, 60 s apart (issue and indicator APIs); three attempts waiting 5 s, then 10 s (trends).
FIXED = RetryPolicy(attempts=2, waits=(60,))
BACKOFF = RetryPolicy(attempts=3, waits=(5, 10))
POLICIES = {"fixed": FIXED, "backoff": BACKOFF}


class UrllibTransport:
    """GET with the standard library; returns (status, body)."""

    def __init__(self, headers: dict | None = None):
        self.headers = dict(headers or {})

    def __call__(self, url: str, timeout: float):
        import urllib.error
        import urllib.request
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")


def fetch_one(url: str, transport, policy: RetryPolicy, timeout: float, sleep=time.sleep):
    """(status, body, attempts, error) after retrying by `policy`; statuses from 400 on and lost connections are failures."""
    status, body, error = None, None, None
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            sleep(policy.wait_before(attempt))
        try:
            status, body = transport(url, timeout)
            error = None
            if 200 <= status < 400 or (policy.retry_on is not None and status not in policy.retry_on):
                return status, body, attempt, None
        except Exception as e:  # network errors become data
            status, body, error = None, None, f"{type(e).__name__}: {e}"
    return status, body, policy.attempts, error


class Recorded:
    """Answers a request's tries from a recording: a list of (attempt, status, body)."""

    def __init__(self, answers: list[dict] | None):
        self.answers = {a["attempt"]: a for a in answers or []}
        self.tries = 0

    def __call__(self, url: str, timeout: float):
        self.tries += 1
        answer = self.answers.get(self.tries)
        if answer is None or answer["status"] is None:
            raise ConnectionError("no response")
        return answer["status"], answer["body"]


def fetch(requests: DataFrame, url_col: str, policy: RetryPolicy | str, transport=None, timeout: float = 30.0,
          partitions: int | None = 8, sleep=time.sleep, answers_col: str | None = None) -> DataFrame:
    """One response row per request row, fetched on the executors.

    `policy` is one for all requests, or the column that names each request's own (see
    `POLICIES`; other names and null mean `FIXED`). With `answers_col`, an array of recorded
    answers is replayed in place of the server, without waiting, and left out of the result.
    `partitions=None` keeps the tasks that `requests` has.
    """
    transport = transport or UrllibTransport()
    kept = [f for f in requests.schema.fields if f.name != answers_col]
    schema = T.StructType(kept + T.StructType.fromDDL(RESPONSE_SCHEMA).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, RESPONSES_HELD):
                batch = whole.slice(lo, RESPONSES_HELD)
                rows = batch.num_rows
                rules = ([POLICIES.get(name, FIXED) for name in batch.column(policy).to_pylist()]
                         if isinstance(policy, str) else [policy] * rows)
                recordings = batch.column(answers_col).to_pylist() if answers_col else None
                found = []
                for i, url in enumerate(batch.column(url_col).to_pylist()):
                    call, wait = (Recorded(recordings[i]), lambda _: None) if recordings else (transport, sleep)
                    found.append((*fetch_one(url, call, rules[i], timeout, wait), dt.datetime.now(dt.timezone.utc)))
                fetched = [pa.array(values, kind) for values, kind in zip(zip(*found), RESPONSE_TYPES)]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *fetched], names=schema.names)

    return (requests.repartition(partitions) if partitions else requests).mapInArrow(run, schema)


def _with_page(url_template, page):
    from pyspark.sql import functions as F
    return F.replace(url_template, F.lit("{page}"), page.cast("string"))


def counted_pages(requests: DataFrame, url_col: str, policy: RetryPolicy, transport=None, timeout: float = 30.0,
                  partitions: int = 8, sleep=time.sleep) -> DataFrame:
    """Fetch paged XML series whose first page declares how many pages there are.

    `url_col` holds a URL template with `{page}`. Round one fetches page 1 of every request;
    round two fetches every further page its `pages` attribute announces, all in parallel
    (one row per page, spread over `partitions` tasks). The reading rule decides later
    which fetched pages count.
    """
    from pyspark.sql import functions as F

    from nestload.session import cut_lineage

    # Kept, as both the result and round two read it and a page must be fetched once.
    first = cut_lineage(fetch(requests.withColumn("page", F.lit(1)).withColumn("_url", _with_page(F.col(url_col), F.lit(1))),
                              "_url", policy, transport, timeout, partitions, sleep))
    declared = F.regexp_extract(F.col("body"), r"<[A-Za-z_:]*data\b[^>]*\bpages=\"(\d+)\"", 1).try_cast("int")
    more = (first.filter((F.col("status") == 200) & (declared > 1))
            .select(*requests.columns, F.explode(F.sequence(F.lit(2), declared)).alias("page")))
    rest = fetch(more.withColumn("_url", _with_page(F.col(url_col), F.col("page"))), "_url", policy, transport,
                 timeout, partitions, sleep)
    return first.unionByName(rest).drop("_url")


def open_pages(requests: DataFrame, url_col: str, per_page_col: str, policy: RetryPolicy, transport=None,
               timeout: float = 30.0, partitions: int = 8, cap_col: str | None = None, sleep=time.sleep) -> DataFrame:
    """Walk JSON-array pages 1, 2, ... for every request until a page is empty, short or fails.

    The number of pages is unknown in advance, so each request's walk runs in one task; the
    requests themselves are spread over `partitions` tasks. With `cap_col`, a walk stops
    once it has yielded that many records (the exact cap is applied to the records later).
    Returns one row per fetched page.
    """
    import itertools
    import json as _json

    import pandas as pd

    transport = transport or UrllibTransport()
    in_schema = requests.schema.simpleString()[len("struct<"):-1]

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                per_page = int(row[per_page_col])
                cap = row.get(cap_col) if cap_col else None
                seen = 0
                for page in itertools.count(1):
                    url = row[url_col].replace("{page}", str(page))
                    status, body, attempts, error = fetch_one(url, transport, policy, timeout, sleep)
                    fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    out.append({**row, "page": page, "status": status, "body": body, "attempts": attempts,
                                "error": error, "fetched_at": fetched})
                    if status != 200:
                        break
                    try:
                        n = len(_json.loads(body))
                    except (ValueError, TypeError):
                        break
                    seen += n
                    if n == 0 or n < per_page or (cap is not None and not pd.isna(cap) and seen >= int(cap)):
                        break
            res = pd.DataFrame(out, columns=[*pdf.columns, "page", "status", "body", "attempts", "error", "fetched_at"])
            res["status"] = res["status"].astype("Int32")
            yield res

    out_schema = f"{in_schema}, page int, {RESPONSE_SCHEMA}"
    return requests.repartition(partitions).mapInPandas(run, out_schema)
