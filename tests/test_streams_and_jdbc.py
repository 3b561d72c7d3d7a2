"""Streaming restarts, JDBC loads and fetching, on small inputs built here."""

import os
import shutil

from pyspark.sql import functions as F

from nestload.plans import issues
from nestload.sources import http
from nestload.streaming import issues_stream, listings_stream


def test_issue_stream_batches_and_restart(spark, tiny, tmp_path):
    # Split the archive into three files so the stream sees three micro-batches.
    src = spark.read.parquet(os.path.join(tiny, "issue_records.parquet"))
    land = tmp_path / "land"
    land.mkdir()
    parts = [src.filter(F.col("job_run_id") % 3 == i) for i in range(3)]
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        f = [x for x in os.listdir(tmp_path / f"part{i}") if x.endswith(".parquet")][0]
        shutil.copy(tmp_path / f"part{i}" / f, land / f"issue_records_{i}.parquet")
    root = str(tmp_path / "run")
    issues_stream.ingest(spark, str(land), root)
    parts[2].coalesce(1).write.parquet(str(tmp_path / "part2"))
    f = [x for x in os.listdir(tmp_path / "part2") if x.endswith(".parquet")][0]
    shutil.copy(tmp_path / "part2" / f, land / "issue_records_2.parquet")
    wh = issues_stream.ingest(spark, str(land), root)  # resumes with the new file only
    wh = issues_stream.ingest(spark, str(land), root)  # nothing new
    assert wh.ledger().count() == 3
    got = issues_stream.current(wh).select("id", "updated_at", "fetched_at")
    want = issues.full_refresh(spark, tiny).select("id", "updated_at", "fetched_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_read_tables_of_part_files(spark, tiny, tmp_path):
    for table in ("issue_records", "listing_lines"):
        spark.read.parquet(f"{tiny}/{table}.parquet").repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    for stream in (issues_stream, listings_stream):
        got, want = (stream.stream_ingest(spark, str(d)).select("id", "updated_at") for d in (tmp_path, tiny))
        assert got.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_listing_batches_without_records_ids_or_values(spark, tmp_path):
    # Made-up lines, a file and so a micro-batch each: the first and third hold no record, others no id or only nulls.
    payloads = ["cut off {", '{"id": "a", "n": [null]}', "", '{"id": "a", "n": [1, 2]}', '{"n": [null]}', '{"id": "b", "n": [3]}']
    rows = [(i, "cars/x.jsonl.gz", i, p) for i, p in enumerate(payloads)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, payload string").selectExpr(
        "line_id", "file_path", "line_no", "timestamp_seconds(line_id) AS landed_at", "payload")
    for i in range(len(rows)):
        folder = tmp_path / f"listing_lines_{i}.parquet"
        lines.where(F.col("line_id") == i).coalesce(1).write.parquet(str(folder))
        for f in folder.glob("*.parquet"):
            os.utime(f, (1e9 + i, 1e9 + i))     # files are read in the order of their times
    wh = listings_stream.ingest(spark, str(tmp_path))
    assert wh.ledger().count() == len(rows) and wh.appended("listedcars_quarantine").count() == 2
    assert {(r.id, r.line_id) for r in listings_stream.L.current(wh).collect()} == {("a", 3), (None, 4), ("b", 5)}
    assert sorted(r.value for r in wh.appended("listedcars__n").where("value is not null").collect()) == [1, 2, 3]


class FakeTransport:
    """Made-up responses for the test: fails twice with 502, then answers."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout):
        n = self.calls.get(url, 0) + 1
        self.calls[url] = n
        if "down" in url:
            raise ConnectionError("no route")
        return (200, "[]") if n >= 3 else (502, "bad gateway")


def no_sleep(_seconds):
    return None


def test_fetch_with_backoff_and_fixed_policies(spark):
    reqs = spark.createDataFrame([("https://api.example.test/a",), ("https://down.example.test/b",)], "url string")
    rows = {r.url: r for r in http.fetch(reqs, "url", http.BACKOFF, FakeTransport(), partitions=2,
                                         sleep=no_sleep).collect()}
    assert rows["https://api.example.test/a"].status == 200 and rows["https://api.example.test/a"].attempts == 3
    assert rows["https://down.example.test/b"].status is None and "no route" in rows["https://down.example.test/b"].error
    fixed = {r.url: r for r in http.fetch(reqs, "url", http.FIXED, FakeTransport(), partitions=1,
                                          sleep=no_sleep).collect()}
    assert fixed["https://api.example.test/a"].status == 502 and fixed["https://api.example.test/a"].attempts == 2
    waits = []
    http.fetch_one("https://api.example.test/a", FakeTransport(), http.BACKOFF, 30, waits.append)
    assert waits == [5, 10]


def test_recorded_answers_follow_each_requests_policy(spark):
    big = (1 << 53) + 1
    rows = [(big, "fixed", [(1, 503, "busy"), (2, 204, ""), (3, 200, "late")]), (None, "backoff", [(1, 429, "wait"), (3, 200, "[]")]),
            (3, "unheard", [(1, 404, "gone"), (2, 404, "still gone"), (3, 200, "late")]), (4, "backoff", None)]
    requests = spark.createDataFrame(rows, "id bigint, rule string, answers array<struct<attempt int, status int, body string>>")
    got = http.fetch(requests.selectExpr("*", "'https://api.example.test' as url"), "url", "rule", answers_col="answers").collect()
    assert {(r.id, r.status, r.body, r.attempts, r.error) for r in got} == {
        (big, 204, "", 2, None), (None, 200, "[]", 3, None), (3, 404, "still gone", 2, None),
        (4, None, None, 3, "ConnectionError: no response")}


class PagedApi:
    """Made-up API: `n` records served `per_page` at a time as JSON arrays, or as XML pages."""

    def __init__(self, n, per_page):
        self.n, self.per_page = n, per_page

    def __call__(self, url, timeout):
        page = int(url.rsplit("page=", 1)[1])
        lo = (page - 1) * self.per_page
        if "xml" in url:
            pages = -(-self.n // self.per_page)
            recs = "".join("<wb:data><wb:value>1</wb:value></wb:data>" for _ in range(lo, min(self.n, lo + self.per_page)))
            return 200, f'<wb:data page="{page}" pages="{pages}">{recs}</wb:data>'
        return 200, "[" + ",".join(str(i) for i in range(lo, min(self.n, lo + self.per_page))) + "]"


def test_open_pages_stop_rules(spark):
    reqs = spark.createDataFrame([("short", "https://api.example.test/a?page={page}", 2, None),
                                  ("empty", "https://api.example.test/b?page={page}", 2, None),
                                  ("capped", "https://api.example.test/c?page={page}", 2, 3)],
                                 "name string, url string, per_page int, cap int")
    apis = {"short": PagedApi(5, 2), "empty": PagedApi(4, 2), "capped": PagedApi(10, 2)}

    def transport(url, timeout):
        key = {"a": "short", "b": "empty", "c": "capped"}[url.split("/")[-1][0]]
        return apis[key](url, timeout)

    pages = http.open_pages(reqs, "url", "per_page", http.FIXED, transport, partitions=2, cap_col="cap",
                            sleep=no_sleep).groupBy("name").count().collect()
    assert {r.name: r["count"] for r in pages} == {"short": 3, "empty": 3, "capped": 2}


def test_counted_pages_second_round(spark):
    reqs = spark.createDataFrame([("s", "https://data.example.test/xml?page={page}")], "name string, url string")
    got = http.counted_pages(reqs, "url", http.FIXED, PagedApi(5, 2), partitions=2, sleep=no_sleep)
    assert sorted(r.page for r in got.collect()) == [1, 2, 3]
