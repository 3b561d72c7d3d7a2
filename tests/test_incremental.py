"""Bookmarks replayed declaratively equal a load-by-load loop."""

import datetime as dt
import random

from pyspark.sql import functions as F

from nestload.operators import incremental

INITIAL = dt.datetime(2026, 1, 1)


def brute_force(rows):
    bookmarks, kept = {}, []
    for load in sorted({r[1] for r in rows}):
        batch = [r for r in rows if r[1] == load]
        new = dict(bookmarks)
        for scope in {r[0] for r in batch}:
            b = bookmarks.get(scope, INITIAL)
            keep = [r for r in batch if r[0] == scope and r[2] >= b]
            kept.extend(keep)
            if keep:
                new[scope] = max([b] + [r[2] for r in keep])
        bookmarks = new
    return bookmarks, kept


def test_bookmarks_match_loop(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        scope = rnd.choice("abc")
        load = rnd.randint(1, 12)
        ts = INITIAL + dt.timedelta(hours=rnd.randint(-48, 300))
        if i % 17 == 0:
            ts = INITIAL  # ties with the initial cursor are kept
        rows.append((scope, load, ts))
    df = spark.createDataFrame(rows, "scope string, load int, ts timestamp")
    want_bm, want_kept = brute_force(rows)
    marked = incremental.with_bookmarks(df, ["scope"], "load", F.col("ts"), F.lit(INITIAL))
    got_kept = sorted((r.scope, r.load, r.ts) for r in marked.filter("_kept").collect())
    assert got_kept == sorted(want_kept)
    final = {r.scope: r.bookmark for r in
             incremental.final_bookmarks(df, ["scope"], "load", F.col("ts"), F.lit(INITIAL)).collect()}
    assert final == want_bm
