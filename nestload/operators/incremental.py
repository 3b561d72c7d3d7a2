"""Incremental loading: cursor filters and bookmarks carried from load to load.

A bookmark starts at an initial cursor; a load keeps the rows whose cursor is at or after
the bookmark (ties are kept) and then moves the bookmark to the greatest of its old value and
the kept cursors. Folding that rule over the loads in order gives, for load k, the greatest
of the initial cursor and every cursor value of the loads before k. That lets a whole
history of loads be replayed declaratively: aggregate each (scope, load) to its greatest
cursor, take a running maximum with a window over those few rows, and filter the records
with a join, instead of looping over loads on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestload.session import small_side


def cursor_filter(df: DataFrame, cursor: Column, start: Column) -> DataFrame:
    """Rows changed at or after `start`; compare timestamps, not text."""
    return df.filter(cursor >= start)


def with_bookmarks(records: DataFrame, scope: list, load: str, cursor: Column, initial: Column,
                   saved: DataFrame | None = None) -> DataFrame:
    """Add `_bookmark` (the bookmark in force when the row's load ran) and `_kept`.

    scope: the columns one bookmark belongs to (for example the repository).
    load: the column ordering the loads (for example the run id).
    saved: (scope..., bookmark) left by earlier loads; scopes without one start at `initial`.
    """
    per_load = records.groupBy(*scope, load).agg(F.max(cursor).alias("_load_max"))
    before = Window.partitionBy(*scope).orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    start = initial
    if saved is not None:
        per_load = per_load.join(saved.select(*scope, F.col("bookmark").alias("_saved")), scope, "left")
        start = F.coalesce("_saved", initial)
    per_load = per_load.select(*scope, load, F.greatest(start, F.max("_load_max").over(before)).alias("_bookmark"))
    # Counted first: as long as it is small, the records need not move to join it.
    out = records.join(small_side(per_load.persist(), 64), [*scope, load])
    return out.withColumn("_kept", cursor >= F.col("_bookmark"))


def final_bookmarks(records: DataFrame, scope: list, load: str, cursor: Column, initial: Column) -> DataFrame:
    """Bookmark per scope after all loads, with the loads and rows that were kept."""
    b = with_bookmarks(records.withColumn("_cursor", cursor), scope, load, F.col("_cursor"), initial)
    kept = b.filter("_kept")
    return kept.groupBy(*scope).agg(
        F.greatest(initial, F.max("_cursor")).alias("bookmark"),
        F.countDistinct(load).alias("n_loads"),
        F.count(F.lit(1)).alias("n_kept"),
    )


def lookback_window(day: Column, as_of: Column, days: Column) -> Column:
    """True when `day` lies in the reload window [as_of - days, as_of]."""
    return day.between(F.date_sub(as_of, days.cast("int")), as_of)


def coverage(windows: DataFrame, key: list, start: Column, end: Column, covers: Column) -> DataFrame:
    """How many windows of days cover each day, as spans of equal coverage per `key`.

    Every window opens at `start` and closes after `end`; those where `covers` is false only
    stretch the time looked at. Openings and closings are added up per day before they are put in
    order, so what a key's task sorts is bounded by the calendar, not by the windows.
    Columns: the key, span_start, span_end, n_covering (0 for a gap).
    """
    step = covers.cast("int")
    edges = windows.where(start <= end).select(*key, F.inline(F.array(
        F.struct(start.alias("day"), step.alias("step")), F.struct(F.date_add(end, 1).alias("day"), (-step).alias("step")))))
    days = Window.partitionBy(*key).orderBy("day")
    counted = (edges.groupBy(*key, "day").agg(F.sum("step").alias("step"))
               .withColumn("n_covering", F.sum("step").over(days)))
    turns = (counted.withColumn("_before", F.lag("n_covering").over(days)).withColumn("_next", F.lead("day").over(days))
             .where("_next is null or not _before <=> n_covering"))
    return (turns.withColumn("_next", F.lead("day").over(days)).where("_next is not null")
            .select(*key, F.col("day").alias("span_start"), F.date_sub("_next", 1).alias("span_end"), "n_covering"))
