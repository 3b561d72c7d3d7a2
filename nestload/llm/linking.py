"""Shared steps of the similarity joins: split groups, connect links, name classes.

Both joins work on distinct items (a 64-bit signature stands for equal rows), so thousands of
copies cost one comparison. What they find comes here as rows (sig, root, links).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestload.session import cut_lineage, small_side, stored


def in_block_pairs(items: DataFrame, group: list[str], weight: Column, limit: int) -> DataFrame:
    """Split groups whose weights exceed `limit` into blocks that are compared pair by pair.

    Adds `block` (the item's own) and `left_block` <= `right_block` (the pair a row is for).
    Every two items of a group meet in exactly one pair, so a group of any size is complete
    while a task holds two blocks at most. Small groups are one block. Rows are dealt by pair:
    a partitioning by group alone, which the join may leave, would put all its pairs in one task.
    """
    sizes = stored(items.groupBy(*group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
                   .where("blocks > 1"), "group-blocks")      # few rows: joined without a shuffle of items
    known = items.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    known = known.withColumn("block", F.pmod(F.xxhash64("sig"), F.col("blocks")).cast("int"))
    return (known.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left_block", F.least("block", "other"))
            .withColumn("right_block", F.greatest("block", "other")).drop("other", "blocks")
            .repartition(*group, "left_block", "right_block"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of `edges` (a, b) that is not the smallest of its component.

    Alternates two steps until every node points to its root: neighbours larger than a node move to its
    smallest neighbour, then smaller ones do. The number of rounds grows with the logarithm
    of the number of nodes, and no task holds a component.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a root or is a root."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .where("down > 1 or (down = 1 and up = 1)").isEmpty())


def classes(items: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """Add `component_id` and `n_links` to every row of `items` (`id_column`, sig, ...).

    `found` has (sig, root, links): an item of the same component, and how many rows with
    other signatures link to it. Rows with equal signatures link to each other. A null
    signature links with nothing. `component_id` is the smallest id of the component; it is
    null only if no row of the component has an id.
    """
    found = cut_lineage(found)
    roots = components(found.select(F.col("sig").alias("a"), F.col("root").alias("b")))
    copies = items.where("sig is not null").groupBy("sig").agg(F.count("*").alias("copies"), F.min(id_column).alias("low"))
    linked = found.groupBy("sig").agg(F.sum("links").alias("links"))
    named = (copies.join(linked, "sig", "left").join(roots, F.col("sig") == F.col("node"), "left")
             .where("copies > 1 or links is not null")
             .select("sig", F.coalesce("root", "sig").alias("root"), "low",
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    named = cut_lineage(named)
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    of_sig = cut_lineage(named.join(lowest, "root").select("sig", "component_id", "n_links"))
    return (items.join(small_side(of_sig, 24), "sig", "left")
            .withColumn("component_id", F.when(F.col("n_links").isNull(), F.col(id_column)).otherwise(F.col("component_id")))
            .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long"))))
