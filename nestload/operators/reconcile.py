"""Compare two versions of a keyed table and read only the parts that differ.

Keys are dealt over ranges of their hash. A snapshot keeps its rows in the order of the ranges,
so that Spark skips the parts of a file that hold others, and has a digest for every range and
for every group of ranges above it. Two snapshots are
compared from the top: only where the digests of a group differ are those below it looked
at, and only the rows of ranges that differ are read and joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges are numbered by the first LEVELS * BITS bits of the key's hash.
LEVELS, BITS = 3, 4
RANGE = "_range"


@dataclass(frozen=True)
class Snapshot:
    """Rows by key range, and their digests: level, range, digest, n_rows."""

    rows: DataFrame
    digests: DataFrame


def snapshot(df: DataFrame, path: str, key: list, version: list) -> Snapshot:
    """Write `df` below `path` by key range. Rows with equal `version` columns count as equal."""
    number = F.shiftrightunsigned(F.xxhash64(*key), 64 - LEVELS * BITS).cast("int")
    df = df.withColumn(RANGE, number)
    df.repartitionByRange(RANGE).sortWithinPartitions(RANGE).write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    leaf = rows.groupBy(F.col(RANGE).alias("range")).agg(
        F.bit_xor(F.xxhash64(*key, *version)).alias("digest"), F.count(F.lit(1)).alias("n_rows")).persist()
    digests = None
    for level in range(LEVELS + 1):
        of_level = (leaf.groupBy(F.shiftrightunsigned("range", (LEVELS - level) * BITS).alias("range"))
                    .agg(F.bit_xor("digest").alias("digest"), F.sum("n_rows").alias("n_rows"))
                    .select(F.lit(level).alias("level"), "range", "digest", "n_rows"))
        digests = of_level if digests is None else digests.unionByName(of_level)
    return Snapshot(rows, digests)


def differing_ranges(old: Snapshot, new: Snapshot) -> list[int]:
    """Numbers of the lowest ranges whose rows differ; at most 16 to the power LEVELS."""
    above = [0]
    for level in range(LEVELS + 1):
        sides = [s.digests.where((F.col("level") == level) & F.shiftrightunsigned("range", BITS if level else 0).isin(above))
                 .select("range", F.struct("digest", "n_rows").alias(side)) for s, side in ((old, "old"), (new, "new"))]
        above = [r[0] for r in sides[0].join(sides[1], "range", "full").where("not old <=> new").select("range").collect()]
        if not above:
            break
    return above


def differences(old: Snapshot, new: Snapshot, key: list, version: list) -> DataFrame:
    """Keys whose rows differ, as `change` ('new', 'changed' or 'vanished') with structs `old` and `new`.

    There are at most 16 to the power LEVELS ranges, whatever the size of the tables.
    """
    ranges = differing_ranges(old, new)
    sides = [s.rows.where(F.col(RANGE).isin(ranges)).select(RANGE, *key, F.struct(*version).alias(side)) for s, side in ((old, "old"), (new, "new"))]
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "vanished")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return sides[0].join(sides[1], [RANGE, *key], "full").withColumn("change", change).where("change is not null")
