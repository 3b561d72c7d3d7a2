"""Row ids, composite keys and payload hashes.

Row ids are content-derived SHA-256 hashes, so a root table and its child tables, computed
in separate Spark jobs, always agree on the ids that link them. Each part is written with
its length in front, so different part lists never give the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _part(c) -> Column:
    # Length-prefixed text, so no separator or escaping is needed; null has its own marker.
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def hash_id(*parts) -> Column:
    """SHA-256 hex of the parts, null-safe and unambiguous."""
    return F.sha2(F.concat_ws("|", *[_part(p) for p in parts]), 256)


def merged_root_id(table: str, *key: Column) -> Column:
    """Id of a root row of a merged table: the table name and its primary key."""
    return hash_id(F.lit(table), *key)


def appended_root_id(table: str, load_id: Column, *position: Column) -> Column:
    """Id of a root row of an appended or replaced table: load and source position."""
    return hash_id(F.lit(table), load_id, *position)


def child_id(parent_id: Column, table: str, index: Column) -> Column:
    """Id of a child row: its parent's id, its table and its list index."""
    return hash_id(parent_id, F.lit(table), index)


def composite_key(*parts: Column) -> Column:
    """`a_b_c` with `None` written for a missing part."""
    return F.concat_ws("_", *[F.coalesce(p.cast("string"), F.lit("None")) for p in parts])


def payload_hash(c: Column) -> Column:
    """Hash of a whole payload, used as the last tie-breaker between identical versions."""
    return F.xxhash64(c)
