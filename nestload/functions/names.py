"""Table and column naming: snake case, path joining and shortening of long names.

Names are computed at plan time from schema paths (plain Python), or as column
expressions when a table name is data, as when routing rows to tables by run parameters.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = "__"
MAX_NAME_LENGTH = 63
# A shortened name keeps this many characters of the head and of the tail around a tag.
SHORT_HEAD = 29
SHORT_TAG = 6
SHORT_TAIL = 28

_CAMEL_1 = re.compile(r"([A-Z]+)([A-Z][a-z])")
_CAMEL_2 = re.compile(r"([a-z0-9])([A-Z])")
_OTHER = re.compile(r"[^a-z0-9_]")


def snake_case(name: str) -> str:
    """Split camel case with '_', lower-case, write '+' as 'x' and other symbols as '_'."""
    s = _CAMEL_2.sub(r"\1_\2", _CAMEL_1.sub(r"\1_\2", name))
    s = s.lower().replace("+", "x")
    return _OTHER.sub("_", s)


def shorten(name: str) -> str:
    """Cut a name longer than 63 characters to head + 6 hex digits of its SHA-256 + tail."""
    if len(name) <= MAX_NAME_LENGTH:
        return name
    tag = hashlib.sha256(name.encode("utf-8")).hexdigest()[:SHORT_TAG]
    return name[:SHORT_HEAD] + tag + name[-SHORT_TAIL:]


def join_path(parts) -> str:
    """Normalize each key of a path and join them with '__', shortening the result."""
    return shorten(PATH_SEPARATOR.join(snake_case(p) for p in parts))


def child_table_name(parent_table: str, parts) -> str:
    """Name of the child table holding the elements of the array at `parts`."""
    return shorten(parent_table + PATH_SEPARATOR + PATH_SEPARATOR.join(snake_case(p) for p in parts))


def snake_case_col(c: Column) -> Column:
    """Column form of `snake_case` for names that are data."""
    s = F.regexp_replace(F.regexp_replace(c, r"([A-Z]+)([A-Z][a-z])", "$1_$2"), r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(F.lower(s), r"\+", "x")
    return F.regexp_replace(s, r"[^a-z0-9_]", "_")


def route_table_col(*parts: Column) -> Column:
    """Destination table named from run parameters, such as `<country>_<indicator>`."""
    return F.lower(F.regexp_replace(F.concat_ws("_", *parts), r"\.", "_"))


class NameCollision(ValueError):
    """Two different field paths normalize to the same table or column name."""


def check_unique(pairs) -> None:
    """Raise `NameCollision` when different paths map to one (table, column) name."""
    seen: dict[tuple[str, str], str] = {}
    for path, table, column in pairs:
        key = (table, column)
        if key in seen and seen[key] != path:
            raise NameCollision(f"{seen[key]!r} and {path!r} both map to {table}.{column}")
        seen[key] = path
