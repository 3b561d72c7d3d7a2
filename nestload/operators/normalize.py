"""Normalize nested records into a root table and linked child tables.

Objects are flattened into `a__b__c` columns; every array moves to a child table named
`<parent>__<path>`, one row per element, with `_sys_list_idx` (0-based position),
`_sys_parent_id` (the parent row's `_sys_id`) and `_sys_root_id` (the root row's `_sys_id`).
Scalar arrays give a child table with a single `value` column. Arrays inside array elements
give grandchild tables, and so on.

All tables are plain `select` / `posexplode` projections of the same input, so each is a
narrow, pipelined Spark stage: no joins and no shuffles. Ids are content hashes (see
`functions.keys`), so the tables agree on their links even though Spark computes them in
separate jobs. Callers should persist or checkpoint the input when several tables are
written from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestload.functions import keys, names
from nestload.functions.dates import parse_utc_timestamp
from nestload.session import small_side

SYS_ID = "_sys_id"
SYS_LOAD_ID = "_sys_load_id"
SYS_PARENT_ID = "_sys_parent_id"
SYS_ROOT_ID = "_sys_root_id"
SYS_LIST_IDX = "_sys_list_idx"
SYSTEM_PREFIX = "_sys_"


@dataclass
class Hints:
    """Per-path decisions taken by a profile before normalizing.

    Paths are tuples of raw field names; fields inside array elements are addressed by the
    array's path followed by the element field (`("labels", "name")`).
    """

    drop: set = field(default_factory=set)
    timestamps: set = field(default_factory=set)


@dataclass
class Normalized:
    """The tables produced from one batch of records."""

    root_table: str
    tables: dict
    parents: dict

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def child_tables(self) -> list[str]:
        return [t for t in self.tables if t != self.root_table]


def _leaf(c: Column, dtype: T.DataType, path: tuple, hints: Hints) -> Column | None:
    if path in hints.drop or isinstance(dtype, T.NullType):
        return None
    if path in hints.timestamps and isinstance(dtype, T.StringType):
        return parse_utc_timestamp(c)
    return c


def _walk(c: Column, dtype: T.DataType, path: tuple, col_parts: tuple, hints: Hints, cols: list, arrays: list):
    """Collect flattened scalar columns and the arrays found below `c`."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            _walk(c.getField(f.name), f.dataType, path + (f.name,), col_parts + (f.name,), hints, cols, arrays)
    elif isinstance(dtype, T.ArrayType):
        arrays.append((c, dtype.elementType, path, col_parts))
    else:
        out = _leaf(c, dtype, path, hints)
        if out is not None:
            cols.append(out.alias(names.join_path(col_parts)))


def normalize(
    records: DataFrame,
    table: str,
    root_id: Column,
    *,
    load_id: Column | None = None,
    carry: tuple = (),
    hints: Hints | None = None,
    record_columns: list | None = None,
) -> Normalized:
    """Split `records` into the root table `table` and its child tables.

    root_id: expression giving each record's `_sys_id` (see `functions.keys`).
    load_id: expression for `_sys_load_id`, written on every table so loads stay separable.
    carry: columns copied unchanged to every child table (for example a merge order).
    record_columns: the record's fields; all columns of `records` when omitted.
    """
    hints = hints or Hints()
    fields = [f for f in records.schema.fields if record_columns is None or f.name in record_columns]
    base = records.select(
        *[F.col(f"`{f.name}`") for f in fields],
        root_id.alias(SYS_ID),
        (load_id if load_id is not None else F.lit(None).cast("string")).alias(SYS_LOAD_ID),
        *[F.col(c) for c in carry if c not in {f.name for f in fields}],
    )
    cols: list = []
    arrays: list = []
    for f in fields:
        _walk(F.col(f"`{f.name}`"), f.dataType, (f.name,), (f.name,), hints, cols, arrays)
    tables = {table: base.select(*cols, F.col(SYS_LOAD_ID), F.col(SYS_ID), *[F.col(c) for c in carry])}
    parents: dict = {table: None}
    parent_cols = [F.col(SYS_ID).alias("_p"), F.col(SYS_ID).alias(SYS_ROOT_ID), F.col(SYS_LOAD_ID),
                   *[F.col(c) for c in carry]]
    for c, etype, path, col_parts in arrays:
        _unnest(base.select(*parent_cols, c.alias("_arr")), table, etype, path, col_parts, hints, carry,
                tables, parents)
    for name, df in tables.items():
        names.check_unique((i, name, column) for i, column in enumerate(df.columns))
    return Normalized(table, tables, parents)


def _unnest(df: DataFrame, parent_table: str, etype: T.DataType, path: tuple, col_parts: tuple, hints: Hints,
            carry: tuple, tables: dict, parents: dict) -> None:
    """Explode `_arr` of `df` into the child table for `path`, recursing into its arrays."""
    child = names.child_table_name(parent_table, col_parts)
    exploded = df.select(
        F.col("_p").alias(SYS_PARENT_ID), F.col(SYS_ROOT_ID), F.col(SYS_LOAD_ID), *[F.col(c) for c in carry],
        F.posexplode(F.col("_arr")).alias("_pos", "_e"),
    ).select(
        "*",
        F.col("_pos").cast("bigint").alias(SYS_LIST_IDX),
        keys.child_id(F.col(SYS_PARENT_ID), child, F.col("_pos")).alias(SYS_ID),
    )
    cols: list = []
    arrays: list = []
    if isinstance(etype, T.StructType):
        for f in etype.fields:
            _walk(F.col("_e").getField(f.name), f.dataType, path + (f.name,), (f.name,), hints, cols, arrays)
    elif isinstance(etype, T.ArrayType):
        arrays.append((F.col("_e"), etype.elementType, path + ("list",), ("list",)))
    else:
        out = _leaf(F.col("_e"), etype, path + ("value",), hints)
        if out is not None:
            cols.append(out.alias("value"))
    tables[child] = exploded.select(
        *cols, F.col(SYS_ID), F.col(SYS_PARENT_ID), F.col(SYS_ROOT_ID), F.col(SYS_LIST_IDX), F.col(SYS_LOAD_ID),
        *[F.col(c) for c in carry],
    )
    parents[child] = parent_table
    sub_parent = [F.col(SYS_ID).alias("_p"), F.col(SYS_ROOT_ID), F.col(SYS_LOAD_ID), *[F.col(c) for c in carry]]
    for c, sub_type, sub_path, sub_parts in arrays:
        _unnest(exploded.select(*sub_parent, c.alias("_arr")), child, sub_type, sub_path, sub_parts, hints, carry,
                tables, parents)


def with_columns(df: DataFrame, wanted: dict) -> DataFrame:
    """Select `wanted` columns, typing absent ones (never seen with a value) as null."""
    return df.select(*[F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in wanted.items()])


def nest(tables: dict, root: str) -> DataFrame:
    """Fold child tables of any depth back into one nested record per root row.

    The inverse of `normalize`: columns `a__b` become fields of objects, and the rows of a child
    table an array in list order at the place its name tells; missing children give an empty
    array. Tables are folded from the deepest up, each grouped by its parents' ids, so that
    every join meets one row. `_sys_id` of the root stays; other system columns go.
    Splitting the result again gives the same tables.
    """
    children: dict = {name: [] for name in tables}
    for name in tables:
        if name != root:
            parents = [t for t in tables if name.startswith(t + names.PATH_SEPARATOR)]
            if not parents:
                raise ValueError(f"no parent of {name} among the tables")
            children[max(parents, key=len)].append(name)

    def folded(name: str) -> DataFrame:
        df, arrays = tables[name], {}
        columns = [c for c in df.columns if not c.startswith(SYSTEM_PREFIX)]
        for child in children[name]:
            path = child[len(name) + len(names.PATH_SEPARATOR):]
            inner = folded(child)
            element = F.col("value") if inner.columns[0] == "value" and len(inner.columns) == 4 else F.struct(
                *[F.col(f"`{c}`") for c in inner.columns if not c.startswith(SYSTEM_PREFIX)])
            lists = inner.groupBy(F.col(SYS_PARENT_ID).alias(SYS_ID)).agg(
                F.sort_array(F.collect_list(F.struct(SYS_LIST_IDX, element.alias("e")))).getField("e").alias("_list"))
            kind = lists.schema["_list"].dataType
            df = df.join(lists, SYS_ID, "left").withColumn(f"_list_{len(arrays)}", F.coalesce("_list", F.array().cast(kind))).drop("_list")
            arrays[path] = F.col(f"_list_{len(arrays)}")
        leaves = {**{c: F.col(f"`{c}`") for c in columns}, **arrays}
        system = [c for c in (SYS_ID, SYS_PARENT_ID, SYS_LIST_IDX) if c in df.columns]
        return df.select(*_objects(leaves), *system)

    return folded(root)


def _objects(leaves: dict) -> list[Column]:
    """Columns named `a__b` as fields of an object `a`, unless `a` is a column itself."""
    out, groups = [], {}
    for name, column in leaves.items():
        head, _, rest = name.partition(names.PATH_SEPARATOR)
        if rest and head and head not in leaves:
            groups.setdefault(head, {})[rest] = column
        else:
            out.append(column.alias(name))
    return out + [F.struct(*_objects(inner)).alias(head) for head, inner in groups.items()]


def drop_system_columns(df: DataFrame, prefix: str = SYSTEM_PREFIX) -> DataFrame:
    """Drop top-level columns whose name starts with the system prefix."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def stamp(df: DataFrame, values: dict) -> DataFrame:
    """Add or overwrite constant columns, such as a job id."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def latest_in_place(df: DataFrame, key: list, order: list, place: list) -> DataFrame:
    """`latest_per_key` for wide rows, which stay where they are unless very many of them are repeats.

    place: long columns that tell any two rows apart, however often the rows are read. The older rows are
    found with the key, the order and the place alone, and then taken out.
    """
    narrow = df.select(*[F.col(k) for k in dict.fromkeys([*key, *place])], *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    latest = latest_per_key(narrow, key, [*[F.col(f"_o{i}") for i in range(len(order))], *[F.col(k) for k in place]])
    older = df.select(*place).join(latest.select(*place), place, "left_anti").persist()
    return df.join(small_side(older, 8 * len(place), 32 << 20), place, "left_anti")


def latest_per_key(df: DataFrame, key: list, order: list) -> DataFrame:
    """Keep one row per key: the greatest `order` (a list of columns, compared in turn).

    Planned as `row_number() = 1`, which Spark turns into a partial `WindowGroupLimit` on
    the map side and a final one after the shuffle: repeated versions of one key, even a hot
    key holding a large share of all rows, are cut to one row per task before they move.
    """
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in key]).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
