"""Schema inference and type conformance for records held as VARIANT.

Records whose shape drifts (a field sent as 5 in one record and 4.5 or "7" in another, a
field appearing mid-stream, arrays appearing inside arrays) are parsed once into VARIANT.
`discover` first merges the records' own schemas, which tells every place where a value can
stand, and then measures all places in one aggregate: how many values there are, of which
classes, and which comes first. Columns whose values do not all fit are counted once more.
Values never become rows, and only one small row per place reaches the driver.

The type rules, applied in record order:
  * a column takes the kind of its first non-null value;
  * a value fits a column if the column can hold it unchanged: whole decimals and the text of
    whole numbers fit a bigint column, whole numbers and numeric text a double column, and
    any text fits a text column; digits beyond the column's range or precision do not fit;
  * values that do not fit go to a sibling column `<column>__v_<kind>`;
  * ISO date-time text (date, 'T' or a space, time, optional fraction and offset) is a
    timestamp; a date alone stays text;
  * fields that were only ever null get no column, but are reported.

`to_struct` then turns each record into a typed struct column following that schema, so the
ordinary normalizer can split it into root and child tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestload.functions import names
from nestload.functions.dates import DATETIME_PATTERN

INT_TEXT = r"^\s*[-+]?\d+\s*$"
NUM_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
NUMBER_START = r"^\s*[-+.\d]"        # how text of numbers and date-times begins
EXACT_IN_DOUBLE = 1 << 53            # a double holds all whole numbers up to here

# Classes of values, as bits: what a column must be able to hold for the value to survive.
BOOLEAN, INT, LONG, WHOLE, FRACTION, TEXT, INT_AS_TEXT, LONG_AS_TEXT, NUMBER_AS_TEXT, MOMENT = (1 << i for i in range(10))
# The kind each class belongs to; LONG and its text have more digits than a double keeps.
OF_KIND = {"boolean": BOOLEAN, "bigint": INT | LONG, "double": WHOLE | FRACTION,
           "string": TEXT | INT_AS_TEXT | LONG_AS_TEXT | NUMBER_AS_TEXT, "timestamp": MOMENT}
# The classes that a column of each type holds unchanged.
HOLDS = {"boolean": BOOLEAN, "bigint": INT | LONG | WHOLE | INT_AS_TEXT | LONG_AS_TEXT,
         "double": INT | WHOLE | FRACTION | INT_AS_TEXT | NUMBER_AS_TEXT, "string": OF_KIND["string"] | MOMENT,
         "timestamp": MOMENT}
# The classes that are of a column's own type, so that storing them converts nothing.
SAME_TYPE = {**HOLDS, "bigint": INT | LONG | WHOLE, "double": INT | WHOLE | FRACTION}
ANY = (1 << 10) - 1
NULL = 1 << 10      # a null that is written out, unlike a missing field


def _is_datetime(text: Column) -> Column:
    """Date-time text that names a real moment (not, say, February 30)."""
    return text.rlike(DATETIME_PATTERN) & F.try_to_timestamp(text).isNotNull()


def kind_of(x: Column) -> Column:
    """The kind of a variant value: object, array, null, bigint, double, boolean, string or timestamp."""
    s, c = F.schema_of_variant(x), class_of(x)
    kind = F.when(s.startswith("OBJECT"), F.lit("object")).when(s.startswith("ARRAY"), F.lit("array"))
    for name, classes in OF_KIND.items():
        kind = kind.when(c.bitwiseAND(classes) != 0, F.lit(name))
    return kind.otherwise(F.lit("null"))


def class_of(x: Column, schema: Column | None = None) -> Column:
    """The class of a variant value; 0 if it is missing, an object or an array.

    schema: the value's `schema_of_variant`, if a column holds it. What most values are is tested first.
    """
    s = F.schema_of_variant(x) if schema is None else schema
    text, whole, number = (F.try_variant_get(x, "$", t) for t in ("string", "bigint", "double"))
    exact = text.try_cast("double").try_cast("decimal(38,0)") == text.try_cast("decimal(38,0)")
    digits = (F.when(text.try_cast("bigint").isNotNull(), F.when(exact, INT_AS_TEXT).otherwise(LONG_AS_TEXT))
              .when(exact, NUMBER_AS_TEXT).otherwise(TEXT))
    of_text = (F.when(~text.rlike(NUMBER_START), TEXT)
               .when(_is_datetime(text), MOMENT)
               .when(text.rlike(INT_TEXT), digits)
               .when(text.rlike(NUM_TEXT) & (F.abs(text.try_cast("double")) < float("inf")), NUMBER_AS_TEXT)
               .otherwise(TEXT))
    return (F.when(x.isNull(), 0)
            .when(s == "STRING", of_text)
            .when(s == "VOID", NULL)
            .when(s == "BOOLEAN", BOOLEAN)
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | s.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.when(whole.between(-EXACT_IN_DOUBLE, EXACT_IN_DOUBLE), INT)
                  .when(whole.isNull(), digits)     # whole numbers beyond bigint keep their digits as text
                  .when(exact, INT).otherwise(LONG))
            .when(s.startswith("OBJECT") | s.startswith("ARRAY"), 0)
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"),
                  F.when((number % 1 == 0) & whole.isNotNull(), WHOLE).otherwise(FRACTION))
            .otherwise(TEXT))


@dataclass
class ColumnSchema:
    table: str
    path: tuple             # keys from the table's element; () for a scalar element ("value")
    column: str
    data_type: str          # a scalar kind, or "null"
    variants: list = field(default_factory=list)
    n_values: int = 0
    n_nulls: int = 0
    first: tuple = ()       # order of the first non-null value (for evolution reports)
    variant_counts: dict = field(default_factory=dict)   # kind -> values moved to `__v_<kind>`
    variant_first: dict = field(default_factory=dict)    # kind -> order of the first such value

    def flat_names(self) -> list:
        """Names of the column and its variant columns in the flattened table."""
        return [self.column, *[names.join_path((*self.path[:-1], f"{self.path[-1]}__v_{k}")) for k in self.variants]]


@dataclass
class TableSchema:
    name: str
    parent: str | None
    path: tuple             # keys from the parent's element to the array
    columns: dict = field(default_factory=dict)   # path -> ColumnSchema
    n_rows: int = 0


@dataclass
class RecordSchema:
    root: str
    tables: dict = field(default_factory=dict)    # name -> TableSchema

    def column_rows(self):
        for t in self.tables.values():
            for c in t.columns.values():
                yield t, c


@dataclass(frozen=True)
class Place:
    """Where values stand: the keys to each array around them, then those within its elements.

    `keys` is None for the elements themselves, that is, for the rows of a table. At a place
    that is `opened` stand objects or arrays, whose values have places of their own, or nulls.
    """

    arrays: tuple
    keys: tuple | None
    opened: bool = False

    def table(self, root: str) -> str:
        for keys in self.arrays:
            root = names.child_table_name(root, keys or ("list",))
        return root

    def column(self) -> str:
        return names.join_path(self.keys) if self.keys else "value"


def _with_elements(records: DataFrame, value: str, keep: list, arrays: set) -> tuple[DataFrame, dict]:
    """Add a column for each chain of arrays: all elements found in a record, in order. Returns their names."""
    of = {(): value}
    df = records.select(*keep, value)
    for level in range(1, 1 + max(map(len, arrays), default=0)):
        added = {}
        for chain in sorted({a[:level] for a in arrays if len(a) >= level}):
            parent, name = F.col(of[chain[:-1]]), f"_e{len(of)}"
            inner = (_elements(parent, chain[-1]) if level == 1
                     else F.flatten(F.transform(parent, lambda e: _elements(e, chain[-1]))))
            added[name], of[chain] = inner, name
        df = df.withColumns(added)
    return df, of


def _elements(x: Column, keys: tuple) -> Column:
    return F.coalesce(F.try_variant_get(at_path(x, keys), "$", "array<variant>"), F.array().cast("array<variant>"))


def places(records: DataFrame, value: str) -> list[Place]:
    """Every place of the records where a value stands, and the rows of every array.

    The merged schema of all records names them. Where it cannot merge (a field is text in one
    record and an object in another), the objects and arrays found there are merged by
    themselves, which takes another scan for each level of such fields.
    """
    found: dict = {}
    mixed: list = []

    def visit(dtype: T.DataType, arrays: tuple, keys: tuple) -> None:
        if keys and isinstance(dtype, (T.StructType, T.ArrayType)) and Place(arrays, keys) not in found:
            found[Place(arrays, keys, opened=True)] = True
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                visit(f.dataType, arrays, (*keys, f.name))
        elif isinstance(dtype, T.ArrayType):
            found[Place((*arrays, keys), None)] = True
            visit(dtype.elementType, (*arrays, keys), ())
        else:
            found[Place(arrays, keys)] = True
            if isinstance(dtype, T.VariantType):
                mixed.append((arrays, keys))

    def merged(text: str | None) -> T.DataType:
        """A schema as Spark writes it for variants; names stand in backticks."""
        parts = re.split(r"(`(?:[^`]|``)*`)", text or "VOID")
        parts[::2] = [p.replace("OBJECT<", "STRUCT<") for p in parts[::2]]
        return T.DataType.fromDDL("".join(parts))

    found[Place((), None)] = True
    visit(merged(records.agg(F.schema_of_variant_agg(value)).first()[0]), (), ())
    while mixed:
        df, of = _with_elements(records, value, [], {arrays for arrays, _ in mixed})
        sought = []
        for arrays, keys in mixed:
            x = (F.transform(of[arrays], lambda e: at_path(e, keys)) if arrays
                 else F.array(at_path(F.col(value), keys)))
            for shape in ("OBJECT", "ARRAY"):
                some = F.filter(x, lambda e: F.schema_of_variant(e).startswith(shape))
                sought.append(F.schema_of_variant_agg(F.when(F.size(some) > 0, F.to_variant_object(some))))
        row, opened, mixed = df.agg(*[c.alias(f"_{i}") for i, c in enumerate(sought)]).first(), mixed, []
        for i, text in enumerate(row):
            dtype = merged(text)
            if isinstance(dtype, T.ArrayType):
                visit(dtype.elementType, *opened[i // 2])
    return list(found)


def _classes(x: Column, paths: list) -> Column:
    # A value's schema is written out once, and not again for each rule.
    known = F.transform(F.array(*[at_path(x, keys) for keys in paths]),
                        lambda v: F.struct(v.alias("value"), F.schema_of_variant(v).alias("schema")))
    return F.transform(known, lambda v: class_of(v["value"], v["schema"]))


def measure(records: DataFrame, value: str, order: Column, wanted: list[tuple[Place, int]],
            group: tuple = ()) -> DataFrame:
    """One row per group and entry of `wanted`, a place and the classes to look for there.

    Columns: the group, `no` (index in `wanted`), `n` (values of these classes), `seen` (their
    classes) and `first` (order of the record, position in it, class). For the rows of a table `n`
    counts elements. All entries are measured by one aggregate.
    """
    df, of = _with_elements(records.select(*group, order.alias("_ord"), value), value, [*group, "_ord"],
                            {p.arrays for p, _ in wanted})
    # The classes of all values of a record or element in one array, so that the plan holds the rule once.
    codes, column, index = {}, {}, {}
    for place in dict.fromkeys(p for p, _ in wanted if p.keys is not None):
        inside = codes.setdefault(place.arrays, [])
        column[place], index[place] = f"_c{list(codes).index(place.arrays)}", len(inside)
        inside.append(place.keys)
    df = df.withColumns({f"_c{i}": _classes(F.col(value), keys) if not arrays else
                         F.transform(of[arrays], lambda e: _classes(e, keys)) for i, (arrays, keys) in enumerate(codes.items())})
    facts, rows = [], []
    for i, (place, classes) in enumerate(wanted):       # as SQL text, which Spark takes in at once
        at, found = index.get(place), column.get(place)
        if place.keys is None:
            n = f"sum(size({of[place.arrays]}))" if place.arrays else "count(1)"
            seen, first = "0", "null"
        elif place.arrays:
            hits = f"transform({found}, c -> c[{at}] & {classes})"
            position = f"cast(array_position(transform({hits}, c -> c != 0), true) AS int)"
            n = f"sum(size(filter({hits}, c -> c != 0)))"
            seen = f"bit_or(aggregate({hits}, 0, (a, c) -> a | c))"
            first = f"min(if({position} > 0, struct(_ord, {position} AS pos, {hits}[{position} - 1] AS code), null))"
        else:
            hit = f"{found}[{at}] & {classes}"
            n, seen = f"count_if(({hit}) != 0)", f"bit_or({hit})"
            first = f"min(if(({hit}) != 0, struct(_ord, 0 AS pos, {hit} AS code), null))"
        facts += [F.expr(f"coalesce({n}, 0) AS n{i}"), F.expr(f"{seen} AS seen{i}"), F.expr(f"{first} AS first{i}")]
        rows.append(f"struct({i} AS no, n{i} AS n, seen{i} AS seen, "
                    f"cast(first{i} AS struct<_ord:{{order}},pos:int,code:int>) AS first)")
    order_type = df.schema["_ord"].dataType.simpleString()
    rows = ", ".join(rows).replace("{order}", order_type)
    return df.groupBy(*group).agg(*facts).select(*group, F.expr(f"inline(array({rows}))"))


def measure_all(records: DataFrame, value: str, order: Column, found: list[Place], group: tuple = ()) -> DataFrame:
    """`measure` every place for values of any class."""
    return measure(records, value, order, [(p, NULL if p.opened else ANY) for p in found], group)


def over_all_groups(measured: DataFrame) -> DataFrame:
    """Combine measures taken per group, for example per load."""
    return measured.groupBy("no").agg(F.sum("n").alias("n"), F.bit_or("seen").alias("seen"), F.min("first").alias("first"))


def discover(records: DataFrame, value: str, order: Column, table: str, stored: dict | None = None,
             found: list[Place] | None = None, measured: DataFrame | None = None) -> RecordSchema:
    """Infer the normalized schema of the variant column `value` of `records`.

    stored: {(table, column): type} of columns already stored; they keep their type and only
    values that do not fit it go to variant columns. `found` and `measured` hand over places and
    their measures, if they are known.
    """
    stored = stored or {}
    found = places(records, value) if found is None else found
    measured = measure_all(records, value, order, found) if measured is None else measured
    schema = RecordSchema(table, {table: TableSchema(table, None, ())})
    columns, drifting = [], []
    facts = {r["no"]: r for r in measured.collect()}    # a row per place
    for i, place in enumerate(found):
        name, r = place.table(table), facts.get(i)
        if place.keys is None:
            if place.arrays and r and r["n"]:
                schema.tables[name] = TableSchema(name, Place(place.arrays[:-1], None).table(table), place.arrays[-1])
            if name in schema.tables and r:
                schema.tables[name].n_rows = r["n"]
            continue
        if name not in schema.tables or not place.arrays and not place.keys:
            continue        # an array that was always empty, or the records themselves
        c = ColumnSchema(name, place.keys, place.column(), "null")
        if place.opened:
            if not r or not r["n"]:
                continue        # never null, so nothing but its own fields or elements
        elif r and r["n"]:
            c.data_type = stored.get((name, c.column), _kind(r["first"]["code"]))
            c.n_values, c.first = r["n"], _order_key(r["first"])
            misfit = r["seen"] & ~HOLDS.get(c.data_type, 0)
            drifting += [(c, kind, place, misfit & classes) for kind, classes in OF_KIND.items() if misfit & classes]
        columns.append(c)
    if drifting:
        for r in measure(records, value, order, [(place, classes) for *_, place, classes in drifting]).collect():
            c, kind = drifting[r["no"]][:2]
            c.variant_counts[kind], c.variant_first[kind] = r["n"], _order_key(r["first"])
            c.n_values -= r["n"]
    for c in columns:
        c.variants = sorted(c.variant_counts)
        c.n_nulls = schema.tables[c.table].n_rows - c.n_values
        schema.tables[c.table].columns[c.path] = c
    names.check_unique((c.path, t.name, c.column) for t, c in schema.column_rows() if c.data_type != "null")
    return schema


def _kind(code: int) -> str:
    return next(kind for kind, classes in OF_KIND.items() if code & classes)


def _order_key(first) -> tuple:
    o = first["_ord"]
    return (tuple(o) if isinstance(o, tuple) else (o,), (first["pos"],))


def stored_types(tables: dict) -> dict:
    """{(table, column): type} from stored DataFrames, for `discover(stored=...)`."""
    out = {}
    for name, df in tables.items():
        for f in df.schema.fields:
            if not f.name.startswith("_sys_"):
                out[(name, f.name)] = f.dataType.simpleString()
    return out


# ---- conformance: variant -> typed struct ---------------------------------------------------

def convert(x: Column, kind: str) -> Column:
    """Convert a variant value known to fit `kind`."""
    if kind == "timestamp":
        return F.try_to_timestamp(F.try_variant_get(x, "$", "string"))
    if kind in ("bigint", "double"):
        num = F.try_variant_get(x, "$", kind)
        text = F.try_variant_get(x, "$", "string")
        return F.coalesce(num, F.when(F.schema_of_variant(x) == "STRING", text.try_cast(kind)))
    return F.try_variant_get(x, "$", kind)


def holds(x: Column, base: str) -> Column:
    """Whether a column of type `base` keeps the value unchanged."""
    return class_of(x).bitwiseAND(HOLDS.get(base, 0)) != 0


def _scalar_fields(x: Column, c: ColumnSchema, key: str) -> list[tuple[str, Column]]:
    if c.data_type == "null":
        return []
    if not c.variants:
        return [(key, convert(x, c.data_type))]
    out = [(key, F.when(holds(x, c.data_type), convert(x, c.data_type)))]
    for v in c.variants:
        classes = OF_KIND[v] & ~HOLDS.get(c.data_type, 0)
        out.append((f"{key}__v_{v}", F.when(class_of(x).bitwiseAND(classes) != 0, convert(x, v))))
    return out


def _struct_for(elem: Column, table: TableSchema, schema: RecordSchema, prefix: tuple = ()) -> list[tuple[str, Column]]:
    """(name, column) fields of the typed struct for the part of `table`'s element below `prefix`.

    A key whose values are sometimes scalars and sometimes objects gives both the scalar
    column `key` and the object's columns `key__*`; a key that is sometimes an array keeps
    the array (its child table) and sends scalar values to `key__v_<kind>` columns.
    """
    fields = []
    direct = {}
    for path, c in table.columns.items():
        if len(path) > len(prefix) and path[:len(prefix)] == prefix:
            direct.setdefault(path[len(prefix)], []).append(("col", path, c))
    for child in schema.tables.values():
        if child.parent == table.name and len(child.path) > len(prefix) and child.path[:len(prefix)] == prefix:
            direct.setdefault(child.path[len(prefix)], []).append(("table", child.path, child))
    for key in sorted(direct, key=lambda k: min(_first_of(e) for e in direct[k])):
        entries = direct[key]
        x = value_at(elem, key)
        leaf = [e for e in entries if e[0] == "col" and len(e[1]) == len(prefix) + 1]
        deeper = [e for e in entries if e[0] == "col" and len(e[1]) > len(prefix) + 1]
        tables = [e for e in entries if e[0] == "table" and len(e[1]) == len(prefix) + 1]
        nested_tables = [e for e in entries if e[0] == "table" and len(e[1]) > len(prefix) + 1]
        for _, _, c in leaf:
            if tables:
                for k in ([c.data_type] if c.data_type != "null" else []) + list(c.variants):
                    fields.append((f"{key}__v_{k}", F.when(kind_of(x) == k, convert(x, k))))
            else:   # an object's text is no value of the column beside it
                fields.extend(_scalar_fields(F.when(class_of(x).between(1, ANY), x) if deeper or nested_tables else x, c, key))
        if deeper or nested_tables:
            inner = _struct_for(x, table, schema, prefix + (key,))
            if inner and leaf:
                fields.extend((f"{key}__{n}", col) for n, col in inner)
            elif inner:
                fields.append((key, F.struct(*[col.alias(n) for n, col in inner])))
        for _, _, child in tables:
            fields.append((key, _array_for(x, child, schema)))
    return fields


def _first_of(e):
    if e[0] == "col":
        return e[2].first or ((),)
    return ((),)


def _needs_map(key: str) -> bool:
    """Whether a path cannot name the key."""
    return "'" in key or "\\" in key


def value_at(x: Column, key: str) -> Column:
    """The value of an object's field, whatever the field is called."""
    if _needs_map(key):
        return F.try_variant_get(x, "$", "map<string,variant>")[key]
    return F.try_variant_get(x, f"$['{key}']", "variant")


def at_path(x: Column, keys: tuple) -> Column:
    """The value that `keys` lead to, one object after another."""
    if any(map(_needs_map, keys)):
        return at_path(value_at(x, keys[0]), keys[1:])
    return F.try_variant_get(x, "$" + "".join(f"['{key}']" for key in keys), "variant") if keys else x


def _array_for(x: Column, child: TableSchema, schema: RecordSchema) -> Column:
    arr = F.try_variant_get(x, "$", "array<variant>")
    scalar = child.columns.get(())
    if scalar is not None and scalar.data_type != "null" and not scalar.variants and len(child.columns) == 1 and not any(
            t.parent == child.name for t in schema.tables.values()):
        return F.transform(arr, lambda e: convert(e, scalar.data_type))
    return F.transform(arr, lambda e: F.struct(*[c.alias(n) for n, c in _element_fields(e, child, schema)]))


def _element_fields(e: Column, child: TableSchema, schema: RecordSchema) -> list[tuple[str, Column]]:
    fields = []
    scalar = child.columns.get(())
    if scalar is not None and scalar.data_type != "null":
        fields.extend(_scalar_fields(e, scalar, "value"))
    fields.extend(("list", _array_for(e, inner, schema)) for inner in schema.tables.values()
                  if inner.parent == child.name and not inner.path)
    fields.extend(_struct_for(e, child, schema, ()))
    if not fields:
        fields.append(("value", F.lit(None).cast("string")))
    return fields


def to_struct(records: DataFrame, value: str, schema: RecordSchema, keep: list) -> DataFrame:
    """Records as typed columns (one per top-level field) following `schema`, plus `keep`.

    A field named like a kept column becomes `record__<name>`.
    """
    root = schema.tables[schema.root]
    fields = _struct_for(F.col(value), root, schema, ())
    return records.select(*keep, *[c.alias(f"record__{n}" if n in keep else n) for n, c in fields])
