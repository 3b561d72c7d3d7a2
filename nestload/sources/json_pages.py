"""Records from raw JSON API responses: one record per element of a JSON array body.

Bodies are parsed once into Spark's VARIANT type (`try_parse_json`), which keeps each value's
own type, so a field sent as a number in one record and as text in another stays visible
to the type rules instead of being widened by schema inference. Responses that are not a
status-200 JSON array are rejects with a reason, never silent failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key, which valid JSON may; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_END = "end of the parsed text"


def parsed(body: Column) -> Column:
    """The text as VARIANT, or null unless all of it is one JSON value.

    Spark's parser stops after the first value and ignores what follows. So the text is parsed
    as the first of two array elements, and the second one must be found right behind it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{_END}"]')))
    whole = F.filter(F.array(pair), lambda v: F.try_variant_get(v, "$[1]", "string") == _END)
    return F.get(F.transform(whole, lambda v: F.variant_get(v, "$[0]", "variant")), F.lit(0))


def as_array(v: Column) -> Column:
    """The variant as array<variant>, or null when it is not an array (or not parsed)."""
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def reject_reason(status: Column, v: Column) -> Column:
    """'no_response', 'http_error' or 'not_array' for attempts that yield no records."""
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(status != 200, F.lit("http_error"))
            .when(as_array(v).isNull(), F.lit("not_array")))


def top_level_text(v: Column, name: str) -> Column:
    """A top-level text field of a JSON object body, else null."""
    return F.when(is_object(v), F.try_variant_get(v, f"$.{name}", "string"))


def array_records(pages: DataFrame, body: str = "body", status: str = "status", keep: list | None = None) -> DataFrame:
    """One row per element of every status-200 JSON array body.

    Adds `position` (0-based index in the body) and `record` (the element as VARIANT);
    `keep` lists the page columns to carry.
    """
    keep = keep if keep is not None else [c for c in pages.columns if c != body]
    arr = as_array(parsed(F.col(body)))
    return (pages.filter(F.col(status) == 200)
            .select(*keep, F.posexplode(arr).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int")))


def field(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def integer_field(v: Column, path: str) -> Column:
    """An integer field as bigint; numeric text is converted, fractions and booleans are not."""
    x = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(x)
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))
            .when(kind == "STRING", F.try_variant_get(x, "$", "string").try_cast("bigint"))
            .when(kind.startswith("DECIMAL") & (F.try_variant_get(x, "$", "double") % 1 == 0),
                  F.try_variant_get(x, "$", "bigint")))
