"""Mix document sources to target weights by weighted sampling without replacement.

Every document gets an exponential key scaled by its quality weight (Efraimidis-Spirakis):
the smallest keys of a source are a weighted sample of it. A source's budget is spent on
complete epochs first; the rest goes to its documents in key order until the prefix sum
reaches it. To find where that is, sizes are summed in key ranges, and only the one range
per source that holds the cut is sorted. The outcome is a small table with a cut per source,
so applying the mix needs no shuffle of documents. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.llm.linking import stored
from nestload.session import cut_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 4096       # documents that a sorted key range holds on average


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 0.5 (a tenth or more of the text is symbols) to 1 (none is)."""
    plain = F.length(F.translate(text, "|#$%&*!<>{}=~^", ""))
    symbols = 1 - plain / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.5), 1 - 5 * symbols), F.lit(1.0))


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words, and the sampling key of each document.

    The key depends on the row's doc_id and text alone, so reruns and retries agree.
    """
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), sampling_key(seed).alias("key"))


def sampling_key(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    uniform = (bits.cast("double") + 0.5) * 2.0 ** -53
    return -F.log(uniform) / quality_weight(F.col("text"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add `target` to (source, source_size): its share of all words.

    Sources take `weights` in turn, by code point, null last. No target exceeds `most` times
    its source's size; what is above goes to the others by weight. The level at which words
    per unit of weight settle is the largest of those that result when sources are filled in
    order of their limit per weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    rest_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("place", place).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("level", rest / rest_weight)
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.max("level").over(every)))
            .drop("place", "weight", "limit", "level"))


def plan_mix(measured: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per source: its target, complete epochs, and where the last epoch is cut.

    Documents with a key below `cut_key` are in the last epoch; those at it (one, or repeated
    rows) give `cut_words` words each.
    """
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    budget = F.round("target").cast("long")
    whole = F.greatest("source_size", F.lit(1))
    targets = stored(source_targets(sources, weights, most).select(
        "source", "source_size", "target", ((budget - budget % whole) / whole).cast("long").alias("epochs"),
        (budget % whole).alias("rest"), F.ceil(F.col("docs") / RANGE_ROWS).alias("ranges")), "mix-targets")
    right = targets.select(F.col("source").alias("of"), "rest", "ranges")
    ranged = (measured.join(right, F.col("source").eqNullSafe(F.col("of"))).where("rest > 0 and size > 0")
              .withColumn("range", F.floor((1 - F.exp(-F.col("key") * 0.9)) * F.col("ranges"))))
    in_order = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_range = (ranged.groupBy("of", "rest", "range").agg(F.sum("size").alias("words"))
                 .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
                 .where("before < rest and rest <= before + words")
                 .select(F.col("of").alias("cut_of"), F.col("range").alias("cut_range"), "before"))
    keys = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranged.join(cut_range, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("range") == F.col("cut_range")))
            .groupBy("of", "rest", "before", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
            .withColumn("room", F.col("rest") - F.col("before") - F.coalesce(F.sum("words").over(keys), F.lit(0)))
            .where("room > 0 and room <= words")
            .select("of", F.col("key").alias("cut_key"), F.expr("room div rows").alias("cut_words")))
    # Stored, so that Spark knows its size and need not shuffle the documents to join it.
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"), "mix-plan")


def apply_mix(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and `taken` (words the mix takes, repeats counted)."""
    plan = plan.withColumnRenamed("source", "of")
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    return (measured.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", F.col("epochs") * F.col("size") + last)
            .drop("of", "epochs", "cut_key", "cut_words", "key"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and taken words of every document.

    The sum of `taken` of a source meets its target to the word, because the document at the
    cut gives only its first words (repeated rows there share them). Null sources are one
    source; null or empty texts have size 0 and take nothing; other columns are ignored; an
    empty table gives an empty result.
    """
    measured = cut_lineage(measure(docs, seed))
    return apply_mix(measured, plan_mix(measured, weights, most))


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: rows of `docs` as often as taken, the document at a cut shortened.

    Columns stay as they are, but for `n_chars` (if present) of shortened texts.
    """
    names = docs.columns
    measured = cut_lineage(measure(docs, seed))
    plan = plan_mix(measured, weights, most)
    keyed = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"), "source",
                        word_count(F.col("text")).alias("size"), sampling_key(seed).alias("key"))
    taken = apply_mix(keyed, plan)
    copies = taken.where("taken > 0").select(
        "row", F.explode(F.expr(
            "transform(sequence(1, cast(ceil(taken / size) as int)), i -> least(size, taken - (i - 1) * size))")
        ).alias("words"), "size")
    # Cutting after the n-th word: the first n parts end with a word each.
    parts = F.expr(r"split(row.text, '(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])', cast(words + 1 as int))")
    text = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(parts, F.lit(1), F.col("words").cast("int")), "")
                  ).otherwise(F.col("row.text"))
    copies = copies.select("row", text.alias("cut_text"))
    changed = {"text": F.col("cut_text"), "n_chars": F.length("cut_text").cast("long")}
    return copies.select(*[changed.get(n, F.col(f"row.`{n}`")).alias(n) for n in names])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all document sources takes from each document."""
    return mix(read_table(spark, data_dir, "documents"))
