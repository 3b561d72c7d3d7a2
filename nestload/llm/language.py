"""Identify the language of texts and web pages by fusing several kinds of evidence.

Character n-grams give the likelihood of a text in each language. The declared markup
language and the address suffix count as further observations, and the host gives the prior.
How far a declaration or suffix can be trusted, and what a host usually writes, is estimated
from the texts themselves by grouped aggregation; a host with few pages leans on its domain,
and that on the whole corpus. The posterior follows by Bayes' rule in column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.linking import stored
from nestload.llm.textspans import split_words
from nestload.session import cut_lineage, read_table

BUCKETS = 1 << 16
SAMPLE_ROWS = 4000      # texts of each language that the n-gram model reads, give or take their random draw
DRAWS = 1 << 40
NO_LANGUAGE = "und"     # noise: every n-gram equally likely
EVIDENCE = 20.0         # n-grams overlap, so a text counts as so many independent ones at most
SMOOTHING = 5.0         # pseudo-rows that a level of the hierarchy takes from the level above


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, bucket of each 3-byte run inside a text's words and space, and the runs' bounds."""
    for words in split_words(texts):
        data = words.data.astype(np.uint32)
        if len(data) < 3:
            yield words.first_text, np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
            continue
        code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        letter = (data >= 97) & (data <= 122) | (data >= 128)
        inside = letter[:-2].astype(np.int8) + letter[1:-1] + letter[2:] >= 2
        edge = words.bounds[1:-1]
        for back in (1, 2):
            inside[np.clip(edge - back, 0, len(inside) - 1)] = False    # a run across two texts
        before = np.concatenate([[0], np.cumsum(inside)])
        bounds = before[np.minimum(words.bounds, len(inside))]
        yield words.first_text, ((code[inside] * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), bounds


class LanguageModel:
    """Log likelihoods of hashed n-grams; the last column is noise."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, NO_LANGUAGE]
        shares = (counts + 0.01) / (counts + 0.01).sum(1, keepdims=True)
        noise = np.full((1, BUCKETS), 1 / BUCKETS)
        self.table = np.log(np.concatenate([shares, noise])).astype(np.float32)

    def posterior(self, texts: pa.Array) -> np.ndarray:
        """Chances of each language from the text alone, (rows, languages)."""
        rows = []
        for _, buckets, bounds in _ngrams(texts):
            sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(t[buckets], dtype=np.float64)])[bounds])
                             for t in self.table], 1)
            n = np.maximum(np.diff(bounds), 1)[:, None]
            raw = sums / n * np.minimum(n, EVIDENCE)
            chance = np.exp(raw - raw.max(1, keepdims=True))
            rows.append(chance / chance.sum(1, keepdims=True))
        return np.concatenate(rows) if rows else np.zeros((0, len(self.languages)))


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Count n-grams of (text, lang) by language.

    Of a language with more than `sample_rows` texts about that many are drawn, of the others
    all are read, so every labelled language is in the model. Counting runs in the tasks; one
    small row per task and language comes back.
    """
    labelled = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(DRAWS)).alias("draw"))
    # Equal texts share a draw, so the lowest one always counts: it may be the only one.
    share = F.least(F.lit(1.0), sample_rows / F.count("*"))
    limits = labelled.groupBy(F.col("lang").alias("of")).agg(
        F.greatest(F.min("draw"), (share * DRAWS).cast("long")).alias("highest"))
    drawn = labelled.join(F.broadcast(limits), (F.col("lang") == F.col("of")) & (F.col("draw") <= F.col("highest")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for first, buckets, bounds in _ngrams(batch.column(0)):
                for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
                    into = counts.setdefault(languages[first + i], np.zeros(BUCKETS))
                    into += np.bincount(buckets[lo:hi], minlength=BUCKETS) / max(1, hi - lo)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                         names=["lang", "counts"])

    total: dict[str, np.ndarray] = {}
    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_buffer()) for c in table["counts"])
        return pa.table({"lang": table["lang"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    counted = drawn.select("text", "lang").mapInArrow(run, "lang string, counts binary")
    for row in counted.groupBy("lang").applyInArrow(add, "lang string, counts binary").collect():     # a row per language
        total[row["lang"]] = np.frombuffer(row["counts"])
    languages = sorted(total)
    return LanguageModel(languages, np.array([total[k] for k in languages]).reshape(-1, BUCKETS))


def text_evidence(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` by `chances`, the text's own posterior; other columns stay."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    at = rows.columns.index("text")
    names = [n for n in rows.columns if n != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.posterior(batch.column(at))
            lists = pa.ListArray.from_arrays(np.arange(len(chances) + 1, dtype=np.int32) * chances.shape[1], chances.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), lists], names=[*names, "chances"])

    return rows.mapInArrow(run, f"{schema}, chances array<double>")


def _sums(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """Expected rows of each language per group, as one array."""
    named = rows.groupBy(*by).agg(*[F.sum(F.col("chances")[i]).alias(f"_{i}") for i in range(n)])
    return named.select(*by, F.array(*[F.coalesce(f"_{i}", F.lit(0.0)) for i in range(n)]).alias("sums"))


def _smoothed(own: Column, above: Column) -> Column:
    """Shares of a group, with `SMOOTHING` rows distributed as in the group above."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.zip_with(own, above, lambda a, b: a + SMOOTHING * b), lambda x: x / (total + SMOOTHING))


def fuse(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Combine `chances` of the text with `declared`, `suffix`, `domain` and `host`.

    Adds `language` and `confidence` (its posterior). Null declarations, suffixes or hosts are
    no evidence. `rows` should be a stored table, as it is aggregated several times.
    """
    n = len(languages)
    whole = _sums(rows, [], n).select(_smoothed(F.coalesce("sums", F.array_repeat(F.lit(0.0), n)),
                                                F.array_repeat(F.lit(1.0 / n), n)).alias("whole"))
    overall = F.array(*[F.lit(float(x)) for x in whole.first()["whole"]])
    for kind in ("declared", "suffix"):     # P(observation | language) up to a factor: P(language | observation) / P(language)
        known = _sums(rows.where(F.col(kind).isNotNull()), [kind], n)
        ratio = F.zip_with(_smoothed(F.col("sums"), overall), overall, lambda a, b: a / b)
        rows = rows.join(cut_lineage(known.select(kind, ratio.alias(f"{kind}_ratio"))), kind, "left")
    hosts = _sums(rows.where("host is not null"), ["domain", "host"], n)
    domains = _sums(rows.where("host is not null"), ["domain"], n).select(
        F.col("domain").alias("of"), _smoothed(F.col("sums"), overall).alias("above"))
    priors = hosts.join(domains, F.col("domain").eqNullSafe(F.col("of"))).select(
        F.col("host"), F.col("domain").alias("host_domain"), _smoothed(F.col("sums"), F.col("above")).alias("prior"))
    same = (rows["host"] == priors["host"]) & rows["domain"].eqNullSafe(priors["host_domain"])
    rows = rows.join(priors, same, "left").drop(priors["host"]).drop("host_domain")
    factors = [F.col("chances"), F.coalesce("prior", overall)] + [
        F.coalesce(f"{kind}_ratio", F.array_repeat(F.lit(1.0), n)) for kind in ("declared", "suffix")]
    joint = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x * y), factors)
    best = F.array_max("joint")
    return (rows.withColumn("joint", joint)
            .withColumn("language", F.element_at(F.array(*map(F.lit, languages)), F.array_position("joint", best).cast("int")))
            .withColumn("confidence", best / F.aggregate("joint", F.lit(0.0), lambda a, x: a + x))
            .drop("joint", "prior", "declared_ratio", "suffix_ratio", "chances"))


def page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """page_id, host, declared, language and confidence of (page_id, url, html).

    The text is the html without scripts, styles, comments and tags. A page without text,
    declaration and host gets the most frequent language with its share as confidence.
    Repeated rows are identified each; other columns are ignored.
    """
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]+)""", 1))
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    labels = F.split("host", r"\.")
    rows = pages.select("page_id", visible.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        F.nullif(host, F.lit("")).alias("host"))
    rows = (rows.withColumn("suffix", F.element_at(labels, -1))
            .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")))
    told = fuse(stored(text_evidence(rows, model), "page-languages"), model.languages)
    return told.select("page_id", "host", "declared", "language", "confidence")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` written in a known language, with all their columns.

    The source of a document takes the place of a host, its `lang` that of a declaration.
    Rows whose text is noise or empty are dropped, and so are those that stay below `least`.
    """
    rows = docs.select(F.xxhash64("text").alias("text_key"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"),
                       F.lit(None).cast("string").alias("domain"))
    told = fuse(stored(text_evidence(rows, model), "document-languages"), model.languages)
    # Equal texts share their fate: a copy is dropped only if no copy passes.
    fails = (F.col("language") == NO_LANGUAGE) | (F.col("confidence") < least)
    dropped = (told.groupBy("text_key").agg(F.min(fails).alias("bad"))
               .where("bad").select(F.col("text_key").alias("dropped_key")))
    dropped = stored(dropped, "dropped-texts")      # of a known size, so that documents are shuffled only if it is large
    return docs.where("trim(text) != ''").join(dropped, F.xxhash64(docs["text"]) == F.col("dropped_key"), "left_anti")


def identified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page; the n-gram model learns from the labelled documents."""
    model = fit(read_table(spark, data_dir, "documents"))
    return page_languages(read_table(spark, data_dir, "pages"), model)
