"""A quality classifier with learned subword embeddings.

A text is the average of the vectors of its words and of the character n-grams inside them,
all hashed into one table. A softmax layer on top tells the classes apart. Both are trained
together by stochastic gradient descent in numpy, in one task, on a bounded sample of
labelled texts. As the layer is linear, scoring needs one number per bucket, so a finished
model is a small table and whole texts are scored by vectorised look-ups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.textspans import Words, split_words
from nestload.session import read_table

BUCKETS = 1 << 18
SAMPLE_ROWS = 6000          # labelled texts that training reads at most, give or take their random draw
DIMENSIONS = 8
EPOCHS = 6
KEEP_FROM = 0.3
REPEAT = 0                  # the bucket of a word that repeats the one before
_SHIFT = np.uint64(64 - 18)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and character 3- and 5-grams of a block, and the text of each.

    A pair only says whether a word repeats the one before it, which holds in any language.
    """
    data = words.data.astype(np.uint64)
    inside = np.zeros(len(data), np.int32)      # bytes of the word from here on
    inside[words.starts] = 1
    word_of = np.cumsum(inside) - 1
    left = words.ends[word_of] - np.arange(len(data)) if len(words.starts) else np.zeros(len(data), np.int64)
    text_of_word = np.repeat(np.arange(len(words)), words.counts)
    hashes = words.hashes()
    repeats = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])) + 1
    buckets = [hashes >> _SHIFT, np.full(len(repeats), REPEAT, np.uint64)]
    texts = [text_of_word, text_of_word[repeats]]
    for size in (3, 5):
        at = np.flatnonzero(left >= size)
        code = np.full(len(at), size, np.uint64)
        for j in range(size):
            code = (code << np.uint64(8)) | data[at + j]
        buckets.append((code * np.uint64(0x9E3779B97F4A7C15)) >> _SHIFT)
        texts.append(text_of_word[word_of[at]])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(texts)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit on (buckets, shares, class 0 or 1); return the score table and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * max(1, len(examples)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            buckets, shares, label = examples[i]
            rate = 0.5 * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[buckets]
            raw = hidden @ layer + bias
            chance = np.exp(raw - raw.max())
            chance /= chance.sum()
            chance[label] -= 1
            back = layer @ chance
            layer -= rate * np.outer(hidden, chance)
            bias -= rate * chance
            # Shares are small; their square root keeps rare features learning.
            vectors[buckets] -= (rate * np.sqrt(shares))[:, None] * back
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Train on (text, label); rows without a label of 0 or 1 are ignored.

    Of more than `sample_rows` rows, a random share of about that many is read. If only one
    class occurs the model gives every text that class; without rows it gives 0.5.
    """
    labelled = labelled.where("label in (0, 1)").select("text", "label")
    share = min(1.0, sample_rows / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 20)) < math.ceil(share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for words in split_words(batch.column(0)):
                buckets, texts = features(words)
                order = np.argsort(texts, kind="stable")
                cuts = np.searchsorted(texts[order], np.arange(len(words) + 1))
                for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                    found, counts = np.unique(buckets[order[lo:hi]], return_counts=True)
                    examples.append((found.astype(np.int32), (counts / max(1, hi - lo)).astype(np.float32),
                                     labels[words.first_text + i]))
        examples.sort(key=lambda e: (len(e[0]), e[0].tobytes()))     # the order of rows must not matter
        table, bias = train(examples) if examples else (np.zeros(BUCKETS), 0.0)
        yield pa.RecordBatch.from_arrays([pa.array([table.astype(np.float32).tobytes()], pa.binary()),
                                          pa.array([bias], pa.float64())], names=["model", "bias"])

    sample = labelled.where(draw).repartition(1)
    row = sample.mapInArrow(run, "model binary, bias double").first()
    if row is None:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(row["model"], np.float32), row["bias"]


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """The chance of class 1 for each text; a text without words has the bias alone."""
    scores = []
    for words in split_words(texts):
        buckets, of_text = features(words)
        total = np.bincount(of_text, table[buckets], len(words))
        count = np.bincount(of_text, minlength=len(words))
        scores.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias))))
    return np.concatenate(scores) if scores else np.zeros(0)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`; only the text counts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), *shared.value))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: tuple[np.ndarray, float], least: float = KEEP_FROM) -> DataFrame:
    """The rows of `docs` whose text scores `least` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(batch.schema.get_field_index("text")), *shared.value) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Learn `quality` from the documents that are not held out.

    Repeated labels count once; a document with both labels is left out.
    """
    known = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other"))
    return fit(docs.where(~held_out(F.col("doc_id"))).join(known, "doc_id").select("text", "label"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
