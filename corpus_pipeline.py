"""Prepare a training corpus: from raw documents to packed token sequences.

Low-quality documents go first, then those in no known language, then near-duplicates. What
is left is mixed to the sources' target weights and packed. Every stage works on all that the
one before it kept; its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nestload.llm import jaccard_join, language, mixing, packing, quality
from nestload.llm.linking import stored
from nestload.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, after learning from the labelled ones."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in one of the corpus's languages."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 1024 tokens: ids, and which part of which document lies where."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language identification", drop_unknown_languages),
    ("near-duplicate join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
