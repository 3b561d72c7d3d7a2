"""Threshold-scaled fingerprints of documents.

A fingerprint keeps every 5-word shingle hash below a fixed fraction of the hash range, so its
size follows the text and a union of fingerprints is the fingerprint of the joined texts. It
keeps at least the `LEAST` smallest hashes, so short texts are compared exactly. Likeness and
containment are estimated below the lower of two fingerprints' limits.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.textspans import split_words
from nestload.session import read_table

FRACTION = 8        # one hash of so many is kept
LEAST = 16
SHINGLE = 5
_LIMIT = np.uint64((1 << 64) // FRACTION)
_ALL = np.uint64((1 << 64) - 1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The kept hashes of one text, sorted."""
    low = np.unique(hashes[hashes < _LIMIT])
    return low if len(low) >= LEAST else np.unique(hashes)[:LEAST]


def sketches(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    found = []
    for words in split_words(texts):
        hashes, bounds = words.shingles(size)
        found += [sketch(hashes[lo:hi]) for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return found


def _limit(kept: np.ndarray) -> np.uint64:
    """Up to here a fingerprint has every hash of its text."""
    return _ALL if len(kept) < LEAST else max(_LIMIT, kept[-1])


def compare(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Estimated Jaccard likeness of two texts, and the part of the first that the second contains.

    Two texts without words are alike; one without words is not like another with words.
    """
    limit = min(_limit(a), _limit(b))
    a, b = a[:np.searchsorted(a, limit, "right")], b[:np.searchsorted(b, limit, "right")]
    if not len(a) or not len(b):
        return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return common / (len(a) + len(b) - common), common / len(a)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two texts taken together."""
    return sketch(np.union1d(a, b))


def encode(kept: np.ndarray) -> str:
    """Base64 of the sorted hashes, little-endian, their upper 40 bits each."""
    top = (kept >> np.uint64(24)).astype("<u8")
    return base64.b64encode(np.ascontiguousarray(top.view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()).decode()


def beside_next(docs: DataFrame, runs: int | None = None) -> DataFrame:
    """Deal (doc_id, text) out in runs of descending doc_id, each ended by the next run's first row.

    The rows that begin runs are chosen among the doc_ids by approximate quantiles. They are
    dealt out twice, the second time to end the run before (`closing`), so every document meets
    its successor in one task without a global sort. The last run ends with the first document.
    Documents without a doc_id come after all others; equal doc_ids are ordered by text.
    """
    spark = docs.sparkSession
    runs = runs or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [i / runs for i in range(1, runs + 1)]
    heads = docs.agg(F.percentile_approx("doc_id", parts, 20 * runs), F.max("doc_id")).first()
    heads = np.array(sorted({*(heads[0] or []), *([heads[1]] if heads[1] is not None else [])}), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            values = ids.fill_null(0).to_numpy()
            place = np.where(known, np.searchsorted(heads, values), 0)      # run 0 is the last one
            yield _dealt(batch, place, np.zeros(len(place), bool))
            first = known & np.isin(values, heads)
            if not len(heads):
                first = np.ones(len(place), bool)
            if first.any():
                rows = np.flatnonzero(first)
                yield _dealt(batch.take(pa.array(rows)), (place[rows] + 1) % max(1, len(heads)), np.ones(len(rows), bool))

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id bigint, text string, run int, closing boolean")
            .repartition("run").sortWithinPartitions("run", "closing", F.col("doc_id").desc_nulls_last(), "text"))


def _dealt(batch: pa.RecordBatch, place: np.ndarray, closing: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int32()), pa.array(closing)],
                                      names=["doc_id", "text", "run", "closing"])


def edited(text: str, following: str) -> str:
    """`text` with its last half replaced by as many code points from the start of `following`."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of `docs` and of the text with its last half overwritten.

    The new half comes from the next document by descending doc_id. `near_edited` and
    `near_next` are the likeness of the text's fingerprint to those of the edited text and of
    the next document, `kept_in_edited` its containment in the edited text. A null text counts
    as empty and has the empty fingerprint; a single document is its own successor; repeated
    rows are fingerprinted each; other columns are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "kept_in_edited"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.float64()]

    def rows_of(waiting: list[tuple]) -> pa.RecordBatch | None:
        """All rows of `waiting` but those that only end a run."""
        own = sketches(pa.array([w[1] for w in waiting], pa.large_string()))
        pairs = [i for i in range(len(waiting) - 1) if not waiting[i][3]]
        texts = [edited(waiting[i][1], waiting[i + 1][1]) for i in pairs]
        rows = []
        for i, text, kept in zip(pairs, texts, sketches(pa.array(texts, pa.large_string()))):
            alike, inside = compare(own[i], kept)
            rows.append((waiting[i][0], len(waiting[i][1]), hashlib.sha256(text.encode()).hexdigest(),
                         encode(own[i]), encode(kept), alike, compare(own[i], own[i + 1])[0], inside))
        if rows:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                waiting += zip(*(part.column(n).to_pylist() for n in ("doc_id", "text", "run", "closing")))
                if (out := rows_of(waiting)) is not None:
                    yield out
                waiting = waiting[-1:]

    return beside_next(docs).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, kept_in_edited double")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-overwritten texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
