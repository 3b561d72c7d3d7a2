"""Hard negatives for contrastive training, from exact integer inner products.

Anchors and rows are packed into blocks, and every block of anchors meets every block of rows,
so that neither side has to fit anywhere and no task depends on how many rows share a label. A
task multiplies int64 tiles with Strassen's seven products and keeps only the best rows of each
anchor. What several tasks keep is merged by rank. The first pass finds the positives of each
anchor, the second the negatives within the window that each positive's score opens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.llm.linking import stored
from nestload.session import read_table

BLOCK_ROWS = 2048
#: Tiles up to this size are multiplied directly.
LEAF = 64
#: What a task keeps is cut to the best rows whenever it holds so many.
HELD_ROWS = 1 << 20


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of square int64 matrices of equal size, a power of two times LEAF at most.

    Only additions and products of integers occur, and these are exact modulo 2^64; so the
    result is exact if it fits in 64 bits, whatever the intermediate sums do.
    """
    n = len(a)
    if n <= LEAF:
        return a @ b
    h = n // 2
    a11, a12, a21, a22 = a[:h, :h], a[:h, h:], a[h:, :h], a[h:, h:]
    b11, b12, b21, b22 = b[:h, :h], b[:h, h:], b[h:, :h], b[h:, h:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T for int64 rows: square tiles, padded with zeros, multiplied by `strassen`."""
    width = max(a.shape[1], b.shape[1], 1)
    size = LEAF
    while size < min(width, len(a), len(b)):
        size *= 2

    def padded(m: np.ndarray) -> np.ndarray:
        out = np.zeros((-(-max(1, len(m)) // size) * size, -(-width // size) * size), np.int64)
        out[:len(m), :m.shape[1]] = m
        return out

    left, right = padded(a), padded(b)
    out = np.zeros((len(left), len(right)), np.int64)
    for i in range(0, len(left), size):
        for j in range(0, len(right), size):
            for k in range(0, left.shape[1], size):
                out[i:i + size, j:j + size] += strassen(left[i:i + size, k:k + size],
                                                        np.ascontiguousarray(right[j:j + size, k:k + size].T))
    return out[:len(a), :len(b)]


def best(found: dict, by: list[str], k: int) -> dict:
    """The first `k` rows of each group `by`, in order of falling score and rising id.

    `found` has equally long arrays `score`, `id` and others. The best of several such tables
    together are the best of what is kept of each, so tables merge in any order.
    """
    order = np.lexsort((found["id"], -found["score"], *(found[c] for c in by)))
    found = {name: values[order] for name, values in found.items()}
    n = len(order)
    changes = np.any([found[c][1:] != found[c][:-1] for c in by], axis=0) if n else []
    starts = np.flatnonzero(np.r_[n > 0, changes])
    rank = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
    return {name: values[rank < k] for name, values in found.items()}


def top_of_tile(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the allowed entries not below the k-th greatest of their row."""
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    if masked.shape[1] > k:
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    return np.nonzero(allowed)


def packed(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector, ...) as blocks: one row with the bytes of each column.

    Vectors of a block are padded with zeros to its longest one. Further columns are long.
    """
    more = [c for c in rows.columns if c not in ("id", "label", "vector")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(lo, BLOCK_ROWS)
                vectors = part.column("vector")
                lengths = np.diff(vectors.offsets.to_numpy())
                matrix = np.zeros((part.num_rows, max(1, lengths.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
                values = [part.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "label", *more)]
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in (*values, matrix.tobytes())],
                                                 names=["id", "label", *more, "vector"])

    return rows.select("id", "label", *more, "vector").mapInArrow(
        pack, ", ".join(f"{c} binary" for c in ("id", "label", *more, "vector")))


def _best_of_pairs(pick: Callable, by: list[str], k: int) -> Callable:
    """Run `pick` on every pair of blocks of a task and keep the best `k` of each group `by`.

    `pick(anchors, rows)` gets the columns of two blocks and returns arrays score, id and `by`.
    """
    names = [*by, "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                anchors, rows = {}, {}
                for name in batch.schema.names:
                    values = np.frombuffer(batch.column(name)[i].as_buffer(), np.int64)
                    side = anchors if name.startswith("anchor_") else rows
                    side[name.removeprefix("anchor_")] = values
                for side in (anchors, rows):
                    side["vector"] = side["vector"].reshape(len(side["id"]), -1)
                held.append(pick(anchors, rows))
                size += len(held[-1]["id"])
                if size > HELD_ROWS:
                    held = [_merged(held, by, k)]
                    size = len(held[0]["id"])
                    if size > HELD_ROWS // 2:       # too many anchors to hold: hand over and go on
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][n]) for n in names], names=names)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in map(_merged(held, by, k).get, names)], names=names)
    return run


def _merged(tables: list[dict], by: list[str], k: int) -> dict:
    return best({n: np.concatenate([t[n] for t in tables]) for n in tables[0]}, by, k)


def _positives(k: int) -> Callable:
    def pick(anchors: dict, rows: dict) -> dict:
        """Rows of each anchor's own label other than itself; labels are multiplied one by one."""
        found = [[np.zeros(0, np.int64)] * 3]
        for label in np.intersect1d(anchors["label"], rows["label"]):
            a, r = np.flatnonzero(anchors["label"] == label), np.flatnonzero(rows["label"] == label)
            scores = inner_products(anchors["vector"][a], rows["vector"][r])
            i, j = top_of_tile(scores, anchors["id"][a][:, None] != rows["id"][r], k)
            found.append((anchors["id"][a[i]], rows["id"][r[j]], scores[i, j]))
        return best(dict(zip(("anchor_id", "id", "score"), map(np.concatenate, zip(*found)))), ["anchor_id"], k)
    return pick


def _negatives(k: int, least: int, most: int) -> Callable:
    def pick(anchors: dict, rows: dict) -> dict:
        """Rows of other labels in the window of each positive; an anchor's row is multiplied once."""
        ids, which = np.unique(anchors["id"], return_index=True)
        scores = inner_products(anchors["vector"][which], rows["vector"])
        others = anchors["label"][which][:, None] != rows["label"]
        found = []
        for lo in range(0, len(anchors["id"]), 256):
            pair = np.arange(lo, min(lo + 256, len(anchors["id"])))
            own = np.searchsorted(ids, anchors["id"][pair])
            score, positive = scores[own], anchors["positive_score"][pair][:, None]
            within = (100 * score >= least * positive) & (100 * score <= most * positive)
            i, j = top_of_tile(score, others[own] & within, k)
            found.append((anchors["id"][pair[i]], anchors["positive_id"][pair[i]], anchors["positive_score"][pair[i]],
                          rows["id"][j], score[i, j]))
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        return best(dict(zip(names, map(np.concatenate, zip(*found)))), ["anchor_id", "positive_id"], k)
    return pick


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """Merge what the tasks kept: the best `k` rows of each group, with their `rank`."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90) -> DataFrame:
    """Negatives for every anchor and each of its best positives.

    `rows` has id, label and vector (array of long). A row's score is its inner product with
    the anchor; higher scores come first, ties by smaller id. An anchor's positives are the
    first `positives` other rows of its label. Their negatives are the first `negatives` rows
    of other labels whose score is `least` to `most` per cent of the positive's.

    Rows with a null id, label or vector take no part. Of rows that share an id the one with
    the greatest label, then vector, counts. Shorter vectors are padded with zeros. Scores are
    exact if 100 times their value fits in 64 bits. No anchors or rows give no result.
    """
    known = rows.where("id is not null and label is not null and vector is not null").select(
        "id", F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
    tasks = 1 + rows.count() // (4 * BLOCK_ROWS)
    known = stored(known.repartition(tasks, "id").groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"),
                   "scored-rows")
    anchors = known.where(is_anchor)

    def against_all(side: DataFrame, pick: Callable, by: list[str], k: int) -> DataFrame:
        """The best rows for each row of `side`, a query set, among all rows, block by block."""
        blocks = stored(packed(side), "anchor-blocks")
        pairs = packed(known).crossJoin(blocks.select(*[F.col(c).alias(f"anchor_{c}") for c in blocks.columns]))
        columns = ", ".join(f"{c} bigint" for c in (*by, "id", "score"))
        return _first(pairs.mapInArrow(_best_of_pairs(pick, by, k), columns), by, k)

    near = stored(against_all(anchors, _positives(positives), ["anchor_id"], positives).select(
        F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    by = ["anchor_id", "positive_id", "positive_score"]
    found = against_all(anchors.join(near, "id"), _negatives(negatives, least, most), by, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """id, label and vector: components times `scale`, rounded down to whole numbers.

    The vector is null if it is null or holds a null or non-finite component.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.select(F.col("vec_id").alias("id"), "label", F.when(finite, vector).alias("vector"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives for every hundredth embedding, after relabelling every seventh row."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"), 256)
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("id") % 100 == 0)
