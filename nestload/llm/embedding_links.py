"""Find near-duplicate embeddings with an inverted multi-index.

Each half of a unit vector has a codebook of its own; a pair of codewords is a cell of a
product grid. A vector is stored in its nearest cell and visits further cells in order of
their distance, up to the distance at which the target recall is reached. That distance is
measured beforehand on sampled vectors moved by the similarity threshold. Vectors that meet in
a cell are compared exactly in double precision. Codebooks come from a bounded sample; every
vector is indexed and searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.linking import classes, in_block_pairs, stored
from nestload.session import read_table

SAMPLE_ROWS = 10_000
CELL_ROWS = 32          # vectors that a cell of the grid holds on average
BLOCK_ROWS = 4096       # vectors that one block of a crowded cell holds
RECALL = 0.999


class MultiIndex:
    """Codebooks of both halves and the distance up to which cells are visited."""

    def __init__(self, sample: np.ndarray, codewords: int, least: float, recall: float = RECALL, seed: int = 0):
        rng = np.random.default_rng(seed)
        half = sample.shape[1] // 2
        self.books = [_codebook(part, codewords, rng) for part in (sample[:, :half], sample[:, half:])]
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        moved = least * sample + np.sqrt(1 - least ** 2) * aside
        home = [d.argmin(1) for d in self.distances(moved)]
        at = np.arange(len(sample))
        extra = sum(d[at, h] - d.min(1) for d, h in zip(self.distances(sample), home))
        self.reach = float(np.quantile(extra, recall)) + 1e-9 if len(sample) else 0.0

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their codewords, less what all have in common."""
        half = self.books[0].shape[1]
        return [(b ** 2).sum(1) - 2 * part @ b.T for part, b in zip((vectors[:, :half], vectors[:, half:]), self.books)]

    def visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector, cell, whether it is the vector's own) of all visits.

        The sequences of codewords of both halves, nearest first, are walked together: row by
        row of the grid up to where the summed distance exceeds the reach. Of two cells that
        would visit each other only the higher visits the lower, so a pair meets once.
        """
        first, second = (d - d.min(1, keepdims=True) for d in self.distances(vectors))
        width = second.shape[1]
        home = first.argmin(1) * width + second.argmin(1)
        order = [np.argsort(d, 1) for d in (first, second)]
        near, far = (np.take_along_axis(d, o, 1) for d, o in zip((first, second), order))
        rows, cells = [], []
        for step in range(near.shape[1]):
            active = np.flatnonzero(near[:, step] <= self.reach)
            if not len(active):
                break
            within = near[active, step, None] + far[active] <= self.reach
            row, column = np.nonzero(within)
            rows.append(active[row])
            cells.append(order[0][active[row], step] * width + order[1][active[row], column])
        row, cell = np.concatenate(rows), np.concatenate(cells)
        keep = cell <= home[row]
        return row[keep], cell[keep], (cell == home[row])[keep]


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres of sampled half vectors."""
    centres = points[rng.permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        order = np.argsort(nearest, kind="stable")
        own, first = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[own] = np.add.reduceat(points[order], first) / np.diff([*first, len(points)])[:, None]
    return centres


def usual_length(embeddings: DataFrame) -> int:
    """The length that most vectors of the table have, the greater one of equally frequent ones."""
    lengths = embeddings.select(F.size("embedding").alias("length")).where("length > 0").groupBy("length").count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def unit_vectors(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a finite vector of length `size` other than zero, and those vectors at norm one."""
    values = lists.to_pylist()
    good = np.array([i for i, v in enumerate(values) if v and len(v) == size and None not in v], np.int64)
    vectors = np.array([values[i] for i in good], np.float64).reshape(len(good), size)
    norms = np.linalg.norm(vectors, axis=1)
    fine = np.isfinite(vectors).all(1) & np.isfinite(norms) & (norms > 0)
    return good[fine], vectors[fine] / norms[fine, None]


def _join_cell(least: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        left, right = key[2].as_py(), key[3].as_py()
        sigs, copies, blocks, own = (table.column(n).to_numpy() for n in ("sig", "copies", "block", "own"))
        raw = table.column("vector").combine_chunks()
        vectors = np.frombuffer(b"".join(v.as_buffer() for v in raw), np.float64).reshape(len(sigs), -1)
        links, root = np.zeros(len(sigs), np.int64), np.arange(len(sigs))
        stored_here = np.flatnonzero(own)
        for lo in range(0, len(sigs), 1024):
            probe = np.arange(lo, min(lo + 1024, len(sigs)))
            near = vectors[probe] @ vectors[stored_here].T >= least
            # Two stored vectors meet once; in a pair of blocks, only across the blocks.
            near &= ~own[probe][:, None] | (probe[:, None] < stored_here)
            if left != right:
                near &= blocks[probe][:, None] != blocks[stored_here]
            q, h = np.nonzero(near)
            q, h = probe[q], stored_here[h]
            np.add.at(links, q, copies[h])
            np.add.at(links, h, copies[q])
            for a, b in zip(q.tolist(), h.tolist()):
                while root[a] != a:
                    root[a] = root[root[a]]
                    a = root[a]
                while root[b] != b:
                    root[b] = root[root[b]]
                    b = root[b]
                root[max(a, b)] = min(a, b)
        hit = np.flatnonzero(links)
        tops = root[hit]
        while (root[tops] != tops).any():
            tops = root[tops]
        return pa.table({"sig": sigs[hit], "root": sigs[tops], "links": links[hit]})
    return run


def near_vectors(embeddings: DataFrame, least: float = 0.98, recall: float = RECALL) -> DataFrame:
    """vec_id, n_links and component_id of every row of `embeddings` (vec_id, embedding, label).

    Two rows link if their labels are equal and the cosine of their vectors is at least
    `least`. A row with a null label, or whose vector is null, empty, zero, of another length
    than most or holds a null or non-finite number, links with nothing. Repeated rows and equal vectors link with each
    other and are compared with others once. `component_id` is the smallest vec_id that links
    reach. Other columns are ignored.
    """
    size = usual_length(embeddings)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = unit_vectors(batch.column(1), size)
            data: list[bytes | None] = [None] * batch.num_rows
            for i, v in zip(good.tolist(), vectors):
                data[i] = v.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(data, pa.binary())],
                                             names=["vec_id", "label", "vector"])

    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).mapInArrow(
        prepare, "vec_id bigint, label bigint, vector binary")
    sig = F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(), F.xxhash64("label", "vector"))
    rows = stored(rows.withColumn("sig", sig), "unit-vectors")
    distinct = rows.where("sig is not null").groupBy("sig", "label", "vector").agg(F.count("*").alias("copies"))
    n = rows.where("sig is not null").count()
    draw = F.pmod(F.col("sig"), F.lit(1 << 20)) < math.ceil(min(1.0, SAMPLE_ROWS / max(1, n)) * (1 << 20))
    sample = rows.where("sig is not null").where(draw).select("vector").orderBy("sig").limit(2 * SAMPLE_ROWS).toArrow()
    if not len(sample):
        found = rows.sparkSession.createDataFrame([], "sig bigint, root bigint, links bigint")
        return classes(rows.select("vec_id", "sig"), found, "vec_id").drop("sig")
    points = np.stack([np.frombuffer(v.as_buffer()) for v in sample.column(0).combine_chunks()])
    codewords = int(np.clip(np.sqrt(n / CELL_ROWS), 1, 1024))
    index = rows.sparkSession.sparkContext.broadcast(MultiIndex(points, codewords, least, recall))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                part = batch.slice(lo, 1024)
                vectors = np.stack([np.frombuffer(v.as_buffer()) for v in part.column("vector")])
                row, cell, own = index.value.visit(vectors)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(own)],
                                                 names=[*part.schema.names, "cell", "own"])

    visits = distinct.mapInArrow(visit, "sig bigint, label bigint, vector binary, copies bigint, cell bigint, own boolean")
    blocks = in_block_pairs(stored(visits, "cell-visits"), ["label", "cell"], F.lit(1), BLOCK_ROWS)
    found = blocks.groupBy("label", "cell", "left_block", "right_block").applyInArrow(
        _join_cell(least), "sig bigint, root bigint, links bigint")
    return classes(rows.select("vec_id", "sig"), found, "vec_id").drop("sig")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
