"""Whitening of embeddings by the leading eigenvectors of their covariance.

Spark removes repeated vectors, adds them up exactly and sums their centred products; only a
matrix as wide as a vector reaches the driver. There the spectrum is sliced: the pivots of an
LDLᵀ factorization of V - s·I tell how many eigenvalues lie above s, so bisection isolates each
leading eigenvalue, Rayleigh quotient iteration converges to it, and two more counts certify
its number. All rows are then projected in one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.linking import stored
from nestload.session import read_table

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
#: Eigenvalues below this share of the greatest one are rounding noise: nothing to whiten.
LEAST_SHARE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`, by the inertia of its LDLᵀ.

    Pivots of one or two rows are taken where they are greatest, which keeps the factors of an
    indefinite matrix small.
    """
    a = matrix - shift * np.eye(len(matrix))
    bound, positive = (1 + np.sqrt(17)) / 8, 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p = int(diagonal.argmax())
        beside = np.abs(np.triu(a, 1))
        i, j = np.unravel_index(beside.argmax(), a.shape)
        if diagonal[p] == 0 and beside[i, j] == 0:
            break
        chosen = [p] if diagonal[p] >= bound * beside[i, j] else [int(i), int(j)]
        rest = np.delete(np.arange(len(a)), chosen)
        pivot, side = a[np.ix_(chosen, chosen)], a[np.ix_(rest, chosen)]
        positive += int(pivot[0, 0] > 0) if len(chosen) == 1 else 1     # two rows: one of each sign
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(pivot, side.T)
        a = (a + a.T) / 2
    return positive


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """The eigenvalue near `shift` and its unit vector, at right angles to the vectors `found`."""
    v = rng.standard_normal(len(matrix))
    size = np.abs(matrix).max()
    for step in range(60):
        v -= found.T @ (found @ v)
        v /= np.linalg.norm(v)
        rho = shift if step < 2 else float(v @ matrix @ v)      # first find the vector's direction
        if step > 2 and np.linalg.norm(matrix @ v - rho * v) <= 4e-15 * size * len(v) ** 0.5:
            break
        try:
            v = np.linalg.solve(matrix - rho * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:       # `rho` is the eigenvalue to the last bit
            v = np.linalg.solve(matrix - (rho + 1e-15 * size) * np.eye(len(matrix)), v)
    return float(v @ matrix @ v), v


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` greatest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are equal to double precision have any orthonormal vectors of their space.
    Those that are zero beside the greatest one are left out.
    """
    values, vectors = [], np.zeros((0, len(matrix)))
    radius = float(np.abs(matrix).sum(1).max(initial=0))
    rng, noise = np.random.default_rng(0), 1e-13 * radius
    while radius > 0 and len(values) < min(k, len(matrix)):
        number = len(values) + 1
        low, high = -radius, radius * (1 + 1e-9)
        while high - low > noise:       # low < the eigenvalue of this number <= high
            middle = (low + high) / 2
            if count_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
            if high - low < 1e-3 * abs(high) and count_above(matrix, low) == number and count_above(matrix, high) == number - 1:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, rng)
                if (low <= value <= high and count_above(matrix, value - noise) == number
                        and count_above(matrix, value + noise) == number - 1):
                    break
        else:                           # equal eigenvalues: no slice holds one alone
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, rng)
        if value <= LEAST_SHARE * (values or [radius])[0]:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def covariance(rows: DataFrame, n: int, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance (divisor `n`) of `centred(x)` over the column `x` of `rows`.

    Each task adds up its products and Spark adds up the tasks', entry by entry.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                z = centred(_matrix(batch.column(0)))
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    sums = (rows.select("x").mapInArrow(products, "products array<double>")
            .select(F.posexplode("products").alias("entry", "product"))
            .groupBy("entry").agg(F.sum("product").alias("product")).toArrow())
    out = np.zeros(size * size)
    out[sums["entry"].to_numpy()] = sums["product"].to_numpy()
    return out.reshape(size, size) / n


def whitened(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of `rows` (id, x: array of long) on the leading components of the covariance.

    The fit takes each distinct vector once. Returns a row for each vector and component: id,
    component (from 1), n (distinct vectors), deviation (squared distance of n·x from the sum of
    all, exact; null if it exceeds a long), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened fit is from the identity).

    Rows whose vector is null, empty, or of another length than most take no part. Components
    without variance are left out, so equal vectors, and empty tables, give no rows.
    """
    rows = rows.where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    schema = (f"id {dict(rows.dtypes)['id']}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    size = usual["size"]
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).orderBy("i").toArrow()["s"].to_numpy()
    mean, rest = np.divmod(sums, n)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - mean) - rest / n        # whole numbers first: no digits are lost to a common offset

    cov = covariance(fit, n, size, centred)
    values, vectors = leading_eigenpairs(cov, components)
    k, trace = len(values), float(np.trace(cov))
    if not k:
        return rows.sparkSession.createDataFrame([], schema)
    projection = vectors.T / np.sqrt(values)
    error = float(np.abs(covariance(fit, n, k, lambda x: centred(x) @ projection) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), k)
            fits = (n * centred(x)) ** 2 @ np.ones(size) < 2.0 ** 63 * (1 - 1e-9)
            deviation = ((n * (x - mean) - rest) ** 2).sum(1)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": pa.array(deviation[each], mask=~fits[each]),
                "whitened": (centred(x) @ projection).ravel(), "explained": np.tile(values / trace, len(x)),
                "identity_error": np.full(len(each), error)})

    return rows.select("id", "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, held as whole numbers, on the first sixteen components."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    rows = read_table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), x.alias("x"))
    return whitened(rows).withColumnRenamed("id", "vec_id")
