"""Whitens embeddings along their strongest directions.

The directions are found by subspace iteration.  The covariance matrix is never
built: each pass over the distributed vectors multiplies it with a narrow block.  A
Chebyshev polynomial of it, one pass per degree, damps the part of the spectrum that
isn't wanted.  Then the block is made orthonormal (QR), turned to the best
eigenvectors within it (Rayleigh-Ritz) and filtered again, until the eigenvectors are
certified by their residuals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import work_root

SCALE = 256
BLOCK_ROWS = 4096
# Largest residual |Vv - ev| of a certified eigenvector, in parts of the largest eigenvalue.
TOLERANCE = 1e-13
RESULT = ("vec_id {id}, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def integer_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(vec_id, x) with x = floor(scale * entry), as long.

    Left out: null and empty vectors, those with a null, non-finite or unrepresentable
    entry, and those of another length than most (of equally frequent lengths the greatest counts).
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0 ** 45))
    rows = rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(vec_id).alias("vec_id"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    return rows.filter(F.size("x") == lengths.agg(F.max_by("size", F.struct("count", "size"))).scalar())


def _blocks(vectors: DataFrame) -> DataFrame:
    """The vectors, packed many to a row."""
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = batch.column("x").slice(at, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.flatten().to_numpy().tobytes()], pa.binary()), pa.array([len(x)])], ["block", "rows"])

    return vectors.select("x").mapInArrow(pack, "block binary, rows long")


def _total(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of ``of_block`` over all blocks.  Each partition sends one sum of that size to the driver."""
    def run(batches):
        total = 0
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows").to_pylist(), strict=True):
                total = total + of_block(np.frombuffer(block, np.int64).reshape(rows, -1)).ravel()
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    return sum(np.frombuffer(r["total"], kind) for r in blocks.mapInArrow(run, "total binary").collect())


def _filtered(multiply, q: np.ndarray, vq: np.ndarray, degree: int, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of V times q; small on eigenvalues up to ``cut``, and 1 at ``top``.  vq is Vq."""
    half = cut / 2
    sigma = first = half / (top - half)
    before, now = q, (vq - half * q) * sigma / half
    for _ in range(degree - 1):
        follow = 1 / (2 / first - sigma)
        before, now = now, (multiply(now) - half * now) * 2 * follow / half - sigma * follow * before
        sigma = follow
    return now


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], dims: int, count: int, width: int = 32,
                         degree: int = 10, tolerance: float = TOLERANCE, rounds: int = 200
                         ) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and unit eigenvectors (columns) of a covariance matrix V.

    ``multiply`` returns V times a block of up to ``width`` columns.
    """
    q = np.linalg.qr(np.random.default_rng(5).standard_normal((dims, min(dims, max(width, 2 * count)))))[0]
    worst = np.inf
    for _ in range(rounds):
        vq = multiply(q)
        ritz, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        before, worst = worst, np.abs(vq - q * ritz)[:, :count].max()
        # Rounding may keep a residual just above the tolerance; then it no longer falls.
        if worst <= tolerance * ritz[0] or before / 2 < worst <= 100 * tolerance * ritz[0]:
            return np.maximum(ritz[:count], 0), q[:, :count]
        q = np.linalg.qr(_filtered(multiply, q, vq, degree, max(ritz[-1], 1e-6 * ritz[0]), ritz[0]))[0]
    raise ArithmeticError(f"eigenvectors not found in {rounds} rounds; residual {worst}")


def whiten_embeddings(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4,
                      scale: int = SCALE, width: int = 32) -> DataFrame:
    """A row for each usable vector and component, numbered by falling variance.

    Mean and directions are fitted on each different vector once; n is their number.
    ``deviation`` is the exact squared distance from the mean times n squared (null beyond a long),
    ``whitened`` the centred vector along the component in standard deviations (null if the component has
    no variance), ``explained`` the component's share of all variance, and ``identity_error`` how far the
    covariance of all whitened components is from the identity.  Vectors that
    ``integer_vectors`` leaves out and other columns have no rows; nor has an empty table.
    """
    spark = rows.sparkSession
    work_root(spark)
    schema = RESULT.format(id=rows.select(vec_id).schema[0].dataType.simpleString())
    x = integer_vectors(rows, vec_id, vector, scale)
    # As many partitions as the cluster has cores, however many vectors: there are dozens of passes.
    blocks = _blocks(x.select("x").distinct()).checkpoint().coalesce(spark.sparkContext.defaultParallelism)
    n = blocks.agg(F.sum("rows")).first()[0]
    if not n:
        return spark.createDataFrame([], schema)
    sums = _total(blocks, lambda b: b.sum(axis=0), int)
    dims, mean = len(sums), sums / n

    def multiply(q):
        def of_block(b):
            centred = (n * b - sums) / n
            return centred.T @ (centred @ q)
        return _total(blocks, of_block).reshape(dims, -1) / n

    variance = _total(blocks, lambda b: np.square((n * b - sums) / n).sum(axis=0)).sum() / n
    values, vectors = leading_eigenvectors(multiply, dims, min(components, dims), width)
    varies = values > 1e-12 * max(variance, 1e-300)
    turn = vectors[:, varies] / np.sqrt(values[varies])

    def squared(b):
        whitened = (b - mean) @ turn
        return whitened.T @ whitened

    error = np.abs(_total(blocks, squared).reshape(len(turn.T), -1) / n - np.eye(len(turn.T))).max() if varies.any() else None
    explained = values / variance if variance else np.zeros(len(values))

    def score(batches):
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            b = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, dims)
            apart = n * b - sums
            # Sums of squares wrap around in 64 bits, so they are exact wherever they fit.
            far = np.square(apart).sum(axis=1)
            fits = np.square(n * b.astype(float) - sums).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            whitened = np.full((len(b), k), np.nan)
            whitened[:, varies] = (apart / n) @ turn
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(b)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(b))), pa.array(np.full(len(b) * k, n)),
                pa.array(np.repeat(far, k), mask=np.repeat(~fits, k)),
                pa.array(whitened.ravel(), mask=np.tile(~varies, len(b))), pa.array(np.tile(explained, len(b))),
                pa.array([error] * len(b) * k, pa.float64())], [c.split()[0] for c in RESULT.split(", ")])

    return x.mapInArrow(score, schema)
