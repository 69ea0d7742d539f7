"""Whitening of embeddings: projections on their leading principal components, scaled to unit variance.

The covariance matrix is never formed. A block Jacobi-Davidson search on the
driver holds a few vectors of the embeddings' length and asks Spark for
centred products of the covariance with them, one distributed pass for a
whole block of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.session import run_path

# Embeddings become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Bytes of one stored block of vectors.
BLOCK_BYTES = 4 << 20
# Entries from here on don't fit a 64-bit number once scaled and count as not finite.
LARGEST = float(1 << 52)

# A residual this small against the largest eigenvalue is down to the rounding of double precision.
TOLERANCE = 5e-14
INNER_STEPS = 2
OUTER_STEPS = 200


@dataclass
class Components:
    """Principal components (columns of ``vectors``) of ``n`` vectors with exact per-dimension ``sums``."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(Decimal(s) / self.n) for s in self.sums])


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and entries (as doubles) of vectors without null, non-finite or too large entries."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("entries"))
    return rows.where(F.expr(f"size(entries) > 0 and forall(entries, c -> c is not null and abs(c) < {LARGEST:.0f}D)"))


def _matrix(entries: pa.Array) -> np.ndarray:
    """Whole-number vectors of a batch, one per row."""
    flat = entries.flatten().to_numpy(zero_copy_only=False).reshape(len(entries), -1)
    return np.floor(SCALE * flat).astype(np.int64) + SHIFT


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole-number vectors: their bytes, their number and their exact sums."""
    for batch in batches:
        matrix = _matrix(batch.column(0)) if len(batch) else np.zeros((0, 1), np.int64)
        step = max(1, BLOCK_BYTES // (8 * matrix.shape[1]))
        for k in range(0, len(matrix), step):
            part = matrix[k : k + step]
            safe = float(np.abs(part.astype(float)).max()) * len(part) < 2**62
            sums = part.sum(axis=0) if safe else part.astype(object).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes()], pa.binary()), pa.array([len(part)], pa.int64()),
                 pa.array([[Decimal(int(s)) for s in sums]], pa.list_(pa.decimal128(38, 0)))],
                ["data", "n", "sums"],
            )


def _summed(blocks: DataFrame, mean: np.ndarray, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of the array that ``of`` makes from a block's centred vectors."""
    shape = of(np.zeros((1, len(mean)))).shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for data in batch.column(0):
                total += of(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = blocks.select("data").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(shape)
    for cell, value in cells.collect():
        total.flat[cell] = value
    return total


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the span of the orthonormal columns of ``known``."""
    basis = np.hstack(known)
    room = len(new) - basis.shape[1]
    kept = []
    for v in new.T:
        length = np.linalg.norm(v)
        for _ in range(3):
            for against in (basis, *kept):
                v = v - against @ (against.T @ v)
        rest = np.linalg.norm(v)
        if len(kept) < room and rest > 1e-10 * length:
            kept.append((v / rest)[:, None])
    return np.hstack(kept) if kept else np.zeros((len(new), 0))


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``, after ``steps`` steps of MINRES.

    All columns advance together: ``product`` applies every column's own operator to it in one call.
    """
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / np.maximum(beta, tiny)
    w_old, w, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    # The last two Givens rotations, and what is left of the right side.
    c_old, s_old, c, s = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    left, last = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v) - last * v_old
        alpha = np.sum(v * p, axis=0)
        p = p - alpha * v
        following = np.linalg.norm(p, axis=0)
        above2, mid = s_old * last, c_old * last
        above1, diagonal = c * mid + s * alpha, c * alpha - s * mid
        length = np.hypot(diagonal, following)
        done = length <= tiny
        length = np.where(done, 1, length)
        c_old, s_old, c, s = c, s, diagonal / length, following / length
        w_old, w = w, (v - above1 * w - above2 * w_old) / length
        x = x + np.where(done, 0, c * left) * w
        left = -s * left
        v_old, v = v, p / np.maximum(following, tiny)
        last = following
    return x


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], size: int, count: int, largest_basis: int = 160
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products.

    Block Jacobi-Davidson: Ritz pairs of a growing subspace; for all pairs that
    are not exact yet, correction equations projected away from the pairs found
    are solved roughly by MINRES, and the corrections enlarge the subspace.
    Pairs whose residual is down to rounding are locked.
    """
    locked, locked_values = np.zeros((size, 0)), []
    basis = _orthonormal(np.random.default_rng(1).standard_normal((size, min(count, size))), locked)
    image = product(basis)
    for _ in range(OUTER_STEPS):
        inner = basis.T @ image
        values, small = np.linalg.eigh((inner + inner.T) / 2)
        values, small = values[::-1], small[:, ::-1]
        basis, image = basis @ small, image @ small
        scale = max([abs(values[0]), *locked_values])
        wanted = min(count - len(locked_values), len(values))
        residual = image[:, :wanted] - values[:wanted] * basis[:, :wanted]
        residual -= locked @ (locked.T @ residual)
        # A subspace that fills the whole space holds the exact pairs.
        full = basis.shape[1] + locked.shape[1] >= size
        exact = (np.linalg.norm(residual, axis=0) <= TOLERANCE * scale) | full
        ready = int(np.argmin(exact)) if not exact.all() else wanted
        locked, locked_values = np.hstack([locked, basis[:, :ready]]), [*locked_values, *values[:ready]]
        basis, image, values, residual = basis[:, ready:], image[:, ready:], values[ready:], residual[:, ready:]
        if len(locked_values) == count:
            order = np.argsort(locked_values)[::-1]
            return np.array(locked_values)[order], locked[:, order]
        if basis.shape[1] + count > largest_basis:
            basis, image = basis[:, : largest_basis // 2], image[:, : largest_basis // 2]
        near = np.hstack([locked, basis[:, : residual.shape[1]]])

        def project(v: np.ndarray) -> np.ndarray:
            return v - near @ (near.T @ v)

        shift = values[: residual.shape[1]]
        step = minres(lambda v: project(product(v) - shift * v), -project(residual), INNER_STEPS)
        new = _orthonormal(np.hstack([step, residual]), locked, basis)[:, : max(count, 1)]
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, count)), locked, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"eigenvectors did not settle in {OUTER_STEPS} steps")


def fit(vectors: DataFrame, count: int = 8) -> Components | None:
    """Principal components of all usable vectors (see ``whiten``); None if there is no usable vector."""
    spark = vectors.sparkSession
    usable = _usable(vectors)
    lengths = usable.groupBy(F.size("entries").alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return None
    path = run_path(spark, "whitening")
    usable.where(F.size("entries") == length[0]).select("entries").mapInArrow(
        _blocks, "data binary, n long, sums array<decimal(38,0)>"
    ).write.parquet(path)
    blocks = spark.read.parquet(path)
    sums = blocks.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect()
    found = Components(sums[0][1], [int(r[2]) for r in sums], np.zeros(0), np.zeros((length[0], 0)), 0.0)
    n, mean = found.n, found.mean
    blocks = blocks.select("data").persist()
    try:
        found.trace = float(_summed(blocks, mean, lambda x: np.square(x).sum(axis=0)).sum()) / n
        if found.trace > 0:
            values, directions = leading_eigenpairs(
                lambda b: _summed(blocks, mean, lambda x: x.T @ (x @ b)) / n, length[0], min(count, length[0])
            )
            real = values > 1e-12 * found.trace
            found.values, found.vectors = values[real], directions[:, real]
            project = found.vectors / np.sqrt(found.values)
            centre = _summed(blocks, mean, lambda x: (x @ project).sum(axis=0)) / n

            def square(x: np.ndarray) -> np.ndarray:
                white = x @ project - centre
                return white.T @ white

            covariance = _summed(blocks, mean, square) / n
            found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    finally:
        blocks.unpersist()
    return found


def _deviations(matrix: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of (n*x - S)^2 per vector, exact; None where 64 bits can't hold it."""
    rough = np.square(n * matrix.astype(float) - np.array(sums, float)).sum(axis=1)
    if len(rough) and rough.max() >= 2**62 or max(map(abs, sums)) >= 2**62:
        exact = ((n * matrix.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]
    return np.square(n * matrix - np.array(sums, np.int64)).sum(axis=1).tolist()


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Whitened coordinates of every vector: one row per vector and principal component, up to ``count``.

    ``vectors`` has vec_id and embedding; other columns are ignored. Rows whose
    vector is null, empty, or holds a null, non-finite or huge entry (2^52 or
    more) are left out, and so are vectors of another length than the most
    frequent one (of equally frequent lengths, the greatest). Each entry c
    counts as floor(1024*c) + 100000. Components without variance are left out,
    so equal vectors, a single vector or an empty table give no rows. Repeated
    rows count as often as they occur.

    Columns: vec_id, component (from 1, falling variance), n (vectors used),
    deviation (exact sum of (n*x - S)^2, S being the sums over all vectors;
    null beyond 64 bits), whitened, explained (share of the total variance) and
    identity_error (how far the whitened covariance is from the identity).
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    found = fit(vectors, count)
    if found is None or not len(found.values):
        return vectors.sparkSession.createDataFrame([], schema)
    names = [field.split()[0] for field in schema.split(", ")]
    k, mean, project = len(found.values), found.mean, found.vectors / np.sqrt(found.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            matrix = _matrix(batch.column(1))
            rows = len(matrix)
            deviation = pa.array(_deviations(matrix, found.n, found.sums), pa.int64())
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, found.n)), deviation.take(each), pa.array(((matrix - mean) @ project).ravel()),
                 pa.array(np.tile(found.values / found.trace, rows)), pa.array(np.full(rows * k, found.identity_error))],
                names,
            )

    return _usable(vectors).where(F.size("entries") == len(mean)).mapInArrow(run, schema)
