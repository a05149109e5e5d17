"""Embedding whitening by spectral divide and conquer.

One pass sums the vectors, a second one the products of the centred vectors. The
covariance is then split by polar decompositions (QDWH: a dynamically weighted Halley
iteration on QR factors): the polar factor of the covariance less a shift tells the
components above the shift from those below, each side is an invariant subspace, and
both are split again until single components are left. Only matrices of the vectors'
length squared reach the driver; the projection goes to every task.

Vectors that are null or hold null or non-finite entries take no part, nor do those of
another length than most. Repeated rows count each. Components without variance cannot
be whitened and are left out; an empty table has none and gives no rows. Further columns
are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)


def polar(a: np.ndarray) -> np.ndarray:
    """The symmetric orthogonal polar factor of a symmetric matrix."""
    x, one = a / np.linalg.norm(a), np.eye(len(a))
    try:
        least = min(1.0, max(EPS, 1 / np.linalg.norm(np.linalg.inv(x))))
    except np.linalg.LinAlgError:
        least = EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (p + q * least ** 2) / (1 + r * least ** 2))
        if moved < EPS ** (1 / 3) and 1 - least < 10 * EPS:
            break
    return x


def components(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of a symmetric matrix, in no order."""
    size = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    mean = a.trace() / size if size else 0.0
    if size < 2 or np.linalg.norm(a - np.diag(np.diag(a))) <= EPS * scale:
        return np.diag(a).copy(), np.eye(size)
    probe, best = np.random.default_rng(size), None
    # A shift too close to an eigenvalue splits badly; the best of several is taken.
    for shift in (np.median(np.diag(a)), mean, *np.quantile(np.diag(a), [0.4, 0.6, 0.3, 0.7])):
        above = (polar(a - shift * np.eye(size)) + np.eye(size)) / 2
        count = int(round(above.trace()))
        if not 0 < count < size:
            continue
        basis = np.linalg.qr(above @ probe.standard_normal((size, count)))[0]
        basis = np.linalg.qr(above @ basis, mode="complete")[0]
        upper, lower = basis[:, :count], basis[:, count:]
        error = np.linalg.norm(lower.T @ a @ upper)
        if best is None or error < best[0]:
            best = error, upper, lower
        if error <= 10 * size * EPS * scale:
            break
    if best is None:  # all eigenvalues agree to the last digits
        return np.diag(a).copy(), np.eye(size)
    values, vectors = [], []
    for side in best[1:]:
        part = side.T @ a @ side
        value, vector = components((part + part.T) / 2, scale)
        values.append(value)
        vectors.append(side @ vector)
    return np.concatenate(values), np.hstack(vectors)


@dataclass
class Whitening:
    """Count and sums of the fitted vectors, and their components by falling variance."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def projection(self, limit: int | None) -> np.ndarray:
        """Columns that give whitened values of centred vectors."""
        some = np.flatnonzero(self.variances > EPS * len(self.variances) * self.total)[:limit]
        return self.directions[:, some] / np.sqrt(self.variances[some])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(i, v) rows of finite vectors."""
    return vectors.select(F.col(id_col).alias("i"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "size(v) > 0 and forall(v, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))")


def _centred(column: pa.Array, count: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean; whole numbers lose nothing before the one division."""
    return (column.flatten().to_numpy().reshape(-1, len(sums)) * count - sums) / count


def _covariance(rows: DataFrame, count: int, sums: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections, with divisor ``count``."""
    size = len(sums) if projection is None else projection.shape[1]

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = _centred(batch.column(0), count, sums)
            x = x if projection is None else x @ projection
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist())], ["k", "g"])

    parts = rows.select("v").mapInArrow(products, "k int, g array<double>")
    found = parts.groupBy("k").agg(F.array(*(F.sum(F.col("g")[j]) for j in range(size))).alias("g"))
    return np.array([r.g for r in sorted(found.collect())]) / count


def _of_size(rows: DataFrame, size: int) -> DataFrame:
    return rows.where(F.size("v") == size)


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """Mean and components of all usable vectors."""
    rows = usable(vectors, id_col, vector_col)
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    rows, count = _of_size(rows, usual["d"]), usual["count"]
    sums = rows.select(F.posexplode("v").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("s")).orderBy("k")
    sums = np.array([r.s for r in sums.collect()])
    values, directions = components(_covariance(rows, count, sums))
    order = np.argsort(-values, kind="stable")
    return Whitening(count, sums, values[order], directions[:, order], float(values.sum()))


def identity_error(vectors: DataFrame, model: Whitening, limit: int | None = None, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> float:
    """Largest entry by which the whitened vectors' covariance differs from the identity."""
    projection = model.projection(limit)
    if not projection.size:
        return 0.0
    rows = _of_size(usable(vectors, id_col, vector_col), len(model.sums))
    found = _covariance(rows, model.count, model.sums, projection)
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(vectors: DataFrame, model: Whitening, limit: int | None = None, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector, whitened) of every usable vector, for up to ``limit`` components."""
    rows, projection = _of_size(usable(vectors, id_col, vector_col), len(model.sums)), model.projection(limit)
    kind = dict(rows.dtypes)["i"]

    def run(batches):
        for batch in batches:
            white = _centred(batch.column(1), model.count, model.sums) @ projection
            ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                ["vec_id", "vector", "whitened"])

    return rows.mapInArrow(run, f"vec_id {kind}, vector array<double>, whitened array<double>")
