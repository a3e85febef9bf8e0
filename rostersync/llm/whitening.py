"""Whiten embeddings along their strongest principal components.

The covariance of the distinct vectors is summed up by Spark.  Its largest eigenvalues are
then found as intervals of the spectrum, by the FEAST method:

* Inertia counts (the signs of the pivots of a symmetric elimination) tell how many
  eigenvalues lie above a number.  They place narrow intervals around the wanted ones.
* A contour integral of the resolvent, by quadrature over complex shifts, filters a random
  block of vectors down to the eigenvectors of the interval.
* Rayleigh-Ritz extracts eigenpairs from the filtered block, until their residuals vanish
  and as many lie in the interval as the inertia counts say.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.session import work_folder

EPS = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from pivot signs alone.

    The largest entry picks each pivot: one on the diagonal counts by its sign; a pair
    off the diagonal always has one positive and one negative eigenvalue.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a) and np.abs(a).max() > 0:
        diagonal = np.abs(np.diag(a))
        beside = np.abs(a - np.diag(np.diag(a)))
        if diagonal.max() >= 0.64 * beside.max():
            pivot = [int(diagonal.argmax())]
            above += a[pivot[0], pivot[0]] > 0
        else:
            pivot = list(np.unravel_index(beside.argmax(), a.shape))
            above += 1
        rest = np.delete(np.arange(len(a)), pivot)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(
            a[np.ix_(pivot, pivot)], a[np.ix_(pivot, rest)])
    return int(above)


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int, nodes: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues in an interval, falling, and their unit eigenvectors as columns."""
    block = np.random.default_rng(0).standard_normal((len(matrix), block_size(expected, len(matrix))))
    centre, radius = (low + high) / 2, (high - low) / 2
    # Gauss nodes on the upper half circle; the lower half gives the complex conjugate.
    at, weight = np.polynomial.legendre.leggauss(nodes)
    turn = np.exp(1j * np.pi * (at + 1) / 2)
    for _ in range(50):
        filtered = sum(w / 2 * (radius * t * np.linalg.solve(
            (centre + radius * t) * np.eye(len(matrix)) - matrix, block)).real for t, w in zip(turn, weight))
        basis = np.linalg.qr(filtered)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        inside = (values > low) & (values < high)
        if inside.sum() == expected:
            error = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0)
            if error.max() <= 100 * EPS * np.abs(matrix).sum(axis=0).max():
                order = np.flatnonzero(inside)[::-1]
                return values[order], block[:, order]
    raise ArithmeticError(f"{int(inside.sum())} of {expected} eigenvalues found between {low} and {high}")


def narrow_intervals(matrix: np.ndarray, low: float, high: float, inside: int) -> list[tuple[float, float, int]]:
    """Split an interval with ``inside`` eigenvalues until few others lie close to each part.

    A filter can't tell eigenvalues just outside from those inside, so both must fit in a block.
    """
    margin = (high - low) / 2
    near = eigenvalues_above(matrix, low - margin) - eigenvalues_above(matrix, high + margin)
    if near <= block_size(inside, len(matrix)):
        return [(low, high, inside)]
    # Not the very middle, where spectra of round numbers have values.
    middle = low + 0.4937 * (high - low)
    upper = eigenvalues_above(matrix, middle) - eigenvalues_above(matrix, high)
    return [part for lo, hi, n in ((middle, high, upper), (low, middle, inside - upper)) if n
            for part in narrow_intervals(matrix, lo, hi, n)]


def block_size(expected: int, limit: int) -> int:
    """Vectors that are filtered to find ``expected`` eigenvalues."""
    return min(limit, 2 * expected + 4)


def strongest_components(covariance: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``top`` largest positive eigenvalues of a covariance, falling, and their unit eigenvectors.

    Eigenvalues within rounding of 0 don't count.
    """
    trace = float(np.trace(covariance))
    low, high = len(covariance) * 8 * EPS * trace, trace * (1 + 1e-9)
    rank = eigenvalues_above(covariance, low) if trace > 0 else 0
    if not rank:
        return np.zeros(0), np.zeros((len(covariance), 0))
    # Raise the lower end until few unwanted values are left, or none can be told apart.
    above, lowest, tried = rank, low, high
    while above > top and tried - lowest > 1e-6 * lowest:
        middle = (lowest + tried) / 2
        count = eigenvalues_above(covariance, middle)
        if count >= top:
            above, lowest = count, middle
        else:
            tried = middle
    parts = [eigenpairs_between(covariance, *part)[1] for part in narrow_intervals(covariance, lowest, high, above)]
    # One more Rayleigh-Ritz step makes vectors of neighbouring intervals orthogonal.
    basis = np.linalg.qr(np.hstack(parts))[0]
    values, inner = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:top], (basis @ inner)[:, ::-1][:, :top]


@dataclass
class Whitening:
    """Mean and components of the distinct vectors, and how well they whiten them."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors (rows)."""
        return self.centred(x) @ self.vectors / np.sqrt(self.values)


def _rows(column: pa.Array, kind: str = "int64") -> np.ndarray:
    """An Arrow column of lists of one length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def _added_up(table: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of a matrix that ``of`` makes from each batch of vectors ``x``; only this sum reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = of(_rows(batch.column(0)))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["i", "row"])

    rows = table.select("x").mapInArrow(run, f"i int, row array<{kind}>")
    sums = rows.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    out = np.zeros((max(r.i for r in sums) + 1, max(r.j for r in sums) + 1), np.int64 if kind == "long" else float)
    for r in sums:
        out[r.i, r.j] = r.v
    return out


def fit_whitening(vectors: DataFrame, top: int = 4) -> Whitening | None:
    """Fit on each distinct integer vector ``x`` once; None for an empty table."""
    folder = work_folder(vectors.sparkSession, "whitening")
    vectors.select("x").distinct().write.parquet(folder)
    fit = vectors.sparkSession.read.parquet(folder)
    n = fit.count()
    if not n:
        return None
    sums = _added_up(fit, lambda x: x.sum(axis=0)[None, :], "long")[0]
    mean = sums / n
    covariance = _added_up(fit, lambda x: (x - mean).T @ (x - mean), "double") / n
    covariance = (covariance + covariance.T) / 2
    values, found = strongest_components(covariance, top)
    model = Whitening(n, sums, values, found, values / max(np.trace(covariance), EPS), 0.0)
    if len(values):
        # Sums and products of the whitened vectors in one matrix.
        def moments(x: np.ndarray) -> np.ndarray:
            w = model.apply(x)
            return np.vstack([w.sum(axis=0), w.T @ w])

        found = _added_up(fit, moments, "double") / n
        spread = found[1:] - np.outer(found[0], found[0])
        model.identity_error = float(np.abs(spread - np.eye(len(values))).max())
    return model


def whiten(
    table: DataFrame, top: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Rows (key, component, n, deviation, whitened, explained, identity_error): ``top`` components for each vector.

    Entries are multiplied by ``scale`` and rounded down to integers, so that sums are exact.
    Rows whose vector is null, holds a null or isn't finite are left out, and so are vectors
    of another length than most have.  Repeated rows are returned each but fitted once; a null
    key stays.  Components without variance are left out: equal vectors, a single one and an
    empty table give no rows.  ``deviation`` is the exact squared distance from the mean, times n squared.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = table.where(F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("k"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x"))
    lengths = whole.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n"))
    usual = lengths.where("d > 0").orderBy(F.desc("n"), F.desc("d")).first()
    whole = whole.where(F.size("x") == (usual.d if usual else -1))
    model = fit_whitening(whole, top)
    schema = ("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    kind = dict(table.dtypes)[key]
    if model is None or not len(model.values):
        return table.sparkSession.createDataFrame([], f"`{key}` {kind}, {schema}")
    shared = table.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.values)
        for batch in batches:
            x = _rows(batch.column(1))
            far = np.abs(x.astype(float) * m.n - m.sums).max(initial=0)
            # Beyond 62 bits the squares are summed as Python integers.
            exact = x if far**2 * x.shape[1] < 2**62 else x.astype(object)
            deviation = ((exact * m.n - m.sums.astype(exact.dtype)) ** 2).sum(axis=1)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), m.n)), pa.array(deviation[each].tolist(), pa.decimal128(38, 0)),
                pa.array(m.apply(x).ravel()), pa.array(np.tile(m.explained, len(x))),
                pa.array(np.full(len(each), m.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, f"`{key}` {kind}, {schema}")
