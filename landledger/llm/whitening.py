"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is added up over all vectors by Spark. Its eigenvectors are first
found in single precision and then corrected by matrix products in extended
precision (Ogita and Aishima), which doubles the number of right digits each time.
Eigenvalues too close for that correction are parted by solving the small problem
that their vectors span.

Only sums per dimension, and per pair of dimensions, come to the driver: their
number depends on the vectors' length, not on how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Components whose eigenvalue is a smaller part of the largest have no variance to speak of.
RANK_TOLERANCE = 1e-13


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns, right to double precision.

    Starts from single-precision eigenvectors. Vectors of equal eigenvalues are
    some orthonormal basis of their space.
    """
    a = np.asarray(matrix, np.longdouble)
    size = len(a)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        product = a @ x
        r, s = np.eye(size) - x.T @ x, x.T @ product
        values = np.diag(s) / (1 - np.diag(r))
        # Eigenvalues nearer than the error that is left can't be told apart by the correction.
        error = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ e
        for cluster in _clusters(values, error):
            x[:, cluster] = _part(a, x[:, cluster])
        if error < 1e-17 * size or np.abs(e).max() < 1e-18:
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(0))
    return (values[order] * scale).astype(float), x.astype(float)


def _clusters(values: np.ndarray, error: float) -> list[np.ndarray]:
    """Groups of two or more neighbouring eigenvalues, each within ``error`` of the next."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1)
    return [group for group in groups if len(group) > 1]


def _part(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turns the vectors of one cluster towards the eigenvectors within the space they span.

    The cluster's mean is taken off first, so the small differences fill the whole precision.
    """
    centre = np.einsum("ij,ij->", x, a @ x) / x.shape[1]
    small = x.T @ (a @ x - centre * x)
    size = np.abs(small).max()
    if not size:
        return x
    small = (small + small.T) / (2 * size)
    return x @ np.linalg.eigh(small.astype(float))[1].astype(np.longdouble)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``project`` turns centred vectors (rows) into whitened ones."""

    count: int
    sums: np.ndarray
    project: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.count, self.sums)


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean, which isn't rounded first where they hold whole numbers."""
    return (x * count - sums) / count if x.dtype.kind == "i" else x - sums / count


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there, has entries, and holds neither null nor non-finite ones."""
    values = F.transform(column, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def _matrices(batches: Iterator[pa.RecordBatch], size: int, column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        values = batch.column(column)
        if pc.any(pc.not_equal(pc.list_value_length(values), size)).as_py():
            raise ValueError(f"vectors differ in length; expected {size} entries")
        yield batch, values.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, column: str, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Adds up an array that ``part`` makes of each batch's vectors; only one such array is returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, size):
            total = part(x) + (0 if total is None else total)
        if total is not None:
            flat = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    rows = vectors.select(column).mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.orderBy("place").toArrow()["value"].to_numpy()


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Fits a whitening to all of ``vectors``; None if there are none.

    ``column`` holds arrays of one length, of whole numbers or of doubles, without
    nulls (see ``usable``). Sums of whole numbers are exact. There are at most
    ``components`` components, and none for directions without variance.
    """
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    size = first[0]
    whole = vectors.schema[column].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    totals = _summed(vectors, column, size, lambda x: np.append(x.sum(0), x.dtype.type(len(x))), "long" if whole else "double")
    count, sums = int(totals[-1]), totals[:-1]

    def products(x: np.ndarray) -> np.ndarray:
        centred = _centred(x, count, sums)
        return centred.T @ centred

    covariance = _summed(vectors, column, size, products, "double").reshape(size, size) / count
    values, basis = refined_eigenvectors(covariance)
    kept = min(components, int((values > RANK_TOLERANCE * max(values[0], 0)).sum()))
    project = basis[:, :kept] / np.sqrt(values[:kept])

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([_centred(x, count, sums) @ project, np.ones(len(x))])
        return white.T @ white

    found = _summed(vectors, column, size, moments, "double").reshape(kept + 1, kept + 1) / count
    centre = found[-1, :-1]
    error = np.abs(found[:-1, :-1] - np.outer(centre, centre) - np.eye(kept)).max(initial=0)
    return Whitening(count, sums, project, values[:kept] / np.trace(covariance) if kept else values[:0], float(error))


def whitened(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """Every row with its vector replaced by the whitened one, an array of a double per component.

    All other columns stay as they are. The rows must be ones that ``fit`` could take.
    """
    size = len(fitted.sums)

    def run(values: pa.Array) -> pa.Array:
        if not len(values):
            return pa.array([], pa.list_(pa.float64()))
        [(_, x)] = _matrices([pa.RecordBatch.from_arrays([values], ["x"])], size)
        white = fitted.centred(x) @ fitted.project
        offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))

    return vectors.withColumn(column, F.arrow_udf(run, "array<double>")(column))
