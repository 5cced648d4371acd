"""Whitening of embeddings: projections on the main axes of variance, each scaled to variance 1.

Vectors are taken as fixed-point numbers, so that all sums are exact integers: they don't
depend on partitions or on the order in which tasks end, and a task that runs again adds the same.
Spark sums the products of centred entries.  The eigenvectors of the covariance are found in
single precision and then corrected by the iteration of Ogita and Aishima, which needs matrix
products only.  Axes whose eigenvalues lie too close together to be told apart at one step are
solved anew among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers up to this size are exact as doubles.
EXACT = 2.0**53
STEPS = 30


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors gives: axes are columns, by falling variance."""

    count: int
    base: np.ndarray       # whole part of each dimension's mean
    rest: np.ndarray       # sum of each dimension's entries above that base, 0 to count - 1
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Whitened rows of a matrix of fixed-point vectors; NaN along axes without variance."""
        centred = (steps - self.base).astype(float) - self.rest / max(self.count, 1)
        flat = self.variances <= 0
        return np.where(flat, np.nan, centred @ self.axes / np.sqrt(np.where(flat, 1.0, self.variances)))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """A vector's entries in steps of 1/``scale``, rounded down, plus ``offset``.

    Null for a vector that is null or holds an entry that is null, infinite or not a number.
    """
    number = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(number(x)) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(number(x) * scale) + offset))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _totals(vectors: DataFrame, sums: Callable[[np.ndarray], Iterator[np.ndarray]], kind: str) -> dict[int, object]:
    """Entry-wise totals of the arrays that ``sums`` makes of each batch of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _matrices(batches):
            for values in sums(matrix):
                yield pa.record_batch({"at": np.arange(values.size), "value": values.ravel().astype(float)})

    parts = vectors.mapInArrow(add, "at long, value double")
    return dict(parts.groupBy("at").agg(F.sum(F.col("value").cast(kind))).collect())


def _products(matrix: np.ndarray, base: np.ndarray) -> Iterator[np.ndarray]:
    """Products of centred entries, over as many rows at once as keep the sums exact."""
    centred = (matrix - base).astype(float)
    rows = max(1, int(min(len(matrix), EXACT / max(1.0, np.abs(centred).max() ** 2))))
    for start in range(0, len(centred), rows):
        part = centred[start:start + rows]
        yield part.T @ part


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Fit the whitening of a column of fixed-point vectors (``fixed_point``) on all rows.

    Null and empty vectors take no part, nor do those of another length than most.  None without
    any vector.  The driver holds a few square matrices of one row and column per dimension.
    Products of entries over 2^26 steps from the mean are rounded to 16 digits.
    """
    known = vectors.select(F.col(column).alias("vector")).where(F.size("vector") > 0)
    size = F.size("vector")
    most = known.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    dims, count = most["size"], most["count"]
    known = known.where(size == dims)
    totals = _totals(known, lambda matrix: iter([matrix.sum(axis=0)]), "decimal(38,0)")
    sums = [int(totals[at]) for at in range(dims)]
    base = np.array([total // count for total in sums])
    rest = np.array([total % count for total in sums])
    products = _totals(known, lambda matrix: _products(matrix, base), "decimal(38,0)")
    # count^2 times the covariance, in whole numbers.
    exact = [count * int(products[i * dims + j]) - int(rest[i]) * int(rest[j]) for i in range(dims) for j in range(dims)]
    covariance = np.array(exact, dtype=object).astype(np.longdouble).reshape(dims, dims) / np.longdouble(count) ** 2
    variances, axes = eigenvectors(covariance)
    return Whitening(count, base, rest, axes[:, :components].astype(float), variances[:components].astype(float),
                     float(np.trace(covariance)))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix of extended precision.

    Eigenvalues that are nothing but rounding are 0.
    """
    scale = np.abs(matrix).max()
    if scale == 0:
        return np.zeros(len(matrix), matrix.dtype), np.eye(len(matrix), dtype=matrix.dtype)
    scaled = matrix / scale
    axes = np.linalg.eigh(scaled.astype(np.float32))[1].astype(matrix.dtype)
    axes, values, near = _settle(scaled, axes)
    for group in _clusters(values, near):
        axes[:, group] = axes[:, group] @ _solve_apart(scaled, axes[:, group])
    axes = _settle(scaled, axes)[0]
    axes /= np.sqrt((axes * axes).sum(axis=0))
    values = ((scaled @ axes) * axes).sum(axis=0)
    values[values < len(matrix) * np.finfo(matrix.dtype).eps] = 0
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, axes[:, order]


def _settle(matrix: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corrected axes, their eigenvalues, and which pairs of these are too near to part."""
    for _ in range(STEPS):
        axes, values, near, change = _refine(matrix, axes)
        if change < 1e-10:  # the next step would be the square of this one
            break
    return axes, values, near


def _refine(matrix: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One correction of all axes; also the eigenvalues, which pairs are too near to part, and the size of the step."""
    skew = np.eye(len(matrix), dtype=matrix.dtype) - axes.T @ axes
    turned = axes.T @ (matrix @ axes)
    values = np.diag(turned) / (1 - np.diag(skew))
    error = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(skew.astype(float)))
    error += np.sqrt(len(matrix) * np.finfo(matrix.dtype).eps)  # over a smaller gap, rounding would make large steps
    gaps = values[None, :] - values[:, None]
    near = np.abs(gaps) <= error
    step = np.where(near, skew / 2, (turned + values[None, :] * skew) / np.where(near, 1, gaps))
    return axes + axes @ step, values, near, float(np.abs(step).max())


def _clusters(values: np.ndarray, near: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of two or more axes that are chained by too near eigenvalues."""
    order = np.argsort(values)
    apart = ~near[order[:-1], order[1:]]
    for group in np.split(order, np.flatnonzero(apart) + 1):
        if len(group) > 1:
            yield group


def _solve_apart(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The rotation that parts axes of nearly equal eigenvalues, from their differences alone."""
    inner = axes.T @ (matrix @ axes)
    inner -= np.eye(len(inner), dtype=matrix.dtype) * (np.trace(inner) / len(inner))
    size = np.abs(inner).max()
    if size == 0:
        return np.eye(len(inner), dtype=matrix.dtype)
    inner = (inner / size).astype(float)
    return np.linalg.eigh((inner + inner.T) / 2)[1].astype(matrix.dtype)


def _decimals(values: np.ndarray, missing: np.ndarray) -> pa.Array:
    kind = pa.decimal128(38, 0)
    if values.dtype == object:
        return pa.array([None if gone else int(x) for x, gone in zip(values, missing)], kind)
    return pa.array(values, mask=missing).cast(kind)


def whiten(vector: Column, model: Whitening) -> Column:
    """Whitened values of a column of fixed-point vectors, and how far each vector lies from the mean.

    ``whitened`` holds one double per component, null along an axis without variance.
    ``deviation`` is the exact sum over dimensions of (count x entry - sum of entries)^2.
    Both are null for a vector that is null or of another length than the model's.
    """
    @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def apply(vectors: pa.Array) -> pa.Array:
        fits = vectors.value_lengths().fill_null(-1).to_numpy() == len(model.base)
        steps = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(model.base))
        values = model.project(steps)
        away = model.count * (steps - model.base) - model.rest
        if away.size and len(model.base) * float(np.abs(away).max()) ** 2 >= 2.0**62:
            away = away.astype(object)
        deviation = np.zeros(len(fits), dtype=away.dtype)
        deviation[fits] = (away * away).sum(axis=1)
        offsets = np.concatenate([[0], np.cumsum(fits * values.shape[1])]).astype(np.int32)
        flat = pa.array(values.ravel(), from_pandas=True)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), flat, mask=pa.array(~fits)), _decimals(deviation, ~fits)], names=["whitened", "deviation"])

    return apply(vector)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """The largest entry by which the covariance of all whitened vectors differs from the identity.

    Axes without variance don't count.
    """
    used = model.variances > 0
    kept = int(used.sum())
    if not kept:
        return 0.0
    known = vectors.select(F.col(column).alias("vector")).where(F.size("vector") == len(model.base))

    def sums(matrix: np.ndarray) -> Iterator[np.ndarray]:
        # Whitened vectors have their mean at zero.
        values = model.project(matrix)[:, used]
        yield values.T @ values

    totals = _totals(known, sums, "double")
    covariance = np.array([totals[at] for at in range(kept * kept)]).reshape(kept, kept) / model.count
    return float(np.abs(covariance - np.eye(kept)).max())
