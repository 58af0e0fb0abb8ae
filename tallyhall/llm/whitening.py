"""Whitening of embeddings: directions without correlation, each with variance one.

The leading components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors. Each step multiplies all
vectors by one direction, and their weights by all vectors, in two short distributed passes; only vectors with as many
entries as the embeddings have come back. The singular value decomposition of the small bidiagonal matrix then gives
components and deviations, without ever forming a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.session import materialize

#: Entries are kept as whole multiples of 1 / RESOLUTION, so sums over any number of vectors are exact.
RESOLUTION = 256
ENTRIES_PER_BLOCK = 1 << 20
#: Partial results that the driver adds up by itself.
PARTIALS_AT_DRIVER = 256
#: Numbers below this share of the vectors' overall size count as zero.
NOTHING = 1e-12


class Whitening(NamedTuple):
    """What whitening needs to know: ``components`` has a unit direction a row, ``deviations`` their standard deviations.

    ``n`` different vectors with the ``sums`` of their whole-number entries were fitted. ``explained`` is each component's
    share of the variance, ``identity_error`` the largest difference between the whitened vectors' covariance and the
    identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.n)) @ self.components.T / self.deviations


def whole_numbers(vector: Column) -> Column:
    """The entries in units of 1 / RESOLUTION, rounded down; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * RESOLUTION)))


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """A column of vectors as matrices, one for each length that occurs."""
    lengths, entries = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        yield entries[np.repeat(lengths == length, lengths)].reshape(-1, length)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of bytes, in the smallest whole-number type that holds them."""
    for batch in batches:
        for matrix in _matrices(batch.column(0)):
            size = next(s for s in (1, 2, 4, 8) if s == 8 or np.abs(matrix).max() < 1 << 8 * s - 1)
            for part in np.array_split(matrix, -(-matrix.size // ENTRIES_PER_BLOCK)):
                yield pa.RecordBatch.from_pydict({
                    "length": pa.array([part.shape[1]], pa.int32()), "n": pa.array([len(part)], pa.int64()),
                    "block": pa.array([part.astype(f"<i{size}").tobytes()], pa.binary())})


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for length, n, block in zip(*(column.to_pylist() for column in batch.columns)):
            yield np.frombuffer(block, f"<i{len(block) // (n * length)}").reshape(n, length)


def total(blocks: DataFrame, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function(matrix)`` over all blocks. Tasks add up their blocks, and further tasks their results if many."""
    def added(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = None
        for array in arrays:
            result = array if result is None else result + array
        if result is not None:
            yield pa.RecordBatch.from_pydict({"kind": [result.dtype.str], "sum": [result.tobytes()]})

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(value, kind) for b in batches for kind, value in zip(*(c.to_pylist() for c in b.columns)))

    parts = blocks.mapInArrow(lambda batches: added(map(function, _unpack(batches))), "kind string, sum binary")
    if (n := blocks.rdd.getNumPartitions()) > PARTIALS_AT_DRIVER:
        parts = parts.repartition(int(n ** 0.5)).mapInArrow(lambda batches: added(read(batches)), parts.schema)
    return sum(np.frombuffer(part.sum, part.kind) for part in parts.collect())


def bidiagonalise(blocks: DataFrame, mean: np.ndarray, size: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """``steps`` orthonormal directions (rows) and the upper bidiagonal matrix of the centred vectors in them.

    With X for the centred vectors, direction v gives the weights u = Xv, and these the next direction Xᵀu, both made
    orthogonal to all earlier ones. Weights, one for each vector, are never stored: each u is X times a short vector.
    """
    draw = np.random.default_rng(1)
    directions, shorts = np.zeros((0, len(mean))), np.zeros((0, len(mean)))
    matrix, following, beta = np.zeros((steps, steps)), np.zeros(len(mean)), 0.0

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - directions.T @ (directions @ v)
        return v

    for step in range(steps):
        if beta <= NOTHING * size:  # nothing new follows from the directions so far
            beta, following = 0.0, orthogonal(draw.standard_normal(len(mean)))
            following /= np.linalg.norm(following)
        directions = np.vstack([directions, following])
        short = following - beta * shorts[-1] if step else following
        for _ in range(3):
            def products(x: np.ndarray, short=short, earlier=shorts) -> np.ndarray:
                u = (x - mean) @ short
                return np.append(earlier @ ((x - mean).T @ u), u @ u)
            *overlaps, square = total(blocks, products)
            left = square - np.dot(overlaps, overlaps)
            short = short - np.array(overlaps) @ shorts
            if left > square / 4:  # else rounding may hide what is left: measure it again
                break
        alpha = max(0.0, left) ** 0.5
        if alpha <= NOTHING * size:
            alpha, short = 0.0, np.zeros(len(mean))
        else:
            short = short / alpha
        shorts = np.vstack([shorts, short])
        matrix[step, step], matrix[max(0, step - 1), step] = alpha, beta if step else alpha
        if step + 1 < steps:
            following = orthogonal(total(blocks, lambda x, short=short: (x - mean).T @ ((x - mean) @ short)))
            beta = float(np.linalg.norm(following))
            following = following / (beta or 1)
    return directions, matrix


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 4, steps: int | None = None) -> Whitening:
    """Fit up to ``components`` leading components to the different vectors of a table.

    Vectors that are null, empty or hold null or not finite entries are left out, and so are those of another length than
    most have. Components without variance are not returned, so an empty table, or one that repeats a single vector, has
    none. ``steps`` bounds the number of steps, each of two passes; as many as a vector has entries, the default, find
    repeated deviations too. For vectors with thousands of entries, a few times ``components`` usually suffice.
    """
    exact = vectors.select(whole_numbers(F.col(vector)).alias("x")).where("x is not null").distinct()
    blocks = materialize(exact.mapInArrow(_pack, "length int, n long, block binary"), "vector-blocks")
    most = blocks.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    length, n = most
    blocks = blocks.where(F.col("length") == length)
    sums = total(blocks, lambda x: x.sum(0, dtype=np.int64))
    if n == 1:
        return Whitening(n, sums, np.zeros((0, length)), np.zeros(0), np.zeros(0), 0.0)
    variance = float(total(blocks, lambda x: np.square(x - sums / n).sum(keepdims=True).ravel())[0]) / n
    size = (n * variance) ** 0.5
    directions, matrix = bidiagonalise(blocks, sums / n, size, min(length, steps or length))
    _, values, rotation = np.linalg.svd(matrix)
    kept = (values > 1e-9 * size)[:components].nonzero()[0]
    found = Whitening(n, sums, rotation[kept] @ directions, values[kept] / n ** 0.5, values[kept] ** 2 / n / variance, 0.0)
    covariance = total(blocks, lambda x: (found.apply(x).T @ found.apply(x)).ravel()).reshape(len(kept), -1) / n
    return found._replace(identity_error=float(np.abs(covariance - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector that could be fitted: its key, its ``whitened`` coordinates and its ``deviation`` from the mean.

    ``deviation`` is the exact squared distance between ``n`` times the whole-number vector and the ``sums`` of the fitted
    ones. Repeated rows stay; other columns are not looked at.
    """
    rows = vectors.select(F.col(key).alias("key"), whole_numbers(F.col(vector)).alias("x")).where(
        (F.size("x") == len(model.sums)) & (F.size("x") > 0))
    n, sums = model.n, model.sums
    square_of_sums = sum(int(s) ** 2 for s in sums)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices(batch.column(1)):
                wide = float(np.abs(x).max()) * max(float(np.abs(x).max()), float(np.abs(sums).max())) * len(sums) >= 2 ** 62
                exact = x.astype(object) if wide else x
                deviation = [n * n * int(a) - 2 * n * int(b) + square_of_sums
                             for a, b in zip((exact * exact).sum(1), exact @ sums)]
                whitened = model.apply(x)
                offsets = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(offsets, whitened.ravel())], [key, "deviation", "whitened"])

    return rows.mapInArrow(transform, T.StructType([
        T.StructField(key, rows.schema["key"].dataType), T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
