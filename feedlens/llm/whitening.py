"""Whitening of embeddings: uncorrelated components of unit variance.

Covariances come from variances alone: the variance of the sum of two
dimensions exceeds the sum of their variances by twice their covariance. All
sums are exact integers, centred before they are squared, so neither a large
mean nor the order of the rows costs a digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20  # numbers worked on at a time
LARGEST = 2.0 ** 50  # quantised entries beyond this count as this
SMALLEST_SHARE = 1e-11  # of the largest variance; below it, rounding would show


def _blocks(batch: pa.RecordBatch, size: int, steps: int, shift: int) -> Iterator[np.ndarray]:
    """The embeddings of a batch as rows of whole numbers, a bounded number at a time."""
    entries = np.asarray(batch["embedding"].flatten(), dtype=np.float64).reshape(-1, size)
    for start in range(0, len(entries), max(BLOCK // size, 1)):
        block = np.floor(np.clip(entries[start:start + max(BLOCK // size, 1)] * steps, -LARGEST, LARGEST))
        yield block.astype(np.int64) + shift


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values`` as 64-bit integers if ``factor`` times their largest square fits, else as Python's."""
    largest = max(int(np.abs(values).max(initial=0)), 1)
    return values if largest ** 2 * factor < 1 << 62 else values.astype(object)


def _pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums over the rows of the square of each dimension, then of each sum of two dimensions."""
    centred = _exact(centred, 4 * len(centred))
    sums = [(centred ** 2).sum(axis=0)]
    for i in range(centred.shape[1] - 1):
        sums.append(((centred[:, i + 1:] + centred[:, i:i + 1]) ** 2).sum(axis=0))
    return np.concatenate(sums)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned. ``basis`` has one column per component, by falling variance.

    Entry c of a vector is the whole number floor(``steps`` * c) + ``shift``.
    ``sums`` are those of each dimension over all ``n`` vectors; ``explained`` is
    each component's share of the total variance.
    """

    n: int
    sums: list[int]
    basis: np.ndarray
    explained: list[float]
    steps: int
    shift: int

    def _centred(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances from the rounded-down means, and what these lack as a whole number of n-ths."""
        return (block - np.array([s // self.n for s in self.sums], dtype=np.int64),
                np.array([s % self.n for s in self.sums], dtype=np.int64))

    def _project(self, block: np.ndarray) -> np.ndarray:
        centred, rest = self._centred(block)
        return (centred - rest / self.n) @ self.basis

    def _deviations(self, block: np.ndarray) -> list[int | None]:
        centred, rest = self._centred(block)
        centred = _exact(centred, 4 * self.n ** 2 * block.shape[1])
        found = ((centred * self.n - rest) ** 2).sum(axis=1).tolist()
        return [d if d < 1 << 63 else None for d in found]

    def whiten(self, vectors: DataFrame) -> DataFrame:
        """vec_id, deviation and whitened (array of double) of every row that takes part.

        Deviation is the squared distance from the mean times n squared, exact;
        null where it does not fit 64 bits.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start, components = 0, self.basis.shape[1]
                for block in _blocks(batch, len(self.sums), self.steps, self.shift):
                    places = np.arange(len(block) + 1, dtype=np.int32) * components
                    yield pa.record_batch({
                        "vec_id": batch["vec_id"][start:start + len(block)],
                        "deviation": pa.array(self._deviations(block), pa.int64()),
                        "whitened": pa.ListArray.from_arrays(places, self._project(block).ravel())})
                    start += len(block)

        return _usable(vectors, len(self.sums)).mapInArrow(run, "vec_id long, deviation long, whitened array<double>")

    def identity_error(self, vectors: DataFrame) -> float:
        """The largest difference between the covariances of the whitened ``vectors`` and the identity."""
        k = self.basis.shape[1]

        def products(block: np.ndarray) -> np.ndarray:
            white = self._project(block)
            return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

        sums = np.array(_summed(vectors, products, len(self.sums), self.steps, self.shift, "double"))
        if not k:
            return 0.0
        means = sums[:k] / self.n  # next to zero, as the rows are centred already
        return float(np.abs(sums[k:].reshape(k, k) / self.n - np.outer(means, means) - np.eye(k)).max())


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    length = F.size("embedding") > 0 if size is None else F.size("embedding") == size
    return vectors.where(F.col("embedding").isNotNull() & length & finite).select(F.col("vec_id").cast("long"), "embedding")


def _summed(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], size: int, steps: int, shift: int,
            total: str = "decimal(38,0)") -> list:
    """``parts`` of all blocks, added up. Tasks add up their own, so each sends one row per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for block in _blocks(batch, size, steps, shift):
                found = parts(block)
                found = found if found.dtype == np.float64 else found.astype(object)
                sums = found if sums is None else sums + found
        if sums is not None:
            values = pa.array(sums) if total == "double" else pa.array(map(Decimal, sums), pa.decimal128(38, 0))
            yield pa.record_batch({"part": pa.array(range(len(sums)), pa.int32()), "total": values})

    rows = _usable(vectors, size).mapInArrow(run, f"part int, total {total}")
    # As many rows as the covariance matrix has entries, whatever the number of vectors.
    return [r[1] for r in sorted(rows.groupBy("part").agg(F.sum("total")).collect())]


def fit(vectors: DataFrame, components: int = 32, steps: int = 64, shift: int = 1_000_000) -> Whitening | None:
    """Learn to whiten ``vectors`` (``vec_id``, ``embedding``) from every row that takes part.

    Vectors that are null, empty or hold null or non-finite entries take no
    part, nor do those of another length than most (the longer one if two are as
    frequent). Repeated rows count each. Returns None if no row takes part.

    At most ``components`` components are kept, and only those that vary:
    constant or repeated dimensions add none.
    """
    lengths = _usable(vectors).groupBy(F.size("embedding").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most
    sums = [int(s) for s in _summed(vectors, lambda block: _exact(block, len(block)).sum(axis=0), size, steps, shift)]
    means = np.array([s // n for s in sums], dtype=np.int64)
    squares = [int(s) for s in _summed(vectors, lambda block: _pair_squares(block - means), size, steps, shift)]

    rest = [s % n for s in sums]  # what centring at whole numbers left over
    own = [n * square - r ** 2 for square, r in zip(squares, rest, strict=False)]
    covariance = np.diag([v / n ** 2 for v in own])
    pairs = iter(squares[size:])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)

    variances, vectors_of = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(), 0) * SMALLEST_SHARE]
    basis = vectors_of[:, order]
    basis = basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(len(order))])  # reruns agree in sign
    return Whitening(n, sums, basis / np.sqrt(variances[order]), (variances[order] / np.trace(covariance)).tolist(),
                     steps, shift)
