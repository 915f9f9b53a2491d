"""Whitens embedding vectors: components without correlation, each of variance one.

1. Every task keeps the spectrum (eigenvalues and eigenvectors) of the scatter
   of its vectors around their mean. New vectors enter by rank-one updates: the
   secular equation gives the new eigenvalues, and directions that an update
   does not touch are set aside (deflation). A block of vectors is first
   condensed to as few rows with the same scatter as a vector has entries, so
   that the number of updates does not grow with the block.
2. Spectra of several tasks combine in a tree: each direction of one is a
   rank-one update of the other, and so is the distance of their means.
3. One pass over all vectors measures their covariance in the basis found
   (Rayleigh-Ritz), which brings the components to double precision. Another
   pass measures how far the whitened vectors are from being uncorrelated.

Vectors are whole numbers, so counts, sums and deviations are exact. What moves
between tasks is a few matrices as wide as a vector, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.session import stored

FAN_IN = 16  # states that one task of the tree combines
BLOCK = 8192  # vectors that are condensed at once
STATE = "place long, whole binary, real binary"
ROUNDING = np.finfo(float).eps

State = tuple[np.ndarray, np.ndarray]  # whole numbers and real ones
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def _close_values(values: np.ndarray, z: np.ndarray, vectors: np.ndarray, tiny: float) -> None:
    """Turn directions of (nearly) equal eigenvalue so that the update touches only one of them."""
    for i in np.nonzero(np.diff(values) <= tiny)[0]:
        length = np.hypot(z[i], z[i + 1])
        if z[i] and length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of ``1 + sum(weights / (poles - x))``, as a table of pole minus root.

    One root lies above each pole. It is measured from the nearer of the two
    poles around it, so that the differences keep their digits.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    left = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(0) >= 0
    left[-1] = True
    origin = np.where(left, poles, ends)
    low, high = np.where(left, 0, poles - ends), np.where(left, ends - poles, 0)
    away = poles[:, None] - origin
    for _ in range(80):
        x = (low + high) / 2
        above = 1 + (weights[:, None] / (away - x)).sum(0) >= 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    return away - np.where(left, high, low)


def add_direction(values: np.ndarray, vectors: np.ndarray, u: np.ndarray,
                  weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a scatter after ``weight * outer(u, u)`` is added; eigenvalues rise."""
    vectors = vectors.copy()
    z = np.sqrt(weight) * (u @ vectors)
    tiny = 8 * ROUNDING * max(values[-1], z @ z)
    _close_values(values, z, vectors, tiny)
    touched = np.abs(z) * np.sqrt(z @ z) > tiny
    if not touched.any():
        return values, vectors
    poles, z = values[touched], z[touched]
    away = _secular_roots(poles, z * z)
    # The weights for which the computed roots are exact keep the new directions orthogonal.
    gaps = poles[:, None] - np.append(poles[1:], np.inf)
    below = np.tril(np.ones_like(away, bool), -1)
    gaps[below] = (poles[:, None] - poles)[below]
    gaps[:, -1] = -1.0
    ratio = away / gaps
    exact = np.sqrt(np.abs(ratio.prod(1)))
    turned = np.copysign(exact, z)[:, None] / away
    turned /= np.sqrt((turned * turned).sum(0))
    values = values.copy()
    values[touched] = poles - away.diagonal()
    vectors[:, touched] = vectors[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, exact sum, mean and spectrum of the scatter around the mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Spectrum":
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, n: int, total: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter around their own mean is ``rows.T @ rows``."""
        if self.n:
            apart = total / n - self.total / self.n
            self.values, self.vectors = add_direction(self.values, self.vectors, apart, n * self.n / (n + self.n))
        for row in rows:
            if row.any():
                self.values, self.vectors = add_direction(self.values, self.vectors, row)
        self.n += n
        self.total = self.total + total

    def state(self) -> State:
        return np.append(self.total, self.n), np.vstack([self.values, self.vectors]).ravel()


def _combined_spectra(states: list[State]) -> State:
    width = len(states[0][0]) - 1
    spectrum = Spectrum.empty(width)
    for whole, real in states:
        values, vectors = real[:width], real[width:].reshape(width, width)
        spectrum.add(int(whole[-1]), whole[:-1], np.sqrt(np.maximum(values, 0))[:, None] * vectors.T)
    return spectrum.state()


def _sums(states: list[State]) -> State:
    return sum(s[0] for s in states), sum(s[1] for s in states)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield _matrix(batch["x"].slice(start, BLOCK))


def _gather(vectors: DataFrame, per_task: Callable[[Iterator[np.ndarray]], State | None],
            merge: Callable[[list[State]], State]) -> State:
    """One state per task, combined in a tree until a few are left for the driver."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = per_task(_blocks(batches))
        if state is not None:
            place = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"place": pa.array([place], pa.int64()),
                                              "whole": [state[0].tobytes()], "real": [state[1].tobytes()]})

    def unpacked(rows: pd.DataFrame) -> list[State]:
        rows = rows.sort_values("place")
        return [(np.frombuffer(w, np.int64), np.frombuffer(r)) for w, r in zip(rows["whole"], rows["real"])]

    def further(rows: pd.DataFrame) -> pd.DataFrame:
        whole, real = merge(unpacked(rows))
        return pd.DataFrame({"place": [rows["place"].min() // FAN_IN], "whole": [whole.tobytes()],
                             "real": [real.tobytes()]})

    states = stored(vectors.select("x").mapInArrow(first, STATE), "whitening")
    while states.count() > FAN_IN:
        states = stored(states.groupBy(F.floor(F.col("place") / FAN_IN)).applyInPandas(further, STATE), "whitening")
    return merge(unpacked(states.toPandas()))


def _task_spectrum(blocks: Iterator[np.ndarray]) -> State | None:
    spectrum = None
    for x in blocks:
        spectrum = spectrum or Spectrum.empty(x.shape[1])
        total = x.sum(0)
        spectrum.add(len(x), total, np.linalg.qr(x - total / len(x), mode="r"))
    return spectrum and spectrum.state()


def _covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors in the directions of ``basis``, centred before multiplying."""
    def scatter(blocks: Iterator[np.ndarray]) -> State | None:
        n, total = 0, 0.0
        for x in blocks:
            y = (x - mean) @ basis
            n, total = n + len(x), total + y.T @ y
        return (np.array([n]), total.ravel()) if n else None

    n, total = _gather(vectors, scatter, _sums)
    return total.reshape(basis.shape[1], -1) / n[0]


def whiten(rows: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Every vector of whole numbers on the ``components`` directions of largest variance.

    Returns one row per vector and component (from 1, by falling variance):
    ``n`` vectors were fitted; ``deviation`` is the sum over all entries of
    (n * entry - sum of that entry)^2, exact, or null beyond 64 bits;
    ``whitened`` is the coordinate over its standard deviation; ``explained``
    is the component's share of the whole variance; ``identity_error``, the
    same in all rows, is the largest distance of the covariance of
    ``whitened`` from the identity, as measured.

    Vectors that are null or hold nulls take no part, nor do those of another
    than the most common length. Shorter vectors have as many components as
    entries. A component without variance has coordinates and a share of 0 and does not
    count for ``identity_error``. Repeated rows count each time. Other columns
    are left out. An empty table gives no rows.
    """
    sound = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("x"))
    sound = sound.where(F.forall("x", lambda e: e.isNotNull()) & (F.size("x") > 0))
    common = sound.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = WHITENED + ", identity_error double"
    if common is None:
        return rows.sparkSession.createDataFrame([], result)
    width = common["width"]
    vectors = sound.where(F.size("x") == width)

    whole, real = _gather(vectors, _task_spectrum, _combined_spectra)
    total, n = whole[:-1], int(whole[-1])
    mean = total / n
    basis = real[width:].reshape(width, width)
    values, turn = np.linalg.eigh(_covariance(vectors, mean, basis))
    variance, values = values.sum(), values[::-1][:components]
    basis = (basis @ turn)[:, ::-1][:, :components]
    basis = basis * np.sign(basis[np.abs(basis).argmax(0), np.arange(basis.shape[1])])
    varies = values > width * ROUNDING * max(variance, ROUNDING)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0.0)
    apart = np.abs(_covariance(vectors, mean, basis * scale) - np.diag(varies.astype(float)))
    error = float(apart.max())
    explained = np.where(varies, values, 0.0) / (variance if varies.any() else 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"])
            apart = n * x - total
            # Sums wrap around at 64 bits, which leaves every sum below 2^63 exact.
            deviation = pa.array((apart * apart).sum(1), mask=(apart.astype(float) ** 2).sum(1) >= 2.0 ** 63)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), deviation.take(pa.array(each)),
                 pa.array((((x - mean) @ basis) * scale).ravel()), pa.array(np.tile(explained, len(x)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(project, WHITENED).withColumn("identity_error", F.lit(error))
