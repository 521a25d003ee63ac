"""Whitening of embedding vectors by an incremental eigendecomposition.

The covariance matrix is never built.  Each task keeps the *spectrum* of the vectors it has seen, that
is the eigenvalues and eigenvectors of their scatter about their mean, and updates it:

1. A block of vectors is centred and reduced to at most as many rows as it has dimensions, with the
   same scatter.  Each of these rows, and the shift of the mean, is a rank-one update: the new
   eigenvalues are the roots of a secular equation, one between each two old ones.  Eigenvalues that
   are equal or untouched are deflated first.
2. Spectra of tasks are combined some at a time, by the rank-one updates that one makes to the other.
3. One more pass projects all vectors on the result and finds the exact eigenvectors within that space
   (Rayleigh-Ritz).

Entries are rounded to a grid, so counts and sums, and with them the centre, are whole numbers that
don't depend on the order of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import checkpoint, read_table

COMPONENTS = 8
GRID = 1024
OFFSET = 100_000  # keeps the usual entries above 0
_LARGEST = 2.0**40
_TOGETHER = 8
_EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots r of 1 + sum(weights² / (poles - r)) = 0, as ``poles[j] - r[i]`` in row i and column j.

    Poles rise and differ, and no weight is 0, so one root lies behind each pole.  Each is found from
    its nearest pole by Newton's method on the equation times the distance to that pole, and by
    bisection where that leaves the interval.  Differences to the poles so keep full precision.
    """
    squares = weights**2
    gaps = np.append(np.diff(poles), squares.sum())
    middle = poles + gaps / 2
    right = 1 + (squares / (poles - middle[:, None])).sum(1) < 0
    right[-1] = False  # nothing lies behind the last pole's interval
    nearest = np.arange(len(poles)) + right
    apart = poles - poles[nearest][:, None]
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, np.append(gaps[:-1] / 2, gaps[-1]))
    own = squares[nearest]
    others = np.where(apart == 0, 0, squares)
    at = (low + high) / 2
    for _ in range(100):
        inverse = 1 / (np.where(apart == 0, np.inf, apart) - at[:, None])
        terms = others * inverse
        rest = 1 + terms.sum(1)
        value = rest - own / at  # rises from the left end to the right end
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # As near to 0 as rounding allows.
        if (np.abs(value) <= 8 * _EPSILON * (1 + np.abs(terms).sum(1) + np.abs(own / at))).all():
            break
        slope = rest + at * (terms * inverse).sum(1)
        following = at - (at * rest - own) / np.where(slope == 0, 1, slope)
        at = np.where((following >= low) & (following <= high), following, (low + high) / 2)
    return apart - at[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(row, row)``."""
    weights = row @ vectors
    size = math.sqrt(weights @ weights)
    small = 8 * _EPSILON * max(values[-1], size**2)
    if size == 0:
        return values, vectors
    # Of equal eigenvalues only one changes: turn their eigenvectors so that the others are orthogonal to the row.
    starts = np.flatnonzero(np.diff(values, prepend=-np.inf) > small)
    if len(starts) < len(values):
        vectors, weights = vectors.copy(), weights.copy()
        for a, b in zip(starts, np.append(starts[1:], len(values)), strict=True):
            length = np.linalg.norm(weights[a:b])
            if b - a > 1 and length > 0:
                mirror = weights[a:b].copy()
                mirror[0] += math.copysign(length, mirror[0])
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
                weights[a:b] = 0
                weights[a] = -math.copysign(length, mirror[0])
    moved = np.abs(weights) * size > small
    if not moved.any():
        return values, vectors
    poles = values[moved]
    distances = secular_roots(poles, weights[moved])
    # Weights for which these are the exact roots; they make the eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, -1)
    fitted = np.copysign(np.sqrt(np.abs(np.prod(distances / between, 0))), weights[moved])
    turned = fitted / distances
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values, changed = values.copy(), vectors.copy()
    values[moved] = poles - np.diagonal(distances)
    changed[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], changed[:, order]


@dataclass
class Spectrum:
    """Count and exact sums of some vectors, and the spectrum of their scatter about their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Spectrum:
        """The spectrum of a block of whole-number vectors."""
        n, size = block.shape
        sums = block.sum(0)
        centred = block - sums / n
        found = cls(n, sums, np.zeros(size), np.eye(size))
        return found._updated(np.linalg.qr(centred, mode="r") if n > size else centred)

    def _updated(self, rows: np.ndarray) -> Spectrum:
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        return self

    def joined(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors together."""
        shift = (self.sums / self.n - other.sums / other.n) * math.sqrt(self.n * other.n / (self.n + other.n))
        rows = (other.vectors * np.sqrt(np.maximum(other.values, 0))).T
        both = Spectrum(self.n + other.n, self.sums + other.sums, self.values, self.vectors)
        return both._updated(np.vstack((rows, shift)))

    def packed(self) -> tuple[int, bytes, bytes]:
        return self.n, self.sums.astype(np.int64).tobytes(), np.vstack((self.values, self.vectors)).tobytes()

    @classmethod
    def unpacked(cls, n: int, sums: bytes, matrix: bytes) -> Spectrum:
        whole = np.frombuffer(sums, np.int64)
        rows = np.frombuffer(matrix).reshape(-1, len(whole))
        return cls(int(n), whole, rows[0], rows[1:])


@dataclass
class Whitening:
    """How to whiten a vector: subtract ``sums / n`` and project on each row of ``directions``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a unit eigenvector for each component, divided by the root of its eigenvalue
    explained: np.ndarray  # each component's share of the whole variance

    def project(self, block: np.ndarray) -> np.ndarray:
        """Whitened entries, a row for each vector."""
        return (block - self.sums / self.n) @ self.directions.T

    def deviations(self, block: np.ndarray) -> list[int]:
        """The exact sum over all dimensions of (n x - sum)²."""
        apart = self.n * block - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] >= 2.0**63:
            apart = apart.astype(object)
        return (apart**2).sum(1).tolist()


def _blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _combined(parts: DataFrame, join: Callable[[list[tuple]], tuple]) -> tuple:
    """Combine the rows (task, n, sums, matrix) of all tasks, some at a time, until one is left."""
    schema = "task int, n bigint, sums binary, matrix binary"

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("task")
        return pd.DataFrame([(key[0], *join(list(ordered[["n", "sums", "matrix"]].itertuples(index=False, name=None))))], columns=["task", "n", "sums", "matrix"])

    parts = checkpoint(parts)
    while parts.count() > 1:
        parts = checkpoint(parts.groupBy(F.expr(f"CAST(task DIV {_TOGETHER} AS int)").alias("slot")).applyInPandas(combine, schema))
    return tuple(parts.select("n", "sums", "matrix").first())


def _joined_spectra(rows: list[tuple]) -> tuple:
    found = Spectrum.unpacked(*rows[0])
    for row in rows[1:]:
        found = found.joined(Spectrum.unpacked(*row))
    return found.packed()


def _added(rows: list[tuple]) -> tuple:
    return sum(r[0] for r in rows), b"", np.sum([np.frombuffer(r[2]) for r in rows], 0).tobytes()


def _products(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean over all vectors of the outer product of ``project(vector)``, which has mean 0, with itself."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for block in _blocks(batches):
            rows = project(block)
            total, n = total + rows.T @ rows, n + len(rows)
        if n:
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": [n], "sums": [b""], "matrix": [total.tobytes()]})

    n, _, matrix = _combined(vectors.select("x").mapInArrow(multiply, "task int, n bigint, sums binary, matrix binary"), _added)
    flat = np.frombuffer(matrix) / n
    return flat.reshape(math.isqrt(len(flat)), -1)


def on_grid(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The usable vectors as whole numbers: ``id``, and ``x`` with floor(1024 c) + 100000 for each entry c.

    Left out are vectors that are null or empty, hold an entry that is null, not finite or beyond 2^40,
    or have another length than most (the longest, if two lengths are equally frequent).
    """
    entries = rows[vector_column].cast("array<double>")
    whole = F.transform(entries, lambda c: F.when(F.abs(c) < _LARGEST, F.floor(c * GRID) + OFFSET))
    found = rows.select(rows[id_column].alias("id"), whole.alias("x")).where("size(x) > 0 AND forall(x, c -> c IS NOT NULL)")
    length = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("x") == (length["length"] if length else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the column ``x`` (array<bigint>) of all rows; none if there are none.

    There are fewer components than asked for if the vectors don't vary in that many directions.
    """

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for block in _blocks(batches):
            seen = Spectrum.of(block)
            found = found.joined(seen) if found else seen
        if found:
            n, sums, matrix = found.packed()
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": [n], "sums": [sums], "matrix": [matrix]})

    parts = checkpoint(vectors.select("x").mapInArrow(observe, "task int, n bigint, sums binary, matrix binary"))
    if parts.isEmpty():
        return None
    rough = Spectrum.unpacked(*_combined(parts, _joined_spectra))
    centre = rough.sums / rough.n
    values, turned = np.linalg.eigh(_products(vectors, lambda block: (block - centre) @ rough.vectors))
    values, directions = values[::-1], (rough.vectors @ turned)[:, ::-1].T
    kept = np.flatnonzero(values > 1e-12 * max(values[0], 0))[:components]
    return Whitening(rough.n, rough.sums, directions[kept] / np.sqrt(values[kept])[:, None], values[kept] / max(values.sum(), 1e-300))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per input row: ``id``, ``deviation`` (exact, see Whitening.deviations) and ``whitened``."""
    kind = vectors.schema["id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks([batch], 1):
                deviations = pa.array(model.deviations(block), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations, pa.array(list(model.project(block)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return vectors.select("id", "x").mapInArrow(apply, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    found = _products(vectors, model.project) if len(model.directions) else np.zeros((0, 0))
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable embeddings, whitened: one row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors), deviation (null beyond a long),
    whitened, explained (the component's share of the variance), identity_error.
    """
    vectors = on_grid(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    model = fit_whitening(vectors) or Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    error = identity_error(vectors, model)
    shares = F.lit(model.explained.tolist()).cast("array<double>")
    rows = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
