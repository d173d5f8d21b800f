"""Whitening of embeddings: uncorrelated components of variance one.

Entries are first rounded down to whole steps of ``1 / STEPS``.  The model is
fitted on each different rounded vector once, so that copies do not bend it.

1. Every task reduces its centred vectors to a small triangular matrix by QR,
   block after block, and Spark combines these until one matrix ``R`` is left.
   ``R`` has the vectors' covariance but as many rows as there are dimensions,
   so all that follows is independent of the number of vectors.
2. Householder reflections make ``R`` bidiagonal.
3. The differential quotient-difference algorithm with shifts (dqds) finds the
   singular values.  It never subtracts large numbers, so small values come out
   as accurately as large ones.
4. A twisted factorisation for each value, begun from both ends and joined where
   they fit best, gives the direction that belongs to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import saved, send_package

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
LARGEST = float(1 << 40)
BLOCK_ROWS = 4096
COMBINED_AT_ONCE = 64
_NEGLIGIBLE = 1e-28
_CLUSTER = 1e-7  # relative distance at which values count as close
_WHITE = "struct<components:array<double>,deviation:bigint>"


class Model(NamedTuple):
    """``directions`` has one column for each component, largest variance first."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    identity_error: float


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, above, right)`` of a square matrix: reflections turn it into
    a bidiagonal one, and ``right`` holds those applied from the right."""
    work, size = matrix.astype(np.float64).copy(), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        largest = np.abs(x).max(initial=0.0)
        if largest == 0:
            return None
        v = x / largest
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / np.linalg.norm(v)

    for k in range(size):
        if (v := reflector(work[k:, k])) is not None:
            work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 2 < size and (v := reflector(work[k, k + 1 :])) is not None:
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform and its least pivot; None if the shift is above the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for following, above in zip(q[1:], e):
        total = d + above
        if d < 0 or total <= 0:
            return None
        ratio = following / total
        new_q.append(total)
        new_e.append(above * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squares of the singular values of a bidiagonal matrix, by dqds."""
    found: list[float] = []
    pending = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while pending:
        q, e, moved = pending.pop()
        guess = 0.0
        while len(q) > 1:
            weak = next((i for i in reversed(range(len(e))) if e[i] <= _NEGLIGIBLE * (moved + min(q[i], q[i + 1])) or q[i] + e[i] == 0), None)
            if weak is not None:
                pending.append((q[: weak + 1], e[:weak], moved))
                q, e, guess = q[weak + 1 :], e[weak + 1 :], 0.0
                continue
            while (step := _shifted(q, e, guess)) is None:
                guess = guess / 4 if guess > _NEGLIGIBLE * moved else 0.0
            q, e, least = step
            moved += guess
            guess = max(least, 0.0) * (1 - 1e-3 if e[-1] > 1e-6 * q[-1] else 1 - 1e-9)
        found.append(moved + q[0])
    return found


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for the squared singular ``value``."""
    size = len(diagonal)
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    down, up = np.zeros(size), np.zeros(size)
    lower, upper = np.zeros(size), np.zeros(size)
    down[0], up[-1] = -value, diagonal[-1] ** 2 - value
    for i in range(size - 1):
        pivot = down[i] + diagonal[i] ** 2 or tiny
        lower[i] = diagonal[i] * above[i] / pivot
        down[i + 1] = above[i] ** 2 * (down[i] / pivot) - value
    for i in reversed(range(size - 1)):
        pivot = above[i] ** 2 + up[i + 1] or tiny
        upper[i] = diagonal[i] * above[i] / pivot
        up[i] = diagonal[i] ** 2 * (up[i + 1] / pivot) - value
    twist = int(np.argmin(np.abs(down + up + value)))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for i in reversed(range(twist)):
        vector[i] = -lower[i] * vector[i + 1]
    for i in range(twist, size - 1):
        vector[i + 1] = -upper[i] * vector[i]
    return vector / np.linalg.norm(vector)


def principal_directions(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, and their right vectors as columns.

    Values that are zero but for rounding are left out.
    """
    diagonal, above, right = bidiagonal(matrix)
    scale = max(float(np.abs(diagonal).max(initial=0.0)), float(np.abs(above).max(initial=0.0)))
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, above = diagonal / scale, above / scale
    # The matrix falls apart where nothing links neighbours; each part has vectors of its own.
    cuts = [0, *(np.flatnonzero(np.abs(above) <= 1e-16) + 1).tolist(), len(diagonal)]
    values = sorted(
        ((value, low, high) for low, high in zip(cuts, cuts[1:])
         for value in squared_singular_values(diagonal[low:high], above[low : high - 1])), reverse=True,
    )
    values = [v for v in values if v[0] > values[0][0] * 1e-20][:components]
    vectors: list[np.ndarray] = []
    rng = np.random.default_rng(0)
    for place, (value, low, high) in enumerate(values):
        vector = np.zeros(len(diagonal))
        vector[low:high] = twisted_vector(diagonal[low:high], above[low : high - 1], value)
        near = [vectors[k] for k in range(place) if values[k][1] == low and values[k][0] - value <= _CLUSTER * value]
        if near:  # close values can share one vector, so the others are sought beside those found
            basis, start = np.stack(near, axis=1), vector[low:high]
            own = np.diag(diagonal[low:high]) + np.diag(above[low : high - 1], 1)
            pencil = own.T @ own - value * (1 + 1e-14) * np.eye(high - low)
            start = start + 0.1 * rng.normal(size=high - low)
            for _ in range(4):
                start = start - basis[low:high] @ (basis[low:high].T @ start)
                start = np.linalg.solve(pencil, start / np.linalg.norm(start))
            start = start - basis[low:high] @ (basis[low:high].T @ start)
            vector[low:high] = start / np.linalg.norm(start)
        vectors.append(vector)
    return np.array([v[0] for v in values]) * scale**2, right @ np.stack(vectors, axis=1)


def _vectors(batch: pa.RecordBatch, dimensions: int) -> Iterator[np.ndarray]:
    for low in range(0, len(batch), BLOCK_ROWS):
        yield batch.column("x").slice(low, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the average, whose whole part is taken off first to keep all digits."""
    whole, rest = np.divmod(sums, n)
    return (x - whole).astype(np.float64) - rest / n


def _summed(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    def add(batches):
        n, sums = 0, np.zeros(dimensions, dtype=np.int64)
        for batch in batches:
            for x in _vectors(batch, dimensions):
                n, sums = n + len(x), sums + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(np.full(dimensions, n)), pa.array(sums)], ["place", "n", "total"])

    parts = vectors.mapInArrow(add, "place bigint, n bigint, total bigint")
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows], dtype=np.int64)


def _triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """``R`` of the QR factorisation of all centred vectors."""
    size = len(sums)

    def packed(triangle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["r"])

    def reduce(batches):
        triangle = np.zeros((0, size))
        for batch in batches:
            for x in _vectors(batch, size):
                triangle = np.linalg.qr(np.concatenate([triangle, _centred(x, n, sums)]), mode="r")
        if len(triangle):
            yield packed(triangle)

    def combine(batches):
        triangle = np.zeros((0, size))
        for batch in batches:
            for part in batch.column("r"):
                rows = np.frombuffer(part.as_py(), dtype=np.float64).reshape(-1, size)
                triangle = np.linalg.qr(np.concatenate([triangle, rows]), mode="r")
        if len(triangle):
            yield packed(triangle)

    parts = vectors.mapInArrow(reduce, "r binary")
    for tasks in (COMBINED_AT_ONCE, 1):
        parts = parts.repartition(tasks).mapInArrow(combine, "r binary")
    rows = np.frombuffer(parts.first()["r"], dtype=np.float64).reshape(-1, size)
    return np.concatenate([rows, np.zeros((size - len(rows), size))])


def _identity_error(vectors: DataFrame, model: Model) -> float:
    """The largest entry by which the components' covariance differs from the identity."""
    k = len(model.variances)

    def multiply(batches):
        total = np.zeros((k, k))
        for batch in batches:
            for x in _vectors(batch, len(model.sums)):
                white = _whitened(x, model)
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["place", "total"])

    rows = vectors.mapInArrow(multiply, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros(k * k)
    for row in rows.collect():
        found[row["place"]] = row["total"] / model.n
    return float(np.abs(found.reshape(k, k) - np.eye(k)).max())


def _whitened(x: np.ndarray, model: Model) -> np.ndarray:
    return _centred(x, model.n, model.sums) @ model.directions / np.sqrt(model.variances)


def _deviations(x: np.ndarray, model: Model) -> pa.Array:
    """Sum over the dimensions of ``(n * x - sum) ** 2``, exactly; NULL beyond 64 bits."""
    reach = (np.abs(_centred(x, model.n, model.sums)).max(initial=0.0) + 1) * model.n
    if reach**2 * len(model.sums) < 2.0**62 and float(np.abs(x).max(initial=0)) * model.n < 2.0**62:
        return pa.array(((model.n * x - model.sums) ** 2).sum(axis=1))
    exact = ((model.n * x.astype(object) - model.sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def with_steps(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows with a whole, finite vector of the usual length, and its steps as ``x``.

    The usual length is that of most such vectors, the longer one in a tie.
    Vectors with an entry beyond ``LARGEST`` steps are left out too.
    """
    c = F.col(column)
    sound = embeddings.where(c.isNotNull() & (F.size(c) > 0)).where(
        F.forall(c, lambda v: F.coalesce(F.abs(v.cast("double") * STEPS) < LARGEST, F.lit(False)))
    )
    usual = sound.groupBy(F.size(c).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(c, lambda v: F.floor(v.cast("double") * STEPS).cast("bigint") + ORIGIN)
    return sound.where(F.size(c) == (usual["size"] if usual else 0)).withColumn("x", steps)


def fit(stepped: DataFrame, components: int = COMPONENTS) -> Model:
    """Fit on each different ``x`` once.

    Components without variance do not exist: there are fewer than asked for if
    the vectors span fewer directions, and none for one vector or no vector.
    """
    send_package(stepped.sparkSession)
    vectors = saved(stepped.select("x").distinct(), "whitening-vectors")
    first = vectors.first()
    size = len(first["x"]) if first else 0
    n, sums = _summed(vectors, size) if size else (0, np.zeros(0, dtype=np.int64))
    if n < 2:
        return Model(n, sums, np.zeros(0), np.zeros(0), np.zeros((size, 0)), 0.0)
    triangle = _triangle(vectors, n, sums) / np.sqrt(n)
    variances, directions = principal_directions(triangle, components)
    model = Model(n, sums, variances, variances / (triangle**2).sum(), directions, 0.0)
    return model._replace(identity_error=_identity_error(vectors, model))


def with_components(stepped: DataFrame, model: Model) -> DataFrame:
    """Add ``white``, a struct of the whitened ``components`` and the vector's ``deviation``."""
    send_package(stepped.sparkSession)

    def whiten(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        white, k = _whitened(rows, model), len(model.variances)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * k, pa.int32()), pa.array(white.ravel()))
        return pa.StructArray.from_arrays([lists, _deviations(rows, model)], ["components", "deviation"])

    return stepped.withColumn("white", F.arrow_udf(whiten, _WHITE)("x"))
