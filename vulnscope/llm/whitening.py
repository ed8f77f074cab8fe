"""Whitening of embeddings by their singular values, without forming a covariance matrix.

1. Each task reduces its centred rows to a triangle R by QR, block after block. Triangles
   are stacked and reduced again until one is left; its Gram matrix is that of all rows.
2. Householder reflections turn R into an upper bidiagonal matrix B.
3. The differential qd algorithm with shifts (dqds) finds the squares of B's singular values
   with high relative accuracy.
4. A twisted factorisation of ``B'B - value`` gives the direction of each value without iteration.

Steps 2 to 4 work on one matrix as wide as a vector. Everything that grows with the table is
done by tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.llm.frames import quoted
from vulnscope.session import saved

EPS = np.finfo(float).eps
#: Triangles that one task stacks.
STACK = 64
#: Values closer than this, relative to the greatest, have their directions made orthogonal.
CLOSE = 1e-4


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' matrix W``, and ``W``, by Householder reflections."""
    b = matrix.astype(float).copy()
    size = len(b)
    w = np.eye(size)

    def mirror(column: np.ndarray) -> np.ndarray:
        v = column.copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = mirror(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < size:
            v = mirror(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), w


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd transform with a shift, or None if the shift exceeds the least value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, falling, by dqds."""
    found = []
    todo = [(diagonal**2, upper**2, 0.0)]
    while todo:
        q, e, moved = todo.pop()
        while len(q) > 1:
            # An entry this small separates the matrix into two.
            gaps = np.flatnonzero(e <= EPS**2 * (moved + np.minimum(q[:-1], q[1:])) + np.finfo(float).tiny)
            if len(gaps):
                at = gaps[-1] + 1
                todo.append((q[:at], e[: at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            if q[0] < q[-1]:
                # Small values settle fastest at the end.
                q, e = q[::-1], e[::-1]
            # The least value of the last two rows is close to the least of all.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c)))
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * q.max() else 0.0
            q, e = step
            moved += shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def twisted_direction(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit vector that ``B'B`` stretches by ``value``.

    ``B'B - value`` is factorised from the top and from the bottom. Where the two meet with the least
    remainder the vector is large; from there its other entries follow by one product each.
    """
    q, e, size = diagonal**2, upper**2, len(diagonal)
    off = diagonal[:-1] * upper
    tiny = EPS * EPS * max(q.max(), value) + np.finfo(float).tiny
    solid = lambda v: v if abs(v) > tiny else tiny
    down, up = np.empty(size), np.empty(size)
    top, bottom = np.empty(size), np.empty(size)
    top[0], bottom[-1] = -value, q[-1] - value
    for k in range(size - 1):
        down[k] = solid(top[k] + q[k])
        top[k + 1] = e[k] * top[k] / down[k] - value
    for k in range(size - 2, -1, -1):
        up[k + 1] = solid(e[k] + bottom[k + 1])
        bottom[k] = bottom[k + 1] * q[k] / up[k + 1] - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(size)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -off[k] / down[k] * z[k + 1]
    for k in range(twist, size - 1):
        z[k + 1] = -off[k] / up[k + 1] * z[k]
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of ``triangle' triangle`` and their unit vectors, as columns; zeros where a value is 0."""
    diagonal, upper, w = bidiagonal(triangle)
    values = squared_singular_values(diagonal, upper)
    values = np.where(values > (len(values) * EPS) ** 2 * values[0], values, 0.0)[:wanted]
    b = np.diag(diagonal) + np.diag(upper, 1)
    found = np.zeros((len(diagonal), len(values)))
    noise = np.random.default_rng(0)
    for k, value in enumerate(values):
        if value == 0:
            break  # Nothing varies in what is left.
        near = found[:, [j for j in range(k) if values[j] - value <= CLOSE * values[0]]]
        apart = lambda v: v - near @ (near.T @ v)
        z = apart(apart(twisted_direction(diagonal, upper, value)))
        if np.linalg.norm(z) < 0.5:
            # Equal values share a plane; search it for what is left.
            z = apart(noise.normal(size=len(diagonal)))
            shifted = b.T @ b - value * (1 + 4 * EPS) * np.eye(len(b)) - EPS * values[0] * np.eye(len(b))
            for _ in range(4):
                z = apart(apart(np.linalg.solve(shifted, z / np.linalg.norm(z))))
        found[:, k] = z / np.linalg.norm(z)
    return values, w @ found


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _triangle(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    """The triangle of all rows in ``blocks``, square even if they are few."""
    triangle = np.zeros((size, size))
    for block in blocks:
        triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
    return triangle


def _reduced(fit: DataFrame, size: int, count: int, sums: np.ndarray) -> np.ndarray:
    """One triangle for all centred rows of ``fit(x)``."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((_vectors(b["x"], size) * count - sums) / count for b in batches)
        yield packed(TaskContext.get().partitionId(), _triangle(rows, size))

    def packed(number: int, triangle: np.ndarray) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((number, triangle.ravel()), kinds)], ["part", "r"])

    def stacked(table: pa.Table) -> pa.Table:
        rows = iter([_vectors(table["r"].combine_chunks(), size * size).reshape(-1, size)])
        return pa.Table.from_batches([packed(table["part"][0].as_py() // STACK, _triangle(rows, size))])

    kinds = "part long, r array<double>"
    parts = saved(fit.mapInArrow(first, kinds), "triangles")
    while parts.count() > STACK:
        parts = saved(parts.groupBy(F.floor(F.col("part") / STACK)).applyInArrow(stacked, kinds), "triangles")
    return _triangle((np.reshape(row[0], (size, size)) for row in parts.select("r").orderBy("part").collect()), size)


def _identity_error(fit: DataFrame, size: int, count: int, sums: np.ndarray, scaled: np.ndarray) -> float | None:
    """How far the covariance of the whitened rows is from the identity, at most."""
    width = scaled.shape[1]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + width * width)
        for b in batches:
            rows = ((_vectors(b["x"], size) * count - sums) / count) @ scaled
            total += np.concatenate([rows.sum(0), (rows.T @ rows).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["at", "total"])

    if not width:
        return None
    # The rows are centred already; what rounding left of their mean is taken off here.
    found = fit.mapInArrow(spread, "at long, total double").groupBy("at").agg(F.sum("total")).orderBy("at").collect()
    total = np.array([row[1] for row in found]) / count
    mean, squares = total[:width], total[width:].reshape(width, width)
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(width)).max())


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    Entries are first rounded down to whole ``1 / steps``. Mean and directions are fitted on the distinct
    vectors, ``n`` of them. ``deviation`` is the squared distance from their mean, times ``n`` squared. ``whitened`` has
    mean 0 and variance 1 along each component; ``explained`` is the component's share of all variance.

    Vectors that are null, empty, or hold null or non-finite entries have no row, nor have vectors of another
    length than most. Where all vectors agree along a component, ``whitened`` is null. An empty table gives an empty table.
    """
    vector = F.col(quoted(vector_col))
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(vector.isNotNull() & sound & (F.size(vector) > 0)).select(
        F.col(quoted(id_col)).alias("id"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x"),
    )
    kinds = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return rows.select("id", *[F.lit(None).cast(t).alias(c) for c, t in kinds.items()])
    size = sizes[0]
    rows = rows.where(F.size("x") == size)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    count, *sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(k))) for k in range(size)]).first()
    sums = np.array(sums, np.int64)
    triangle = _reduced(fit, size, count, sums)
    values, directions = principal_directions(triangle, min(components, size))
    values, all_values = values / count, float(np.square(triangle).sum()) / count
    live = values > 0
    scaled = directions[:, live] / np.sqrt(values[live])
    error = _identity_error(fit, size, count, sums, scaled)
    width = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            apart = _vectors(batch["x"], size) * np.int64(count) - sums
            whitened = np.full((len(apart), width), np.nan)
            whitened[:, live] = (apart / count) @ scaled
            each = np.repeat(np.arange(len(apart)), width)
            columns = {
                "id": batch["id"].take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(apart))),
                "n": pa.array(np.full(len(each), count, np.int64)),
                "deviation": pa.array(np.square(apart).sum(1)[each]),
                "whitened": pa.array(whitened.ravel(), from_pandas=True),
                "explained": pa.array(np.tile(values / (all_values or 1.0), len(apart))),
                "identity_error": pa.array([error] * len(each), pa.float64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    named = ", ".join(f"{c} {t}" for c, t in kinds.items())
    return rows.mapInArrow(project, f"id {rows.schema['id'].dataType.simpleString()}, {named}")
