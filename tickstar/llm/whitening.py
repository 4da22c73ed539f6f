"""Whitening of embeddings: uncorrelated components of variance one, the strongest first.

Vectors are whole numbers (``quantised`` makes them of floats), so that their
sums are exact and centring loses nothing, however far from zero they lie.

The covariance matrix is never formed, as that would square the condition
number.  Every task reduces its centred rows to a triangle by QR, triangles are
reduced again until one is left, and its singular values and right vectors are
those of all rows.  The triangle is brought to bidiagonal form by Householder
reflections; dqds gives the singular values, the small ones as accurately as
the large, and a twisted factorisation for each gives its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import ready, unused_name

EPS = np.finfo(float).eps
# A direction with less than this share of the largest deviation is rounding error and gives no component.
LEAST_DEVIATION = 1e-10
# Singular values (squared) closer than this give vectors that must be made orthogonal.
CLOSE = 1e-8


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and ``v`` with ``r = u @ b @ v.T`` for some orthogonal ``u``."""
    a, d = r.astype(float).copy(), r.shape[1]
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(d):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < d:
            w = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step: new q and e, and its differences."""
    d, new_q, new_e, seen = q[0] - shift, [], [], [q[0] - shift]
    for i in range(len(e)):
        total = d + e[i]
        ratio = q[i + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        seen.append(d)
    return new_q + [d], new_e, seen


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling, by dqds.

    The reciprocals of the differences of a step without a shift add up to
    those of all values that are left.  The inverse of their sum is thus below
    the smallest value, and a safe shift.
    """
    floor = (EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))) ** 2 or np.finfo(float).tiny
    q, e = np.maximum(diagonal**2, floor).tolist(), (above**2).tolist()
    blocks, found = [(q, e, 0.0)], []
    while blocks:
        q, e, shifted = blocks.pop()
        cut = next((i for i, x in enumerate(e) if x <= EPS**2 * (q[i] + shifted)), None)
        if not e:
            found.append(q[0] + shifted)
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], shifted), (q[cut + 1:], e[cut + 1:], shifted)]
        else:
            q, e, seen = _qd_step(q, e, 0.0)
            shift = (1 - 1e-12) / sum(1 / d for d in seen) if min(seen) > 0 else 0.0
            tried = _qd_step(q, e, shift)
            blocks.append((*tried[:2], shifted + shift) if min(tried[0]) >= 0 else (q, e, shifted))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Factor ``b.T @ b - value`` from the top and from the bottom; how nearly singular it is at each twist."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    squares, ratio = diagonal**2, above / np.where(diagonal[:-1] == 0, tiny, diagonal[:-1])
    lower, upper, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, squares[-1] - value
    for i in range(n - 1):
        lower[i] = squares[i] * ratio[i] / ((s[i] + squares[i]) or tiny)
        s[i + 1] = lower[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        t = squares[i] / ((squares[i] * ratio[i] ** 2 + p[i + 1]) or tiny)
        upper[i] = ratio[i] * t
        p[i] = p[i + 1] * t - value
    return lower, upper, np.abs(s + p + value)


def _vector_at(twist: int, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    z = np.zeros(len(lower) + 1)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, len(upper)):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for the given squared singular values (falling).

    Of values that all but coincide, each takes the best twist that leaves it
    a direction of its own.
    """
    vectors: list[np.ndarray] = []
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[k - 1]:
            first = k
        lower, upper, gamma = _twisted(diagonal, above, value)
        close, best, most = vectors[first:], None, 0.0
        for twist in np.argsort(gamma, kind="stable"):
            z = _vector_at(int(twist), lower, upper)
            for _ in range(2 if close else 0):
                z = z - sum((w @ z) * w for w in close)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / left, left
            if most > 0.5:
                break
        vectors.append(best)
    return np.array(vectors).reshape(len(values), len(diagonal)).T


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors were fitted; ``sums`` are theirs by dimension.

    ``directions`` turns centred rows into components, ``explained`` is each
    component's share of the variance, and ``identity_error`` the largest entry
    by which the components' covariance differs from the identity.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def quantised(vector: Column, steps: int = 1 << 20) -> Column:
    """A float vector in whole steps of 1 / ``steps``; null where it is null or holds a null or non-finite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _triangle(blocks: Iterator[np.ndarray], dims: int) -> Iterator[pa.RecordBatch]:
    r = np.zeros((0, dims))
    for block in blocks:
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
    yield pa.RecordBatch.from_pydict({"row": pa.array(list(r), pa.list_(pa.float64()))})


def _joint_triangle(centred: DataFrame, dims: int) -> np.ndarray:
    """The triangle of all rows: triangles are dealt out to ever fewer tasks and reduced again."""
    tasks = int(centred.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = centred
    while True:
        rows = rows.repartition(tasks).mapInArrow(
            lambda batches: _triangle((_matrix(b["row"], dims) for b in batches), dims), "row array<double>")
        if tasks == 1:
            return np.array([r["row"] for r in rows.collect()]).reshape(-1, dims)
        tasks = -(-tasks // 16)


def _summed(vectors: DataFrame, of_batch, size: int) -> np.ndarray:
    """Sums over all tasks of the arrays that ``of_batch`` gives for their matrices."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(b["vector"]) for b in batches)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(size), "part": total})

    kind = "long" if of_batch(pa.array([], pa.list_(pa.int64()))).dtype.kind == "i" else "double"
    rows = vectors.mapInArrow(partial, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("part")).collect()
    out = np.zeros(size, kind)
    for row in rows:
        out[row["at"]] = row["part"]
    return out


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """Rows whose vector has no null entry and the most common length (of equally common ones the longest); length and count."""
    full = vectors.where(F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull()) & (F.size(column) > 0))
    sizes = full.groupBy(F.size(column).alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    best = sizes.agg(F.max(F.struct("n", "dims")).alias("best")).first()["best"]
    return (full.where(F.size(column) == best["dims"]), best["dims"], best["n"]) if best else (full, 0, 0)


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """The whitening of all vectors in ``column`` (array<bigint>).

    Null vectors, those with a null entry and those of another length than
    most are left out.  There are fewer than ``components`` components where
    the vectors vary in fewer directions, and none for fewer than two
    different vectors.
    """
    ready(vectors)
    rows, dims, n = usable(vectors, column)
    if n == 0:
        return Whitening(0, np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = rows.select(F.col(column).alias("vector"))
    sums = _summed(rows, lambda v: _matrix(v, dims).sum(axis=0), dims)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _triangle((_centred(_matrix(b["vector"], dims), n, sums) for b in batches), dims)

    r = _joint_triangle(rows.mapInArrow(centre, "row array<double>"), dims)
    diagonal, above, v = bidiagonal(np.vstack([r, np.zeros((dims - len(r), dims))]))
    values = squared_singular_values(diagonal, above)
    # Whole numbers that vary at all lie at least 1 / n from their mean.
    least = max(values[0] * LEAST_DEVIATION**2, 0.5 / n**2)
    kept = values[:components][values[:components] > least]
    directions = v @ right_vectors(diagonal, above, kept) / np.sqrt(kept / n)
    k = len(kept)

    def moments(column: pa.Array) -> np.ndarray:
        w = _centred(_matrix(column, dims), n, sums) @ directions
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0)])

    total = _summed(rows, moments, k * k + k) / n
    covariance = total[:k * k].reshape(k, k) - np.outer(total[k * k:], total[k * k:])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))
    return Whitening(n, sums, directions, kept / values.sum() if k else kept, error)


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The rows that the model was fitted on, with a struct ``whitening``: deviation and components.

    ``deviation`` is the exact sum over dimensions of (n x - sum of all x)
    squared; a job in which it exceeds a long fails.  A column named
    ``whitening`` is replaced.
    """
    n, sums, dims = model.n, model.sums, len(model.sums)
    middle = np.rint(sums / max(n, 1)).astype(np.int64)
    rest = sums - n * middle
    constant = sum(int(r) ** 2 for r in rest)

    def apply(column: pa.Array) -> pa.Array:
        x = _matrix(column, dims)
        near = x - middle
        squares, cross = (near * near).sum(axis=1).tolist(), (near @ rest).tolist()
        deviation = [n * n * a - 2 * n * b + constant for a, b in zip(squares, cross)]
        parts = _centred(x, n, sums) @ model.directions
        offsets = np.arange(len(x) + 1, dtype=np.int32) * parts.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(offsets, parts.ravel())], ["deviation", "components"])

    rows = usable(vectors.drop("whitening"), column)[0] if n else vectors.drop("whitening").where(F.lit(False))
    return rows.withColumn("whitening", F.arrow_udf(apply, "deviation long, components array<double>")(column))
