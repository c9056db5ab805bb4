"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Tasks multiply the centred vectors X by a few directions at a time and the
result by X transposed. The driver keeps directions only: a left vector of the
bidiagonalisation is X times one, so it is never stored, and its products with
earlier ones follow from those of the directions. The singular values and
vectors of the small bidiagonal matrix are the deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import record_batch, saved, spark_schema

#: Entries are taken as whole numbers: so many steps to a unit, from an offset on.
STEPS, OFFSET = 64, 1_000_000
#: Larger entries count as this many steps.
LARGEST = float(2**40)
#: Times that the vectors are read; each time takes a share of the directions.
PASSES = 8
#: A component with a smaller share of the first one's variance has none.
NO_VARIANCE = 1e-13

TOTALS = pa.schema({"place": pa.int64(), "value": pa.float64()})
COUNTS = pa.schema({"place": pa.int64(), "value": pa.int64()})
RESULT = pa.schema(
    {
        "vec_id": pa.int64(),
        "component": pa.int32(),
        "n": pa.int64(),
        "deviation": pa.int64(),
        "whitened": pa.float64(),
        "explained": pa.float64(),
        "identity_error": pa.float64(),
    }
)


def _whole(entry: Column) -> Column:
    steps = F.least(F.greatest(entry.cast("double") * STEPS, F.lit(-LARGEST)), F.lit(LARGEST))
    return F.floor(steps).cast("long") + OFFSET


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors whose entries are all finite numbers."""
    entries = F.col("embedding")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(entries.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform(entries, _whole).alias("x")
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(fit: DataFrame, size: int, of_part: Callable[[np.ndarray], np.ndarray], schema: pa.Schema) -> np.ndarray:
    """The sum over all vectors of a flat array, computed part by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of_part(_matrix(batch["x"], size))
            total = part if total is None else total + part
        if total is not None:
            yield record_batch(schema, [np.arange(len(total)), total])

    rows = fit.mapInArrow(run, spark_schema(schema)).groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["place"])])


def _orthonormal(columns: np.ndarray, basis: np.ndarray, width: int) -> np.ndarray:
    """``width`` unit vectors at right angles to ``basis`` and each other, that
    span ``columns`` first; random ones make up for what these lack."""
    random = np.random.default_rng(basis.shape[1]).standard_normal((len(basis), width))
    out = np.zeros((len(basis), 0))
    for column in [*columns.T, *random.T]:
        if out.shape[1] == width:
            break
        length = np.linalg.norm(column)
        known = np.hstack([basis, out])
        rest = column
        for _ in range(3):
            rest = rest - known @ (known.T @ rest)
        if np.linalg.norm(rest) > 1e-10 * length > 0:
            out = np.hstack([out, (rest / np.linalg.norm(rest))[:, None]])
    return out


def principal_components(
    multiply: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, passes: int = PASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as columns.

    ``multiply(q)`` gives (Xq)'(Xq) and X'(Xq). All ``size`` directions are
    covered, in ``passes`` blocks, so equal singular values are found too."""
    width = -(-size // passes)
    right = left = back = np.zeros((size, 0))  # V; W, where U = XW; X'U
    new, scale = _orthonormal(left, right, min(width, size)), 0.0
    while new.shape[1]:
        right = np.hstack([right, new])
        # What is left of X times the new directions beside earlier columns of U.
        q = new - left @ (back.T @ new)
        gram, product = multiply(q)
        again = left.T @ product
        q, product, gram = q - left @ again, product - back @ again, gram - again.T @ again
        squares, turn = np.linalg.eigh(gram)
        scale = max(scale, squares.max())
        kept = squares > NO_VARIANCE / 100 * scale
        unit = turn[:, kept] / np.sqrt(squares[kept])
        left, back = np.hstack([left, q @ unit]), np.hstack([back, product @ unit])
        new = _orthonormal(product @ unit, right, min(width, size - right.shape[1]))
    _, values, vectors = np.linalg.svd(back.T @ right)
    return np.append(values, np.zeros(size - len(values))), right @ vectors.T


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's whitened coordinates, a row for each component.

    ``vectors`` has vec_id and embedding. A vector that is null or has an entry
    that is null or not finite gives no rows, nor does one of another length than
    most. Statistics are over distinct vectors; repeated rows each get theirs.
    ``explained`` is the component's share of all variance, ``identity_error`` how
    far the whitened coordinates' covariance is from the identity at most. Along a
    component without variance ``whitened`` is null. ``deviation``, n times
    centred and squared, is null where it passes a long."""
    whole = whole_vectors(vectors)
    fit = saved(whole.select("x").distinct(), "vectors")
    common = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (common["size"], common["count"]) if common else (0, 0)
    if not size:
        return vectors.sparkSession.createDataFrame([], spark_schema(RESULT))
    fit, whole = (t.where(F.size("x") == size) for t in (fit, whole))
    total = _sums(fit, size, lambda x: x.sum(0), COUNTS)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def multiply(q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            y = x @ q
            return np.concatenate([(y.T @ y).ravel(), (x.T @ y).ravel()])

        sums, width = _sums(fit, size, part, TOTALS), q.shape[1]
        return sums[: width**2].reshape(width, width), sums[width**2 :].reshape(size, width)

    deviations, directions = principal_components(multiply, size)
    count = min(components, size)
    varied = deviations[:count] ** 2 > NO_VARIANCE * deviations[0] ** 2
    unit = np.where(varied, np.sqrt(n) / np.where(varied, deviations[:count], 1), np.nan)
    unit = directions[:, :count] * unit
    shares = deviations[:count] ** 2 / max((deviations**2).sum(), 1e-300)
    covariance = multiply(unit[:, varied])[0] / n if varied.any() else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size)
            apart = n * x - total
            long = (apart.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((apart**2).sum(1), mask=~long)
            rows = np.repeat(np.arange(len(x)), count)
            yield record_batch(
                RESULT,
                [
                    batch["vec_id"].take(pa.array(rows)),
                    np.tile(np.arange(1, count + 1), len(x)),
                    np.full(len(rows), n),
                    deviation.take(pa.array(rows)),
                    pa.array((centred(x) @ unit).ravel(), from_pandas=True),
                    np.tile(shares, len(x)),
                    np.full(len(rows), error),
                ],
            )

    return whole.mapInArrow(project, spark_schema(RESULT))
