"""Whitening of embeddings: components without correlation and with variance 1.

Components are scaled to whole numbers, so sums and cross-products are exact and
don't depend on how rows are spread over tasks. Cross-products come from bit
planes: bit p of a dimension, taken over many rows, is packed into 64-bit words,
and the ones that two planes share count with weight 2 to the power of p + q.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows whose bit planes are packed together.
BLOCK_ROWS = 4096
#: Products travel as whole numbers below this, so that sums over tasks stay within 64 bits.
_LIMB_BITS = 40
_LIMBS = 5


def whole_vector(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * x) + shift`` of every component as long; null for a vector that is null, holds null, NaN or infinity, or leaves 62 bits."""
    limit = float(1 << 62)
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(scale * x.cast("double")) < limit), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(scale * x.cast("double")) + F.lit(shift).cast("long")))


def _matrix(vectors: pa.ListArray, width: int, missing: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with ``missing``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(vectors), width), missing, np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def shared_ones(rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """``(weight's exponent, counts)`` pairs whose weighted sum is ``rows.T @ rows``, for rows that aren't negative."""
    width = rows.shape[1]
    bits = max(1, int(rows.max(initial=0)).bit_length())
    padded = np.zeros((width, -(-len(rows) // 64) * 64), np.uint64)
    padded[:, : len(rows)] = rows.T
    # One plane for each bit and dimension: the bits of 64 rows in each word.
    planes = np.stack([np.packbits((padded >> np.uint64(p)).astype(np.uint8) & 1, axis=1).view(np.uint64) for p in range(bits)])
    counts = [np.zeros((width, width), np.int64) for _ in range(2 * bits - 1)]
    for p in range(bits):
        for i in range(width):
            shared = np.bitwise_count(planes[p, i] & planes[p:]).sum(axis=2, dtype=np.int64)
            counts[2 * p][i] += shared[0]
            for q in range(p + 1, bits):
                # The pair (q, p) is the same with the dimensions swapped.
                counts[p + q][i] += shared[q - p]
                counts[p + q][:, i] += shared[q - p]
    return list(enumerate(counts))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers, of any size."""
    low = rows.min(axis=0)
    moved = rows - low
    total = sum((counts.astype(object) << exponent for exponent, counts in shared_ones(moved)), np.zeros((rows.shape[1],) * 2, object))
    sums, low = moved.astype(object).sum(axis=0), low.astype(object)
    return total + np.outer(sums, low) + np.outer(low, sums) + len(rows) * np.outer(low, low)


def scatter(vectors: DataFrame, width: int, missing: int) -> tuple[int, list[int], np.ndarray]:
    """Rows, sums and cross-products of all ``x`` vectors, exactly.

    A component that is always 1 goes along: its products are the sums and the count.
    Each task returns one row for each pair of dimensions, whatever its number of vectors.
    """
    first, second = np.triu_indices(width + 1)
    limbs = [f"part_{k}" for k in range(_LIMBS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _matrix(batch.column("x").slice(start, BLOCK_ROWS), width, missing)
                total += cross_products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
        left = total[first, second]
        parts = []
        for _ in limbs[:-1]:
            parts.append(pa.array((left & ((1 << _LIMB_BITS) - 1)).astype(np.int64)))
            left = left >> _LIMB_BITS
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), *parts, pa.array(left.astype(np.int64))], ["i", "j", *limbs])

    parts = vectors.select("x").mapInArrow(run, ", ".join(["i long", "j long", *(f"{p} long" for p in limbs)]))
    products = np.zeros((width + 1, width + 1), object)
    for row in parts.groupBy("i", "j").agg(*[F.sum(p).alias(p) for p in limbs]).collect():
        products[row.i, row.j] = products[row.j, row.i] = sum(int(row[p]) << (_LIMB_BITS * k) for k, p in enumerate(limbs))
    return int(products[width, width]), list(products[:width, width]), products[:width, :width]


def _quotients(values: np.ndarray, divisor: int) -> np.ndarray:
    return np.array([[float(Fraction(int(v), divisor)) for v in row] for row in values]).reshape(values.shape)


def principal_axes(count: int, sums: list[int], products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Unit eigenvectors of the covariance as columns, their variances, all variance, and the whitening's error.

    Cross-products are centred as whole numbers and divided once at the end.
    Directions without variance are left out. The largest entry of each vector is
    positive. The error is the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """
    sums = np.array(sums, object)
    covariance = _quotients(count * products - np.outer(sums, sums), count * count)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    kept = values > np.finfo(float).eps * len(covariance) * max(values.max(initial=0), 0)
    values, vectors = values[kept], vectors[:, kept]
    if len(values):
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0))
    return vectors, values, float(np.trace(covariance)), error


def deviations(rows: np.ndarray, count: int, sums: list[int]) -> tuple[np.ndarray, list[int | None]]:
    """Rows minus the mean, and the exact sum of squares of ``count * row - sums``; null where that leaves 64 bits."""
    largest = count * int(np.abs(rows).max(initial=0)) + max((abs(s) for s in sums), default=0)
    kind = np.int64 if largest < 1 << 62 else object
    away = rows.astype(kind) * count - np.array(sums, kind)
    exact = away if int(np.abs(away).max(initial=0)) ** 2 * len(sums) < 1 << 63 else away.astype(object)
    squares = [int(s) for s in (exact * exact).sum(axis=1)]
    return (away / count).astype(float), [s if s < 1 << 63 else None for s in squares]


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Project every usable row of ``vec_id, embedding`` on the directions of greatest variance, each scaled to variance 1.

    Components become ``x = floor(scale * c) + shift``. The directions are fitted
    on every different x vector once, so copies don't weigh more. Returns ``vec_id,
    component`` (from 1, by falling variance), ``n`` (vectors fitted on),
    ``deviation`` (squared distance from the mean times n squared; null beyond 64
    bits), ``whitened, explained`` (share of all variance) and ``identity_error``.

    Rows that are null or hold null, NaN or infinity take no part; shorter vectors
    count as filled up with zeros. There are fewer components where the vectors
    vary in fewer directions, and no rows if all vectors are equal.
    """
    spark = embeddings.sparkSession
    usable = embeddings.select("vec_id", whole_vector(F.col("embedding"), scale, shift).alias("x")).where("x is not null")
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    count, sums, products = scatter(usable.select("x").distinct(), width, shift)
    axes, values, variance, error = principal_axes(max(count, 1), sums, products, components)
    fitted = spark.sparkContext.broadcast((sums, axes / np.sqrt(values), values / (variance or 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, scaled, explained = fitted.value
        found = len(explained)
        for batch in batches:
            away, squares = deviations(_matrix(batch.column("x"), width, shift), count, sums)
            rows = batch.num_rows
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), found))),
                    "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * found, count)),
                    "deviation": pa.array([s for s in squares for _ in range(found)], pa.int64()),
                    "whitened": pa.array((away @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(rows * found, error)),
                }
            )

    key = embeddings.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(run, f"vec_id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The 16 strongest whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(f"{dataset_root}/embeddings.parquet"))
