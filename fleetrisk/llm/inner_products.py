"""Exact search for the largest inner products.

Vectors are taken in descending length and rotated so that their first
coordinates hold most of what they have in common with the others. A few
coordinates give a partial product, and the lengths of the remainders bound the
rest; only pairs whose bound reaches the query's current list are computed in
full, on the original whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16384
_STEP = 2048
#: Vectors from which the rotation is fitted. It affects the speed alone, not the result.
ROTATION_SAMPLE = 4096


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds null, NaN or infinity."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double")))


def fit_rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of a sample of rows picked by hash, strongest first."""
    sample = vectors.select("id", "v").orderBy(F.xxhash64("id")).limit(ROTATION_SAMPLE).collect()
    return np.linalg.svd(_matrix([r.v for r in sample], width), full_matrices=True)[2].T if len(sample) else np.eye(width)


def _matrix(rows: list, width: int) -> np.ndarray:
    """Rows as a matrix; shorter vectors are filled up with zeros."""
    out = np.zeros((len(rows), width))
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _packed(vectors: DataFrame, width: int, rows: int, prefix: str) -> DataFrame:
    """Up to ``rows`` vectors of a partition in one row, in descending length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.array(ids, np.int64).tobytes()]), pa.array([_matrix(held, width).tobytes()])], [f"{prefix}_ids", f"{prefix}_matrix"])

        for batch in batches:
            for key, vector in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist(), strict=True):
                ids.append(key)
                held.append(vector)
                if len(ids) == rows:
                    yield block()
                    ids, held = [], []
        if ids:
            yield block()

    return vectors.select("id", "v").mapInArrow(run, f"{prefix}_ids binary, {prefix}_matrix binary")


def best_products(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, rotation: np.ndarray, k: int, lead: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` largest products with other rows, ties to the smaller id: query ids, ids, scores."""
    turned_queries, turned = queries @ rotation, others @ rotation
    query_rest = np.linalg.norm(turned_queries[:, lead:], axis=1)
    rest = np.linalg.norm(turned[:, lead:], axis=1)
    query_lengths, lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(others, axis=1)
    slack = 1e-6 * (1 + query_lengths.max(initial=0) * lengths.max(initial=0))
    best = np.full((len(queries), k), -np.inf)
    found = []
    for start in range(0, len(others), _STEP):
        stop = min(start + _STEP, len(others))
        floor = best.min(axis=1)
        open_ = np.flatnonzero(query_lengths * lengths[start:stop].max() + slack >= floor)
        if not len(open_):
            continue
        bound = turned_queries[open_, :lead] @ turned[start:stop, :lead].T + query_rest[open_, None] * rest[None, start:stop]
        columns = start + np.flatnonzero((bound + slack >= floor[open_, None]).any(axis=0))
        if not len(columns):
            continue
        scores = queries[open_] @ others[columns].T
        scores[query_ids[open_, None] == other_ids[None, columns]] = -np.inf
        best[open_] = -np.partition(-np.concatenate([best[open_], scores], axis=1), k - 1, axis=1)[:, :k]
        row, column = np.nonzero((scores >= best[open_].min(axis=1)[:, None]) & (scores > -np.inf))
        found.append((open_[row], columns[column], scores[row, column]))
    if not found:
        return query_ids[:0], other_ids[:0], np.zeros(0, np.int64)
    row, column, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((other_ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[kept]], other_ids[column[kept]], score[kept].astype(np.int64)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, over all other rows.

    ``vectors`` holds ``vec_id, embedding``; ``is_query`` is a condition on
    vec_id. Components are scaled and rounded down to whole numbers, and scores
    are exact while they stay below 2 to the power of 53. Returns ``query_id,
    rank, vec_id, score``; of equal scores the smaller vec_id comes first, and a
    query with fewer partners gets them all. Rows that are null, or hold null or
    non-finite components, or have no vec_id, take no part. Of usable rows that
    share a vec_id, the one with the smallest components counts. Shorter vectors
    count as filled up with zeros.

    Queries and candidates meet in blocks, each pair of blocks in one task.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), whole_components(F.col("embedding"), scale).alias("v"), is_query.alias("q")).where("v is not null and id is not null")
    usable = cut_lineage(usable.groupBy("id").agg(F.min("v").alias("v"), F.first("q").alias("q")))
    count, width = usable.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, 1)
    rotation = fit_rotation(usable, width)
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    sorted_ = usable.withColumn("length", length).repartitionByRange(max(1, -(-count // CANDIDATE_BLOCK)), F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = _packed(sorted_, width, CANDIDATE_BLOCK, "c").crossJoin(_packed(sorted_.where("q"), width, QUERY_BLOCK, "q"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c_ids, c, q_ids, q = (batch.column(n)[row].as_buffer() for n in ("c_ids", "c_matrix", "q_ids", "q_matrix"))
                c, q = (np.frombuffer(x, np.float64).reshape(-1, width) for x in (c, q))
                found = best_products(q, np.frombuffer(q_ids, np.int64), c, np.frombuffer(c_ids, np.int64), rotation, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    best = blocks.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The 20 largest inner products for every twentieth embedding."""
    return top_inner_products(spark.read.parquet(f"{dataset_root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
