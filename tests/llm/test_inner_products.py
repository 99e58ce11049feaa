import math

import numpy as np
from pyspark.sql import functions as F

from fleetrisk.llm import inner_products as P


def brute_force(rows, step, k, scale=64):
    ids = np.array([i for i, _ in rows])
    width = max(len(v) for _, v in rows)
    vectors = np.array([[math.floor(scale * x) for x in v] + [0] * (width - len(v)) for _, v in rows])
    found = []
    for q in np.flatnonzero(ids % step == 0):
        scores = vectors @ vectors[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:k]
        found += [(int(ids[q]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)]
    return sorted(found)


def test_embeddings_against_all_products(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, P.nearest_embeddings(spark, sf001).collect())) == brute_force(rows, 20, 20)


def test_small_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(P, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(P, "QUERY_BLOCK", 7)
    random = np.random.default_rng(2)
    rows = [(k, [float(x) for x in random.normal(size=5) * (1 + k % 4)]) for k in range(200)] + [(k, [0.5, 0.25]) for k in range(200, 260)] + [(260, [0.0] * 5), (261, [])]
    odd = [(500, None), (520, [1.0, None]), (540, [float("nan")]), (560, [float("inf"), 1.0]), (None, [9.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, embedding array<float>, id string, score int")
    exact = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    assert sorted(map(tuple, P.top_inner_products(table, F.col("vec_id") % 20 == 0, k=6).collect())) == brute_force(exact, 20, 6)


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in P.top_inner_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert P.top_inner_products(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)] * 2 + [(20, [99.0, 1.0])]
    found = P.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == brute_force([(k, [float(k), 1.0]) for k in range(30)], 20, 5)
