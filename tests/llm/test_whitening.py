from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrisk.llm import whitening

ROWS = [
    (1, [0.5, -1.25, 3.0]),
    (2, [2.0, 0.1, -0.3]),
    (3, [-4.0, 1.0, 1.0]),
    (4, [2.5, 2.5, 0.0]),
    (4, [2.5, 2.5, 0.0]),
    (None, [2.5, 2.5, 0.0]),
    (5, [7.0, 1.0]),
    (6, []),
    (7, None),
    (8, [1.0, None, 2.0]),
    (9, [1.0, nan, 2.0]),
    (10, [1.0, inf, 2.0]),
]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("x")).withColumn("n", F.lit(0))


def test_whitened_vectors_match_exact_arithmetic(spark):
    found = whitening.whiten(table(spark, ROWS)).collect()
    usable = [(k, tuple(floor(64 * c) + 1_000_000 for c in (v + [0.0] * 3)[:3])) for k, v in ROWS[:8]]
    fit = sorted({v for _, v in usable})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    cov = [[sum(Fraction(n * v[i] - sums[i], n) * Fraction(n * v[j] - sums[j], n) for v in fit) / n for j in range(3)] for i in range(3)]
    values, vectors = np.linalg.eigh(np.array(cov, float))
    assert len(found) == 3 * len(usable) and {r.n for r in found} == {n}
    for key, vector in usable:
        away = [n * x - s for x, s in zip(vector, sums, strict=True)]
        rows = [r for r in found if r.vec_id == key and r.deviation == sum(a * a for a in away)]
        assert {r.component for r in rows} == {1, 2, 3}
        for row in rows:
            value, axis = values[-row.component], vectors[:, -row.component]
            assert abs(row.whitened) == pytest.approx(abs(np.array(away, float) / n @ axis) / value**0.5, abs=1e-9)
            assert row.explained == pytest.approx(value / values.sum()) and row.identity_error < 1e-9


def test_cross_products_are_exact_for_small_and_very_large_numbers():
    rng = np.random.default_rng(3)
    for low, high, count in ((-3, 4, 200), (-(1 << 61), 1 << 61, 65), (5, 6, 1)):
        rows = rng.integers(low, high, (count, 4))
        assert (whitening.cross_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


@pytest.mark.parametrize(("large", "beyond"), [(1e3, False), (1e7, True)])
def test_large_values_keep_their_precision_and_a_deviation_beyond_64_bits_is_null(spark, large, beyond):
    rows = [(k, [large * (k % 3), float(k)]) for k in range(20)]
    found = whitening.whiten(table(spark, rows)).collect()
    assert len(found) == 40 and any(r.deviation is None for r in found) == beyond
    for component in (1, 2):
        values = np.array([r.whitened for r in found if r.component == component])
        assert values.var() == pytest.approx(1, abs=1e-3) and values.mean() == pytest.approx(0, abs=1e-3)


def test_equal_vectors_and_an_empty_table_have_no_components(spark):
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0
    assert {r.component for r in whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()} == {1}
