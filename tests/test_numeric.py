"""Rounding and exact means against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import exact_mean, exact_sum, round_half_even


def pandas_round(x: float, places: int) -> float:
    # Scale, round half to even on the binary value, scale back: what NumPy and pandas do.
    import numpy as np

    return float(np.round(x * 10**places) / 10**places)


def test_round_half_even_matches_scaled_rint(spark):
    values = [i / 1000 for i in range(0, 20000, 7)] + [14.125, 0.125, 2.675, -1.005, 1e-9, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    for v, g in zip(values, got):
        assert g == (None if v is None else pandas_round(v, 2))


@pytest.mark.parametrize("places", [1, 2])
def test_exact_mean_is_decimal_mean_and_partition_free(spark, places):
    rng = random.Random(places)
    rows = [(f"G{rng.randint(0, 40)}", round(rng.random() * 100, 2) if rng.random() > 0.05 else None) for _ in range(3000)]
    # Ties on purpose: groups whose exact mean ends in 5 at the next place.
    rows += [("TIE", 14.12), ("TIE", 14.13), ("TIE2", 0.1), ("TIE2", 0.2)]
    df = spark.createDataFrame(rows, "g string, x double")
    want = {}
    for g in {r[0] for r in rows}:
        xs = [Decimal(str(x)) for k, x in rows if k == g and x is not None]
        want[g] = float((sum(xs) / len(xs)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)) if xs else None
    for parts in (1, 5, 13):
        got = {r.g: r.m for r in df.repartition(parts).groupBy("g").agg(exact_mean("x", places).alias("m")).collect()}
        assert got == want


def test_exact_sum_equals_the_sum_of_decimals(spark):
    """Also for large values, values with more than six places, and groups without any."""
    rng = random.Random(8)
    groups = {
        "short": [round(rng.uniform(-500, 500), 2) for _ in range(400)],
        "six": [round(rng.uniform(-1, 1), 6) for _ in range(400)],
        "long": [rng.uniform(-3, 3) for _ in range(400)] + [0.0000005, 1.0000015, 2.5],
        "large": [12345678901.25, 4294.967296, 4294.967295, -98765432109.5, 0.01],
        "some": [None, 1.5, None],
        "none": [None, None],
    }
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double")
    found = df.groupBy("g").agg(exact_sum("x").alias("new"), F.sum(F.col("x").cast("decimal(38,6)")).alias("old"))
    assert found.schema["new"].dataType == found.schema["old"].dataType
    rows = {r.g: r for r in found.collect()}
    assert all(r.new == r.old for r in rows.values()) and rows["none"].new is None and rows["some"].new == Decimal("1.5")


def test_exact_sum_keeps_stored_decimals_as_integers(spark):
    """Turning every value into a decimal takes most of the time of a per-asset summary."""
    plan = spark.range(1).select((F.col("id") / 4).alias("x")).agg(exact_sum("x"))._jdf.queryExecution().optimizedPlan().toString()
    assert "as bigint)" in plan
