"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the rows of ``links`` (two id columns).

    Returns ``id, component`` for every node but the smallest of each component,
    which is the component's name. Each round points nodes at the smallest
    neighbour known on either side (large star, then small star), so the number
    of rounds grows with the logarithm of the graph's size. A node with very many
    links is only ever aggregated or joined with one row, which Spark can split.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours the smallest node it knows."""
    least = edges.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
    return edges.join(least, F.col("v") == F.col("x"), "left").select("u", F.coalesce("m", "v").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours point at the smallest of these."""
    least = edges.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
    moved = edges.join(least, F.col("u") == F.col("x")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select(F.col("x").alias("u"), F.col("m").alias("v")).union(moved).distinct()
