"""How well scores from outside foresaw critical tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import safe_ratio
from fleetrisk.operators.ordering import sequence_number
from fleetrisk.settings import P1_PRIORITY, RISK_THRESHOLDS


def _followed(scores: DataFrame, tickets: DataFrame, days: int) -> DataFrame:
    """``scores`` with ``_hit``: whether a critical ticket opened within ``days`` days after the score.

    Time is cut into periods of that length. A score's window covers the rest of its own
    period and the start of the next, so the last ticket of the one and the first of the
    other decide, and no score meets more than one row.
    """
    length = days * 86_400_000_000
    opened = tickets.where(F.col("priority") == P1_PRIORITY).select("asset_id", F.unix_micros("open_time").alias("_at"))
    period = F.floor(F.col("_at") / length)
    here = opened.select("asset_id", period.alias("_period"), F.col("_at").alias("_last"), F.lit(None).cast("long").alias("_next"))
    ahead = opened.select("asset_id", (period - 1).alias("_period"), F.lit(None).cast("long").alias("_last"), F.col("_at").alias("_next"))
    edges = here.union(ahead).groupBy("asset_id", "_period").agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    timed = scores.withColumn("_at", F.unix_micros("scored_at")).withColumn("_period", period)
    hit = (F.col("_last") > F.col("_at")) | (F.col("_next") <= F.col("_at") + length)
    return timed.join(edges, ["asset_id", "_period"], "left").withColumn("_hit", F.coalesce(hit, F.lit(False))).drop("_at", "_period", "_last", "_next")


def outside_scorer_quality(scores: DataFrame, tickets: DataFrame, assets: DataFrame, days: int = 30, threshold: float = RISK_THRESHOLDS["HIGH"]) -> DataFrame:
    """One row per source of scores: how its scores of registered assets compare with the critical tickets that followed.

    Repeated rows must have been removed from ``scores``. A score whose ``days`` days
    aren't over by the latest ticket is pending and not judged. ``auc`` is exact, with
    ties counting half.
    """
    latest = tickets.select(F.max("open_time")).scalar()
    known = scores.join(assets.select("asset_id"), "asset_id", "left_semi").withColumn("_latest", latest)
    valid = F.col("failure_probability").isNotNull()
    judged = valid & F.coalesce(F.col("scored_at") + F.make_dt_interval(F.lit(days)) <= F.col("_latest"), F.lit(False))
    counts = known.groupBy("score_source").agg(F.count_if(~valid).alias("invalid_count"), F.count_if(valid & ~judged).alias("pending_count"))

    # Scores that are equal in value fall together before they are put in order.
    values = _followed(known.where(judged), tickets, days).groupBy("score_source", "failure_probability").agg(
        F.count_if("_hit").alias("_pos"), F.count_if(~F.col("_hit")).alias("_neg")
    )
    below = _running_total(values, "_neg")
    flagged = F.col("failure_probability") >= threshold
    pos, neg = F.sum("_pos"), F.sum("_neg")
    won = F.sum((F.col("_pos") * (2 * F.col("_below") + F.col("_neg"))).cast("decimal(38,0)"))
    quality = below.groupBy("score_source").agg(
        (pos + neg).alias("judged_count"),
        pos.alias("positive_count"),
        safe_ratio(won, 2 * pos.cast("decimal(19,0)") * neg.cast("decimal(18,0)")).alias("auc"),
        F.coalesce(safe_ratio(F.sum(F.when(flagged, F.col("_pos"))), F.sum(F.when(flagged, F.col("_pos") + F.col("_neg")))), F.lit(0.0)).alias("precision"),
        F.coalesce(safe_ratio(F.sum(F.when(flagged, F.col("_pos"))), pos), F.lit(0.0)).alias("recall"),
    )
    return counts.join(quality, "score_source", "left").na.fill(0, ["judged_count", "positive_count", "precision", "recall"])


def _running_total(values: DataFrame, count: str) -> DataFrame:
    """``values`` with ``_below``: the sum of ``count`` over the source's smaller probabilities."""
    # Blocks of neighbouring values are added up first, so no task orders a whole source.
    block = 10_000
    numbered = sequence_number(values, ["failure_probability"], by=["score_source"], out="_seq").withColumn("_block", F.floor(F.col("_seq") / block))
    blocks = numbered.groupBy("score_source", "_block").agg(F.sum(count).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("score_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("score_source", "_block", F.coalesce(before, F.lit(0)).alias("_earlier"))
    within = F.sum(count).over(Window.partitionBy("score_source", "_block").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1))
    return numbered.withColumn("_within", F.coalesce(within, F.lit(0))).join(blocks, ["score_source", "_block"]).withColumn("_below", F.col("_within") + F.col("_earlier"))
