"""Alarm-history operators: per-asset features, daily trends and scoping.

Alarm re-deliveries are exact copies sharing an ``alarm_id``; they are removed
with one shuffle on ``alarm_id``, which spreads evenly even when one flapping
device raises a large share of all alarms.  Per-asset and per-division
aggregates then combine map-side before their (small) shuffle, so a hot asset
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import exact_mean
from fleetrisk.operators.ordering import spread
from fleetrisk.settings import DEFAULT, Settings


def distinct_alarms(alarms: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``alarm_id`` with the given columns (repeats are exact copies).

    Because re-deliveries are exact copies, a hash ``distinct`` over the needed
    columns (alarm_id included) removes them; it combines map-side and needs no sort.
    """
    if columns is None:
        return alarms.distinct()
    return alarms.select("alarm_id", *[c for c in columns if c != "alarm_id"]).distinct()


def alarm_features(alarms: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per-asset alarm counts, 30-day count, recurrence, unacknowledged share and packet loss.

    The recent window is anchored on the whole table's latest timestamp (one cut
    for every asset).
    """
    # Copies cannot change the greatest timestamp, so the cut comes from the raw
    # rows, as a scalar subquery evaluated once.
    cut = alarms.select(F.max("timestamp")).scalar() - F.make_dt_interval(F.lit(settings.recent_days))
    alarms = distinct_alarms(spread(alarms, "alarm_id"), ["asset_id", "timestamp", "severity", "recurrence_count", "acknowledged", "packet_loss_pct"])
    return (
        alarms.withColumn("_cut", cut)
        .groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("alarm_count_total"),
            F.count_if(F.col("severity") == F.lit("Critical")).alias("alarm_count_critical"),
            F.count_if(F.col("timestamp") >= F.col("_cut")).alias("alarm_count_30d"),
            exact_mean("recurrence_count", 2).alias("alarm_recurrence_avg"),
            (F.count_if(~F.col("acknowledged")).cast("double") * F.lit(100.0) / F.count(F.lit(1)).cast("double")).alias(
                "alarm_unacknowledged_pct"
            ),
            exact_mean("packet_loss_pct", 2).alias("avg_packet_loss_pct"),
        )
    )


def recent_alarms(alarms: DataFrame, days: int) -> DataFrame:
    """Alarms of the ``days`` before their division's latest one; rows without division are left out.

    The few latest times are looked up in a map, so the history itself isn't shuffled.
    """
    latest = alarms.where(F.col("division").isNotNull()).groupBy("division").agg(F.max("timestamp").alias("at"))
    times = latest.agg(F.map_from_entries(F.collect_list(F.struct("division", "at")))).scalar()
    return alarms.where(F.col("division").isNotNull() & (F.col("timestamp") >= times[F.col("division")] - F.make_dt_interval(F.lit(days))))


def count_by_day(recent: DataFrame) -> DataFrame:
    """Alarms per division and day, with every day from its first to its last, and the daily mean."""
    counts = recent.groupBy("division", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_division = counts.groupBy("division").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("held")
    )
    days = by_division.select("division", "held", "all", F.sequence("first", "last").alias("days"))
    mean = F.col("all").cast("double") / F.size("days")
    return days.select("division", F.explode("days").alias("day"), "held", mean.alias("daily_mean")).select(
        "division", "day", F.coalesce(F.col("held")[F.col("day")], F.lit(0)).cast("long").alias("alarm_count"), "daily_mean"
    )


def daily_trend(scoped: DataFrame, days: int = 30) -> DataFrame:
    """Alarms per division and UTC day over the ``days`` before each division's latest alarm.

    ``scoped`` has ``division`` and ``timestamp``, one row per alarm.  Empty days
    between the earliest kept day and the latest day count 0; ``daily_mean``
    averages over those rows, zeros included.  At most ``days + 1`` rows per
    division.
    """
    return count_by_day(recent_alarms(scoped, days))


def daily_alarm_trend(alarms: DataFrame, days: int = 30) -> DataFrame:
    """Per-division daily alarm counts for the alarm history, by its own division column."""
    return count_by_day(distinct_alarms(recent_alarms(alarms, days), ["division", "timestamp"]))


def scope_by_division(alarms: DataFrame, division: str) -> DataFrame:
    """Alarms (or tickets) of one division, by their own division column."""
    return alarms.where(F.col("division") == F.lit(division))


def scope_by_membership(facts: DataFrame, assets: DataFrame, division: str) -> DataFrame:
    """Rows of ``facts`` whose asset belongs to ``division`` in the register (semi-join)."""
    members = assets.where(F.col("division") == F.lit(division)).select("asset_id")
    return facts.join(members, "asset_id", "left_semi").select(*facts.columns)


def enrich_with_assets(facts: DataFrame, assets: DataFrame, default_division: str = "Northgate") -> DataFrame:
    """Attach the register's division, device type and failure label, with defaults.

    Unregistered assets get ``default_division``, 'Router' and 0.
    """
    lookup = assets.select(
        "asset_id",
        F.col("division").alias("_division"),
        F.col("device_type").alias("_device_type"),
        F.col("will_fail").alias("_will_fail"),
        F.lit(True).alias("_registered"),
    )
    joined = facts.join(lookup, "asset_id", "left")
    registered = F.col("_registered").isNotNull()
    out = joined.select(
        *[F.col(c) for c in facts.columns],
        F.when(registered, F.col("_division")).otherwise(F.lit(default_division)).alias("division"),
        F.when(registered, F.col("_device_type")).otherwise(F.lit("Router")).alias("asset_device_type"),
        F.when(registered, F.col("_will_fail")).otherwise(F.lit(0)).cast("long").alias("will_fail"),
    )
    return out
