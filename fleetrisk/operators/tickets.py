"""Service-ticket operators: recurrence, close time and per-asset features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import exact_sum, rounded_ratio
from fleetrisk.operators.ordering import spread
from fleetrisk.settings import DEFAULT, OPEN_TICKET_STATUSES, P1_PRIORITY, Settings


def _in_chunks(tickets: DataFrame, days: int) -> DataFrame:
    """Tickets with their recurrences counted within each asset and day.

    ``_flag`` marks tickets opened less than ``days`` after the one before on the same
    day, and ``_local_count`` counts these so far.
    """
    in_chunk = Window.partitionBy("asset_id", "_day").orderBy("open_time", "ticket_id")
    near = F.col("open_time") < F.lag("open_time").over(in_chunk) + F.make_dt_interval(F.lit(days))
    # Filters on both keys come first: a join would add them to one of its sides only, and Spark could not share the shuffle.
    dated = (tickets if "_day" in tickets.columns else tickets.withColumn("_day", F.to_date("open_time"))).where("asset_id is not null and _day is not null")
    return dated.withColumn("_flag", F.when(near, 1).otherwise(0)).withColumn("_local_count", F.sum("_flag").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))


def _by_day(local: DataFrame, *more: Column) -> DataFrame:
    """One row for each asset and day: its first and last opening, its recurrences, and ``more`` aggregates."""
    return local.groupBy("asset_id", "_day").agg(F.min("open_time").alias("_first_open"), F.max("open_time").alias("_last_open"), F.sum("_flag").alias("_flags"), *more)


def _with_carried(chunks: DataFrame, days: int) -> DataFrame:
    """Add ``_carried`` to one row for each asset and day: what earlier days and the day's first ticket add to each of its counts."""
    by_asset = Window.partitionBy("asset_id").orderBy("_day")
    near = F.col("_first_open") < F.lag("_last_open").over(by_asset) + F.make_dt_interval(F.lit(days))
    chunks = chunks.withColumn("_first_flag", F.when(near, 1).otherwise(0))
    return chunks.withColumn("_carried", F.sum(F.col("_flags") + F.col("_first_flag")).over(by_asset) - F.col("_flags"))


def with_ticket_recurrence(tickets: DataFrame, days: int = 30) -> DataFrame:
    """All ticket columns plus ``recurrence_within_30d``: the running count of its asset's tickets opened less than ``days`` after the previous one.

    Tickets of an asset are ordered by (open_time, ticket_id).  The count starts
    at 0 and never resets.  Tickets without asset or open time are left out.

    A device that raises a large share of all tickets must not sort them in a
    single task, so each asset's history is cut into days: tickets are counted
    within a day, and a summary with one row for each asset and day supplies what
    earlier days add.
    """
    local = _in_chunks(tickets, days)
    carried = _with_carried(_by_day(local), days).select("asset_id", "_day", "_carried")
    count = (F.col("_carried") + F.col("_local_count")).cast("long").alias("recurrence_within_30d")
    return local.join(carried, ["asset_id", "_day"]).select(*tickets.columns, count)


def ticket_recurrence(tickets: DataFrame, days: int = 30) -> DataFrame:
    """Per ticket: its asset, open time and running recurrence count.

    Counting and summary need the same columns, so they share one scan and shuffle of the tickets.
    """
    return with_ticket_recurrence(tickets.select("ticket_id", "asset_id", "open_time"), days)


def ticket_close_time(tickets: DataFrame) -> DataFrame:
    """Planned close time: open time plus the resolution hours, truncated to whole seconds."""
    seconds = F.floor(F.col("resolution_time_hrs").cast("decimal(20,6)") * F.lit(3600)).cast("long")
    return tickets.select(
        "ticket_id",
        "open_time",
        F.timestamp_add("SECOND", seconds, F.col("open_time")).alias("close_time"),
    )


def ticket_features(tickets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per-asset ticket counts, P1 and open counts, resolution time, recurrence, reopen share and freshest change."""
    local = _in_chunks(spread(tickets.withColumn("_day", F.to_date("open_time")), "asset_id", "_day", counted=tickets), settings.ticket_recurrence_days)
    # Everything is added up per asset and day first, so the tickets themselves are shuffled once and never joined.
    chunks = _by_day(
        local,
        F.sum("_local_count").alias("_local_counts"),
        F.count(F.lit(1)).alias("_tickets"),
        F.count_if(F.col("priority") == F.lit(P1_PRIORITY)).alias("_p1"),
        F.count_if(F.col("status").isin(*OPEN_TICKET_STATUSES)).alias("_open"),
        exact_sum("resolution_time_hrs").alias("_hours"),
        F.count("resolution_time_hrs").alias("_resolved"),
        F.count_if(F.col("reopened")).alias("_reopened"),
        F.min("days_since_last_change").alias("_last_change"),
    )
    recurrences = F.col("_local_counts") + F.col("_carried") * F.col("_tickets")
    count = F.sum("_tickets")
    return _with_carried(spread(chunks, "asset_id", counted=tickets), settings.ticket_recurrence_days).groupBy("asset_id").agg(
        count.alias("ticket_count"),
        F.sum("_p1").alias("ticket_p1_count"),
        F.sum("_open").alias("ticket_unresolved"),
        rounded_ratio(F.sum("_hours"), F.sum("_resolved"), 2).alias("avg_resolution_hrs"),
        rounded_ratio(F.sum(recurrences), count, 2).alias("ticket_recurrence_avg"),
        (F.sum("_reopened").cast("double") * F.lit(100.0) / count.cast("double")).alias("reopened_pct"),
        F.min("_last_change").alias("days_since_last_change"),
    )
