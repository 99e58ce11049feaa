"""Devices that stopped reporting, and how devices behave before they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import exact_mean
from fleetrisk.operators.alarms import distinct_alarms
from fleetrisk.operators.metrics import distinct_device_days, spike_flag
from fleetrisk.settings import DEFAULT, P1_PRIORITY, Settings


def reporting_gaps(assets: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run of days on which a registered device should have sent daily metrics and didn't.

    A device is expected to report from its installation, or from the first day of
    the whole table if that is later, to the table's last day.
    """
    first, last = metrics.select(F.min("date")).scalar(), metrics.select(F.max("date")).scalar()
    expected = assets.select("asset_id", F.greatest("install_date", first).alias("_from"), last.alias("_last")).where("_from <= _last")
    reported = metrics.select("asset_id", "date").distinct().join(expected, "asset_id").where("date >= _from")
    # The day after the last one closes a gap that is still open.
    days = reported.unionByName(expected.withColumn("date", F.date_add("_last", 1)))
    before = F.lag("date").over(Window.partitionBy("asset_id").orderBy("date"))
    return (
        days.withColumn("gap_start", F.coalesce(F.date_add(before, 1), F.col("_from")))
        .where("gap_start < date")
        .select(
            "asset_id", "gap_start", F.date_sub("date", 1).alias("gap_end"),
            F.datediff("date", "gap_start").cast("long").alias("missing_days"), (F.col("date") > F.col("_last")).alias("ongoing"),
        )
    )


def failure_precursors(metrics: DataFrame, tickets: DataFrame, alarms: DataFrame, days: int = 30, settings: Settings = DEFAULT) -> DataFrame:
    """Average readings and alarms of device-days, by device type and by how many days later a critical ticket follows.

    ``days_before`` is NULL for device-days without such a ticket in the next ``days`` days.
    """
    day = F.unix_date("date").alias("_day")
    readings = distinct_device_days(metrics, partitioned=False).select(
        "asset_id", "date", day, "device_type", "avg_cpu_pct", "avg_mem_pct", "avg_latency_ms", "error_count", spike_flag(settings).alias("_spike")
    )
    raised = distinct_alarms(alarms, ["asset_id", "timestamp"]).groupBy("asset_id", F.to_date("timestamp").alias("date")).agg(F.count("*").alias("_alarms"))
    critical = tickets.where(F.col("priority") == P1_PRIORITY).select("asset_id", F.to_date("open_time").alias("date")).distinct()
    rows = readings.join(raised, ["asset_id", "date"], "left").unionByName(critical.select("asset_id", day, day.alias("_critical")), allowMissingColumns=True)
    # At most two rows a day and asset, so each window is as long as the calendar.
    following = F.min("_critical").over(Window.partitionBy("asset_id").orderBy("_day").rangeBetween(1, days))
    return (
        rows.withColumn("days_before", (following - F.col("_day")).cast("long"))
        .where("date is not null")
        .groupBy("device_type", "days_before")
        .agg(
            F.count("*").alias("device_days"),
            exact_mean("avg_cpu_pct").alias("avg_cpu"),
            exact_mean("avg_mem_pct").alias("avg_mem"),
            exact_mean("avg_latency_ms").alias("avg_latency"),
            exact_mean("error_count").alias("avg_errors"),
            (F.count_if("_spike") * 100.0 / F.count("*")).cast("double").alias("spike_pct"),
            (F.coalesce(F.sum("_alarms"), F.lit(0)).cast("double") / F.count("*")).alias("alarms_per_day"),
        )
    )
