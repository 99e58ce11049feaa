"""Rows about devices that the asset register doesn't know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per table: the name of its row count, and the column that says when a row happened.
SOURCES = {
    "device_alarms": ("alarm_rows", "timestamp"),
    "service_tickets": ("ticket_rows", "open_time"),
    "device_daily_metrics": ("metric_rows", "date"),
    "live_alarm_feed": ("live_alarm_rows", "timestamp"),
    "live_metric_feed": ("live_metric_rows", "generated_at"),
    "external_risk_scores": ("score_rows", "scored_at"),
}


def unregistered_devices(tables: dict[str, DataFrame], assets: DataFrame) -> DataFrame:
    """One row per ``asset_id`` that a table names but the register lacks: its rows per table, first and last time.

    A table missing from ``tables`` counts as empty. Rows are counted per device before
    the register is looked up.
    """
    seen = [df.select("asset_id", F.col(SOURCES[name][1]).cast("timestamp").alias("at"), F.lit(name).alias("source")) for name, df in tables.items()]
    counted = reduce(DataFrame.unionAll, seen).groupBy("asset_id").agg(
        *[F.count_if(F.col("source") == name).alias(rows) for name, (rows, _) in SOURCES.items()],
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )
    return counted.join(assets.select("asset_id"), "asset_id", "left_anti")


def set_aside(tables: dict[str, DataFrame], devices: DataFrame, folder: str) -> None:
    """Write each table's rows about ``devices`` to ``<folder>/<table>.parquet``, as they are stored."""
    for name, df in tables.items():
        of_device = df["asset_id"].eqNullSafe(devices["asset_id"])
        df.join(devices, of_device, "left_semi").write.parquet(f"{folder}/{name}.parquet")
