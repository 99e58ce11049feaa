"""Loading helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.plans.features import build_features
from fleetrisk.plans.fleet import heuristic_fleet
from fleetrisk.sources.schemas import LIVE_METRIC_FEED, UPS_METRIC_COLUMNS
from fleetrisk.sources.tables import has_columns, read_if_stored, read_table
from fleetrisk.settings import DEFAULT, Settings

log = logging.getLogger("fleetrisk")


def assets(spark: SparkSession, root: str) -> DataFrame:
    """The conformed asset register."""
    return read_table(spark, root, "fleet_assets")


def alarms(spark: SparkSession, root: str) -> DataFrame:
    """The conformed alarm history."""
    return read_table(spark, root, "device_alarms")


def tickets(spark: SparkSession, root: str) -> DataFrame:
    """The conformed service tickets."""
    return read_table(spark, root, "service_tickets")


def metrics(spark: SparkSession, root: str) -> DataFrame:
    """The conformed daily device metrics."""
    return read_table(spark, root, "device_daily_metrics")


def live_alarms(spark: SparkSession, root: str, newest: bool = False) -> DataFrame:
    """The landed live alarm feed, or its newest part; a missing or empty feed reads as no rows."""
    from fleetrisk.sources.live import read_feed
    from fleetrisk.sources.tables import table_path

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_feed(spark, table_path(root, "live_alarm_feed"), newest=newest)


def live_metrics(spark: SparkSession, root: str, newest: bool = False) -> DataFrame:
    """The landed live metric feed, or its newest part; a missing or empty feed reads as no rows."""
    from fleetrisk.sources.live import read_feed
    from fleetrisk.sources.tables import table_path

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_feed(spark, table_path(root, "live_metric_feed"), LIVE_METRIC_FEED, newest)


def metrics_have_ups(spark: SparkSession, root: str) -> bool:
    """Whether the stored daily metrics carry the UPS columns."""
    return has_columns(spark, root, "device_daily_metrics", UPS_METRIC_COLUMNS)


def features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The feature table, built lazily from the raw tables."""
    return build_features(
        assets(spark, root),
        alarms(spark, root),
        tickets(spark, root),
        metrics(spark, root),
        with_ups=metrics_have_ups(spark, root),
        settings=settings,
    )


def live_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The feature table with every landed live alarm and metric reading counted in."""
    from fleetrisk.sources.live import alarms_with_live

    return build_features(
        assets(spark, root),
        alarms_with_live(alarms(spark, root), live_alarms(spark, root)),
        tickets(spark, root),
        metrics(spark, root),
        with_ups=metrics_have_ups(spark, root),
        settings=settings,
        readings=live_metrics(spark, root),
    )


def current_fleet(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The fleet over the stored predictions table when one exists, else over heuristic predictions."""
    from fleetrisk.operators.scoring import PREDICTION_COLUMNS
    from fleetrisk.plans.fleet import fleet_view
    from fleetrisk.session import dataset_output
    from fleetrisk.sources.tables import table_path

    stored = read_if_stored(spark, table_path(dataset_output(spark, root), "predictions"))
    if stored is None:
        return fleet(spark, root, settings)
    preds = stored.select(*[c for c in PREDICTION_COLUMNS if c != "anomaly_score"])
    return fleet_view(preds, assets(spark, root))


def fleet(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The fleet view over heuristic predictions (the probability every report reads)."""
    return heuristic_fleet(assets(spark, root), settings)
