"""Jobs that plan maintenance: due batteries, silent devices, signs before failures, power incidents and outside scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.jobs import common as C
from fleetrisk.operators import batteries, incidents, outside_scores, reporting
from fleetrisk.session import dataset_output
from fleetrisk.sources.schemas import EXTERNAL_RISK_SCORES
from fleetrisk.sources.tables import conform, read_raw, write_dataset


def battery_replacement_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each UPS battery will need replacement, by age and by its measured decline."""
    return batteries.battery_replacement_forecast(C.assets(spark, root), C.metrics(spark, root))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which registered devices sent no daily metrics."""
    return reporting.reporting_gaps(C.assets(spark, root), C.metrics(spark, root))


def failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """How devices behave in the 30 days before a critical ticket, compared with other days."""
    return reporting.failure_precursors(C.metrics(spark, root), C.tickets(spark, root), C.alarms(spark, root))


def site_power_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Power incidents per site with the network alarms that came with them.

    The table ``power_alarms_without_site`` in the dataset's output folder says how many power alarms belong to no site.
    """
    alarms, assets = C.alarms(spark, root), C.assets(spark, root)
    write_dataset(incidents.power_alarms_without_site(alarms, assets), dataset_output(spark, root), "power_alarms_without_site")
    return incidents.site_power_incidents(alarms, assets)


def outside_scorer_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well each outside scorer's past scores foresaw critical tickets."""
    # Repeats go before NaN becomes NULL: a row with the one is no repeat of a row with the other.
    scores = conform(read_raw(spark, root, "external_risk_scores").distinct(), EXTERNAL_RISK_SCORES)
    return outside_scores.outside_scorer_quality(scores, C.tickets(spark, root), C.assets(spark, root))
