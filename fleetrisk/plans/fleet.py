"""The fleet view every report reads, and its per-asset display columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions import risk as R
from fleetrisk.functions.numeric import round_half_even
from fleetrisk.settings import DEFAULT, Settings

FLEET_COLUMNS = (
    "asset_id",
    "division",
    "device_type",
    "criticality",
    "building",
    "lifecycle_age_yrs",
    "days_since_maintenance",
    "will_fail",
    "battery_health_pct",
    "battery_age_yrs",
    "ups_load_pct",
    "ups_runtime_min",
    "failure_probability",
    "risk_level",
    "recommended_action",
)

HEALTH_COLUMNS = (
    "avg_cpu",
    "avg_mem",
    "avg_latency",
    "avg_packet_loss_pct",
    "alarm_count_30d",
    "avg_battery_health",
    "avg_ups_load",
    "avg_ups_runtime",
)


def fleet_view(predictions: DataFrame, assets: DataFrame) -> DataFrame:
    """Predictions joined to the register's attributes, one copy of each shared column.

    Columns the predictions already carry (criticality, age, days since
    maintenance, label) are taken from the predictions; the rest come from the
    register.  Attributes the register lacks are NULL.
    """
    have = set(predictions.columns)
    extra = [c for c in FLEET_COLUMNS if c not in have and c in assets.columns]
    joined = predictions.join(assets.select("asset_id", *extra), "asset_id", "left")
    cols = [F.col(c) if c in joined.columns else F.lit(None).alias(c) for c in FLEET_COLUMNS]
    return joined.select(*cols)


def heuristic_fleet(assets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The fleet view for heuristic predictions, built in one pass over the register.

    Equal to ``fleet_view(heuristic_predictions(assets), assets)`` but with no
    join: every column, the rescaled probability included, comes from the same
    register row (the rescale bounds are a scalar subquery).
    """
    from fleetrisk.operators.assets import lifecycle_columns
    from fleetrisk.operators.scoring import minmax_rescale

    life = lifecycle_columns(settings.as_of)
    scaled = minmax_rescale(assets, "fail_score", settings.probability_lo, settings.probability_hi, out="_p")
    derived = {
        "lifecycle_age_yrs": life["lifecycle_age_yrs"],
        "days_since_maintenance": life["days_since_maintenance"],
        "failure_probability": round_half_even("_p", 4),
    }
    head = [c for c in FLEET_COLUMNS if c not in ("risk_level", "recommended_action")]
    first = scaled.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in head])
    level = R.risk_level(F.col("failure_probability"), settings.risk_thresholds)
    return first.select(*head, level.alias("risk_level"), R.recommended_action(level).alias("recommended_action"))


def fleet_health_view(fleet: DataFrame, features: DataFrame) -> DataFrame:
    """The fleet with per-asset metric, packet-loss, recent-alarm and UPS summaries from the features."""
    present = [c for c in HEALTH_COLUMNS if c in features.columns]
    out = fleet.join(features.select("asset_id", *present), "asset_id", "left")
    return out.select(*FLEET_COLUMNS, *[F.col(c) if c in present else F.lit(None).cast("double").alias(c) for c in HEALTH_COLUMNS])


def filter_fleet(fleet: DataFrame, divisions, device_types, risk_levels) -> DataFrame:
    """Rows whose division, device type and risk level are each in their list.

    An empty list matches nothing and NULL never matches; ``None`` instead of a
    list leaves that column unfiltered.
    """
    def member(col: str, values) -> F.Column:
        if values is None:
            return F.lit(True)
        values = list(values)
        if not values:
            return F.lit(False)
        return F.coalesce(F.col(col).isin(*values), F.lit(False))

    return fleet.where(member("division", divisions) & member("device_type", device_types) & member("risk_level", risk_levels))


def issue_summary(fleet: DataFrame) -> DataFrame:
    """Per asset: the fixed issue description for its device type and risk level."""
    return fleet.select(
        "asset_id", "device_type", "risk_level", R.issue_summary(F.col("device_type"), F.col("risk_level")).alias("issue_summary")
    )


def battery_band(age: F.Column, settings: Settings = DEFAULT) -> F.Column:
    """Good under the monitor age, Monitor under the due age, else Replace; NULL age gives NULL."""
    return (
        F.when(age.isNull(), F.lit(None))
        .when(age < F.lit(settings.battery_monitor_age), F.lit("Good"))
        .when(age < F.lit(settings.battery_due_age), F.lit("Monitor"))
        .otherwise(F.lit("Replace"))
    )


def battery_status(fleet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Battery age band of each UPS: Good, Monitor or Replace (NULL age gives NULL)."""
    return fleet.where(F.col("device_type") == F.lit("UPS")).select(
        "asset_id", "division", "battery_age_yrs", battery_band(F.col("battery_age_yrs"), settings).alias("battery_status")
    )


def risk_labels(fleet: DataFrame) -> DataFrame:
    """Per asset: escalation tier, required action, status word and probability as percent text."""
    lvl = F.col("risk_level")
    return fleet.select(
        "asset_id",
        "risk_level",
        R.escalation_tier(lvl).alias("tier"),
        R.required_action(lvl).alias("required_action"),
        R.status_word(lvl).alias("status"),
        R.risk_text(F.col("failure_probability")).alias("risk_text"),
    )


def display_columns(fleet: DataFrame) -> DataFrame:
    """The fleet with the list columns the dashboard tables show."""
    lvl = F.col("risk_level")
    return fleet.select(
        *fleet.columns,
        R.escalation_tier(lvl).alias("tier"),
        R.required_action(lvl).alias("required_action"),
        R.status_word(lvl).alias("status"),
        R.risk_text(F.col("failure_probability")).alias("risk_text"),
        R.issue_summary(F.col("device_type"), lvl).alias("issue_summary"),
        round_half_even("lifecycle_age_yrs", 1).alias("age_yrs"),
        R.level_rank(lvl).alias("_level_rank"),
    )
