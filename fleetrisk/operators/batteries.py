"""When UPS batteries will need replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.settings import DEFAULT, Settings

#: Rounding noise by which a health line may pass the limit without counting as below it.
_NOISE = 1e-6


def battery_replacement_forecast(assets: DataFrame, metrics: DataFrame, settings: Settings = DEFAULT, horizon_days: int = 3650) -> DataFrame:
    """One row per UPS: when its battery is due by age, by the decline of its measured health, and by the earlier of both.

    The decline is the least-squares line through the daily health readings. A date
    further ahead than ``horizon_days`` counts as unknown.
    """
    as_of = F.lit(settings.as_of if isinstance(settings.as_of, dt.date) else dt.date.fromisoformat(settings.as_of))
    health = metrics.where("battery_health_pct is not null").select("asset_id", F.datediff("date", as_of).cast("double").alias("day"), "battery_health_pct").distinct()
    lines = health.groupBy("asset_id").agg(
        F.regr_slope("battery_health_pct", "day").alias("health_slope"), F.regr_intercept("battery_health_pct", "day").alias("_now")
    )

    def due(days):
        return F.when(days <= horizon_days, F.date_add(as_of, days.cast("int")))

    age = F.col("battery_age_yrs")
    left = F.ceil((F.lit(settings.battery_due_age).cast("decimal(18,9)") - age.try_cast("decimal(18,9)")) * 365)
    limit = F.lit(settings.ups_battery_low - _NOISE)
    until = (F.col("_now") - limit) / -F.col("health_slope")
    by_health = F.when(F.col("_now") < limit, as_of).when((F.col("health_slope") < 0) & (until < horizon_days), due(F.floor(until) + 1))
    return (
        assets.where("device_type = 'UPS'").select("asset_id", "division", "battery_age_yrs")
        .join(lines, "asset_id", "left")
        .select("asset_id", "division", F.when(age >= settings.battery_due_age, as_of).otherwise(due(left)).alias("age_due_date"), "health_slope", by_health.alias("health_due_date"))
        .withColumn("due_date", F.least("age_due_date", "health_due_date"))
    )
