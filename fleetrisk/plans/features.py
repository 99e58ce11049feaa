"""The per-asset feature table and the model input matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.functions.numeric import round_half_even
from fleetrisk.operators.alarms import alarm_features
from fleetrisk.operators.assets import asset_base
from fleetrisk.operators.metrics import live_metric_features, metric_features
from fleetrisk.operators.tickets import ticket_features
from fleetrisk.settings import DEFAULT, MODEL_INPUTS, Settings

UPS_FEATURES = ("avg_battery_health", "min_battery_health", "avg_ups_load", "avg_ups_runtime")


def alarm_ticket_ratio(features: DataFrame) -> DataFrame:
    """``alarm_to_ticket_ratio``: tickets over alarms (the name is historical), 4 dp; 0 without alarms."""
    ratio = F.coalesce(
        round_half_even(F.try_divide(F.col("ticket_count").cast("double"), F.col("alarm_count_total").cast("double")), 4),
        F.lit(0.0),
    )
    return features.withColumn("alarm_to_ticket_ratio", ratio)


def fill_numeric(df: DataFrame) -> DataFrame:
    """Every NULL in a numeric column becomes 0; other columns keep their NULLs."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType, T.IntegerType))]
    return df.na.fill(0, subset=numeric)


def build_features(
    assets: DataFrame,
    alarms: DataFrame,
    tickets: DataFrame,
    metrics: DataFrame,
    with_ups: bool = True,
    settings: Settings = DEFAULT,
    readings: DataFrame | None = None,
) -> DataFrame:
    """One row per registered asset with its register, alarm, ticket and metric features.

    Each fact table is aggregated per asset before it is joined, so the joins
    are between tables of asset size.  Facts of unregistered assets drop out.
    ``alarm_to_ticket_ratio`` is tickets over alarms (4 dp, 0 without alarms).
    Afterwards every NULL number becomes 0; text keeps its NULLs.  Without
    ``with_ups`` (metrics lacking the UPS columns) the four UPS summaries are left out.
    Live ``readings``, if given, count beside the daily metrics.
    """
    base = asset_base(assets, settings.as_of)
    af = alarm_features(alarms, settings)
    tf = ticket_features(tickets, settings)
    if readings is None:
        mf = metric_features(metrics, settings, with_ups=with_ups)
    else:
        mf = live_metric_features(metrics, readings, settings, with_ups=with_ups)
    feat = base.join(af, "asset_id", "left").join(tf, "asset_id", "left").join(mf, "asset_id", "left")
    return fill_numeric(alarm_ticket_ratio(feat))


def feature_matrix(features: DataFrame) -> DataFrame:
    """asset_id, will_fail and the 29 model inputs as doubles, NULL as 0."""
    return features.select(
        "asset_id",
        F.col("will_fail").cast("long").alias("will_fail"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_INPUTS],
    )
