"""Per-asset derivations from the asset register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import clip, round_half_even
from fleetrisk.settings import CRITICALITY_SCORES, DEFAULT, DEFAULT_BUILDINGS, DEVICE_TYPE_SCORES, Settings


def _date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def lifecycle_columns(as_of: dt.date | str = DEFAULT.as_of) -> dict[str, Column]:
    """Age in years (2 dp), days since maintenance and MTBF days (1 dp) as of a date."""
    ref = _date_lit(as_of)
    mtbf = clip(F.lit(365.0) / (F.col("maintenance_count") + F.lit(1)).cast("double"), 30.0, 730.0)
    return {
        "lifecycle_age_yrs": round_half_even(F.datediff(ref, F.col("install_date")).cast("double") / F.lit(365.0), 2),
        "days_since_maintenance": F.datediff(ref, F.col("last_maintenance_date")).cast("long"),
        "mtbf_days": round_half_even(mtbf, 1),
    }


def asset_lifecycle(assets: DataFrame, as_of: dt.date | str = DEFAULT.as_of) -> DataFrame:
    """Age, days since last service and mean time between failures per asset."""
    cols = lifecycle_columns(as_of)
    return assets.select("asset_id", *[c.alias(n) for n, c in cols.items()])


def _score_map(c: Column, table: dict) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(None)).cast("long")


def asset_base(assets: DataFrame, as_of: dt.date | str = DEFAULT.as_of) -> DataFrame:
    """The register columns the features need, with criticality and device-type scores.

    Unknown or NULL categories score NULL; the feature build turns them into 0.
    """
    life = lifecycle_columns(as_of)
    return assets.select(
        "asset_id",
        "division",
        "device_type",
        life["lifecycle_age_yrs"].alias("lifecycle_age_yrs"),
        life["days_since_maintenance"].alias("days_since_maintenance"),
        "maintenance_count",
        "criticality",
        "will_fail",
        life["mtbf_days"].alias("mtbf_days"),
        "failure_history_count",
        "battery_health_pct",
        "battery_age_yrs",
        "ups_load_pct",
        "ups_runtime_min",
        "fail_score",
        _score_map(F.col("criticality"), CRITICALITY_SCORES).alias("criticality_score"),
        _score_map(F.col("device_type"), DEVICE_TYPE_SCORES).alias("device_type_score"),
    )


def heuristic_fail_score(
    assets: DataFrame,
    stress_a: str = "thermal_stress",
    stress_b: str = "load_stress",
    as_of: dt.date | str = DEFAULT.as_of,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Rule-based failure score from age, time since service and two stress indices.

    0.35 * age / 10 + 0.25 * days / 400 + 0.25 * a + 0.15 * b, clipped to [0, 1];
    a UPS whose battery is older than the due age gets 0.2 more, capped at 1.
    Rounded half to even to 4 places.
    """
    life = lifecycle_columns(as_of)
    age = life["lifecycle_age_yrs"]
    days = life["days_since_maintenance"].cast("double")
    s = (
        F.lit(0.35) * age / F.lit(10.0)
        + F.lit(0.25) * days / F.lit(400.0)
        + F.lit(0.25) * F.col(stress_a)
        + F.lit(0.15) * F.col(stress_b)
    )
    s = clip(s, 0.0, 1.0)
    penalised = (F.col("device_type") == F.lit("UPS")) & (F.col("battery_age_yrs") > F.lit(settings.battery_due_age))
    s = F.when(penalised & s.isNotNull(), F.least(s + F.lit(settings.battery_penalty), F.lit(1.0))).otherwise(s)
    return assets.select("asset_id", round_half_even(s, 4).alias("heuristic_score"))


def default_building(assets: DataFrame) -> DataFrame:
    """Fill a missing building from the asset number's position in a fixed rotation."""
    number = F.expr("try_cast(regexp_extract(asset_id, '-([^-]*)$', 1) as bigint)")
    names = F.array(*[F.lit(b) for b in DEFAULT_BUILDINGS])
    # Guarded: element_at on a literal array does not return NULL for a NULL index.
    rotated = F.when(number.isNotNull(), F.element_at(names, (F.pmod(number, F.lit(len(DEFAULT_BUILDINGS))) + F.lit(1)).cast("int")))
    missing = F.col("building").isNull()
    return assets.select(
        "asset_id",
        F.when(missing, rotated).otherwise(F.col("building")).alias("building"),
        (missing & number.isNotNull()).alias("building_defaulted"),
    )
