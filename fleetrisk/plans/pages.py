"""Whole dashboard pages as one long-form table, plus the text briefing.

A page is several small tables.  Each becomes rows of
(section, division, position, payload) where ``payload`` is the row as JSON and
``position`` its place in an ordered section (NULL for unordered ones), so a
page is one distributed DataFrame however long its lists grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.risk import risk_text
from fleetrisk.operators.alarms import daily_alarm_trend
from fleetrisk.operators.ordering import sequence_number
from fleetrisk.plans import reports as R
from fleetrisk.plans.fleet import filter_fleet

PAGE_SCHEMA = "section string, division string, position bigint, payload string"


def section(name: str, df: DataFrame, order: list | None = None, division: str | None = None) -> DataFrame:
    """Rows of one page section; ``order`` (a total order) numbers them."""
    cols = df.columns
    if order:
        df = sequence_number(df, order, out="_position")
        pos = F.col("_position")
    else:
        pos = F.lit(None).cast("long")
    div = F.col("division") if division is None and "division" in cols else F.lit(division)
    return df.select(
        F.lit(name).alias("section"),
        div.cast("string").alias("division"),
        pos.cast("long").alias("position"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("payload"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _level_order():
    return [
        F.when(F.col("risk_level") == "CRITICAL", 0).when(F.col("risk_level") == "HIGH", 1).when(F.col("risk_level") == "MEDIUM", 2).otherwise(3),
        F.desc("failure_probability"),
        "asset_id",
    ]


def company_overview_report(fleet: DataFrame, division: str = "Eastmere") -> DataFrame:
    """Fleet KPIs, division risk table with drivers, device exposure, action queue and one division's building plan."""
    summary = R.division_risk_summary(fleet)
    drivers = R.division_risk_driver(fleet).select("division", "driver", "insight")
    table = summary.join(drivers, "division")
    return _union([
        section("fleet_kpis", R.fleet_kpis(fleet), division=None),
        section("division_risk", table, [F.desc("critical"), F.desc("high"), F.desc("medium"), "division"]),
        section("device_exposure", R.division_device_exposure(fleet)),
        section("action_queue", R.action_queue(fleet), _level_order()),
        section("building_plan", R.building_action_plan(fleet, division), _level_order(), division),
    ])


def division_overview_report(fleet: DataFrame, tickets: DataFrame, alarms: DataFrame, division: str = "Eastmere") -> DataFrame:
    """One division's KPIs, risk distribution, device-type table, battery bands, alarm trend and action list."""
    one = fleet.where(F.col("division") == F.lit(division))
    dist = R.risk_distribution(one).where(F.col("grouping") == "division").drop("grouping", "device_type")
    trend = daily_alarm_trend(alarms).where(F.col("division") == F.lit(division))
    return _union([
        section("kpis", R.division_kpis(fleet, tickets).where(F.col("division") == F.lit(division))),
        section("risk_distribution", dist),
        section("device_types", R.device_type_summary(fleet, division), division=division),
        section("battery_bands", R.battery_status_counts(one)),
        section("alarm_trend", trend, ["day"]),
        section("action_list", R.division_action_list(fleet, division), [F.desc("failure_probability"), "asset_id"], division),
    ])


def device_health_report(
    fleet: DataFrame,
    health: DataFrame,
    divisions=None,
    device_types=None,
    risk_levels=("CRITICAL", "HIGH", "MEDIUM", "LOW"),
) -> DataFrame:
    """The device-health page over the filtered fleet: KPIs, network and UPS health, bands, distributions and the list."""
    chosen = filter_fleet(fleet, divisions, device_types, risk_levels)
    chosen_health = filter_fleet(health, divisions, device_types, risk_levels)
    return _union([
        section("kpis", R.fleet_kpis(chosen)),
        section("network_health", R.network_health(chosen_health)),
        section("ups_health", R.ups_health(chosen)),
        section("battery_bands", R.battery_status_counts(chosen)),
        section("batteries_due", R.batteries_due_by_division(chosen)),
        section("risk_distribution", R.risk_distribution(chosen)),
        section("device_list", R.device_list(chosen, divisions, device_types, risk_levels), [F.desc("failure_probability"), "asset_id"]),
    ])


def fleet_digest(fleet: DataFrame, k: int = 10) -> DataFrame:
    """A one-row text briefing: KPIs, division summary, device-type summary and top critical assets.

    Every part is a small aggregate (divisions, device types, k assets), so the
    final text is assembled from bounded lists.
    """
    kpi = R.fleet_kpis(fleet).select(
        F.format_string(
            "Fleet: %d assets; %d critical, %d high, %d medium, %d low; %d divisions with critical assets; "
            "%d UPS and %d network devices at risk; %d batteries due.",
            "total_assets", "critical", "high", "medium", "low", "critical_divisions", "ups_at_risk", "network_at_risk", "batteries_due",
        ).alias("kpis")
    )
    div = R.division_risk_summary(fleet).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.negative("critical").alias("c"), F.negative("high").alias("h"), F.negative("medium").alias("m"), "division", "total", "critical", "high", "medium", "status"))),
                lambda r: F.format_string("%s: %d assets, %d critical, %d high, %d medium (%s)", r["division"], r["total"], r["critical"], r["high"], r["medium"], r["status"]),
            ),
            "; ",
        ).alias("divisions")
    )
    types = R.device_type_summary(fleet).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("device_type", "total", "critical", "high", "medium", "low"))),
                lambda r: F.format_string("%s: %d total, %d critical, %d high, %d medium, %d low", r["device_type"], r["total"], r["critical"], r["high"], r["medium"], r["low"]),
            ),
            "; ",
        ).alias("device_types")
    )
    top = R.top_critical(fleet, k).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.negative("failure_probability").alias("p"), "asset_id", "division", "device_type", "failure_probability"))),
                lambda r: F.format_string("%s (%s, %s) %s", r["asset_id"], r["division"], r["device_type"], risk_text(r["failure_probability"])),
            ),
            "; ",
        ).alias("top_critical")
    )
    spark = fleet.sparkSession
    row = spark.range(1).select(
        kpi.scalar().alias("kpis"), div.scalar().alias("divisions"), types.scalar().alias("device_types"), top.scalar().alias("top_critical")
    )
    text = F.concat_ws(
        "\n",
        F.col("kpis"),
        F.concat(F.lit("Divisions: "), F.coalesce(F.col("divisions"), F.lit("none"))),
        F.concat(F.lit("Device types: "), F.coalesce(F.col("device_types"), F.lit("none"))),
        F.concat(F.lit("Top critical: "), F.when(F.col("top_critical") == "", F.lit("none")).otherwise(F.coalesce(F.col("top_critical"), F.lit("none")))),
    )
    return row.select(text.alias("briefing"), "kpis", "divisions", "device_types", "top_critical")
