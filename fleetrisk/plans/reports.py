"""Dashboard reports over the fleet view.

Every report is a grouped or global aggregate whose partial results combine
map-side, so a division or device type holding most of the fleet costs no more
than any other.  Lists that carry an order end in a global sort; ``top_critical``
is a top-k that Spark plans as a bounded per-partition heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import exact_mean
from fleetrisk.plans.fleet import battery_band, display_columns, filter_fleet
from fleetrisk.settings import (
    ACTION_LEVELS,
    AT_RISK_LEVELS,
    DEFAULT,
    NETWORK_TYPES,
    OPEN_TICKET_STATUSES,
    RISK_DRIVER_TEXTS,
    Settings,
)


def _level(name: str) -> Column:
    return F.col("risk_level") == F.lit(name)


def _at_risk() -> Column:
    return F.col("risk_level").isin(*AT_RISK_LEVELS)


def _is(device_type: str) -> Column:
    return F.col("device_type") == F.lit(device_type)


def _network() -> Column:
    return F.col("device_type").isin(*NETWORK_TYPES)


def _battery_due(settings: Settings) -> Column:
    return _is("UPS") & (F.col("battery_age_yrs") >= F.lit(settings.battery_due_age))


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def fleet_kpis(fleet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row of headline figures; an empty fleet gives zeros."""
    return fleet.agg(
        F.count(F.lit(1)).alias("total_assets"),
        _count(_level("CRITICAL")).alias("critical"),
        _count(_level("HIGH")).alias("high"),
        _count(_level("MEDIUM")).alias("medium"),
        _count(_level("LOW")).alias("low"),
        F.count_distinct(F.when(_level("CRITICAL"), F.col("division"))).alias("critical_divisions"),
        _count(_is("UPS") & _at_risk()).alias("ups_at_risk"),
        _count(_network() & _at_risk()).alias("network_at_risk"),
        _count(_battery_due(settings)).alias("batteries_due"),
    )


def division_risk_summary(fleet: DataFrame) -> DataFrame:
    """Per division: totals by level and the worst level present, most exposed first."""
    agg = (
        fleet.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("total"),
            _count(_level("CRITICAL")).alias("critical"),
            _count(_level("HIGH")).alias("high"),
            _count(_level("MEDIUM")).alias("medium"),
        )
    )
    status = (
        F.when(F.col("critical") > 0, F.lit("Critical"))
        .when(F.col("high") > 0, F.lit("High"))
        .when(F.col("medium") > 0, F.lit("Medium"))
        .otherwise(F.lit("Normal"))
    )
    return agg.withColumn("status", status).orderBy(
        F.desc("critical"), F.desc("high"), F.desc("medium"), F.asc("division")
    )


def division_risk_driver(fleet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per division: whether at-risk UPS units or network devices drive its risk, with a sentence."""
    agg = (
        fleet.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(_count(_is("UPS") & _at_risk()).alias("ups_at_risk"), _count(_network() & _at_risk()).alias("network_at_risk"))
    )
    u, n = F.col("ups_at_risk"), F.col("network_at_risk")
    total = (u + n).cast("double")
    share = F.lit(settings.driver_share)
    driver = (
        F.when(u + n == 0, F.lit("none"))
        .when(n == 0, F.lit("ups_only"))
        .when(u == 0, F.lit("network_only"))
        .when(u.cast("double") / total > share, F.lit("ups_led"))
        .when(n.cast("double") / total > share, F.lit("network_led"))
        .otherwise(F.lit("mixed"))
    )

    def text(kind: str) -> Column:
        template = RISK_DRIVER_TEXTS[kind].replace("{u}", "%1$d").replace("{n}", "%2$d")
        return F.format_string(template, u, n)

    insight = None
    for kind in RISK_DRIVER_TEXTS:
        cond = F.col("driver") == F.lit(kind)
        insight = F.when(cond, text(kind)) if insight is None else insight.when(cond, text(kind))
    return agg.withColumn("driver", driver).withColumn("insight", insight)


def division_device_exposure(fleet: DataFrame) -> DataFrame:
    """Per division: at-risk and total assets for Router, Switch and UPS."""
    aggs = []
    for t in ("Router", "Switch", "UPS"):
        aggs += [_count(_is(t) & _at_risk()).alias(f"{t.lower()}_at_risk"), _count(_is(t)).alias(f"{t.lower()}_total")]
    return fleet.where(F.col("division").isNotNull()).groupBy("division").agg(*aggs)


def division_kpis(fleet: DataFrame, tickets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per fleet division: devices, levels, batteries due and open tickets (by the tickets' own division)."""
    per_div = (
        fleet.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            _count(_level("CRITICAL")).alias("critical"),
            _count(_level("HIGH")).alias("high"),
            _count(_level("MEDIUM")).alias("medium"),
            _count(_level("LOW")).alias("low"),
            _count(_battery_due(settings)).alias("batteries_due"),
        )
    )
    open_t = (
        tickets.where(F.col("status").isin(*OPEN_TICKET_STATUSES) & F.col("division").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("open_tickets"))
    )
    return per_div.join(open_t, "division", "left").withColumn(
        "open_tickets", F.coalesce(F.col("open_tickets"), F.lit(0)).cast("long")
    )


def device_type_summary(fleet: DataFrame, division: str | None = None) -> DataFrame:
    """Per device type: total and one column per risk level (the whole fleet or one division)."""
    if division is not None:
        fleet = fleet.where(F.col("division") == F.lit(division))
    return fleet.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("total"),
        _count(_level("CRITICAL")).alias("critical"),
        _count(_level("HIGH")).alias("high"),
        _count(_level("MEDIUM")).alias("medium"),
        _count(_level("LOW")).alias("low"),
    )


GROUPINGS = {
    "all": (),
    "division": ("division",),
    "device_type": ("device_type",),
    "division_device_type": ("division", "device_type"),
}


def risk_distribution(fleet: DataFrame) -> DataFrame:
    """Asset counts by risk level, overall, by division, by device type and by both, in long form.

    All four groupings come from one grouping-sets aggregate (one scan, one shuffle).
    """
    sets = [[*keys, "risk_level"] for keys in GROUPINGS.values()]
    agg = fleet.groupingSets(sets, "division", "device_type", "risk_level").agg(
        F.count(F.lit(1)).alias("asset_count"),
        (F.grouping("division") * 1 + F.grouping("device_type") * 2).alias("_gid"),
    )
    name = (
        F.when(F.col("_gid") == 3, F.lit("all"))
        .when(F.col("_gid") == 2, F.lit("division"))
        .when(F.col("_gid") == 1, F.lit("device_type"))
        .otherwise(F.lit("division_device_type"))
    )
    return agg.select(name.alias("grouping"), "division", "device_type", "risk_level", "asset_count")


def battery_status_counts(fleet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per division: UPS units per battery band; NULL ages are in no band."""
    band = battery_band(F.col("battery_age_yrs"), settings)
    return (
        fleet.where(_is("UPS") & F.col("division").isNotNull())
        .groupBy("division")
        .agg(
            _count(band == F.lit("Good")).alias("good"),
            _count(band == F.lit("Monitor")).alias("monitor"),
            _count(band == F.lit("Replace")).alias("replace"),
            F.count(F.lit(1)).alias("ups_total"),
        )
    )


def batteries_due_by_division(fleet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per division: UPS units whose battery is due; divisions without any are left out."""
    return (
        fleet.where(_battery_due(settings) & F.col("division").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("batteries_due"))
    )


def network_health(health: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Unweighted means of per-asset network metrics with flags; no row without network devices."""
    agg = health.where(_network()).agg(
        F.count(F.lit(1)).alias("device_count"),
        exact_mean("avg_cpu").alias("mean_cpu"),
        exact_mean("avg_mem").alias("mean_mem"),
        exact_mean("avg_latency").alias("mean_latency"),
        exact_mean("avg_packet_loss_pct").alias("mean_packet_loss"),
    )
    return agg.where(F.col("device_count") > 0).select(
        "*",
        F.coalesce(F.col("mean_cpu") > settings.network_cpu_high, F.lit(False)).alias("cpu_high"),
        F.coalesce(F.col("mean_mem") > settings.network_mem_high, F.lit(False)).alias("mem_high"),
        F.coalesce(F.col("mean_latency") > settings.network_latency_slow, F.lit(False)).alias("latency_slow"),
        F.coalesce(F.col("mean_packet_loss") > settings.network_loss_high, F.lit(False)).alias("loss_high"),
    )


def ups_health(fleet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Means of the register's UPS readings with flags and batteries due; no row without UPS units."""
    agg = fleet.where(_is("UPS")).agg(
        F.count(F.lit(1)).alias("device_count"),
        exact_mean("battery_health_pct").alias("mean_battery_health"),
        exact_mean("ups_load_pct").alias("mean_load"),
        exact_mean("ups_runtime_min").alias("mean_runtime"),
        _count(F.col("battery_age_yrs") >= F.lit(settings.battery_due_age)).alias("batteries_due"),
    )
    return agg.where(F.col("device_count") > 0).select(
        "device_count",
        "mean_battery_health",
        "mean_load",
        "mean_runtime",
        F.coalesce(F.col("mean_battery_health") < settings.ups_battery_low, F.lit(False)).alias("battery_low"),
        F.coalesce(F.col("mean_load") > settings.ups_load_high, F.lit(False)).alias("load_high"),
        F.coalesce(F.col("mean_runtime") < settings.ups_runtime_low, F.lit(False)).alias("runtime_low"),
        "batteries_due",
    )


def score_summary(fleet: DataFrame, col: str = "failure_probability", label: str = "will_fail") -> DataFrame:
    """Least, greatest and mean score, positives and positive rate (NULL rate when empty)."""
    agg = fleet.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(col).alias("min_probability"),
        F.max(col).alias("max_probability"),
        exact_mean(col).alias("mean_probability"),
        _count(F.col(label) == 1).alias("positives"),
    )
    return agg.withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")))


def dataset_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of raw tables overall, by division and by device type (one grouping-sets pass each)."""
    out = None
    for name, df in tables.items():
        agg = df.groupingSets([[], ["division"], ["device_type"]], "division", "device_type").agg(
            F.count(F.lit(1)).alias("row_count"), F.grouping_id("division", "device_type").alias("_gid")
        )
        part = agg.select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_gid") == 3, F.lit("all")).when(F.col("_gid") == 1, F.lit("division")).otherwise(F.lit("device_type")).alias("grouping"),
            "division",
            "device_type",
            "row_count",
        )
        out = part if out is None else out.unionByName(part)
    return out


def list_divisions(fleet: DataFrame) -> DataFrame:
    """Distinct non-NULL divisions in binary order."""
    return fleet.select("division").where(F.col("division").isNotNull()).distinct().orderBy("division")


def _needs_action(fleet: DataFrame, level: str | None) -> DataFrame:
    levels = list(ACTION_LEVELS) if level is None else [level]
    return fleet.where(F.col("risk_level").isin(*levels))


def action_queue(fleet: DataFrame, level: str | None = None) -> DataFrame:
    """Assets needing action: CRITICAL, HIGH, MEDIUM, then probability descending, then asset id."""
    d = display_columns(_needs_action(fleet, level))
    return d.orderBy("_level_rank", F.desc("failure_probability"), "asset_id").select(
        "asset_id", "division", "device_type", "risk_level", "failure_probability", "tier", "required_action"
    )


def _of_division(fleet: DataFrame, division: str | None) -> tuple[DataFrame, list[str]]:
    """Assets needing action in one division, or in all when None, and the columns that name and order the divisions."""
    if division is None:
        return display_columns(_needs_action(fleet, None)), ["division"]
    return display_columns(_needs_action(fleet.where(F.col("division") == F.lit(division)), None)), []


def building_action_plan(fleet: DataFrame, division: str | None = "Eastmere") -> DataFrame:
    """One division's assets needing action, most urgent first, with building and issue summary.

    None stands for all divisions, one after the other, with a leading ``division`` column.
    """
    d, named = _of_division(fleet, division)
    return d.orderBy(*named, "_level_rank", F.desc("failure_probability"), "asset_id").select(
        *named, "asset_id", "building", "device_type", "risk_level", "failure_probability", "issue_summary", "tier", "required_action"
    )


LIST_COLUMNS = (
    "asset_id",
    "device_type",
    "criticality",
    "age_yrs",
    "failure_probability",
    "risk_text",
    "status",
    "recommended_action",
    "days_since_maintenance",
)


def division_action_list(fleet: DataFrame, division: str | None = "Eastmere") -> DataFrame:
    """One division's assets needing action by probability (then asset id), with display columns.

    None stands for all divisions, one after the other, with a leading ``division`` column.
    """
    d, named = _of_division(fleet, division)
    return d.orderBy(*named, F.desc("failure_probability"), "asset_id").select(*named, *LIST_COLUMNS)


def device_list(
    fleet: DataFrame,
    divisions=("Eastmere", "Westholm"),
    device_types=("Router", "UPS"),
    risk_levels=("CRITICAL", "HIGH"),
) -> DataFrame:
    """Assets passing the filters, LOW included when asked, by probability, with display columns."""
    d = display_columns(filter_fleet(fleet, divisions, device_types, risk_levels))
    cols = list(LIST_COLUMNS)
    cols.insert(1, "division")
    return d.orderBy(F.desc("failure_probability"), "asset_id").select(*cols)


def top_critical(fleet: DataFrame, k: int = 10) -> DataFrame:
    """The k most probable CRITICAL assets (a top-k, planned as bounded per-partition heaps)."""
    return (
        fleet.where(_level("CRITICAL"))
        .orderBy(F.desc("failure_probability"), "asset_id")
        .limit(k)
        .select("asset_id", "division", "device_type", "failure_probability", "recommended_action")
    )
