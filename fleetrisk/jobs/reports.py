"""Jobs behind the dashboard: the fleet view, its display columns and every report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetrisk.jobs import common as C
from fleetrisk.operators.alarms import daily_alarm_trend
from fleetrisk.operators.scoring import classify_risk
from fleetrisk.plans import fleet as FL
from fleetrisk.plans import reports as R
from fleetrisk.sources.tables import read_table


def fleet_view(spark: SparkSession, root: str) -> DataFrame:
    """The fleet every report reads: heuristic predictions with the register's attributes."""
    return C.fleet(spark, root)


def fleet_health_view(spark: SparkSession, root: str) -> DataFrame:
    """The fleet with per-asset metric, packet-loss, recent-alarm and UPS summaries attached."""
    return FL.fleet_health_view(C.fleet(spark, root), C.features(spark, root))


def classify_external_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each outside score rounded and classified into a risk level with its action."""
    scores = read_table(spark, root, "external_risk_scores")
    return classify_risk(scores).select(
        "asset_id", "scored_at", "score_source", "failure_probability", "risk_level", "recommended_action"
    )


def filter_fleet(
    spark: SparkSession,
    root: str,
    divisions=("Eastmere", "Westholm"),
    device_types=("Router", "UPS"),
    risk_levels=("CRITICAL", "HIGH"),
) -> DataFrame:
    """Fleet rows passing the dashboard's division, device-type and risk-level filters."""
    return FL.filter_fleet(C.fleet(spark, root), divisions, device_types, risk_levels)


def issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """A fixed one-line issue description per asset from its type and risk level."""
    return FL.issue_summary(C.fleet(spark, root))


def battery_status(spark: SparkSession, root: str) -> DataFrame:
    """Battery age band (Good, Monitor, Replace) of each UPS."""
    return FL.battery_status(C.fleet(spark, root))


def risk_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels per asset: escalation tier, required action, status and percent text."""
    return FL.risk_labels(C.fleet(spark, root))


def list_divisions(spark: SparkSession, root: str) -> DataFrame:
    """The sorted divisions present in the fleet, for selectors."""
    return R.list_divisions(C.fleet(spark, root))


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline fleet figures."""
    return R.fleet_kpis(C.fleet(spark, root))


def division_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per division: counts by risk level and the worst level present, most exposed first."""
    return R.division_risk_summary(C.fleet(spark, root))


def division_risk_driver(spark: SparkSession, root: str) -> DataFrame:
    """Per division: whether at-risk UPS units or network devices drive its risk."""
    return R.division_risk_driver(C.fleet(spark, root))


def division_device_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per division: at-risk and total assets for each device type."""
    return R.division_device_exposure(C.fleet(spark, root))


def division_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per division: devices, risk levels, batteries due and open tickets."""
    return R.division_kpis(C.fleet(spark, root), C.tickets(spark, root))


def device_type_summary(spark: SparkSession, root: str, division: str | None = None) -> DataFrame:
    """Per device type: total assets and a count per risk level."""
    return R.device_type_summary(C.fleet(spark, root), division)


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Asset counts by risk level overall, by division, by device type and by both."""
    return R.risk_distribution(C.fleet(spark, root))


def battery_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per division: UPS units in each battery age band."""
    return R.battery_status_counts(C.fleet(spark, root))


def batteries_due_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Per division: UPS batteries due for replacement."""
    return R.batteries_due_by_division(C.fleet(spark, root))


def network_health(spark: SparkSession, root: str) -> DataFrame:
    """Mean CPU, memory, latency and packet loss over network devices, with flags."""
    return R.network_health(fleet_health_view(spark, root))


def ups_health(spark: SparkSession, root: str) -> DataFrame:
    """Mean battery health, load and runtime over UPS units, with flags and batteries due."""
    return R.ups_health(C.fleet(spark, root))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row summarising failure probabilities and the failure label."""
    return R.score_summary(C.fleet(spark, root))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts (repeats included) of the four history tables."""
    tables = {}
    for name in ("fleet_assets", "device_alarms", "service_tickets", "device_daily_metrics"):
        tables[name] = read_table(spark, root, name).select("division", "device_type")
    return R.dataset_counts(tables)


def action_queue(spark: SparkSession, root: str, level: str | None = None) -> DataFrame:
    """Assets needing action, most urgent first, with tier and required action."""
    return R.action_queue(C.fleet(spark, root), level)


def building_action_plan(spark: SparkSession, root: str, division: str = "Eastmere") -> DataFrame:
    """One division's assets needing action with building and issue summary."""
    return R.building_action_plan(C.fleet(spark, root), division)


def division_action_list(spark: SparkSession, root: str, division: str = "Eastmere") -> DataFrame:
    """One division's assets needing action by probability, with display columns."""
    return R.division_action_list(C.fleet(spark, root), division)


def device_list(
    spark: SparkSession,
    root: str,
    divisions=("Eastmere", "Westholm"),
    device_types=("Router", "UPS"),
    risk_levels=("CRITICAL", "HIGH"),
) -> DataFrame:
    """Every asset passing the dashboard filters by probability, with display columns."""
    return R.device_list(C.fleet(spark, root), divisions, device_types, risk_levels)


def top_critical(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k CRITICAL assets with the highest failure probability."""
    return R.top_critical(C.fleet(spark, root), k)


def company_overview_report(spark: SparkSession, root: str, division: str = "Eastmere") -> DataFrame:
    """The company page as long-form rows: KPIs, division table, exposure, queue and plan."""
    from fleetrisk.plans.pages import company_overview_report as page

    return page(C.fleet(spark, root), division)


def division_overview_report(spark: SparkSession, root: str, division: str = "Eastmere") -> DataFrame:
    """One division's page as long-form rows: KPIs, distributions, bands, trend and list."""
    from fleetrisk.plans.pages import division_overview_report as page

    return page(C.fleet(spark, root), C.tickets(spark, root), C.alarms(spark, root), division)


def device_health_report(spark: SparkSession, root: str) -> DataFrame:
    """The device-health page as long-form rows over the whole fleet."""
    from fleetrisk.plans.pages import device_health_report as page

    return page(C.fleet(spark, root), fleet_health_view(spark, root))


def fleet_digest(spark: SparkSession, root: str) -> DataFrame:
    """A one-row text briefing of fleet risk, used as chat context."""
    from fleetrisk.plans.pages import fleet_digest as digest

    return digest(C.fleet(spark, root))


def dashboard_report_refresh(spark: SparkSession, root: str, out_root: str | None = None, division: str | None = None) -> DataFrame:
    """Recompute every dashboard report in one run, write each, and return a manifest (report, rows, path).

    The action plan and action list cover all divisions unless one is named.
    Reports read the stored predictions table when there is one (from training,
    heuristic scoring or a score refresh), else heuristic predictions.
    """
    from fleetrisk.plans.pages import fleet_digest
    from fleetrisk.session import cut_lineage, new_run_dir
    from fleetrisk.sources.tables import write_dataset

    target = out_root or new_run_dir(spark, "dashboard")
    fleet = cut_lineage(C.current_fleet(spark, root))
    health = cut_lineage(FL.fleet_health_view(fleet, C.features(spark, root)))
    tickets = C.tickets(spark, root)
    alarms = C.alarms(spark, root)
    reports = {
        "fleet_kpis": R.fleet_kpis(fleet),
        "division_risk_summary": R.division_risk_summary(fleet),
        "division_risk_driver": R.division_risk_driver(fleet),
        "division_device_exposure": R.division_device_exposure(fleet),
        "division_kpis": R.division_kpis(fleet, tickets),
        "device_type_summary": R.device_type_summary(fleet),
        "risk_distribution": R.risk_distribution(fleet),
        "battery_status_counts": R.battery_status_counts(fleet),
        "batteries_due_by_division": R.batteries_due_by_division(fleet),
        "network_health": R.network_health(health),
        "ups_health": R.ups_health(fleet),
        "action_queue": R.action_queue(fleet),
        "device_list": R.device_list(fleet, None, None, ["CRITICAL", "HIGH", "MEDIUM", "LOW"]),
        "top_critical": R.top_critical(fleet),
        "daily_alarm_trend": daily_alarm_trend(alarms),
        "building_action_plan": R.building_action_plan(fleet, division),
        "division_action_list": R.division_action_list(fleet, division),
        "fleet_digest": fleet_digest(fleet),
    }

    def land(item):
        name, df = item
        rows = Observation()
        path = write_dataset(df.observe(rows, F.count(F.lit(1)).alias("rows")), target, name)
        return name, rows.get["rows"], path

    # Independent reports are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        manifest = list(pool.map(land, reports.items()))
    return spark.createDataFrame(manifest, "report string, rows bigint, path string")
