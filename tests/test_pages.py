"""Dashboard pages and the briefing over a small made-up fleet, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetrisk.jobs import reports as J
from fleetrisk.operators.scoring import PREDICTION_COLUMNS, classify_risk
from fleetrisk.plans import pages as P
from fleetrisk.plans.fleet import HEALTH_COLUMNS, fleet_view
from fleetrisk.plans.models import fold_assignment
from fleetrisk.sources.schemas import DEVICE_ALARMS, FLEET_ASSETS, SERVICE_TICKETS

DEVICES = [
    ("N1", "North", "Router", 0.90, None),
    ("N2", "North", "UPS", 0.70, 9.0),
    ("N3", "North", "Switch", 0.10, None),
    ("S1", "South", "UPS", 0.40, 0.5),
    ("S2", "South", "Router", 0.20, None),
]


@pytest.fixture(scope="module")
def fleet(spark):
    rows = [{"asset_id": a, "division": d, "device_type": t, "battery_age_yrs": age, "criticality": "High", "will_fail": 0} for a, d, t, _, age in DEVICES]
    assets = spark.createDataFrame([tuple(r.get(c) for c in FLEET_ASSETS.names) for r in rows], FLEET_ASSETS)
    scores = spark.createDataFrame([(r[0], r[3]) for r in DEVICES], "asset_id string, failure_probability double")
    scored = classify_risk(scores.join(assets.select("asset_id", "criticality", "will_fail"), "asset_id"))
    scored = scored.withColumns({c: F.lit(1.0) for c in PREDICTION_COLUMNS if c not in scored.columns}).drop("anomaly_score")
    return fleet_view(scored, assets).persist()


def sections(page):
    """Every section's rows in order."""
    found = {}
    for r in sorted(page.collect(), key=lambda r: (r.section, r.position or 0)):
        found.setdefault(r.section, []).append(json.loads(r.payload))
    return found


def ids(rows):
    return [r["asset_id"] for r in rows]


KPIS = {"total_assets": 5, "critical": 1, "high": 1, "medium": 1, "low": 2, "critical_divisions": 1, "ups_at_risk": 1, "network_at_risk": 1, "batteries_due": 1}


def test_company_page(fleet):
    page = sections(P.company_overview_report(fleet, "North"))
    assert page["fleet_kpis"] == [KPIS]
    assert [(r["division"], r["status"], r["driver"]) for r in page["division_risk"]] == [("North", "Critical", "mixed"), ("South", "Medium", "none")]
    assert ids(page["action_queue"]) == ["N1", "N2", "S1"] and ids(page["building_plan"]) == ["N1", "N2"]
    exposure = {r["division"]: (r["router_at_risk"], r["router_total"], r["ups_at_risk"], r["ups_total"]) for r in page["device_exposure"]}
    assert exposure == {"North": (1, 1, 1, 1), "South": (0, 1, 0, 1)}


def test_division_page(spark, fleet):
    at = dt.datetime(2026, 5, 31, 12)
    tickets = [(f"T{k}", "N1", "North", "Router", None, at, "P2 - High", status, "L2", 1.0, False, 1) for k, status in enumerate(["Open", "Closed", "In Progress"])]
    alarms = [(f"A{k}", "N1", "North", "Router", at - dt.timedelta(days=days), "Major", "LinkDown", "DC", 1, False, 0.0) for k, days in enumerate([0, 0, 3, 45])]
    page = sections(P.division_overview_report(fleet, spark.createDataFrame(tickets, SERVICE_TICKETS), spark.createDataFrame(alarms, DEVICE_ALARMS), "North"))
    (kpis,) = page["kpis"]
    assert (kpis["devices"], kpis["critical"], kpis["batteries_due"], kpis["open_tickets"]) == (3, 1, 1, 2)
    assert sorted(r["device_type"] for r in page["device_types"]) == ["Router", "Switch", "UPS"]
    # The trend begins with the first alarm of the last 30 days.
    assert [r["alarm_count"] for r in page["alarm_trend"]] == [1, 0, 0, 2]
    assert ids(page["action_list"]) == ["N1", "N2"]


def test_device_page(fleet):
    cpu = F.when(F.col("asset_id") == "N1", 90.0).when(F.col("asset_id") == "S2", 60.0).otherwise(30.0)
    health = fleet.withColumns({c: cpu if c == "avg_cpu" else F.lit(1.0) for c in HEALTH_COLUMNS})
    page = sections(P.device_health_report(fleet, health))
    assert page["kpis"] == [KPIS] and ids(page["device_list"]) == ["N1", "N2", "S1", "S2", "N3"]
    assert page["network_health"][0]["mean_cpu"] == 60.0
    page = sections(P.device_health_report(fleet, health, ["North"], ["Router", "UPS"], ["CRITICAL"]))
    assert page["kpis"][0]["total_assets"] == 1 and ids(page["device_list"]) == ["N1"]
    assert page["network_health"][0]["mean_cpu"] == 90.0 and "batteries_due" not in page


def test_briefing(fleet):
    assert P.fleet_digest(fleet).first().briefing.split("\n") == [
        "Fleet: 5 assets; 1 critical, 1 high, 1 medium, 2 low; 1 divisions with critical assets; 1 UPS and 1 network devices at risk; 1 batteries due.",
        "Divisions: North: 3 assets, 1 critical, 1 high, 0 medium (Critical); South: 2 assets, 0 critical, 0 high, 1 medium (Medium)",
        "Device types: Router: 2 total, 1 critical, 0 high, 0 medium, 1 low; Switch: 1 total, 0 critical, 0 high, 0 medium, 1 low; UPS: 2 total, 0 critical, 1 high, 1 medium, 0 low",
        "Top critical: N1 (North, Router) 90.0%",
    ]
    assert P.fleet_digest(fleet.limit(0)).first().briefing.endswith("Top critical: none")


def test_refresh_writes_every_report(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    written = {r.report: r for r in J.dashboard_report_refresh(spark, root, str(tmp_path)).collect()}
    assert len(written) == 18 and all(spark.read.parquet(r.path).count() == r.rows for r in written.values())
    assets = spark.read.parquet(f"{root}/fleet_assets.parquet")
    assert written["device_list"].rows == assets.count() and written["division_kpis"].rows == assets.select("division").distinct().count()
    assert written["fleet_kpis"].rows == written["fleet_digest"].rows == 1
    queue = {(r.division, r.asset_id) for r in spark.read.parquet(written["action_queue"].path).collect()}
    assert len({division for division, _ in queue}) > 1
    for name in ("building_action_plan", "division_action_list"):
        assert {(r.division, r.asset_id) for r in spark.read.parquet(written[name].path).collect()} == queue


def test_folds_are_balanced(spark):
    dealt = fold_assignment(spark.range(100).selectExpr("cast(id as string) as asset_id", "cast(id < 23 as long) as will_fail"))
    folds = dealt.groupBy("fold").agg(F.sum("will_fail").alias("failing"), F.count("*").alias("n")).collect()
    assert len(folds) == 5 and {r.failing for r in folds} == {4, 5} and all(19 <= r.n <= 21 for r in folds)
