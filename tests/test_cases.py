"""Worked cases and boundaries on small rows built here (all rows are made up for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetrisk.functions.risk import classify_probability
from fleetrisk.operators import alarms as A
from fleetrisk.operators import assets as AS
from fleetrisk.operators import metrics as MT
from fleetrisk.operators import tickets as TK
from fleetrisk.operators.ordering import sequence_number
from fleetrisk.operators.scoring import minmax_rescale, override_scores
from fleetrisk.plans.fleet import battery_status
from fleetrisk.plans.models import scaler_stats, standardize
from fleetrisk.plans.reports import division_risk_driver
from fleetrisk.sources.schemas import DEVICE_ALARMS, SERVICE_TICKETS
from fleetrisk.sources.tables import MissingColumnError, conform

TS = dt.datetime


def alarms_df(spark, rows):
    full = []
    for i, (asset, ts, sev, rec, ack, loss) in enumerate(rows):
        full.append((f"ALM-{i:07d}", asset, "DIV-A", "Switch", ts, sev, "LinkDown", "DIV-A", rec, ack, loss))
    return spark.createDataFrame(full, DEVICE_ALARMS)


def test_alarm_features_worked_case(spark):
    rows = [
        ("A1", TS(2024, 3, 1, 11, 59, 59), "Critical", 1, True, 1.0),
        ("A1", TS(2024, 3, 1, 12, 0, 0), "Major", 2, False, 2.0),
        ("A1", TS(2024, 3, 31, 12, 0, 0), "Critical", 2, False, 4.0),
        ("A2", TS(2024, 1, 15, 0, 0, 0), "Minor", 5, True, 0.5),
    ]
    df = alarms_df(spark, rows)
    df = df.unionByName(df.limit(1))  # an exact re-delivery counts once
    got = {r.asset_id: r for r in A.alarm_features(df).collect()}
    a1 = got["A1"]
    assert (a1.alarm_count_total, a1.alarm_count_critical, a1.alarm_count_30d) == (3, 2, 2)
    assert a1.alarm_recurrence_avg == 1.67 and a1.avg_packet_loss_pct == 2.33
    assert a1.alarm_unacknowledged_pct == pytest.approx(200 / 3)
    a2 = got["A2"]
    assert (a2.alarm_count_total, a2.alarm_count_critical, a2.alarm_count_30d, a2.alarm_recurrence_avg, a2.alarm_unacknowledged_pct, a2.avg_packet_loss_pct) == (1, 0, 0, 5.0, 0.0, 0.5)


def test_daily_trend_fills_empty_days(spark):
    rows = [("A1", TS(2024, 3, 1, 12), "Major", 1, True, 1.0), ("A2", TS(2024, 3, 31, 12), "Major", 1, True, 1.0)]
    out = A.daily_alarm_trend(alarms_df(spark, rows)).orderBy("day").collect()
    assert len(out) == 31
    assert out[0].alarm_count == 1 and out[-1].alarm_count == 1 and sum(r.alarm_count for r in out) == 2
    assert out[0].daily_mean == pytest.approx(2 / 31)


def tickets_df(spark, rows):
    full = [
        (tid, asset, "DIV-A", "Router", None, ts, pri, st, "G", hrs, reo, dslc)
        for tid, asset, ts, pri, st, hrs, reo, dslc in rows
    ]
    return spark.createDataFrame(full, SERVICE_TICKETS)


def test_ticket_recurrence_and_features_worked_case(spark):
    rows = [
        ("INC-1", "A1", TS(2024, 1, 1, 23), "P1 - Critical", "Open", 2.0, False, 20),
        ("INC-2", "A1", TS(2024, 1, 31, 1), "P2 - High", "On Hold", 10.0, True, 5),
        ("INC-3", "A1", TS(2024, 3, 1, 1), "P3 - Medium", "In Progress", 20.0, False, 9),
        ("INC-4", "A1", TS(2024, 3, 2, 1), "P4 - Low", "Closed", 24.5, False, 40),
    ]
    t = tickets_df(spark, rows)
    rec = {r.ticket_id: r.recurrence_within_30d for r in TK.ticket_recurrence(t).collect()}
    assert [rec[f"INC-{i}"] for i in range(1, 5)] == [0, 1, 1, 2]
    f = TK.ticket_features(t).first()
    assert (f.ticket_count, f.ticket_p1_count, f.ticket_unresolved) == (4, 1, 2)
    assert f.avg_resolution_hrs == 14.12 and f.ticket_recurrence_avg == 1.0
    assert f.reopened_pct == 25.0 and f.days_since_last_change == 5


def brute_recurrence(rows, days=30):
    out = {}
    by_asset = {}
    for tid, asset, ts in rows:
        by_asset.setdefault(asset, []).append((ts, tid))
    for asset, items in by_asset.items():
        items.sort()
        count = 0
        for i, (ts, tid) in enumerate(items):
            if i > 0 and ts < items[i - 1][0] + dt.timedelta(days=days):
                count += 1
            out[tid] = count
    return out


def test_ticket_recurrence_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    start = TS(2024, 1, 1)
    for i in range(600):
        asset = "HOT" if i % 3 == 0 else f"A{rng.randint(1, 20)}"
        ts = start + dt.timedelta(hours=rng.randint(0, 24 * 400))
        if i % 50 == 0 and rows:
            ts = rows[-1][2]  # equal open times
        rows.append((f"INC-{i:05d}", asset, ts))
    t = tickets_df(spark, [(tid, a, ts, "P3 - Medium", "Closed", 1.0, False, 1) for tid, a, ts in rows]).repartition(5)
    got = {r.ticket_id: r.recurrence_within_30d for r in TK.ticket_recurrence(t).collect()}
    assert got == brute_recurrence(rows)


def test_memory_trend_counts_rows_not_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=2 * i) for i in range(8)]
    mem = [10, 20, 30, 40, 50, 60, 70, 100]
    rows = [("A1", "D", "UPS", d, 0, 0, 1.0, float(m), 1.0, 0, 0, None, None, None) for d, m in zip(days, mem)]
    from fleetrisk.sources.schemas import DEVICE_DAILY_METRICS

    df = spark.createDataFrame(rows, DEVICE_DAILY_METRICS)
    got = [r.memory_pressure_trend for r in MT.memory_trend(df).orderBy("date").collect()]
    assert got == [0.0] * 6 + [60.0, 80.0]


def test_spike_thresholds_are_strict(spark):
    from fleetrisk.sources.schemas import DEVICE_DAILY_METRICS

    rows = [
        ("A1", "D", "Router", dt.date(2024, 1, 1), 10, 0, 85.0, 90.0, 400.0, 0, 0, None, None, None),
        ("A1", "D", "Router", dt.date(2024, 1, 2), 11, 0, 85.0, 90.0, 400.0, 0, 0, None, None, None),
        ("A1", "D", "Router", dt.date(2024, 1, 3), 0, 0, float("nan"), 10.0, None, 0, 0, None, None, None),
    ]
    df = conform(spark.createDataFrame(rows, DEVICE_DAILY_METRICS), DEVICE_DAILY_METRICS)
    hist = [r.anomaly_spike for r in MT.metric_spike_flags(df).orderBy("date").collect()]
    assert hist == [False, True, False]
    live = [r[0] for r in df.select(MT.spike_flag(use_errors=False)).collect()]
    assert live == [False, False, False]


def test_risk_boundaries(spark):
    vals = [0.3499, 0.35, 0.5999, 0.60, 0.8499, 0.84996, 0.85, None]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    _, level, _ = classify_probability(F.col("p"))
    got = [r[0] for r in df.select(level).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL", "LOW"]


def test_battery_bands_and_default_building(spark):
    ages = [1.9, 2.0, 3.4, 3.5, None]
    fleet = spark.createDataFrame([(f"ASSET-{i:04d}", "D", "UPS", a) for i, a in enumerate(ages)], "asset_id string, division string, device_type string, battery_age_yrs double")
    got = [r.battery_status for r in battery_status(fleet).orderBy("asset_id").collect()]
    assert got == ["Good", "Monitor", "Monitor", "Replace", None]
    reg = spark.createDataFrame([("ASSET-0007", None), ("ASSET-10000", None), ("ASSET-0003", "HQ"), ("BROKEN", None)], "asset_id string, building string")
    got = {r.asset_id: (r.building, r.building_defaulted) for r in AS.default_building(reg).collect()}
    assert got == {"ASSET-0007": ("Admin-Block", True), "ASSET-10000": ("Server-01", True), "ASSET-0003": ("HQ", False), "BROKEN": (None, False)}


def test_heuristic_score_battery_penalty(spark):
    as_of = dt.date(2027, 1, 1)
    install = as_of - dt.timedelta(days=5 * 365)
    serviced = as_of - dt.timedelta(days=200)
    rows = [("U1", "UPS", install, serviced, 3.5, 0.5, 0.5), ("U2", "UPS", install, serviced, 3.6, 0.5, 0.5)]
    df = spark.createDataFrame(rows, "asset_id string, device_type string, install_date date, last_maintenance_date date, battery_age_yrs double, thermal_stress double, load_stress double")
    got = {r.asset_id: r.heuristic_score for r in AS.heuristic_fail_score(df).collect()}
    assert got == {"U1": 0.5, "U2": 0.7}


def test_risk_driver_cases(spark):
    cases = [(0, 0), (3, 2), (2, 1), (1, 2), (1, 0), (0, 1)]
    rows = []
    for d, (u, n) in enumerate(cases):
        rows += [(f"D{d}", "UPS", "CRITICAL")] * u + [(f"D{d}", "Switch", "HIGH")] * n + [(f"D{d}", "Router", "LOW")]
    fleet = spark.createDataFrame(rows, "division string, device_type string, risk_level string")
    got = {r.division: r.driver for r in division_risk_driver(fleet).collect()}
    assert [got[f"D{d}"] for d in range(6)] == ["none", "mixed", "ups_led", "network_led", "ups_only", "network_only"]


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_sequence_number_matches_row_number(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", "z", None]), rng.randint(0, 30), f"K{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "g string, v long, k string").repartition(9)
    got = sequence_number(df, ["v", "k"], by=["g"], out="seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("v", "k")))
    assert sorted(got.collect(), key=lambda r: r.k) == sorted(want.collect(), key=lambda r: r.k)


def test_override_takes_latest_usable_score(spark):
    preds = spark.createDataFrame(
        [("A1", "High", 1.0, 3, 0, None, 0.2, "LOW", "x"), ("A2", "Low", 2.0, 4, 1, None, 0.9, "CRITICAL", "y")],
        "asset_id string, criticality string, lifecycle_age_yrs double, days_since_maintenance bigint, will_fail bigint, anomaly_score double, failure_probability double, risk_level string, recommended_action string",
    )
    t1, t2 = TS(2026, 12, 1, 10), TS(2026, 12, 2, 10)
    scores = spark.createDataFrame(
        [("A1", t1, 0.95, "s1"), ("A1", t2, 0.61, "s2"), ("A1", t2, 0.61, "s1"), ("A1", t2, None, "s0"), ("Z9", t2, 0.99, "s1")],
        "asset_id string, scored_at timestamp, failure_probability double, score_source string",
    )
    got = {r.asset_id: r for r in override_scores(preds, scores).collect()}
    assert (got["A1"].failure_probability, got["A1"].risk_level, got["A1"].score_source) == (0.61, "HIGH", "s1")
    assert (got["A2"].failure_probability, got["A2"].risk_level, got["A2"].score_source) == (0.9, "CRITICAL", None)
    assert len(got) == 2


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("x",)], "alarm_id string")
    with pytest.raises(MissingColumnError, match="asset_id"):
        conform(df, DEVICE_ALARMS, table="device_alarms")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_single_pass_fleet_equals_joined_view(spark, data_dir, dataset):
    from fleetrisk.jobs import common as C
    from fleetrisk.operators.scoring import heuristic_predictions
    from fleetrisk.plans.fleet import fleet_view, heuristic_fleet

    assets = C.assets(spark, f"{data_dir}/{dataset}")
    joined = fleet_view(heuristic_predictions(assets).drop("anomaly_score"), assets)
    single = heuristic_fleet(assets)
    assert single.columns == joined.columns
    assert sorted(single.collect()) == sorted(joined.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_approx_threshold_within_rank_band(spark, data_dir, dataset):
    from fleetrisk.jobs import analytics

    out = analytics.approx_top_fraction_label(spark, f"{data_dir}/{dataset}").collect()
    values = sorted(r.fail_score for r in out)
    n = len(values)
    threshold = out[0].threshold
    target = (n - 1) * 0.9
    positions = [i for i, v in enumerate(values) if v == threshold]
    assert positions and min(abs(i - target) for i in positions) <= max(1.0, 0.001 * n)
    assert all(r.top_label == (1 if r.fail_score >= threshold else 0) for r in out)


def test_alarm_features_with_hot_device_match_brute_force(spark):
    # Made-up alarms: one flapping device raises a third of them, and some are re-delivered.
    rng = random.Random(21)
    rows = []
    for i in range(900):
        asset = "FLAP" if i % 3 == 0 else f"A{rng.randint(1, 30)}"
        ts = TS(2026, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 90))
        loss = None if i % 37 == 0 else round(rng.random() * 5, 2)
        rows.append((asset, ts, rng.choice(["Critical", "Major", "Minor"]), rng.randint(1, 5), rng.random() < 0.6, loss))
    df = alarms_df(spark, rows)
    df = df.unionByName(df.where(F.col("alarm_id") < "ALM-0000100")).repartition(7)
    got = {r.asset_id: r for r in A.alarm_features(df).collect()}
    cut = max(r[1] for r in rows) - dt.timedelta(days=30)
    for asset in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == asset]
        g = got[asset]
        assert g.alarm_count_total == len(mine)
        assert g.alarm_count_critical == sum(r[2] == "Critical" for r in mine)
        assert g.alarm_count_30d == sum(r[1] >= cut for r in mine)
        assert g.alarm_unacknowledged_pct == pytest.approx(100 * sum(not r[4] for r in mine) / len(mine))
        losses = [r[5] for r in mine if r[5] is not None]
        from decimal import ROUND_HALF_EVEN, Decimal

        mean = (sum(Decimal(str(x)) for x in losses) / len(losses)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert g.avg_packet_loss_pct == float(mean)
