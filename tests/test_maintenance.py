"""Maintenance planning: reference SQL on stored tables, and small made-up rows at the boundaries."""

import datetime as dt

import pytest

from fleetrisk.jobs import maintenance
from fleetrisk.operators.batteries import battery_replacement_forecast
from fleetrisk.operators.incidents import power_alarms_without_site, site_power_incidents
from fleetrisk.operators.outside_scores import outside_scorer_quality
from fleetrisk.operators.reporting import reporting_gaps
from fleetrisk.reference_sql import reference_sql
from tests.sql_check import assert_matches, duck

JOBS = ("battery_replacement_forecast", "reporting_gaps", "failure_precursors", "site_power_incidents", "outside_scorer_quality")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    assert_matches(getattr(maintenance, name)(spark, root), duck(root), reference_sql(name))


def test_battery_due_dates(spark):
    start = dt.date(2027, 1, 1)
    assets = spark.createDataFrame(
        [("age", "D", "UPS", 3.4), ("old", "D", "UPS", 3.5), ("falls", "D", "UPS", None), ("flat", "D", "UPS", -90.0), ("router", "D", "Router", 9.0)],
        "asset_id string, division string, device_type string, battery_age_yrs double",
    )
    health = [("falls", start - dt.timedelta(days=k), 85.0 + k) for k in range(4)] + [("flat", start - dt.timedelta(days=k), 80.0) for k in range(3)] + [("old", start, 10.0)]
    metrics = spark.createDataFrame(health, "asset_id string, date date, battery_health_pct double")
    found = {r.asset_id: tuple(r)[2:] for r in battery_replacement_forecast(assets, metrics.union(metrics)).collect()}
    assert found["age"] == (dt.date(2027, 2, 7), None, None, dt.date(2027, 2, 7))
    assert found["old"] == (start, None, None, start)
    assert found["falls"] == (None, pytest.approx(-1), dt.date(2027, 1, 7), dt.date(2027, 1, 7))
    assert found["flat"] == (None, 0, None, None) and "router" not in found


def test_gaps_and_reports_make_up_the_expected_days(spark):
    day = lambda k: dt.date(2026, 1, k)
    assets = spark.createDataFrame([("a", day(3)), ("b", dt.date(2020, 1, 1)), ("c", day(10)), ("late", day(11))], "asset_id string, install_date date")
    metrics = spark.createDataFrame([("a", day(2)), ("a", day(5)), ("a", day(5)), ("x", day(1)), ("x", day(10)), ("c", day(10))], "asset_id string, date date")
    found = sorted(tuple(r) for r in reporting_gaps(assets, metrics).collect())
    assert found == [("a", day(3), day(4), 2, False), ("a", day(6), day(10), 5, True), ("b", day(1), day(10), 10, True)]
    assert reporting_gaps(assets, metrics.limit(0)).isEmpty()


def test_power_incidents_at_the_hour(spark):
    at = lambda m: dt.datetime(2026, 5, 1, 23, 30) + dt.timedelta(minutes=m)
    assets = spark.createDataFrame(
        [("u1", "D", "B", "UPS"), ("u2", "D", "B", "UPS"), ("r", "D", "B", "Router"), ("s", "D", "B", "Switch"), ("u3", "D", None, "UPS")],
        "asset_id string, division string, building string, device_type string",
    )
    rows = [("u1", 0, "MainsFail"), ("u2", 60, "OnBattery"), ("u1", 121, "MainsFail"), ("u1", 90, "Other"), ("r", 0, "Down"), ("s", 120, "Down"), ("s", 181, "Down"), ("r", 182, "Down"), ("u3", 5, "MainsFail"), ("gone", 5, "MainsFail")]
    alarms = spark.createDataFrame([(f"a{k}", a, at(m), e, "UPS") for k, (a, m, e) in enumerate(rows)], "alarm_id string, asset_id string, timestamp timestamp, event_type string, device_type string")
    alarms = alarms.union(alarms)
    found = site_power_incidents(alarms, assets).orderBy("incident_start").collect()
    assert [tuple(r)[2:] for r in found] == [(at(0), at(60), 2, 2, 2, 2, at(0), 2), (at(121), at(121), 1, 1, 1, 1, at(181), 2)]
    assert power_alarms_without_site(alarms, assets).first()[0] == 2


def test_a_score_is_followed_by_tickets_up_to_its_last_moment(spark):
    scored = dt.datetime(2026, 3, 7, 12)
    after = lambda **t: scored + dt.timedelta(**t)
    opened = [("same", scored), ("soon", after(microseconds=1)), ("last", after(days=30)), ("over", after(days=30, microseconds=1)), ("x", after(days=90))]
    tickets = spark.createDataFrame([(a, t, "P1 - Critical") for a, t in opened], "asset_id string, open_time timestamp, priority string")
    scores = spark.createDataFrame(
        [("same", scored, 0.7, "s"), ("soon", scored, 0.7, "s"), ("last", scored, 0.9, "s"), ("over", scored, 0.1, "s"), ("over", after(days=80), 0.1, "s"), ("over", scored, None, "s"), ("over", scored, None, "none")],
        "asset_id string, scored_at timestamp, failure_probability double, score_source string",
    )
    found = {r.score_source: tuple(r)[1:] for r in outside_scorer_quality(scores, tickets, tickets.select("asset_id").distinct()).collect()}
    assert found["s"] == (1, 1, 4, 2, 3.5 / 4, pytest.approx(2 / 3), 1.0)
    assert found["none"] == (1, 0, 0, 0, None, 0.0, 0.0)
