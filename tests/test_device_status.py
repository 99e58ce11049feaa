"""One status per device from both live feeds (feed rows are made up for the tests)."""

import datetime as dt

import pytest

from fleetrisk.jobs import streams
from fleetrisk.reference_sql import reference_sql
from fleetrisk.session import OUTPUT_ROOT_CONF
from fleetrisk.sources.schemas import LIVE_ALARM_FEED, LIVE_METRIC_FEED
from tests.sql_check import assert_matches, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    assert_matches(streams.live_device_status(spark, root), duck(root), reference_sql("live_device_status"))


def test_order_and_repeats_of_batches_do_not_matter(spark, tmp_path):
    at = lambda m: dt.datetime(2026, 12, 31, 12) + dt.timedelta(minutes=m)

    def alarm(name, asset, minute, known, landed):
        return (name, asset, at(minute), "Major", f"event of {name}", "Switch", "DC", 1, known, 0.5, at(landed))

    alarms = [[alarm("a1", "x", 50, True, 60), alarm("a2", "y", 1, False, 60)], [alarm("a3", "x", 10, False, 90), alarm("a4", "y", 1, True, 90)]]
    reading = lambda asset, cpu, landed: (asset, at(0).date(), 0, 0, cpu, 10.0, 10.0, 0, 0.0, 0, at(landed))
    readings = [[reading("y", 10.0, 60), reading("z", 99.0, 60)], [reading("y", float("nan"), 90)]]
    results = []
    for order in ((0, 1), (1, 0, 1, 0)):
        root = tmp_path / f"feeds-{len(order)}"
        spark.conf.set(OUTPUT_ROOT_CONF, str(tmp_path / f"out-{len(order)}"))
        try:
            assert streams.live_device_status(spark, str(root)).isEmpty()
            for k in order:
                spark.createDataFrame(alarms[k], LIVE_ALARM_FEED).write.mode("append").parquet(f"{root}/live_alarm_feed.parquet")
                spark.createDataFrame(readings[k], LIVE_METRIC_FEED).write.mode("append").parquet(f"{root}/live_metric_feed.parquet")
                results.append(sorted(tuple(r) for r in streams.live_device_status(spark, str(root)).collect()))
        finally:
            spark.conf.unset(OUTPUT_ROOT_CONF)
    none = (None,) * 5
    assert results[1] == results[3] == results[5] == [
        ("x", 2, 1, at(50), "event of a1", "Major", *none),
        ("y", 2, 1, at(1), "event of a4", "Major", at(90), None, 10.0, 10.0, False),
        ("z", 0, 0, None, None, None, at(60), 99.0, 10.0, 10.0, True),
    ]
