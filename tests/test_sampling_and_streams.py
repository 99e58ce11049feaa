import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleetrisk.operators import alarms as A
from fleetrisk.plans import models as M
from fleetrisk.sources.schemas import LIVE_ALARM_FEED
from fleetrisk.streaming import live as S


def test_scaler_gives_zero_for_a_constant_whatever_the_layout(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("asset_id"), F.lit(121.7).alias("same"), (F.col("id") / 7).alias("other"))
    first = M.standardize(rows, M.scaler_stats(rows, ["same", "other"]), ["same", "other"]).orderBy("asset_id").toPandas()
    again = rows.repartition(13, F.rand(1))
    second = M.standardize(again, M.scaler_stats(again, ["same", "other"]), ["same", "other"]).orderBy("asset_id").toPandas()
    assert (first["same"] == 0).all()
    assert first.equals(second)
    x = np.arange(1000) / 7
    assert np.allclose(sorted(first["other"]), (x - x.mean()) / x.std())


def alarm(number, minute):
    at = dt.datetime(2026, 5, 1, 12, minute)
    values = {"alarm_id": f"L{number}", "asset_id": "ASSET-0001", "timestamp": at, "generated_at": at, "severity": "Major", "acknowledged": False, "recurrence_count": 1, "packet_loss_pct": 0.5}
    return tuple(values.get(f.name, "x") for f in LIVE_ALARM_FEED.fields)


def test_one_file_without_declared_columns_is_rejected(spark, tmp_path):
    feed = str(tmp_path / "feed")
    good = spark.createDataFrame([alarm(1, 0)], LIVE_ALARM_FEED)
    good.write.parquet(feed)
    spark.createDataFrame([alarm(2, 0)], LIVE_ALARM_FEED).drop("severity", "acknowledged").write.mode("append").parquet(feed)
    with pytest.raises(Exception, match="severity, acknowledged|acknowledged, severity"):
        S.ingest_alarms(spark, feed, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert not os.path.exists(tmp_path / "out")


def test_a_file_without_rows_is_checked_too(spark, tmp_path):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([alarm(1, 0)], LIVE_ALARM_FEED).write.parquet(feed)
    spark.createDataFrame([], LIVE_ALARM_FEED).drop("severity").coalesce(1).write.mode("append").parquet(feed)
    with pytest.raises(Exception, match="lacks declared column.*severity"):
        S.ingest_alarms(spark, feed, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert not os.path.exists(tmp_path / "out")


def test_snapshot_replaces_an_unfinished_attempt(spark, tmp_path):
    feed, target = str(tmp_path / "feed"), str(tmp_path / "snap")
    rows = spark.createDataFrame([alarm(k, 0) for k in range(4)], LIVE_ALARM_FEED)
    rows.write.parquet(feed)
    version = rows.select(F.unix_micros(F.max("generated_at"))).first()[0]
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version={version}")
    S.latest_snapshot(spark, feed, target, str(tmp_path / "progress"))
    assert sorted(r.alarm_id for r in S.read_snapshot(spark, target).collect()) == ["L0", "L1", "L2", "L3"]


def test_trend_does_not_shuffle_the_history(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(f"a{k}", "North" if k % 3 else "South", start + dt.timedelta(days=k)) for k in range(100)]
    alarms = spark.createDataFrame([*rows, rows[99], ("n", None, start)], "alarm_id string, division string, timestamp timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trend = A.daily_alarm_trend(alarms)
        found = trend.collect()
        plan = trend._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" not in plan
    assert {r.division: sum(x.alarm_count for x in found if x.division == r.division) for r in found} == {"South": 11, "North": 21}
    south = [r for r in found if r.division == "South"]
    assert len(south) == 31 and south[0].daily_mean == pytest.approx(11 / 31)
