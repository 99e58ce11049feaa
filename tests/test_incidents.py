import datetime as dt

from fleetrisk.operators.incidents import alarm_episodes
from fleetrisk.jobs import common as C
from fleetrisk.jobs import incidents


def test_an_episode_goes_on_over_hours_and_days(spark):
    start = dt.datetime(2026, 3, 1, 22, 50)
    minutes = [0, 15, 30, 46, 60, 74, 89, 104]
    rows = [(f"a{m}", "x", start + dt.timedelta(minutes=m), "Critical" if m == 15 else "Minor", m != 0, "Down" if m % 2 else "Up") for m in minutes]
    alarms = spark.createDataFrame([*rows, rows[0]], "alarm_id string, asset_id string, timestamp timestamp, severity string, acknowledged boolean, event_type string")
    found = alarm_episodes(alarms).orderBy("episode_start").collect()
    assert [tuple(r)[3:] for r in found] == [(3, 1, 1, 2), (5, 0, 0, 2)]
    assert found[1].episode_end - found[1].episode_start == dt.timedelta(minutes=58)


def test_rows_set_aside_and_registered_rows_make_up_the_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    found = incidents.unregistered_devices(spark, root, str(tmp_path / "aside"))
    alarms = C.alarms(spark, root)
    registered = alarms.join(C.assets(spark, root), "asset_id", "left_semi").count()
    aside = spark.read.parquet(str(tmp_path / "aside" / "device_alarms.parquet")).count()
    assert registered + aside == alarms.count()
    assert aside == (found.groupBy().sum("alarm_rows").first()[0] or 0)
