import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetrisk.sources.schemas import SERVICE_TICKETS
from fleetrisk.sources.tables import read_raw, read_table, with_typed_dates
from fleetrisk.sources.text_dates import date_columns, import_text_dated


def test_text_is_utc_in_any_session(spark):
    texts = spark.createDataFrame([("2026-03-29 02:30:00",), ("2026-03-29 02:30:00.25",), (None,)], "open_time string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        micros = [r[0] for r in with_typed_dates(texts, SERVICE_TICKETS).select(F.unix_micros("open_time")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = int(dt.datetime(2026, 3, 29, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [at, at + 250_000, None]


@pytest.mark.parametrize("text", ["2026", "2026-02-30 10:00:00", "soon", ""])
def test_unreadable_text_names_its_column(spark, text):
    bad = spark.createDataFrame([(text,)], "open_time string")
    with pytest.raises(Exception, match="service_tickets.open_time"):
        with_typed_dates(bad, SERVICE_TICKETS, "service_tickets").collect()


@pytest.mark.parametrize("name", ["fleet_assets", "live_alarm_feed"])
def test_import_gives_back_the_typed_table(spark, data_dir, tmp_path, name):
    stored = read_raw(spark, f"{data_dir}/odd", name)
    texts = stored.withColumns({c: F.col(c).cast("string") for c in date_columns(name)})
    found = import_text_dated({name: texts}, str(tmp_path)).collect()
    again = read_raw(spark, str(tmp_path), name)
    assert again.schema.simpleString() == stored.schema.simpleString()
    assert again.exceptAll(stored).isEmpty() and again.count() == stored.count()
    assert {(r.column_name, r.distinct_count) for r in found} == {(c, stored.select(c).na.drop().distinct().count()) for c in date_columns(name)}


def test_tables_with_text_dates_can_be_read_as_they_are(spark, data_dir, tmp_path):
    typed = read_table(spark, f"{data_dir}/sf0.001", "service_tickets")
    typed.withColumn("open_time", F.col("open_time").cast("string")).write.parquet(f"{tmp_path}/service_tickets.parquet")
    read = read_table(spark, str(tmp_path), "service_tickets")
    assert read.schema == typed.schema and read.exceptAll(typed).isEmpty()
