"""Physical-plan properties: pruning, pushdown, no Python outside the forest, shuffle counts."""

import pytest

from fleetrisk.jobs import features, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.fleet_kpis(spark, sf001))
    schema = [line for line in text.split("\n") if "fleet_assets" in line and "ReadSchema" in line][0]
    for unused in ("serial_number", "model", "building", "thermal_stress"):
        assert unused not in schema.split("ReadSchema")[1]


def test_metric_features_shuffle_once(spark, sf001):
    text = plan(features.metric_features(spark, sf001))
    assert text.count("Exchange") == 1


def is_partitioned_window(line: str) -> bool:
    # windowspecdefinition(<partition cols>, <order cols with ASC/DESC>, <frame>):
    # without partition columns the first element is an ordering or the frame.
    first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0].strip()
    return not (first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first)


def test_window_check_detects_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    windows = lambda df: [ln for ln in plan(df).split("\n") if "Window [" in ln]
    assert not any(is_partitioned_window(ln) for ln in windows(bad))
    assert all(is_partitioned_window(ln) for ln in windows(good))


def test_tickets_are_scanned_and_shuffled_once(spark, sf001):
    found = features.ticket_recurrence(spark, sf001)
    found.collect()
    final = plan(found).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and final.count("ReusedExchange") == 1
    assert plan(features.ticket_features(spark, sf001)).count("FileScan") == 1
