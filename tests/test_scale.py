"""Work and memory that must not grow faster than the tables."""

import pytest
from pyspark.sql import functions as F

from fleetrisk.jobs import common as C
from fleetrisk.operators import alarms as A
from fleetrisk.operators import metrics as MT
from fleetrisk.operators import ordering as O
from fleetrisk.operators import tickets as TK


def test_partitions_grow_with_the_metrics(spark, sf001):
    metrics = C.metrics(spark, sf001)
    rows = metrics.count()
    parts = MT.partitioned_by_asset(metrics, partition_rows=500)
    assert parts.rdd.getNumPartitions() == -(-rows // 500)
    assert parts.select("asset_id", F.spark_partition_id().alias("part")).distinct().groupBy("asset_id").agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def test_live_features_sort_the_history_in_bounded_partitions(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(MT, "partitioned_by_asset", lambda m, f=MT.partitioned_by_asset: seen.append(f(m, 500)) or seen[-1])
    found = MT.live_metric_features(C.metrics(spark, sf001), C.live_metrics(spark, sf001).limit(0))
    assert seen and sorted(found.collect()) == sorted(MT.metric_features(C.metrics(spark, sf001)).collect())


@pytest.mark.parametrize("module,features,table", [(A, A.alarm_features, C.alarms), (TK, TK.ticket_features, C.tickets)], ids=["alarms", "tickets"])
def test_spread_facts_give_the_same_features(spark, sf001, monkeypatch, module, features, table):
    rows = table(spark, sf001)
    usual = sorted(features(rows).collect())
    parts = []

    def spread(df, *keys, **counted):
        found = O.spread(df, *keys, **counted, partition_rows=500)
        parts.append(found.rdd.getNumPartitions())
        return found

    monkeypatch.setattr(module, "spread", spread)
    assert sorted(features(rows).collect()) == usual and set(parts) == {-(-rows.count() // 500)}


@pytest.fixture
def reads(spark, sf001, monkeypatch):
    """Rows of the asset register that were read to build features."""
    read = spark.sparkContext.accumulator(0)
    build = C.features

    def counted(*args):
        def passed(batches):
            for b in batches:
                read.add(b.num_rows)
                yield b

        found = build(*args)
        return found.mapInArrow(passed, found.schema)

    monkeypatch.setattr(C, "features", counted)
    return read
