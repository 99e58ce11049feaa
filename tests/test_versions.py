"""Stored tables and models survive a write that breaks off (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from fleetrisk.plans import models as M
from fleetrisk.sources.tables import read_if_stored, table_path, write_dataset
from fleetrisk.sources.versions import current_version


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    root = str(tmp_path)
    write_dataset(spark.range(5), root, "t")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("disk gone")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="disk gone"):
        write_dataset(broken, root, "t")
    assert read_if_stored(spark, table_path(root, "t")).count() == 5


def test_a_table_can_be_replaced_by_rows_read_from_it(spark, tmp_path):
    root = str(tmp_path)
    write_dataset(spark.range(5), root, "t")
    old = read_if_stored(spark, table_path(root, "t"))
    write_dataset(old.where("id > 2"), root, "t")
    assert old.count() == 5 and read_if_stored(spark, table_path(root, "t")).count() == 2


@pytest.fixture(scope="module")
def classifiers(spark):
    rows = spark.createDataFrame([(Vectors.dense([float(k)]), float(k % 2)) for k in range(20)], ["features", "label"])
    return [GBTClassifier(maxIter=n, maxDepth=1).fit(rows) for n in (1, 2)]


def result(spark, model, value):
    row = spark.createDataFrame([(value,)], "value long")
    return M.TrainingResult(None, None, None, None, row, row, model)


def test_models_of_a_save_that_breaks_off_are_never_mixed_in(spark, tmp_path, classifiers, monkeypatch):
    path = str(tmp_path / "models")
    M.save_models(result(spark, classifiers[0], 1), path)
    second = result(spark, classifiers[1], 2)
    monkeypatch.setattr(type(classifiers[1]), "write", lambda self: (_ for _ in ()).throw(OSError("disk gone")))
    with pytest.raises(OSError, match="disk gone"):
        M.save_models(second, path)
    monkeypatch.undo()
    stats, nodes, model = M.load_models(spark, path)
    assert stats.first().value == nodes.first().value == 1 and model.getNumTrees == 1
    M.save_models(second, path)
    assert M.load_models(spark, path)[0].first().value == 2
    assert current_version(spark, path) is not None


def test_close_but_large_values_are_standardized_like_small_ones(spark):
    def scores(values):
        rows = spark.createDataFrame([(str(k), float(v)) for k, v in enumerate(values)], "asset_id string, x double")
        return [r.x for r in M.standardize(rows, M.scaler_stats(rows, ["x"]), ["x"]).orderBy("asset_id").collect()]

    assert scores([1e9, 1e9 + 1, 1e9 + 2]) == scores([1, 2, 3]) == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    assert scores([1e-7, 2e-7, 3e-7]) == pytest.approx(scores([1, 2, 3]))
