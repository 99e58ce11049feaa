"""Live rescoring, models tied to their tables, and the backtest (with few boosting rounds)."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from fleetrisk.jobs import common as C
from fleetrisk.operators.scoring import level_changes
from fleetrisk.plans import models as M
from fleetrisk.plans.features import feature_matrix
from fleetrisk.plans.reasons import risk_reasons
from fleetrisk.session import cut_lineage

TABLES = ("fleet_assets", "device_alarms", "service_tickets", "device_daily_metrics")


def test_level_changes(spark):
    schema = "asset_id string, failure_probability double, risk_level string"
    before = spark.createDataFrame([("a", 0.1, "LOW"), ("b", 0.9, "CRITICAL"), ("c", 0.7, "HIGH")], schema)
    after = spark.createDataFrame([("a", 0.4, "MEDIUM"), ("b", 0.7, "HIGH"), ("c", 0.8, "HIGH")], schema)
    assert {r.asset_id: r.level_change for r in level_changes(before, after).collect()} == {"a": "up", "b": "down", "c": "same"}


@pytest.fixture(scope="module")
def dataset(data_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "fleet")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), root, copy_function=shutil.copyfile)
    os.chmod(root, 0o755)
    return root


def test_reasons_compare_with_single_replaced_inputs(spark, sf001):
    inputs = cut_lineage(feature_matrix(C.features(spark, sf001)))
    model = M.fit_classifier(inputs, rounds=5)
    found = risk_reasons(inputs, model).toPandas()
    matrix = inputs.toPandas().set_index("asset_id")
    assert len(found) == 29 * len(matrix) and found.contribution.abs().max() > 0
    assert (found.contribution[found.value == found.fleet_median] == 0).all()
    medians = matrix[M.INPUTS].median()
    assert found.fleet_median.tolist() == pytest.approx([medians[f] for f in found.feature])
    ordered = found.sort_values(["asset_id", "contribution", "feature"], ascending=[True, False, True])
    assert (ordered.reason_rank.to_numpy().reshape(-1, 29) == range(1, 30)).all()

    top = found.loc[found.contribution.idxmax()]
    rows = matrix.loc[[top.asset_id, top.asset_id]].astype(float)
    rows.iloc[1, rows.columns.get_loc(top.feature)] = medians[top.feature]
    pair = spark.createDataFrame(rows.assign(asset_id=["as it is", "replaced"]))
    whole, without = (r.failure_probability for r in M.failure_probability(model, pair).orderBy("asset_id").collect())
    assert top.contribution == pytest.approx(whole - without)
