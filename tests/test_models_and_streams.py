"""Model, live-feed and streaming properties (generated rows are made up for the tests)."""

import datetime as dt
import os
import random
import tempfile

import pytest

from fleetrisk.jobs import common as C
from fleetrisk.plans import models as M


def _planted(spark, n=300, dims=4, seed=5):
    rng = random.Random(seed)
    rows = [(f"P{i:04d}", *[rng.gauss(0, 1) for _ in range(dims)]) for i in range(n)]
    rows.append(("OUTLIER", *[12.0] * dims))
    cols = [f"x{j}" for j in range(dims)]
    return spark.createDataFrame(rows, ["asset_id", *cols]), cols


def _feed_rows(at, n, asset_prefix="ASSET-"):
    epoch = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
    return [
        (f"LIVE-ALM-{epoch}-{i}", f"{asset_prefix}{i % 5 + 1:04d}", at - dt.timedelta(minutes=i % 14), "Major", "LinkDown", "Switch", "DC-1", 1, False, 0.5, at)
        for i in range(n)
    ]


def test_training_meets_quality_and_reloads(spark, sf001):
    feats = C.features(spark, sf001).persist()
    result = M.train(feats, with_cv=True)
    m = result.metrics.first()
    assert m.auc >= 0.70
    imp = result.importance.collect()
    assert len(imp) == 29 and abs(sum(r.importance for r in imp) - 1.0) <= 0.003
    assert "fail_score" not in {r.feature for r in imp}
    folds = result.fold_aucs.collect()
    assert len(folds) == 5 and sum(r.auc for r in folds) / 5 >= 0.70
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "models")
    M.save_models(result, path)
    again = M.score_with_saved(feats, path)
    first = {r.asset_id: (r.failure_probability, r.anomaly_score) for r in result.predictions.collect()}
    second = {r.asset_id: (r.failure_probability, r.anomaly_score) for r in again.collect()}
    assert first == second
    with pytest.raises(M.MissingModelError, match="scaler"):
        M.load_models(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "none"))
