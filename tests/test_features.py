import pytest

from fleetrisk.jobs import features as J
from fleetrisk.reference_sql import reference_sql
from tests.sql_check import assert_matches, duck

CASES = [
    ("asset_lifecycle", J.asset_lifecycle),
    ("asset_base", J.asset_base),
    ("heuristic_fail_score", J.heuristic_fail_score),
    ("default_building", J.default_building),
    ("alarm_features", J.alarm_features),
    ("ticket_recurrence", J.ticket_recurrence),
    ("ticket_features", J.ticket_features),
    ("ticket_close_time", J.ticket_close_time),
    ("metric_spike_flags", J.metric_spike_flags),
    ("memory_trend", J.memory_trend),
    ("metric_features", J.metric_features),
    ("ups_metric_features", J.ups_metric_features),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_feature_build_matches_reference_sql(spark, data_dir, dataset, tmp_path):
    root = f"{data_dir}/{dataset}"
    out = J.feature_build(spark, root, out_root=str(tmp_path))
    assert len(out.columns) == 45
    assert_matches(out, duck(root), reference_sql("feature_build"))
