import pytest

from fleetrisk.jobs import reports as J
from fleetrisk.reference_sql import is_ordered, reference_sql
from tests.sql_check import assert_matches, duck

NAMES = [
    "fleet_view",
    "fleet_health_view",
    "classify_external_scores",
    "filter_fleet",
    "issue_summary",
    "battery_status",
    "risk_labels",
    "list_divisions",
    "fleet_kpis",
    "division_risk_summary",
    "division_risk_driver",
    "division_device_exposure",
    "division_kpis",
    "device_type_summary",
    "risk_distribution",
    "battery_status_counts",
    "batteries_due_by_division",
    "network_health",
    "ups_health",
    "score_summary",
    "dataset_counts",
    "action_queue",
    "building_action_plan",
    "division_action_list",
    "device_list",
    "top_critical",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    df = getattr(J, name)(spark, root)
    assert_matches(df, duck(root), reference_sql(name), ordered=is_ordered(name))
