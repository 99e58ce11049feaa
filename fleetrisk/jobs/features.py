"""Jobs over the raw history tables: derived columns, per-asset features and the feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetrisk.jobs import common as C
from fleetrisk.operators import alarms as A
from fleetrisk.operators import assets as AS
from fleetrisk.operators import metrics as M
from fleetrisk.operators import tickets as TK
from fleetrisk.plans import history
from fleetrisk.plans.features import build_features
from fleetrisk.session import dataset_output
from fleetrisk.sources.tables import read_table, write_dataset
from fleetrisk.settings import DEFAULT


def asset_lifecycle(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT.as_of) -> DataFrame:
    """Per asset: age in years, days since last service and MTBF days as of a date."""
    return AS.asset_lifecycle(C.assets(spark, root), as_of)


def asset_base(spark: SparkSession, root: str) -> DataFrame:
    """The register columns the feature table starts from, with criticality and device-type scores."""
    return AS.asset_base(C.assets(spark, root))


def heuristic_fail_score(spark: SparkSession, root: str) -> DataFrame:
    """A rule-based failure score per asset from age, service gap, stress indices and battery age."""
    return AS.heuristic_fail_score(C.assets(spark, root))


def default_building(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's building, filled from a fixed rotation when the register has none."""
    return AS.default_building(C.assets(spark, root))


def alarm_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset alarm counts, 30-day count, recurrence, unacknowledged share and packet loss."""
    return A.alarm_features(C.alarms(spark, root))


def ticket_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket, the running count of its asset's tickets opened within 30 days of the previous one."""
    return TK.ticket_recurrence(C.tickets(spark, root))


def ticket_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset ticket counts, resolution time, recurrence, reopen share and freshest change."""
    return TK.ticket_features(C.tickets(spark, root))


def ticket_close_time(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket, the planned close time: open time plus the resolution hours."""
    return TK.ticket_close_time(C.tickets(spark, root))


def metric_spike_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per device-day, whether CPU, memory, latency or errors crossed its spike threshold."""
    return M.metric_spike_flags(C.metrics(spark, root))


def memory_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per device-day, memory now minus memory six reported days earlier."""
    return M.memory_trend(C.metrics(spark, root))


def metric_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset sums and exact rounded means of the daily metrics."""
    return M.metric_features(C.metrics(spark, root))


def ups_metric_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset UPS summaries; no rows when the metrics carry no UPS columns."""
    m = C.metrics(spark, root)
    out = M.ups_metric_features(m)
    if not C.metrics_have_ups(spark, root):
        return out.limit(0)
    return out


def monthly_feature_history(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's features as they stood at every month start, with the critical tickets that followed."""
    return history.monthly_feature_history(C.assets(spark, root), C.alarms(spark, root), C.tickets(spark, root), C.metrics(spark, root))


FEATURE_INPUTS = ("fleet_assets", "device_alarms", "service_tickets", "device_daily_metrics")


def feature_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate the four inputs, build the feature table and replace the stored one.

    Rows are counted while the table is written. The table ``features_row_counts``
    beside it says how many each input and the result had. Returns the table as
    stored; building it again makes a new version and doesn't change this result.
    """
    inputs = [read_table(spark, root, name) for name in FEATURE_INPUTS]
    counts = {name: Observation(name) for name in (*FEATURE_INPUTS, "features")}
    rows = F.count(F.lit(1)).alias("rows")
    counted = [df.observe(counts[name], rows) for name, df in zip(FEATURE_INPUTS, inputs, strict=True)]
    feats = build_features(*counted, with_ups=C.metrics_have_ups(spark, root)).observe(counts["features"], rows)
    target = out_root or dataset_output(spark, root)
    path = write_dataset(feats, target, "features")
    found = [(name, seen.get["rows"]) for name, seen in counts.items()]
    write_dataset(spark.createDataFrame(found, "table_name string, row_count long").coalesce(1), target, "features_row_counts")
    return spark.read.parquet(path)
