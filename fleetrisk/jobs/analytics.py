"""Jobs for seeded splits and samples, score labels and rescaling, and score quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.jobs import common as C
from fleetrisk.operators import evaluation as E
from fleetrisk.operators import sampling as S
from fleetrisk.operators.scoring import minmax_rescale as _minmax
from fleetrisk.settings import DEFAULT


def label_top_fraction(spark: SparkSession, root: str, share: float = DEFAULT.top_share) -> DataFrame:
    """Assets at or above the exact (1 - share) quantile of fail_score, labelled 1."""
    return S.label_top_fraction(C.assets(spark, root), "fail_score", share)


def approx_top_fraction_label(spark: SparkSession, root: str, share: float = DEFAULT.top_share) -> DataFrame:
    """As label_top_fraction with an approximate quantile, for very large fleets."""
    return S.approx_top_fraction_label(C.assets(spark, root), "fail_score", share)


def minmax_rescale(spark: SparkSession, root: str, lo: float = 0.05, hi: float = 0.95, invert: bool = False) -> DataFrame:
    """fail_score rescaled linearly onto a target range."""
    return _minmax(C.assets(spark, root).select("asset_id", "fail_score"), "fail_score", lo, hi, invert)


def stratified_split(spark: SparkSession, root: str, test_share: float = DEFAULT.test_share, seed: int = DEFAULT.seed) -> DataFrame:
    """A seeded train/test split of the assets keeping the label's class shares."""
    a = C.assets(spark, root).select("asset_id", "will_fail")
    return S.stratified_split(a, "will_fail", "asset_id", test_share, seed).select("asset_id", "will_fail", "split")


# Score-band shares per failure class: failing assets are cut into three bands and
# a remainder, healthy ones into two and a remainder.
QUOTA_SHARES = {1: [0.25, 0.55, 0.12], 0: [0.90, 0.08]}


def stratified_quota_split(spark: SparkSession, root: str, seed: int = DEFAULT.seed) -> DataFrame:
    """Each failure class cut, in seeded order, into groups of fixed shares."""
    a = C.assets(spark, root).select("asset_id", "will_fail")
    return S.stratified_quota_split(a, "will_fail", QUOTA_SHARES, "asset_id", seed).select("asset_id", "will_fail", "quota_group")


def ticket_sample(spark: SparkSession, root: str, share: float = 0.25, seed: int = DEFAULT.seed) -> DataFrame:
    """Exactly a quarter of the distinct alarms, the ones that would be raised as tickets."""
    alarms = C.alarms(spark, root).select("alarm_id", "asset_id", "timestamp").distinct()
    return S.sample_exact(alarms, "alarm_id", share, seed).select("alarm_id", "asset_id", "timestamp")


def assign_live_alarm_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gapless sequential ALM ids for the distinct live alarms in time order."""
    live = C.live_alarms(spark, root).select("alarm_id", "timestamp").distinct()
    return S.assign_ids(live, ["timestamp", "alarm_id"], "ALM-", 7).select("alarm_id", "timestamp", "seq", "new_alarm_id")


def classification_metrics(spark: SparkSession, root: str, threshold: float = 0.60) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the fleet's probability at a threshold."""
    return E.classification_metrics(C.fleet(spark, root), threshold=threshold)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the fleet's probability for the failure label."""
    return E.roc_auc(C.fleet(spark, root))
