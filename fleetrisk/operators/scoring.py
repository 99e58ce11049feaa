"""Score rescaling, risk classification and prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import round_half_even
from fleetrisk.functions.risk import classify_probability, level_rank, recommended_action, risk_level
from fleetrisk.operators.assets import lifecycle_columns
from fleetrisk.settings import DEFAULT, Settings

PREDICTION_COLUMNS = (
    "asset_id",
    "criticality",
    "lifecycle_age_yrs",
    "days_since_maintenance",
    "will_fail",
    "anomaly_score",
    "failure_probability",
    "risk_level",
    "recommended_action",
)


def minmax_rescale(df: DataFrame, col: str, lo: float = 0.05, hi: float = 0.95, invert: bool = False, out: str = "scaled") -> DataFrame:
    """Linear rescale of ``col`` onto [lo, hi] over the table's least and greatest value.

    Inverted, the greatest value maps to ``lo``.  A constant column maps to
    ``lo``; NULL stays NULL.  The bounds are a scalar subquery (one aggregate
    that combines map-side), so the rows are never gathered in one place.
    """
    bounds = df.select(F.struct(F.min(col).alias("mn"), F.max(col).alias("mx"))).scalar()
    x, mn, mx = F.col(col), F.col("_bounds.mn"), F.col("_bounds.mx")
    span = F.lit(round(hi - lo, 12))
    part = (mx - x) if invert else (x - mn)
    scaled = F.when(x.isNull(), F.lit(None)).when(mx == mn, F.lit(lo)).otherwise(F.lit(lo) + span * part / (mx - mn))
    return df.withColumn("_bounds", bounds).withColumn(out, scaled.cast("double")).drop("_bounds")


def classify_risk(df: DataFrame, col: str = "failure_probability", thresholds: dict | None = None) -> DataFrame:
    """Round the probability to 4 dp, then add ``risk_level`` and ``recommended_action``."""
    rounded, level, action = classify_probability(F.col(col), thresholds)
    return df.withColumn(col, rounded).withColumn("risk_level", level).withColumn("recommended_action", action)


def level_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Each asset's probability and risk level in two predictions tables, and whether the level went ``up`` or ``down``."""
    before = previous.select("asset_id", F.col("failure_probability").alias("previous_probability"), F.col("risk_level").alias("previous_risk_level"))
    both = before.join(current.select("asset_id", "failure_probability", "risk_level"), "asset_id")
    # The most severe level has the lowest rank.
    step = level_rank(F.col("risk_level")) - level_rank(F.col("previous_risk_level"))
    change = F.when(step < 0, "up").when(step > 0, "down").otherwise("same")
    return both.select("asset_id", "previous_probability", "failure_probability", "previous_risk_level", "risk_level", change.alias("level_change"))


def heuristic_probability(assets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per asset: the delivered ``fail_score`` rescaled onto [0.05, 0.95] as ``failure_probability``."""
    scaled = minmax_rescale(
        assets.select("asset_id", "fail_score"), "fail_score", settings.probability_lo, settings.probability_hi, out="failure_probability"
    )
    return scaled.select("asset_id", "failure_probability")


def build_predictions(
    assets: DataFrame,
    probability: DataFrame,
    anomaly: DataFrame | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The predictions table: asset columns, anomaly score, probability, level and action.

    ``assets`` is the register or the feature table.
    ``probability`` holds (asset_id, failure_probability); ``anomaly`` holds
    (asset_id, anomaly_score) or is omitted, leaving the score NULL.  Both are
    rounded half to even to 4 places before the level is set.
    """
    if "install_date" in assets.columns:
        life = lifecycle_columns(settings.as_of)
        base = assets.select(
            "asset_id",
            "criticality",
            life["lifecycle_age_yrs"].alias("lifecycle_age_yrs"),
            life["days_since_maintenance"].alias("days_since_maintenance"),
            "will_fail",
        )
    else:
        # A feature table already carries the derived columns.
        base = assets.select("asset_id", "criticality", "lifecycle_age_yrs", "days_since_maintenance", "will_fail")
    out = base.join(probability, "asset_id", "left")
    if anomaly is not None:
        out = out.join(anomaly.select("asset_id", round_half_even("anomaly_score", 4).alias("anomaly_score")), "asset_id", "left")
    else:
        out = out.withColumn("anomaly_score", F.lit(None).cast("double"))
    out = classify_risk(out, thresholds=settings.risk_thresholds)
    return out.select(*PREDICTION_COLUMNS)


def heuristic_predictions(assets: DataFrame, anomaly: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Predictions whose probability is the rescaled delivered ``fail_score`` (no noise)."""
    return build_predictions(assets, heuristic_probability(assets, settings), anomaly, settings)


def latest_external_scores(scores: DataFrame) -> DataFrame:
    """Each asset's latest usable outside score.

    Rows with a NULL (or NaN, read as NULL) probability are skipped; among rows
    tied on the latest ``scored_at`` the highest probability wins, then the first
    ``score_source`` in text order.  Two aggregates that both combine map-side
    do this, so an asset with very many scores is never sorted in one task:
    the first keeps the smallest source per (asset, time, probability), the
    second the greatest (time, probability) per asset.
    """
    usable = scores.where(F.col("failure_probability").isNotNull())
    per_value = usable.groupBy("asset_id", "scored_at", "failure_probability").agg(
        F.min("score_source").alias("score_source")
    )
    best = per_value.groupBy("asset_id").agg(
        F.max(F.struct("scored_at", "failure_probability", "score_source")).alias("_best")
    )
    return best.select(
        "asset_id",
        F.col("_best.scored_at").alias("scored_at"),
        F.col("_best.failure_probability").alias("failure_probability"),
        F.col("_best.score_source").alias("score_source"),
    )


def override_scores(predictions: DataFrame, scores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Replace each prediction's probability with the asset's latest outside score.

    Matching is by ``asset_id``; unmatched rows keep their probability.  Level
    and action are re-derived from the resulting probability.  Scores of assets
    without a prediction are ignored.  ``score_source`` names the winning source.
    """
    latest = latest_external_scores(scores).select(
        "asset_id",
        round_half_even("failure_probability", 4).alias("_outside"),
        "score_source",
    )
    joined = predictions.join(latest, "asset_id", "left")
    p = F.when(F.col("_outside").isNotNull(), F.col("_outside")).otherwise(F.col("failure_probability"))
    level = risk_level(p, settings.risk_thresholds)
    return joined.select(
        *[c for c in PREDICTION_COLUMNS if c not in ("failure_probability", "risk_level", "recommended_action")],
        p.alias("failure_probability"),
        level.alias("risk_level"),
        recommended_action(level).alias("recommended_action"),
        "score_source",
    )
