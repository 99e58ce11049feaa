"""Reference SQL (DuckDB) for the model inputs and their standardization."""

from fleetrisk.plans.reports_sql import FEATURES
from fleetrisk.settings import MODEL_INPUTS

FEATURE_MATRIX = (
    f"WITH features AS ({FEATURES})\nSELECT asset_id, CAST(will_fail AS BIGINT) AS will_fail, "
    + ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in MODEL_INPUTS)
    + "\nFROM features"
)

STANDARDIZE_FEATURES = (
    f"WITH m AS ({FEATURE_MATRIX}),\ns AS (SELECT "
    + ", ".join(f"avg({c}) AS {c}__mean, stddev_pop({c}) AS {c}__sd" for c in MODEL_INPUTS)
    + " FROM m)\nSELECT asset_id, "
    + ", ".join(f"CASE WHEN s.{c}__sd = 0 OR s.{c}__sd IS NULL THEN 0e0 ELSE (m.{c} - s.{c}__mean) / s.{c}__sd END AS {c}" for c in MODEL_INPUTS)
    + "\nFROM m, s"
)
