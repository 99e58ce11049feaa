"""What each model input adds to a device's failure probability."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import round_half_even
from fleetrisk.operators.ordering import sequence_number
from fleetrisk.plans.models import INPUTS


def exact_medians(values: DataFrame, by: str, col: str) -> DataFrame:
    """``by, median`` for the few groups of ``by``: the middle value of ``col``, or the mean of the two middle ones."""
    ranked = sequence_number(values.select(by, col), [col], by=[by], out="_rank")
    sizes = values.groupBy(by).agg(F.count("*").alias("_n"))
    middle = ranked.join(F.broadcast(sizes), by).where("_rank in (floor((_n + 1) / 2), floor((_n + 2) / 2))")
    return middle.groupBy(by).agg(F.avg(col).alias("median"))


def risk_reasons(matrix: DataFrame, model: GBTClassificationModel, inputs: list[str] = INPUTS) -> DataFrame:
    """One row per asset and model input with its contribution to the asset's failure probability.

    The contribution is how much the probability falls when this input alone is replaced
    by the fleet's median; below 0, the input lowers the risk.
    """
    values = matrix.select("asset_id", F.array(*[F.col(c).cast("double") for c in inputs]).alias("_values"))
    names = F.array(*[F.lit(c) for c in inputs])
    single = values.select(F.explode(F.arrays_zip(names.alias("feature"), F.col("_values").alias("value"))).alias("v")).select("v.*")
    medians = exact_medians(single, "feature", "value").agg(F.map_from_entries(F.collect_list(F.struct("feature", "median")))).scalar()

    def probability(rows: DataFrame, vector: str, out: str) -> DataFrame:
        scored = model.transform(rows.withColumn(model.getFeaturesCol(), array_to_vector(vector)))
        return scored.select(*rows.columns, vector_to_array("probability")[1].alias(out))

    whole = probability(values, "_values", "_whole").withColumn("_medians", medians)
    each = whole.select("*", F.posexplode(names).alias("_at", "feature")).withColumn("fleet_median", F.col("_medians")[F.col("feature")])
    each = each.withColumn("value", F.col("_values")[F.col("_at")]).drop("_medians")
    replaced = F.transform("_values", lambda x, k: F.when(k == F.col("_at"), F.col("fleet_median")).otherwise(x))
    compared = probability(each.withColumn("_replaced", replaced), "_replaced", "_without").withColumn("contribution", F.col("_whole") - F.col("_without"))
    rank = F.row_number().over(Window.partitionBy("asset_id").orderBy(F.desc("contribution"), "feature")).cast("long")
    return compared.select("asset_id", "feature", "value", "fleet_median", "contribution", rank.alias("reason_rank"), round_half_even("_whole", 4).alias("failure_probability"))
