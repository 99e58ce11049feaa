"""Mixing sources to target weights without replacement within an epoch.

Every source has a budget of words. Whole epochs of a source come first; what is
left of its budget is filled with a weighted random selection after Efraimidis
and Spirakis: each document draws an exponential key divided by its quality
weight, and documents are taken in the order of their keys until the budget is
met. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix for each word of the corpus.
BUDGET = 1.5
MOST_EPOCHS = 2
#: Keys are summed in steps, this many for each factor of e, so that no source is sorted as a whole.
KEY_STEPS = 512
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """A weight from 0.01 to 1: texts in which symbols abound are drawn later."""
    symbols = 1 - F.length(F.translate(text, SYMBOLS, "")) / F.nullif(F.length(text), F.lit(0))
    return F.coalesce(F.greatest(F.lit(0.01), 1 - 4 * symbols), F.lit(0.01))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, budget: float = BUDGET, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """The budget of every source, from one row of ``source, source_size`` each.

    Sources share ``budget`` times all sizes by weight. None gets more than
    ``most_epochs`` times its size; what it can't take is shared among the others
    by weight. With sources in the order in which they reach that limit, this
    comes to one common level per unit of weight for all that don't reach it.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    limit_order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = limit_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int")))
    sizes = sizes.withColumn("limit", (most_epochs * F.col("source_size")).cast("double"))
    left = budget * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sizes = sizes.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    target = F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit"))
    return sizes.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, budget: float = BUDGET, most_epochs: int = MOST_EPOCHS, seed: int = 0
) -> DataFrame:
    """How many words of each document a mix of ``budget`` times the corpus takes.

    Needs ``doc_id, text, source``. Returns ``doc_id, size, source_size, target,
    taken, copies``: ``taken`` counts words with repeats, so that the last
    document selected fills its source's target exactly, and ``copies`` is
    ``taken`` in whole documents, rounded. A null source is a source of its own,
    last in order; a null or empty text has size 0 and is never taken. The draw
    depends on seed, doc_id and text alone, so reruns agree.
    """
    step = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    uniform = (F.pmod(step, F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(uniform) / prose_quality(F.col("text"))).alias("key"))
    rows = cut_lineage(rows.withColumn("step", F.floor(F.log("key") * KEY_STEPS)))

    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    targets = source_targets(steps.groupBy("source").agg(F.sum("step_size").alias("source_size")), weights, budget, most_epochs)
    so_far = F.coalesce(F.sum("step_size").over(Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Of the last epoch, the steps before the one in which the budget ends are taken whole.
    ends = steps.withColumn("before", so_far).join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ends = ends.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    ends = ends.groupBy("named", "source_size", "target", "epochs", "rest").agg(F.max(F.when(F.col("before") <= F.col("rest"), F.struct("step", "before"))).alias("last"))

    rows = rows.join(ends, F.col("source").eqNullSafe(F.col("named")))
    in_last = F.col("step") == F.col("last.step")
    # Texts without words aren't sorted; they take no room.
    spread = F.when(F.col("size") == 0, F.xxhash64("doc_id"))
    earlier = Window.partitionBy("source", "step", spread).orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.when(in_last, F.col("rest") - F.col("last.before") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    part = F.when(F.col("step") < F.col("last.step"), F.col("size")).when(in_last, F.least(F.col("size"), F.greatest(F.lit(0), F.round(room)))).otherwise(0)
    taken = (F.col("epochs") * F.col("size") + part).cast("long")
    copies = F.when(F.col("size") > 0, F.round(taken / F.col("size"))).otherwise(0).cast("int")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), copies.alias("copies"))


def document_mix(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The default mix of all documents."""
    return mix_sources(spark.read.parquet(f"{dataset_root}/documents.parquet"))
