"""Model inputs, standardization, the anomaly forest and the failure classifier.

Fitting and scoring run on the executors: standardization statistics are a
one-row aggregate, the forest is fitted per tree group and scored in Arrow
batches, and the classifier is boosted trees fitted from histograms.  Only one-row
statistics, histograms, the forest's node table and the fitted models reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import round_half_even
from fleetrisk.operators import isolation_forest as IF
from fleetrisk.operators.boosted_trees import fit_each
from fleetrisk.operators.evaluation import classification_metrics, roc_auc
from fleetrisk.operators.ordering import seeded_key, sequence_number
from fleetrisk.operators.sampling import stratified_split
from fleetrisk.operators.scoring import build_predictions
from fleetrisk.session import cut_lineage
from fleetrisk.sources.versions import complete_version, current_version, new_version, storage
from fleetrisk.settings import DEFAULT, MODEL_INPUTS, Settings

INPUTS = list(MODEL_INPUTS)


class MissingModelError(FileNotFoundError):
    """A saved model needed for scoring is not there."""


def scaler_stats(matrix: DataFrame, cols: list[str] = INPUTS) -> DataFrame:
    """One row: mean and population standard deviation of every input column.

    Means come first and then the distances from them, so values that are large but
    close together keep their deviation. Sums are taken over decimals and don't
    depend on the order of the rows. A column with a single value has a deviation of 0.
    """
    # One row for each value keeps the aggregates few, whatever the number of columns.
    values = matrix.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("at", "value"))
    mean = F.sum(F.col("value").cast("decimal(38,12)")).cast("double") / F.nullif(F.count("value"), F.lit(0))
    known = values.groupBy("at").agg(mean.alias("mean"), (F.max("value") - F.min("value")).alias("span"))
    by_column = known.agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("mean", "span"))))).scalar()
    # As a share of the span, every distance fits the decimal whatever the column's scale.
    away = values.withColumn("known", by_column[F.col("at")]).withColumn("share", F.try_divide(F.col("value") - F.col("known.mean"), F.col("known.span")))
    spread = F.sqrt(F.sum((F.col("share") * F.col("share")).cast("decimal(38,20)")).cast("double") / F.nullif(F.count("value"), F.lit(0)))
    found = away.groupBy("at").agg(F.max("known.mean").alias("mean"), F.coalesce(spread * F.max("known.span"), F.lit(0.0)).alias("sd"))
    stats = found.agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("mean", "sd")))).alias("stats"))
    return stats.select(*[F.col("stats")[k][s].alias(f"{c}__{s}") for k, c in enumerate(cols) for s in ("mean", "sd")])


def standardize(matrix: DataFrame, stats: DataFrame, cols: list[str] = INPUTS, key: str = "asset_id") -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0."""
    # The statistics row is attached once as a column; fields are read from it.
    packed = stats.select(F.struct(*[F.col(f"{c}__{s}") for c in cols for s in ("mean", "sd")])).scalar()
    withstats = matrix.withColumn("_stats", packed)
    out = []
    for c in cols:
        mean, sd = F.col("_stats").getField(f"{c}__mean"), F.col("_stats").getField(f"{c}__sd")
        out.append(F.when((sd == 0) | sd.isNull(), F.lit(0.0)).otherwise((F.col(c) - mean) / sd).alias(c))
    return withstats.select(key, *out)


def _assembled(matrix: DataFrame, inputs: list[str], label: str) -> DataFrame:
    va = VectorAssembler(inputCols=inputs, outputCol="features")
    return va.transform(matrix.withColumn("label", F.col(label).cast("double")))


def fit_classifiers(rows: DataFrame, settings: Settings = DEFAULT, rounds: int | None = None) -> dict[int, GBTClassificationModel]:
    """A failure classifier for each number in the column ``fit``, learned from the model inputs and ``will_fail`` of its rows."""
    return fit_each(
        rows, "fit", INPUTS, "will_fail", rounds or settings.gbt_rounds, settings.gbt_depth, settings.gbt_rate, settings.gbt_min_leaf, settings.seed
    )


def fit_classifier(train: DataFrame, settings: Settings = DEFAULT, rounds: int | None = None) -> GBTClassificationModel:
    """Fit one failure classifier on the model inputs and ``will_fail`` of all rows."""
    return fit_classifiers(train.withColumn("fit", F.lit(0)), settings, rounds)[0]


def failure_probability(model: GBTClassificationModel, matrix: DataFrame, inputs: list[str] = INPUTS, label: str = "will_fail") -> DataFrame:
    """asset_id, the label, and the model's probability of class 1 as ``failure_probability``, unrounded."""
    scored = model.transform(_assembled(matrix, inputs, label))
    return scored.select("asset_id", label, vector_to_array("probability")[1].alias("failure_probability"))


def importance_table(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """(feature, importance): normalised importances, 4 dp, highest first."""
    values = model.featureImportances.toArray().tolist()
    rows = list(zip(INPUTS, [float(v) for v in values]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.select("feature", round_half_even("importance", 4).alias("importance")).orderBy(F.desc("importance"), "feature")


def fold_assignment(matrix: DataFrame, folds: int = 5, seed: int = 42, label: str = "will_fail", key: str = "asset_id") -> DataFrame:
    """Stratified folds 1..k: each class, in seeded random order, is dealt round-robin."""
    ranked = sequence_number(matrix.withColumn("_h", seeded_key(seed, key)), ["_h", key], by=[label], out="_rank")
    return ranked.withColumn("fold", (F.pmod(F.col("_rank") - 1, F.lit(folds)) + 1).cast("long")).drop("_h", "_rank")


def _fold_training(dealt: DataFrame, folds: int) -> DataFrame:
    """The rows that each fold's classifier learns from, with the fold left out as ``fit``."""
    each = dealt.withColumn("fit", F.explode(F.array(*[F.lit(k) for k in range(1, folds + 1)])))
    return each.where(F.col("fit") != F.col("fold")).drop("fold")


def _fold_aucs(dealt: DataFrame, models: dict[int, GBTClassificationModel], folds: int) -> DataFrame:
    def auc(k: int) -> tuple[int, int, float | None]:
        row = roc_auc(failure_probability(models[k], dealt.where(F.col("fold") == k))).first()
        return k, int(row["positives"] + row["negatives"]), row["auc"]

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return dealt.sparkSession.createDataFrame(list(pool.map(auc, range(1, folds + 1))), "fold long, rows long, auc double")


def cross_validated_auc(matrix: DataFrame, settings: Settings = DEFAULT, rounds: int | None = None) -> DataFrame:
    """Exact AUC of the classifier on each held-out fold."""
    dealt = fold_assignment(matrix, settings.folds, settings.seed).persist()
    try:
        return _fold_aucs(dealt, fit_classifiers(_fold_training(dealt, settings.folds), settings, rounds), settings.folds)
    finally:
        dealt.unpersist()


class TrainingResult:
    """What one training run produces."""

    def __init__(self, predictions, importance, metrics, fold_aucs, stats, nodes, model):
        self.predictions = predictions
        self.importance = importance
        self.metrics = metrics
        self.fold_aucs = fold_aucs
        self.stats = stats
        self.nodes = nodes
        self.model = model


def train(features: DataFrame, settings: Settings = DEFAULT, rounds: int | None = None, with_cv: bool = True) -> TrainingResult:
    """Fit the forest and the classifier on the feature table and score every asset."""
    from fleetrisk.plans.features import feature_matrix

    spark = features.sparkSession
    matrix = feature_matrix(features).persist()
    stats = scaler_stats(matrix).persist()
    z = standardize(matrix, stats)
    anomaly, nodes = IF.anomaly_scores(z, INPUTS, trees=settings.forest_trees, sample_size=settings.forest_sample, seed=settings.seed)
    nodes = nodes.persist()
    split = stratified_split(matrix, "will_fail", "asset_id", settings.test_share, settings.seed).persist()
    learned = split.where(F.col("split") == "train").drop("split").withColumn("fit", F.lit(0))
    if with_cv:
        dealt = fold_assignment(matrix, settings.folds, settings.seed).persist()
        learned = learned.unionByName(_fold_training(dealt, settings.folds))
    models = fit_classifiers(learned, settings, rounds)
    model = models[0]
    prob = failure_probability(model, matrix).drop("will_fail")
    test = prob.join(split.where(F.col("split") == "test").select("asset_id", "will_fail"), "asset_id")
    quality = classification_metrics(test.withColumn("failure_probability", round_half_even("failure_probability", 4)))
    auc = roc_auc(test)
    metrics = quality.withColumn("auc", auc.select("auc").scalar())
    preds = build_predictions(features, prob, anomaly, settings)
    folds = None
    if with_cv:
        folds = _fold_aucs(dealt, models, settings.folds)
        dealt.unpersist()
    return TrainingResult(preds, importance_table(spark, model), metrics, folds, stats, nodes, model)


def holdout_quality(model: GBTClassificationModel, matrix: DataFrame, settings: Settings = DEFAULT) -> dict:
    """Quality of a classifier on the assets that training sets aside: their number, positives, auc, precision, recall and f1."""
    split = stratified_split(matrix, "will_fail", "asset_id", settings.test_share, settings.seed)
    scored = failure_probability(model, split.where("split = 'test'")).persist()
    counts = classification_metrics(scored.withColumn("failure_probability", round_half_even("failure_probability", 4))).first()
    found = {"test_assets": counts.tp + counts.fp + counts.fn + counts.tn, "positives": counts.tp + counts.fn, "auc": roc_auc(scored).first().auc}
    scored.unpersist()
    return found | {name: counts[name] for name in ("precision", "recall", "f1")}


def fingerprint(matrix: DataFrame) -> DataFrame:
    """One row that is equal for equal tables of model inputs, whatever the order of their rows."""
    return matrix.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*matrix.columns).cast("decimal(38,0)")).alias("values"))


def save_models(result: TrainingResult, path: str, trained_on: DataFrame | None = None) -> None:
    """Store scaler, forest and classifier as one version, in use only when all are there.

    ``trained_on``, if given, is the :func:`fingerprint` of the tables they were fitted on.
    """
    spark = result.stats.sparkSession
    folder = new_version(spark, path)
    result.stats.write.parquet(f"{folder}/scaler")
    result.nodes.write.parquet(f"{folder}/forest")
    result.model.write().save(f"{folder}/classifier")
    if trained_on is not None:
        trained_on.write.parquet(f"{folder}/trained_on")
    complete_version(spark, folder)


def load_models(spark: SparkSession, path: str):
    """(scaler stats, forest nodes, classifier) of the newest complete version; raises naming the first missing one."""
    path = current_version(spark, path) or path
    for name in ("scaler", "forest", "classifier"):
        fs, place = storage(spark, f"{path}/{name}")
        if not fs.exists(place):
            raise MissingModelError(f"saved {name} not found at {path}/{name}")
    return (
        spark.read.parquet(f"{path}/scaler"),
        spark.read.parquet(f"{path}/forest"),
        GBTClassificationModel.load(f"{path}/classifier"),
    )


def score_with_saved(features: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild the predictions from saved models, without refitting anything."""
    from fleetrisk.plans.features import feature_matrix

    spark = features.sparkSession
    stats, nodes, model = load_models(spark, path)
    # The forest, the classifier and the predictions all read the features.
    features = cut_lineage(features)
    matrix = feature_matrix(features)
    anomaly, _ = IF.anomaly_scores(standardize(matrix, stats), INPUTS, nodes=nodes)
    return build_predictions(features, failure_probability(model, matrix).drop("will_fail"), anomaly, settings)
