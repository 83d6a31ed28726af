"""The six heatwave classifiers, fitted on a distributed DataFrame of training rows.

Each ``fit_*`` takes training rows (features, ``y_heatwave``, ``areal_weight``)
and returns a ``ClassifierBundle``. Hyperparameters default to the experiment
presets; none of the fits collects training rows to the driver: only model
parameters and one-row statistics come back.

The forest and the linear models are MLlib's own; where it works differently from the
usual single-machine method (binned tree splits), the function says so. Boosted trees are
grown by ``canicule.models.boosting``, networks by ``canicule.models.networks``.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.models.boosting import MOST_ROWS, fit_boosted
from canicule.models.bundle import ClassifierBundle, Scaler, assemble
from canicule.models.networks import fit_networks
from canicule.operators.features import class_weights
from canicule.operators.splits import stratified_folds, stratified_holdout
from canicule.session import parallel_map, settled

LABEL = "y_heatwave"
KEY = list(S.OBSERVATION_KEY)


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col(LABEL).cast("double"))


def _with_class_weight(rows: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(class_weights(rows, LABEL)), LABEL)


def _weight_total(rows: DataFrame, col: str) -> float:
    return float(rows.agg(F.sum(col)).collect()[0][0] or 1.0)


def _task_per_core(x: DataFrame) -> DataFrame:
    """The rows in few partitions, for fits of hundreds of jobs: each job sends the driver a result for every partition."""
    return x.coalesce(max(x.sparkSession.sparkContext.defaultParallelism, -(-x.count() // MOST_ROWS)))


def fit_random_forest(train: DataFrame, features=S.LOCAL_FEATURES, trees: int = 150, depth: int = 10,
                      seed: int = S.SEED, max_bins: int = 64) -> ClassifierBundle:
    """Forest on unscaled features, row weight = area weight x balanced class weight.

    MLlib bins continuous features (``max_bins``) before searching splits.
    """
    rows = _with_class_weight(_labelled(train)).withColumn("weight", F.col("areal_weight") * F.col("class_weight"))
    x = assemble(rows, features, None)
    model = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed, weightCol="weight",
        maxBins=max_bins, labelCol="label", featuresCol="features",
    ).fit(x)
    return ClassifierBundle("random_forest", list(features), [model])


def fit_boosted_trees(train: DataFrame, features=S.LOCAL_FEATURES, **params) -> ClassifierBundle:
    """Gradient-boosted trees with log loss, row and feature sampling, row weight = area weight."""
    return fit_boosted_trees_by_fold(train.withColumn("fold", F.lit(1)), 0, features, **params)[0]


def fit_boosted_trees_by_fold(train: DataFrame, k: int, features=S.LOCAL_FEATURES, rounds: int = 120, depth: int = 5,
                              rate: float = 0.1, sampling: float = 0.9, seed: int = S.SEED) -> list[ClassifierBundle]:
    """The bundle fitted on all rows, then one for each ``fold`` 1 to k without its rows, all grown side by side."""
    rows = train.select(
        *features, "fold", F.xxhash64(*KEY).alias("key"), F.col(LABEL).cast("double").alias("y"),
        F.col("areal_weight").cast("double").alias("w"),
    )
    models = fit_boosted(rows, list(features), list(range(k + 1)), rounds=rounds, depth=depth, rate=rate,
                         row_share=sampling, feature_share=sampling, seed=seed)
    return [ClassifierBundle("boosted_trees", list(features), [m]) for m in models]


def fit_logistic(train: DataFrame, features=S.LOCAL_FEATURES, c: float = 1.0, iterations: int = 400) -> ClassifierBundle:
    """L2 logistic regression on standardized features, weight = area weight x balanced class weight.

    The penalty 0.5 * |w|^2 + C * sum(weight * loss) is MLlib's objective with
    regParam = 1 / (C * sum(weight)).
    """
    scaler = Scaler.fit(train, features)
    rows = _with_class_weight(_labelled(train)).withColumn("weight", F.col("areal_weight") * F.col("class_weight"))
    total = _weight_total(rows, "weight")
    x = _task_per_core(assemble(rows, features, scaler))
    model = LogisticRegression(
        maxIter=iterations, regParam=1.0 / (c * total), elasticNetParam=0.0, standardization=False,
        weightCol="weight", labelCol="label", featuresCol="features",
    ).fit(x)
    return ClassifierBundle("logistic", list(features), [model], scaler=scaler)


def _platt(scored: DataFrame, margin_col: str) -> tuple[float, float]:
    """Sigmoid fitted on held-out margins: returns (a, b) of 1 / (1 + exp(a * m + b))."""
    x = scored.select(F.array(F.col(margin_col)).alias("m"), F.col("label"))
    from pyspark.ml.functions import array_to_vector

    x = x.select(array_to_vector("m").alias("features"), "label")
    lr = LogisticRegression(maxIter=100, regParam=0.0, standardization=False).fit(x)
    return -float(lr.coefficients[0]), -float(lr.intercept)


def fit_calibrated_svm(train: DataFrame, features=S.LOCAL_FEATURES, folds: int = 3, c: float = 1.0,
                       seed: int = S.SEED) -> ClassifierBundle:
    """Linear SVM with balanced class weights and sigmoid calibration over stratified folds.

    For each fold, the SVM is fitted on the other folds and a sigmoid on the
    held-out margins; the probability is the mean of the calibrated members.
    MLlib's LinearSVC minimizes the plain hinge loss.
    """
    scaler = Scaler.fit(train, features)
    rows = _with_class_weight(_labelled(train))
    rows = settled(stratified_folds(rows, KEY, LABEL, folds, seed), "calibration")
    x = _task_per_core(assemble(rows, features, scaler))

    def member(k: int):
        fit_part = x.where(F.col("fold") != k)
        held = x.where(F.col("fold") == k)
        total = _weight_total(fit_part, "class_weight")
        svm = LinearSVC(regParam=1.0 / (c * total), maxIter=100, standardization=False,
                        weightCol="class_weight", labelCol="label", featuresCol="features").fit(fit_part)
        margins = svm.transform(held).withColumn("margin", vector_to_array("rawPrediction")[1])
        return svm, _platt(margins, "margin")

    fitted = parallel_map(member, range(1, folds + 1), folds)
    members = [m for m, _ in fitted]
    calibration = [c for _, c in fitted]
    rows.unpersist()
    return ClassifierBundle("calibrated_svm", list(features), members, scaler=scaler, combine="calibrated",
                            calibration=calibration)


def fit_mlp(train: DataFrame, features=S.LOCAL_FEATURES, hidden=(64, 32), alpha: float = 1e-4, rate: float = 1e-3,
            batch: int = 200, max_epochs: int = 300, validation: float = 0.10, patience: int = 20,
            seed: int = S.SEED) -> ClassifierBundle:
    """Feed-forward network on standardized features with early stopping on a stratified holdout."""
    bundle = fit_mlp_ensemble(train, features, 1, hidden, alpha, rate, batch, max_epochs, validation, patience, seed)
    return ClassifierBundle("mlp", list(features), bundle.members, scaler=bundle.scaler)


def fit_mlp_ensemble(train: DataFrame, features=S.LOCAL_FEATURES, members: int = 5, hidden=(64,), alpha: float = 3e-4,
                     rate: float = 8e-4, batch: int = 256, max_epochs: int = 400, validation: float = 0.12,
                     patience: int = 20, seed: int = S.SEED) -> ClassifierBundle:
    """Soft-voting ensemble of networks with seeds seed .. seed + members - 1, all on the same rows."""
    scaler = Scaler.fit(train, features)
    rows = stratified_holdout(_labelled(train), KEY, LABEL, validation, seed)
    fitted = fit_networks(
        assemble(rows, features, scaler), [len(features), *hidden, 2], range(seed, seed + members),
        alpha=alpha, rate=rate, batch=batch, max_epochs=max_epochs, patience=patience,
    )
    return ClassifierBundle("mlp_ensemble", list(features), fitted, scaler=scaler, combine="mean")


PRESETS = {
    "random_forest": fit_random_forest,
    "boosted_trees": fit_boosted_trees,
    "logistic": fit_logistic,
    "calibrated_svm": fit_calibrated_svm,
    "mlp": fit_mlp,
    "mlp_ensemble": fit_mlp_ensemble,
}

#: Presets that fit all folds of a cross-validation in the same jobs: (rows with ``fold``, number of folds) -> bundles.
FOLD_PRESETS = {"boosted_trees": fit_boosted_trees_by_fold}
