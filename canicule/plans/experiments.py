"""Classifier experiments: cross-validate, refit, score the test rows, save and report.

``run_experiment`` is the whole job: five shuffled folds over the training rows with
per-fold metrics and their means, the refit on all of them, the saved bundle, test
predictions written partitioned by model, and test metrics with the confusion matrix.
``experiment_<preset>(spark, data_dir)`` runs it and returns the written test predictions;
for the forest, the calibrated linear model and the two-layer network, whose folds take much
longer, it only fits the preset on all training rows and scores the test rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.models.bundle import ClassifierBundle
from canicule.models.classifiers import FOLD_PRESETS, PRESETS
from canicule.operators import metrics
from canicule.operators.splits import assign_folds
from canicule.plans.evaluation import FOLD_METRICS, fold_metrics
from canicule.plans.preparation import prepared_local
from canicule.session import parallel_map, scratch_path, settled

KEY = list(S.OBSERVATION_KEY)
PREDICTION_COLUMNS = [*KEY, "y_heatwave", "pred_heatwave", "proba_heatwave"]


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the classifier preparation, persisted for repeated fits."""
    prepared = settled(prepared_local(spark, data_dir), "prepared")
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def fit_preset(preset: str, train: DataFrame, **params) -> ClassifierBundle:
    return PRESETS[preset](train, **params)


def score_rows(bundle: ClassifierBundle, rows: DataFrame) -> DataFrame:
    return bundle.transform(rows).select(*PREDICTION_COLUMNS)


def fitted_predictions(spark: SparkSession, data_dir: str, preset: str, **params) -> DataFrame:
    """Test predictions of the preset fitted on all training rows, without folds or saved outputs."""
    train, test = split_rows(spark, data_dir)
    return score_rows(fit_preset(preset, train, **params), test)


def experiment_predictions(spark: SparkSession, data_dir: str, preset: str, **params) -> DataFrame:
    """Test predictions as written by the whole experiment, whose outputs go to a fresh shared folder."""
    report = run_experiment(spark, data_dir, preset, scratch_path(spark, f"experiment-{preset}"), **params)
    return spark.read.parquet(report.predictions_path).where(F.col("model") == preset).select(*PREDICTION_COLUMNS)


def experiment_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_predictions(spark, data_dir, "random_forest")


def experiment_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_predictions(spark, data_dir, "boosted_trees")


def experiment_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_predictions(spark, data_dir, "logistic")


def experiment_calibrated_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_predictions(spark, data_dir, "calibrated_svm")


def experiment_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_predictions(spark, data_dir, "mlp")


def experiment_mlp_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_predictions(spark, data_dir, "mlp_ensemble")


def fit_and_cross_validate(preset: str, train: DataFrame, k: int = 5, seed: int = S.SEED, **params) -> tuple[ClassifierBundle, DataFrame]:
    """The preset fitted on all training rows, and its Accuracy, Precision, Recall, F1 and ROC_AUC per fold.

    For each of k shuffled folds, the preset (its scaler included) is fitted on the
    other folds. These fits and the one on all rows run side by side. The scored folds
    are evaluated in one grouped job.
    """
    folded = settled(assign_folds(train, KEY, k, seed), "folds")
    if preset in FOLD_PRESETS:
        bundle, *others = FOLD_PRESETS[preset](folded, k, **params)
    else:
        bundle, *others = parallel_map(lambda fold: fit_preset(preset, folded.where(F.col("fold") != fold), **params), range(k + 1), k + 1)
    scored = [
        other.transform(folded.where(F.col("fold") == fold)).select(
            F.lit(preset).alias("model"), "fold", F.col("y_heatwave").alias("y_true"), F.col("pred_heatwave").alias("y_pred"),
            F.col("proba_heatwave").alias("score"),
        )
        for fold, other in enumerate(others, 1)
    ]
    out = fold_metrics(reduce(DataFrame.unionByName, scored), ["model", "fold"]).orderBy("fold")
    rows = out.collect()
    folded.unpersist()
    return bundle, train.sparkSession.createDataFrame(rows, out.schema)


@dataclass
class ExperimentReport:
    preset: str
    fold_metrics: list
    mean_metrics: dict
    test_metrics: dict
    confusion: list
    model_path: str
    predictions_path: str


def write_by_model(df: DataFrame, path: str) -> None:
    """Write rows partitioned by model, replacing only the models they name."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model").parquet(path)


def run_experiment(spark: SparkSession, data_dir: str, preset: str, output_dir: str, folds: int = 5,
                   **params) -> ExperimentReport:
    """The whole experiment for one preset; outputs go under ``output_dir``."""
    out = output_dir.rstrip("/")
    prepared = settled(prepared_local(spark, data_dir), "prepared")
    train, test = (prepared.where(F.col("split") == part) for part in ("train", "test"))
    bundle, per_fold = fit_and_cross_validate(preset, train, folds, **params)
    write_by_model(per_fold, f"{out}/fold_metrics")
    fold_rows = [r.asDict() for r in per_fold.collect()]
    means = {}
    for m in FOLD_METRICS:
        vals = [r[m] for r in fold_rows]
        means[m] = None if any(v is None for v in vals) else sum(vals) / len(vals)
    model_path = f"{out}/models/{preset}"
    bundle.save(spark, model_path)
    pred_path = f"{out}/predictions"
    write_by_model(score_rows(bundle, test).withColumn("model", F.lit(preset)), pred_path)
    prepared.unpersist()
    written = spark.read.parquet(pred_path).where(F.col("model") == preset).select(
        "model", F.col("y_heatwave").alias("y_true"), F.col("pred_heatwave").alias("y_pred"),
        F.col("proba_heatwave").alias("score"),
    )
    test_metrics = fold_metrics(written, ["model"]).collect()[0].asDict()
    confusion = [r.asDict() for r in metrics.confusion_matrix(spark, written, ["model"]).collect()]
    return ExperimentReport(preset, fold_rows, means, test_metrics, confusion, model_path, pred_path)
