"""The whole experiment: folds, saved model, written predictions and metrics."""

import pytest
from pyspark.sql import functions as F

from canicule.models.bundle import ClassifierBundle
from canicule.plans import experiments
from canicule.plans.evaluation import fold_metrics
from canicule.plans.preparation import prepared_local


def test_experiment_reports_saves_and_writes(spark, small_dir, tmp_path):
    preset = "logistic"
    report = experiments.run_experiment(spark, small_dir, preset, str(tmp_path))
    assert [r["fold"] for r in report.fold_metrics] == [1, 2, 3, 4, 5]
    assert report.mean_metrics["Accuracy"] == pytest.approx(sum(r["Accuracy"] for r in report.fold_metrics) / 5)
    assert report.test_metrics["ROC_AUC"] > 0.55
    assert spark.read.parquet(f"{tmp_path}/fold_metrics").count() == 5

    test = prepared_local(spark, small_dir).where("split = 'test'")
    again = experiments.score_rows(ClassifierBundle.load(spark, report.model_path), test)
    written = spark.read.parquet(report.predictions_path)
    joined = again.join(written.withColumnRenamed("proba_heatwave", "saved"), experiments.KEY)
    assert joined.where(F.abs(F.col("proba_heatwave") - F.col("saved")) < 1e-9).count() == written.count() == test.count()


def test_network_ranks_heatwaves(spark, small_dir):
    rows = experiments.experiment_mlp(spark, small_dir).select(
        F.lit("mlp").alias("model"), F.col("y_heatwave").alias("y_true"), F.col("pred_heatwave").alias("y_pred"), F.col("proba_heatwave").alias("score")
    )
    assert fold_metrics(rows, ["model"]).first()["ROC_AUC"] > 0.55


def test_fits_do_not_carry_the_preparation(spark, small_dir):
    train, test = experiments.split_rows(spark, small_dir)
    assert "Window" not in train._jdf.queryExecution().executedPlan().toString()
    assert train.count() + test.count() == prepared_local(spark, small_dir).count()


def test_folds_are_fitted_without_the_plan_behind_them(spark, small_dir, monkeypatch):
    plans, fit = [], experiments.fit_preset
    monkeypatch.setattr(experiments, "fit_preset", lambda preset, rows, **params: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or fit(preset, rows, **params))
    train, _ = experiments.split_rows(spark, small_dir)
    experiments.fit_and_cross_validate("logistic", train, k=2, iterations=1)
    assert len(plans) == 3 and not any("Window" in plan for plan in plans)
