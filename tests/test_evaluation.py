"""Results-folder evaluation: reference SQL on the small tables and hand-worked cases."""

import numpy as np
import pytest
from canicule.plans import evaluation as V
from compare import assert_same

CASES = [
    ("detect_result_roles", V.DETECT_RESULT_ROLES_SQL),
    ("parse_result_files", V.PARSE_RESULT_FILES_SQL),
    ("leaderboard_classification", V.LEADERBOARD_CLASSIFICATION_SQL),
    ("leaderboard_regression", V.LEADERBOARD_REGRESSION_SQL),
    ("confusion_matrix", V.CONFUSION_MATRIX_SQL),
    ("class_report", V.CLASS_REPORT_SQL),
    ("roc_curve", V.ROC_CURVE_SQL),
    ("pr_curve", V.PR_CURVE_SQL),
    ("average_precision", V.AVERAGE_PRECISION_SQL),
    ("score_histogram", V.SCORE_HISTOGRAM_SQL),
    ("margin_scores", V.MARGIN_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(V, name)(spark, odd_dir), sql, odd_dir)


@pytest.fixture(scope="module")
def eight(spark):
    labels = [1, 1, 0, 1, 0, 1, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.3, 0.1]
    rows = [("m", i, y, int(s >= 0.5), s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "model string, line_no long, y_true int, y_pred int, score double")


def test_compare_models_writes_leaderboards(spark, small_dir, tmp_path):
    report = V.compare_models(spark, small_dir, str(tmp_path / "boards"))
    assert report.classification_rows > 0
    back = spark.read.option("header", True).csv(str(tmp_path / "boards" / "classification"))
    assert back.count() == report.classification_rows
    assert len(back.inputFiles()) == 1
    assert any(name.endswith(".txt") for name, _ in report.skipped)


def test_diagnostics_report_has_every_table(spark, small_dir):
    tables = {r.table for r in V.diagnostics_report(spark, small_dir).select("table").distinct().collect()}
    assert {"confusion_matrix", "class_report", "score_histogram", "cv_spread"} <= tables


def test_result_lines_are_never_broadcast(spark, odd_dir):
    # the table with one row per file is, however small the planner takes the lines for
    plan = V.parse_result_files(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]
