"""Evaluation jobs over a results folder: roles, typed rows, leaderboards and diagnostic tables.

The folder arrives as text lines (file_name, line_no, line). Each public
function takes (spark, data_dir) and returns a DataFrame; ``compare_models``
also writes the leaderboards. SQL constants state fixed results in DuckDB.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicule.operators import metrics
from canicule.sources import results
from canicule.sources.tables import read_result_lines

MODEL = ["model"]


def parsed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.parse_results(spark, read_result_lines(spark, data_dir))


def classified(parsed: DataFrame) -> DataFrame:
    """Rows of files with a classification family; score from y_proba, or from the margin for that family."""
    rows = parsed.where(F.col("family").isNotNull())
    rows = metrics.minmax_margin_score(rows, MODEL)
    return rows.withColumn(
        "score", F.when(F.col("family") == "direct", F.col("score")).otherwise(F.col("margin_score"))
    )


def probability_scored(parsed: DataFrame) -> DataFrame:
    """Classification rows scored by y_proba only (the rows behind the curves)."""
    return parsed.where(F.col("family").isNotNull() & F.col("score").isNotNull())


def detect_result_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.detect_roles(spark, read_result_lines(spark, data_dir)).select("file_name", "role", "column")


def parse_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_results(spark, data_dir).drop("family")


def skipped_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.skipped_files(spark, read_result_lines(spark, data_dir))


def _ranked(df: DataFrame, order) -> DataFrame:
    # One row per model: the leaderboard is small, so a single ordered window is cheap.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def classification_leaderboard(parsed: DataFrame) -> DataFrame:
    rows = classified(parsed)
    base = metrics.binary_metrics(rows, MODEL)
    auc = metrics.roc_auc(rows, MODEL)
    board = base.join(auc, MODEL, "left").select(
        F.col("model").alias("Model"),
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1"),
        F.col("roc_auc").alias("ROC_AUC"),
    )
    return _ranked(board, [F.desc("Accuracy"), "Model"]).select(
        "rank", "Model", "Accuracy", "Precision", "Recall", "F1", "ROC_AUC"
    )


def regression_leaderboard(parsed: DataFrame) -> DataFrame:
    rows = parsed.where(F.col("y_true_temp").isNotNull() | F.col("y_pred_temp").isNotNull())
    board = metrics.regression_metrics(rows, MODEL).select(F.col("model").alias("Model"), "MAE", "R2")
    return _ranked(board, ["MAE", "Model"]).select("rank", "Model", "MAE", "R2")


def leaderboard_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_leaderboard(parsed_results(spark, data_dir))


def leaderboard_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_leaderboard(parsed_results(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(spark, classified(parsed_results(spark, data_dir)), MODEL)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_report(classified(parsed_results(spark, data_dir)), MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(probability_scored(parsed_results(spark, data_dir)), MODEL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(probability_scored(parsed_results(spark, data_dir)), MODEL)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(probability_scored(parsed_results(spark, data_dir)), MODEL)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_histogram(spark, parsed_results(spark, data_dir), MODEL)


def margin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_results(spark, data_dir).where(
        (F.col("family") == "margin") & F.col("y_pred_temp").isNotNull() & F.col("thr_used").isNotNull()
    )
    scored = metrics.minmax_margin_score(rows, MODEL)
    return scored.select("model", "line_no", "margin", F.col("margin_score").alias("score"))


FOLD_METRICS = ["Accuracy", "Precision", "Recall", "F1", "ROC_AUC"]


def fold_metrics(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Accuracy, Precision, Recall, F1 and ROC_AUC per group (for example model and fold)."""
    base = metrics.binary_metrics(scored, group_cols)
    auc = metrics.roc_auc(scored, group_cols)
    return base.join(auc, group_cols, "left").select(
        *group_cols,
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1"),
        F.col("roc_auc").alias("ROC_AUC"),
    )


def cv_metric_summary(scored_with_folds: DataFrame) -> DataFrame:
    """Per model and metric: mean over folds and box statistics, from rows carrying a ``fold`` column."""
    per_fold = fold_metrics(scored_with_folds, ["model", "fold"])
    return metrics.cv_box_stats(per_fold, ["model"], FOLD_METRICS)


def diagnostics_report(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every diagnostic table for one model (by default the first, by name, with labels and scores).

    The typed rows are cached once and every table is derived from them; the
    result is one long table of (table, key, metric, value) rows.
    """
    parsed = parsed_results(spark, data_dir).persist()
    if model is None:
        first = parsed.where(F.col("family").isNotNull() & F.col("score").isNotNull()).agg(F.min("model")).collect()[0][0]
        model = first
    one = parsed.where(F.col("model") == F.lit(model))
    cls = classified(one)
    prob = probability_scored(one)

    def long(df: DataFrame, table: str, key_cols: list[str], value_cols: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key_cols]) if key_cols else F.lit("")
        return df.select(
            F.lit(table).alias("table"),
            key.alias("key"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in value_cols])).alias("m"),
        ).select("table", "key", "m.metric", "m.value")

    parts = [
        long(metrics.confusion_matrix(spark, cls, MODEL), "confusion_matrix", ["true_class", "pred_class"], ["n"]),
        long(metrics.class_report(cls, MODEL), "class_report", ["class"], ["precision", "recall", "f1", "support"]),
        long(metrics.roc_curve(prob, MODEL), "roc_curve", ["point"], ["threshold", "fpr", "tpr", "auc"]),
        long(metrics.pr_curve(prob, MODEL), "pr_curve", ["threshold"], ["precision", "recall"]),
        long(metrics.average_precision(prob, MODEL), "average_precision", [], ["average_precision"]),
        long(metrics.score_histogram(spark, one, MODEL), "score_histogram", ["bin"], ["lo", "hi", "n"]),
        long(
            cv_metric_summary(cls.withColumn("fold", (F.col("line_no") % 5 + 1).cast("int"))),
            "cv_spread",
            ["metric"],
            ["mean", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(model).alias("model"), "table", "key", "metric", "value")


@dataclass(frozen=True)
class ComparisonReport:
    classification_rows: int
    regression_rows: int
    skipped: list


def compare_models(spark: SparkSession, data_dir: str, output_dir: str) -> ComparisonReport:
    """Write each leaderboard as one CSV file if it has rows, and list the files skipped and why."""
    lines = read_result_lines(spark, data_dir)
    parsed = results.parse_results(spark, lines).persist()
    written = {}
    for name, board in (
        ("classification", classification_leaderboard(parsed)),
        ("regression", regression_leaderboard(parsed)),
    ):
        board = board.persist()
        n = board.count()
        if n:
            # One row per model: a single output file is the point of the report.
            board.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{output_dir}/{name}")
        written[name] = n
        board.unpersist()
    skipped = [(r.file_name, r.reason) for r in results.skipped_files(spark, lines).collect()]
    parsed.unpersist()
    return ComparisonReport(written["classification"], written["regression"], sorted(skipped))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ALIAS_ROWS = ", ".join(
    f"('{role}', '{alias}', {i})" for role, aliases in results.ROLE_ALIASES.items() for i, alias in enumerate(aliases)
)

ROLES_CTE = f"""
csv AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
         regexp_replace(file_name, '\\.csv$', '') AS model
  FROM result_lines WHERE suffix(file_name, '.csv')),
hdr AS (SELECT DISTINCT file_name, model, f FROM csv WHERE line_no = 0),
fields AS (SELECT file_name, unnest(f) AS col, unnest(range(1, len(f) + 1)) AS pos FROM hdr),
aliases AS (SELECT * FROM (VALUES {_ALIAS_ROWS}) t(role, alias, priority)),
matched AS (
  SELECT fl.file_name, a.role, fl.col, fl.pos, a.priority
  FROM fields fl JOIN aliases a ON lower(fl.col) = a.alias),
best AS (
  SELECT file_name, role, arg_min(col, priority * 100000 + pos) AS col, arg_min(pos, priority * 100000 + pos) AS pos
  FROM matched GROUP BY file_name, role),
roles AS (
  SELECT * FROM best b
  WHERE NOT (b.role = 'y_true_hw' AND EXISTS (SELECT 1 FROM best d WHERE d.file_name = b.file_name AND d.role = 'y_true'))
    AND NOT (b.role = 'y_pred_hw' AND EXISTS (SELECT 1 FROM best d WHERE d.file_name = b.file_name AND d.role = 'y_pred')))"""

PARSED_CTE = (
    ROLES_CTE
    + """,
pos AS (
  SELECT file_name,
         max(pos) FILTER (WHERE role = 'y_true') AS p_true, max(pos) FILTER (WHERE role = 'y_pred') AS p_pred,
         max(pos) FILTER (WHERE role = 'y_proba') AS p_proba,
         max(pos) FILTER (WHERE role = 'y_true_hw') AS p_true_hw, max(pos) FILTER (WHERE role = 'y_pred_hw') AS p_pred_hw,
         max(pos) FILTER (WHERE role = 'y_true_temp') AS p_tt, max(pos) FILTER (WHERE role = 'y_pred_temp') AS p_pt,
         max(pos) FILTER (WHERE role = 'thr_used') AS p_thr
  FROM roles GROUP BY file_name),
widths AS (SELECT file_name, min(len(f)) AS mn, max(len(f)) AS mx FROM csv WHERE line_no > 0 GROUP BY file_name),
ok AS (
  SELECT h.file_name, h.model, p.*
  FROM hdr h JOIN widths w ON w.file_name = h.file_name LEFT JOIN pos p ON p.file_name = h.file_name
  WHERE w.mn = len(h.f) AND w.mx = len(h.f)),
cells AS (
  SELECT o.model, c.line_no,
         CASE WHEN trim(c.f[o.p_true]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_true]) AS DOUBLE) END AS v_true,
         CASE WHEN trim(c.f[o.p_pred]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_pred]) AS DOUBLE) END AS v_pred,
         CASE WHEN trim(c.f[o.p_true_hw]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_true_hw]) AS DOUBLE) END AS v_true_hw,
         CASE WHEN trim(c.f[o.p_pred_hw]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_pred_hw]) AS DOUBLE) END AS v_pred_hw,
         CASE WHEN trim(c.f[o.p_proba]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_proba]) AS DOUBLE) END AS score,
         CASE WHEN trim(c.f[o.p_tt]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_tt]) AS DOUBLE) END AS y_true_temp,
         CASE WHEN trim(c.f[o.p_pt]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_pt]) AS DOUBLE) END AS y_pred_temp,
         CASE WHEN trim(c.f[o.p_thr]) = '' THEN NULL ELSE TRY_CAST(trim(c.f[o.p_thr]) AS DOUBLE) END AS thr_used,
         CASE WHEN o.p_true IS NOT NULL AND o.p_pred IS NOT NULL THEN 'direct'
              WHEN o.p_true_hw IS NOT NULL AND o.p_pred_hw IS NOT NULL THEN 'margin' END AS family
  FROM csv c JOIN ok o ON o.file_name = c.file_name
  WHERE c.line_no > 0),
parsed AS (
  SELECT model, line_no,
         CAST(trunc(coalesce(v_true, v_true_hw)) AS INTEGER) AS y_true,
         CAST(trunc(coalesce(v_pred, v_pred_hw)) AS INTEGER) AS y_pred,
         score, y_true_temp, y_pred_temp, thr_used, family
  FROM cells),
cls AS (
  SELECT model, line_no, y_true, y_pred, family,
         CASE WHEN family = 'direct' THEN score
              ELSE ((y_pred_temp - thr_used) - min(y_pred_temp - thr_used) OVER (PARTITION BY model))
                   / (max(y_pred_temp - thr_used) OVER (PARTITION BY model)
                      - min(y_pred_temp - thr_used) OVER (PARTITION BY model) + 1e-9) END AS score
  FROM parsed WHERE family IS NOT NULL),
prob AS (SELECT model, line_no, y_true, y_pred, score FROM parsed WHERE family IS NOT NULL AND score IS NOT NULL)"""
)

DETECT_RESULT_ROLES_SQL = "WITH " + ROLES_CTE + "\nSELECT file_name, role, col AS \"column\" FROM roles"

PARSE_RESULT_FILES_SQL = (
    "WITH "
    + PARSED_CTE
    + "\nSELECT model, line_no, y_true, y_pred, score, y_true_temp, y_pred_temp, thr_used FROM parsed"
)

_AUC_CTE = """,
sc AS (
  SELECT model, score, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
  FROM {src} WHERE score IS NOT NULL AND y_true IS NOT NULL GROUP BY model, score),
auc AS (
  SELECT model,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM sc) x
  GROUP BY model)"""

_BINARY_CTE = """,
cm AS (
  SELECT model,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp, count(*) FILTER (WHERE y_true <> 1 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_pred <> 1) AS fn, count(*) FILTER (WHERE y_true <> 1 AND y_pred <> 1) AS tn,
         count(*) AS n
  FROM cls WHERE y_true IS NOT NULL AND y_pred IS NOT NULL GROUP BY model),
bm AS (
  SELECT model,
         CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM cm)"""

LEADERBOARD_CLASSIFICATION_SQL = (
    "WITH "
    + PARSED_CTE
    + _BINARY_CTE
    + _AUC_CTE.format(src="cls")
    + """
SELECT CAST(row_number() OVER (ORDER BY b.accuracy DESC, b.model) AS INTEGER) AS rank, b.model AS "Model",
       b.accuracy AS "Accuracy", b.precision AS "Precision", b.recall AS "Recall", b.f1 AS "F1", a.roc_auc AS "ROC_AUC"
FROM bm b LEFT JOIN auc a ON a.model = b.model
"""
)

LEADERBOARD_REGRESSION_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
r AS (
  SELECT model, avg(abs(y_true_temp - y_pred_temp)) AS mae,
         sum((y_true_temp - y_pred_temp) ^ 2) AS sse,
         sum((y_true_temp - m) ^ 2) AS sst
  FROM (SELECT *, avg(y_true_temp) OVER (PARTITION BY model) AS m FROM parsed
        WHERE y_true_temp IS NOT NULL AND y_pred_temp IS NOT NULL) x
  GROUP BY model)
SELECT CAST(row_number() OVER (ORDER BY mae, model) AS INTEGER) AS rank, model AS "Model", mae AS "MAE",
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS "R2"
FROM r
"""
)

CONFUSION_MATRIX_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
models AS (SELECT DISTINCT model FROM cls),
cells2 AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(true_class, pred_class))
SELECT m.model, c.true_class, c.pred_class,
       CAST((SELECT count(*) FROM cls x WHERE x.model = m.model AND x.y_true = c.true_class
             AND x.y_pred = c.pred_class) AS BIGINT) AS n
FROM models m CROSS JOIN cells2 c
"""
)

CLASS_REPORT_SQL = (
    "WITH "
    + PARSED_CTE
    + _BINARY_CTE
    + """,
pc AS (
  SELECT model, n,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
         CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f0,
         tn + fp AS s0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
         tp + fn AS s1
  FROM cm)
SELECT model, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM pc
UNION ALL SELECT model, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM pc
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM pc
UNION ALL SELECT model, 'weighted avg',
       CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END,
       CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END,
       CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0.0 END, CAST(n AS BIGINT) FROM pc
"""
)

_CUM_CTE = """,
sc AS (
  SELECT model, score, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
  FROM prob WHERE y_true IS NOT NULL GROUP BY model, score),
cum AS (
  SELECT model, score,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N,
         row_number() OVER (PARTITION BY model ORDER BY score DESC) AS k
  FROM sc)"""

ROC_CURVE_SQL = (
    "WITH "
    + PARSED_CTE
    + _CUM_CTE
    + """,
pts AS (
  SELECT model, score, tp, fp, P, N, k FROM cum WHERE P > 0 AND N > 0
  UNION ALL SELECT DISTINCT model, NULL, 0, 0, P, N, 0 FROM cum WHERE P > 0 AND N > 0),
nb AS (
  SELECT *, lag(fp) OVER w AS fp0, lag(tp) OVER w AS tp0, lead(fp) OVER w AS fp2, lead(tp) OVER w AS tp2
  FROM pts WINDOW w AS (PARTITION BY model ORDER BY k)),
kept AS (
  SELECT model, k, score AS threshold, fp / N AS fpr, tp / P AS tpr FROM nb
  WHERE fp0 IS NULL OR fp2 IS NULL OR (fp - fp0) * (tp2 - tp0) <> (fp2 - fp0) * (tp - tp0)),
pt AS (
  SELECT *, row_number() OVER w - 1 AS point,
         coalesce((fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2, 0) AS seg
  FROM kept WINDOW w AS (PARTITION BY model ORDER BY k))
SELECT model, CAST(point AS INTEGER) AS point, threshold, fpr, tpr, sum(seg) OVER (PARTITION BY model) AS auc FROM pt
"""
)

PR_CURVE_SQL = (
    "WITH "
    + PARSED_CTE
    + _CUM_CTE
    + """,
first_full AS (SELECT model, min(k) AS kf FROM cum WHERE tp = P AND P > 0 GROUP BY model)
SELECT c.model, c.score AS threshold, tp / (tp + fp) AS precision, tp / P AS recall
FROM cum c JOIN first_full f ON f.model = c.model WHERE c.k <= f.kf
UNION ALL SELECT model, NULL, 1.0, 0.0 FROM first_full
"""
)

AVERAGE_PRECISION_SQL = (
    "WITH "
    + PARSED_CTE
    + _CUM_CTE
    + """
SELECT model, sum((tp - prev_tp) / P * (tp / (tp + fp))) AS average_precision
FROM (SELECT *, coalesce(lag(tp) OVER (PARTITION BY model ORDER BY k), 0) AS prev_tp FROM cum WHERE P > 0) x
GROUP BY model
"""
)

SCORE_HISTOGRAM_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
s AS (SELECT model, score FROM parsed WHERE score IS NOT NULL),
rng AS (
  SELECT model, CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS a,
                CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS z
  FROM s GROUP BY model),
edges AS (
  SELECT model, CAST(b AS INTEGER) AS bin, a + (b - 1) * ((z - a) / 50.0) AS lo,
         CASE WHEN b = 50 THEN z ELSE a + b * ((z - a) / 50.0) END AS hi
  FROM rng CROSS JOIN range(1, 51) t(b))
SELECT e.model, e.bin, e.lo, e.hi,
       CAST((SELECT count(*) FROM s WHERE s.model = e.model AND s.score >= e.lo
             AND (s.score < e.hi OR (e.bin = 50 AND s.score <= e.hi))) AS BIGINT) AS n
FROM edges e
"""
)

MARGIN_SCORES_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
m AS (SELECT model, line_no, y_pred_temp - thr_used AS margin FROM parsed
      WHERE family = 'margin' AND y_pred_temp IS NOT NULL AND thr_used IS NOT NULL)
SELECT model, line_no, margin,
       (margin - min(margin) OVER (PARTITION BY model))
       / (max(margin) OVER (PARTITION BY model) - min(margin) OVER (PARTITION BY model) + 1e-9) AS score
FROM m
"""
)
