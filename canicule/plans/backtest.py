"""Past seasons replayed: a classifier fitted on earlier years only, tested on the year itself.

A random or a single chronological split tells little about how a model would have done in
service. Here each year is forecast with what was known when it began: thresholds from the
readings of earlier years, and training rows whose outcome lay before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.cyclical import add_day_of_year_cycle
from canicule.operators.labels import exceedance_label
from canicule.operators.thresholds import CELL, thresholds_before
from canicule.plans.evaluation import fold_metrics
from canicule.plans.experiments import fit_preset
from canicule.plans.extraction import OBSERVATIONS_CTE, observation_table
from canicule.session import parallel_map, written


def rows_with_future(obs: DataFrame, steps: int = S.LEAD_STEPS) -> DataFrame:
    """Observations with the features' day-of-year cycle and the temperature and year ``steps`` rows later."""
    by_cell = Window.partitionBy(*CELL).orderBy("date")
    later = F.lead(F.struct("temperature_celsius", "year"), steps).over(by_cell)
    rows = add_day_of_year_cycle(obs, 366).withColumn("later", later).where(F.col("later").isNotNull())
    return rows.withColumns({"future_temp_c": F.col("later.temperature_celsius"), "future_year": F.col("later.year")}).drop("later")


def season_rows(rows: DataFrame, thresholds: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of one year, labelled by the thresholds known when it began."""
    known = thresholds.where(F.col("year") == year).drop("year")

    def labelled(part: DataFrame) -> DataFrame:
        return part.join(known, [*CELL, "month"]).withColumn("y_heatwave", exceedance_label("future_temp_c", "hw_threshold"))

    return labelled(rows.where(F.col("future_year") < year)), labelled(rows.where(F.col("year") == year))


def backtest(obs: DataFrame, preset: str = "logistic", workers: int = 4, **params) -> DataFrame:
    """One row per year with test rows; the five metrics are null where the training rows lack a class.

    Years are fitted side by side, ``workers`` at a time. Only row counts and model parameters
    reach the driver.
    """
    spark = obs.sparkSession
    years = [r.year for r in obs.select("year").distinct().orderBy("year").collect()]
    rows = written(rows_with_future(obs), "backtest-rows")
    thresholds = written(thresholds_before(obs, years), "backtest-thresholds")

    def replay(year: int) -> tuple[tuple, DataFrame | None]:
        train, test = season_rows(rows, thresholds, year)
        size = lambda part: part.agg(F.count(F.lit(1)), F.coalesce(F.sum("y_heatwave"), F.lit(0))).first()
        (n_train, hot), (n, positives) = size(train), size(test)
        scored = None
        if n and 0 < hot < n_train:
            scored = fit_preset(preset, train, **params).transform(test).select(
                F.lit(year).alias("year"), F.col("y_heatwave").alias("y_true"), F.col("pred_heatwave").alias("y_pred"), F.col("proba_heatwave").alias("score")
            )
        return (year, n_train, n, positives), scored

    replayed = parallel_map(replay, years, workers)
    counts = spark.createDataFrame([c for c, _ in replayed if c[2]], "year int, train_rows long, n long, positives long")
    parts = [scored for _, scored in replayed if scored is not None]
    none = spark.createDataFrame([], "year int, y_true int, y_pred int, score double")
    metrics = fold_metrics(reduce(DataFrame.unionByName, parts, none), ["year"])
    return counts.join(metrics, "year", "left").select(
        *counts.columns, *[F.col(c).alias(c.lower()) for c in ("Accuracy", "Precision", "Recall", "F1", "ROC_AUC")]
    )


def season_backtest(spark: SparkSession, data_dir: str, preset: str = "logistic") -> DataFrame:
    """How well the preset would have forecast each past season, had it been fitted when the season began."""
    return backtest(written(observation_table(spark, data_dir), "backtest-observations"), preset)


#: The rows behind each year's metrics; the metrics follow from the fitted model.
SEASON_BACKTEST_ROWS_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
later AS (
  SELECT *, lead(temperature_celsius, 10) OVER cell AS future_temp_c, lead(year, 10) OVER cell AS future_year
  FROM obs WINDOW cell AS (PARTITION BY latitude, longitude ORDER BY date)),
seasons AS (SELECT DISTINCT year AS season FROM obs),
known AS (
  SELECT s.season, o.latitude, o.longitude, o.month, quantile_cont(o.temperature_celsius, 0.9) AS hw_threshold
  FROM seasons s JOIN obs o ON o.year < s.season GROUP BY ALL),
labelled AS (
  SELECT k.season, l.year, l.future_year, l.future_temp_c >= k.hw_threshold - 1e-9 AS hot
  FROM later l JOIN known k ON k.latitude = l.latitude AND k.longitude = l.longitude AND k.month = l.month
  WHERE l.future_temp_c IS NOT NULL)
SELECT season AS year, count(*) FILTER (WHERE future_year < season) AS train_rows,
       count(*) FILTER (WHERE year = season) AS n, count(*) FILTER (WHERE year = season AND hot) AS positives
FROM labelled GROUP BY season HAVING count(*) FILTER (WHERE year = season) > 0
"""
)
