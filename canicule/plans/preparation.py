"""Preparation jobs: observations -> thresholds, labels, splits and feature tables.

Each public function takes (spark, data_dir) and returns a DataFrame; the SQL
constants state the same results in DuckDB where the result is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.operators import features, labels, prepare, spells, splits, thresholds
from canicule.plans.extraction import OBSERVATIONS_CTE, observation_table

KEY = list(S.OBSERVATION_KEY)


def prepared_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_local(observation_table(spark, data_dir))


def prepare_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-month 90th-percentile labels ten rows ahead, chronological 80/20 split by dates."""
    return prepared_local(spark, data_dir)


def write_prepared(prepared: DataFrame, output_dir: str) -> None:
    """Write prepared rows for the experiments, partitioned by split, replacing earlier output."""
    prepared.write.mode("overwrite").partitionBy("split").parquet(output_dir)


def prepare_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-wide thresholds over all cells and an exact-size seeded random 80/20 split."""
    return prepare.prepare_pooled(spark, observation_table(spark, data_dir))


def prepare_local_trainfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local preparation with thresholds fitted on training dates only."""
    return prepare.prepare_local_trainfit(observation_table(spark, data_dir))


def label_calendar_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label against the same cell exactly ten calendar days later."""
    obs = observation_table(spark, data_dir)
    rows = obs.withColumn("hw_threshold", thresholds.cell_month_threshold_column())
    rows = labels.calendar_future(rows, 10)
    return rows.select(
        "date", "latitude", "longitude", "temperature_celsius", "hw_threshold", "future_temp_c",
        labels.exceedance_label("future_temp_c", "hw_threshold").alias("y_heatwave"),
    )


def thresholds_cell_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.cell_month_thresholds(observation_table(spark, data_dir))


def thresholds_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.month_thresholds(spark, observation_table(spark, data_dir))


def threshold_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.global_threshold(observation_table(spark, data_dir))


def thresholds_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.month_thresholds_approx(observation_table(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.class_balance(prepared_local(spark, data_dir))


def cell_month_exceedance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cell_month_exceedance_rate(prepared_local(spark, data_dir))


def regional_exceedance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observation_table(spark, data_dir)
    return prepare.regional_exceedance_daily(obs, thresholds.cell_month_thresholds(obs))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of near-equal size over the training rows."""
    train = prepared_local(spark, data_dir).where(F.col("split") == "train").select(*KEY)
    return splits.assign_folds(train, KEY)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize_long(prepared_local(spark, data_dir))


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepared_local(spark, data_dir).where(F.col("split") == "train")
    return features.training_weights(train).select(*KEY, "y_heatwave", "class_weight", "weight")


def sample_background(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """A reproducible background of min(n, rows) test rows for attribution methods."""
    test = prepared_local(spark, data_dir).where(F.col("split") == "test").select(*KEY)
    return splits.sample_rows(test, KEY, n)


def stratified_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Fit/validation parts of the training rows with the same label mix."""
    train = prepared_local(spark, data_dir).where(F.col("split") == "train").select(*KEY, "y_heatwave")
    return splits.stratified_holdout(train, KEY, "y_heatwave", fraction)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PREPARED_LOCAL_CTE = (
    OBSERVATIONS_CTE
    + """,
lab AS (
  SELECT *, sin(2 * pi() * day_of_year / 366) AS doy_sin, cos(2 * pi() * day_of_year / 366) AS doy_cos,
         quantile_cont(temperature_celsius, 0.9) OVER (PARTITION BY latitude, longitude, month) AS hw_threshold,
         lead(temperature_celsius, 10) OVER (PARTITION BY latitude, longitude ORDER BY date) AS future_temp_c
  FROM obs),
kept AS (SELECT * FROM lab WHERE future_temp_c IS NOT NULL),
dts AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rn, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM kept) x),
prepared AS (
  SELECT k.date, year, month, day, day_of_year, latitude, longitude, temperature_anomaly, climatology,
         temperature_celsius, areal_weight, land_mask, temp_anom_prev_day, temp_anom_diff_1d,
         doy_sin, doy_cos, hw_threshold, future_temp_c,
         CAST(CASE WHEN future_temp_c >= hw_threshold - 1e-9 THEN 1 ELSE 0 END AS INTEGER) AS y_heatwave,
         CASE WHEN d.rn <= floor(0.8 * d.n) THEN 'train' ELSE 'test' END AS split
  FROM kept k JOIN dts d ON d.date = k.date)"""
)

PREPARE_LOCAL_SQL = "WITH " + PREPARED_LOCAL_CTE + "\nSELECT * FROM prepared"

PREPARE_LOCAL_TRAINFIT_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
fut AS (
  SELECT *, sin(2 * pi() * day_of_year / 366) AS doy_sin, cos(2 * pi() * day_of_year / 366) AS doy_cos,
         lead(temperature_celsius, 10) OVER (PARTITION BY latitude, longitude ORDER BY date) AS future_temp_c
  FROM obs),
kept AS (SELECT * FROM fut WHERE future_temp_c IS NOT NULL),
dts AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rn, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM kept) x),
sp AS (
  SELECT k.*, CASE WHEN d.rn <= floor(0.8 * d.n) THEN 'train' ELSE 'test' END AS split
  FROM kept k JOIN dts d ON d.date = k.date),
thr AS (
  SELECT latitude, longitude, month, quantile_cont(temperature_celsius, 0.9) AS hw_threshold
  FROM sp WHERE split = 'train' GROUP BY ALL)
SELECT s.date, year, s.month, day, day_of_year, s.latitude, s.longitude, temperature_anomaly, climatology,
       temperature_celsius, areal_weight, land_mask, temp_anom_prev_day, temp_anom_diff_1d,
       doy_sin, doy_cos, t.hw_threshold, future_temp_c,
       CAST(CASE WHEN future_temp_c >= t.hw_threshold - 1e-9 THEN 1 ELSE 0 END AS INTEGER) AS y_heatwave,
       split
FROM sp s JOIN thr t ON t.latitude = s.latitude AND t.longitude = s.longitude AND t.month = s.month
"""
)

LABEL_CALENDAR_HORIZON_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
t AS (
  SELECT *, quantile_cont(temperature_celsius, 0.9) OVER (PARTITION BY latitude, longitude, month) AS hw_threshold
  FROM obs)
SELECT a.date, a.latitude, a.longitude, a.temperature_celsius, a.hw_threshold,
       b.temperature_celsius AS future_temp_c,
       CAST(CASE WHEN b.temperature_celsius >= a.hw_threshold - 1e-9 THEN 1 ELSE 0 END AS INTEGER) AS y_heatwave
FROM t a JOIN obs b
  ON b.latitude = a.latitude AND b.longitude = a.longitude AND b.date = a.date + INTERVAL 10 DAY
"""
)

THRESHOLDS_CELL_MONTH_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """
SELECT latitude, longitude, month,
       coalesce(quantile_cont(temperature_celsius, 0.9), quantile_cont(climatology, 0.9)) AS hw_threshold,
       CAST(count(*) AS BIGINT) AS n
FROM obs GROUP BY latitude, longitude, month
"""
)

THRESHOLDS_MONTH_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
p AS (SELECT month, quantile_cont(temperature_celsius, 0.9) AS thr FROM obs GROUP BY month),
f AS (SELECT avg(temperature_celsius) + stddev_samp(temperature_celsius) AS fb FROM obs)
SELECT m.month, coalesce(p.thr, f.fb) AS hw_threshold, p.thr IS NULL AS fallback
FROM m LEFT JOIN p ON p.month = m.month CROSS JOIN f
"""
)

THRESHOLD_GLOBAL_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """
SELECT quantile_cont(temperature_celsius, 0.9) AS hw_threshold, CAST(count(temperature_celsius) AS BIGINT) AS n
FROM obs
"""
)

CLASS_BALANCE_SQL = (
    "WITH "
    + PREPARED_LOCAL_CTE
    + """
SELECT split, CAST(count(*) AS BIGINT) AS n, CAST(sum(y_heatwave) AS BIGINT) AS positives,
       sum(y_heatwave) / count(*) AS share
FROM prepared GROUP BY split
"""
)

CELL_MONTH_EXCEEDANCE_RATE_SQL = (
    "WITH "
    + PREPARED_LOCAL_CTE
    + """
SELECT latitude, longitude, month, CAST(count(*) AS BIGINT) AS n, CAST(sum(y_heatwave) AS BIGINT) AS positives,
       sum(y_heatwave) / count(*) AS rate, avg(hw_threshold) AS mean_threshold
FROM prepared GROUP BY latitude, longitude, month
"""
)

REGIONAL_EXCEEDANCE_DAILY_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
t AS (
  SELECT *, quantile_cont(temperature_celsius, 0.9) OVER (PARTITION BY latitude, longitude, month) AS thr
  FROM obs)
SELECT date, CAST(count(*) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE temperature_celsius >= thr - 1e-9) AS BIGINT) AS hot_cells,
       CASE WHEN sum(areal_weight) <> 0
            THEN coalesce(sum(areal_weight) FILTER (WHERE temperature_celsius >= thr - 1e-9), 0) / sum(areal_weight)
       END AS hot_area_share
FROM t GROUP BY date
"""
)

_FEATURE_LIST = ", ".join(S.LOCAL_FEATURES)

STANDARDIZE_FEATURES_SQL = (
    "WITH "
    + PREPARED_LOCAL_CTE
    + """,
lng AS (
  UNPIVOT (SELECT date, latitude, longitude, split, """
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in S.LOCAL_FEATURES)
    + """ FROM prepared)
  ON """
    + _FEATURE_LIST
    + """ INTO NAME feature VALUE value),
st AS (
  SELECT feature, avg(value) AS m, stddev_pop(value) AS s FROM lng WHERE split = 'train' GROUP BY feature)
SELECT l.date, l.latitude, l.longitude, l.split, l.feature, l.value,
       CASE WHEN st.s = 0 THEN 0.0 ELSE (l.value - st.m) / st.s END AS scaled
FROM lng l JOIN st ON st.feature = l.feature
"""
)

TRAINING_WEIGHTS_SQL = (
    "WITH "
    + PREPARED_LOCAL_CTE
    + """,
tr AS (SELECT * FROM prepared WHERE split = 'train'),
c AS (SELECT y_heatwave, count(*) AS n_class FROM tr GROUP BY y_heatwave),
n AS (SELECT count(*) AS n_all FROM tr)
SELECT tr.date, tr.latitude, tr.longitude, tr.y_heatwave,
       n.n_all / (2.0 * c.n_class) AS class_weight,
       tr.areal_weight * n.n_all / (2.0 * c.n_class) AS weight
FROM tr JOIN c ON c.y_heatwave = tr.y_heatwave CROSS JOIN n
"""
)


def heatwave_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Spells of at least ``min_days`` consecutive days at or above the cell-month 90th percentile."""
    obs = observation_table(spark, data_dir)
    return spells.heatwave_spells(obs, thresholds.cell_month_thresholds(obs), min_days)


HEATWAVE_SPELLS_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
thr AS (
  SELECT latitude, longitude, month,
         coalesce(quantile_cont(temperature_celsius, 0.9), quantile_cont(climatology, 0.9)) AS hw_threshold
  FROM obs GROUP BY latitude, longitude, month
),
hot AS (
  SELECT o.latitude, o.longitude, o.date, o.temperature_celsius, o.temperature_celsius - t.hw_threshold AS excess
  FROM obs o JOIN thr t USING (latitude, longitude, month)
  WHERE o.temperature_celsius >= t.hw_threshold - 1e-9
),
runs AS (
  SELECT *, o_date - CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY date) AS INTEGER) AS run
  FROM (SELECT *, date AS o_date FROM hot)
)
SELECT latitude, longitude, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS BIGINT) AS days,
       max(temperature_celsius) AS peak_temperature, avg(excess) AS mean_excess
FROM runs GROUP BY latitude, longitude, run HAVING count(*) >= 3
"""
)
