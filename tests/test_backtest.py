"""Past seasons replayed, and the outlook from saved output."""

import pytest
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.models.classifiers import fit_logistic
from canicule.operators.thresholds import thresholds_before
from canicule.plans import backtest, extraction, outlook, preparation
from compare import duckdb_frame, rows_of

KEY = list(S.OBSERVATION_KEY)


def test_thresholds_grow_year_by_year(spark):
    values = {2001: [1.0, 2.0, 9.0], 2002: [4.0, 4.0], 2004: [-3.0]}
    rows = [(20.0, 80.0, 3, y, v) for y, vs in values.items() for v in vs] + [(21.0, 80.0, 3, 2004, 5.0)]
    obs = spark.createDataFrame(rows, "latitude double, longitude double, month int, year int, temperature_celsius double")
    got = {(r.latitude, r.year): r.hw_threshold for r in thresholds_before(obs, [2001, 2002, 2003, 2004, 2005]).collect()}
    # 1 2 9 until 2002, 1 2 4 4 9 until 2004, then -3 as well
    assert got == pytest.approx({(20.0, 2002): 7.6, (20.0, 2003): 7.0, (20.0, 2004): 7.0, (20.0, 2005): 6.5, (21.0, 2005): 5.0})
    assert thresholds_before(obs.limit(0), []).count() == 0


def test_backtest_uses_earlier_years_only(spark, small_dir):
    rows = backtest.season_backtest(spark, small_dir).toPandas()
    want = duckdb_frame(backtest.SEASON_BACKTEST_ROWS_SQL, small_dir)
    assert len(rows) and rows_of(rows, want.columns) == rows_of(want, want.columns)
    fitted = rows[rows.accuracy.notna()]
    assert len(fitted) and fitted.accuracy.between(0, 1).all() and fitted.roc_auc.dropna().between(0, 1).all()


def test_backtest_without_observations_is_empty(spark, small_dir):
    assert backtest.backtest(extraction.extract_observations(spark, small_dir).limit(0)).count() == 0


def test_outlook_completes_the_prepared_rows(spark, small_dir, tmp_path):
    report = extraction.run_extraction(spark, small_dir, f"{tmp_path}/observations")
    prepared = preparation.prepare_local(spark, small_dir)
    model = fit_logistic(prepared.where("split = 'train'"), iterations=20)
    model.save(spark, f"{tmp_path}/model")

    rows = outlook.outlook(spark, f"{tmp_path}/observations", f"{tmp_path}/model").cache()
    obs = extraction.extract_observations(spark, small_dir)
    assert report.rows_written == obs.count() == rows.count() + prepared.count()
    assert rows.join(prepared, KEY).count() == 0 and obs.join(rows, KEY).count() == rows.count()
    assert rows.where(~F.col("proba_heatwave").between(0, 1) | (F.col("pred_heatwave") != (F.col("proba_heatwave") >= 0.5).cast("int"))).count() == 0
    per_cell_month = preparation.thresholds_cell_month(spark, small_dir).withColumnRenamed("hw_threshold", "expected")
    same = rows.withColumn("month", F.month("date")).join(per_cell_month, ["latitude", "longitude", "month"])
    assert same.where(F.abs(F.col("expected") - F.col("hw_threshold")) < 1e-9).count() == rows.count()
