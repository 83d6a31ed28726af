"""Preparation queries: reference SQL where the result is fixed, properties where it is open."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from canicule.operators import labels, spells, splits, thresholds
from canicule.plans import preparation as P
from compare import assert_same, duckdb_frame

CASES = [
    ("prepare_local", P.PREPARE_LOCAL_SQL),
    ("prepare_local_trainfit", P.PREPARE_LOCAL_TRAINFIT_SQL),
    ("label_calendar_horizon", P.LABEL_CALENDAR_HORIZON_SQL),
    ("thresholds_cell_month", P.THRESHOLDS_CELL_MONTH_SQL),
    ("thresholds_month", P.THRESHOLDS_MONTH_SQL),
    ("threshold_global", P.THRESHOLD_GLOBAL_SQL),
    ("class_balance", P.CLASS_BALANCE_SQL),
    ("cell_month_exceedance_rate", P.CELL_MONTH_EXCEEDANCE_RATE_SQL),
    ("regional_exceedance_daily", P.REGIONAL_EXCEEDANCE_DAILY_SQL),
    ("standardize_features", P.STANDARDIZE_FEATURES_SQL),
    ("training_weights", P.TRAINING_WEIGHTS_SQL),
    ("heatwave_spells", P.HEATWAVE_SPELLS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, sql):
    assert_same(getattr(P, name)(spark, small_dir), sql, small_dir)


def test_percentile_and_label_hand_cases(spark):
    # One cell, 1 to 12 March, temperatures 1..12: threshold 10.9; two rows keep a future value.
    rows = [(f"2001-03-{d:02d}", 2001, 3, d, 59 + d, 20.0, 80.0, float(d), 25.0, float(d), 1.0, 1.0, 0.0, 0.0) for d in range(1, 13)]
    obs = spark.createDataFrame(
        rows,
        "date string, year int, month int, day int, day_of_year int, latitude double, longitude double, "
        "temperature_anomaly double, climatology double, temperature_celsius double, areal_weight double, "
        "land_mask double, temp_anom_prev_day double, temp_anom_diff_1d double",
    ).withColumn("date", F.to_date("date"))
    out = P.prepare.label_local(obs).orderBy("date").collect()
    assert [r.future_temp_c for r in out] == [11.0, 12.0]
    assert all(abs(r.hw_threshold - 10.9) < 1e-12 for r in out)
    assert [r.y_heatwave for r in out] == [1, 1]
    flat = obs.withColumn("temperature_celsius", F.lit(30.1))
    assert [r.y_heatwave for r in P.prepare.label_local(flat).collect()] == [1, 1]


def test_pooled_percentile_matches_exact(spark):
    df = spark.createDataFrame([(m, float(v)) for m in (1, 2) for v in range(1, 11 * m)], "month int, t double")
    got = {r.month: r.hw_threshold for r in thresholds.pooled_percentile(df, ["month"], "t", 0.9).collect()}
    want = {r.month: r.p for r in df.groupBy("month").agg(F.percentile("t", 0.9).alias("p")).collect()}
    assert got == pytest.approx(want)


def test_month_fallback(spark):
    obs = spark.createDataFrame([(3, 10.0), (3, 20.0), (3, 30.0)], "month int, temperature_celsius double")
    got = {r.month: (r.hw_threshold, r.fallback) for r in thresholds.month_thresholds(spark, obs).collect()}
    assert got[3][0] == pytest.approx(28.0) and got[3][1] is False
    assert got[7][0] == pytest.approx(30.0) and got[7][1] is True


def test_chronological_split_sizes(spark):
    import datetime

    for n_dates, n_train in [(10, 8), (5, 4), (1, 0)]:
        df = spark.createDataFrame(
            [(datetime.date(2000, 1, 1) + datetime.timedelta(days=i), i) for i in range(n_dates)], "date date, v int"
        )
        out = splits.chronological_split(df).collect()
        assert sum(r.split == "train" for r in out) == n_train
    empty = spark.createDataFrame([], "date date, v int")
    with pytest.raises(Exception):
        splits.chronological_split(empty).collect()


def test_random_split_exact_and_stable(spark, small_dir):
    a = P.prepare_pooled(spark, small_dir)
    n = a.count()
    tests = a.where(F.col("split") == "test")
    assert tests.count() == math.ceil(0.2 * n)
    again = P.prepare_pooled(spark, small_dir).repartition(5).where(F.col("split") == "test")
    assert sorted(tests.select("date", "latitude", "longitude").collect()) == sorted(
        again.select("date", "latitude", "longitude").collect()
    )


def test_folds_holdout_and_sample(spark, small_dir):
    folds = P.assign_folds(spark, small_dir)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    hold = P.stratified_holdout(spark, small_dir, 0.15)
    for r in hold.groupBy("y_heatwave").agg(F.count("*").alias("c"), F.count_if(F.col("part") == "validation").alias("v")).collect():
        assert r.v == math.ceil(0.15 * r.c)
    test_rows = P.prepared_local(spark, small_dir).where(F.col("split") == "test").count()
    bg = P.sample_background(spark, small_dir, 25)
    assert bg.count() == min(25, test_rows) == bg.distinct().count()


def test_approx_thresholds_rank_error(spark, small_dir):
    from canicule.plans.extraction import OBSERVATIONS_CTE

    got = P.thresholds_month_approx(spark, small_dir).collect()
    vals = duckdb_frame("WITH " + OBSERVATIONS_CTE + " SELECT month, temperature_celsius AS t FROM obs", small_dir)
    for r in got:
        ts = sorted(vals[vals.month == r.month].t)
        n = len(ts)
        assert r.n == n
        lo = sum(1 for t in ts if t < r.hw_threshold) + 1
        hi = sum(1 for t in ts if t <= r.hw_threshold)
        assert min(abs(k - 0.9 * n) for k in range(lo, hi + 1)) <= 0.001 * n + 1


def test_series_lookahead(spark):
    import datetime

    series = spark.createDataFrame(
        [(datetime.date(1999 + i // 300, 1, 1) + datetime.timedelta(days=i % 300), float(i)) for i in range(700)],
        "date date, value double",
    )
    out = {r.value: r.future_value for r in labels.future_value_series(series, 10).collect()}
    ordered = sorted(out)
    assert all(out[v] == ordered[i + 10] for i, v in enumerate(ordered[:-10]))
    assert all(out[v] is None for v in ordered[-10:])


def test_spells_match_a_day_by_day_scan(spark):
    # Made-up days of two cells: runs of hot days of lengths 1, 2, 3 and 4, one across a month end, and gaps.
    hot_days = {
        (20.0, 80.0): ["03-01", "03-03", "03-04", "03-30", "03-31", "04-01", "04-10", "04-11", "04-12", "04-13"],
        (21.0, 81.0): ["05-05", "05-06", "05-07", "05-09"],
    }
    rows = []
    for (lat, lon), days in hot_days.items():
        for month, last in ((3, 31), (4, 30), (5, 31)):
            for d in range(1, last + 1):
                key = f"{month:02d}-{d:02d}"
                rows.append((f"2003-{key}", month, lat, lon, 40.0 if key in days else 20.0))
    obs = spark.createDataFrame(rows, "date string, month int, latitude double, longitude double, temperature_celsius double")
    obs = obs.withColumn("date", F.to_date("date"))
    thr = obs.select("latitude", "longitude", "month").distinct().withColumn("hw_threshold", F.lit(30.0))
    got = sorted((r.latitude, str(r.start_date), r.days) for r in spells.heatwave_spells(obs, thr, 3).collect())
    expected = []
    for (lat, _), days in hot_days.items():
        dates = sorted(datetime.date.fromisoformat(f"2003-{d}") for d in days)
        run = [dates[0]]
        for d in dates[1:] + [None]:
            if d is not None and (d - run[-1]).days == 1:
                run.append(d)
                continue
            if len(run) >= 3:
                expected.append((lat, str(run[0]), len(run)))
            run = [d] if d is not None else []
    assert got == sorted(expected)
