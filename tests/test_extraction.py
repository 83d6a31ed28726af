"""Extraction and feed queries against their DuckDB statements, on the small and the dirty tables."""

import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from canicule.operators import observations, readings
from canicule.plans import extraction as X
from compare import assert_same

CASES = [
    ("extract_observations", X.EXTRACT_OBSERVATIONS_SQL),
    ("upsert_current_anomalies", X.UPSERT_CURRENT_ANOMALIES_SQL),
    ("validate_deliveries", X.VALIDATE_DELIVERIES_SQL),
    ("revision_audit", X.REVISION_AUDIT_SQL),
    ("late_readings", X.LATE_READINGS_SQL),
    ("null_profile", X.NULL_PROFILE_SQL),
    ("quality_report", X.QUALITY_REPORT_SQL),
    ("check_months", X.CHECK_MONTHS_SQL),
    ("first_rows", X.FIRST_ROWS_SQL),
    ("extraction_summary", X.EXTRACTION_SUMMARY_SQL),
    ("grid_summary", X.GRID_SUMMARY_SQL),
    ("fill_climatology", X.FILL_CLIMATOLOGY_SQL),
    ("decode_time_axis", X.DECODE_TIME_AXIS_SQL),
    ("decode_day_offset", X.DECODE_DAY_OFFSET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_small(spark, small_dir, name, sql):
    assert_same(getattr(X, name)(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(
    "name,sql", [c for c in CASES if c[0] in ("extract_observations", "validate_deliveries", "revision_audit", "late_readings")],
    ids=lambda c: c if isinstance(c, str) else "",
)
def test_matches_reference_sql_dirty(spark, odd_dir, name, sql):
    assert_same(getattr(X, name)(spark, odd_dir), sql, odd_dir)


def _feed(spark, rows):
    return spark.createDataFrame(
        rows,
        "time_index int, cell_id bigint, latitude double, longitude double, temperature double, "
        "issued_at timestamp, source_file string",
    )


def test_current_value_rules(spark):
    t0 = datetime.datetime(2020, 1, 1)
    t1 = datetime.datetime(2020, 2, 1)
    feed = _feed(
        spark,
        [
            (1, 7, 20.0, 80.0, 1.0, t0, "a.nc"),
            (1, 7, 20.0, 80.0, 2.0, t1, "b.nc"),
            (1, 7, 20.0, 80.0, float("nan"), t1, "c.nc"),
            (1, 7, 20.0, 80.0, 2.0, t1, "b.nc"),
            (2, 7, 20.0, 80.0, None, t1, "z.nc"),
            (2, 7, 20.0, 80.0, None, t1, "y.nc"),
        ],
    )
    got = {r.time_index: r for r in readings.current_readings(feed).collect()}
    assert got[1].temperature == 2.0 and got[1].source_file == "b.nc" and got[1].n_rows == 4
    assert got[2].temperature is None and got[2].source_file == "y.nc" and got[2].n_rows == 2


def test_current_value_ignores_file_order(spark):
    t = datetime.datetime(2021, 5, 1)
    rows = [(3, 9, 10.0, 70.0, v, t, f) for v, f in [(1.5, "b"), (1.5, "a"), (None, "c")]]
    a = readings.current_readings(_feed(spark, rows)).collect()
    b = readings.current_readings(_feed(spark, list(reversed(rows))).repartition(3)).collect()
    assert a == b and a[0].source_file == "a"


def test_lag_crosses_season_gap(spark):
    # One cell: late June, 1 July (out of season), then March of the next year.
    dates = ["2000-06-29", "2000-06-30", "2000-07-01", "2001-03-01", "2001-03-02"]
    values = [1.0, 2.0, 9.0, None, 3.0]
    origin = datetime.date(1979, 1, 1)
    axis = spark.createDataFrame(
        [(i, float((datetime.date.fromisoformat(d) - origin).days) + 0.5, "days since 1979-01-01 00:00:00", "standard")
         for i, d in enumerate(dates)],
        "time_index int, time double, units string, calendar string",
    )
    feed = _feed(spark, [(i, 1, 20.0, 80.0, v, datetime.datetime(2002, 1, 1), "f") for i, v in enumerate(values)])
    cells = spark.createDataFrame([(1, 20.0, 80.0, 1.0, 0.9)], "cell_id bigint, latitude double, longitude double, land_mask double, areal_weight double")
    normals = spark.createDataFrame([(m, 1, 20.0, 80.0, 25.0) for m in range(1, 13)], "month int, cell_id bigint, latitude double, longitude double, climatology double")
    out = observations.build_observations(feed, axis, cells, normals).orderBy("date").collect()
    assert [str(r.date) for r in out] == ["2000-06-29", "2000-06-30", "2001-03-01", "2001-03-02"]
    assert [r.temp_anom_prev_day for r in out] == [0.0, 1.0, 2.0, 0.0]
    assert [r.temp_anom_diff_1d for r in out] == [1.0, 1.0, -2.0, 3.0]


def test_land_and_box_edges(spark):
    from canicule.operators.grid import in_box, is_land

    df = spark.createDataFrame(
        [(5.5, 70.0, 0.49), (6.0, 70.0, 0.5), (38.0, 70.0, None), (38.5, 70.0, 1.0)],
        "latitude double, longitude double, land_mask double",
    )
    got = df.select(in_box().alias("b"), is_land().alias("l")).collect()
    assert [r.b for r in got] == [False, True, True, False]
    assert [r.l for r in got] == [False, True, False, True]


def test_run_extraction_writes_partitioned_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "observations")
    report = X.run_extraction(spark, small_dir, out)
    back = spark.read.parquet(out)
    assert report.rows_written == back.count()
    assert report.feed_rows == spark.read.parquet(f"{small_dir}/anomaly_feed.parquet").count()
    assert report.steps_outside_season > 0
    assert "year" in back.columns
    X.run_extraction(spark, small_dir, out)
    assert spark.read.parquet(out).count() == report.rows_written


def test_feed_scan_receives_box_filters(spark, small_dir):
    plan = X.extract_observations(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(latitude,6.0)" in plan
    assert "PushedFilters: [IsNotNull(latitude)" in plan


def test_decoders_handle_units(spark):
    from canicule.functions.timeaxis import cf_dates, day_offset_dates

    df = spark.createDataFrame(
        [(60.0, "days since 2000-01-01"), (36.0, "HOURS since 2000-01-01 12:00:00"), (1.0, "fortnights since 2000-01-01"), (None, "days since 2000-01-01")],
        "time double, units string",
    )
    got = df.select(cf_dates(F.col("time"), F.col("units")).alias("d"), day_offset_dates(F.col("time"), F.col("units")).alias("o")).collect()
    assert str(got[0].d) == "2000-03-01" and str(got[0].o) == "2000-03-01"
    assert str(got[1].d) == "2000-01-03" and str(got[1].o) == "2000-02-06"
    assert got[2].d is None and str(got[2].o) == "2000-01-02"
    assert got[3].d is None and got[3].o is None


def test_time_that_is_no_number_has_no_date(spark):
    from pyspark.sql import functions as F

    from canicule.functions.timeaxis import cf_dates, day_offset_dates

    rows = spark.createDataFrame([(1, float("nan")), (2, float("inf")), (3, None), (4, 1.0)], "id int, time double")
    units = F.lit("days since 2000-01-01")
    found = rows.select("id", cf_dates(F.col("time"), units).cast("string"), day_offset_dates(F.col("time"), units).cast("string"))
    assert sorted(map(tuple, found.collect())) == [(1, None, None), (2, None, None), (3, None, None), (4, "2000-01-02", "2000-01-02")]


def test_revision_audit_leaves_files_and_places_out(spark, small_dir):
    plan = X.revision_audit(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in plan and "latitude" not in plan


def test_delivery_check_deals_rows_before_it_counts_copies(spark, small_dir):
    # counted first, all rows of a task's input would have to fit into its memory
    plan = X.validate_deliveries(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    lowest = max(i for i, line in enumerate(plan) if "HashAggregate" in line and "temperature" in line.split("functions=")[0])
    assert "Exchange hashpartitioning(source_file" in "".join(plan[lowest + 1 : lowest + 3])
