"""Season coverage, squares of one degree and the choice of a time decoder, on small made-up grids."""

import pytest
from pyspark.sql import functions as F

from canicule.functions.timeaxis import decode_axis
from canicule.operators.coverage import season_coverage
from canicule.operators.observations import build_observations
from canicule.operators.readings import current_readings
from canicule.operators.regrid import regrid
from canicule.plans import extraction
from compare import assert_same

AXIS = "time_index int, time double, units string, calendar string"
CELLS = "cell_id long, latitude double, longitude double, land_mask double, areal_weight double"
NORMALS = "month int, cell_id long, latitude double, longitude double, climatology double"


def axis_of(spark, first_days, length):
    """Steps of ``length`` days from each of the given days after 2001-03-01."""
    days = [first + i for first in first_days for i in range(length)]
    return spark.createDataFrame([(i, d + 0.5, "days since 2001-03-01", "standard") for i, d in enumerate(days)], AXIS)


def feed_of(spark, readings):
    rows = spark.createDataFrame([(t, c, lat, 80.0, v) for t, c, lat, v in readings], "time_index int, cell_id long, latitude double, longitude double, temperature double")
    return rows.withColumns({"issued_at": F.lit("2003-01-01").cast("timestamp"), "source_file": F.lit("a")})


@pytest.mark.parametrize("name,sql", [("season_coverage", extraction.SEASON_COVERAGE_SQL), ("regrid_one_degree", extraction.REGRID_ONE_DEGREE_SQL)])
def test_matches_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(extraction, name)(spark, odd_dir), sql, odd_dir)


def test_gaps_do_not_join_across_seasons_and_silent_cells_have_a_row(spark):
    axis = axis_of(spark, [0, 365], 20)  # 20 days in March of two years
    cells = spark.createDataFrame([(c, 19.0 + c, 80.0, 1.0, 1.0) for c in (1, 2, 3)] + [(4, 24.0, 80.0, 0.0, 1.0)], CELLS)
    # cell 1 misses the last 4 days of the first season and the first 3 of the second, cell 2 the whole second one
    seen = {1: [t for t in range(40) if not 16 <= t < 23], 2: range(20), 3: []}
    feed = feed_of(spark, [(t, c, 19.0 + c, None if t == 5 else 1.0) for c, steps in seen.items() for t in steps])
    rows = {r.cell_id: r for r in season_coverage(current_readings(feed), axis, cells).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [(r.expected, r.present, r.no_value, r.longest_gap, r.labelled) for r in (rows[1], rows[2], rows[3])] == [
        (40, 33, 1, 4, 23), (40, 20, 1, 20, 10), (40, 0, 0, 20, 0)
    ]
    assert (rows[2].exact_lead, rows[2].median_lead, rows[2].max_lead) == (10, 10.0, 10)
    assert rows[1].exact_lead == 6 + 7 and rows[1].max_lead > 300
    assert rows[3].median_lead is None and rows[3].max_lead is None


def test_square_normal_stays_when_a_cell_falls_silent(spark):
    axis = axis_of(spark, [0], 2)
    cells = spark.createDataFrame([(1, 20.0, 80.0, 1.0, 1.0), (2, 20.95, 80.0, 1.0, 3.0), (3, 21.0, 80.0, 1.0, None)], CELLS)
    normals = spark.createDataFrame([(3, 1, 20.0, 80.0, 10.0), (3, 2, 20.95, 80.0, 30.0)], NORMALS)
    feed = feed_of(spark, [(0, 1, 20.0, 1.0), (0, 2, 20.95, 5.0), (1, 1, 20.0, 1.0), (1, 3, 21.0, 2.0)])
    rows = regrid(build_observations(feed, axis, cells, normals), cells, normals).orderBy("date", "latitude").collect()
    assert [(r.latitude, r.longitude, r.cells, r.temperature_anomaly, r.climatology) for r in rows] == [
        (20.5, 80.5, 2, 4.0, 25.0), (20.5, 80.5, 1, 1.0, 25.0), (21.5, 80.5, 1, 2.0, 20.0)
    ]


def test_one_method_serves_a_whole_axis(spark):
    rows = [
        ("a", 0, 1.5, "hours since 2001-03-01 23:00"), ("a", 1, None, "hours since 2001-03-01 23:00"),
        ("b", 0, 1.5, "days since 2001-03-01"), ("b", 1, 2.0, "moments since 2001-03-01"), ("b", 2, float("nan"), "days since 2001-03-01"),
        ("c", 0, 2001.5, "year as a number"), ("c", 1, None, "days since 2001-03-01"), ("c", 2, 1e12, "year as a number"),
    ]
    axes = spark.createDataFrame([(*r, "standard") for r in rows], "axis string, " + AXIS)
    got = [(r.axis, r.method, str(r.date), r.month, r.day_of_year) for r in decode_axis(axes, ("axis",)).orderBy("axis", "time_index").collect()]
    assert got == [
        ("a", "units", "2001-03-02", 3, 61), ("a", "units", "None", None, None),
        ("b", "day_offset", "2001-03-02", 3, 61), ("b", "day_offset", "2001-03-03", 3, 62), ("b", "day_offset", "None", None, None),
        ("c", "decimal_year", "2001-07-01", 7, 183), ("c", "decimal_year", "None", None, None), ("c", "decimal_year", "None", None, None),
    ]


def test_extraction_reads_an_axis_in_unknown_units(spark):
    axis = axis_of(spark, [0], 3)
    cells = spark.createDataFrame([(1, 20.0, 80.0, 1.0, 1.0)], CELLS)
    normals = spark.createDataFrame([], NORMALS)
    feed = feed_of(spark, [(t, 1, 20.0, float(t)) for t in range(3)])
    known = build_observations(feed, axis, cells, normals).collect()
    unknown = build_observations(feed, axis.withColumn("units", F.lit("steps since 2001-03-01")), cells, normals).collect()
    assert len(known) == 3 and sorted(known) == sorted(unknown)
