"""Extraction jobs: gridded inputs in a folder -> observation table and its reports.

Each public function takes (spark, data_dir) and returns a DataFrame. The
SQL constants beside them state the same results in DuckDB over the same
tables (registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.timeaxis import decode_axis
from canicule.functions.timeaxis import decode_day_offset as _decode_day_offset
from canicule.functions.timeaxis import decode_time_axis as _decode_time_axis
from canicule.operators import coverage, grid, observations, readings, regrid
from canicule.session import scratch_path
from canicule.sources.tables import (
    GridInputs,
    read_feed,
    read_feed_files,
    read_grid_cells,
    read_monthly_normals,
    read_time_axis,
)
from canicule.streaming.stored import current_values, merge_deliveries


def observation_table(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    g = GridInputs.load(spark, data_dir)
    return observations.build_observations(g.feed, g.time_axis, g.cells, g.normals, **kwargs)


def extract_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean 14-column observation table for the study box and season."""
    return observation_table(spark, data_dir)


@dataclass(frozen=True)
class ExtractionReport:
    feed_rows: int
    steps_outside_season: int
    rows_written: int
    output: str


def run_extraction(spark: SparkSession, data_dir: str, output_dir: str) -> ExtractionReport:
    """Write the observation table partitioned by year, replacing earlier output.

    Feed rows are counted in a scan of their own that reads no column: a counter on
    the extraction's scan would keep the box filters from reaching it.
    """
    from pyspark.sql import Observation

    g = GridInputs.load(spark, data_dir)
    obs = observations.build_observations(g.feed, g.time_axis, g.cells, g.normals)
    written = Observation("written")
    obs = obs.observe(written, F.count(F.lit(1)).alias("rows"))
    (
        obs.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year")
        .parquet(output_dir)
    )
    outside = decode_axis(g.time_axis).where(~F.col("month").isin(*S.SEASON_MONTHS)).count()
    return ExtractionReport(
        feed_rows=g.feed.count(),
        steps_outside_season=int(outside),
        rows_written=int(written.get.get("rows", 0)),
        output=output_dir,
    )


def upsert_current_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed merged into a fresh stored table: newest issue wins per (time_index, cell_id); n_rows counts every row."""
    return merge_feed(spark, data_dir, scratch_path(spark, "current-values"))


def merge_feed(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Merge the feed's deliveries into the stored current-value table and return it; known deliveries change nothing."""
    merge_deliveries(read_feed(spark, data_dir), table_dir)
    stored = current_values(spark, table_dir)
    return readings.current_readings(read_feed(spark, data_dir)) if stored is None else stored


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table that ``run_extraction`` wrote to the folder."""
    return spark.read.parquet(folder).select(*observations.OBSERVATION_COLUMNS)


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per land cell of the box: how complete its seasons are, and how far ahead the ten-row horizon really looks."""
    g = GridInputs.load(spark, data_dir)
    current = readings.current_readings(observations.keep_feed(g.feed, g.time_axis, g.cells))
    return coverage.season_coverage(current, g.time_axis, g.cells)


def regrid_one_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations as area-weighted means over squares of one degree."""
    g = GridInputs.load(spark, data_dir)
    obs = observations.build_observations(g.feed, g.time_axis, g.cells, g.normals)
    return regrid.regrid(obs, g.cells, g.normals)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.validate_deliveries(read_feed(spark, data_dir), read_feed_files(spark, data_dir))


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.revision_audit(read_feed(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.late_readings(read_feed(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.null_profile(read_feed(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.quality_report(observation_table(spark, data_dir))


def check_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.check_months(observation_table(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return observations.first_rows(
        observation_table(spark, data_dir), ["date", "latitude", "longitude"], k
    )


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    g = GridInputs.load(spark, data_dir)
    obs = observations.build_observations(g.feed, g.time_axis, g.cells, g.normals)
    return observations.extraction_summary(g.feed, g.time_axis, g.cells, obs)


def grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.grid_summary(read_grid_cells(spark, data_dir))


def fill_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.fill_climatology(read_grid_cells(spark, data_dir), read_monthly_normals(spark, data_dir))


def decode_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode_time_axis(read_time_axis(spark, data_dir))


def decode_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode_day_offset(read_time_axis(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

CLEAN_FEED_CTE = """
feed AS (
  SELECT time_index, cell_id, latitude, longitude,
         CASE WHEN isnan(temperature) OR temperature = 9.969209968386869e36 THEN NULL
              ELSE temperature END AS temperature,
         issued_at, source_file
  FROM anomaly_feed)"""

CURRENT_CTE = (
    CLEAN_FEED_CTE
    + """,
cur AS (
  SELECT time_index, cell_id, latitude, longitude, temperature, issued_at, source_file, n_rows
  FROM (
    SELECT *, row_number() OVER (PARTITION BY time_index, cell_id
                                 ORDER BY issued_at DESC, temperature DESC NULLS LAST, source_file) AS rn,
              count(*) OVER (PARTITION BY time_index, cell_id) AS n_rows
    FROM feed) t
  WHERE rn = 1)"""
)

OBSERVATIONS_CTE = (
    CURRENT_CTE
    + """,
axis AS (
  SELECT time_index, CAST(DATE '1979-01-01' + CAST(floor(time) AS INTEGER) AS DATE) AS date
  FROM time_axis),
land AS (
  SELECT cell_id, latitude, longitude, land_mask, areal_weight FROM grid_cells
  WHERE latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98 AND land_mask >= 0.5),
norm AS (
  SELECT cell_id, month, CASE WHEN isnan(climatology) THEN NULL ELSE climatology END AS clim
  FROM monthly_normals),
med AS (
  SELECT month, median(clim) AS med FROM norm
  WHERE cell_id IN (SELECT cell_id FROM land) GROUP BY month),
obs0 AS (
  SELECT c.cell_id, a.date, l.latitude, l.longitude, l.land_mask,
         coalesce(CASE WHEN isnan(l.areal_weight) THEN NULL ELSE l.areal_weight END, 1.0) AS areal_weight,
         coalesce(c.temperature, 0.0) AS temperature_anomaly,
         coalesce(n.clim, m.med, 25.0) AS climatology
  FROM cur c
  JOIN axis a ON a.time_index = c.time_index
  JOIN land l ON l.cell_id = c.cell_id
  LEFT JOIN norm n ON n.cell_id = c.cell_id AND n.month = month(a.date)
  LEFT JOIN med m ON m.month = month(a.date)
  WHERE month(a.date) BETWEEN 3 AND 6),
obs AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
         latitude, longitude, temperature_anomaly, climatology,
         temperature_anomaly + climatology AS temperature_celsius, areal_weight, land_mask,
         coalesce(lag(temperature_anomaly) OVER (PARTITION BY cell_id ORDER BY date), 0.0) AS temp_anom_prev_day,
         temperature_anomaly
           - coalesce(lag(temperature_anomaly) OVER (PARTITION BY cell_id ORDER BY date), 0.0) AS temp_anom_diff_1d
  FROM obs0)"""
)

EXTRACT_OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTE + "\nSELECT * FROM obs"

UPSERT_CURRENT_ANOMALIES_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM cur"

VALIDATE_DELIVERIES_SQL = """
WITH names AS (
  SELECT file_name FROM feed_files UNION SELECT source_file FROM anomaly_feed),
listing AS (
  SELECT file_name, count(*) AS listings, min(first_time_index) AS lo, max(last_time_index) AS hi
  FROM feed_files GROUP BY file_name),
stats AS (
  SELECT f.source_file,
         count(*) AS rows,
         count(*) FILTER (WHERE f.temperature IS NULL OR isnan(f.temperature)
                          OR f.temperature = 9.969209968386869e36) AS missing_values,
         count(*) FILTER (WHERE l.file_name IS NOT NULL AND NOT (f.time_index BETWEEN l.lo AND l.hi)) AS oor
  FROM anomaly_feed f LEFT JOIN listing l ON l.file_name = f.source_file
  GROUP BY f.source_file),
dist AS (
  SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM anomaly_feed) GROUP BY source_file)
SELECT n.file_name,
       CAST(coalesce(l.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(s.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(s.rows, 0) - coalesce(d.n_distinct, 0) AS BIGINT) AS repeated_rows,
       CAST(CASE WHEN l.file_name IS NULL THEN NULL ELSE coalesce(s.oor, 0) END AS BIGINT) AS out_of_range,
       CAST(coalesce(s.missing_values, 0) AS BIGINT) AS missing_values,
       CASE WHEN coalesce(l.listings, 0) > 0 AND coalesce(s.rows, 0) = 0 THEN 'missing'
            WHEN coalesce(s.rows, 0) > 0 AND coalesce(l.listings, 0) = 0 THEN 'unlisted'
            WHEN l.listings > 1 THEN 'relisted'
            ELSE 'ok' END AS status
FROM names n
LEFT JOIN listing l ON l.file_name = n.file_name
LEFT JOIN stats s ON s.source_file = n.file_name
LEFT JOIN dist d ON d.source_file = n.file_name
"""

REVISION_AUDIT_SQL = (
    "WITH "
    + CLEAN_FEED_CTE
    + """,
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY time_index, cell_id
                            ORDER BY issued_at ASC, temperature DESC NULLS LAST, source_file) AS first_rn,
         row_number() OVER (PARTITION BY time_index, cell_id
                            ORDER BY issued_at DESC, temperature DESC NULLS LAST, source_file) AS last_rn
  FROM feed),
grp AS (
  SELECT time_index, cell_id,
         count(DISTINCT temperature) + max(CASE WHEN temperature IS NULL THEN 1 ELSE 0 END) AS n_values,
         count(DISTINCT issued_at) AS issues,
         max(CASE WHEN first_rn = 1 THEN temperature END) AS first_temperature,
         max(CASE WHEN last_rn = 1 THEN temperature END) AS current_temperature
  FROM ranked GROUP BY time_index, cell_id)
SELECT time_index, cell_id, first_temperature, current_temperature, CAST(issues AS BIGINT) AS issues,
       current_temperature - first_temperature AS change
FROM grp WHERE n_values > 1
"""
)

LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT cell_id, time_index, issued_at, source_file FROM anomaly_feed),
w AS (
  SELECT *, max(time_index) OVER (PARTITION BY cell_id ORDER BY issued_at, source_file, time_index
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM r)
SELECT time_index, cell_id, issued_at, source_file, CAST(newest_before AS INTEGER) AS newest_before
FROM w WHERE newest_before >= time_index
"""

NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE time_index IS NULL) AS time_index,
         count(*) FILTER (WHERE cell_id IS NULL) AS cell_id,
         count(*) FILTER (WHERE latitude IS NULL) AS latitude,
         count(*) FILTER (WHERE longitude IS NULL) AS longitude,
         count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)
                          OR temperature = 9.969209968386869e36) AS temperature,
         count(*) FILTER (WHERE issued_at IS NULL) AS issued_at,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file
  FROM anomaly_feed)
SELECT "column", CAST(n_missing AS BIGINT) AS n_missing,
       CASE WHEN n > 0 THEN 100.0 * n_missing / n ELSE 0.0 END AS pct_missing
FROM (UNPIVOT c ON time_index, cell_id, latitude, longitude, temperature, issued_at, source_file
      INTO NAME "column" VALUE n_missing)
"""

QUALITY_REPORT_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max,
       coalesce(bool_and(latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98), true) AS in_box,
       coalesce(list_sort(list_distinct(list(month))), []) AS months,
       coalesce(bool_and(month BETWEEN 3 AND 6), true) AS all_in_season,
       min(temperature_celsius) AS temp_min, max(temperature_celsius) AS temp_max,
       avg(temperature_celsius) AS temp_mean,
       CASE WHEN count(*) > 0 THEN count(temperature_celsius) / count(*) END AS temp_valid_share,
       min(temperature_anomaly) AS anom_min, max(temperature_anomaly) AS anom_max,
       min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) * 14 - (count(date) + count(year) + count(month) + count(day) + count(day_of_year)
            + count(latitude) + count(longitude) + count(temperature_anomaly) + count(climatology)
            + count(temperature_celsius) + count(areal_weight) + count(land_mask)
            + count(temp_anom_prev_day) + count(temp_anom_diff_1d)) AS BIGINT) AS null_values
FROM obs
"""
)

CHECK_MONTHS_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
m AS (SELECT coalesce(list_sort(list_distinct(list(month))), []) AS months FROM obs)
SELECT months,
       list_sort(list_filter(months, lambda x: x NOT IN (3, 4, 5, 6))) AS outside,
       len(list_filter(months, lambda x: x NOT IN (3, 4, 5, 6))) = 0 AS all_in_season
FROM m
"""
)

FIRST_ROWS_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY date, latitude, longitude) AS INTEGER) AS rank, *
FROM obs ORDER BY date, latitude, longitude LIMIT 5
"""
)

EXTRACTION_SUMMARY_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
all_axis AS (
  SELECT time_index, CAST(DATE '1979-01-01' + CAST(floor(time) AS INTEGER) AS DATE) AS date FROM time_axis),
per_date AS (
  SELECT a.date, count(*) AS readings, count(l.cell_id) AS in_box_land
  FROM cur c JOIN all_axis a ON a.time_index = c.time_index
  LEFT JOIN land l ON l.cell_id = c.cell_id
  GROUP BY a.date),
written AS (SELECT date, count(*) AS written FROM obs GROUP BY date)
SELECT p.date, month(p.date) BETWEEN 3 AND 6 AS in_season,
       CAST(p.readings AS BIGINT) AS readings, CAST(p.in_box_land AS BIGINT) AS in_box_land,
       CAST(coalesce(w.written, 0) AS BIGINT) AS written,
       CAST(p.in_box_land - coalesce(w.written, 0) AS BIGINT) AS dropped
FROM per_date p LEFT JOIN written w ON w.date = p.date
"""
)

GRID_SUMMARY_SQL = """
SELECT 'all' AS scope, CAST(count(DISTINCT latitude) AS BIGINT) AS n_lat,
       CAST(count(DISTINCT longitude) AS BIGINT) AS n_lon,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
       CAST(count(*) AS BIGINT) AS n_cells, CAST(count(*) FILTER (WHERE land_mask >= 0.5) AS BIGINT) AS n_land
FROM grid_cells
UNION ALL
SELECT 'box', CAST(count(DISTINCT latitude) AS BIGINT), CAST(count(DISTINCT longitude) AS BIGINT),
       min(latitude), max(latitude), min(longitude), max(longitude),
       CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE land_mask >= 0.5) AS BIGINT)
FROM grid_cells WHERE latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98
"""

FILL_CLIMATOLOGY_SQL = """
WITH land AS (
  SELECT cell_id FROM grid_cells
  WHERE latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98 AND land_mask >= 0.5),
rows AS (
  SELECT CAST(month AS INTEGER) AS month, cell_id, latitude, longitude,
         CASE WHEN isnan(climatology) THEN NULL ELSE climatology END AS clim
  FROM monthly_normals WHERE cell_id IN (SELECT cell_id FROM land)),
med AS (SELECT month, median(clim) AS med FROM rows GROUP BY month)
SELECT r.month, r.cell_id, r.latitude, r.longitude, coalesce(r.clim, m.med, 25.0) AS climatology,
       r.clim IS NULL AS filled
FROM rows r LEFT JOIN med m USING (month)
"""

DECODE_TIME_AXIS_SQL = """
WITH d AS (
  SELECT time_index,
         CAST(TIMESTAMP '1979-01-01 00:00:00' + to_microseconds(CAST(round(time * 86400000000) AS BIGINT)) AS DATE) AS date
  FROM time_axis)
SELECT time_index, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       strftime(date, '%Y-%m-%d') AS iso_date
FROM d
"""

DECODE_DAY_OFFSET_SQL = """
SELECT time_index, CAST(DATE '1979-01-01' + CAST(floor(time) AS INTEGER) AS DATE) AS date FROM time_axis
"""

SEASON_COVERAGE_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS place FROM (SELECT DISTINCT date FROM axis) x
  WHERE month(date) BETWEEN 3 AND 6),
grid AS (
  SELECT l.cell_id, d.date, d.place, o.cell_id IS NULL AS silent
  FROM land l CROSS JOIN days d LEFT JOIN (SELECT DISTINCT cell_id, date FROM obs0) o
    ON o.cell_id = l.cell_id AND o.date = d.date),
gaps AS (
  SELECT cell_id, count(*) AS days
  FROM (SELECT *, place - row_number() OVER (PARTITION BY cell_id, year(date) ORDER BY date) AS run FROM grid WHERE silent) s
  GROUP BY cell_id, year(date), run),
ahead AS (
  SELECT cell_id, lead(date, 10) OVER (PARTITION BY cell_id ORDER BY date) - date AS days FROM obs0),
leads AS (
  SELECT cell_id, count(*) AS present, count(days) AS labelled, count(*) FILTER (WHERE days = 10) AS exact_lead,
         median(days) AS median_lead, max(days) AS max_lead
  FROM ahead GROUP BY cell_id),
missing AS (
  SELECT c.cell_id, count(*) AS no_value
  FROM cur c JOIN axis a ON a.time_index = c.time_index
  WHERE c.temperature IS NULL AND month(a.date) BETWEEN 3 AND 6 GROUP BY c.cell_id)
SELECT l.cell_id, l.latitude, l.longitude, (SELECT count(*) FROM days) AS expected,
       coalesce(s.present, 0) AS present, coalesce(m.no_value, 0) AS no_value,
       CAST(coalesce((SELECT max(g.days) FROM gaps g WHERE g.cell_id = l.cell_id), 0) AS INTEGER) AS longest_gap,
       coalesce(s.labelled, 0) AS labelled, coalesce(s.exact_lead, 0) AS exact_lead,
       CAST(s.median_lead AS DOUBLE) AS median_lead, CAST(s.max_lead AS INTEGER) AS max_lead
FROM land l LEFT JOIN leads s ON s.cell_id = l.cell_id LEFT JOIN missing m ON m.cell_id = l.cell_id
"""
)

REGRID_ONE_DEGREE_SQL = (
    "WITH "
    + OBSERVATIONS_CTE
    + """,
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(3, 7)),
base AS (
  SELECT floor(l.latitude) + 0.5 AS lat, floor(l.longitude) + 0.5 AS lon, d.month,
         coalesce(n.clim, m.med, 25.0) AS clim,
         coalesce(CASE WHEN isnan(l.areal_weight) THEN NULL ELSE l.areal_weight END, 1.0) AS w
  FROM land l CROSS JOIN months d
  LEFT JOIN (SELECT DISTINCT * FROM norm) n ON n.cell_id = l.cell_id AND n.month = d.month
  LEFT JOIN med m ON m.month = d.month),
squares AS (
  SELECT lat, lon, month, CASE WHEN sum(w) <> 0 THEN sum(w * clim) / sum(w) END AS climatology
  FROM base GROUP BY lat, lon, month),
means AS (
  SELECT date, month, floor(latitude) + 0.5 AS lat, floor(longitude) + 0.5 AS lon, count(*) AS cells,
         CASE WHEN sum(areal_weight) <> 0 THEN sum(areal_weight * temperature_anomaly) / sum(areal_weight) END AS anomaly
  FROM obs GROUP BY ALL)
SELECT a.date, a.lat AS latitude, a.lon AS longitude, a.cells, a.anomaly AS temperature_anomaly, s.climatology,
       a.anomaly + s.climatology AS temperature_celsius
FROM means a JOIN squares s ON s.lat = a.lat AND s.lon = a.lon AND s.month = a.month
"""
)
