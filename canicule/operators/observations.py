"""The observation table: one clean row per kept (date, land cell) in the box and season.

Plan shape (see ``build_observations``):

1. Scan the feed with the box as pushed-down range filters, and semi-join it
   (broadcast, no shuffle) to the land cells and the in-season time steps, so
   rows that can never be kept are dropped before any exchange.
2. Reduce to the current reading per (time_index, cell) with a partially
   aggregated group-by: the one shuffle of the large table.
3. Attach date, rasters and repaired normals by joins that the planner
   broadcasts after checking their size.
4. One shuffle by cell coordinates for the previous-row anomaly. After step 2 a
   cell has at most one row per time step, so no window partition exceeds the
   time axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.missing import nan_to_null
from canicule.functions.timeaxis import decode_axis
from canicule.operators.grid import in_box, region_land_cells
from canicule.operators.readings import current_readings

OBSERVATION_COLUMNS = (
    "date",
    "year",
    "month",
    "day",
    "day_of_year",
    "latitude",
    "longitude",
    "temperature_anomaly",
    "climatology",
    "temperature_celsius",
    "areal_weight",
    "land_mask",
    "temp_anom_prev_day",
    "temp_anom_diff_1d",
)


def season_steps(time_axis: DataFrame, months=S.SEASON_MONTHS) -> DataFrame:
    """Decoded time steps whose month is in the season."""
    return (
        decode_axis(time_axis)
        .where(F.col("month").isin(*months))
        .select("time_index", "date", "year", "month", "day", "day_of_year")
    )


def month_medians(cells: DataFrame, normals: DataFrame, **box) -> DataFrame:
    """Per month, the median of valid normals over land cells in the box (12 rows at most)."""
    land = region_land_cells(cells, **box).select("cell_id")
    rows = (
        normals.withColumn("climatology", nan_to_null("climatology"))
        .join(land, "cell_id", "left_semi")
        .dropDuplicates(["cell_id", "month"])
    )
    return rows.groupBy("month").agg(F.median("climatology").alias("month_median"))


def cell_normals(normals: DataFrame) -> DataFrame:
    """One valid normal per (cell, month), NaN as missing."""
    return (
        normals.withColumn("climatology", nan_to_null("climatology"))
        .groupBy("cell_id", "month")
        .agg(F.max("climatology").alias("cell_climatology"))
    )


def keep_feed(feed: DataFrame, time_axis: DataFrame, cells: DataFrame, months=S.SEASON_MONTHS, **box) -> DataFrame:
    """Feed rows that can become observations: in the box, on a land cell, at an in-season step.

    The box is applied as range filters that reach the scan; the land and
    season sets are semi-joined (both are small and broadcast after the
    planner checks their size), so nothing else is shuffled.
    """
    land = region_land_cells(cells, **box).select("cell_id")
    steps = season_steps(time_axis, months).select("time_index")
    return feed.where(in_box(**box)).join(land, "cell_id", "left_semi").join(steps, "time_index", "left_semi")


def observations_from_current(
    current: DataFrame,
    time_axis: DataFrame,
    cells: DataFrame,
    normals: DataFrame,
    months=S.SEASON_MONTHS,
    **box,
) -> DataFrame:
    """Observation rows from current readings (time_index, cell_id, temperature) of kept cells and steps."""
    land = region_land_cells(cells, **box).select(
        "cell_id", "latitude", "longitude", "land_mask", "areal_weight"
    )
    steps = season_steps(time_axis, months)
    normals_by_cell = cell_normals(normals)
    medians = F.broadcast(month_medians(cells, normals, **box))
    rows = (
        current.select("time_index", "cell_id", "temperature")
        .join(steps, "time_index")
        .join(land, "cell_id")
        .join(normals_by_cell, ["cell_id", "month"], "left")
        .join(medians, "month", "left")
    )
    anomaly = F.coalesce(F.col("temperature"), F.lit(0.0))
    climatology = F.coalesce(
        F.col("cell_climatology"), F.col("month_median"), F.lit(S.DEFAULT_CLIMATOLOGY)
    )
    rows = rows.select(
        "cell_id",
        "date",
        "year",
        "month",
        "day",
        "day_of_year",
        "latitude",
        "longitude",
        anomaly.alias("temperature_anomaly"),
        climatology.alias("climatology"),
        (anomaly + climatology).alias("temperature_celsius"),
        F.coalesce(nan_to_null("areal_weight"), F.lit(1.0)).alias("areal_weight"),
        "land_mask",
    )
    # Partitioned by coordinates (one-to-one with cell_id) so the label windows
    # downstream, which key on coordinates, reuse this exchange.
    by_cell = Window.partitionBy("latitude", "longitude").orderBy("date")
    prev = F.lag("temperature_anomaly", 1, 0.0).over(by_cell)
    return (
        rows.withColumn("temp_anom_prev_day", prev)
        .withColumn("temp_anom_diff_1d", F.col("temperature_anomaly") - F.col("temp_anom_prev_day"))
        .select(*OBSERVATION_COLUMNS)
    )


def build_observations(
    feed: DataFrame,
    time_axis: DataFrame,
    cells: DataFrame,
    normals: DataFrame,
    months=S.SEASON_MONTHS,
    **box,
) -> DataFrame:
    """The 14-column observation table, one row per kept (date, cell)."""
    kept = keep_feed(feed, time_axis, cells, months, **box)
    current = current_readings(kept)
    return observations_from_current(current, time_axis, cells, normals, months, **box)


def extraction_summary(
    feed: DataFrame,
    time_axis: DataFrame,
    cells: DataFrame,
    observations: DataFrame,
    months=S.SEASON_MONTHS,
    **box,
) -> DataFrame:
    """Per date with a current reading: readings, in-box land readings, rows written and dropped."""
    land = region_land_cells(cells, **box).select("cell_id", F.lit(True).alias("box_land"))
    axis = decode_axis(time_axis).select("time_index", "date", "month")
    current = current_readings(feed).select("time_index", "cell_id")
    per_date = (
        current.join(axis, "time_index")
        .join(land, "cell_id", "left")
        .groupBy("date", "month")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.coalesce(F.col("box_land"), F.lit(False))).alias("in_box_land"),
        )
    )
    written = observations.groupBy("date").agg(F.count(F.lit(1)).alias("written"))
    out = per_date.join(written, "date", "left")
    written_n = F.coalesce(F.col("written"), F.lit(0)).cast("long")
    return out.select(
        "date",
        F.col("month").isin(*months).alias("in_season"),
        F.col("readings").cast("long").alias("readings"),
        F.col("in_box_land").cast("long").alias("in_box_land"),
        written_n.alias("written"),
        (F.col("in_box_land") - written_n).cast("long").alias("dropped"),
    )


def quality_report(observations: DataFrame, months=S.SEASON_MONTHS, **box) -> DataFrame:
    """All checks on the observation table in a single aggregate (one pass, one row)."""
    null_total = sum(
        (F.count_if(F.col(c).isNull()) for c in OBSERVATION_COLUMNS), F.lit(0)
    )
    n = F.count(F.lit(1))
    return observations.agg(
        n.cast("long").alias("n_rows"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.coalesce(F.bool_and(in_box(**box)), F.lit(True)).alias("in_box"),
        F.sort_array(F.collect_set(F.col("month").cast("int"))).alias("months"),
        F.coalesce(F.bool_and(F.col("month").isin(*months)), F.lit(True)).alias("all_in_season"),
        F.min("temperature_celsius").alias("temp_min"),
        F.max("temperature_celsius").alias("temp_max"),
        F.avg("temperature_celsius").alias("temp_mean"),
        F.when(n > 0, F.count("temperature_celsius") / n).alias("temp_valid_share"),
        F.min("temperature_anomaly").alias("anom_min"),
        F.max("temperature_anomaly").alias("anom_max"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        null_total.cast("long").alias("null_values"),
    )


def check_months(observations: DataFrame, months=S.SEASON_MONTHS) -> DataFrame:
    """The sorted months present, those outside the season, and whether all are in it."""
    season = F.array(*[F.lit(m) for m in months])
    present = observations.agg(
        F.sort_array(F.collect_set(F.col("month").cast("int"))).alias("months")
    )
    return present.select(
        "months",
        F.sort_array(F.array_except("months", season)).alias("outside"),
        (F.size(F.array_except("months", season)) == 0).alias("all_in_season"),
    )


def first_rows(df: DataFrame, order_cols, k: int = 5) -> DataFrame:
    """The first k rows in the given order, ranked 1 to k (a top-k, not a full sort)."""
    top = df.orderBy(*order_cols).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
    return ranked.select("rank", *df.columns)
