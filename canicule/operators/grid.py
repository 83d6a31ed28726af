"""Operators on the static grid: region, land, climatology repair, summaries, slabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.missing import nan_to_null


def in_box(
    lat: Column | str = "latitude",
    lon: Column | str = "longitude",
    lat_min: float = S.LAT_MIN,
    lat_max: float = S.LAT_MAX,
    lon_min: float = S.LON_MIN,
    lon_max: float = S.LON_MAX,
) -> Column:
    """True inside the study box, ends included. Written as plain range
    comparisons so Parquet scans receive them as pushed filters."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return (lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max)


def is_land(mask: Column | str = "land_mask", threshold: float = S.LAND_THRESHOLD) -> Column:
    """Land when the mask is at least the threshold; a missing mask is ocean."""
    mask = F.col(mask) if isinstance(mask, str) else mask
    return F.coalesce(mask >= threshold, F.lit(False))


def unique_cells(cells: DataFrame) -> DataFrame:
    """One row per cell_id (the first by coordinates if a delivery repeats a cell)."""
    first = F.min(
        F.struct("latitude", "longitude", "land_mask", "areal_weight")
    ).alias("c")
    return cells.groupBy("cell_id").agg(first).select("cell_id", "c.*")


def region_land_cells(cells: DataFrame, **box) -> DataFrame:
    """Cells in the study box whose mask marks land."""
    return unique_cells(cells).where(in_box(**box) & is_land())


def fill_climatology(cells: DataFrame, normals: DataFrame, **box) -> DataFrame:
    """Monthly normals of land cells in the box, with gaps repaired.

    A missing (null or NaN) normal becomes the median of that month's valid
    normals over the same land cells, or 25 when the month has none. Ocean
    cells and cells outside the box are not returned. The per-month medians
    are a 12-row aggregate; the repair joins them back without a shuffle of
    the normals.
    """
    land = region_land_cells(cells, **box).select("cell_id")
    rows = (
        normals.withColumn("climatology", nan_to_null("climatology"))
        .join(land, "cell_id", "left_semi")
        .dropDuplicates(["cell_id", "month"])
    )
    medians = rows.groupBy("month").agg(F.median("climatology").alias("month_median"))
    filled = rows.join(F.broadcast(medians), "month", "left")
    value = F.coalesce(
        F.col("climatology"), F.col("month_median"), F.lit(S.DEFAULT_CLIMATOLOGY)
    )
    return filled.select(
        F.col("month").cast("int").alias("month"),
        "cell_id",
        "latitude",
        "longitude",
        value.alias("climatology"),
        F.col("climatology").isNull().alias("filled"),
    )


def grid_summary(cells: DataFrame, **box) -> DataFrame:
    """Axis sizes and ranges, cell and land-cell counts, for all cells and the box."""

    def summary(df: DataFrame, scope: str) -> DataFrame:
        return df.agg(
            F.lit(scope).alias("scope"),
            F.count_distinct("latitude").cast("long").alias("n_lat"),
            F.count_distinct("longitude").cast("long").alias("n_lon"),
            F.min("latitude").alias("lat_min"),
            F.max("latitude").alias("lat_max"),
            F.min("longitude").alias("lon_min"),
            F.max("longitude").alias("lon_max"),
            F.count(F.lit(1)).cast("long").alias("n_cells"),
            F.count_if(is_land()).cast("long").alias("n_land"),
        )

    return summary(cells, "all").unionByName(summary(cells.where(in_box(**box)), "box"))


def flatten_slabs(slabs: DataFrame) -> DataFrame:
    """One row per element of 2-D slabs, latitude-major, with its coordinates.

    Input columns: time_index, latitude ARRAY<DOUBLE>, longitude ARRAY<DOUBLE>,
    temperature ARRAY<ARRAY<DOUBLE>> (rows follow latitude). Two posexplodes
    pair each element with its axis values; NaN and the fill value become NULL.
    """
    from canicule.functions.missing import clean_measure

    rows = slabs.select(
        "time_index",
        "latitude",
        "longitude",
        F.posexplode("temperature").alias("i", "row"),
    )
    cells = rows.select(
        "time_index",
        F.element_at("latitude", F.col("i") + 1).alias("lat"),
        "longitude",
        F.posexplode("row").alias("j", "temperature"),
    )
    return cells.select(
        "time_index",
        F.col("lat").alias("latitude"),
        F.element_at("longitude", F.col("j") + 1).alias("longitude"),
        clean_measure("temperature").alias("temperature"),
    )
