"""Observations on a coarser grid, as area-weighted means over squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.missing import nan_to_null
from canicule.operators.grid import region_land_cells
from canicule.operators.observations import cell_normals, month_medians


def _mean(value: str) -> Column:
    """Mean by area weight; null where the weights add up to 0."""
    total = F.sum("areal_weight")
    return F.when(total != 0, F.sum(F.col("areal_weight") * F.col(value)) / total)


def square_climatology(cells: DataFrame, normals: DataFrame, square: list[Column], months=S.SEASON_MONTHS, **box) -> DataFrame:
    """Each square's normal per month, over all its land cells, whether or not they ever report."""
    by_cell = region_land_cells(cells, **box).select(
        "cell_id", *square, F.coalesce(nan_to_null("areal_weight"), F.lit(1.0)).alias("areal_weight"),
        F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
    )
    repaired = (
        by_cell.join(cell_normals(normals), ["cell_id", "month"], "left")
        .join(F.broadcast(month_medians(cells, normals, **box)), "month", "left")
        .withColumn("climatology", F.coalesce("cell_climatology", "month_median", F.lit(S.DEFAULT_CLIMATOLOGY)))
    )
    return repaired.groupBy("square_latitude", "square_longitude", "month").agg(_mean("climatology").alias("climatology"))


def regrid(obs: DataFrame, cells: DataFrame, normals: DataFrame, degrees: float = 1.0, months=S.SEASON_MONTHS, **box) -> DataFrame:
    """One row per date and square with at least one observation; coordinates are the square's centre.

    Only the anomaly is averaged over the cells that reported. The normal comes from all of
    the square's land cells, so that it doesn't jump when a warm or cold cell falls silent.
    Squares include their lower edges.
    """
    square = [((F.floor(F.col(c) / degrees) + 0.5) * degrees).alias(f"square_{c}") for c in ("latitude", "longitude")]
    means = obs.select("date", "month", *square, "areal_weight", "temperature_anomaly").groupBy(
        "date", "month", "square_latitude", "square_longitude"
    ).agg(F.count(F.lit(1)).alias("cells"), _mean("temperature_anomaly").alias("temperature_anomaly"))
    base = square_climatology(cells, normals, square, months, **box)
    return means.join(base, ["square_latitude", "square_longitude", "month"]).select(
        "date", F.col("square_latitude").alias("latitude"), F.col("square_longitude").alias("longitude"), "cells",
        "temperature_anomaly", "climatology", (F.col("temperature_anomaly") + F.col("climatology")).alias("temperature_celsius"),
    )
