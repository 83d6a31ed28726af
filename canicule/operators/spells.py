"""Heatwave spells: runs of consecutive days at or above a cell's monthly threshold.

A spell is the usual heatwave unit: at least ``min_days`` consecutive
calendar days on which a cell's temperature reaches its cell-month
percentile threshold. Runs are found with the gaps-and-islands rule: among a
cell's hot days in date order, date minus row number is constant exactly
along a run of consecutive dates. The window is partitioned by cell; after
extraction a cell has at most one row per date, so no window partition
exceeds the time axis, and the hot days are a filtered subset of that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canicule.operators.labels import exceedance_label

CELL = ("latitude", "longitude")


def heatwave_spells(obs: DataFrame, thresholds: DataFrame, min_days: int = 3) -> DataFrame:
    """One row per spell: cell, first and last date, length, peak temperature and mean excess over the threshold."""
    hot = (
        obs.select(*CELL, "month", "date", "temperature_celsius")
        .join(thresholds.select(*CELL, "month", "hw_threshold"), [*CELL, "month"])
        .where(exceedance_label("temperature_celsius", "hw_threshold") == 1)
    )
    run = F.date_sub(F.col("date"), F.row_number().over(Window.partitionBy(*CELL).orderBy("date")))
    spells = hot.withColumn("run", run).groupBy(*CELL, "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.max("temperature_celsius").alias("peak_temperature"),
        F.avg(F.col("temperature_celsius") - F.col("hw_threshold")).alias("mean_excess"),
    )
    return spells.where(F.col("days") >= min_days).drop("run")
