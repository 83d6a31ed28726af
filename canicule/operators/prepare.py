"""The two preparation profiles and the tables derived from labelled rows.

``local`` (the classifiers): period-366 day-of-year cycle, a threshold per cell
and month, a label ten rows ahead, a chronological split by distinct dates.

``pooled`` (the forecaster): period-365 cycle, a threshold per month over all
cells, the same look-ahead, an exact-size random split by a seeded hash.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.cyclical import add_day_of_year_cycle
from canicule.operators.labels import exceedance_label, future_value_column
from canicule.operators.splits import chronological_split, random_split
from canicule.operators.thresholds import (
    cell_month_threshold_column,
    cell_month_thresholds,
    month_thresholds,
)

PREPARED_COLUMNS = (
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
    "doy_sin",
    "doy_cos",
    "hw_threshold",
    "future_temp_c",
    "y_heatwave",
    "split",
)


def require_columns(df: DataFrame, required=S.REQUIRED_COLUMNS) -> DataFrame:
    """Fail while planning if a required column is absent, naming the missing ones sorted."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def label_local(obs: DataFrame, steps: int = S.LEAD_STEPS, q: float = S.PERCENTILE) -> DataFrame:
    """Cycle features, cell-month threshold over all rows, future value and label; unlabelled rows dropped.

    The lead window (by cell, ordered by date) and the percentile window (by
    cell and month) share one partitioning, so this adds no exchange beyond
    the one by cell.
    """
    require_columns(obs)
    rows = add_day_of_year_cycle(obs, 366)
    rows = rows.withColumn("future_temp_c", future_value_column(steps=steps))
    rows = rows.withColumn("hw_threshold", cell_month_threshold_column(q))
    rows = rows.where(F.col("future_temp_c").isNotNull())
    return rows.withColumn("y_heatwave", exceedance_label("future_temp_c", "hw_threshold"))


def prepare_local(obs: DataFrame, steps: int = S.LEAD_STEPS, q: float = S.PERCENTILE) -> DataFrame:
    """Labelled rows with the chronological split, in the prepared column order.

    The labelled rows feed both the split cutoff (their distinct dates) and
    the output, so they are persisted once rather than computed twice.
    """
    labelled = label_local(obs, steps, q).persist(StorageLevel.MEMORY_AND_DISK)
    return chronological_split(labelled).select(*PREPARED_COLUMNS)


def prepare_local_trainfit(obs: DataFrame, steps: int = S.LEAD_STEPS, q: float = S.PERCENTILE) -> DataFrame:
    """As ``prepare_local`` but thresholds are fitted on training rows only.

    Rows whose cell and month have no training row get no threshold and are dropped.
    """
    require_columns(obs)
    rows = add_day_of_year_cycle(obs, 366)
    rows = rows.withColumn("future_temp_c", future_value_column(steps=steps))
    rows = rows.where(F.col("future_temp_c").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = chronological_split(rows)
    thresholds = cell_month_thresholds(rows.where(F.col("split") == "train"), q).select(
        "latitude", "longitude", "month", "hw_threshold"
    )
    labelled = rows.join(thresholds, ["latitude", "longitude", "month"], "inner")
    return labelled.withColumn(
        "y_heatwave", exceedance_label("future_temp_c", "hw_threshold")
    ).select(*PREPARED_COLUMNS)


def prepare_pooled(
    spark: SparkSession, obs: DataFrame, steps: int = S.LEAD_STEPS, q: float = S.PERCENTILE, seed: int = S.SEED
) -> DataFrame:
    """Month-wide thresholds, look-ahead label, exact 80/20 random split; features nulls as 0."""
    rows = add_day_of_year_cycle(obs, 365)
    thresholds = month_thresholds(spark, rows, q).select("month", "hw_threshold")
    rows = rows.join(F.broadcast(thresholds), "month", "left")
    rows = rows.withColumn("future_temp_c", future_value_column(steps=steps))
    rows = rows.where(F.col("future_temp_c").isNotNull())
    rows = rows.withColumn("y_heatwave", exceedance_label("future_temp_c", "hw_threshold"))
    present = [c for c in S.POOLED_FEATURES if c in rows.columns]
    rows = rows.fillna(0, subset=present)
    return random_split(rows, list(S.OBSERVATION_KEY), seed=seed).select(*PREPARED_COLUMNS)


def class_balance(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("y_heatwave") == 1).cast("long").alias("positives"),
    ).withColumn("share", F.col("positives") / F.col("n"))


def cell_month_exceedance_rate(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("latitude", "longitude", F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("y_heatwave") == 1).cast("long").alias("positives"),
        F.avg("hw_threshold").alias("mean_threshold"),
    ).select(
        "latitude", "longitude", "month", "n", "positives",
        (F.col("positives") / F.col("n")).alias("rate"), "mean_threshold",
    )


def regional_exceedance_daily(obs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per date: rows, rows at or above their cell-month threshold, and their area-weighted share."""
    rows = obs.join(
        thresholds.select("latitude", "longitude", "month", "hw_threshold"),
        ["latitude", "longitude", "month"],
        "left",
    )
    hot = exceedance_label("temperature_celsius", "hw_threshold") == 1
    per_date = rows.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.count_if(hot).cast("long").alias("hot_cells"),
        F.sum(F.when(hot, F.col("areal_weight")).otherwise(0.0)).alias("hot_w"),
        F.sum("areal_weight").alias("all_w"),
    )
    return per_date.select(
        "date", "cells", "hot_cells",
        F.when(F.col("all_w") != 0, F.col("hot_w") / F.col("all_w")).alias("hot_area_share"),
    )
