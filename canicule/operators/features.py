"""Feature tables: standardization, training weights, imputation and calendar repair.

Statistics are fitted on training rows with one aggregate that returns a
single row; that row is broadcast back onto every row, so no statistic ever
travels through the driver and no row is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule import settings as S


def standardize_long(prepared: DataFrame, features=S.LOCAL_FEATURES, key=S.OBSERVATION_KEY) -> DataFrame:
    """One row per input row and feature: raw value and (value - mean) / deviation fitted on train rows.

    Means and population deviations are unweighted; a zero deviation scales to 0.
    """
    train = prepared.where(F.col("split") == "train")
    stats = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features],
    )
    wide = prepared.select(*key, "split", *[F.col(f).cast("double").alias(f) for f in features])
    long = wide.unpivot([*key, "split"], list(features), "feature", "value")
    stat_long = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("sd"))
                    for f in features
                ]
            )
        ).alias("s")
    ).select("s.*")
    joined = long.join(F.broadcast(stat_long), "feature")
    scaled = F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("sd"))
    return joined.select(*key, "split", "feature", "value", scaled.alias("scaled"))


def class_weights(train: DataFrame, label: str = "y_heatwave") -> DataFrame:
    """Balanced class weight n / (2 * n_class) per label value (two rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    total = train.agg(F.count(F.lit(1)).alias("n_all"))
    return counts.crossJoin(total).select(
        label, (F.col("n_all") / (F.lit(2.0) * F.col("n_class"))).alias("class_weight")
    )


def training_weights(train: DataFrame, label: str = "y_heatwave", area: str = "areal_weight") -> DataFrame:
    """Each training row's class weight and weight = area weight x class weight."""
    weights = class_weights(train, label)
    return train.join(F.broadcast(weights), label).withColumn(
        "weight", F.col(area) * F.col("class_weight")
    )


def impute_split_features(rows: DataFrame) -> DataFrame:
    """Fill feature gaps in both splits with training statistics and fixed constants.

    Anomaly and its difference become 0; climatology the training mean of
    valid climatology, else 25; a missing temperature becomes anomaly +
    climatology (after those fills); area weight and land mask the training
    median (two middle values averaged), else 1.
    """
    train = rows.where(F.col("split") == "train")
    stats = train.agg(
        F.avg("climatology").alias("clim_mean"),
        F.median("areal_weight").alias("aw_median"),
        F.median("land_mask").alias("lm_median"),
    )
    out = rows.crossJoin(F.broadcast(stats))
    anomaly = F.coalesce(F.col("temperature_anomaly"), F.lit(0.0))
    clim = F.coalesce(F.col("climatology"), F.col("clim_mean"), F.lit(S.DEFAULT_CLIMATOLOGY))
    return out.select(
        "date",
        "latitude",
        "longitude",
        "split",
        anomaly.alias("temperature_anomaly"),
        F.coalesce(F.col("temperature_celsius"), anomaly + clim).alias("temperature_celsius"),
        clim.alias("climatology"),
        F.coalesce(F.col("temp_anom_diff_1d"), F.lit(0.0)).alias("temp_anom_diff_1d"),
        F.coalesce(F.col("areal_weight"), F.col("aw_median"), F.lit(1.0)).alias("areal_weight"),
        F.coalesce(F.col("land_mask"), F.col("lm_median"), F.lit(1.0)).alias("land_mask"),
    )


def repair_calendar(rows: DataFrame, date_col: str = "date", period: int = 366) -> DataFrame:
    """Recompute day_of_year, month and doy_sin from the date when any value of that column is missing.

    The decision is per column and all-or-nothing, taken from a one-row
    aggregate that is broadcast back.
    """
    flags = rows.agg(
        F.bool_or(F.col("day_of_year").isNull()).alias("fix_doy"),
        F.bool_or(F.col("month").isNull()).alias("fix_month"),
        F.bool_or(F.col("doy_sin").isNull()).alias("fix_sin"),
    )
    d = F.col(date_col)
    out = rows.crossJoin(F.broadcast(flags))
    return out.select(
        *[c for c in rows.columns if c not in ("day_of_year", "month", "doy_sin")],
        F.when(F.col("fix_doy"), F.dayofyear(d)).otherwise(F.col("day_of_year")).cast("int").alias("day_of_year"),
        F.when(F.col("fix_month"), F.month(d)).otherwise(F.col("month")).cast("int").alias("month"),
        F.when(F.col("fix_sin"), F.sin(F.dayofyear(d) * F.lit(2.0 * math.pi / period)))
        .otherwise(F.col("doy_sin"))
        .alias("doy_sin"),
    )
