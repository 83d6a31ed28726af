"""How complete each cell's seasons are, and what that does to a horizon counted in rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.operators.grid import region_land_cells
from canicule.operators.observations import season_steps


def season_coverage(
    current: DataFrame, time_axis: DataFrame, cells: DataFrame, months=S.SEASON_MONTHS, steps: int = S.LEAD_STEPS, **box
) -> DataFrame:
    """One row per land cell in the box, also for those that never reported.

    ``current`` has the kept current readings. Every date knows its place in its season, so the
    gap before a row follows from the two rows' places, and no row is made for a missing
    day. Seasons without any row of a cell are looked up in the list of seasons, one entry a year.
    """
    season = Window.partitionBy("year")
    dates = season_steps(time_axis, months).select(
        "time_index", "date", "year", F.dense_rank().over(season.orderBy("date")).alias("place")
    ).withColumn("days", F.max("place").over(season))
    seasons = dates.groupBy("year").agg(F.max("days").alias("days")).agg(
        F.collect_list(F.struct("year", "days")).alias("seasons"), F.coalesce(F.sum("days"), F.lit(0)).alias("expected")
    )

    by_date = Window.partitionBy("cell_id").orderBy("date")
    same_year = lambda other: F.coalesce(other("year").over(by_date) == F.col("year"), F.lit(False))
    rows = current.select("time_index", "cell_id", "temperature").join(dates, "time_index").select(
        "cell_id", "year", F.col("temperature").isNull().alias("no_value"),
        F.datediff(F.lead("date", steps).over(by_date), "date").alias("lead"),
        (F.col("place") - 1 - F.when(same_year(F.lag), F.lag("place").over(by_date)).otherwise(0)).alias("before"),
        F.when(same_year(F.lead), 0).otherwise(F.col("days") - F.col("place")).alias("after"),
    )
    per_cell = rows.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if("no_value").alias("no_value"),
        F.greatest(F.max("before"), F.max("after")).alias("gap"),
        F.collect_set("year").alias("years"),
        F.count("lead").alias("labelled"),
        F.count_if(F.col("lead") == steps).alias("exact_lead"),
        F.median("lead").alias("median_lead"),
        F.max("lead").alias("max_lead"),
    )
    land = region_land_cells(cells, **box).select("cell_id", "latitude", "longitude")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    silent = F.filter("seasons", lambda s: ~F.array_contains(F.coalesce("years", F.array().cast("array<int>")), s["year"]))
    return land.join(per_cell, "cell_id", "left").crossJoin(F.broadcast(seasons)).select(
        "cell_id", "latitude", "longitude", count("expected"), count("present"), count("no_value"),
        F.greatest(F.lit(0), "gap", F.array_max(F.transform(silent, lambda s: s["days"]))).cast("int").alias("longest_gap"),
        count("labelled"), count("exact_lead"), "median_lead", "max_lead",
    )
