"""Heatwave thresholds: percentiles of temperature per cell and month, per month, or overall.

Two exact strategies:

* small groups (cell x month: a few hundred rows each) use Spark's exact
  ``percentile`` aggregate, or its window form when the threshold is attached
  to the same rows, which reuses the partitioning by cell;
* pooled groups (a month over all cells, or the whole table) are too large to
  hold in one task, so ``pooled_percentile`` first counts rows per distinct
  value with a partial aggregate and then walks the cumulative counts of the
  (much smaller) distinct-value table to find the two order statistics.

Both interpolate linearly at rank q * (n - 1), in Spark's arithmetic form
``(hi - h) * v_lo + (h - lo) * v_hi``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicule import settings as S

CELL = ("latitude", "longitude")


def cell_month_thresholds(obs: DataFrame, q: float = S.PERCENTILE, value: str = "temperature_celsius") -> DataFrame:
    """One row per (cell, month): the q-th percentile of non-null values, else of climatology."""
    return obs.groupBy(*CELL, "month").agg(
        F.coalesce(
            F.percentile(value, q),
            F.percentile("climatology", q),
        ).alias("hw_threshold"),
        F.count(F.lit(1)).cast("long").alias("n"),
    ).select(*CELL, F.col("month").cast("int").alias("month"), "hw_threshold", "n")


def cell_month_threshold_column(q: float = S.PERCENTILE, value: str = "temperature_celsius"):
    """The same threshold as a window expression over the rows' own (cell, month) group."""
    w = Window.partitionBy(*CELL, "month")
    return F.coalesce(F.percentile(value, q).over(w), F.percentile("climatology", q).over(w))


def thresholds_before(obs: DataFrame, years: list[int], q: float = S.PERCENTILE, value: str = "temperature_celsius") -> DataFrame:
    """Per cell, month and given year: the q-th percentile of all values of earlier years, where there are any.

    Every year gets an empty marker row, and a window's frame grows up to it. Spark keeps one
    table of value counts per cell and month for this and adds each year's values once, so
    all years take one pass over the observations.
    """
    markers = obs.select(*CELL, "month").distinct().withColumn("year", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")))
    rows = obs.select(*CELL, "month", "year", value, F.lit(False).alias("marker")).unionByName(
        markers.withColumns({value: F.lit(None).cast("double"), "marker": F.lit(True)})
    )
    earlier = Window.partitionBy(*CELL, "month").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("hw_threshold", F.percentile(value, q).over(earlier))
    return found.where(F.col("marker") & F.col("hw_threshold").isNotNull()).select(*CELL, "month", "year", "hw_threshold")


def pooled_percentile(df: DataFrame, keys: list[str], value: str, q: float) -> DataFrame:
    """Exact q-th percentile of ``value`` per key group, for groups of any size.

    Returns keys + (hw_threshold, n) for groups with at least one non-null value.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    cum = counts.withColumn(
        "cum", F.sum("c").over(by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("n", F.sum("c").over(by_key))
    h = F.lit(q) * (F.col("n") - 1)
    lo = F.floor(h)
    hi = F.ceil(h)
    start = F.col("cum") - F.col("c")
    ranked = cum.withColumn("h", h).withColumn("lo", lo).withColumn("hi", hi)
    holds_lo = (start <= F.col("lo")) & (F.col("lo") < F.col("cum"))
    holds_hi = (start <= F.col("hi")) & (F.col("hi") < F.col("cum"))
    picked = ranked.where(holds_lo | holds_hi).groupBy(*keys).agg(
        F.max(F.when(holds_lo, v)).alias("v_lo"),
        F.max(F.when(holds_hi, v)).alias("v_hi"),
        F.first("h").alias("h"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.first("n").alias("n"),
    )
    interp = F.when(
        (F.col("hi") == F.col("lo")) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo")
    ).otherwise((F.col("hi") - F.col("h")) * F.col("v_lo") + (F.col("h") - F.col("lo")) * F.col("v_hi"))
    return picked.select(*keys, interp.alias("hw_threshold"), F.col("n").cast("long").alias("n"))


def month_thresholds(
    spark: SparkSession, obs: DataFrame, q: float = S.PERCENTILE, value: str = "temperature_celsius"
) -> DataFrame:
    """Twelve month-wide thresholds; months without rows fall back to mean + sample deviation."""
    pooled = pooled_percentile(obs.select(F.col("month").cast("int").alias("month"), value), ["month"], value, q)
    fallback = obs.agg((F.avg(value) + F.stddev_samp(value)).alias("fallback_value"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(pooled, "month", "left").crossJoin(F.broadcast(fallback))
    return out.select(
        "month",
        F.coalesce(F.col("hw_threshold"), F.col("fallback_value")).alias("hw_threshold"),
        F.col("hw_threshold").isNull().alias("fallback"),
    )


def global_threshold(obs: DataFrame, q: float = S.PERCENTILE, value: str = "temperature_celsius") -> DataFrame:
    """One row: the q-th percentile of all non-null values and their count (null threshold if none)."""
    pooled = pooled_percentile(obs.select(value), [], value, q)
    base = obs.agg(F.count(value).cast("long").alias("n"))
    return base.crossJoin(pooled.select("hw_threshold")).select("hw_threshold", "n").unionByName(
        base.where(F.col("n") == 0).select(F.lit(None).cast("double").alias("hw_threshold"), "n")
    )


def month_thresholds_approx(
    obs: DataFrame, q: float = S.PERCENTILE, value: str = "temperature_celsius", accuracy: int = 10_000
) -> DataFrame:
    """Approximate month-wide thresholds (rank error at most n / accuracy) for huge pooled groups."""
    return obs.groupBy(F.col("month").cast("int").alias("month")).agg(
        F.percentile_approx(value, q, accuracy).alias("hw_threshold"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
