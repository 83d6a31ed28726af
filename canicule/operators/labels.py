"""Look-ahead targets and heatwave labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.operators.splits import with_ordinal

CELL = ("latitude", "longitude")


def future_value_column(
    value: str = "temperature_celsius", steps: int = S.LEAD_STEPS, cell=CELL, order: str = "date"
) -> Column:
    """The value ``steps`` rows later in the same cell (rows, not days; it crosses gaps and years)."""
    return F.lead(value, steps).over(Window.partitionBy(*cell).orderBy(order))


def exceedance_label(value: Column | str, threshold: Column | str, tolerance: float = S.LABEL_TOLERANCE) -> Column:
    """1 when value >= threshold - tolerance, else 0 (also when either side is missing)."""
    value = F.col(value) if isinstance(value, str) else value
    threshold = F.col(threshold) if isinstance(threshold, str) else threshold
    return F.when(value >= threshold - F.lit(tolerance), 1).otherwise(0).cast("int")


def calendar_future(
    obs: DataFrame, days: int = 10, value: str = "temperature_celsius", cell=CELL
) -> DataFrame:
    """Inner self-join on (cell, date + days): the value exactly ``days`` calendar days later.

    Both sides are keyed on the cell, so the join is one co-partitioned
    sort-merge join rather than a window.
    """
    later = obs.select(
        *cell, F.date_sub("date", days).alias("date"), F.col(value).alias("future_temp_c")
    )
    return obs.join(later, [*cell, "date"], "inner")


def future_value_series(series: DataFrame, steps: int = S.LEAD_STEPS, order: str = "date", value: str = "value") -> DataFrame:
    """Look ``steps`` rows ahead along one series without coordinates.

    A single series would need an unpartitioned window; instead each row gets
    its position (ranked inside yearly buckets plus offsets), and the series
    is joined to itself on position + steps.
    """
    pos = with_ordinal(series, [order], F.year(order)).drop("ordinal_total")
    ahead = pos.select((F.col("ordinal") - steps).alias("ordinal"), F.col(value).alias("future_value"))
    return pos.join(ahead, "ordinal", "left").drop("ordinal")
