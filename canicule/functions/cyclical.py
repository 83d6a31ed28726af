"""Cyclical encodings of the day of year."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_day_of_year_cycle(df: DataFrame, period: int = 366, doy_col: str = "day_of_year") -> DataFrame:
    """doy_sin and doy_cos: sine and cosine of 2*pi*day_of_year/period."""
    angle = F.col(doy_col) * F.lit(2.0 * math.pi / period)
    return df.withColumn("doy_sin", F.sin(angle)).withColumn("doy_cos", F.cos(angle))
