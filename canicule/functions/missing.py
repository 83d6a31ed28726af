"""Missing-value markers: one SQL NULL for every way a reading can be absent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canicule.settings import FILL_VALUE


def clean_measure(c: Column | str, fill_value: float = FILL_VALUE) -> Column:
    """NULL for null, NaN and the netCDF fill value; the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (c == F.lit(fill_value)), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: Column | str, fill_value: float = FILL_VALUE) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c) | (c == F.lit(fill_value))


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
