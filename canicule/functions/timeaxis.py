"""Time-axis decoding as column expressions.

Three decoders; ``decode_axis`` takes the first that can read a whole axis, in this order:

* ``cf_dates``: ``<unit> since <origin>`` in a standard Gregorian calendar,
  to the microsecond; the date is the calendar day of the decoded instant.
* ``day_offset_dates``: the first token after ``since`` as the origin date,
  with every value read as whole days whatever the unit says.
* ``decimal_year_parts``: approximate calendar parts from decimal years.

All three are plain Spark expressions, so decoding runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Microseconds per accepted unit name.
UNIT_MICROS = {
    "days": 86_400_000_000,
    "hours": 3_600_000_000,
    "minutes": 60_000_000,
    "seconds": 1_000_000,
}

# Calendar names decoded as the proleptic Gregorian calendar.
GREGORIAN_CALENDARS = ("proleptic_gregorian", "gregorian", "standard")

MICROS_PER_DAY = 86_400_000_000

_UNITS_RE = r"(?i)^\s*([a-z]+)\s+since\s+(\d{1,4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d+)?))?)?\s*(?:Z|UTC|[+-]00:?00)?\s*$"


def _unit_micros(units: Column) -> Column:
    unit = F.lower(F.regexp_extract(units, _UNITS_RE, 1))
    expr = F.lit(None).cast("long")
    for name, micros in UNIT_MICROS.items():
        expr = F.when(unit == name, F.lit(micros)).otherwise(expr)
    return expr


def _cf_origin(units: Column) -> Column:
    return F.try_to_date(F.regexp_extract(units, _UNITS_RE, 2), "yyyy-M-d")


def _since_origin(units: Column) -> Column:
    token = F.regexp_extract(F.lower(units), r"since\s+(\S+)", 1)
    return F.try_to_date(F.when(token != "", token))


def cf_dates(time: Column, units: Column, calendar: Column | None = None) -> Column:
    """Calendar date of ``origin + time units``; NULL when undecodable."""
    origin_date = _cf_origin(units)
    hh = F.regexp_extract(units, _UNITS_RE, 3)
    mm = F.regexp_extract(units, _UNITS_RE, 4)
    ss = F.regexp_extract(units, _UNITS_RE, 5)
    origin_micros = (
        F.coalesce(hh.try_cast("long"), F.lit(0)) * 3_600_000_000
        + F.coalesce(mm.try_cast("long"), F.lit(0)) * 60_000_000
        + F.coalesce(F.round(ss.try_cast("double") * 1_000_000).cast("long"), F.lit(0))
    )
    offset_micros = F.round(time * _unit_micros(units)).try_cast("long")
    total = origin_micros + offset_micros
    days = F.floor(total / F.lit(MICROS_PER_DAY)).cast("int")
    result = F.date_add(origin_date, days)
    ok = origin_date.isNotNull() & offset_micros.isNotNull() & ~F.isnan(time)
    if calendar is not None:
        ok = ok & (calendar.isNull() | F.lower(calendar).isin(*GREGORIAN_CALENDARS))
    return F.when(ok, result)


def day_offset_dates(time: Column, units: Column) -> Column:
    """Origin token after 'since' plus floor(time) days, whatever the unit."""
    days = F.when(~F.isnan(time), F.floor(time)).try_cast("int")
    return F.date_add(_since_origin(units), days)


def calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Year, month, day and day of year of a date column."""
    d = F.col(date_col)
    return (
        df.withColumn("year", F.year(d))
        .withColumn("month", F.month(d))
        .withColumn("day", F.dayofmonth(d))
        .withColumn("day_of_year", F.dayofyear(d))
    )


def decode_time_axis(axis: DataFrame) -> DataFrame:
    """One row per axis step: date, calendar parts and ISO text."""
    out = axis.select(
        "time_index",
        cf_dates(F.col("time"), F.col("units"), F.col("calendar")).alias("date"),
    )
    return calendar_parts(out).withColumn(
        "iso_date", F.date_format("date", "yyyy-MM-dd")
    ).select("time_index", "date", "year", "month", "day", "day_of_year", "iso_date")


def decode_day_offset(axis: DataFrame) -> DataFrame:
    return axis.select("time_index", day_offset_dates(F.col("time"), F.col("units")).alias("date"))


def decimal_year_parts(df: DataFrame, value_col: str = "v") -> DataFrame:
    """Approximate calendar parts of decimal-year values.

    year is the integer part; month the twelfth the fraction falls in (1 when
    outside 1 to 12); day is 1; day_of_year assumes months of 30.4 days.
    """
    v = F.col(value_col)
    year = F.floor(v).cast("int")
    raw_month = F.floor((v - F.floor(v)) * 12).cast("int") + 1
    month = F.when(raw_month.between(1, 12), raw_month).otherwise(F.lit(1))
    return (
        df.withColumn("year", year)
        .withColumn("month", month)
        .withColumn("day", F.lit(1))
        .withColumn("day_of_year", (F.floor((F.col("month") - 1) * F.lit(30.4)) + 1).cast("int"))
        .withColumn("date", F.make_date(F.col("year"), F.col("month"), F.lit(1)))
    )


def decode_axis(axis: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per step, decoded by the first method that can read the units of all steps of its axis.

    The methods are ``units`` (``cf_dates``), ``day_offset`` (``day_offset_dates``) and
    ``decimal_year`` (``decimal_year_parts``), which takes what the others can't read. ``by``
    names the columns that tell several axes apart. A time that is null or can't be decoded
    gives null parts and doesn't change the method. An axis is as long as its file's time
    dimension, so one task can look at all of it.
    """
    time, units = F.col("time"), F.col("units")
    whole = Window.partitionBy(*(by or [F.lit(0)]))
    reads_all = lambda readable: F.bool_and(F.coalesce(readable, F.lit(False))).over(whole)
    method = (
        F.when(reads_all(_cf_origin(units).isNotNull() & _unit_micros(units).isNotNull()), "units")
        .when(reads_all(_since_origin(units).isNotNull()), "day_offset")
        .otherwise("decimal_year")
    )
    rows = axis.withColumn("method", method)
    exact = F.when(F.col("method") == "units", cf_dates(time, units, F.col("calendar"))).when(
        F.col("method") == "day_offset", day_offset_dates(time, units)
    )
    decimal = F.when((F.col("method") == "decimal_year") & (time >= 1) & (time < 10_000), time)
    rows = decimal_year_parts(rows.withColumns({"exact": exact, "decimal": decimal}), "decimal")
    parts = {"date": lambda d: d, "year": F.year, "month": F.month, "day": F.dayofmonth, "day_of_year": F.dayofyear}
    return rows.select(
        *by, "time_index", "method",
        *[F.when(F.col("decimal").isNotNull(), F.col(c)).otherwise(part(F.col("exact"))).alias(c) for c, part in parts.items()],
    )
