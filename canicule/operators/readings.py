"""Operators on the raw anomaly feed: current values, revisions, late rows, deliveries.

The feed is the large table, and one monitoring cell can hold a large share
of it (it is re-issued many times per step). Every operator here therefore
reduces with partial (map-side) aggregation before its shuffle, so a hot
(time_index, cell) pair leaves each map task as a single pre-aggregated row,
and no window is ever taken over all readings of one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.functions.missing import clean_measure, is_missing

READING_KEY = ("time_index", "cell_id")


def _newest_first(temperature: Column) -> Column:
    """Sort key whose minimum is the current reading.

    Latest issued_at first; on a tie the larger temperature, with null lowest;
    then the smallest source_file. ``min`` over this struct is an ordinary
    aggregate, so Spark pre-aggregates it on the map side. The keys hold the reading
    itself (see ``_chosen``), so that no value is shuffled twice.
    """
    return F.struct(
        (-F.unix_micros("issued_at")).alias("k_issued"),
        temperature.isNull().alias("k_null"),
        (-temperature).alias("k_temp"),
        F.col("source_file").alias("k_file"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
    )


def _chosen(agg: DataFrame) -> DataFrame:
    """The reading that the smallest sort key ``w`` stands for, with the pair's row count."""
    return agg.select(
        "time_index",
        "cell_id",
        F.col("w.latitude").alias("latitude"),
        F.col("w.longitude").alias("longitude"),
        (-F.col("w.k_temp")).alias("temperature"),
        F.timestamp_micros(-F.col("w.k_issued")).alias("issued_at"),
        F.col("w.k_file").alias("source_file"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """The feed with NaN and the fill value turned into NULL temperatures."""
    return feed.withColumn("temperature", clean_measure("temperature"))


def current_readings(feed: DataFrame) -> DataFrame:
    """One row per (time_index, cell_id): the current reading and the pair's row count.

    Columns: time_index, cell_id, latitude, longitude, temperature, issued_at,
    source_file, n_rows. The choice is a total order, so the result does not
    depend on file order or on how often a file was delivered.
    """
    clean = clean_feed(feed)
    agg = clean.groupBy(*READING_KEY).agg(
        F.min(_newest_first(F.col("temperature"))).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return _chosen(agg)


def merge_current(both: DataFrame) -> DataFrame:
    """Merge the rows of several current-value tables (for example stored + new batch).

    The winner rule is the same total order as ``current_readings``; row
    counts add up. Callers must not merge the same delivery twice.
    """
    agg = both.groupBy(*READING_KEY).agg(
        F.min(_newest_first(F.col("temperature"))).alias("w"),
        F.sum("n_rows").alias("n_rows"),
    )
    return _chosen(agg)


def revision_audit(feed: DataFrame) -> DataFrame:
    """Steps and cells whose delivered value changed between issues.

    A pair qualifies when its feed rows hold more than one distinct
    temperature, counting null as a value: either two different non-null
    values, or a null beside a non-null one. first_temperature is the value
    of the earliest issue (ties as for the current value), current_temperature
    that of the latest. Readings of one issue and temperature differ in nothing that is
    returned, so their files and places stay out of the shuffles.
    """
    t = F.col("temperature")
    issued = F.unix_micros("issued_at")
    oldest, newest = (F.struct(when.alias("when"), t.isNull().alias("k_null"), (-t).alias("k_temp"), t.alias("temperature")) for when in (issued, -issued))
    clean = clean_feed(feed)
    agg = clean.groupBy(*READING_KEY).agg(
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        F.count(t).alias("n_valued"),
        F.count(F.lit(1)).alias("n"),
        F.min(oldest).alias("first"),
        F.min(newest).alias("current"),
        F.count_distinct("issued_at").alias("issues"),
    )
    changed = (F.col("t_min") != F.col("t_max")) | (
        (F.col("n_valued") > 0) & (F.col("n_valued") < F.col("n"))
    )
    return agg.where(changed).select(
        "time_index",
        "cell_id",
        F.col("first.temperature").alias("first_temperature"),
        F.col("current.temperature").alias("current_temperature"),
        F.col("issues").cast("long").alias("issues"),
        (F.col("current.temperature") - F.col("first.temperature")).alias("change"),
    )


def with_newest_before(readings: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Add ``newest_before``: the largest step of the same cell among readings taken earlier (null for the first).

    ``readings`` are distinct and taken in (issued_at, source_file, time_index) order. The
    running maximum is computed in two levels so no task holds all readings of a busy cell:
    a running maximum inside each (cell, issue day) partition, plus the maximum over the
    cell's earlier issue days from a small per-day table.
    """
    key = ["time_index", "cell_id", "issued_at", "source_file"]
    readings = readings.withColumn("issue_day", F.floor(F.unix_micros("issued_at") / F.lit(86_400_000_000)))
    per_day = readings.groupBy("cell_id", "issue_day").agg(F.max("time_index").alias("day_max"))
    before_day = per_day.withColumn(
        "prior_days_max",
        F.max("day_max").over(
            Window.partitionBy("cell_id")
            .orderBy("issue_day")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("cell_id", "issue_day", "prior_days_max")
    within = readings.withColumn(
        "prior_in_day",
        F.max("time_index").over(
            Window.partitionBy("cell_id", "issue_day")
            .orderBy("issued_at", "source_file", "time_index")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    newest = F.greatest(F.col("prior_in_day"), F.col("prior_days_max"))
    return within.join(before_day, ["cell_id", "issue_day"], "left").select(*key, *(carried or []), newest.cast("int").alias("newest_before"))


def late_readings(feed: DataFrame) -> DataFrame:
    """Readings that arrive after a newer or equal step of their cell was already issued."""
    readings = feed.select("time_index", "cell_id", "issued_at", "source_file").distinct()
    return with_newest_before(readings).where(F.col("newest_before") >= F.col("time_index"))


def validate_deliveries(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """One status row per delivery file named in the manifest or in the feed.

    The feed is first reduced to its distinct rows with their multiplicity, so
    repeats, range checks and missing values are all counted from that one pass.
    Few rows are copies: counting them before the shuffle would only hold all rows
    of a task in its memory, so they are dealt by reading first and counted after it.
    The manifest is reduced to one row per file name before it is joined.
    """
    cols = feed.columns
    dealt = feed.repartition("source_file", "time_index", "cell_id", "issued_at")
    distinct_rows = dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    listing = manifest.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("first_time_index").alias("first_time_index"),
        F.max("last_time_index").alias("last_time_index"),
    )
    ranged = distinct_rows.join(
        listing.select("file_name", "first_time_index", "last_time_index"),
        distinct_rows["source_file"] == listing["file_name"],
        "left",
    )
    outside = ~F.col("time_index").between(F.col("first_time_index"), F.col("last_time_index"))
    per_file = ranged.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(outside, F.col("copies")).otherwise(0)).alias("oor"),
        F.sum(F.when(is_missing("temperature"), F.col("copies")).otherwise(0)).alias("missing_values"),
    )
    merged = per_file.join(
        listing.select("file_name", "listings"),
        per_file["source_file"] == listing["file_name"],
        "full_outer",
    )
    listings = F.coalesce(F.col("listings"), F.lit(0)).cast("long")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    status = (
        F.when((listings > 0) & (rows == 0), "missing")
        .when((rows > 0) & (listings == 0), "unlisted")
        .when(listings > 1, "relisted")
        .otherwise("ok")
    )
    return merged.select(
        F.coalesce(F.col("file_name"), F.col("source_file")).alias("file_name"),
        listings.alias("listings"),
        rows.alias("rows"),
        (rows - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("long").alias("repeated_rows"),
        F.when(listings > 0, F.coalesce(F.col("oor"), F.lit(0))).cast("long").alias("out_of_range"),
        F.coalesce(F.col("missing_values"), F.lit(0)).cast("long").alias("missing_values"),
        status.alias("status"),
    )


def null_profile(df: DataFrame, measure_cols: tuple[str, ...] = ("temperature",)) -> DataFrame:
    """Missing count and percentage per column, in one aggregate then an unpivot.

    For the measure columns NaN and the fill value count as missing too.
    """
    aggs = []
    for c in df.columns:
        miss = is_missing(c) if c in measure_cols else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(c))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = counts.unpivot("__rows", df.columns, "column", "n_missing")
    return long.select(
        "column",
        F.col("n_missing").cast("long").alias("n_missing"),
        F.when(F.col("__rows") > 0, F.col("n_missing") * 100.0 / F.col("__rows"))
        .otherwise(F.lit(0.0))
        .alias("pct_missing"),
    )
