"""Readers for the gridded inputs, with explicit schemas.

The inputs are Parquet tables in one folder, one file or folder per table.
Each reader binds columns by name with a fixed schema, so a stray or
reordered column in a delivery never changes the types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("time_index", T.IntegerType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TIME_AXIS_SCHEMA = T.StructType(
    [
        T.StructField("time_index", T.IntegerType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("units", T.StringType()),
        T.StructField("calendar", T.StringType()),
    ]
)

GRID_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("land_mask", T.DoubleType()),
        T.StructField("areal_weight", T.DoubleType()),
    ]
)

MONTHLY_NORMALS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("climatology", T.DoubleType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("tile", T.IntegerType()),
        T.StructField("first_time_index", T.IntegerType()),
        T.StructField("last_time_index", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

RESULT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "anomaly_feed": FEED_SCHEMA,
    "time_axis": TIME_AXIS_SCHEMA,
    "grid_cells": GRID_CELLS_SCHEMA,
    "monthly_normals": MONTHLY_NORMALS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "result_lines": RESULT_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anomaly_feed")


def read_time_axis(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "time_axis")


def read_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_cells")


def read_monthly_normals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_normals")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_lines")


@dataclass(frozen=True)
class GridInputs:
    """The four inputs of the extraction: feed, time axis, cell rasters, monthly normals."""

    feed: DataFrame
    time_axis: DataFrame
    cells: DataFrame
    normals: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GridInputs":
        return cls(
            feed=read_feed(spark, folder),
            time_axis=read_time_axis(spark, folder),
            cells=read_grid_cells(spark, folder),
            normals=read_monthly_normals(spark, folder),
        )
