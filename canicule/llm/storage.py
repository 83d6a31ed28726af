"""Results between steps, kept as tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from canicule.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps start from the files: they repeat none of the work before, also
    after executors were lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
