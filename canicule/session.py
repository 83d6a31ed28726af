"""Session helpers: shared folders and cached-frame release.

Joins to dimension tables (cells, normals, the time axis, the delivery
manifest) carry no broadcast hint: Spark broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks that against the real size at run time, falling back to a
shuffled join for a large grid. Explicit hints are kept for tables whose size
is fixed by construction (twelve months, one-row aggregates, per-bucket tables).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if sc_dir.isDefined():
        return sc_dir.get()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's files."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output folder"
        )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so later jobs repeat none of the work before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, name: str) -> DataFrame:
    """Cached rows for fits of many jobs.

    Every job carries the plan of what it reads, cached or not. So the rows are written to the
    shared folder first, if there is one, and the jobs then carry a file scan in place of all that
    led to the rows.
    """
    rows = df if checkpoint_root(df.sparkSession) is None else written(df, name)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def release(*frames: DataFrame) -> None:
    for df in frames:
        if df is not None and df.is_cached:
            df.unpersist()


def parallel_map(fn, items, workers: int = 4) -> list:
    """Run independent Spark fits or jobs from several driver threads at once.

    Each call submits its own jobs; the scheduler interleaves them across the
    cluster, so small iterative fits overlap their per-job latency instead of
    queueing behind each other. Results keep the order of ``items``.
    """
    items = list(items)
    if len(items) <= 1 or workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
