"""Splits, folds and samples chosen by seeded hashes, with exact sizes.

Exact-size choices need each row's position in a global order. Sorting all
rows in one partition would not scale, so ``with_ordinal`` ranks rows inside
buckets that preserve the order (the top bits of a hash, or the year of a
date) and adds the sizes of earlier buckets from a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.hashing import hash_bucket, seeded_hash


def with_ordinal(
    df: DataFrame,
    order_cols: list,
    bucket: Column,
    partition_cols: list[str] | None = None,
    name: str = "ordinal",
) -> DataFrame:
    """Add a 0-based position in ``order_cols`` order (within ``partition_cols``) and the group size.

    ``bucket`` must be monotone in the order. Adds columns ``name`` and
    ``<name>_total``.
    """
    parts = list(partition_cols or [])
    b = df.withColumn("__bucket", bucket)
    sizes = b.groupBy(*parts, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    group = Window.partitionBy(*parts) if parts else Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        *parts,
        "__bucket",
        F.coalesce(
            F.sum("__size").over(group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
        F.sum("__size").over(group).alias(f"{name}_total"),
    )
    ranked = b.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(*parts, "__bucket").orderBy(*order_cols))
    )
    return (
        ranked.join(F.broadcast(offsets), [*parts, "__bucket"])
        .withColumn(name, F.col("__offset") + F.col("__rn") - 1)
        .select(*df.columns, name, f"{name}_total")
    )


def hashed_ordinal(
    df: DataFrame, key_cols, seed: int = S.SEED, partition_cols: list[str] | None = None, name: str = "ordinal"
) -> DataFrame:
    """Position of each row in seeded-hash order (ties by key), within optional groups."""
    h = seeded_hash(key_cols, seed)
    with_h = df.withColumn("__h", h)
    out = with_ordinal(with_h, ["__h", *key_cols], hash_bucket(F.col("__h")), partition_cols, name)
    return out.drop("__h")


def chronological_split(df: DataFrame, date_col: str = "date", train_fraction: float = S.TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: the first floor(fraction * n) distinct dates are 'train', the rest 'test'.

    Rows with a null date are dropped (they belong to neither part). The
    cutoff comes from a one-row aggregate over the ranked distinct dates
    (bounded by the time axis) and is broadcast back, so the plan stays lazy
    and the shared upstream exchange is reused. With no dates at all the
    job fails when it runs.
    """
    rows = df.where(F.col(date_col).isNotNull())
    dates = rows.select(date_col).distinct()
    ranked = with_ordinal(dates, [date_col], F.year(date_col))
    n_train = F.floor(F.lit(train_fraction) * F.col("ordinal_total"))
    cut = ranked.agg(
        F.count(F.lit(1)).alias("__n_dates"),
        F.max(F.when(F.col("ordinal") < n_train, F.col(date_col))).alias("__cutoff"),
    ).select(
        F.when(F.col("__n_dates") == 0, F.raise_error(F.lit("no dates to split")))
        .otherwise(F.col("__cutoff"))
        .alias("__cutoff")
    )
    split = F.when(F.col(date_col) <= F.col("__cutoff"), "train").otherwise("test")
    return rows.crossJoin(F.broadcast(cut)).withColumn("split", split).drop("__cutoff")


def require_rows(df: DataFrame, what: str = "rows") -> DataFrame:
    """Fail now if ``df`` is empty (one cheap action that stops at the first row)."""
    if df.isEmpty():
        raise ValueError(f"no {what}")
    return df


def random_split(
    df: DataFrame, key_cols, test_fraction: float = S.TEST_FRACTION, seed: int = S.SEED
) -> DataFrame:
    """Add ``split`` with exactly ceil(fraction * n) 'test' rows chosen by a seeded key hash."""
    ranked = hashed_ordinal(df, list(key_cols), seed)
    n_test = F.ceil(F.lit(test_fraction) * F.col("ordinal_total"))
    return ranked.withColumn(
        "split", F.when(F.col("ordinal") < n_test, "test").otherwise("train")
    ).drop("ordinal", "ordinal_total")


def assign_folds(df: DataFrame, key_cols, k: int = 5, seed: int = S.SEED) -> DataFrame:
    """Add ``fold`` 1..k; shuffled by a seeded key hash, sizes differing by at most one."""
    ranked = hashed_ordinal(df, list(key_cols), seed)
    return ranked.withColumn("fold", (F.col("ordinal") % k + 1).cast("int")).drop("ordinal", "ordinal_total")


def stratified_holdout(
    df: DataFrame, key_cols, label_col: str, fraction: float, seed: int = S.SEED
) -> DataFrame:
    """Add ``part``: within each label class of c rows, exactly ceil(fraction * c) are 'validation'."""
    ranked = hashed_ordinal(df, list(key_cols), seed, partition_cols=[label_col])
    n_val = F.ceil(F.lit(fraction) * F.col("ordinal_total"))
    return ranked.withColumn(
        "part", F.when(F.col("ordinal") < n_val, "validation").otherwise("fit")
    ).drop("ordinal", "ordinal_total")


def stratified_folds(df: DataFrame, key_cols, label_col: str, k: int = 3, seed: int = S.SEED) -> DataFrame:
    """Add ``fold`` 1..k, dealt round-robin in hash order within each label class."""
    ranked = hashed_ordinal(df, list(key_cols), seed, partition_cols=[label_col])
    return ranked.withColumn("fold", (F.col("ordinal") % k + 1).cast("int")).drop("ordinal", "ordinal_total")


def sample_rows(df: DataFrame, key_cols, n: int, seed: int = S.SEED) -> DataFrame:
    """Exactly min(n, rows) rows, the n smallest by seeded key hash (a distributed top-n)."""
    h = seeded_hash(list(key_cols), seed)
    return df.withColumn("__h", h).orderBy("__h", *key_cols).limit(n).drop("__h")
