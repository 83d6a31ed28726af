"""Reproducible shuffle of a table into shards by a keyed permutation.

Rows are numbered 0 to N-1 in a fixed order, and a Feistel network permutes
these numbers: a few rounds that each mix one half of the number's bits into the
other, which is a bijection on a power-of-two range whatever the mixing does.
Cycle walking applies it again while the result lies outside 0 to N-1, which
makes it a bijection on exactly the N row numbers. Position p of the shuffled
order is slot ``p // shards`` of shard ``p % shards``, so any row's place can be
computed from its number, the row count and the key alone, and shard sizes
differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.texthash import mix
from canicule.operators.splits import with_ordinal

ROUNDS = 6
SHARDS = 40
KEY = 20240229
#: Bytes counted for a row besides its text.
ROW_OVERHEAD = 16


def permute(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """Where each row number goes in a keyed shuffle of 0 to total-1; a bijection for every key."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % 2**64) * np.uint64(ROUNDS) + np.uint64(1))
    out = np.array(numbers, np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= np.uint64(total)]
    return out.astype(np.int64)


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    Rows are numbered by a hash of all their columns, ties by the columns
    themselves, so the result depends neither on partitioning nor on row order.
    Fully repeated rows take neighbouring numbers and any of them may have
    either. Nulls hash like any value; an empty table gives an empty result.
    Columns of the input named like the new ones are replaced.
    """
    df = df.drop("row_number", "shard", "slot")
    hashed = df.withColumn("__order", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    # the top 12 bits keep the hash order and spread the ranking over 4096 groups of equal size
    ranked = with_ordinal(
        hashed, ["__order", *[F.col(f"`{c}`") for c in df.columns]], F.shiftright("__order", 52), name="row_number"
    )

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        if number.empty:
            return number
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), key))

    return (
        ranked.withColumn("__place", place("row_number", "row_number_total"))
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / F.lit(shards)).cast("long"))
        .drop("__order", "__place", "row_number_total")
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document; only these small columns are shuffled, never the text."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
