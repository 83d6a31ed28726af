"""Seeded row hashes: reproducible choices that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canicule.settings import SEED


def seeded_hash(cols, seed: int = SEED) -> Column:
    """64-bit hash of the seed and the given key columns (JVM-side, codegen-friendly)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """The top bits of a signed hash: monotone in the hash, so buckets preserve its order."""
    return F.shiftright(h, 64 - bits)
