"""Exact top-k search by inner product over KD-trees, one tree per shard of the vectors.

A tree splits its shard at the median of the widest dimension until leaves are
small, and keeps the tight bounding box of every leaf. For a query, no vector in a
box can score more than the sum over dimensions of the better of the two box
sides. Leaves are visited best bound first, and a query leaves the tree once its
next bound is below the k-th score it holds.

The k-th scores travel: every query first searches one shard, and what it finds
there is the bar that all other shards have to beat. Blocks of queries meet shards
by an equi-join on the shard number, so neither the queries nor the vectors are
collected anywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicule.llm.storage import stored

K = 20
#: Rows of a shard and queries of a block at most, on average.
SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
LEAF = 256
#: Vectors are scored on a grid of this many steps per unit.
SCALE = 64


class BoxTree:
    """Median splits of a set of vectors, with the bounding box of each leaf."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        parts, open_ = [], [np.arange(len(vectors))]
        while open_:
            rows = open_.pop()
            spread = np.ptp(vectors[rows], axis=0)
            if len(rows) <= leaf or not spread.any():
                # equal vectors stay in leaves of bounded size too
                parts += [rows[i : i + leaf] for i in range(0, len(rows), leaf)]
                continue
            axis, half = int(spread.argmax()), len(rows) // 2
            order = np.argpartition(vectors[rows, axis], half)
            open_ += [rows[order[:half]], rows[order[half:]]]
        self.leaves = parts
        self.low = np.array([vectors[p].min(axis=0) for p in parts])
        self.high = np.array([vectors[p].max(axis=0) for p in parts])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The best score that any vector of each leaf could reach, per query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bar: np.ndarray, k: int):
    """(query row, id, score) of the k best vectors of a shard per query that reach its ``bar``.

    A query never finds its own id. Ties go to the smaller id.
    """
    tree = BoxTree(vectors)
    bounds = tree.bounds(queries)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_s = np.full((len(queries), k), -np.inf)
    best_i = np.full((len(queries), k), np.iinfo(np.int64).max)
    bar = bar.copy()
    active = np.arange(len(queries))
    for step in range(len(tree.leaves)):
        leaf = order[active, step]
        # an equal bound may still hold a tie with a smaller id
        going = bounds[active, leaf] >= bar[active]
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for number in np.unique(leaf):
            rows, mine = tree.leaves[number], active[leaf == number]
            scores = queries[mine] @ vectors[rows].T
            scores[(ids[rows] == query_ids[mine, None]) | (scores < bar[mine, None])] = -np.inf
            s = np.concatenate([best_s[mine], scores], axis=1)
            i = np.concatenate([best_i[mine], np.broadcast_to(ids[rows], scores.shape)], axis=1)
            top = np.lexsort((i, -s), axis=1)[:, :k]
            best_s[mine], best_i[mine] = np.take_along_axis(s, top, 1), np.take_along_axis(i, top, 1)
            bar[mine] = np.maximum(bar[mine], best_s[mine, -1])
    found = np.nonzero(np.isfinite(best_s))
    return found[0], best_i[found], best_s[found]


def usable(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Key and grid vector of the rows that take part: no null, no null component, no NaN or infinity."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    grid = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & fine).select(F.col(key).alias("id"), grid.alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, *, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the found key and ``score`` of the k highest inner products per query.

    Components are floored to multiples of ``1 / scale`` and scored as integers,
    which doubles hold exactly, so ties are real and go to the smaller key. Rows with
    a null or non-finite component take no part on either side. Queries find fewer
    than k rows where there are fewer, and none in an empty table. All vectors must
    have one length; keys must be distinct.
    """
    data, asked = usable(vectors, key, vector, scale), usable(queries, key, vector, scale)
    shards = max(1, -(-data.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    sharded = data.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    blocked = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    columns = ["query_id", "found", "score"]

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in columns})
        mine = right["id"].to_numpy()
        row, found, score = search(
            left["id"].to_numpy(), np.stack(left["v"]), mine, np.stack(right["v"]), right["bar"].to_numpy("float64"), k
        )
        return pd.DataFrame(dict(zip(columns, (mine[row], found, score.astype(np.int64)))))

    def results(asking: DataFrame, home: bool) -> DataFrame:
        """Each block of queries against its home shard, or against all others."""
        here = F.pmod(F.col("block"), F.lit(shards)) == F.col("shard")
        pairs = here if home else ~here
        left = sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).where(pairs)
        right = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(pairs)
        both = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
        return both.applyInPandas(meet, "query_id long, found long, score long")

    first = stored(results(blocked.withColumn("bar", F.lit(float("-inf"))), home=True), "top-k")
    bars = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("bar"))
    raised = blocked.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (
        first.unionByName(results(raised, home=False))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found").alias(key), "score")
    )


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
