"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two unit vectors at a small angle have close projections on almost every random
line; unrelated ones are close on few. So the vectors of a label are sorted along
each of many lines, every vector opens a window around its own place on each, and
a pair's collisions are counted. Only pairs that reach a count are compared in full.
Window width and count follow from the wanted recall at the threshold itself.

The first lines also divide the work: they cut a label into cells, and a vector
visits every cell that its window touches. Cells that still hold many vectors,
such as a large group of near copies, are compared in blocks. Equal vectors are
linked by definition and take part once.
"""

from __future__ import annotations

from math import comb, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.components import components
from canicule.llm.storage import stored

THRESHOLD = 0.98
LINES = 24
#: Wanted share of pairs at the threshold that reach the count; closer pairs are found more surely.
RECALL = 0.999
#: Vectors of a cell, or of a block of a large cell, on average at most.
CELL_ROWS = 4096
#: Standard deviations of a window's half width on lines that cut cells, and on lines that count.
CUT_WIDTH, COUNT_WIDTH = 4.0, 2.0
SEED = 11


def lines(size: int, count: int) -> np.ndarray:
    """Fixed random directions of unit length, one per column."""
    found = np.random.default_rng(SEED).standard_normal((size, count))
    return found / np.linalg.norm(found, axis=0)


def least_count(count: int, recall: float = RECALL) -> int:
    """The largest collision count that pairs at the threshold reach with the wanted probability."""
    p = 2 * NormalDist().cdf(COUNT_WIDTH) - 1
    reached, total = count, 0.0
    while reached > 0:
        total += comb(count, reached) * p**reached * (1 - p) ** (count - reached)
        if total >= recall:
            break
        reached -= 1
    return reached


def close_pairs(queries: np.ndarray, data: np.ndarray, threshold: float, block: int = 256):
    """Yield (query rows, data rows) whose cosine reaches the threshold, one block of sorted queries at a time."""
    width = COUNT_WIDTH * sqrt((2 - 2 * threshold) / queries.shape[1])
    directions = lines(queries.shape[1], LINES)
    q, d = queries @ directions, data @ directions
    by_q, by_d = np.argsort(q[:, 0], kind="stable"), np.argsort(d[:, 0], kind="stable")
    need, reach = least_count(LINES), 2 * width  # the sorted line bounds the search and must not lose pairs
    for at in range(0, len(by_q), block):
        mine = by_q[at : at + block]
        lo, hi = np.searchsorted(d[by_d, 0], [q[mine[0], 0] - reach, q[mine[-1], 0] + reach])
        near = by_d[lo:hi]
        hits = np.zeros((len(mine), len(near)), np.int8)
        for line in range(LINES):
            hits += np.abs(q[mine, line, None] - d[near, line]) <= width
        i, j = np.nonzero(hits >= need)
        cosine = np.einsum("ij,ij->i", queries[mine[i]], data[near[j]])
        fine = cosine >= threshold
        yield mine[i[fine]], near[j[fine]]


def forest(a: np.ndarray, b: np.ndarray, root: dict[int, int]) -> list[tuple[int, int]]:
    """The links that join two so far separate trees of ``root``, which is updated."""

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        s, t = top(x), top(y)
        if s != t:
            root[max(s, t)] = min(s, t)
            kept.append((x, y))
    return kept


def link_vectors(df: DataFrame, threshold: float = THRESHOLD, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links per vector, its component and whether it is the one that stays, for every row.

    Vectors link if their labels are equal and not null and their cosine in double
    precision is at least ``threshold``. Null and zero vectors, and those with null or
    non-finite components or a null key, have no links and stay. Other keys must be
    distinct; vectors of different lengths never link. Columns besides key, vector and label are ignored.
    """
    norm = F.sqrt(F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    fine = F.col("id").isNotNull() & F.col(label).isNotNull() & F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False))
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"), norm.alias("norm"))
    rows = rows.withColumn("fine", fine)
    rows = rows.withColumn("same", F.when(F.col("fine"), F.struct(F.xxhash64("label", "v"), F.hash("v"), F.size("v"))))
    alike = (
        rows.where("fine").groupBy("same")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v"), F.first("norm").alias("norm"))
    )
    unit = alike.select(
        "id", "copies", F.xxhash64("label", F.size("v")).alias("cell"),
        F.transform("v", lambda x: x.cast("double") / F.col("norm")).alias("v"),
    )
    largest = rows.where("fine").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # each cutting line leaves a cell with about half the vectors
    cuts = 0
    while largest > cell_rows * 2**cuts and cuts < 6:
        cuts += 1

    def place(home: bool):
        """Cells of each vector: its own as data, all that its windows touch as a query."""

        def run(frames):
            for frame in frames:
                for _, part in frame.groupby(frame["v"].map(len)):
                    v = np.stack(part["v"])
                    across = v @ lines(v.shape[1], LINES + cuts)[:, LINES:]
                    width = CUT_WIDTH * sqrt((2 - 2 * threshold) / v.shape[1])
                    wide = max(2.5 / sqrt(v.shape[1]), 2 * width)
                    out = [(np.arange(len(part)), part["cell"].to_numpy())]
                    for line in range(cuts):
                        who, cell = out[-1]
                        x = across[who, line]
                        low, high = (np.floor((x + s) / wide).astype(np.int64) for s in ((0, 0) if home else (-width, width)))
                        both = high > low
                        number = lambda c, k: c * np.int64(1_000_003) + k * np.int64(7919) + line
                        out.append((np.concatenate([who, who[both]]), np.concatenate([number(cell, low), number(cell[both], high[both])])))
                    who, cell = out[-1]
                    yield part.iloc[who].assign(cell=cell)

        return unit.mapInPandas(run, "id long, copies long, cell long, v array<double>")

    data = place(home=True)
    sizes = data.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks"))

    def dealt(vectors: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector in one block of its own side, once for every block of the other side."""
        number = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
        cells = sizes.select("cell", F.col("blocks").alias(f"{own}_blocks"))
        every = F.explode(F.sequence(F.lit(0), F.col(f"{own}_blocks") - 1))
        return vectors.join(cells, "cell").withColumn(own, number).withColumn(other, every).drop(f"{own}_blocks")

    left, right = dealt(place(home=False), "a", "b"), dealt(data, "b", "a")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["id", "other", "n"]
        if asked.empty or held.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        ids, others, copies = asked["id"].to_numpy(), held["id"].to_numpy(), held["copies"].to_numpy()
        links, root, kept = np.zeros(len(ids), np.int64), {}, []
        for i, j in close_pairs(np.stack(asked["v"]), np.stack(held["v"]), threshold):
            i, j = i[ids[i] != others[j]], j[ids[i] != others[j]]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            kept += forest(ids[i], others[j], root)
        some = links > 0
        found = [np.array(kept, np.int64).reshape(-1, 2), np.stack([ids[some], ids[some]], axis=1)]
        counts = np.concatenate([np.zeros(len(kept), np.int64), links[some]])
        return pd.DataFrame(dict(zip(names, (*np.concatenate(found).T, counts))))

    keys = ["cell", "a", "b"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(compare, "id long, other long, n long")
    found = stored(found, "vector-links")
    counted = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    groups = (
        alike.select("same", "id", "copies").join(counted, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.select("id", "same").join(groups, "same", "left").select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and groups among all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
