"""Gradient-boosted trees by histograms, for several folds at once.

Features are cut into bins once. Each tree then grows level by level: tasks sum the first
and second derivatives of the log loss per node, feature and bin, Spark adds these sums
up, and the best split of every node follows from them. A histogram's size depends on
the trees' depth and the bins alone, so nothing that grows with the rows leaves the tasks.

Cross-validation fits almost the same model again and again. Here the fits for all folds
and the one on all rows grow side by side: a row's bins are read once per level and added
to the histograms of every fit that it takes part in, so six fits need as many jobs as one.
"""

from __future__ import annotations

import copy
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.session import settled

# shipped by value, like the other models, so executors need numpy and pandas only
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
#: Penalty on the square of a leaf's output, and second derivatives that each side of a split needs.
PENALTY = 1.0
LEAST_CHILD = 1.0
#: Trees after which the rows' scores are written down, so that a job applies only those grown since.
FRESH = 10
#: Rows that are worth a task of their own, and rows of a task at most, about.
LEAST_ROWS = 20_000
MOST_ROWS = 2_000_000
#: Histogram slots that one task adds up. Hundreds of nearly empty tasks would take longer than the sums themselves.
MOST_SLOTS = 20_000
NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass
class Trees:
    """Trees of equal depth as arrays (tree, node); the children of node i are 2i + 1 and 2i + 2, leaves have feature -1."""

    feature: np.ndarray
    bin: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def empty(cls, trees: int, depth: int) -> Trees:
        size = (trees, 2 ** (depth + 1) - 1)
        return cls(np.full(size, -1), np.zeros(size, np.int64), *(np.zeros(size) for _ in range(4)))

    def __getitem__(self, rows) -> Trees:
        return Trees(*(a[rows] for a in vars(self).values()))

    def leaves(self, tree: int, x: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The node that each row of ``x`` ends in; rows above a split's limit (``bin`` or ``cut``) go right."""
        node, values, first = np.zeros(len(x), np.int64), x.ravel(), np.arange(len(x)) * x.shape[1]
        feature, limit = self.feature[tree], limits[tree]
        for _ in range(self.feature.shape[1].bit_length() - 1):
            f = feature[node]
            node = np.where(f >= 0, 2 * node + 1 + (values.take(first + f) > limit[node]), node)
        return node

    def margins(self, x: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Summed outputs of all trees (log-odds) for each row."""
        out = np.zeros(len(x))
        for tree in range(len(self.feature)):
            out += self.value[tree][self.leaves(tree, x, limits)]
        return out


class BoostedTrees:
    """Fitted trees with the scoring and saving methods of a pyspark.ml model; leaf outputs add up to log-odds."""

    def __init__(self, trees: Trees, features: int):
        self.trees, self.features = trees, features
        self.columns = {"features": "features", "rawPrediction": "rawPrediction", "probability": "probability", "prediction": "prediction"}

    def copy(self) -> BoostedTrees:
        other = copy.copy(self)
        other.columns = dict(self.columns)
        return other

    def setFeaturesCol(self, name: str) -> None:
        self.columns["features"] = name

    def setRawPredictionCol(self, name: str) -> None:
        self.columns["rawPrediction"] = name

    def setProbabilityCol(self, name: str) -> None:
        self.columns["probability"] = name

    def setPredictionCol(self, name: str) -> None:
        self.columns["prediction"] = name

    def transform(self, df: DataFrame) -> DataFrame:
        """Add raw prediction, probability (vectors of both classes) and prediction."""
        trees = self.trees

        @F.pandas_udf("double")
        def margin(x: pd.Series) -> pd.Series:
            return pd.Series(trees.margins(np.stack(x), trees.cut) if len(x) else [], dtype="float64")

        pair = lambda a, b: array_to_vector(F.array(a, b))
        out = df.withColumn("__margin", margin(vector_to_array(self.columns["features"])))
        proba = 1 / (1 + F.exp(-F.col("__margin")))
        return (
            out.withColumn(self.columns["rawPrediction"], pair(-F.col("__margin"), F.col("__margin")))
            .withColumn(self.columns["probability"], pair(1 - proba, proba))
            .withColumn(self.columns["prediction"], (F.col("__margin") > 0).cast("double"))
            .drop("__margin")
        )

    @property
    def treeWeights(self) -> list[float]:
        """Half of 1 each: readers of the node table double an output to get log-odds."""
        return [0.5] * len(self.trees.feature)

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gain of all splits."""
        split = self.trees.feature >= 0
        gain = np.bincount(self.trees.feature[split], self.trees.gain[split], self.features)
        return DenseVector(gain / max(gain.sum(), 1e-300))

    def write(self) -> BoostedTrees:
        return self

    def overwrite(self) -> BoostedTrees:
        return self

    def save(self, path: str) -> None:
        """Write one row per node, replacing an earlier save."""
        t, rows = self.trees, []
        live = np.zeros(t.feature.shape, bool)
        live[:, 0] = True
        for tree, node in np.ndindex(*t.feature.shape):
            if live[tree, node]:
                f, split = int(t.feature[tree, node]), t.feature[tree, node] >= 0
                if split:
                    live[tree, [2 * node + 1, 2 * node + 2]] = True
                children = (2 * node + 1, 2 * node + 2) if split else (-1, -1)
                numbers = (float(t.value[tree, node]), [float(t.cover[tree, node])], float(t.gain[tree, node]))
                rows.append((tree, (node, *numbers, *children, (f, [float(t.cut[tree, node])] if split else []))))
        rows.append((-1, (self.features, 0.0, [float(x) for x in t.feature.shape], 0.0, -1, -1, (-1, []))))
        spark = SparkSession.getActiveSession()
        nodes = spark.createDataFrame(rows, NODES)
        nodes.where("treeID >= 0").coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
        nodes.where("treeID < 0").coalesce(1).write.mode("overwrite").parquet(f"{path}/shape")

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        spark = SparkSession.getActiveSession()
        shape = spark.read.parquet(f"{path}/shape").first().nodeData
        count, nodes = (int(x) for x in shape.impurityStats)
        trees = Trees.empty(count, (nodes + 1).bit_length() - 2)
        for tree, node in spark.read.parquet(f"{path}/data").collect():  # a fixed number per tree
            at = tree, node.id
            trees.value[at], trees.cover[at], trees.gain[at], trees.feature[at] = node.prediction, node.impurityStats[0], node.gain, node.split.featureIndex
            trees.cut[at] = (node.split.leftCategoriesOrThreshold or [0.0])[0]
        return cls(trees, shape.id)


def sampled(keys: np.ndarray, tree: int, share: float, seed: int) -> np.ndarray:
    """Which rows a tree is grown on; follows from the rows' keys, wherever they lie."""
    mixed = (keys ^ np.uint64((seed * 1_000_003 + tree) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(40)) < share * 2**24


def best_splits(g: np.ndarray, h: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature, bin and gain of the best split of each node, and the sums (g, h) on its left side.

    ``g`` and ``h`` are sums per node, feature and bin; rows up to the bin go left. A gain of
    0 means that no split helps. Ties go to the first feature and bin.
    """
    left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
    all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = left_g**2 / (left_h + PENALTY) + right_g**2 / (right_h + PENALTY) - all_g**2 / (all_h + PENALTY)
    gain[(left_h < LEAST_CHILD) | (right_h < LEAST_CHILD) | ~allowed[None, :, None]] = 0
    best = gain.reshape(len(g), -1).argmax(axis=1)
    feature, cut = np.divmod(best, g.shape[2])
    at = np.arange(len(g)), feature, cut
    return feature, cut, gain[at], left_g[at], left_h[at]


def task_count(rows: DataFrame) -> int:
    """One task per core if there are rows enough: each task sends histograms of the same size, however few its rows."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, -(-count // LEAST_ROWS)), -(-count // MOST_ROWS))


def binned_rows(rows: DataFrame, features: list[str], cuts: list[np.ndarray], fits: int) -> DataFrame:
    """Rows side by side in chunks: bins, key, label, weight, fold, and a score of 0 for each fit."""

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                value = lambda name, kind: batch.column(name).to_numpy(zero_copy_only=False).astype(kind)
                bins = np.stack([np.searchsorted(c, value(f"x{i}", np.float64)) for i, c in enumerate(cuts)], axis=1)
                parts = [bins.astype(np.uint8), value("key", np.int64), value("y", np.float64), value("w", np.float64), value("fold", np.int32), np.zeros((fits, len(bins)))]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], CHUNK)

    x = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"x{i}") for i, f in enumerate(features)]
    return rows.select(*x, "key", "y", "w", "fold").mapInArrow(pack, ", ".join(f"{c} binary" for c in CHUNK))


CHUNK = ["bins", "key", "y", "w", "fold", "scores"]


def unpacked(batches, fits: int, features: int):
    """The arrays of every chunk."""
    for batch in batches:
        for chunk in zip(*(c.to_pylist() for c in batch.columns)):
            kinds = (np.uint8, np.uint64, np.float64, np.float64, np.int32, np.float64)
            bins, key, y, w, fold, scores = (np.frombuffer(c, k) for c, k in zip(chunk, kinds))
            yield chunk, bins.reshape(-1, features), key, y, w, fold, scores.reshape(fits, -1)


def fit_boosted(
    rows: DataFrame, features: list[str], held_out: list[int], *, rounds: int = 120, depth: int = 5, rate: float = 0.1,
    row_share: float = 0.9, feature_share: float = 0.9, seed: int = 42,
) -> list[BoostedTrees]:
    """One model per entry of ``held_out``, fitted on all rows but those of that fold (0 for none).

    ``rows`` has the features, ``key`` (a 64-bit hash of the row's key), ``y`` (0 or 1), ``w``
    (weight) and ``fold``. Null features count as 0, null weights too. Each tree sees a share of
    the rows and of the features, drawn anew and the same for all models.
    """
    rows = rows.withColumn("w", F.coalesce("w", F.lit(0.0)))
    shares = [i / BINS for i in range(1, BINS)]
    plain = rows.select(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"x{i}") for i, f in enumerate(features)])
    cuts = [np.unique(np.array(q, float)) for q in plain.approxQuantile(plain.columns, shares, 1 / (8 * BINS))]
    fits, width = len(held_out), len(features)
    table = settled(binned_rows(rows.repartition(task_count(rows), "key"), features, cuts, fits), "boosting")
    models = [Trees.empty(rounds, depth) for _ in held_out]
    draw, fresh = np.random.default_rng(seed), 0

    for tree in range(rounds):
        allowed = np.zeros(width, bool)
        allowed[draw.permutation(width)[: max(1, int(width * feature_share))]] = True
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            since = [m[fresh : tree + 1] for m in models]

            def histograms(batches):
                total = np.zeros((2, fits * count * width * BINS))
                for _, bins, key, y, w, fold, scores in unpacked(batches, fits, width):
                    drawn = sampled(key, tree, row_share, seed)
                    for i, trees in enumerate(since):
                        node = trees.leaves(-1, bins, trees.bin) - first
                        used = np.flatnonzero(drawn & (fold != held_out[i]) & (node >= 0))
                        p = 1 / (1 + np.exp(-scores[i, used] - trees[:-1].margins(bins[used], trees.bin)))
                        slot = ((i * count + node[used])[:, None] * width + np.arange(width)) * BINS + bins[used]
                        for part, value in zip(total, ((p - y[used]) * w[used], p * (1 - p) * w[used])):
                            part += np.bincount(slot.ravel(), np.repeat(value, width), len(part))
                some = np.flatnonzero(total[1])
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], ["slot", "g", "h"])

            found = table.mapInArrow(histograms, "slot long, g double, h double").repartition(-(-fits * count * width * BINS // MOST_SLOTS), "slot")
            summed = found.groupBy("slot").agg(F.sum("g").alias("g"), F.sum("h").alias("h")).toArrow()
            g, h = np.zeros((2, fits * count * width * BINS))
            slot = summed.column("slot").to_numpy()
            g[slot], h[slot] = summed.column("g").to_numpy(), summed.column("h").to_numpy()
            g, h = (x.reshape(fits, count, width, BINS) for x in (g, h))
            grown = False
            for i, trees in enumerate(models):
                feature, cut, gain, left_g, left_h = best_splits(g[i], h[i], allowed)
                all_g, all_h = g[i, :, 0].sum(axis=1), h[i, :, 0].sum(axis=1)
                if level == 0:
                    trees.value[tree, 0], trees.cover[tree, 0] = -rate * all_g[0] / (all_h[0] + PENALTY), all_h[0]
                for n in np.flatnonzero(gain > 1e-9):
                    node, f = first + n, feature[n]
                    trees.feature[tree, node], trees.bin[tree, node], trees.cut[tree, node], trees.gain[tree, node] = f, cut[n], cuts[f][cut[n]], gain[n]
                    for child, a, b in ((2 * node + 1, left_g[n], left_h[n]), (2 * node + 2, all_g[n] - left_g[n], all_h[n] - left_h[n])):
                        trees.value[tree, child], trees.cover[tree, child] = -rate * a / (b + PENALTY), b
                    grown = True
            if not grown:
                break
        if tree + 1 - fresh == FRESH and tree + 1 < rounds:
            done = [m[fresh : tree + 1] for m in models]

            def add_up(batches):
                for chunk, bins, *_, scores in unpacked(batches, fits, width):
                    new = scores + np.stack([trees.margins(bins, trees.bin) for trees in done])
                    yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in (*chunk[:-1], new.tobytes())], CHUNK)

            before, fresh = table, tree + 1
            table = settled(before.mapInArrow(add_up, before.schema), "boosting")
            before.unpersist()
    table.unpersist()
    return [BoostedTrees(m, width) for m in models]
