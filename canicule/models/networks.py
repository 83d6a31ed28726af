"""Classifier networks, trained where their rows are.

Every round sends the current parameters to all partitions of the training rows. Each
task takes a few epochs of mini-batch Adam steps with log loss and an L2 penalty, one
Arrow batch after the other, so its memory doesn't grow with the partition. The new
parameters are averaged by row count (McMahan et al., 2017) with an ordinary
aggregation; the driver receives one number per parameter however many partitions
there are. Several networks with different seeds share each round's job.

The results are MLlib network models with sigmoid hidden units, which score rows
without Python.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.session import settled

# executors need only numpy and pandas, not this package on their path
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Positions of the sums that travel beside the parameters.
ROWS, HELD_LOSS, HELD_ROWS = -1, -2, -3


def layer_views(theta: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (inputs x outputs) and biases of each layer, as views of the flat parameters."""
    views, at = [], 0
    for n, m in zip(layers[:-1], layers[1:]):
        views.append((theta[at : at + n * m].reshape(n, m), theta[at + n * m : at + n * m + m]))
        at += n * m + m
    return views


def initial_parameters(layers: Sequence[int], seed: int) -> np.ndarray:
    """Uniform weights in the range that suits sigmoid units (Glorot and Bengio, 2010), and no bias."""
    rng = np.random.default_rng(seed)
    theta = np.zeros(sum(n * m + m for n, m in zip(layers[:-1], layers[1:])))
    for weights, _ in layer_views(theta, layers):
        bound = 4 * np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-bound, bound, weights.shape)
    return theta


def activations(theta: np.ndarray, layers: Sequence[int], x: np.ndarray) -> list[np.ndarray]:
    """Outputs of every layer, from the rows themselves to the class probabilities."""
    out = [x]
    for weights, bias in layer_views(theta, layers):
        out.append(1 / (1 + np.exp(-np.clip(out[-1] @ weights + bias, -500, 500))))
    scores = out[-2] @ weights + bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    out[-1] = scores / scores.sum(axis=1, keepdims=True)
    return out


def log_losses(theta: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return -np.log(np.maximum(activations(theta, layers, x)[-1][np.arange(len(y)), y], 1e-12))


def gradient(theta: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Gradient of the mean log loss plus alpha / 2 times the squared weights per row."""
    out, found = activations(theta, layers, x), np.empty_like(theta)
    delta = out[-1].copy()
    delta[np.arange(len(y)), y] -= 1
    delta /= len(y)
    views, targets = layer_views(theta, layers), layer_views(found, layers)
    for i in range(len(views) - 1, -1, -1):
        weights = views[i][0]
        targets[i][0][:] = out[i].T @ delta + alpha * weights / len(y)
        targets[i][1][:] = delta.sum(axis=0)
        delta = (delta @ weights.T) * out[i] * (1 - out[i])
    return found


def local_round(thetas: dict[int, np.ndarray], layers: Sequence[int], epochs: int, rate: float, alpha: float, batch: int, number: int):
    """The task of one round: holdout loss of the parameters received, then ``epochs`` over each Arrow batch."""

    def run(frames):
        part = TaskContext.get().partitionId()
        rngs = {seed: np.random.default_rng([seed, number, part]) for seed in thetas}
        new = {seed: theta.copy() for seed, theta in thetas.items()}
        moments = {seed: np.zeros((2, len(theta))) for seed, theta in thetas.items()}
        steps = dict.fromkeys(thetas, 0)
        held_loss, fitted, held = dict.fromkeys(thetas, 0.0), 0, 0
        for frame in frames:
            if not len(frame):
                continue
            x, y, out = np.stack(frame["x"].to_numpy()), frame["y"].to_numpy(), frame["held"].to_numpy(bool)
            fitted, held = fitted + int((~out).sum()), held + int(out.sum())
            for seed, theta in thetas.items():
                held_loss[seed] += float(log_losses(theta, layers, x[out], y[out]).sum())
                mine, (mean, square) = new[seed], moments[seed]
                for _ in range(epochs):
                    order = rngs[seed].permutation(np.flatnonzero(~out))
                    for at in range(0, len(order), batch):
                        rows = order[at : at + batch]
                        slope = gradient(mine, layers, x[rows], y[rows], alpha)
                        steps[seed] += 1
                        mean += 0.1 * (slope - mean)
                        square += 0.001 * (slope**2 - square)
                        spread = np.sqrt(square / (1 - 0.999 ** steps[seed])) + 1e-8
                        mine -= rate * mean / (1 - 0.9 ** steps[seed]) / spread
        for seed, theta in new.items():
            positions = np.concatenate([np.arange(len(theta)), [ROWS, HELD_LOSS, HELD_ROWS]])
            totals = np.concatenate([theta * fitted, [fitted, held_loss[seed], held]])
            yield pd.DataFrame({"seed": seed, "position": positions, "total": totals})

    return run


def train_networks(
    rows: DataFrame,
    layers: Sequence[int],
    seeds: Sequence[int],
    alpha: float,
    rate: float,
    batch: int,
    max_epochs: int,
    patience: int,
    local_epochs: int = 20,
) -> list[np.ndarray]:
    """Parameters with the lowest holdout loss for each seed.

    ``rows`` holds ``x`` (array of doubles), ``y`` (class number) and ``held`` (whether
    the row only judges when to stop), and should be cached. A network stops after
    ``patience`` epochs (in whole rounds) without a gain of 1e-4. Without holdout rows, the
    parameters of the last round are taken.
    """
    current = {seed: initial_parameters(layers, seed) for seed in seeds}
    best, loss, since = dict(current), dict.fromkeys(seeds, np.inf), dict.fromkeys(seeds, 0)
    done = number = 0
    while current:
        # once all epochs are done, a last round only scores what came of them
        epochs = min(local_epochs, max_epochs - done)
        task = local_round(current, layers, epochs, rate, alpha, batch, number)
        sums = rows.mapInPandas(task, "seed long, position long, total double").groupBy("seed", "position").agg(F.sum("total"))
        totals: dict[int, dict[int, float]] = {seed: {} for seed in current}
        for seed, position, total in sums.collect():
            totals[seed][position] = total
        for seed, found in totals.items():
            held = found.get(HELD_ROWS, 0)
            now = found[HELD_LOSS] / held if held else -number
            if now < loss[seed] - 1e-4:
                best[seed], loss[seed], since[seed] = current[seed], now, 0
            else:
                since[seed] += local_epochs
            if epochs == 0 or since[seed] >= patience or not found.get(ROWS):
                del current[seed]
            else:
                current[seed] = np.array([found[i] for i in range(len(best[seed]))]) / found[ROWS]
        done, number = done + epochs, number + 1
    return [best[seed] for seed in seeds]


def as_model(df: DataFrame, theta: np.ndarray, layers: Sequence[int]) -> MultilayerPerceptronClassificationModel:
    """An MLlib network with the given parameters; ``df`` only names the session."""
    row = df.sparkSession.createDataFrame([(Vectors.dense([0.0] * layers[0]), 0.0)], ["features", "label"])
    keep = MultilayerPerceptronClassifier(layers=list(layers), maxIter=0, initialWeights=Vectors.dense(theta))
    return keep.fit(row)


def fit_networks(x: DataFrame, layers: Sequence[int], seeds: Sequence[int], **settings) -> list[MultilayerPerceptronClassificationModel]:
    """One model per seed from rows with ``features``, ``label`` and ``part`` (fit or validation)."""
    rows = settled(x.select(
        vector_to_array("features").alias("x"), F.col("label").cast("int").alias("y"), (F.col("part") == "validation").alias("held")
    ), "network")
    try:
        return [as_model(x, theta, layers) for theta in train_networks(rows, layers, seeds, **settings)]
    finally:
        rows.unpersist()
