"""Classifier networks: gradients, scoring by MLlib, and learning."""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from canicule.models import networks
from canicule.models.classifiers import fit_mlp

LAYERS = [3, 4, 3, 2]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x, y, theta, alpha = rng.normal(size=(7, 3)), rng.integers(0, 2, 7), networks.initial_parameters(LAYERS, 5), 0.3

    def loss(t):
        penalty = sum(float((w**2).sum()) for w, _ in networks.layer_views(t, LAYERS))
        return networks.log_losses(t, LAYERS, x, y).mean() + alpha / 2 * penalty / len(y)

    steps = np.eye(len(theta)) * 1e-6
    expected = [(loss(theta + s) - loss(theta - s)) / 2e-6 for s in steps]
    np.testing.assert_allclose(networks.gradient(theta, LAYERS, x, y, alpha), expected, atol=1e-7)


def test_mllib_scores_as_trained(spark):
    x, theta = np.random.default_rng(2).normal(size=(5, 3)), networks.initial_parameters(LAYERS, 6)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "i int, x array<double>")
    model = networks.as_model(df, theta, LAYERS)
    got = model.transform(df.withColumn("features", array_to_vector("x"))).orderBy("i").select(vector_to_array("probability")).collect()
    np.testing.assert_allclose([r[0] for r in got], networks.activations(theta, LAYERS, x)[-1], atol=1e-12)


def test_networks_learn_a_rule_that_is_not_linear(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, (3000, 2))
    rows = [(r.tolist(), int(r[0] * r[1] > 0), bool(i % 10 == 0)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "x array<double>, y int, held boolean").repartition(3).cache()
    found = networks.train_networks(df, [2, 16, 2], [1, 2], alpha=1e-4, rate=1e-2, batch=64, max_epochs=80, patience=40)
    fresh = rng.uniform(-1, 1, (1000, 2))
    for theta in found:
        right = networks.activations(theta, [2, 16, 2], fresh)[-1].argmax(axis=1) == (fresh.prod(axis=1) > 0)
        assert right.mean() > 0.9
    df.unpersist()


def test_holdout_rows_alone_train_nothing(spark):
    df = spark.createDataFrame([([0.5], 1, True)], "x array<double>, y int, held boolean")
    (theta,) = networks.train_networks(df, [1, 2], [4], alpha=0, rate=0.1, batch=8, max_epochs=10, patience=5)
    np.testing.assert_array_equal(theta, networks.initial_parameters([1, 2], 4))


def test_training_rounds_do_not_carry_the_holdout_choice(spark, monkeypatch):
    plans, train = [], networks.train_networks
    monkeypatch.setattr(networks, "train_networks", lambda rows, *a, **k: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or train(rows, *a, **k))
    rows = spark.range(60).select(
        F.date_add(F.lit("2020-03-01").cast("date"), F.col("id").cast("int")).alias("date"), F.lit(10.0).alias("latitude"), F.lit(70.0).alias("longitude"),
        (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 2).cast("int").alias("y_heatwave"),
    )
    fit_mlp(rows, ["a"], max_epochs=1)
    assert len(plans) == 1 and "Window" not in plans[0]
