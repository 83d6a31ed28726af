"""Boosted trees by histograms against a plain split search, and their folds, saving and attributions."""

import numpy as np
import pytest
from canicule.models import boosting
from canicule.operators.splits import assign_folds

FEATURES = ["a", "b", "c"]


def plain_trees(x, y, w, rounds, depth, rate):
    """Scores after boosting with an exhaustive search over all thresholds, node by node."""
    score = np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h = (p - y) * w, p * (1 - p) * w

        def grow(rows, level):
            total_g, total_h = g[rows].sum(), h[rows].sum()
            best = (1e-9, None)
            for f in range(x.shape[1]) if level < depth else ():
                for cut in np.unique(x[rows, f]):
                    left = rows[x[rows, f] <= cut]
                    lg, lh = g[left].sum(), h[left].sum()
                    rg, rh = total_g - lg, total_h - lh
                    if lh >= 1 and rh >= 1:
                        gain = lg**2 / (lh + 1) + rg**2 / (rh + 1) - total_g**2 / (total_h + 1)
                        if gain > best[0] + 1e-12:
                            best = (gain, (f, cut))
            if best[1] is None:
                score[rows] -= rate * total_g / (total_h + 1)
            else:
                f, cut = best[1]
                grow(rows[x[rows, f] <= cut], level + 1)
                grow(rows[x[rows, f] > cut], level + 1)

        grow(np.arange(len(y)), 0)
    return score


@pytest.fixture(scope="module")
def table():
    r = np.random.default_rng(8)
    x = np.stack([r.integers(0, 20, 600), r.integers(0, 12, 600), r.integers(0, 5, 600)], axis=1).astype(float)
    y = ((x[:, 0] > 9) ^ (x[:, 1] > 5) ^ (r.random(600) < 0.1)).astype(float)
    return x, y, r.uniform(0.5, 1.5, 600)


def test_trees_equal_a_plain_split_search(spark, table, monkeypatch):
    monkeypatch.setattr(boosting, "FRESH", 2)
    x, y, w = table
    fold = np.arange(600) % 3 + 1
    rows = [(*map(float, a), i, float(b), float(c), int(f)) for i, (a, b, c, f) in enumerate(zip(x, y, w, fold))]
    df = spark.createDataFrame(rows, "a double, b double, c double, key long, y double, w double, fold int").repartition(3)
    models = boosting.fit_boosted(df, FEATURES, [0, 2], rounds=5, depth=3, rate=0.3, row_share=1.0, feature_share=1.0)
    for model, used in zip(models, (fold > 0, fold != 2)):
        found = model.trees.margins(x[used], model.trees.cut)
        assert np.allclose(found, plain_trees(x[used], y[used], w[used], 5, 3, 0.3), atol=1e-9)


def test_samples_have_their_share():
    keys = np.arange(50_000, dtype=np.uint64)
    drawn = [boosting.sampled(keys, tree, 0.9, 42) for tree in range(2)]
    assert all(abs(d.mean() - 0.9) < 0.01 for d in drawn)
    assert abs((drawn[0] & drawn[1]).mean() - 0.81) < 0.01


def test_every_core_gets_a_task_where_rows_are_many(spark):
    cores = spark.sparkContext.defaultParallelism
    assert boosting.task_count(spark.range(boosting.LEAST_ROWS)) == 1
    assert boosting.task_count(spark.range(boosting.LEAST_ROWS * cores * 2)) == cores


def test_histograms_are_added_up_by_few_tasks(spark, table, tasks_of):
    x, y, w = table
    rows = [(*map(float, a), i, float(b), float(c), 1) for i, (a, b, c) in enumerate(zip(x, y, w))]
    df = spark.createDataFrame(rows, "a double, b double, c double, key long, y double, w double, fold int").coalesce(1)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        stages = tasks_of(lambda: boosting.fit_boosted(df, FEATURES, [0], rounds=1, depth=2))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(n for _, n in stages) == 1
