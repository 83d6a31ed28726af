"""Linear classifiers: what their many small jobs cost on a table of many partitions."""

from canicule.models.classifiers import fit_logistic


def test_iterations_run_a_task_per_core(spark, tasks_of):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 900, 1, 3 * cores).selectExpr(
        "sin(id) as a", "cos(3 * id) as b", "cast(sin(id) + cos(7 * id) > 0.3 as int) as y_heatwave", "1.0D as areal_weight"
    )
    iterations = [tasks for name, tasks in tasks_of(lambda: fit_logistic(rows, ["a", "b"], iterations=5)) if "treeAggregate" in name]
    assert iterations and max(iterations) <= cores
