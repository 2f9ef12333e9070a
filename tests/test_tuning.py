"""The grid search over the optimiser's decay rates, and scores of copied texts."""

import numpy as np

from topicloom.operators.linear import GradientTrainer, Objective, Solver
from topicloom.operators.vectors import Block
from topicloom.plans import production_jobs, tuning_jobs


def test_each_grid_point_equals_a_run_of_its_own(spark):
    rng = np.random.default_rng(6)
    X, y = rng.random((60, 5)), rng.integers(0, 3, 60)
    rows = spark.createDataFrame([(list(range(5)), x.tolist(), int(c)) for x, c in zip(X, y)],
                                 "idx array<int>, val array<double>, y int")
    grid = [(0.5, 0.9), (0.8, 0.999), (0.95, 0.99)]
    together = tuning_jobs.fit_adam_grid(rows, 5, 3, grid, 20)
    block = Block.from_sparse([list(range(5))] * 60, X.tolist())
    seen = set()
    for i, point in enumerate(grid):
        alone = tuning_jobs.fit_adam_grid(rows, 5, 3, [point], 20)
        for name in ("logistic", "svm"):
            assert np.allclose(together[name][i](block), alone[name][0](block), atol=1e-12)
        seen.add(round(float(alone["logistic"][0](block)[0, 0]), 9))
    assert len(seen) == 3
    t = GradientTrainer.from_frame(rows, "sparse", 5)
    plain = [t.fit(Objective("logistic", 3), Solver("adam", 0.01, 5, beta1=b))[0] for b in (0.8, np.full(3, 0.8))]
    assert np.array_equal(*plain)


def test_copied_and_new_test_rows_add_up(spark, tiny):
    rows = {r["part"]: r for r in production_jobs.test_leakage(spark, tiny).collect()}
    every = rows.pop("all")
    info = {r["name"]: r["number"] for r in production_jobs.model_info(spark, tiny).where("kind = 'metric'").collect()}
    assert every["accuracy"] == info["test_accuracy"] and every["macro_f1"] == info["macro_f1"]
    assert sum(r["test_rows"] for r in rows.values()) == every["test_rows"]
    right = sum(r["test_rows"] * (r["accuracy"] or 0) for r in rows.values())
    assert abs(right / every["test_rows"] - every["accuracy"]) < 1e-12
