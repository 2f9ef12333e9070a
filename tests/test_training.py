"""Training and AUC do not depend on how rows are partitioned; steps leave nothing behind."""

import os

import numpy as np
from pyspark.sql import functions as F

from topicloom.operators.linear import GradientTrainer, Objective, Solver, fit_multinomial
from topicloom.operators.metrics import roc_auc


def test_softmax_reaches_the_optimum_on_any_number_of_partitions(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 6)) * (rng.random((400, 6)) < 0.5)
    y = (x @ rng.standard_normal((6, 3)) + rng.gumbel(size=(400, 3))).argmax(1)
    rows = [([int(i) for i in np.flatnonzero(v)], [float(a) for a in v[v != 0]], int(k)) for v, k in zip(x, y)]
    df = spark.createDataFrame(rows, "idx array<int>, val array<double>, y int")
    weights = np.array([1.0, 2.0, 0.5])
    one, many = (fit_multinomial(df.repartition(n), "sparse", 6, 3, C=0.5, wclass=weights) for n in (1, 16))
    assert abs(one[2][-1] - many[2][-1]) < 1e-6 and one[2][-1] < one[2][0]
    W, b, _ = one
    z = x @ W.T + b
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    s = weights[y]
    gradient = ((p - np.eye(3)[y]) * s[:, None]).T @ x / s.sum() + W / (0.5 * len(x))
    assert np.abs(gradient).max() < 2e-3


def test_auc_of_many_distinct_scores(spark):
    n = 200_000
    df = spark.range(n, numPartitions=7).select(
        (F.rand(1) + 0.0).alias("p1"), F.col("id")).withColumn(
        "label", (F.rand(2) < F.col("p1")).cast("int"))
    df = df.persist()
    rows = df.select("p1", "label").toPandas()
    ranks = rows["p1"].rank()
    pos = rows["label"] == 1
    want = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert abs(roc_auc(df).first()["auc"] - want) < 1e-9
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_steps_of_large_models_leave_no_weights_on_the_driver(spark):
    rng = np.random.default_rng(5)
    n, d = 60, 11_000
    x = np.zeros((n, d))
    x[np.arange(n), rng.integers(0, 50, n)] = rng.random(n)
    y = np.arange(n) % 2
    rows = [([int(np.flatnonzero(v)[0])], [float(v.sum())], int(k)) for v, k in zip(x, y)]
    df = spark.createDataFrame(rows, "idx array<int>, val array<double>, y int").repartition(7)
    trainer = GradientTrainer.from_frame(df, "sparse", d)
    kept = len(os.listdir(spark.sparkContext._temp_dir))
    W, b, _ = trainer.fit(Objective("logistic", 2, reg=1.0), Solver("gd", 0.5, 3))
    trainer.release()
    assert len(os.listdir(spark.sparkContext._temp_dir)) == kept
    want, bias = np.zeros((2, d)), np.zeros(2)
    for _ in range(3):
        r = 1 / (1 + np.exp(-(x @ want.T + bias))) - np.eye(2)[y]
        want, bias = want - 0.5 * (r.T @ x + want) / n, bias - 0.5 * r.mean(0)
    assert np.abs(W - want).max() < 1e-8 and np.abs(b - bias).max() < 1e-8
