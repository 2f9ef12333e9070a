"""Naive Bayes learners.

Multinomial naive Bayes is fitted from sufficient statistics - the summed
feature values per (class, term) - in one pass over the rows. Its
posterior is a softmax of a linear function, so it is scored by the same
broadcast linear scorer as the logistic models. Gaussian naive Bayes is fitted
from per-class means and population variances and scored with native column
expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.linear import LinearModel
from topicloom.operators.vectors import sum_matrices
from topicloom.session import ship_package


def fit_multinomial_nb(rows: DataFrame, n_classes: int, n_features: int,
                       alpha: float = 1.0, label_col: str = "y",
                       classes: list | None = None) -> LinearModel:
    """Multinomial NB on sparse rows (``idx``, ``val``, class index ``y``).

    Prior ``ln(n_c / n)`` (unsmoothed); likelihood
    ``ln((S_cj + alpha) / sum_j (S_cj + alpha))`` with ``S`` the summed values.
    """
    S, nc = nb_statistics(rows, n_classes, n_features, label_col)
    return nb_from_statistics(S, nc, alpha, classes)


def nb_statistics(rows: DataFrame, n_classes: int, n_features: int, label_col: str = "y",
                  kind: str = "sparse", col: str = "x") -> tuple[np.ndarray, np.ndarray]:
    """Summed feature values per (class, feature) and rows per class.

    Each task adds up its own rows in a matrix of the model's size, and the driver
    gets the sum of these matrices.
    """
    spark = rows.sparkSession
    ship_package(spark)
    K, V = n_classes, n_features
    values = [F.col(c).cast(t).alias(c) for c, t in (("idx", "array<int>"), ("val", "array<double>"))] \
        if kind == "sparse" else [F.col(col).cast("array<double>").alias("val")]

    def add(batches):
        total = np.zeros((K, V + 1))
        for batch in batches:
            c, val = batch["c"].to_numpy(), batch["val"]
            idx = batch["idx"].flatten().to_numpy() if kind == "sparse" else np.tile(np.arange(V), len(c))
            cell = np.repeat(c, pc.list_value_length(val).to_numpy()) * V + idx
            total[:, :V] += np.bincount(cell, val.flatten().to_numpy(), K * V).reshape(K, V)
            total[:, V] += np.bincount(c, minlength=K)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    totals = rows.select(F.col(label_col).cast("long").alias("c"), *values).mapInArrow(add, "total binary").rdd
    if not totals.getNumPartitions():
        return np.zeros((K, V)), np.zeros(K)
    total = sum_matrices(totals.map(lambda r: np.frombuffer(r["total"]).reshape(K, V + 1).copy()),
                         spark.sparkContext.defaultParallelism, float)
    return total[:, :V], total[:, V]


def binary_nb_stages(S: np.ndarray, nc: np.ndarray, order: list[int], alpha: float
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Cascade stages as binary NB: stage i separates class ``order[i]`` from
    the classes after it. Returns (W, b) with the positive-class log-odds
    ``W x + b`` per stage, derived from the class statistics alone."""
    W, b = [], []
    for i in range(len(order) - 1):
        pos, rest = order[i], order[i + 1:]
        s_pos, s_neg = S[pos], S[rest].sum(axis=0)
        n_pos, n_neg = nc[pos], nc[rest].sum()
        ll_pos = np.log((s_pos + alpha) / (s_pos + alpha).sum())
        ll_neg = np.log((s_neg + alpha) / (s_neg + alpha).sum())
        W.append(ll_pos - ll_neg)
        b.append(np.log(n_pos) - np.log(n_neg))
    return np.array(W), np.array(b)


def nb_from_statistics(S: np.ndarray, nc: np.ndarray, alpha: float,
                       classes: list | None = None) -> LinearModel:
    with np.errstate(divide="ignore"):
        prior = np.log(nc / nc.sum())
    sm = S + alpha
    loglik = np.log(sm / sm.sum(axis=1, keepdims=True))
    return LinearModel(loglik, prior, "softmax", classes or list(range(len(nc))))


def fit_gaussian_nb(df: DataFrame, dims: int, col: str = "features",
                    label_col: str = "label", var_floor: float = 1e-9) -> dict:
    """Per-class prior, means and population variances (+ ``var_floor``)."""
    a = F.col(col)
    aggs = [F.count("*").alias("n")]
    aggs += [F.avg(F.get(a, j)).alias(f"m{j}") for j in range(dims)]
    aggs += [F.var_pop(F.get(a, j)).alias(f"v{j}") for j in range(dims)]
    rows = df.groupBy(label_col).agg(*aggs).orderBy(label_col).collect()
    n = sum(r["n"] for r in rows)
    return {"classes": [r[label_col] for r in rows],
            "log_prior": [math.log(r["n"] / n) for r in rows],
            "mean": [[float(r[f"m{j}"]) for j in range(dims)] for r in rows],
            "var": [[float(r[f"v{j}"]) + var_floor for j in range(dims)] for r in rows]}


def gaussian_joint(params: dict, col: str = "features") -> list:
    """Per-class joint log likelihood columns, as native expressions."""
    out = []
    for lp, mean, var in zip(params["log_prior"], params["mean"], params["var"]):
        const = lp + sum(-0.5 * math.log(2 * math.pi * v) for v in var)
        m = F.array(*[F.lit(x) for x in mean])
        v2 = F.array(*[F.lit(2.0 * x) for x in var])
        quad = F.aggregate(
            F.transform(F.col(col), lambda x, i: (x - F.element_at(m, i + 1)) *
                        (x - F.element_at(m, i + 1)) / F.element_at(v2, i + 1)),
            F.lit(0.0), lambda acc, t: acc + t)
        out.append(F.lit(const) - quad)
    return out
