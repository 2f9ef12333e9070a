"""Learners on the numeric demo set: Gaussian NB, logistic and SVM by Adam or
gradient descent, Platt and cross-validated calibration, a random forest,
and scoring from exported parameter tables."""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import sigmoid
from topicloom.operators import metrics, sampling
from topicloom.operators.audit import finite_rows
from topicloom.operators.bayes import fit_gaussian_nb, gaussian_joint
from topicloom.operators.features import apply_scaler, fit_scaler
from topicloom.operators.linear import GradientTrainer, Objective, Solver
from topicloom.operators import trees
from topicloom.session import materialize, read_table, work_dir

DIMS = 30


def dense_rows(spark: SparkSession, data_dir: str, dims: int = DIMS) -> DataFrame:
    """Rows whose feature array holds ``dims`` finite values."""
    d = read_table(spark, data_dir, "dense_samples", ["sample_id", "features", "label"])
    return finite_rows(d, dims)


def scaled_rows(spark: SparkSession, data_dir: str, dims: int = DIMS):
    d = dense_rows(spark, data_dir, dims)
    p = fit_scaler(d, "standard", dims)
    return materialize(apply_scaler(d, p, "features", "x")), p


def weight_table(spark: SparkSession, W: np.ndarray, b: np.ndarray,
                 class_labels: list | None = None) -> DataFrame:
    rows = []
    for k in range(W.shape[0]):
        prefix = (int(class_labels[k]),) if class_labels is not None else ()
        rows.append(prefix + (-1, float(b[k])))
        rows += [prefix + (j, float(W[k, j])) for j in range(W.shape[1])]
    schema = ("class_label int, " if class_labels is not None else "") + \
        "position int, weight double"
    return spark.createDataFrame(rows, schema)


def _label_counts(df: DataFrame) -> tuple[int, int]:
    c = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    return int(c.get(0, 0)), int(c.get(1, 0))


def fit_logistic_dense(df: DataFrame, dims: int, C: float = 1.0, lr: float = 0.01,
                       epochs: int = 100, balanced: bool = True, col: str = "x"):
    n0, n1 = _label_counts(df)
    n = n0 + n1
    tr = GradientTrainer.from_frame(df.select(F.col(col).alias("x"), F.col("label").alias("y")),
                                    "dense", dims)
    wpos = [n / (2 * n1)] if balanced and n1 else None
    wneg = [n / (2 * n0)] if balanced and n0 else None
    if wpos is None or wneg is None:
        wpos = wneg = None
    W, b, _ = tr.fit(Objective("logistic", 1, reg=1.0 / C, wpos=wpos, wneg=wneg),
                     Solver("adam", lr, epochs))
    tr.release()
    return W, b


def fit_svm_dense(df: DataFrame, dims: int, lam: float = 0.01, lr: float = 0.01,
                  epochs: int = 50, beta1: float = 0.9, col: str = "x"):
    tr = GradientTrainer.from_frame(df.select(F.col(col).alias("x"), F.col("label").alias("y")),
                                    "dense", dims)
    W, b, _ = tr.fit(Objective("hinge", 1, reg=lam), Solver("adam", lr, epochs, beta1=beta1))
    tr.release()
    return W, b


def margin(W: np.ndarray, b: np.ndarray, col: str = "x", k: int = 0):
    w = F.array(*[F.lit(float(v)) for v in W[k]])
    return F.aggregate(F.zip_with(F.col(col), w, lambda x, y: x * y), F.lit(float(b[k])),
                       lambda a, t: a + t)


def fit_platt(df_margins: DataFrame, balanced: bool = True, lr: float = 0.1,
              epochs: int = 100):
    """Logistic fit of label on the single margin feature ``f``."""
    d = df_margins.select(F.array(F.col("f")).alias("x"), "label")
    W, b = fit_logistic_dense(d, 1, 1.0, lr, epochs, balanced)
    return float(W[0, 0]), float(b[0])


def gaussian_nb_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian NB fitted and applied on the finite demo rows."""
    d = dense_rows(spark, data_dir)
    p = fit_gaussian_nb(d, DIMS)
    j = gaussian_joint(p, "features")
    by_class = dict(zip(p["classes"], j))
    # A class without rows is impossible.
    j0, j1 = (by_class.get(c, F.lit(float("-inf"))) for c in (0, 1))
    return d.select("sample_id", "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(j0 - j1))).alias("p1"),
                    F.when(j1 > j0, 1).otherwise(0).alias("prediction"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the Gaussian NB scores."""
    return metrics.roc_auc(gaussian_nb_dense(spark, data_dir), "label", "p1")


def logistic_adam_dense(spark: SparkSession, data_dir: str, C: float = 1.0,
                        lr: float = 0.01, epochs: int = 100) -> DataFrame:
    """Balanced L2 logistic regression by full-batch Adam; weights."""
    d, _ = scaled_rows(spark, data_dir)
    W, b = fit_logistic_dense(d, DIMS, C, lr, epochs, True)
    return weight_table(spark, W, b)


def svm_adam_dense(spark: SparkSession, data_dir: str, lam: float = 0.01, lr: float = 0.01,
                   epochs: int = 50) -> DataFrame:
    """L2 hinge-loss SVM by full-batch Adam; weights."""
    d, _ = scaled_rows(spark, data_dir)
    W, b = fit_svm_dense(d, DIMS, lam, lr, epochs)
    return weight_table(spark, W, b)


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt scaling of the SVM margins: intercept B at -1, slope A at 0."""
    d, _ = scaled_rows(spark, data_dir)
    W, b = fit_svm_dense(d, DIMS)
    A, B = fit_platt(d.withColumn("f", margin(W, b)))
    return spark.createDataFrame([(-1, B), (0, A)], "position int, weight double")


def calibrate_cv(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Mean of k fold-wise Platt-calibrated SVMs."""
    d, _ = scaled_rows(spark, data_dir)
    folds = materialize(sampling.stratified_folds(d, k, seed, "label", ["sample_id"]))

    def fit_fold(f):
        train = folds.filter(F.col("fold") != f)
        cal = folds.filter(F.col("fold") == f)
        W, b = fit_svm_dense(train, DIMS)
        A, B = fit_platt(cal.withColumn("f", margin(W, b)), balanced=False)
        return W, b, A, B

    # the folds are independent; their step jobs run side by side
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=k) as pool:
        fitted = list(pool.map(fit_fold, range(k)))
    probs = [sigmoid(F.lit(A) * margin(W, b) + F.lit(B)) for W, b, A, B in fitted]
    p = sum(probs[1:], probs[0]) / F.lit(float(k))
    return folds.select("sample_id", p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0))


def logistic_gd_ovr(spark: SparkSession, data_dir: str, lr: float = 0.01,
                    iterations: int = 1000) -> DataFrame:
    """Unregularised one-vs-rest logistic regression by gradient descent."""
    d, _ = scaled_rows(spark, data_dir)
    tr = GradientTrainer.from_frame(d.select("x", F.col("label").alias("y")), "dense", DIMS)
    W, b, _ = tr.fit(Objective("logistic", 2, reg=0.0), Solver("gd", lr, iterations))
    tr.release()
    return weight_table(spark, W, b, [0, 1])


def svm_gd_dense(spark: SparkSession, data_dir: str, C: float = 1.0, lr: float = 0.001,
                 iterations: int = 1000) -> DataFrame:
    """Linear SVM by gradient descent on C * mean hinge + squared norm."""
    d, _ = scaled_rows(spark, data_dir)
    tr = GradientTrainer.from_frame(d.select("x", F.col("label").alias("y")), "dense", DIMS)
    W, b, _ = tr.fit(Objective("hinge", 1, reg=2.0, data_scale=C), Solver("gd", lr, iterations))
    tr.release()
    return weight_table(spark, W, b)


def random_forest_dense(spark: SparkSession, data_dir: str, n_trees: int = 10,
                        depth: int = 5, seed: int = 42) -> DataFrame:
    """Forest votes and mean leaf probability per finite row."""
    d = materialize(dense_rows(spark, data_dir).withColumnRenamed("features", "x"))
    model = trees.fit_forest(d, DIMS, n_trees, depth, seed)
    nodes = trees.node_table(spark, model)
    s = trees.forest_scores(d, nodes)
    return s.select("sample_id", F.col("votes1").cast("int"), "p_forest",
                    trees.forest_prediction(F.col("votes1"), F.col("p_forest"), n_trees)
                    .alias("prediction"))


def export_dense_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        seed: int = 42) -> dict[str, str]:
    """Fit scaler, logistic, Gaussian NB, Platt-calibrated SVM and forest and
    write one parameter table per kind; returns the table paths."""
    d, scaler = scaled_rows(spark, data_dir)
    W, b = fit_logistic_dense(d, DIMS)
    gp = fit_gaussian_nb(d, DIMS, "x")
    Ws, bs = fit_svm_dense(d, DIMS)
    A, B = fit_platt(d.withColumn("f", margin(Ws, bs)))
    forest = trees.fit_forest(d, DIMS, 10, 5, seed)
    base = work_dir(spark, "dense-params", out_dir)
    tables = {
        "scaler": spark.createDataFrame(
            [(j, scaler["shift"][j], scaler["scale"][j]) for j in range(DIMS)],
            "position int, mean double, scale double"),
        "linear": weight_table(spark, np.vstack([W, Ws]), np.concatenate([b, bs]), [0, 1])
        .withColumn("model", F.when(F.col("class_label") == 0, "logistic").otherwise("svm"))
        .drop("class_label"),
        "gaussian": spark.createDataFrame(
            [(int(c), j, gp["mean"][i][j], gp["var"][i][j], gp["log_prior"][i])
             for i, c in enumerate(gp["classes"]) for j in range(DIMS)],
            "class_label int, position int, mean double, var double, log_prior double"),
        "platt": spark.createDataFrame([(A, B)], "a double, b double"),
        "tree_nodes": trees.node_table(spark, forest),
    }
    paths = {}
    for name, t in tables.items():
        p = f"{base}/{name}"
        t.write.mode("overwrite").parquet(p)
        paths[name] = p
    return paths


def _read_params(spark, paths):
    return {k: spark.read.parquet(v) for k, v in paths.items()}


def score_from_parameters(df: DataFrame, params: dict[str, DataFrame], dims: int = DIMS
                          ) -> DataFrame:
    """Score rows (``features``) from parameter tables only.

    The tables are small (per dimension, per class, per tree node); they are
    turned into native expressions, so scoring is a narrow map over the rows.
    Rows with a non-finite feature get null scores.
    """
    sc = sorted(params["scaler"].collect(), key=lambda r: r["position"])
    scaled = apply_scaler(df, {"shift": [r["mean"] for r in sc],
                               "scale": [r["scale"] for r in sc]}, "features", "x")
    lin = {}
    for r in params["linear"].collect():
        lin.setdefault(r["model"], {})[r["position"]] = r["weight"]

    def lin_margin(name):
        w = lin[name]
        return margin(np.array([[w[j] for j in range(dims)]]), np.array([w[-1]]))
    g = {}
    for r in params["gaussian"].collect():
        g.setdefault(r["class_label"], []).append(r)
    gp = {"classes": [], "log_prior": [], "mean": [], "var": []}
    for c in sorted(g):
        rs = sorted(g[c], key=lambda r: r["position"])
        gp["classes"].append(c)
        gp["log_prior"].append(rs[0]["log_prior"])
        gp["mean"].append([r["mean"] for r in rs])
        gp["var"].append([r["var"] for r in rs])
    joints = gaussian_joint(gp, "x")
    i0, i1 = gp["classes"].index(0), gp["classes"].index(1)
    pl = params["platt"].first()
    s = scaled.withColumn("p_logistic", sigmoid(lin_margin("logistic")))
    s = s.withColumn("p_gaussian", F.lit(1.0) / (F.lit(1.0) + F.exp(joints[i0] - joints[i1])))
    s = s.withColumn("p_svm", sigmoid(F.lit(pl["a"]) * lin_margin("svm") + F.lit(pl["b"])))
    s = trees.forest_scores(s, params["tree_nodes"], "x").withColumnRenamed("votes1", "_v")
    s = s.withColumn("probability", (F.col("p_logistic") + F.col("p_gaussian") +
                                     F.col("p_svm") + F.col("p_forest")) / 4.0)
    return s.select("sample_id", "p_logistic", "p_gaussian", "p_svm", "p_forest",
                    "probability",
                    F.when(F.col("probability") >= 0.5, 1).otherwise(0).alias("prediction"))


def score_dense_from_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dense models, then score every sample from the tables."""
    paths = export_dense_models(spark, data_dir)
    params = _read_params(spark, paths)
    allrows = read_table(spark, data_dir, "dense_samples", ["sample_id", "features", "label"])
    fin = finite_rows(allrows, DIMS)
    scored = score_from_parameters(fin, params)
    return allrows.select("sample_id").join(scored, "sample_id", "left")


def export_dense_models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported parameter tables, listed with their row counts."""
    paths = export_dense_models(spark, data_dir)
    rows = [(k, v, spark.read.parquet(v).count()) for k, v in paths.items()]
    return spark.createDataFrame(rows, "kind string, path string, rows long")
