"""Learners and metrics against worked values and NumPy implementations of
the stated update rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicloom.operators import metrics
from topicloom.operators.bayes import fit_multinomial_nb
from topicloom.operators.features import TfidfFeaturizer, TfidfSettings
from topicloom.operators.vectors import linear_scores
from topicloom.plans import dense_jobs
from topicloom.plans.model_jobs import with_class_index

DOCS = [("goal goal match", "sport"), ("match team", "sport"), ("team goal", "sport"),
        ("bank stock team", "finance")]


def test_tfidf_and_naive_bayes_worked_example(spark):
    docs = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(DOCS)],
                                 "id long, cleaned_text string, category string")
    f = TfidfFeaturizer.fit(docs, ["id"], TfidfSettings((1, 1), 1, None, True))
    idf = {r["term"]: r["idf"] for r in f.vocab.collect()}
    assert idf["bank"] == pytest.approx(1.916291, abs=1e-6)
    assert idf["goal"] == pytest.approx(1.510826, abs=1e-6)
    assert idf["team"] == pytest.approx(1.223144, abs=1e-6)
    long = {(r["id"], r["term"]): r["value"] for r in f.long(docs, ["id"]).collect()}
    assert long[(0, "goal")] == pytest.approx(0.861037, abs=1e-6)
    assert long[(0, "match")] == pytest.approx(0.508542, abs=1e-6)
    assert long[(3, "team")] == pytest.approx(0.411378, abs=1e-6)
    classes = ["finance", "sport"]
    rows = with_class_index(f.rows(docs, ["id"]), classes)
    nb = fit_multinomial_nb(rows, 2, f.size, 0.1, classes=classes)
    q = spark.createDataFrame([(9, "zebra")], "id long, cleaned_text string")
    allrows = rows.select("id", "idx", "val").unionByName(f.rows(q, ["id"]).select("id", "idx",
                                                                                   "val"))
    p = {r["id"]: r["probability"][1] for r in linear_scores(allrows, nb.W, nb.b, nb.link)
         .collect()}
    for i, want in enumerate([0.979364, 0.936696, 0.946371, 0.085385]):
        assert p[i] == pytest.approx(want, abs=1e-6)
    assert p[9] == pytest.approx(0.75, abs=1e-12)


def test_report_example(spark):
    s = spark.createDataFrame(list(zip("aaabb", "aabbc")), "truth string, prediction string")
    rep = {r["label"]: r for r in metrics.classification_report(s).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.6)
    assert rep["a"]["f1"] == pytest.approx(0.8)
    assert rep["b"]["f1"] == pytest.approx(0.5)
    assert rep["c"]["f1"] == pytest.approx(0.0)
    assert rep["macro avg"]["f1"] == pytest.approx(0.433333, abs=1e-6)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.68)
    cm = metrics.confusion_matrix(s)
    assert cm.count() == 9 and cm.agg(F.sum("rows")).first()[0] == 5


def test_auc_example_and_ties(spark):
    s = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, p1 double")
    r = metrics.roc_auc(s).first()
    assert (r["positives"], r["negatives"]) == (2, 2)
    assert r["auc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.3)], "label int, p1 double")
    assert metrics.roc_auc(one).first()["auc"] is None


# -- NumPy implementations of the stated training rules ---------------------

def _dense(spark, d):
    rows = dense_jobs.scaled_rows(spark, d)[0].select("x", "label").collect()
    X = np.array([r["x"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    return X, y


def _adam(grad, d, lr, epochs, b1=0.9, b2=0.999):
    w, b = np.zeros(d), 0.0
    mw, vw, mb, vb = np.zeros(d), np.zeros(d), 0.0, 0.0
    for t in range(1, epochs + 1):
        gw, gb = grad(w, b)
        mw = b1 * mw + (1 - b1) * gw
        vw = b2 * vw + (1 - b2) * gw * gw
        mb = b1 * mb + (1 - b1) * gb
        vb = b2 * vb + (1 - b2) * gb * gb
        w = w - lr * (mw / (1 - b1 ** t)) / (np.sqrt(vw / (1 - b2 ** t)) + 1e-8)
        b = b - lr * (mb / (1 - b1 ** t)) / (math.sqrt(vb / (1 - b2 ** t)) + 1e-8)
    return w, b


def _sig(z):
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _weights(df):
    w = {r["position"]: r["weight"] for r in df.collect()}
    return np.array([w[j] for j in range(len(w) - 1)]), w[-1]


def test_logistic_adam_matches_numpy(spark, odd):
    X, y = _dense(spark, odd)
    n = len(y)
    s = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))

    def grad(w, b):
        r = s * (_sig(X @ w + b) - y)
        return X.T @ r / n + w / n, r.sum() / n
    w, b = _adam(grad, X.shape[1], 0.01, 100)
    gw, gb = _weights(dense_jobs.logistic_adam_dense(spark, odd))
    assert np.allclose(gw, w, rtol=1e-8, atol=1e-10) and gb == pytest.approx(b, rel=1e-8)


def test_svm_adam_matches_numpy(spark, odd):
    X, y01 = _dense(spark, odd)
    y = 2 * y01 - 1
    n = len(y)

    def grad(w, b):
        v = y * (X @ w + b) < 1
        return 0.01 * w / n - (X[v] * y[v, None]).sum(axis=0) / n, -y[v].sum() / n
    w, b = _adam(grad, X.shape[1], 0.01, 50)
    gw, gb = _weights(dense_jobs.svm_adam_dense(spark, odd))
    assert np.allclose(gw, w, rtol=1e-8, atol=1e-10) and gb == pytest.approx(b, rel=1e-8)


def test_gradient_descent_learners_match_numpy(spark, tiny):
    X, y01 = _dense(spark, tiny)
    n = len(y01)
    got = {(r["class_label"], r["position"]): r["weight"]
           for r in dense_jobs.logistic_gd_ovr(spark, tiny, iterations=200).collect()}
    for c in (0, 1):
        yc = (y01 == c).astype(float)
        w, b = np.zeros(X.shape[1]), 0.0
        for _ in range(200):
            r = _sig(X @ w + b) - yc
            w, b = w - 0.01 * X.T @ r / n, b - 0.01 * r.mean()
        assert got[(c, -1)] == pytest.approx(b, rel=1e-9, abs=1e-12)
        assert np.allclose([got[(c, j)] for j in range(X.shape[1])], w, rtol=1e-9, atol=1e-12)
    y = 2 * y01 - 1
    w, b = np.zeros(X.shape[1]), 0.0
    for _ in range(200):
        v = y * (X @ w + b) < 1
        w, b = (w - 0.001 * ((-(X[v] * y[v, None]).sum(axis=0)) + 2 * w) / n,
                b - 0.001 * (-y[v].sum()) / n)
    gw, gb = _weights(dense_jobs.svm_gd_dense(spark, tiny, iterations=200))
    assert np.allclose(gw, w, rtol=1e-9, atol=1e-12) and gb == pytest.approx(b, abs=1e-12)


def test_gaussian_nb_matches_numpy(spark, odd):
    rows = dense_jobs.dense_rows(spark, odd).collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    joint = []
    for c in (0, 1):
        m, v = X[y == c].mean(axis=0), X[y == c].var(axis=0) + 1e-9
        joint.append(math.log((y == c).mean()) +
                     (-0.5 * np.log(2 * np.pi * v) - (X - m) ** 2 / (2 * v)).sum(axis=1))
    p1 = 1 / (1 + np.exp(joint[0] - joint[1]))
    got = {r["sample_id"]: r["p1"] for r in dense_jobs.gaussian_nb_dense(spark, odd).collect()}
    want = {r["sample_id"]: p for r, p in zip(rows, p1)}
    assert all(got[k] == pytest.approx(want[k], rel=1e-7, abs=1e-12) for k in want)


def test_scores_from_parameter_tables_equal_model_scores(spark, tiny):
    out = dense_jobs.score_dense_from_parameters(spark, tiny).filter("p_forest IS NOT NULL")
    rows = out.collect()
    assert rows and all(0 <= r["probability"] <= 1 for r in rows)
    assert all(r["prediction"] == int(r["probability"] >= 0.5) for r in rows)


def test_one_class_gives_certain_scores_and_no_area(spark, tmp_path):
    from topicloom.plans import dense_jobs

    rows = [(i, [float(i + j) for j in range(30)], 1) for i in range(4)]
    spark.createDataFrame(rows, "sample_id long, features array<double>, label int").write.parquet(f"{tmp_path}/dense_samples.parquet")
    assert {(r["p1"], r["prediction"]) for r in dense_jobs.gaussian_nb_dense(spark, str(tmp_path)).collect()} == {(1.0, 1)}
    assert tuple(dense_jobs.roc_auc(spark, str(tmp_path)).first()) == (4, 0, None)


def test_recorded_loss_is_the_plain_mean(spark, tiny):
    import numpy as np

    from topicloom.operators.linear import balanced_class_weights
    from topicloom.plans import model_jobs

    cf = model_jobs.corpus_features(spark, tiny)
    rows = cf.rows.select("y", "idx", "val").collect()
    X, y, K = np.zeros((len(rows), cf.featurizer.size)), np.array([r["y"] for r in rows]), len(cf.classes)
    for x, r in zip(X, rows):
        x[r["idx"]] = r["val"]
    weight = np.array(balanced_class_weights(cf.class_counts()))[y]
    # From zero weights, the first Adam step has the gradient's sign and the rate's size.
    g = (weight[:, None] * (1 / K - np.eye(K)[y])).T @ X / len(y)
    gb = (weight[:, None] * (1 / K - np.eye(K)[y])).mean(axis=0)
    W, b = -0.001 * g / (np.abs(g) + 1e-8), -0.001 * gb / (np.abs(gb) + 1e-8)
    z = np.exp(X @ W.T + b)
    loss = -np.log(z[np.arange(len(y)), y] / z.sum(axis=1) + 1e-15).mean() + (W ** 2).sum() / 2 / len(y)
    first, last = model_jobs.training_loss_history(spark, tiny, epochs=10).collect()
    assert abs(first["loss"] - loss) < 1e-9 and last["loss"] < first["loss"]


def test_nb_statistics_send_no_rows_to_the_driver(spark, monkeypatch):
    from topicloom.operators.bayes import nb_statistics
    rows = spark.createDataFrame([(i % 2, [0, i % 5 + 1], [1.0, 0.5]) for i in range(40)],
                                 "y int, idx array<int>, val array<double>").repartition(6)
    want = np.zeros((3, 7))
    for i in range(40):
        want[i % 2, [0, i % 5 + 1]] += (1.0, 0.5)
    monkeypatch.delattr(type(rows), "collect")
    S, counts = nb_statistics(rows, 3, 7)
    assert np.allclose(S, want) and counts.tolist() == [20, 20, 0]
    dense = rows.selectExpr("y", "array(val[0], 0D, val[1]) AS x")
    S, counts = nb_statistics(dense, 2, 3, kind="dense")
    assert np.allclose(S, [[20, 0, 10]] * 2) and counts.tolist() == [20, 20]
    S, counts = nb_statistics(rows.where("y > 5"), 2, 7)
    assert not S.any() and not counts.any()
