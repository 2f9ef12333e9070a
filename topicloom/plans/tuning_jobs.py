"""Model selection: grid search, vectoriser search, cap sweep, balancing,
model and feature comparisons, the staged cascade and Word2Vec + softmax.

Every candidate in a comparison is fitted on the same cached training blocks
and scored on the same cached evaluation blocks; evaluation of many models
is one pass that accumulates a confusion matrix per model.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.operators import embeddings as emb, metrics, sampling
from topicloom.operators.bayes import nb_from_statistics, nb_statistics
from topicloom.operators.corpus import sorted_classes
from topicloom.operators.features import (
    TfidfFeaturizer, TfidfSettings, apply_scaler, dense_index, doc_terms, fit_scaler,
    fit_vocabulary, sparse_rows, tfidf_long)
from topicloom.operators.linear import (
    GradientTrainer, LinearModel, Objective, Solver, balanced_class_weights,
    balanced_ovr_weights, fit_multinomial, link_fn)
from topicloom.operators.resample import smote_sparse
from topicloom.operators.vectors import linear_scores, margins
from topicloom.plans.common import CORPUS_KEY, cleaned_corpus, corpus
from topicloom.plans.model_jobs import with_class_index
from topicloom.plans.production_jobs import (
    fit_calibrated_svm, params_path, production_bundle, split_corpus, train_production_model)
from topicloom.session import materialize, read_table, work_dir
from topicloom.sources.bundle import read_json, save_bundle, write_json

NB_ALPHA = 0.1


def _counts(rows: DataFrame, k: int, col: str = "y") -> np.ndarray:
    c = np.zeros(k)
    for r in rows.groupBy(col).count().collect():
        c[r[col]] = r["count"]
    return c


def _featurize(train_docs, eval_docs, classes, settings):
    f = TfidfFeaturizer.fit(train_docs, CORPUS_KEY, settings)
    tr = materialize(with_class_index(f.rows(train_docs, CORPUS_KEY), classes))
    ev = materialize(with_class_index(f.rows(eval_docs, CORPUS_KEY), classes))
    return f, tr, ev


def _scores(ev_rows: DataFrame, models: list, k: int, kind: str = "sparse", dim: int = 0):
    """(accuracy, macro F1) per model on the evaluation rows, in one pass."""
    t = GradientTrainer.from_frame(ev_rows, kind, dim)
    cms = t.confusions(models, k)
    t.release()
    return [metrics.macro_f1_from_confusion(cm) for cm in cms]


def _nb(tr_rows, k, V, alpha=NB_ALPHA, kind="sparse", col="x"):
    S, nc = nb_statistics(tr_rows, k, V, kind=kind, col=col)
    return nb_from_statistics(S, nc, alpha)


def _softmax(tr, k, V, kind="sparse"):
    W, b, _ = fit_multinomial(tr, kind, V, k, wclass=balanced_class_weights(_counts(tr, k)))
    return W, b


def _ovr_logistic(tr, k, V, kind="sparse", weights="balanced", lr=0.01, epochs=100):
    t = GradientTrainer.from_frame(tr, kind, V)
    counts = _counts(tr, k)
    wpos = wneg = wclass = None
    if weights == "balanced":
        wpos, wneg = balanced_ovr_weights(counts)
    elif weights == "class":
        wclass = balanced_class_weights(counts)
    W, b, _ = t.fit(Objective("logistic", k, reg=1.0, wpos=wpos, wneg=wneg, wclass=wclass),
                    Solver("adam", lr, epochs))
    t.release()
    return W, b


def _ovr_sigmoid(W, b):
    return lambda blk: link_fn("ovr_sigmoid", margins(blk, W, b))


# -- grid search ------------------------------------------------------------

NB_GRID = [0.01, 0.1, 0.5, 1.0]
SOFTMAX_GRID = [(lr, ep) for lr in (0.001, 0.01) for ep in (50, 100)]
SVM_GRID = [(lam, ep) for lam in (0.001, 0.01, 0.1) for ep in (50, 100)]


def tune_hyperparameters(spark: SparkSession, data_dir: str, k_folds: int = 3, seed: int = 42,
                         out_path: str | None = None) -> DataFrame:
    """Cross-validated grid of NB, softmax and one-vs-rest SVM settings on the
    training split; writes the parameter file of the best settings to
    ``out_path`` or where ``train_production_model`` looks for it.

    TF-IDF is fitted inside each fold on that fold's training rows.
    """
    split = split_corpus(spark, data_dir, 20000, seed)
    classes = sorted_classes(split)
    K = len(classes)
    train = split.filter(F.col("split") == "train").drop("split")
    folds = materialize(sampling.stratified_folds(train, k_folds, seed))
    settings = TfidfSettings()
    scores = {("nb", i): [] for i in range(len(NB_GRID))}
    scores.update({("softmax", i): [] for i in range(len(SOFTMAX_GRID))})
    scores.update({("svm", i): [] for i in range(len(SVM_GRID))})
    def run_fold(f):
        fit_docs = folds.filter(F.col("fold") != f)
        val_docs = folds.filter(F.col("fold") == f)
        feat, tr, ev = _featurize(fit_docs, val_docs, classes, settings)
        V = feat.size
        models = []
        S, nc = nb_statistics(tr, K, V)
        for a in NB_GRID:
            m = nb_from_statistics(S, nc, a)
            models.append((("nb", len(models)), (m.W, m.b)))
        counts = _counts(tr, K)
        t = GradientTrainer.from_frame(tr, "sparse", V)
        obj = Objective("softmax", K, reg=1.0, wclass=balanced_class_weights(counts))
        for i, lr in enumerate((0.001, 0.01)):
            W, b, _ = t.fit(obj, Solver("adam", lr, 100, snapshots=(50,)))
            models.append((("softmax", 2 * i), t.snapshots[50]))
            models.append((("softmax", 2 * i + 1), (W, b)))
        wpos, wneg = balanced_ovr_weights(counts)
        lams = [0.001, 0.01, 0.1]
        obj = Objective("hinge", K * len(lams), reg=np.repeat(lams, K),
                        wpos=wpos * len(lams), wneg=wneg * len(lams),
                        pos_class=list(range(K)) * len(lams))
        W, b, _ = t.fit(obj, Solver("adam", 0.01, 100, snapshots=(50,)))
        W50, b50 = t.snapshots[50]
        t.release()
        for li in range(len(lams)):
            sl = slice(li * K, (li + 1) * K)
            for ep, (Wx, bx) in ((50, (W50, b50)), (100, (W, b))):
                models.append((("svm", len([m for m in models if m[0][0] == "svm"])),
                               (Wx[sl], bx[sl])))
        res = _scores(ev, [m[1] for m in models], K)
        return [(key, mf1) for (key, _), (acc, mf1) in zip(models, res)]

    # the folds are independent; their jobs run side by side
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=k_folds) as pool:
        for fold_scores in pool.map(run_fold, range(k_folds)):
            for key, mf1 in fold_scores:
                scores[key].append(mf1)
    rows = []
    grids = {"nb": [{"alpha": a} for a in NB_GRID],
             "softmax": [{"learning_rate": lr, "epochs": ep} for lr, ep in SOFTMAX_GRID],
             "svm": [{"lambda": lam, "epochs": ep} for lam, ep in SVM_GRID]}
    best = {}
    for model, grid in grids.items():
        means = [float(np.mean(scores[(model, i)])) for i in range(len(grid))]
        top = int(np.argmax(np.round(means, 12)))
        best[model] = (grid[top], means[top])
        for i, g in enumerate(grid):
            rows.append((model, i, json.dumps(g, sort_keys=True), means[i], i == top))
    params = {"tfidf": settings.as_dict(), "nb": best["nb"][0],
              "softmax": best["softmax"][0], "svm": best["svm"][0],
              "cv_scores": {m: v[1] for m, v in best.items()}}
    write_json(spark, out_path or params_path(spark, data_dir), params)
    return spark.createDataFrame(rows, "model string, grid_pos int, setting string, "
                                 "mean_macro_f1 double, best boolean")


def fit_adam_grid(rows: DataFrame, n_features: int, n_classes: int, grid: list[tuple[float, float]],
                  epochs: int = 100) -> dict[str, list]:
    """One-vs-rest scores of every grid point, for the logistic model and the calibrated SVM.

    A grid point is a pair of Adam's decay rates. All points and classes are outputs of
    one model, each with its own optimiser state, so they share every pass over the rows.
    Returns functions that give a block's class scores.
    """
    K, n = n_classes, n_classes * len(grid)
    wpos, wneg = (w * len(grid) for w in balanced_ovr_weights(_counts(rows, K)))
    positive = list(range(K)) * len(grid)
    beta1, beta2 = np.repeat(np.array(grid, float), K, axis=0).T
    steps = Solver("adam", 0.01, epochs, beta1=beta1, beta2=beta2)
    t = GradientTrainer.from_frame(rows, "sparse", n_features)
    W, b, _ = t.fit(Objective("logistic", n, reg=1.0, wpos=wpos, wneg=wneg, pos_class=positive), steps)
    V, c, _ = t.fit(Objective("hinge", n, reg=0.001, wpos=wpos, wneg=wneg, pos_class=positive), steps)
    t.release()
    margin = linear_scores(rows, V, c, "margin", out_col="x").select("x", "y")
    t = GradientTrainer.from_frame(margin, "dense", n)
    A, B, _ = t.fit(Objective("logistic", n, reg=1.0, wpos=wpos, wneg=wneg, pos_class=positive, diagonal=True),
                    Solver("adam", 0.1, 100))
    t.release()
    platt = np.stack([np.diag(A), B], axis=1)

    def scorer(W, b, link, platt, point):
        own = slice(point * K, (point + 1) * K)
        return lambda blk: link_fn(link, margins(blk, W[own], b[own]), None if platt is None else platt[own])

    return {"logistic": [scorer(W, b, "ovr_sigmoid", None, i) for i in range(len(grid))],
            "svm": [scorer(V, c, "ovr_platt", platt, i) for i in range(len(grid))]}


def search_adam_settings(spark: SparkSession, data_dir: str, beta1: tuple = (0.8, 0.9, 0.95),
                         beta2: tuple = (0.99, 0.999), seed: int = 42) -> DataFrame:
    """Cross-validated macro F1 of one-vs-rest models for each pair of Adam's decay rates.

    The vocabulary is fitted once, on all training rows.
    """
    docs = materialize(cleaned_corpus(spark, data_dir).select(*CORPUS_KEY, "category", "cleaned_text"))
    train = sampling.stratified_split(docs, 0.2, seed).where("split = 'train'").drop("split")
    folds = materialize(sampling.stratified_folds(train, 3, seed))
    classes = sorted_classes(folds)
    features = TfidfFeaturizer.fit(folds, CORPUS_KEY, TfidfSettings((1, 2), 1, 30000, False))
    rows = materialize(with_class_index(features.rows(folds, CORPUS_KEY), classes))
    grid = [(a, b) for a in beta1 for b in beta2]

    def run_fold(fold: int) -> dict[str, list[float]]:
        fitted = fit_adam_grid(rows.where(F.col("fold") != fold), features.size, len(classes), grid)
        held_out = rows.where(F.col("fold") == fold)
        return {name: [f1 for _, f1 in _scores(held_out, models, len(classes))] for name, models in fitted.items()}

    # the folds are independent; their jobs run side by side
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=3) as pool:
        per_fold = list(pool.map(run_fold, range(3)))
    scores = {name: [f[name] for f in per_fold] for name in ("logistic", "svm")}
    out = []
    for name, per_fold in scores.items():
        means = np.mean(per_fold, axis=0)
        top = int(np.argmax(np.round(means, 12)))
        out += [(name, i, float(a), float(b), float(means[i]), i == top) for i, (a, b) in enumerate(grid)]
    return spark.createDataFrame(out, "model string, grid_pos int, beta1 double, beta2 double, mean_macro_f1 double, best boolean")


REPORTED = {"tfidf": {n: n for n in ("max_features", "ngram_range", "sublinear_tf", "min_df")}, "nb": {"alpha": "alpha"},
            "softmax": {"lr": "learning_rate", "epochs": "epochs"}, "svm": {"lambda_param": "lambda", "epochs": "epochs"}}


def retrain_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the settings, train the production model with the winners, and list both.

    A new session reads ``tuned`` from the parameter file and ``used`` from the saved model.
    """
    tune_hyperparameters(spark, data_dir)
    train_production_model(spark, data_dir)
    later = spark.newSession()
    tuned, used = read_json(later, params_path(later, data_dir)), production_bundle(later, data_dir)["manifest"]
    text = lambda values, name: json.dumps(values[name]) if name in values else None
    rows = [(section, name, text(tuned.get(section, {}), key), text(used[section], key))
            for section, names in REPORTED.items() for name, key in names.items()]
    return spark.createDataFrame(rows, "section string, name string, tuned string, used string")


# -- vectoriser search --------------------------------------------------------

TFIDF_SETTINGS = [((1, 1), 1, 30000, False), ((1, 2), 1, 30000, False),
                  ((1, 2), 2, 30000, False), ((1, 2), 2, 30000, True),
                  ((1, 3), 2, 50000, True)]


def search_tfidf(spark: SparkSession, data_dir: str, k_folds: int = 3, seed: int = 42
                 ) -> DataFrame:
    """Cross-validated macro F1 of NB for each vectoriser setting, with the
    difference from the first (baseline) setting.

    The widest n-gram range is counted once per document; each setting
    filters those counts by n-gram length.
    """
    split = split_corpus(spark, data_dir, 20000, seed)
    classes = sorted_classes(split)
    K = len(classes)
    train = split.filter(F.col("split") == "train").drop("split")
    folds = materialize(sampling.stratified_folds(train, k_folds, seed))
    widest = max(s[0][1] for s in TFIDF_SETTINGS)
    terms = materialize(doc_terms(folds, CORPUS_KEY, "cleaned_text", (1, widest)).withColumn(
        "_n", F.size(F.split("term", " "))))
    labels = folds.select(*CORPUS_KEY, "category", "fold")
    means = []
    for (lo, hi), min_df, max_f, sub in TFIDF_SETTINGS:
        t_set = terms.filter((F.col("_n") >= lo) & (F.col("_n") <= hi)).drop("_n")
        f1s = []
        for f in range(k_folds):
            fit_keys = labels.filter(F.col("fold") != f)
            t_fit = t_set.join(fit_keys.select(*CORPUS_KEY), CORPUS_KEY, "left_semi")
            vocab = materialize(fit_vocabulary(t_fit, fit_keys.count(), min_df, max_f))
            V = vocab.count()
            long = tfidf_long(t_set, vocab, CORPUS_KEY, sub)
            rows = with_class_index(sparse_rows(labels, long, CORPUS_KEY), classes)
            tr = rows.filter(F.col("fold") != f)
            ev = materialize(rows.filter(F.col("fold") == f))
            m = _nb(tr, K, V)
            f1s.append(_scores(ev, [(m.W, m.b)], K)[0][1])
        means.append(float(np.mean(f1s)))
    out = []
    for i, ((lo, hi), min_df, max_f, sub) in enumerate(TFIDF_SETTINGS):
        desc = json.dumps({"ngram_range": [lo, hi], "min_df": min_df, "max_features": max_f,
                           "sublinear_tf": sub}, sort_keys=True)
        out.append((i, desc, means[i], means[i] - means[0]))
    return spark.createDataFrame(out, "position int, setting string, mean_macro_f1 double, "
                                 "delta double")


# -- cap sweep ---------------------------------------------------------------

def sweep_caps(spark: SparkSession, data_dir: str, caps: list = (4000, 12000, 20000, None),
               seed: int = 42) -> DataFrame:
    """NB test scores for several per-class caps applied before the split.

    Rows are ranked once per class; each cap keeps the ranks within it.
    """
    full = corpus(spark, data_dir)
    from topicloom.functions import clean_text
    ranked = materialize(sampling.rank_within(full, ["category"], CORPUS_KEY, seed, "cap")
                         .withColumn("cleaned_text", clean_text(F.col("text_raw")))
                         .select(*CORPUS_KEY, "category", "cleaned_text", "_rank"))
    out = []
    for cap in caps:
        c = ranked if cap is None else ranked.filter(F.col("_rank") <= cap)
        c = c.drop("_rank")
        s = materialize(sampling.stratified_split(c, 0.2, seed))
        classes = sorted_classes(s)
        K = len(classes)
        feat, tr, ev = _featurize(s.filter("split = 'train'"), s.filter("split = 'test'"),
                                  classes, TfidfSettings())
        nbm = _nb(tr, K, feat.size)
        acc, mf1 = _scores(ev, [(nbm.W, nbm.b)], K)[0]
        n = s.count()
        out.append((cap, n, s.filter("split = 'test'").count(), acc, mf1))
    return spark.createDataFrame(out, "cap int, rows long, test_rows long, accuracy double, "
                                 "macro_f1 double")


# -- shared split for comparisons --------------------------------------------

def _comparison_split(spark, data_dir, seed, settings=None):
    split = split_corpus(spark, data_dir, 20000, seed)
    classes = sorted_classes(split)
    feat, tr, ev = _featurize(split.filter("split = 'train'"), split.filter("split = 'test'"),
                              classes, settings or TfidfSettings())
    return split, classes, feat, tr, ev


def compare_balancing(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One-vs-rest logistic with no treatment, balanced class weights and
    SMOTE, scored on the same untouched test rows."""
    split, classes, feat, tr, ev = _comparison_split(spark, data_dir, seed)
    K, V = len(classes), feat.size
    n_test = ev.count()
    out = []
    for method in ("none", "class_weight", "smote"):
        rows = tr
        if method == "smote":
            pre = dense_index(tr.withColumn("_key", F.concat_ws(":", "source", "record_id")),
                              "_key", "rid").withColumn("rid", F.col("rid").cast("long"))
            rows = materialize(smote_sparse(pre.select("rid", F.col("y").alias("label"), "idx",
                                                       "val"), 5, seed)
                               .withColumnRenamed("label", "y"))
        W, b = _ovr_logistic(rows, K, V, weights="class" if method == "class_weight" else None)
        acc, mf1 = _scores(ev, [_ovr_sigmoid(W, b)], K)[0]
        out.append((method, rows.count(), n_test, acc, mf1))
    return spark.createDataFrame(out, "method string, train_rows long, test_rows long, "
                                 "accuracy double, macro_f1 double")


def compare_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Leaderboard of NB, softmax, one-vs-rest logistic, calibrated
    one-vs-rest SVM and the NB + softmax vote on the same test rows."""
    split, classes, feat, tr, ev = _comparison_split(spark, data_dir, seed)
    K, V = len(classes), feat.size
    nb = _nb(tr, K, V)
    Ws, bs = _softmax(tr, K, V)
    Wl, bl = _ovr_logistic(tr, K, V)
    svm = fit_calibrated_svm(tr, classes, V, 0.01, 0.01, 50, 0.9)

    def vote(blk):
        return (link_fn("softmax", margins(blk, nb.W, nb.b)) +
                link_fn("softmax", margins(blk, Ws, bs))) / 2.0

    def svm_p(blk):
        return link_fn("ovr_platt", margins(blk, svm.W, svm.b), svm.platt)

    names = ["naive_bayes", "softmax", "one_vs_rest_logistic", "one_vs_rest_svm", "soft_vote"]
    res = _scores(ev, [(nb.W, nb.b), (Ws, bs), _ovr_sigmoid(Wl, bl), svm_p, vote], K)
    n_test = ev.count()
    df = spark.createDataFrame([(n, n_test, a, m) for n, (a, m) in zip(names, res)],
                               "model string, test_rows long, accuracy double, macro_f1 double")
    w = Window.orderBy(F.desc("accuracy"), "model")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def compare_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Softmax and one-vs-rest logistic on TF-IDF, projected word vectors and
    scaled mean word vectors of one split."""
    split = split_corpus(spark, data_dir, 20000, seed)
    classes = sorted_classes(split)
    K = len(classes)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    uni = TfidfSettings((1, 1), 2, 30000, True)
    feat, tr, ev = _featurize(train, test, classes, uni)
    wv = read_table(spark, data_dir, "word_vectors", ["word", "vector"])
    dim = len(wv.first()["vector"])
    n_test = ev.count()
    out = []

    def run(name, kind, trr, evr, d):
        Ws, bs = _softmax(trr, K, d, kind)
        Wl, bl = _ovr_logistic(trr, K, d, kind=kind)
        res = _scores(evr, [(Ws, bs), _ovr_sigmoid(Wl, bl)], K, kind, d)
        for learner, (a, m) in zip(("softmax", "one_vs_rest_logistic"), res):
            out.append((name, learner, n_test, a, m))

    run("tfidf", "sparse", tr, ev, feat.size)
    proj = emb.project_embedding(split, CORPUS_KEY, wv, feat, dim)
    proj = materialize(with_class_index(split.select(*CORPUS_KEY, "category", "split")
                                        .join(proj, CORPUS_KEY), classes)
                       .withColumnRenamed("embedding", "x"))
    run("project", "dense", proj.filter("split = 'train'"), proj.filter("split = 'test'"), dim)
    mean = emb.mean_embedding(split, CORPUS_KEY, wv, dim)
    mean = materialize(with_class_index(split.select(*CORPUS_KEY, "category", "split")
                                        .join(mean, CORPUS_KEY), classes))
    sc = fit_scaler(mean.filter("split = 'train'"), "minmax", dim, "embedding")
    mean = materialize(apply_scaler(mean, sc, "embedding", "x"))
    run("mean", "dense", mean.filter("split = 'train'"), mean.filter("split = 'test'"), dim)
    return spark.createDataFrame(out, "featuriser string, learner string, test_rows long, "
                                 "accuracy double, macro_f1 double")


# -- staged cascade ----------------------------------------------------------

STAGE_CANDIDATES = ["logistic", "naive_bayes", "svm"]


def _binary_stage(docs: DataFrame, target: str, settings: TfidfSettings, seed: int):
    """Fit one binary stage: own vocabulary, holdout choice, refit winner."""
    d = docs.withColumn("bin", (F.col("category") == target).cast("int").cast("string"))
    d = materialize(sampling.stratified_split(d, 0.2, seed, label_col="bin"))
    feat = TfidfFeaturizer.fit(d, CORPUS_KEY, settings)
    V = feat.size
    rows = materialize(feat.rows(d, CORPUS_KEY).withColumn("y", F.col("bin").cast("int")))

    def fit(part):
        t = GradientTrainer.from_frame(part, "sparse", V)
        n1 = part.filter("y = 1").count()
        n0 = part.count() - n1
        n = n0 + n1
        Wl, bl, _ = t.fit(Objective("logistic", 1, reg=1.0, wpos=[n / (2 * n1)],
                                    wneg=[n / (2 * n0)]), Solver("adam", 0.01, 100))
        Ws, bs, _ = t.fit(Objective("hinge", 1, reg=0.01), Solver("adam", 0.01, 50))
        t.release()
        S, nc = nb_statistics(part, 2, V)
        nb = nb_from_statistics(S, nc, NB_ALPHA)
        Wn = (nb.W[1] - nb.W[0])[None, :]
        bn = np.array([nb.b[1] - nb.b[0]])
        return {"logistic": (Wl, bl), "naive_bayes": (Wn, bn), "svm": (Ws, bs)}

    cands = fit(rows.filter("split = 'train'"))
    hold = GradientTrainer.from_frame(rows.filter("split = 'test'"), "sparse", V)
    cnt = hold.stage_counts([(cands[c][0], cands[c][1], 0.0) for c in STAGE_CANDIDATES], [1])
    hold.release()
    f1 = []
    for c in cnt:
        tp, fp, fn = c[0][0], c[1][0], c[2][0]
        den = 2 * tp + fp + fn
        f1.append(float(2 * tp / den) if den else 0.0)
    win = int(np.argmax(np.round(f1, 12)))
    final = fit(rows)[STAGE_CANDIDATES[win]]
    return feat, final, STAGE_CANDIDATES[win], f1[win]


def train_staged_cascade(spark: SparkSession, data_dir: str, targets=("Science & Tech",
                                                                      "Politics"),
                         seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Binary stages for the named classes, each with its own vocabulary and
    best-of candidate, then a soft vote of NB, one-vs-rest logistic and
    calibrated one-vs-rest SVM for the rest; test accuracy and macro F1.

    Every stage is saved as a bundle of its vocabulary and models."""
    split = split_corpus(spark, data_dir, 20000, seed)
    train = split.filter("split = 'train'").drop("split")
    test = split.filter("split = 'test'").drop("split")
    path = work_dir(spark, "staged-cascade", out_dir)
    left = train
    out, stages = [], []
    for i, target in enumerate(targets, start=1):
        feat, (W, b), winner, f1 = _binary_stage(left, target, TfidfSettings(max_features=40000),
                                                 seed)
        left = materialize(left.filter(F.col("category") != target))
        out.append((i, target, winner, f1, left.count()))
        stages.append((target, feat, W, b))
        save_bundle(spark, f"{path}/stage{i}", feat.vocab, {winner: LinearModel(W, b, "margin", [target])},
                    {"classes": [target]})
    rest_classes = sorted_classes(left)
    K = len(rest_classes)
    feat3 = TfidfFeaturizer.fit(left, CORPUS_KEY, TfidfSettings(max_features=20000))
    tr3 = materialize(with_class_index(feat3.rows(left, CORPUS_KEY), rest_classes))
    V3 = feat3.size
    nb = _nb(tr3, K, V3)
    Wl, bl = _ovr_logistic(tr3, K, V3)
    svm = fit_calibrated_svm(tr3, rest_classes, V3, 0.01, 0.01, 50, 0.9)
    n3 = len(targets) + 1
    save_bundle(spark, f"{path}/stage{n3}", feat3.vocab,
                {"nb": nb, "logistic": LinearModel(Wl, bl, "ovr_sigmoid", rest_classes), "svm": svm},
                {"classes": rest_classes})
    out.append((n3, "rest", "vote", None, 0))
    # score the test rows through the stages
    from topicloom.operators.vectors import linear_scores, class_of
    scored = test.select(*CORPUS_KEY, "category", "cleaned_text")
    decided = F.lit(None).cast("string")
    for i, (target, feat, W, b) in enumerate(stages, start=1):
        r = feat.rows(scored, CORPUS_KEY)
        r = linear_scores(r, W, b, "margin", out_col=f"_m{i}").select(*CORPUS_KEY,
                                                                    F.col(f"_m{i}")[0]
                                                                    .alias(f"_m{i}"))
        scored = scored.join(r, CORPUS_KEY, "left")
        decided = F.when(decided.isNull() & (F.col(f"_m{i}") >= 0), F.lit(target)) \
            .otherwise(decided)
    r3 = feat3.rows(scored.select(*CORPUS_KEY, "cleaned_text"), CORPUS_KEY)
    r3 = linear_scores(linear_scores(linear_scores(r3, nb.W, nb.b, nb.link, out_col="_a"),
                                     Wl, bl, "ovr_sigmoid", out_col="_b"),
                       svm.W, svm.b, svm.link, svm.platt, out_col="_c")
    vote = F.zip_with(F.zip_with("_a", "_b", lambda x, y: x + y), "_c",
                      lambda x, y: (x + y) / 3.0)
    r3 = r3.select(*CORPUS_KEY, class_of(rest_classes, vote).alias("_v"))
    final = scored.join(r3, CORPUS_KEY, "left").select(
        F.col("category").alias("truth"), F.coalesce(decided, F.col("_v")).alias("prediction"))
    acc, mf1 = metrics.accuracy_and_macro_f1(final)
    out += [(0, "accuracy", None, acc, None), (0, "macro_f1", None, mf1, None)]
    table = spark.createDataFrame(out, "stage int, target string, winner string, score double, "
                                  "rows_left long")
    table.write.mode("overwrite").parquet(f"{path}/stages")
    return spark.read.parquet(f"{path}/stages")


# -- Word2Vec features + softmax ---------------------------------------------

def train_word2vec_softmax(spark: SparkSession, data_dir: str, cap: int = 4000, seed: int = 42,
                           dim: int = 300) -> DataFrame:
    """Word vectors learned on the training rows, averaged per document, then
    softmax regression; the test classification report."""
    split = split_corpus(spark, data_dir, cap, seed)
    classes = sorted_classes(split)
    K = len(classes)
    train = split.filter("split = 'train'")
    vecs = materialize(emb.train_word2vec(train, "cleaned_text", dim, 5, 2, 10, seed)
                       .select("word", "vector"))
    feats = emb.mean_embedding(split, CORPUS_KEY, vecs, dim)
    rows = materialize(with_class_index(split.select(*CORPUS_KEY, "category", "split")
                                        .join(feats, CORPUS_KEY), classes)
                       .withColumnRenamed("embedding", "x"))
    W, b = _softmax(rows.filter("split = 'train'"), K, dim, "dense")
    from topicloom.operators.vectors import linear_scores, class_of
    s = linear_scores(rows.filter("split = 'test'"), W, b, "softmax", kind="dense")
    s = s.select(F.col("category").alias("truth"),
                 class_of(classes, F.col("probability")).alias("prediction"))
    return metrics.classification_report(s)


# -- subword encoding ----------------------------------------------------------

def encode_subwords(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                    max_length: int = 128) -> DataFrame:
    """Token ids and attention masks of every corpus text, truncated and
    padded to ``max_length``, with a tokenizer file: the caller's, or one in
    the folder that ``TOKENIZER_DIR`` names."""
    from topicloom.operators.subwords import encode
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    c = corpus(spark, data_dir)
    return encode(c.select(*CORPUS_KEY, "text_raw"), "text_raw", path, max_length)
