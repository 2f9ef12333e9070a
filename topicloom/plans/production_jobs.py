"""The production classifier: training, bundle, batch and stream scoring.

Training: capped corpus -> clean -> stratified split -> TF-IDF fitted on the
training rows -> SMOTE on the training rows -> an equal vote of naive Bayes
and softmax regression, with a Platt-calibrated one-vs-rest SVM alongside ->
test report -> bundle (files only). Scoring is a narrow per-row map with the
bundle broadcast, shared by the batch job and the streaming job.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import clean_text, combine_text, english_stop_words, is_blank
from topicloom.operators import metrics, sampling
from topicloom.operators.bayes import fit_multinomial_nb
from topicloom.operators.corpus import sorted_classes
from topicloom.operators.features import TfidfFeaturizer, TfidfSettings, dense_index
from topicloom.operators.linear import (
    GradientTrainer, LinearModel, Objective, Solver, balanced_class_weights, balanced_ovr_weights)
from topicloom.operators.resample import smote_sparse
from topicloom.operators.scoring import BundleScorer, vote_and_explain
from topicloom.operators.vectors import class_of, linear_scores
from topicloom.plans.common import CORPUS_KEY, corpus
from topicloom.plans.model_jobs import with_class_index
from topicloom.session import materialize, model_home, path_exists, read_table, work_dir
from topicloom.sources import bundle as bundle_io
from topicloom.streaming.requests import start_request_stream

MODEL_TYPE = "flat_soft_voting_gridsearch"

DEFAULT_PARAMS = {
    "tfidf": {"ngram_range": [1, 3], "min_df": 2, "max_features": 50000, "sublinear_tf": True},
    "nb": {"alpha": 0.1},
    "softmax": {"learning_rate": 0.001, "epochs": 100, "C": 1.0, "class_weight": None},
    "svm": {"lambda": 0.1, "epochs": 100, "learning_rate": 0.01, "beta1": 0.8,
            "calibrated": True},
}


def params_path(spark: SparkSession, data_dir: str) -> str:
    """Where the tuned parameters for ``data_dir`` live."""
    return f"{_home(spark, data_dir)}/best_params.json"


def load_params(spark: SparkSession, path: str | None) -> dict:
    """The tuned parameter file merged over the defaults.

    Without a file, or for a missing section, the defaults hold. A section or
    parameter that training does not know is an error.
    """
    params = json.loads(json.dumps(DEFAULT_PARAMS))
    if path and path_exists(spark, path):
        for section, values in bundle_io.read_json(spark, path).items():
            if section == "cv_scores":
                continue
            unknown = set(values) - set(params.get(section, ()))
            if unknown or section not in params:
                raise ValueError(f"unknown parameters in {path}: {section} {sorted(unknown)}")
            params[section].update(values)
    return params


def split_corpus(spark: SparkSession, data_dir: str, cap: int | None = 20000, seed: int = 42,
                 test_size: float = 0.2, stop_words: list | None = None) -> DataFrame:
    """Capped, cleaned corpus with a stratified ``split`` column, materialised."""
    c = sampling.cap_per_class(corpus(spark, data_dir), cap, seed)
    c = materialize(c.select(*CORPUS_KEY, "category",
                             clean_text(F.col("text_raw"), stop_words).alias("cleaned_text")))
    return materialize(sampling.stratified_split(c, test_size, seed))


def fit_calibrated_svm(rows: DataFrame, classes: list, n_features: int, lam: float,
                       lr: float, epochs: int, beta1: float,
                       trainer: GradientTrainer | None = None, balanced: bool = False) -> LinearModel:
    """One-vs-rest L2 hinge SVM by Adam, then per-class Platt scaling fitted
    on the training margins (balanced logistic, lr 0.1, 100 epochs).

    ``trainer`` may hold the rows already; the caller releases it. ``balanced``
    gives the SVM the weights that its calibration always has."""
    K = len(classes)
    counts = np.zeros(K)
    for r in rows.groupBy("y").count().collect():
        counts[r["y"]] = r["count"]
    wpos, wneg = balanced_ovr_weights(counts)
    tr = trainer or GradientTrainer.from_frame(rows, "sparse", n_features)
    hinge = Objective("hinge", K, reg=lam, wpos=wpos, wneg=wneg) if balanced else Objective("hinge", K, reg=lam)
    W, b, _ = tr.fit(hinge, Solver("adam", lr, epochs, beta1=beta1))
    if trainer is None:
        tr.release()
    m = linear_scores(rows, W, b, "margin", out_col="x").select("x", "y")
    pt = GradientTrainer.from_frame(m, "dense", K)
    A, B, _ = pt.fit(Objective("logistic", K, reg=1.0, wpos=wpos, wneg=wneg, diagonal=True),
                     Solver("adam", 0.1, 100))
    pt.release()
    platt = np.stack([np.diag(A), B], axis=1)
    return LinearModel(W, b, "ovr_platt", classes, platt)


def fit_softmax_steps(trainer: GradientTrainer, classes: list, settings: dict, counts: np.ndarray) -> LinearModel:
    """Softmax regression by the full-batch Adam steps that the grid search scores."""
    K = len(classes)
    wclass = balanced_class_weights(counts) if settings["class_weight"] == "balanced" else None
    W, b, _ = trainer.fit(Objective("softmax", K, reg=1.0 / float(settings["C"]), wclass=wclass),
                          Solver("adam", float(settings["learning_rate"]), int(settings["epochs"])))
    return LinearModel(W, b, "softmax", classes)


def train_on_split(spark: SparkSession, split: DataFrame, params: dict, path: str, seed: int = 42,
                   keep_features: bool = False, **described) -> dict:
    """Train the classifier on any labelled table, evaluate it and save it in the new folder ``path``.

    ``split`` is a stored table of ``source``, ``record_id`` (a key together),
    ``category``, ``cleaned_text`` and ``split`` ('train' or 'test'). Features,
    oversampling and models see training rows only. ``described`` goes into the
    manifest, which is written last: without it a folder holds no model. Returns the
    report, the models and (optionally) the feature tables.
    """
    stops = english_stop_words()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    t = params["tfidf"]
    settings = TfidfSettings(tuple(t["ngram_range"]), int(t["min_df"]), t["max_features"],
                             bool(t["sublinear_tf"]))
    feat = TfidfFeaturizer.fit(train, CORPUS_KEY, settings)
    classes = sorted_classes(train)
    V, K = feat.size, len(classes)
    pre = with_class_index(feat.rows(train, CORPUS_KEY), classes)
    pre = dense_index(pre.withColumn("_key", F.concat_ws(":", "source", "record_id")),
                      "_key", "rid").withColumn("rid", F.col("rid").cast("long"))
    pre = materialize(pre)
    post = materialize(smote_sparse(pre.select("rid", F.col("y").alias("label"), "idx", "val"),
                                    5, seed).withColumnRenamed("label", "y"))
    counts = np.zeros(K)
    for r in post.groupBy("y").count().collect():
        counts[r["y"]] = r["count"]
    v = params["svm"]
    # the members are independent: their Spark jobs run side by side on one copy of
    # the rows and fill each other's gaps (driver-side updates, scheduling)
    from concurrent.futures import ThreadPoolExecutor
    trainer = GradientTrainer.from_frame(post, "sparse", V)
    with ThreadPoolExecutor(max_workers=3) as pool:
        f_nb = pool.submit(fit_multinomial_nb, post, K, V, float(params["nb"]["alpha"]),
                           "y", classes)
        f_sm = pool.submit(fit_softmax_steps, trainer, classes, params["softmax"], counts)
        f_svm = pool.submit(fit_calibrated_svm, post, classes, V, float(v["lambda"]),
                            float(v["learning_rate"]), int(v["epochs"]), float(v["beta1"]), trainer)
        nb, sm, svm = f_nb.result(), f_sm.result(), f_svm.result()
    trainer.release()
    test_rows = with_class_index(feat.rows(test, CORPUS_KEY), classes)
    scored = linear_scores(linear_scores(test_rows, nb.W, nb.b, nb.link, out_col="p_nb"),
                           sm.W, sm.b, sm.link, out_col="p_sm")
    vote = F.zip_with("p_nb", "p_sm", lambda a, b: (a + b) / 2.0)
    scored = scored.select(F.col("category").alias("truth"),
                           class_of(classes, vote).alias("prediction"))
    report = materialize(metrics.classification_report(scored, labels=sorted_classes(split)))
    manifest = dict(params, classes=classes, stop_words=stops, model_type=MODEL_TYPE,
                    seed=seed, **described)
    split.write.parquet(f"{path}/split")
    test.select(*CORPUS_KEY, "category", "cleaned_text").write.parquet(f"{path}/test_rows")
    bundle_io.save_bundle(spark, path, feat.vocab, {"nb": nb, "softmax": sm, "svm": svm},
                          manifest)
    out = {"report": report, "path": path,
           "models": {"nb": nb, "softmax": sm, "svm": svm}, "vocab": feat.vocab,
           "manifest": manifest}
    if keep_features:
        out["features"] = {"train_pre": pre, "train_post": post, "test": test_rows}
    return out


def train_production(spark: SparkSession, data_dir: str, tuned: str | None = None,
                     out_dir: str | None = None, seed: int = 42, cap: int | None = 20000,
                     keep_features: bool = False) -> dict:
    """Train on the capped corpus with the tuned parameters; see ``train_on_split``."""
    params = load_params(spark, tuned or params_path(spark, data_dir))
    split = split_corpus(spark, data_dir, cap, seed, 0.2, english_stop_words())
    return train_on_split(spark, split, params, out_dir or work_dir(spark, "bundle"), seed, keep_features, cap=cap)


def train_labelled_table(spark: SparkSession, data_dir: str, table: str = "noisy_posts", text: str = "text",
                         label: str = "label", model_dir: str | None = None, tuned: str | None = None,
                         seed: int = 42) -> DataFrame:
    """Train and save the production classifier from any labelled table; returns its test report.

    Labels count as they stand, case and spaces included. Rows without a label or with
    blank text are left out. The model goes to ``model_dir``, from where scoring jobs
    can load it, or to a folder for ``table`` beside the production model.
    """
    rows = read_table(spark, data_dir, table, [text, label])
    rows = rows.where(F.col(label).isNotNull() & ~is_blank(F.col(text))).select(
        F.lit(table).alias("source"), F.monotonically_increasing_id().alias("record_id"),
        F.col(label).cast("string").alias("category"), clean_text(F.col(text), english_stop_words()).alias("cleaned_text"))
    split = materialize(sampling.stratified_split(materialize(rows), 0.2, seed))
    params = load_params(spark, tuned or params_path(spark, data_dir))
    home = model_dir or f"{_home(spark, data_dir)}/{table}"
    return train_on_split(spark, split, params, new_version(home), seed, table=table)["report"]


def new_version(home: str) -> str:
    """A new folder for a model below ``home``; later ones sort behind earlier ones."""
    return f"{home.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, home: str) -> str | None:
    """The newest complete model below ``home``, or ``home`` itself if it is one.

    A model whose saving broke off has no manifest and is passed over.
    """
    complete = lambda path: path_exists(spark, f"{path}/{bundle_io.MANIFEST}/_SUCCESS")
    if complete(home):
        return home
    versions = list_files(spark, home, "") if path_exists(spark, home) else []
    return next((p for p in (f"{home}/{v}" for v in reversed(versions)) if complete(p)), None)


def _home(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{model_home(spark).rstrip('/')}/models/{tag}"


def production_bundle(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> dict:
    """The saved model: from ``model_dir``, or else the one trained on ``data_dir``.

    A named folder must hold a model. Without one, the model that
    ``train_production_model`` saved for ``data_dir``, in this session or an
    earlier one, is loaded; if there is none yet, it is trained first.
    """
    home = model_dir or f"{_home(spark, data_dir)}/bundle"
    path = latest_version(spark, home)
    if path is None:
        if model_dir:
            raise FileNotFoundError(f"no saved model in {model_dir}")
        path = train_production(spark, data_dir, out_dir=new_version(home))["path"]
    return bundle_io.load_bundle(spark, path)


def train_production_model(spark: SparkSession, data_dir: str, tuned: str | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Train and save the production classifier; returns its test report.

    Parameters come from ``tuned``, or from the file that
    ``tune_hyperparameters`` left for ``data_dir``. The model is saved as a new
    version below ``model_dir`` or where later scoring jobs look for it; they use the
    version before until it is complete."""
    return train_production(spark, data_dir, tuned,
                            out_dir=new_version(model_dir or f"{_home(spark, data_dir)}/bundle"))["report"]


def scoring_text(df: DataFrame, bundle: dict) -> DataFrame:
    """Add ``cleaned_text`` as the model reads it; null request fields become empty."""
    d = (df.withColumn("headline", F.coalesce("headline", F.lit("")))
         .withColumn("short_description", F.coalesce("short_description", F.lit(""))))
    return d.withColumn("cleaned_text", clean_text(
        combine_text(F.col("headline"), F.col("short_description")), bundle["manifest"]["stop_words"]))


def voted(rows: DataFrame, bundle: dict) -> DataFrame:
    """``truth`` and ``prediction`` of the vote for rows of ``category`` and ``cleaned_text``."""
    scorer = BundleScorer(rows.sparkSession, bundle, members=("nb", "softmax"))
    s = rows.withColumn("_m", scorer.members_column(F.col("cleaned_text")))
    vote = F.zip_with("_m.nb", "_m.softmax", lambda a, c: (a + c) / 2.0)
    return s.select(F.col("category").alias("truth"), class_of(bundle["manifest"]["classes"], vote).alias("prediction"))


def score_requests(df: DataFrame, bundle: dict, scorer: BundleScorer | None = None
                   ) -> DataFrame:
    """Explained predictions for (request_id, headline, short_description).

    Text that cleans to nothing gets error 'empty input' and no prediction;
    unknown words still get a prediction from priors and biases.
    """
    man = bundle["manifest"]
    scorer = scorer or BundleScorer(df.sparkSession, bundle)
    d = scoring_text(df, bundle)
    ok = F.col("cleaned_text") != ""
    scored = vote_and_explain(d, man["classes"], scorer.members_column(F.col("cleaned_text")))
    return scored.select(
        *[c for c in df.columns if c not in ("headline", "short_description")],
        "headline", "short_description", "cleaned_text",
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.lit(man["model_type"]).alias("model_type"),
        F.when(ok, F.col("cascade_path")).alias("cascade_path"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("empty input")).alias("error"))


def scoring_requests(spark, data_dir):
    r = read_table(spark, data_dir, "score_requests",
                   ["request_id", "headline", "short_description"])
    return r.dropDuplicates(["request_id"])


def predict_articles(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score each request with the saved bundle, explaining every vote."""
    b = production_bundle(spark, data_dir, model_dir)
    return score_requests(scoring_requests(spark, data_dir), b)


def move_files(spark, src_dir, dst_dir, names):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(src_dir)
    fs = src.getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dst_dir))
    for n in names:
        fs.rename(jvm.org.apache.hadoop.fs.Path(f"{src_dir}/{n}"),
                  jvm.org.apache.hadoop.fs.Path(f"{dst_dir}/{n}"))


def list_files(spark, d, suffix):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(d)
    fs = p.getFileSystem(conf)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.getPath().getName().endswith(suffix))


def predict_request_stream(spark: SparkSession, data_dir: str, files: int = 8,
                           out_dir: str | None = None) -> DataFrame:
    """Requests arrive as JSON files, one file at a time; the stream stops
    after each file and restarts from its checkpoint; returns the sink's rows."""
    b = production_bundle(spark, data_dir)
    base = work_dir(spark, "stream", out_dir)
    staging, inbox = f"{base}/staging", f"{base}/inbox"
    reqs = read_table(spark, data_dir, "score_requests",
                      ["request_id", "sent_at", "received_at", "headline", "short_description"])
    # Every file mixes requests of the whole period, so most arrive late.
    reqs.repartition(files, F.rand(7)).write.mode("overwrite").json(staging)
    names = list_files(spark, staging, ".json")
    # files arrive one at a time; after each arrival the query runs to the
    # end of its input and stops, and the next run resumes from the checkpoint
    for name in names:
        move_files(spark, staging, inbox, [name])
        q = start_request_stream(spark, b, inbox, f"{base}/sink", f"{base}/checkpoint")
        q.awaitTermination()
    return spark.read.parquet(f"{base}/sink").select(
        "request_id", "received_at", "headline", "short_description", "cleaned_text",
        "prediction", "model_type", "cascade_path", "error")


def model_info(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Classes, parameters and test metrics of the saved bundle."""
    b = production_bundle(spark, data_dir, model_dir)
    man = b["manifest"]
    rows = [("class", c, i, None, None) for i, c in enumerate(man["classes"])]
    for section in ("tfidf", "nb", "softmax", "svm"):
        for k, v in sorted(man[section].items()):
            rows.append(("param", f"{section}.{k}", None, json.dumps(v), None))
    test = spark.read.parquet(f"{b['path']}/test_rows")
    acc, mf1 = metrics.accuracy_and_macro_f1(voted(test, b))
    rows += [("metric", "test_accuracy", None, None, acc), ("metric", "macro_f1", None, None, mf1),
             ("model", "model_type", None, man["model_type"], None)]
    return spark.createDataFrame(rows, "kind string, name string, position int, value string, "
                                 "number double")


def test_leakage(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test scores of the saved model, apart for texts that its training rows held too."""
    b = production_bundle(spark, data_dir, model_dir)
    rows = spark.read.parquet(f"{b['path']}/split")
    trained = rows.where("split = 'train'").select("cleaned_text").distinct().withColumn("copied", F.lit(True))
    test = materialize(rows.where("split = 'test'").join(trained, "cleaned_text", "left"))
    out = []
    for part, keep in (("all", F.lit(True)), ("copied", F.col("copied").isNotNull()), ("new", F.col("copied").isNull())):
        chosen = test.where(keep)
        n = chosen.count()
        out.append((part, n, *(metrics.accuracy_and_macro_f1(voted(chosen, b)) if n else (None, None))))
    return spark.createDataFrame(out, "part string, test_rows long, accuracy double, macro_f1 double")


def model_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Save a freshly trained bundle, reload it in a new session and compare
    the explained predictions request by request."""
    path = work_dir(spark, "roundtrip", out_dir)
    t = train_production(spark, data_dir, out_dir=f"{path}/bundle")
    mem = {"manifest": t["manifest"], "vocab": t["vocab"], "models": t["models"]}
    scoring_requests(spark, data_dir).write.parquet(f"{path}/requests")
    reqs = spark.read.parquet(f"{path}/requests")
    before = score_requests(reqs, mem).select(
        "request_id", F.col("prediction").alias("prediction_before"),
        F.col("cascade_path.probability").alias("_pb"))
    fresh = spark.newSession()
    loaded = bundle_io.load_bundle(fresh, f"{path}/bundle")
    after = score_requests(fresh.read.parquet(f"{path}/requests"), loaded).select(
        "request_id", F.col("prediction").alias("prediction_after"),
        F.col("cascade_path.probability").alias("_pa"))
    before.write.mode("overwrite").parquet(f"{path}/before")
    after.write.mode("overwrite").parquet(f"{path}/after")
    j = spark.read.parquet(f"{path}/before").join(spark.read.parquet(f"{path}/after"),
                                                 "request_id", "full_outer")
    close = F.coalesce(F.forall(F.zip_with("_pb", "_pa", lambda a, c: F.abs(a - c) <= 1e-12),
                                lambda x: x), F.col("_pb").isNull() & F.col("_pa").isNull())
    same = (F.col("prediction_before").eqNullSafe(F.col("prediction_after")) & close &
            (F.coalesce(F.size("_pb"), F.lit(-1)) == F.coalesce(F.size("_pa"), F.lit(-1))))
    return j.select("request_id", "prediction_before", "prediction_after", same.alias("same"))


def save_split_features(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Write train (before and after SMOTE) and test TF-IDF partitioned by
    split, read them back and compare."""
    path = work_dir(spark, "split-features", out_dir)
    t = train_production(spark, data_dir, out_dir=f"{path}/bundle", keep_features=True)
    f = t["features"]
    parts = [f["train_pre"].select(F.lit("train_pre").alias("split"), "rid", "y", "idx", "val"),
             f["train_post"].select(F.lit("train_post").alias("split"), "rid", "y", "idx", "val"),
             f["test"].select(F.lit("test").alias("split"), F.lit(None).cast("long").alias("rid"),
                              "y", "idx", "val")]
    written = parts[0].unionByName(parts[1]).unionByName(parts[2])
    written = materialize(written)
    written.write.mode("overwrite").partitionBy("split").parquet(f"{path}/features")
    back = spark.read.parquet(f"{path}/features").select(*written.columns)
    out = []
    for name in ("train_pre", "train_post", "test"):
        w = written.filter(F.col("split") == name)
        r = back.filter(F.col("split") == name)
        same = w.exceptAll(r).isEmpty() and r.exceptAll(w).isEmpty()
        stats = r.agg(F.count("*").alias("n"), F.countDistinct("y").alias("k")).first()
        out.append((name, int(stats["n"]), int(stats["k"]), bool(same)))
    return spark.createDataFrame(out, "split string, rows long, labels int, same boolean")
