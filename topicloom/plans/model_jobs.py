"""Text classifiers trained on the merged corpus and applied to requests and
to the noisy feed as unseen labelled data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import clean_text, is_blank
from topicloom.operators import metrics
from topicloom.operators.bayes import fit_multinomial_nb
from topicloom.operators.corpus import NOISY_FEED, sorted_classes, taxonomy_for
from topicloom.operators.features import TfidfFeaturizer, TfidfSettings
from topicloom.operators.linear import (
    GradientTrainer, LinearModel, Objective, Solver, balanced_class_weights, fit_multinomial,
    balanced_ovr_weights)
from topicloom.operators.vectors import class_of, linear_scores
from topicloom.plans.common import CORPUS_KEY, cleaned_corpus, requests
from topicloom.session import materialize, read_table

NB_ALPHA = 0.1


@dataclass
class CorpusFeatures:
    """The cleaned corpus with its fitted TF-IDF and training rows."""
    docs: DataFrame
    featurizer: TfidfFeaturizer
    classes: list
    rows: DataFrame          # key, category, y, idx, val

    def class_counts(self) -> np.ndarray:
        c = np.zeros(len(self.classes))
        for r in self.docs.groupBy("category").count().collect():
            c[self.classes.index(r["category"])] = r["count"]
        return c


def with_class_index(df: DataFrame, classes: list, col: str = "category",
                     out: str = "y") -> DataFrame:
    arr = F.array(*[F.lit(c) for c in classes])
    return df.withColumn(out, (F.array_position(arr, F.col(col)) - 1).cast("int"))


def corpus_features(spark: SparkSession, data_dir: str,
                    settings: TfidfSettings | None = None) -> CorpusFeatures:
    docs = materialize(cleaned_corpus(spark, data_dir).select(
        *CORPUS_KEY, "category", "cleaned_text"))
    classes = sorted_classes(docs)
    f = TfidfFeaturizer.fit(docs, CORPUS_KEY, settings)
    rows = materialize(with_class_index(f.rows(docs, CORPUS_KEY), classes))
    return CorpusFeatures(docs, f, classes, rows)


def fit_nb(cf: CorpusFeatures, alpha: float = NB_ALPHA) -> LinearModel:
    return fit_multinomial_nb(cf.rows, len(cf.classes), cf.featurizer.size, alpha,
                              classes=cf.classes)


def fit_ovr_logistic(rows: DataFrame, classes: list, n_features: int, counts: np.ndarray,
                     C: float = 1.0, lr: float = 0.01, epochs: int = 100,
                     balanced: bool = True) -> LinearModel:
    """One balanced binary logistic model per class, all trained in one pass
    per epoch."""
    tr = GradientTrainer.from_frame(rows, "sparse", n_features)
    wpos, wneg = balanced_ovr_weights(counts) if balanced else (None, None)
    obj = Objective("logistic", len(classes), reg=1.0 / C, wpos=wpos, wneg=wneg)
    W, b, _ = tr.fit(obj, Solver("adam", lr, epochs))
    tr.release()
    return LinearModel(W, b, "ovr_sigmoid", classes)


def fit_softmax(rows: DataFrame, classes: list, n_features: int, counts: np.ndarray,
                C: float = 1.0, epochs: int = 100, balanced: bool = True) -> LinearModel:
    """Multinomial logistic regression; ``history`` holds the objective at the
    start and after every iteration."""
    wclass = balanced_class_weights(counts) if balanced else None
    W, b, history = fit_multinomial(rows, "sparse", n_features, len(classes), C, wclass, epochs)
    return LinearModel(W, b, "softmax", classes, history=history)


def score(model: LinearModel, rows: DataFrame, out: str = "probability") -> DataFrame:
    return linear_scores(rows, model.W, model.b, model.link, model.platt, "sparse", out)


def request_rows(spark: SparkSession, data_dir: str, cf: CorpusFeatures) -> DataFrame:
    r = requests(spark, data_dir).select("request_id", "cleaned_text")
    return cf.featurizer.rows(r, ["request_id"])


def naive_bayes_requests(spark: SparkSession, data_dir: str, alpha: float = NB_ALPHA
                         ) -> DataFrame:
    """Multinomial NB fitted on the whole corpus, scoring each request."""
    cf = corpus_features(spark, data_dir)
    nb = fit_nb(cf, alpha)
    s = score(nb, request_rows(spark, data_dir, cf))
    return s.select("request_id", class_of(cf.classes, F.col("probability")).alias("prediction"),
                    "probability", F.array_max("probability").alias("p_max"))


def noisy_rows(spark: SparkSession, data_dir: str, cf: CorpusFeatures) -> DataFrame:
    """Noisy-feed posts with non-blank text and a mapped label, vectorised."""
    posts = read_table(spark, data_dir, "noisy_posts", ["post_id", "text", "label"])
    lm = read_table(spark, data_dir, "label_map", ["source", "raw_label", "label"])
    tax = taxonomy_for(lm, NOISY_FEED).withColumnRenamed("label", "truth")
    p = (posts.filter(~is_blank(F.col("text")))
         .join(tax, posts["label"] == tax["raw_label"], "inner")
         .select("post_id", "text", "truth",
                 clean_text(F.col("text")).alias("cleaned_text")))
    return cf.featurizer.rows(p, ["post_id"])


def _nb_new_source(spark, data_dir, alpha=NB_ALPHA):
    cf = corpus_features(spark, data_dir)
    nb = fit_nb(cf, alpha)
    s = score(nb, noisy_rows(spark, data_dir, cf))
    pos = F.array_position(F.array(*[F.lit(c) for c in cf.classes]), F.col("truth"))
    return s.select(
        "post_id", "truth", "text",
        class_of(cf.classes, F.col("probability")).alias("prediction"), "probability",
        F.when(pos > 0, F.element_at("probability", pos.cast("int"))).otherwise(F.lit(0.0))
        .alias("p_true"))


def naive_bayes_new_source(spark: SparkSession, data_dir: str, alpha: float = NB_ALPHA
                           ) -> DataFrame:
    """Corpus-trained NB applied to the noisy feed: truth and prediction."""
    return _nb_new_source(spark, data_dir, alpha).drop("text")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of NB on the noisy feed."""
    return metrics.classification_report(materialize(_nb_new_source(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (truth, prediction) of NB on the noisy feed, zeros included."""
    return metrics.confusion_matrix(materialize(_nb_new_source(spark, data_dir)))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of the true class (NB, noisy feed)."""
    return metrics.log_loss(_nb_new_source(spark, data_dir))


def correct_examples(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n correctly classified posts of each class by post id."""
    s = _nb_new_source(spark, data_dir).filter(F.col("prediction") == F.col("truth"))
    w = Window.partitionBy("truth").orderBy("post_id")
    return (s.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("truth", "rank", "post_id", "text"))


# Voting members scored on the requests -------------------------------------

def _request_members(spark, data_dir):
    cf = corpus_features(spark, data_dir)
    counts = cf.class_counts()
    nb = fit_nb(cf)
    ovr = fit_ovr_logistic(cf.rows, cf.classes, cf.featurizer.size, counts)
    rows = request_rows(spark, data_dir, cf)
    scored = score(ovr, score(nb, rows, "p_nb"), "p_lr")
    return cf, materialize(scored.select("request_id", "p_nb", "p_lr"))


def one_vs_rest_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced one-vs-rest logistic models; normalised request scores."""
    cf = corpus_features(spark, data_dir)
    ovr = fit_ovr_logistic(cf.rows, cf.classes, cf.featurizer.size, cf.class_counts())
    s = score(ovr, request_rows(spark, data_dir, cf))
    return s.select("request_id", class_of(cf.classes, F.col("probability")).alias("prediction"),
                    "probability")


def softmax_corpus(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Multinomial logistic regression by mini-batch Adam; request scores."""
    cf = corpus_features(spark, data_dir)
    sm = fit_softmax(cf.rows, cf.classes, cf.featurizer.size, cf.class_counts())
    s = score(sm, request_rows(spark, data_dir, cf))
    return s.select("request_id", class_of(cf.classes, F.col("probability")).alias("prediction"),
                    "probability")


def training_loss_history(spark: SparkSession, data_dir: str, epochs: int = 100) -> DataFrame:
    """Softmax training loss after epoch 1, every tenth one and the last.

    The weights follow class-balanced full-batch Adam steps with rate 0.001; the loss is
    the plain mean over all rows, plus the penalty.
    """
    cf = corpus_features(spark, data_dir)
    marks = sorted({1, epochs} | set(range(10, epochs + 1, 10)))
    trainer = GradientTrainer.from_frame(cf.rows, "sparse", cf.featurizer.size)
    objective = Objective("softmax", len(cf.classes), reg=1.0, wclass=balanced_class_weights(cf.class_counts()))
    history = trainer.fit(objective, Solver("adam", 0.001, epochs, loss_epochs=tuple(marks)))[2]
    trainer.release()
    return spark.createDataFrame(history, "epoch int, loss double")


def weighted_vote(members: list, weights: list[float]):
    """Weighted mean of probability-array columns; weights scaled to sum 1."""
    total = float(sum(weights))
    if total == 0:
        raise ValueError("vote weights sum to zero")
    w = [x / total for x in weights]
    out = F.transform(members[0], lambda x: x * F.lit(w[0]))
    for m, wi in zip(members[1:], w[1:]):
        out = F.zip_with(out, m, _adder(wi))
    return out


def _adder(wi: float):
    return lambda a, x: a + x * F.lit(wi)


def soft_vote(spark: SparkSession, data_dir: str, weights: list[float] = (1.0, 1.0)
              ) -> DataFrame:
    """Weighted mean of NB and one-vs-rest logistic probabilities."""
    cf, s = _request_members(spark, data_dir)
    p = weighted_vote([F.col("p_nb"), F.col("p_lr")], list(weights))
    return s.select("request_id", class_of(cf.classes, p).alias("prediction"),
                    p.alias("probability"))


def check_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width and row-sum checks of NB, one-vs-rest and their vote."""
    cf, s = _request_members(spark, data_dir)
    vote = weighted_vote([F.col("p_nb"), F.col("p_lr")], [1.0, 1.0])
    return metrics.check_probabilities({
        "naive_bayes_requests": s.select(F.col("p_nb").alias("probability")),
        "one_vs_rest_logistic": s.select(F.col("p_lr").alias("probability")),
        "soft_vote": s.select(vote.alias("probability"))}, len(cf.classes))


def search_vote_weights(spark: SparkSession, data_dir: str,
                        candidates: list = ((1, 0), (0, 1), (1, 1), (1, 2), (2, 1), (1, 3),
                                            (3, 1))) -> DataFrame:
    """Accuracy and macro F1 of each NB/logistic weighting on the noisy feed,
    scoring every candidate from the same probability rows."""
    for a, b in candidates:
        if a + b == 0:
            raise ValueError("vote weights sum to zero")
    cf = corpus_features(spark, data_dir)
    nb = fit_nb(cf)
    ovr = fit_ovr_logistic(cf.rows, cf.classes, cf.featurizer.size, cf.class_counts())
    rows = noisy_rows(spark, data_dir, cf)
    s = materialize(score(ovr, score(nb, rows, "p_nb"), "p_lr").select("post_id", "truth",
                                                                       "p_nb", "p_lr"))
    cand = spark.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(candidates)],
        "position int, w_nb double, w_lr double")
    # every scored row once per candidate weighting (a short literal list)
    grid = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(float(a)).alias("w_nb"),
                              F.lit(float(b)).alias("w_lr"))
                     for i, (a, b) in enumerate(candidates)])
    j = s.withColumn("_c", F.explode(grid)).select("*", "_c.*").drop("_c")
    tot = F.col("w_nb") + F.col("w_lr")
    p = F.zip_with("p_nb", "p_lr", lambda x, y: (x * F.col("w_nb") + y * F.col("w_lr")) / tot)
    j = j.withColumn("prediction", class_of(cf.classes, p))
    g = metrics.grouped_scores(j, ["position"])
    out = cand.join(g, "position", "left")
    best = Window.orderBy(F.desc("macro_f1"), F.col("position"))
    return out.withColumn("best", F.row_number().over(best) == 1).orderBy("position")


# What the jobs return, stated in SQL (DuckDB) ------------------------------------------------------

from topicloom.plans.feature_jobs import _NGRAMS
from topicloom.plans.result_sql import CORPUS_CTE, blank_sql, clean_sql


def _score_sql(docs: str, key: str) -> str:
    """CTEs scoring ``docs`` (``key``, ``c`` = cleaned text) with the corpus NB
    model (alpha 0.1): ``pr`` holds (key, category, ci, p)."""
    return f"""
tfidf AS (SELECT source, record_id, idx, w / sqrt(sum(w * w) OVER (PARTITION BY source, record_id))
                 AS x
          FROM (SELECT d.source, d.record_id, v.idx, (1 + ln(d.tf)) * v.idf AS w
                FROM doc_terms d JOIN vocab v USING (term))),
classes AS (SELECT category, row_number() OVER (ORDER BY category) AS ci, n_c
            FROM (SELECT category, count(*) AS n_c FROM corpus GROUP BY category)),
s AS (SELECT c.category, t.idx, sum(t.x) AS s
      FROM tfidf t JOIN corpus c USING (source, record_id) GROUP BY ALL),
denom AS (SELECT c.category, coalesce(sum(s.s), 0) + (SELECT count(*) FROM vocab) * 0.1 AS d
          FROM classes c LEFT JOIN s USING (category) GROUP BY c.category),
loglik AS (SELECT c.category, v.idx, ln((coalesce(s.s, 0) + 0.1) / dn.d) AS ll
           FROM classes c CROSS JOIN vocab v
           LEFT JOIN s ON s.category = c.category AND s.idx = v.idx
           JOIN denom dn ON dn.category = c.category),
prior AS (SELECT category, ci, ln(n_c / (SELECT count(*) FROM corpus)) AS lp FROM classes),
q_toks AS (SELECT {key}, list_filter(string_split(c, ' '), lambda t: length(t) >= 2) AS tk
           FROM {docs}),
q_grams AS (
  SELECT {key}, unnest(tk) AS term FROM q_toks
  UNION ALL SELECT {key}, unnest(list_transform(range(1, len(tk)),
                                                lambda i: tk[i] || ' ' || tk[i + 1]))
  FROM q_toks WHERE len(tk) >= 2
  UNION ALL SELECT {key}, unnest(list_transform(range(1, len(tk) - 1),
                                 lambda i: tk[i] || ' ' || tk[i + 1] || ' ' || tk[i + 2]))
  FROM q_toks WHERE len(tk) >= 3),
q_w AS (SELECT g.{key}, v.idx, (1 + ln(count(*))) * any_value(v.idf) AS w
        FROM q_grams g JOIN vocab v USING (term) GROUP BY g.{key}, v.idx),
q_x AS (SELECT {key}, idx, w / sqrt(sum(w * w) OVER (PARTITION BY {key})) AS x FROM q_w),
joint AS (SELECT q.{key}, p.category, p.ci, p.lp + coalesce(sum(q_x.x * l.ll), 0) AS j
          FROM (SELECT DISTINCT {key} FROM {docs}) q CROSS JOIN prior p
          LEFT JOIN q_x ON q_x.{key} = q.{key}
          LEFT JOIN loglik l ON l.category = p.category AND l.idx = q_x.idx
          GROUP BY q.{key}, p.category, p.ci, p.lp),
e AS (SELECT {key}, category, ci, exp(j - max(j) OVER (PARTITION BY {key})) AS e FROM joint),
pr AS (SELECT {key}, category, ci, e / sum(e) OVER (PARTITION BY {key}) AS p FROM e),
scored AS (SELECT {key}, list(p ORDER BY ci) AS probability,
                  (list(category ORDER BY p DESC, ci))[1] AS prediction, max(p) AS p_max
           FROM pr GROUP BY {key})"""


_REQUEST_DOCS = f"""
req_docs AS (SELECT request_id, {clean_sql("coalesce(headline, '') || ' ' || "
                                           "coalesce(short_description, '')")} AS c
             FROM (SELECT DISTINCT request_id, headline, short_description
                   FROM score_requests))"""

NAIVE_BAYES_REQUESTS_SQL = f"""WITH {CORPUS_CTE}, {_NGRAMS}, {_REQUEST_DOCS},
{_score_sql('req_docs', 'request_id')}
SELECT request_id, prediction, probability, p_max FROM scored"""

_POST_DOCS = f"""
post_docs AS (SELECT p.post_id, p.text, m.label AS truth, {clean_sql('p.text')} AS c
              FROM noisy_posts p JOIN label_map m
                ON m.source = 'noisy_feed' AND m.raw_label = p.label
              WHERE NOT {blank_sql('p.text')})"""

_NEW_SOURCE = f"""WITH {CORPUS_CTE}, {_NGRAMS}, {_POST_DOCS},
{_score_sql('post_docs', 'post_id')},
ns AS (SELECT d.post_id, d.truth, d.text, s.prediction, s.probability,
              coalesce((SELECT p FROM pr WHERE pr.post_id = d.post_id AND pr.category = d.truth),
                       0.0) AS p_true
       FROM post_docs d JOIN scored s USING (post_id))"""

NAIVE_BAYES_NEW_SOURCE_SQL = (_NEW_SOURCE +
                              " SELECT post_id, truth, prediction, probability, p_true FROM ns")

CONFUSION_MATRIX_SQL = _NEW_SOURCE + """,
labels AS (SELECT truth AS l FROM ns UNION SELECT prediction FROM ns),
c AS (SELECT truth, prediction, count(*) AS rows FROM ns GROUP BY ALL)
SELECT a.l AS truth, b.l AS prediction, coalesce(c.rows, 0) AS rows
FROM labels a CROSS JOIN labels b
LEFT JOIN c ON c.truth = a.l AND c.prediction = b.l"""

CLASSIFICATION_REPORT_SQL = _NEW_SOURCE + """,
labels AS (SELECT truth AS l FROM ns UNION SELECT prediction FROM ns),
per AS (SELECT l AS label,
               (SELECT count(*) FROM ns WHERE truth = l AND prediction = l) AS tp,
               (SELECT count(*) FROM ns WHERE truth <> l AND prediction = l) AS fp,
               (SELECT count(*) FROM ns WHERE truth = l AND prediction <> l) AS fn,
               (SELECT count(*) FROM ns WHERE truth = l) AS support FROM labels),
m AS (SELECT label, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
             support, tp FROM per),
n AS (SELECT sum(support) AS n, sum(tp) AS tp FROM m)
SELECT label, precision, recall, f1, support FROM m
UNION ALL SELECT 'accuracy', tp / n, tp / n, tp / n, n FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM m
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support),
                 sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
                 sum(support) FROM m"""

LOG_LOSS_SQL = _NEW_SOURCE + """
SELECT count(*) AS rows, avg(-ln(least(greatest(p_true, 1e-15), 1 - 1e-15))) AS loss FROM ns"""

CORRECT_EXAMPLES_SQL = _NEW_SOURCE + """
SELECT truth, CAST(rk AS INTEGER) AS rank, post_id, text FROM (
  SELECT *, row_number() OVER (PARTITION BY truth ORDER BY post_id) AS rk
  FROM ns WHERE prediction = truth) WHERE rk <= 3"""
