"""Evaluation: classification report, confusion matrix, log loss, ROC AUC,
probability checks.

All metrics are aggregates over a scored DataFrame with ``truth`` and
``prediction`` columns; only per-class totals are combined at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import array_sum
from topicloom.session import materialize


def per_class_counts(scored: DataFrame, truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """``(label, tp, fp, fn, support)`` over labels seen in truth or prediction."""
    pairs = scored.groupBy(F.col(truth).alias("t"), F.col(prediction).alias("p")).agg(
        F.count("*").alias("n"))
    e = pairs.select(F.explode(F.array(
        F.struct(F.col("t").alias("label"), (F.col("t") == F.col("p")).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("fp"),
                 (F.col("t") != F.col("p")).cast("long").alias("fn"),
                 F.lit(1).cast("long").alias("sup"), F.col("n")),
        F.struct(F.col("p").alias("label"), F.lit(0).cast("long").alias("tp"),
                 (F.col("t") != F.col("p")).cast("long").alias("fp"),
                 F.lit(0).cast("long").alias("fn"), F.lit(0).cast("long").alias("sup"),
                 F.col("n")))).alias("x")).select("x.*")
    return e.groupBy("label").agg(
        F.sum(F.col("tp") * F.col("n")).alias("tp"),
        F.sum(F.col("fp") * F.col("n")).alias("fp"),
        F.sum(F.col("fn") * F.col("n")).alias("fn"),
        F.sum(F.col("sup") * F.col("n")).alias("support"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_report(scored: DataFrame, truth: str = "truth",
                          prediction: str = "prediction", labels: list | None = None) -> DataFrame:
    """Precision, recall, F1 and support per label, then 'accuracy',
    'macro avg' and 'weighted avg' rows; undefined ratios are 0.

    ``labels`` names classes that get a row even if no row bears or got them."""
    c = per_class_counts(scored, truth, prediction)
    if labels:
        none = scored.sparkSession.createDataFrame([(x, 0, 0, 0, 0) for x in labels],
                                                   "label string, tp long, fp long, fn long, support long")
        c = c.unionByName(none).groupBy("label").agg(*[F.sum(x).alias(x) for x in ("tp", "fp", "fn", "support")])
    per = c.select(
        "label",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        F.col("support").cast("long").alias("support"), F.col("tp"))
    tot = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                  F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _ratio(F.col("tp"), F.col("n"))
    extra = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"),
                 acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"),
                 _ratio(F.col("wp"), F.col("n")).alias("precision"),
                 _ratio(F.col("wr"), F.col("n")).alias("recall"),
                 _ratio(F.col("wf"), F.col("n")).alias("f1"),
                 F.col("n").alias("support")))).alias("r")).select(
        F.col("r.label").alias("label"), F.col("r.precision").alias("precision"),
        F.col("r.recall").alias("recall"), F.col("r.f1").alias("f1"),
        F.col("r.support").cast("long").alias("support"))
    return per.drop("tp").unionByName(extra)


def accuracy_and_macro_f1(scored: DataFrame, truth: str = "truth",
                          prediction: str = "prediction") -> tuple[float, float]:
    """(accuracy, macro F1) as two numbers on the driver."""
    r = {row["label"]: row for row in classification_report(scored, truth, prediction)
         .filter(F.col("label").isin("accuracy", "macro avg")).collect()}
    return float(r["accuracy"]["f1"]), float(r["macro avg"]["f1"])


def grouped_scores(scored: DataFrame, group_cols: list[str], truth: str = "truth",
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy and macro F1 per group (e.g. per candidate or per model)."""
    pairs = scored.groupBy(*group_cols, F.col(truth).alias("t"),
                           F.col(prediction).alias("p")).agg(F.count("*").alias("n"))
    lab = pairs.select(*group_cols, F.explode(F.array(
        F.struct(F.col("t").alias("label"), (F.col("t") == F.col("p")).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("fp"), (F.col("t") != F.col("p")).cast("long")
                 .alias("fn"), F.col("n")),
        F.struct(F.col("p").alias("label"), F.lit(0).cast("long").alias("tp"),
                 (F.col("t") != F.col("p")).cast("long").alias("fp"),
                 F.lit(0).cast("long").alias("fn"), F.col("n")))).alias("x")).select(
        *group_cols, "x.*")
    per = lab.groupBy(*group_cols, "label").agg(
        F.sum(F.col("tp") * F.col("n")).alias("tp"), F.sum(F.col("fp") * F.col("n")).alias("fp"),
        F.sum(F.col("fn") * F.col("n")).alias("fn"))
    per = per.withColumn("f1", _ratio(2 * F.col("tp"),
                                      2 * F.col("tp") + F.col("fp") + F.col("fn")))
    totals = pairs.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("t") == F.col("p"), F.col("n"))
                                     .otherwise(0)).alias("correct"))
    mf = per.groupBy(*group_cols).agg(F.avg("f1").alias("macro_f1"))
    return totals.join(mf, group_cols).select(
        *group_cols, (F.col("correct") / F.col("n")).alias("accuracy"), "macro_f1")


def confusion_matrix(scored: DataFrame, truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (truth, prediction) over the full label grid, zeros included."""
    counts = scored.groupBy(F.col(truth).alias("truth"),
                            F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("rows"))
    labels = [r[0] for r in (scored.select(F.col(truth).alias("l"))
                             .unionByName(scored.select(F.col(prediction).alias("l")))
                             .distinct().collect())]
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in labels for b in labels],
                                 scored.select(F.col(truth).alias("truth"),
                                               F.col(prediction).alias("prediction")).schema)
    return (grid.join(counts, ["truth", "prediction"], "left")
            .select("truth", "prediction", F.coalesce("rows", F.lit(0)).cast("long")
                    .alias("rows")))


def log_loss(scored: DataFrame, p_true: str = "p_true", eps: float = 1e-15) -> DataFrame:
    """Mean of -ln(p_true), p_true clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.coalesce(F.col(p_true), F.lit(0.0)), F.lit(eps)),
                F.lit(1 - eps))
    return scored.agg(F.count("*").alias("rows"), F.avg(-F.log(p)).alias("loss"))


def running_sum(df: DataFrame, order_col: str, value_cols: list[str]) -> DataFrame:
    """Exclusive running sums of ``value_cols`` in ``order_col`` order, in
    parallel: range partitions, per-partition totals as offsets, then a
    running sum inside each partition. The partitioned rows are stored first,
    so that totals and rows see the same partition numbers."""
    s = materialize(df.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id()))
    tot = s.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    cw = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(cw), F.lit(0))
                                .alias(f"_o_{c}") for c in value_cols])
    j = s.join(F.broadcast(offs), "_pid")
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    for c in value_cols:
        j = j.withColumn(f"before_{c}", F.col(f"_o_{c}") +
                         F.coalesce(F.sum(c).over(w), F.lit(0)))
    return j.drop("_pid", *[f"_o_{c}" for c in value_cols])


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "p1") -> DataFrame:
    """Exact binary ROC AUC: share of (positive, negative) pairs ranked right,
    ties counting one half. Aggregates per distinct score first."""
    per = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) != 1).alias("neg"))
    r = running_sum(per, "s", ["neg"])
    agg = r.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                F.sum(F.col("pos") * F.col("before_neg") +
                      0.5 * F.col("pos") * F.col("neg")).alias("_num"))
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_num") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def check_probabilities(members: dict[str, DataFrame], k: int,
                        col: str = "probability") -> DataFrame:
    """Width and row-sum checks per member's probability rows."""
    out = None
    for name, df in members.items():
        p = F.col(col)
        s = array_sum(p)
        r = df.agg(F.lit(name).alias("member"), F.count("*").alias("rows"),
                   F.count_if(F.size(p) != k).alias("wrong_width"),
                   F.min(s).alias("min_sum"), F.max(s).alias("max_sum"),
                   F.count_if(F.abs(s - 1.0) > 1e-6).alias("off_sum"),
                   F.count_if(F.exists(p, lambda x: x < 0)).alias("negative"))
        out = r if out is None else out.unionByName(r)
    return out


def macro_f1_from_confusion(cm) -> tuple[float, float]:
    """(accuracy, macro F1) of a truth x prediction count matrix, over the
    labels seen in truth or prediction."""
    import numpy as np
    cm = np.asarray(cm, dtype=float)
    tp = np.diag(cm)
    fp = cm.sum(axis=0) - tp
    fn = cm.sum(axis=1) - tp
    seen = (cm.sum(axis=0) + cm.sum(axis=1)) > 0
    den = 2 * tp + fp + fn
    f1 = np.where(den > 0, 2 * tp / np.where(den > 0, den, 1), 0.0)
    n = cm.sum()
    acc = float(tp.sum() / n) if n else 0.0
    return acc, float(f1[seen].mean()) if seen.any() else 0.0
