"""Jobs that watch the served classifier: request mix and agreement with people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import tokens
from topicloom.operators import audit, metrics, sampling
from topicloom.operators.metrics import grouped_scores
from topicloom.plans.common import corpus
from topicloom.plans.production_jobs import (
    DEFAULT_PARAMS, new_version, predict_articles, production_bundle, scoring_requests, scoring_text, train_on_split, voted)
from topicloom.session import materialize, read_table
from topicloom.sources.bundle import load_bundle


def scored_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(request_id, received_at, prediction)`` of every request that could be scored."""
    arrived = read_table(spark, data_dir, "score_requests", ["request_id", "received_at"])
    scored = predict_articles(spark, data_dir, model_dir).where("error IS NULL").select("request_id", "prediction")
    return scored.join(arrived.groupBy("request_id").agg(F.min("received_at").alias("received_at")), "request_id")


def utc_date(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    days = F.floor(F.unix_seconds(F.col(column).cast("timestamp")) / 86_400)
    return F.date_from_unix_date(days.cast("int"))


def utc_week(column: str) -> Column:
    """The Monday of a timestamp's week in UTC."""
    return F.date_sub(F.next_day(utc_date(column), "Mon"), 7)


def counting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(request_id, truth)``: the last valid label that people gave each request."""
    known = read_table(spark, data_dir, "label_map", ["label"]).distinct()
    return (read_table(spark, data_dir, "request_labels").join(F.broadcast(known), "label", "left_semi")
            .groupBy("request_id").agg(F.max_by("label", F.struct("labelled_at", "label_id")).alias("truth")))


def label_drift(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Class shares of each day's scored requests beside those of the corpus.

    ``drift`` is half the summed absolute difference: 0 for equal mixes, 1 for
    disjoint ones. Every day has a row for every class.
    """
    per_day = materialize(scored_requests(spark, data_dir, model_dir).groupBy(
        utc_date("received_at").alias("day"), F.col("prediction").alias("category")).agg(
        F.count("*").alias("requests")))
    # One entry per class of the taxonomy.
    classes = F.array(*[F.struct(F.lit(r["category"]).alias("category"), F.lit(r["share"]).alias("corpus_share"))
                        for r in audit.label_distribution(corpus(spark, data_dir)).collect()])
    grid = per_day.groupBy("day").agg(F.sum("requests").alias("day_requests")).select(
        "day", "day_requests", F.inline(classes))
    day = Window.partitionBy("day")
    return (grid.join(per_day, ["day", "category"], "left")
            .withColumn("requests", F.coalesce("requests", F.lit(0).cast("long")))
            .withColumn("request_share", F.col("requests") / F.col("day_requests"))
            .withColumn("drift", F.sum(F.abs(F.col("request_share") - F.col("corpus_share"))).over(day) / 2)
            .select("day", "category", "requests", "day_requests", "request_share", "corpus_share", "drift"))


def served_accuracy(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Weekly agreement of predictions with the labels people gave afterwards.

    A request's last valid label counts; weeks start on Monday.
    """
    labels = counting_labels(spark, data_dir)
    rows = materialize(scored_requests(spark, data_dir, model_dir).join(labels, "request_id", "left").select(
        utc_week("received_at").alias("week"), "truth", "prediction"))
    weeks = rows.groupBy("week").agg(
        F.count("*").alias("requests"), F.count("truth").alias("labelled"),
        F.count_if(F.col("truth") == F.col("prediction")).alias("correct"))
    return weeks.join(grouped_scores(rows.where("truth IS NOT NULL"), ["week"]), "week", "left").select(
        "week", "requests", "labelled", "correct", "accuracy", "macro_f1")


def vocabulary_drift(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Weekly share of request words that the served model's vocabulary does not know."""
    bundle = production_bundle(spark, data_dir, model_dir)
    arrived = read_table(spark, data_dir, "score_requests", ["request_id", "received_at"])
    arrived = arrived.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    text = scoring_text(scoring_requests(spark, data_dir), bundle).where("cleaned_text != ''")
    rows = materialize(text.join(arrived, "request_id").select(
        utc_week("received_at").alias("week"), tokens(F.col("cleaned_text")).alias("words")))
    words = rows.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count("*").alias("n"))
    known = bundle["vocab"].select(F.col("term").alias("word"), F.lit(True).alias("known"))
    words = words.join(known, "word", "left").groupBy("week").agg(
        F.sum("n").alias("words"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown_words"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (rows.groupBy("week").agg(F.count("*").alias("requests")).join(words, "week", "left")
            .select("week", "requests", zero("words"), zero("unknown_words"), (F.col("unknown_words") / F.col("words")).alias("unknown_share")))


def retrain_with_feedback(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Add labelled requests to the training rows, retrain, and compare with the served model.

    A fifth of the labelled requests is kept from training and scores both models. The
    retrained one is saved below ``out_dir`` or beside the served one, which stays in use.
    """
    served = production_bundle(spark, data_dir, model_dir)
    labelled = (scoring_text(scoring_requests(spark, data_dir), served).where("cleaned_text != ''")
                .join(counting_labels(spark, data_dir), "request_id")
                .select(F.lit("score_requests").alias("source"), F.col("request_id").alias("record_id"),
                        F.col("truth").alias("category"), "cleaned_text"))
    requests = materialize(sampling.stratified_split(materialize(labelled), 0.2, seed))
    before = spark.read.parquet(f"{served['path']}/split").where("split = 'train'")
    split = materialize(before.unionByName(requests.select(before.columns)))
    man = served["manifest"]
    home = out_dir or f"{served['path'].rstrip('/')}-feedback"
    trained = train_on_split(spark, split, {k: man[k] for k in DEFAULT_PARAMS}, new_version(home), seed)
    test = requests.where("split = 'test'")
    rows = []
    for name, path, used in (("served", served["path"], before), ("retrained", trained["path"], split.where("split = 'train'"))):
        accuracy, macro_f1 = metrics.accuracy_and_macro_f1(voted(test, load_bundle(spark, path)))
        rows.append((name, used.count(), test.count(), accuracy, macro_f1))
    return spark.createDataFrame(rows, "model string, train_rows long, test_rows long, accuracy double, macro_f1 double")
