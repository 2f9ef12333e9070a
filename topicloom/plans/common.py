"""Shared inputs of the jobs: feeds, merged corpus, cleaned text, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import clean_text, combine_text
from topicloom.operators.corpus import union_sources
from topicloom.session import read_table

NEWS_COLS = ["article_id", "headline", "short_description", "category"]
CORPUS_KEY = ["source", "record_id"]


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three labelled feeds and the taxonomy, pruned to used columns."""
    return {
        "news": read_table(spark, data_dir, "news_articles", NEWS_COLS),
        "full": read_table(spark, data_dir, "full_articles", ["article_id", "news", "type"]),
        "topic": read_table(spark, data_dir, "topic_articles",
                            ["row_id", "feed", "headlines", "description"]),
        "label_map": read_table(spark, data_dir, "label_map",
                                ["source", "raw_label", "label"]),
    }


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus ``(source, record_id, text_raw, category)``."""
    f = feeds(spark, data_dir)
    return union_sources(f["news"], f["full"], f["topic"], f["label_map"])


def cleaned_corpus(spark: SparkSession, data_dir: str,
                   stop_words: list[str] | None = None) -> DataFrame:
    c = corpus(spark, data_dir)
    return c.withColumn("cleaned_text", clean_text(F.col("text_raw"), stop_words))


def requests(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None,
             alphabet: str = "english") -> DataFrame:
    """Scoring requests, one row per ``request_id`` (retries are identical
    rows), with combined and cleaned text."""
    r = read_table(spark, data_dir, "score_requests",
                   ["request_id", "received_at", "headline", "short_description"])
    r = r.dropDuplicates(["request_id"])
    text = combine_text(F.col("headline"), F.col("short_description"))
    return (r.withColumn("text", text)
            .withColumn("cleaned_text", clean_text(F.col("text"), stop_words, alphabet)))
