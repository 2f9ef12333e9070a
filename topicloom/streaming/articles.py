"""The training corpus, kept up to date from the main feed as it arrives.

Each micro-batch is written to two tables: usable articles and rejected ones with
the reason. A batch owns a folder in each, named by its number, and writes it anew
when Spark repeats the batch after a failure, so nothing is lost or doubled. The
stream keeps no state: repeated deliveries are dropped when the tables are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import combine_text, is_blank
from topicloom.operators.corpus import NEWS_FEED, taxonomy_for

ARTICLE_SCHEMA = "article_id long, headline string, short_description string, category string"
SINKS = ("corpus", "rejected")


def judge_articles(articles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``article_id``, ``text_raw``, mapped ``category`` and the reason if ``rejected``."""
    judged = articles.join(taxonomy, articles["category"] == taxonomy["raw_label"], "left")
    text = combine_text(F.col("headline"), F.col("short_description"))
    return judged.select("article_id", text.alias("text_raw"), F.col("label").alias("category"),
                         F.when(F.col("label").isNull(), "unmapped").when(is_blank(text), "blank").alias("rejected"))


def start_article_stream(spark: SparkSession, label_map: DataFrame, input_dir: str, output_dir: str,
                         checkpoint: str, files_per_trigger: int = 1):
    """Judge JSON article files in ``input_dir`` and append them below ``output_dir``."""
    taxonomy = taxonomy_for(label_map, NEWS_FEED)

    def write(batch: DataFrame, number: int) -> None:
        judged = judge_articles(batch, taxonomy).persist()
        for name, keep in zip(SINKS, (F.col("rejected").isNull(), F.col("rejected").isNotNull())):
            judged.where(keep).write.mode("overwrite").parquet(f"{output_dir}/{name}/batch={number}")
        judged.unpersist()

    return (spark.readStream.schema(ARTICLE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).json(input_dir)
            .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_articles(spark: SparkSession, output_dir: str) -> DataFrame:
    """All judged articles below ``output_dir``, one row per ``article_id``."""
    usable, rejected = (spark.read.parquet(f"{output_dir}/{name}").drop("batch") for name in SINKS)
    return usable.unionByName(rejected).dropDuplicates(["article_id"])
