"""Round trips through the file formats the feeds arrive in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from topicloom.operators.audit import validity
from topicloom.plans.common import NEWS_COLS
from topicloom.session import read_table, work_dir
from topicloom.sources import files

ARTICLE_SCHEMA = StructType([StructField("article_id", LongType()),
                             StructField("headline", StringType()),
                             StructField("short_description", StringType()),
                             StructField("category", StringType())])
FULL_SCHEMA = StructType([StructField("article_id", LongType()),
                          StructField("news", StringType()),
                          StructField("type", StringType())])
REQUIRED = ["headline", "short_description", "category"]


def ingest_news_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Main feed -> JSON lines -> declared-schema read -> valid, stripped
    articles -> three-column CSV; prints lines read, dropped and kept."""
    base = work_dir(spark, "ingest", out_dir)
    src = read_table(spark, data_dir, "news_articles", NEWS_COLS)
    files.write_jsonl(src, f"{base}/feed.jsonl")
    feed = files.read_jsonl(spark, f"{base}/feed.jsonl", ARTICLE_SCHEMA)
    v = validity(feed, REQUIRED)
    counts = v.agg(F.count("*").alias("read"), F.count_if("_valid").alias("kept")).first()
    print(f"lines read {counts['read']}, dropped {counts['read'] - counts['kept']}, "
          f"kept {counts['kept']}")
    kept = v.filter("_valid").drop("_valid")
    files.write_corpus_csv(kept, f"{base}/articles.csv", REQUIRED)
    return kept.select("article_id", *REQUIRED)


def read_word_vectors(spark: SparkSession, data_dir: str, dim: int = 100,
                      out_dir: str | None = None) -> DataFrame:
    """Word vectors written as text lines and parsed back."""
    path = work_dir(spark, "vectors", out_dir) + "/vectors.txt"
    files.write_word_vectors(read_table(spark, data_dir, "word_vectors", ["word", "vector"]),
                             path)
    return files.read_word_vectors(spark, path, dim)


def read_full_articles_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Full-article feed through a headered Windows-1252 CSV and back."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    path = work_dir(spark, "cp1252", out_dir) + "/full_articles.csv"
    src = read_table(spark, data_dir, "full_articles", ["article_id", "news", "type"])
    files.write_corpus_csv(src, path, ["article_id", "news", "type"], "windows-1252")
    return files.read_csv(spark, path, FULL_SCHEMA, "windows-1252")


def read_articles_any_format(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """The main feed written as .jsonl, .json (arrays) and .csv, read back by
    extension with the required columns checked."""
    base = work_dir(spark, "formats", out_dir)
    src = read_table(spark, data_dir, "news_articles", NEWS_COLS)
    files.write_jsonl(src, f"{base}/articles.jsonl")
    files.write_json_arrays(src, f"{base}/articles.json")
    files.write_corpus_csv(src, f"{base}/articles.csv", NEWS_COLS)
    out = None
    for fmt in ("jsonl", "json", "csv"):
        df = files.read_articles(spark, f"{base}/articles.{fmt}", ARTICLE_SCHEMA, REQUIRED)
        df = df.select(F.lit(fmt).alias("format"), *NEWS_COLS)
        out = df if out is None else out.unionByName(df)
    return out
