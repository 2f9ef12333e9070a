"""Projecting the labelled feeds onto one corpus through a taxonomy.

A corpus row is ``(source, record_id, text_raw, category)``; ``(source,
record_id)`` is its key. The taxonomy is a small table ``(source, raw_label,
label)`` matched exactly (case and surrounding spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import combine_text, is_blank
from topicloom.session import bounded_broadcast

NEWS_FEED = "news_feed"
FULL_ARTICLES = "full_articles"
TOPIC_FEED = "topic_feed"
NOISY_FEED = "noisy_feed"

# Taxonomies hold tens of rows; far larger ones fall back to a shuffled join.
TAXONOMY_MAX_ROWS = 1_000_000


def taxonomy_for(label_map: DataFrame, source: str, small: bool | None = None) -> DataFrame:
    """The ``(raw_label, label)`` pairs of one source, broadcast when the
    taxonomy is checked (or known, ``small``) to be small."""
    t = (label_map.filter(F.col("source") == source)
         .select("raw_label", "label").dropDuplicates(["raw_label"]))
    if small is None:
        return bounded_broadcast(t, TAXONOMY_MAX_ROWS, "taxonomy")
    return F.broadcast(t) if small else t


def normalize_source(df: DataFrame, source: str, id_col: str,
                     text_cols: list[str], raw_label_col: str,
                     label_map: DataFrame, small: bool | None = None) -> DataFrame:
    """One feed as corpus rows: mapped label, joined text, blank rows dropped.

    The taxonomy join is an inner broadcast join, so unmapped and null raw
    labels fall out before any shuffle.
    """
    rows = df.select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("long").alias("record_id"),
        (combine_text(*[F.col(c) for c in text_cols]) if len(text_cols) > 1
         else F.coalesce(F.col(text_cols[0]), F.lit(""))).alias("text_raw"),
        F.col(raw_label_col).alias("raw_label"))
    mapped = rows.join(taxonomy_for(label_map, source, small), "raw_label", "inner")
    return (mapped.filter(~is_blank(F.col("text_raw")))
            .select("source", "record_id", "text_raw",
                    F.col("label").alias("category")))


def union_sources(news: DataFrame, full: DataFrame, topic: DataFrame,
                  label_map: DataFrame) -> DataFrame:
    """The merged labelled corpus; repeats of text are kept.

    Repeated deliveries of a news article (same ``article_id``, identical
    row) count once. Deduplication runs after the taxonomy join and the blank
    filter, so only mapped rows of four columns are shuffled for it.
    """
    small = label_map.count() <= TAXONOMY_MAX_ROWS
    n = normalize_source(news, NEWS_FEED, "article_id",
                         ["headline", "short_description"], "category",
                         label_map, small).dropDuplicates(["record_id"])
    f = normalize_source(full, FULL_ARTICLES, "article_id", ["news"], "type",
                         label_map, small)
    t = normalize_source(topic, TOPIC_FEED, "row_id",
                         ["headlines", "description"], "feed", label_map, small)
    return n.unionByName(f).unionByName(t)


def map_labels(news: DataFrame, label_map: DataFrame) -> DataFrame:
    """Main-feed rows relabelled to unified classes; unmapped rows dropped."""
    tax = taxonomy_for(label_map, NEWS_FEED)
    return (news.select("article_id", "category")
            .join(tax, news["category"] == tax["raw_label"], "inner")
            .select("article_id", "category", "label"))


def unmapped_labels(feeds: dict[str, tuple[DataFrame, str]],
                    label_map: DataFrame) -> DataFrame:
    """Row count per (source, raw label) that the taxonomy does not map.

    ``feeds`` maps a source name to (table, raw label column). A null raw
    label never matches, so it forms its own group.
    """
    parts = [df.select(F.lit(src).alias("source"),
                       F.col(col).alias("raw_label"))
             for src, (df, col) in feeds.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    tax = bounded_broadcast(label_map.select("source", "raw_label").distinct(),
                            TAXONOMY_MAX_ROWS, "taxonomy")
    return (rows.join(tax, ["source", "raw_label"], "left_anti")
            .groupBy("source", "raw_label").agg(F.count("*").alias("rows")))


def filter_labels(corpus: DataFrame, labels: list[str],
                  keep: bool = False) -> DataFrame:
    """Rows whose category is (keep) or is not (exclude) one of ``labels``."""
    cond = F.col("category").isin(labels) if labels else F.lit(False)
    return corpus.filter(cond if keep else ~cond)


def index_labels(corpus: DataFrame, label_col: str = "category") -> DataFrame:
    """``(label, label_index, rows)``: classes in code-point order, 0-based.

    The window runs over the per-class counts, one row per class.
    """
    counts = corpus.groupBy(label_col).agg(F.count("*").alias("rows"))
    w = Window.orderBy(label_col)
    return counts.select(F.col(label_col).alias("label"),
                         (F.row_number().over(w) - 1).cast("int")
                         .alias("label_index"), "rows")


def sorted_classes(corpus: DataFrame, label_col: str = "category") -> list[str]:
    """The distinct classes in code-point order (one small driver list)."""
    return [r[0] for r in corpus.select(label_col).distinct()
            .orderBy(label_col).collect()]


def encode_targets(corpus: DataFrame, classes: list[str]) -> DataFrame:
    """Class index, one-hot and plus-or-minus-one target arrays per row."""
    k = len(classes)
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]),
                           F.col("category")).cast("int") - 1
    out = corpus.withColumn("label_index", idx)
    rng = F.sequence(F.lit(0), F.lit(k - 1))
    return out.select(
        "source", "record_id", "label_index",
        F.transform(rng, lambda i: F.when(i == F.col("label_index"), 1)
                    .otherwise(0)).alias("onehot"),
        F.transform(rng, lambda i: F.when(i == F.col("label_index"), 1)
                    .otherwise(-1)).alias("signed"))
