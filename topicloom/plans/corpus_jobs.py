"""Jobs over the merged corpus: distribution, labels, sampling, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import clean_text
from topicloom.operators import audit, corpus as corpus_ops, sampling
from topicloom.operators.features import extract_ngrams as ngram_rows
from topicloom.plans.common import CORPUS_KEY, corpus, feeds, requests
from topicloom.session import materialize, read_table, work_dir
from topicloom.sources.files import write_corpus_csv


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged labelled corpus: one row per source record."""
    return corpus(spark, data_dir)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per class of the merged corpus."""
    return audit.label_distribution(corpus(spark, data_dir))


def top_labels(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k largest classes with their cumulative share."""
    return audit.top_labels(corpus(spark, data_dir), k)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class -> 0-based index in code-point order, with class sizes."""
    return corpus_ops.index_labels(corpus(spark, data_dir))


def encode_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot and plus-or-minus-one targets per corpus row."""
    c = corpus(spark, data_dir)
    return corpus_ops.encode_targets(c, corpus_ops.sorted_classes(c))


def filter_labels(spark: SparkSession, data_dir: str,
                  labels: list[str] = ("Politics", "Science & Tech"),
                  keep: bool = False) -> DataFrame:
    """Corpus rows kept or excluded by class name."""
    return corpus_ops.filter_labels(corpus(spark, data_dir), list(labels), keep).select(
        "source", "record_id", "category")


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-feed rows with their unified class."""
    f = feeds(spark, data_dir)
    return corpus_ops.map_labels(f["news"], f["label_map"])


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (source, raw label) that the taxonomy misses."""
    f = feeds(spark, data_dir)
    noisy = read_table(spark, data_dir, "noisy_posts", ["label"])
    return corpus_ops.unmapped_labels({
        corpus_ops.NEWS_FEED: (f["news"], "category"),
        corpus_ops.FULL_ARTICLES: (f["full"], "type"),
        corpus_ops.TOPIC_FEED: (f["topic"], "feed"),
        corpus_ops.NOISY_FEED: (noisy, "label")}, f["label_map"])


def clean_corpus_text(spark: SparkSession, data_dir: str,
                      stop_words: list[str] | None = None) -> DataFrame:
    """Cleaned text of every corpus row."""
    c = corpus(spark, data_dir)
    return c.select(*CORPUS_KEY, clean_text(F.col("text_raw"), stop_words)
                    .alias("cleaned_text"))


def clean_requests_vietnamese(spark: SparkSession, data_dir: str,
                              stop_words: list[str] | None = None) -> DataFrame:
    """Request text cleaned in Vietnamese mode."""
    from topicloom.functions import VIETNAMESE_STOP_WORDS
    sw = VIETNAMESE_STOP_WORDS if stop_words is None else stop_words
    r = requests(spark, data_dir, sw, alphabet="vietnamese")
    return r.select("request_id", "cleaned_text")


def extract_ngrams(spark: SparkSession, data_dir: str,
                   ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """Word n-grams of each cleaned corpus text."""
    return ngram_rows(clean_corpus_text(spark, data_dir), CORPUS_KEY, "cleaned_text",
                      tuple(ngram_range))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum cleaned word count per class and overall."""
    return audit.length_stats(corpus(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of cleaned word counts."""
    return audit.length_histogram(corpus(spark, data_dir), bins)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced multiclass and one-vs-rest class weights."""
    return sampling.class_weights(corpus(spark, data_dir))


def cap_per_class(spark: SparkSession, data_dir: str, cap: int | None = 20000,
                  seed: int = 42) -> DataFrame:
    """At most ``cap`` seeded rows per class."""
    return sampling.cap_per_class(corpus(spark, data_dir), cap, seed).select(
        "source", "record_id", "category")


def cap_classes(spark: SparkSession, data_dir: str, caps: dict | None = None,
                default_cap: int | None = None, seed: int = 42) -> DataFrame:
    """A separate cap for chosen classes."""
    caps = {"Politics": 75000, "Science & Tech": 75000} if caps is None else caps
    return sampling.cap_classes(corpus(spark, data_dir), caps, default_cap, seed).select(
        "source", "record_id", "category")


SOURCE_CAPS = {"news_feed": (3500, ("Politics", "Science & Tech"))}


def merge_capped_sources(spark: SparkSession, data_dir: str, source_caps: dict | None = None,
                         caps: dict | None = None, seed: int = 42) -> DataFrame:
    """The merged corpus with the main feed cut down before the union.

    ``source_caps`` gives, for a source, the rows that each category may keep
    and the categories that keep all. ``caps`` then limits categories over all
    sources. Capping the main feed alone lets small feeds keep every row.
    """
    merged = corpus(spark, data_dir)
    for source, (limit, exempt) in (SOURCE_CAPS if source_caps is None else source_caps).items():
        capped = (F.col("source") == source) & ~F.col("category").isin(*exempt)
        merged = merged.where(~capped).unionByName(
            sampling.cap_per_class(merged.where(capped), limit, seed).select(merged.columns))
    caps = {"Politics": 75000, "Science & Tech": 75000} if caps is None else caps
    return sampling.cap_classes(merged, caps, None, seed).select(
        "source", "record_id", "text_raw", "category")


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Train/test split with exact per-class test counts, saved for reuse."""
    s = sampling.stratified_split(corpus(spark, data_dir), test_size, seed).select(
        "source", "record_id", "category", "split")
    path = work_dir(spark, "split", out_dir)
    s.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("source", "record_id", "category", "split")


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 10000,
                      seed: int = 42) -> DataFrame:
    """Exactly n rows in class proportions."""
    return sampling.stratified_sample(corpus(spark, data_dir), n, seed).select(
        "source", "record_id", "category")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3,
                     seed: int = 42) -> DataFrame:
    """A cross-validation fold per row, balanced within each class."""
    return sampling.stratified_folds(corpus(spark, data_dir), k, seed).select(
        "source", "record_id", "category", "fold")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible random position per corpus row."""
    return sampling.shuffle_rows(corpus(spark, data_dir), seed).select(
        "source", "record_id", "position")


def build_corpus(spark: SparkSession, data_dir: str, cap: int | None = 20000,
                 seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Merge, cap per class, shuffle and write the corpus CSV.

    Writes ``text_raw,category`` as a quoted UTF-8 CSV in shuffled order and
    prints the per-class counts before and after the cap.
    """
    full = materialize(corpus(spark, data_dir))
    capped = sampling.cap_per_class(full, cap, seed)
    shuffled = materialize(sampling.shuffle_rows(capped, seed))
    path = work_dir(spark, "corpus", out_dir)
    write_corpus_csv(shuffled.orderBy("position"), path, ["text_raw", "category"])
    report = audit.compare_distributions(full, shuffled).orderBy("category")
    for r in report.collect():
        print(f"{r['category']}: {r['before']} -> {r['after']}")
    return shuffled.select("source", "record_id", "text_raw", "category")


def compare_distributions(spark: SparkSession, data_dir: str, cap: int | None = 20000,
                          seed: int = 42) -> DataFrame:
    """Class counts before and after the per-class cap."""
    full = corpus(spark, data_dir)
    return audit.compare_distributions(full, sampling.cap_per_class(full, cap, seed))


# What the jobs return, stated in SQL (DuckDB) ------------------------------------------------------

from topicloom.plans.result_sql import (
    CORPUS_CTE, clean_sql, hash52_sql, quota_cte)

UNION_SOURCES_SQL = f"WITH {CORPUS_CTE} SELECT source, record_id, text_raw, category FROM corpus"

LABEL_DISTRIBUTION_SQL = f"""WITH {CORPUS_CTE}
SELECT category, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(count(*) OVER () AS INTEGER) AS classes
FROM corpus GROUP BY category"""

TOP_LABELS_SQL = f"""WITH {CORPUS_CTE},
d AS (SELECT category, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
      FROM corpus GROUP BY category),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, category) AS INTEGER) AS rank, *
      FROM d)
SELECT rank, category, rows, share,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_share
FROM r WHERE rank <= 2"""

INDEX_LABELS_SQL = f"""WITH {CORPUS_CTE}
SELECT category AS label, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS label_index,
       count(*) AS rows
FROM corpus GROUP BY category"""

ENCODE_TARGETS_SQL = f"""WITH {CORPUS_CTE},
idx AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS i,
               count(*) OVER () AS k FROM (SELECT DISTINCT category FROM corpus))
SELECT c.source, c.record_id, idx.i AS label_index,
       list_transform(range(idx.k), lambda j: CAST(CASE WHEN j = idx.i THEN 1 ELSE 0 END AS INTEGER))
         AS onehot,
       list_transform(range(idx.k), lambda j: CAST(CASE WHEN j = idx.i THEN 1 ELSE -1 END AS INTEGER))
         AS signed
FROM corpus c JOIN idx USING (category)"""

FILTER_LABELS_SQL = f"""WITH {CORPUS_CTE}
SELECT source, record_id, category FROM corpus
WHERE category NOT IN ('Politics', 'Science & Tech')"""

MAP_LABELS_SQL = """
SELECT n.article_id, n.category, m.label
FROM news_articles n JOIN label_map m ON m.source = 'news_feed' AND m.raw_label = n.category"""

UNMAPPED_LABELS_SQL = """
WITH raw AS (
  SELECT 'news_feed' AS source, category AS raw_label FROM news_articles
  UNION ALL SELECT 'full_articles', type FROM full_articles
  UNION ALL SELECT 'topic_feed', feed FROM topic_articles
  UNION ALL SELECT 'noisy_feed', label FROM noisy_posts)
SELECT r.source, r.raw_label, count(*) AS rows FROM raw r
WHERE NOT EXISTS (SELECT 1 FROM label_map m
                  WHERE m.source = r.source AND m.raw_label = r.raw_label)
GROUP BY r.source, r.raw_label"""

CLEAN_TEXT_SQL = f"""WITH {CORPUS_CTE}
SELECT source, record_id, {clean_sql('text_raw')} AS cleaned_text FROM corpus"""

_WORDS = f"""words AS (
  SELECT category, CAST(CASE WHEN c = '' THEN 0 ELSE len(string_split(c, ' ')) END AS BIGINT)
           AS words
  FROM (SELECT category, {clean_sql('text_raw')} AS c FROM corpus))"""

LENGTH_STATS_SQL = f"""WITH {CORPUS_CTE}, {_WORDS}
SELECT category, count(*) AS rows, avg(words) AS mean_words, max(words) AS max_words
FROM words GROUP BY ROLLUP (category)"""

LENGTH_HISTOGRAM_SQL = f"""WITH {CORPUS_CTE}, {_WORDS},
rng AS (SELECT min(words) AS lo, max(words) AS hi FROM words),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(((words - lo) * 50) // (hi - lo), 49) END
                  AS INTEGER) AS bin FROM words, rng),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT CAST(g.range AS INTEGER) AS bin, lo + g.range * ((hi - lo) / 50.0) AS lower,
       lo + (g.range + 1) * ((hi - lo) / 50.0) AS upper, coalesce(c.rows, 0) AS rows
FROM range(50) g CROSS JOIN rng LEFT JOIN c ON c.bin = g.range"""

CLASS_WEIGHTS_SQL = f"""WITH {CORPUS_CTE},
c AS (SELECT category, count(*) AS rows FROM corpus GROUP BY category),
t AS (SELECT *, sum(rows) OVER () AS n, count(*) OVER () AS k FROM c)
SELECT category, rows, n / (k * rows) AS weight, n / (2 * rows) AS ovr_positive,
       CASE WHEN n - rows > 0 THEN n / (2 * (n - rows)) END AS ovr_negative FROM t"""

def _ranked(purpose: str) -> str:
    return f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category
           ORDER BY {hash52_sql(42, purpose, 'source', 'record_id')}, source, record_id) AS rk
  FROM corpus)"""

CAP_PER_CLASS_SQL = f"""WITH {CORPUS_CTE}, {_ranked('cap')}
SELECT source, record_id, category FROM ranked WHERE rk <= 20000"""

CAP_CLASSES_SQL = f"""WITH {CORPUS_CTE}, {_ranked('cap')}
SELECT source, record_id, category FROM ranked
WHERE rk <= CASE category WHEN 'Politics' THEN 75000 WHEN 'Science & Tech' THEN 75000 END
   OR category NOT IN ('Politics', 'Science & Tech')"""

BUILD_CORPUS_SQL = f"""WITH {CORPUS_CTE}, {_ranked('cap')}
SELECT source, record_id, text_raw, category FROM ranked WHERE rk <= 20000"""

COMPARE_DISTRIBUTIONS_SQL = f"""WITH {CORPUS_CTE}, {_ranked('cap')}
SELECT category, count(*) AS before, count_if(rk <= 20000) AS after,
       count(*) - count_if(rk <= 20000) AS removed
FROM ranked GROUP BY category"""

STRATIFIED_SPLIT_SQL = f"""WITH {CORPUS_CTE}, {quota_cte('ceil(n * 0.2)')}, {_ranked('split')}
SELECT r.source, r.record_id, r.category,
       CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quotas q USING (category)"""

STRATIFIED_SAMPLE_SQL = f"""WITH {CORPUS_CTE}, {quota_cte('least(10000, n)')}, {_ranked('sample')}
SELECT r.source, r.record_id, r.category FROM ranked r JOIN quotas q USING (category)
WHERE r.rk <= q.quota"""

STRATIFIED_FOLDS_SQL = f"""WITH {CORPUS_CTE}, {_ranked('fold')},
c AS (SELECT category, count(*) AS n_c FROM corpus GROUP BY category),
o AS (SELECT category, coalesce(sum(n_c) OVER (ORDER BY category ROWS BETWEEN UNBOUNDED
        PRECEDING AND 1 PRECEDING), 0) % 3 AS start FROM c)
SELECT r.source, r.record_id, r.category, CAST((r.rk - 1 + o.start) % 3 AS INTEGER) AS fold
FROM ranked r JOIN o USING (category)"""

SHUFFLE_ROWS_SQL = f"""WITH {CORPUS_CTE}
SELECT source, record_id,
       row_number() OVER (ORDER BY {hash52_sql(42, 'shuffle', 'source', 'record_id')},
                          source, record_id) - 1 AS position
FROM corpus"""

