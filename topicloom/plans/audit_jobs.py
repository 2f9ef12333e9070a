"""Audits of the noisy feed, the main feed and the dense demo set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import audit, sampling
from topicloom.plans.common import NEWS_COLS
from topicloom.session import read_table


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "noisy_posts", ["post_id", "text", "label"])


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noisy-feed texts carrying more than one distinct label."""
    return audit.label_conflicts(_posts(spark, data_dir))


def conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every noisy-feed row in a label-conflict group."""
    return audit.conflicting_rows(_posts(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated non-blank noisy-feed texts with size and labels."""
    return audit.duplicate_groups(_posts(spark, data_dir))


def text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, non-ASCII and replacement-character counts of the noisy feed."""
    return audit.text_audit(_posts(spark, data_dir))


def non_ascii_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-ASCII characters per noisy-feed text."""
    return audit.non_ascii_rows(_posts(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42
                ) -> DataFrame:
    """Uniform seeded sample of n noisy-feed rows."""
    return sampling.sample_rows(_posts(spark, data_dir), n, seed, ("post_id",))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count per column of the main feed."""
    return audit.profile_columns(read_table(spark, data_dir, "news_articles"))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-feed rows read, dropped and kept, with failure reasons."""
    return audit.ingest_report(read_table(spark, data_dir, "news_articles", NEWS_COLS))


def first_valid_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n valid main-feed articles by id, stripped."""
    return audit.first_valid_rows(read_table(spark, data_dir, "news_articles", NEWS_COLS), n)


def feature_health(spark: SparkSession, data_dir: str, dims: int = 30) -> DataFrame:
    """NaN / infinite / missing counts per feature of the dense demo set."""
    return audit.feature_health(read_table(spark, data_dir, "dense_samples", ["features"]),
                                dims)


# What the jobs return, stated in SQL (DuckDB) ------------------------------------------------------

from topicloom.plans.result_sql import WS, blank_sql, hash52_sql, strip_sql

_NONBLANK_POSTS = f"SELECT * FROM noisy_posts WHERE NOT {blank_sql('text')}"

LABEL_CONFLICTS_SQL = f"""
SELECT text_key, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels,
       count(*) AS rows
FROM (SELECT lower({strip_sql('text')}) AS text_key, label FROM ({_NONBLANK_POSTS}))
GROUP BY text_key HAVING count(DISTINCT label) >= 2"""

CONFLICTING_ROWS_SQL = f"""
WITH k AS (SELECT post_id, lower({strip_sql('text')}) AS text_key, text, label
           FROM ({_NONBLANK_POSTS})),
c AS (SELECT text_key FROM k GROUP BY text_key HAVING count(DISTINCT label) >= 2)
SELECT post_id, text_key, text, label FROM k WHERE text_key IN (SELECT text_key FROM c)"""

DUPLICATE_GROUPS_SQL = f"""
SELECT text_key, count(*) AS size,
       coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)),
                []::VARCHAR[]) AS labels,
       count_if(label IS NULL) AS null_labels, count(DISTINCT label) >= 2 AS conflicting
FROM (SELECT {strip_sql('lower(text)')} AS text_key, label FROM ({_NONBLANK_POSTS}))
GROUP BY text_key HAVING count(*) >= 2"""

TEXT_AUDIT_SQL = f"""
SELECT count(*) AS rows, count_if({blank_sql('text')}) AS blank,
       count_if(coalesce(regexp_matches(text, '[^\\x{{00}}-\\x{{7F}}]'), false)) AS non_ascii,
       count_if(coalesce(strpos(text, chr(65533)) > 0, false)) AS replacement
FROM noisy_posts"""

NON_ASCII_CHARS_SQL = """
SELECT post_id, chars, CAST(len(chars) AS INTEGER) AS n_chars
FROM (SELECT post_id, list_sort(list_distinct(regexp_extract_all(text, '[^\\x{00}-\\x{7F}]')))
               AS chars FROM noisy_posts WHERE text IS NOT NULL)
WHERE len(chars) > 0"""

SAMPLE_ROWS_SQL = f"""
SELECT post_id, text, label FROM (
  SELECT *, row_number() OVER (ORDER BY {hash52_sql(42, 'sample', 'post_id')}, post_id) AS rk
  FROM noisy_posts) WHERE rk <= 1000"""

PROFILE_COLUMNS_SQL = """
SELECT CAST(p AS INTEGER) AS position, c AS "column", t AS type, nn AS non_null,
       (SELECT count(*) FROM news_articles) AS rows
FROM (VALUES (0, 'article_id', 'bigint', (SELECT count(article_id) FROM news_articles)),
             (1, 'headline', 'string', (SELECT count(headline) FROM news_articles)),
             (2, 'short_description', 'string', (SELECT count(short_description) FROM news_articles)),
             (3, 'category', 'string', (SELECT count(category) FROM news_articles)),
             (4, 'published_at', 'timestamp', (SELECT count(published_at) FROM news_articles)),
             (5, 'link', 'string', (SELECT count(link) FROM news_articles))) v(p, c, t, nn)"""

_FAILS = f"""SELECT *, {blank_sql('headline')} AS fh, {blank_sql('short_description')} AS fd,
             {blank_sql('category')} AS fc FROM news_articles"""

INGEST_REPORT_SQL = f"""
SELECT count(*) AS rows_read, count_if(fh OR fd OR fc) AS rows_dropped,
       count_if(NOT (fh OR fd OR fc)) AS rows_kept, count_if(fh) AS no_headline,
       count_if(fd) AS no_description, count_if(fc) AS no_category
FROM ({_FAILS})"""

FIRST_VALID_ROWS_SQL = f"""
SELECT article_id, {strip_sql('headline')} AS headline,
       {strip_sql('short_description')} AS short_description, {strip_sql('category')} AS category
FROM ({_FAILS}) WHERE NOT (fh OR fd OR fc) ORDER BY article_id LIMIT 1000"""

FEATURE_HEALTH_SQL = """
WITH p AS (SELECT range AS position FROM range(30)),
x AS (SELECT p.position, d.features[p.position + 1] AS v, len(d.features) AS n
      FROM dense_samples d CROSS JOIN p),
per AS (SELECT CAST(position AS INTEGER) AS position, count_if(coalesce(isnan(v), false)) AS nan,
               count_if(coalesce(isinf(v), false)) AS inf, count_if(v IS NULL) AS "null"
        FROM x GROUP BY position),
tot AS (SELECT -1 AS position,
          count_if(coalesce(list_bool_or(list_transform(features, lambda y: isnan(y))), false))
            AS nan,
          count_if(coalesce(list_bool_or(list_transform(features, lambda y: isinf(y))), false))
            AS inf,
          count_if(features IS NULL OR len(features) < 30
                   OR coalesce(list_bool_or(list_transform(features, lambda y: y IS NULL)), false))
            AS "null"
        FROM dense_samples)
SELECT position, nan, inf, "null", nan = 0 AND inf = 0 AND "null" = 0 AS healthy
FROM (SELECT * FROM per UNION ALL SELECT * FROM tot)"""
