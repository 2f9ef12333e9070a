"""Shared fragments of the SQL (DuckDB dialect) that state what the
jobs return; the per-job statements live beside each job's code."""

from topicloom.functions.text import ENGLISH_STOP_WORDS, WS_CLASS

WS = WS_CLASS

# Spark's English stop words as a SQL list literal.
STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '\A{WS}+|{WS}+\z', '', 'g')"


def blank_sql(expr: str) -> str:
    return rf"({expr} IS NULL OR regexp_matches({expr}, '\A{WS}*\z'))"


def clean_sql(expr: str) -> str:
    return (f"array_to_string(list_filter(regexp_extract_all(lower(coalesce({expr}, '')), "
            f"'[a-z]+'), lambda w: NOT list_contains({STOP_LIST}, w)), ' ')")


def hash52_sql(seed: int, purpose: str, *keys: str) -> str:
    parts = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"('0x' || substr(md5(concat_ws(':', {parts})), 1, 13))::BIGINT"


# The merged corpus: one row per source record, mapped labels, blank text dropped.
CORPUS_CTE = rf"""
corpus_raw AS (
  SELECT DISTINCT 'news_feed' AS source, article_id AS record_id,
         coalesce(headline, '') || ' ' || coalesce(short_description, '') AS text_raw,
         category AS raw_label FROM news_articles
  UNION ALL
  SELECT 'full_articles', article_id, coalesce(news, ''), type FROM full_articles
  UNION ALL
  SELECT 'topic_feed', row_id, coalesce(headlines, '') || ' ' || coalesce(description, ''), feed
  FROM topic_articles),
corpus AS (
  SELECT r.source, r.record_id, r.text_raw, m.label AS category
  FROM corpus_raw r JOIN (SELECT DISTINCT source, raw_label, label FROM label_map) m
    ON m.source = r.source AND m.raw_label = r.raw_label
  WHERE NOT {blank_sql('r.text_raw')})"""

# Class quotas by largest remainder for a total given as SQL over (n).
def quota_cte(total_sql: str, source: str = "corpus") -> str:
    return f"""
class_counts AS (SELECT category, count(*) AS n_c FROM {source} GROUP BY category),
quota_base AS (
  SELECT category, n_c, sum(n_c) OVER () AS n,
         CAST({total_sql} AS BIGINT) AS t FROM class_counts),
quota_rem AS (
  SELECT category, n_c, (t * n_c) // n AS base, (t * n_c) % n AS rem, t FROM quota_base),
quotas AS (
  SELECT category, n_c, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, category)
         <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM quota_rem)"""
