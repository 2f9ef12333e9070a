"""TF-IDF and word-vector features of texts made up for the tests."""

import pytest
from topicloom.operators import features as ft

TEXTS = ["goal goal match", "goal match a far", "", "far away far away", None]


def _docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, cleaned_text string")


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_term_statistics_shuffle_once_and_equal_grouped_counts(spark):
    docs = _docs(spark)
    found = ft.text_term_stats(docs, "cleaned_text", (1, 3))
    want = ft.term_stats(ft.doc_terms(docs, ["id"], "cleaned_text", (1, 3)))
    read = lambda df: sorted((r["term"], r["df"], r["total"]) for r in df.collect())
    assert _shuffles(found) == 1
    assert read(found) == read(want)


def test_vocabulary_of_a_large_table_groups_only_terms_that_can_belong_to_it(spark, monkeypatch):
    # 40 frequent words, each beside words that occur in one text only
    texts = [f"common{i % 40} rare{i} common{i % 40} common{(i * 7) % 40}" for i in range(2000)] + TEXTS
    docs = spark.createDataFrame([(t,) for t in texts], "cleaned_text string").repartition(3)
    read = lambda df: sorted(tuple(r) for r in df.select("term", "idx", "total", "df", "idf").collect())
    grouped = ft.frequent_term_stats(docs, 2, 40).count()
    assert 40 <= grouped < ft.text_term_stats(docs).count() / 10
    monkeypatch.setattr(ft, "SIEVE_DOCS", 0)
    for min_df, size, span in ((2, 40, (1, 3)), (1, 3000, (1, 2)), (3, 9, (2, 4)), (2, 5000, (1, 1))):
        found, n = ft.text_vocabulary(docs, min_df, size, ngram_range=span)
        want = ft.select_terms(ft.text_term_stats(docs, "cleaned_text", span), n, min_df, size)
        assert n == len(texts) and read(found) == read(want)


def test_vectors_need_no_shuffle_and_equal_joined_ones(spark, monkeypatch):
    docs = _docs(spark)
    f = ft.TfidfFeaturizer.fit(docs, ["id"], ft.TfidfSettings((1, 2), 1))
    rows, long = f.rows(docs, ["id"]), f.long(docs, ["id"])
    assert _shuffles(rows) == _shuffles(long) == 0
    found = {r["id"]: (r["idx"], r["val"]) for r in rows.collect()}
    entries = {(r["id"], r["idx"], r["term"]): r["value"] for r in long.collect()}
    monkeypatch.setattr(ft, "VOCAB_WORKER_MAX", 0)
    for r in f.rows(docs, ["id"]).collect():
        assert found[r["id"]][0] == r["idx"] and found[r["id"]][1] == pytest.approx(r["val"])
    assert entries == pytest.approx({(r["id"], r["idx"], r["term"]): r["value"] for r in f.long(docs, ["id"]).collect()})
