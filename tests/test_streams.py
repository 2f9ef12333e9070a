import numpy as np
import pytest
from topicloom.plans.common import corpus
from topicloom.streaming import articles


def test_a_batch_that_died_between_its_tables_is_repeated(spark, tmp_path, monkeypatch):
    """Made-up articles; the first run fails after writing the first table."""
    rows = [(1, "A", "b", "GOV"), (2, "C", None, "X"), (3, " ", "　", "GOV"), (1, "A", "b", "GOV")]
    frame = spark.createDataFrame(rows, articles.ARTICLE_SCHEMA)
    frame.coalesce(1).write.json(f"{tmp_path}/in")
    frame.coalesce(1).write.mode("append").json(f"{tmp_path}/in")
    label_map = spark.createDataFrame([("news_feed", "GOV", "Politics")], "source string, raw_label string, label string")
    run = lambda: articles.start_article_stream(spark, label_map, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck")
    monkeypatch.setattr(articles, "SINKS", ("corpus", "rej\0ected"))
    with pytest.raises(Exception):
        run().awaitTermination()
    monkeypatch.undo()
    run().awaitTermination()
    out = articles.read_articles(spark, f"{tmp_path}/out").orderBy("article_id").collect()
    assert [tuple(r) for r in out] == [(1, "A b", "Politics", None), (2, "C ", None, "unmapped"),
                                       (3, "  　", "Politics", "blank")]
    assert spark.read.parquet(f"{tmp_path}/out/corpus").count() == 4
