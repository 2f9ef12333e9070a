"""File round trips and the format checks of the article reader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicloom.plans import io_jobs
from topicloom.sources import files


def test_cp1252_round_trip(spark, odd):
    src = spark.read.parquet(f"{odd}/full_articles.parquet").select("article_id", "news", "type")

    def enc(s):
        return None if s is None else s.encode("cp1252", errors="replace").decode("cp1252")
    want = {r[0]: (enc(r[1]), enc(r[2])) for r in src.collect()}
    got = {r[0]: (r[1], r[2]) for r in io_jobs.read_full_articles_csv(spark, odd).collect()}
    assert got == want


def test_every_format_returns_the_table(spark, odd):
    out = io_jobs.read_articles_any_format(spark, odd)
    src = spark.read.parquet(f"{odd}/news_articles.parquet").select(
        "article_id", "headline", "short_description", "category")
    for fmt in ("jsonl", "json", "csv"):
        sub = out.filter(F.col("format") == fmt).drop("format")
        assert sub.exceptAll(src).isEmpty() and src.exceptAll(sub).isEmpty()


def test_reader_rejects_unknown_extension_and_missing_column(spark):
    base = tempfile.mkdtemp(prefix="reader-")
    with pytest.raises(ValueError, match="extension"):
        files.read_articles(spark, f"{base}/a.xml", io_jobs.ARTICLE_SCHEMA, io_jobs.REQUIRED)
    path = f"{base}/a.jsonl"
    spark.createDataFrame([(1, "h")], "article_id long, headline string") \
        .write.mode("overwrite").json(path)
    with pytest.raises(ValueError, match="short_description"):
        files.read_articles(spark, path, io_jobs.ARTICLE_SCHEMA, io_jobs.REQUIRED)


def test_malformed_json_line_fails(spark):
    base = tempfile.mkdtemp(prefix="badjson-")
    with open(os.path.join(base, "part.json"), "w") as f:
        # made-up feed lines for the test; the second is deliberately broken
        f.write('{"article_id": 1, "headline": "a", "short_description": "b", "category": "C"}\n')
        f.write('{"article_id": 2, "headline": \n')
    with pytest.raises(Exception):
        files.read_jsonl(spark, base, io_jobs.ARTICLE_SCHEMA).collect()


def test_word_vectors_round_trip_and_width_check(spark, odd):
    got = io_jobs.read_word_vectors(spark, odd)
    src = spark.read.parquet(f"{odd}/word_vectors.parquet")
    assert got.exceptAll(src).isEmpty() and src.exceptAll(got).isEmpty()
    base = tempfile.mkdtemp(prefix="vec-")
    with open(os.path.join(base, "v.txt"), "w") as f:
        f.write("alpha 0.1 0.2\nbeta 0.3\n")
    with pytest.raises(Exception):
        files.read_word_vectors(spark, base, 2).collect()


def test_ingest_keeps_valid_stripped_rows(spark, odd):
    out = io_jobs.ingest_news_feed(spark, odd)
    bad = out.filter((F.col("headline") == "") | (F.col("short_description") == "") |
                     (F.col("category") == ""))
    assert bad.isEmpty() and out.count() > 0


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines))


def test_json_folder_with_lines_and_arrays_returns_every_row(spark):
    base = tempfile.mkdtemp(prefix="mixed-") + "/feed.json"
    os.makedirs(base)
    # feed records made up for the test
    row = '{"article_id": %d, "headline": "h", "short_description": null, "category": "C"}'
    _write(base, "a.json", ["", *[row % i for i in range(4)]])
    _write(base, "b.json", ["[", row % 4 + ",", "  " + row % 5, "]", ""])
    _write(base, "c.json", [])
    got = files.read_articles(spark, base, io_jobs.ARTICLE_SCHEMA, io_jobs.REQUIRED)
    assert sorted(r["article_id"] for r in got.collect()) == list(range(6))
    _write(base, "d.json", [row % 7, '{"article_id": 8, "headline": ', row % 9])
    with pytest.raises(Exception):
        files.read_articles(spark, base, io_jobs.ARTICLE_SCHEMA, io_jobs.REQUIRED).collect()
    _write(base, "d.json", ['{"article_id": 8, "headline": "x"}'])
    with pytest.raises(ValueError, match="d.json lacks.*short_description"):
        files.read_articles(spark, base, io_jobs.ARTICLE_SCHEMA, io_jobs.REQUIRED)
    _write(base, "d.json", ["[" + row % 7 + "]", row % 8])
    with pytest.raises(ValueError, match="behind"):
        files.read_articles(spark, base, io_jobs.ARTICLE_SCHEMA, io_jobs.REQUIRED)


def test_one_indented_record_is_a_whole_file(spark, tmp_path):
    (tmp_path / "one.json").write_text('{\n  "headline": "a",\n  "category": "X"\n}\n')
    schema = StructType([StructField("headline", StringType()), StructField("category", StringType())])
    assert [tuple(r) for r in files.read_articles(spark, str(tmp_path / "one.json"), schema, ["headline"]).collect()] == [("a", "X")]
    with pytest.raises(ValueError, match="headlines"):
        files.read_articles(spark, str(tmp_path / "one.json"), schema, ["headlines"])
