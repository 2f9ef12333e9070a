import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tiny).cache()
        assert out.columns == docs.columns, name
        counts.append(out.count())
        docs = out
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.run(spark, tiny)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_odd_rows_pass_through(spark, tmp_path):
    rows = [(1, None, "en", "s", 1), (2, "", None, None, None), (3, "a few words", "en", "s", 11), (None, "x", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 3, None}


def test_extra_columns_survive_every_stage(spark, tmp_path):
    names = ["score", "toxic", "doc", "row", "n_lines", "n_dropped", "sequence_id", "offset", "component_id", "node"]
    # Texts made up for the test.
    rows = [(i, f"text number {i} of its own kind", "en", "s", 30, *[f"{n}{i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "another text that no document of this table holds")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, out.collect())) == rows and out.columns == docs.columns, name
    assert corpus_pipeline.packed(spark, docs, str(tmp_path)).count() == 6


def test_one_row_of_each_group_stays(spark):
    # Texts made up for the test.
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, a), (5, b), (3, b + " more"), (7, a), (7, a), (None, a), (None, c), (None, c + " more"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()}
    assert got - {(None, c), (None, c + " more")} == {(5, a), (3, b + " more"), (9, None), (8, "")} and len(got) == 5
