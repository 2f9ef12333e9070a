"""Laws of the monitoring jobs and of the capped merge."""

from pyspark.sql import functions as F

from topicloom.plans import corpus_jobs, monitoring_jobs


def test_drift_shares_add_up(spark, tiny):
    rows = monitoring_jobs.label_drift(spark, tiny)
    days = rows.groupBy("day").agg(
        F.sum("requests").alias("n"), F.max("day_requests").alias("all"), F.sum("request_share").alias("a"),
        F.sum("corpus_share").alias("b"), F.count("*").alias("classes"), F.max("drift").alias("drift")).collect()
    assert days and len({r["classes"] for r in days}) == 1
    for r in days:
        assert r["n"] == r["all"] and abs(r["a"] - 1) < 1e-9 and abs(r["b"] - 1) < 1e-9 and 0 <= r["drift"] <= 1


def test_served_accuracy_counts_each_request_once(spark, odd):
    rows = monitoring_jobs.served_accuracy(spark, odd).collect()
    scored = monitoring_jobs.scored_requests(spark, odd)
    assert sum(r["requests"] for r in rows) == scored.count() == scored.select("request_id").distinct().count()
    for r in rows:
        assert r["week"].weekday() == 0 and r["correct"] <= r["labelled"] <= r["requests"]
        assert (r["accuracy"] is None) == (r["labelled"] == 0)
        assert r["labelled"] == 0 or abs(r["accuracy"] - r["correct"] / r["labelled"]) < 1e-12


def test_capped_merge_keeps_small_feeds(spark, odd):
    whole = corpus_jobs.union_sources(spark, odd)
    assert corpus_jobs.merge_capped_sources(spark, odd, {}, {}).count() == whole.count()
    out = corpus_jobs.merge_capped_sources(spark, odd, {"news_feed": (3, ("Politics",))}, {"Food": 2})
    per = {(r["source"], r["category"]): r["count"] for r in out.groupBy("source", "category").count().collect()}
    was = {(r["source"], r["category"]): r["count"] for r in whole.groupBy("source", "category").count().collect()}
    for key, n in was.items():
        if key[1] != "Food":
            assert per[key] == (min(n, 3) if key[0] == "news_feed" and key[1] != "Politics" else n)
    assert sum(n for (_, c), n in per.items() if c == "Food") <= 2


def test_days_and_weeks_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_seconds(1704067200) as t").select(
            monitoring_jobs.utc_date("t").cast("string"), monitoring_jobs.utc_week("t").cast("string")).first()
        before = spark.sql("select timestamp_seconds(1704067199) as t").select(monitoring_jobs.utc_week("t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2024-01-01", "2024-01-01") and before[0] == "2023-12-25"


def test_words_the_vocabulary_lacks(spark, tiny):
    from topicloom.plans.production_jobs import production_bundle, score_requests, scoring_requests

    bundle = production_bundle(spark, tiny)
    known = {r["term"] for r in bundle["vocab"].collect()}
    texts = [r["cleaned_text"] for r in score_requests(scoring_requests(spark, tiny), bundle).collect() if r["error"] is None]
    words = [w for t in texts for w in t.split() if len(w) > 1]
    rows = monitoring_jobs.vocabulary_drift(spark, tiny).collect()
    assert sum(r["requests"] for r in rows) == len(texts)
    assert sum(r["words"] for r in rows) == len(words)
    assert sum(r["unknown_words"] for r in rows) == sum(w not in known for w in words)


def test_feedback_is_split_from_the_test_requests(spark, tiny, tmp_path):
    from topicloom.plans.production_jobs import production_bundle

    served, retrained = monitoring_jobs.retrain_with_feedback(spark, tiny, out_dir=str(tmp_path)).collect()
    saved = spark.read.parquet(f"{next(tmp_path.iterdir())}/split")
    requests = saved.where("source = 'score_requests'")
    assert requests.where("split = 'test'").count() == served["test_rows"] == retrained["test_rows"] == saved.where("split = 'test'").count()
    assert retrained["train_rows"] - served["train_rows"] == requests.where("split = 'train'").count() > 0
    assert requests.groupBy("record_id").count().where("count > 1").isEmpty()
    assert str(tmp_path) not in production_bundle(spark, tiny)["path"]
