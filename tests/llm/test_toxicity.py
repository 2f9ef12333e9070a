import random

from topicloom.llm import toxicity
from topicloom.llm.toxicity import held_out, score_toxicity, train_classifier


def test_learns_invented_insults_per_language_and_scores_whole_texts(spark):
    # Words and insults are made up for the test.
    rng, rows, labels = random.Random(1), [], []
    insult = {"en": "zorgle", "xx": "blifta"}
    for i in range(900):
        lang = "en" if i % 3 else "xx"
        words = ["".join(rng.choices("aeioklmnrst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 120))]
        bad = i % 5 == 0
        if bad:
            for ending in ("", "ish,"):
                words.insert(rng.randrange(len(words) + 1), insult[lang].upper() + ending)
        rows.append((i, " ".join(words), lang, 0))
        labels.append((i, int(bad)))
    rows += [(1000, None, None, 0), (1001, "", "en", 0), (1002, "kila " * 60000 + "zorgle zorgling", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    truth = dict(labels)
    model = train_classifier(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in score_toxicity(docs, model).withColumn("held", held_out()).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    unseen = [k for k in truth if got[k]["held"]]
    assert sum((got[k]["score"] >= 0.5) == truth[k] for k in unseen) >= 0.95 * len(unseen)
    assert sum(got[k]["toxic"] == truth[k] for k in unseen) >= 0.95 * len(unseen)
    assert got[1000]["score"] == got[1001]["score"] < 0.5 < got[1002]["score"]


def test_without_labels_every_score_is_the_same(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_classifier(docs, none)
    assert len({r["score"] for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_thresholds_weigh_errors_as_labels_occur(spark, monkeypatch):
    # The insult and all texts are made up for the test. Most documents with it are clean.
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 100)
    rng, rows = random.Random(2), []
    for i in range(3000):
        words = ["".join(rng.choices("aeiokl", k=2)) for _ in range(20)]
        bad = i % 10 == 0
        if bad or i % 10 in (1, 2, 3):
            words[rng.randrange(20)] = "zorgle"
        rows.append((i, " ".join(words), "en" if i % 100 else "rare", int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    model = train_classifier(docs, docs.selectExpr("doc_id", "label AS toxic"))
    wrong = score_toxicity(docs, model).where("toxic AND label = 0").count()
    assert wrong < 100 and "rare" not in model.thresholds
