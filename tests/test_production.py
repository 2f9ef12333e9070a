"""Production bundle: batch and stream agree, round trip, stored features."""

import pytest
from pyspark.sql import functions as F

from topicloom.plans import production_jobs as pj
from topicloom.sources.bundle import write_json


def test_stream_equals_batch(spark, tiny):
    batch = pj.predict_articles(spark, tiny)
    stream = pj.predict_request_stream(spark, tiny)
    assert stream.count() == stream.select("request_id").distinct().count() == batch.count()
    cols = ["request_id", "prediction", "error", "cleaned_text"]
    assert batch.select(*cols).exceptAll(stream.select(*cols)).isEmpty()
    b = {r["request_id"]: r["cascade_path"] for r in batch.collect()}
    for r in stream.collect():
        want = b[r["request_id"]]
        assert (want is None) == (r["cascade_path"] is None)
        if want:
            assert [x["probability"] for x in want] == [x["probability"] for x in r["cascade_path"]]


def test_predictions_explained_and_empty_flagged(spark, tiny):
    out = pj.predict_articles(spark, tiny).collect()
    for r in out:
        if r["cleaned_text"] == "":
            assert r["error"] == "empty input" and r["prediction"] is None
        else:
            path = r["cascade_path"]
            assert [p["stage"] for p in path] == [1, 2, 3, 4]
            assert path[3]["class_name"] == r["prediction"] and path[3]["matched"]


def test_round_trip_and_saved_features(spark, tiny):
    rt = pj.model_round_trip(spark, tiny)
    assert rt.filter(~F.col("same")).isEmpty()
    sf = {r["split"]: r for r in pj.save_split_features(spark, tiny).collect()}
    assert all(r["same"] for r in sf.values())
    assert sf["train_post"]["rows"] % sf["train_post"]["labels"] == 0


def test_model_info_metrics_match_report(spark, tiny):
    report = {r["label"]: r for r in pj.train_production_model(spark, tiny).collect()}
    info = {(r["kind"], r["name"]): r for r in pj.model_info(spark, tiny).collect()}
    assert abs(info[("metric", "test_accuracy")]["number"] - report["accuracy"]["f1"]) < 1e-12
    assert abs(info[("metric", "macro_f1")]["number"] - report["macro avg"]["f1"]) < 1e-12


def test_tuned_parameters_are_found_and_unknown_ones_rejected(spark, tmp_path):
    data = str(tmp_path)
    path = pj.params_path(spark, data)
    assert pj.load_params(spark, path) == pj.DEFAULT_PARAMS
    write_json(spark, path, {"nb": {"alpha": 0.7}, "cv_scores": {"nb": 0.5}})
    assert pj.load_params(spark, path)["nb"] == {"alpha": 0.7}
    write_json(spark, path, {"svm": {"lambda_param": 1.0}})
    with pytest.raises(ValueError, match="lambda_param"):
        pj.load_params(spark, path)


def test_a_named_folder_must_hold_a_model(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError):
        pj.predict_articles(spark, tiny, model_dir=f"{tmp_path}/none")
    assert pj.params_path(spark, tiny) == pj.params_path(spark.newSession(), tiny + "/")


def noisy(spark, folder):
    """Made-up posts with two labels that differ in case only, and rows to leave out."""
    rows = [(f"{w} {w}ish {i % 7}th", label) for i in range(40) for w, label in (("goal", "sport"), ("vote", "gov"), ("law", "GOV"))]
    rows += [("\u3000 ", "gov"), (None, "gov"), ("text", None)]
    spark.createDataFrame(rows, "text string, label string").write.parquet(f"{folder}/noisy_posts.parquet")
    return str(folder)


def test_settings_change_the_model_and_a_broken_save_leaves_the_old_one(spark, tmp_path, monkeypatch):
    data = noisy(spark, tmp_path / "data")
    weights = []
    for i, rate in enumerate((0.001, 0.01)):
        write_json(spark, f"{tmp_path}/p{i}", {"softmax": {"learning_rate": rate, "epochs": 5}, "svm": {"epochs": 5}})
        report = pj.train_labelled_table(spark, data, model_dir=f"{tmp_path}/m", tuned=f"{tmp_path}/p{i}").collect()
        weights.append(pj.production_bundle(spark, data, f"{tmp_path}/m")["models"]["softmax"].W)
    assert abs(weights[0]).max() < abs(weights[1]).max() / 5
    support = {r["label"]: r["support"] for r in report}
    assert support == {"sport": 8, "gov": 8, "GOV": 8, "accuracy": 24, "macro avg": 24, "weighted avg": 24}

    def broken(*_):
        raise OSError("disk full")

    monkeypatch.setattr(pj.bundle_io, "write_json", broken)
    with pytest.raises(OSError):
        pj.train_labelled_table(spark, data, model_dir=f"{tmp_path}/m")
    monkeypatch.undo()
    assert (pj.production_bundle(spark, data, f"{tmp_path}/m")["models"]["softmax"].W == weights[1]).all()
