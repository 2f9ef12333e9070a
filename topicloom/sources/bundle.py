"""Model bundles as files: a JSON manifest plus Parquet tables.

No pickled objects: the vocabulary is a table ``(term, idx, idf)``, each
linear model a table ``(row, bias, weights)`` with one row per class, and
the manifest records classes, settings, stop words and parameters.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.linear import LinearModel

MANIFEST = "manifest.json"


def write_json(spark: SparkSession, path: str, obj: dict) -> None:
    """Store one JSON object as a folder with a single text file."""
    text = json.dumps(obj, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def save_linear(spark: SparkSession, model: LinearModel, path: str) -> None:
    rows = [(k, float(model.b[k]), model.W[k].astype(float).tolist())
            for k in range(model.W.shape[0])]
    if model.platt is not None:
        rows = [r + (float(model.platt[r[0], 0]), float(model.platt[r[0], 1])) for r in rows]
        schema = "row int, bias double, weights array<double>, platt_a double, platt_b double"
    else:
        schema = "row int, bias double, weights array<double>"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)


def load_linear(spark: SparkSession, path: str, link: str, classes: list) -> LinearModel:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["row"])
    W = np.array([r["weights"] for r in rows], dtype=float)
    b = np.array([r["bias"] for r in rows], dtype=float)
    platt = None
    if "platt_a" in rows[0].asDict():
        platt = np.array([[r["platt_a"], r["platt_b"]] for r in rows], dtype=float)
    return LinearModel(W, b, link, classes, platt)


def save_bundle(spark: SparkSession, path: str, vocab: DataFrame, models: dict,
                manifest: dict) -> str:
    """Write the vocabulary, every model and the manifest under ``path``."""
    vocab.select("term", "idx", "idf").write.mode("overwrite").parquet(f"{path}/vocabulary")
    links = {}
    for name, m in models.items():
        save_linear(spark, m, f"{path}/models/{name}")
        links[name] = m.link
    write_json(spark, f"{path}/{MANIFEST}", dict(manifest, links=links))
    return path


def load_bundle(spark: SparkSession, path: str) -> dict:
    """Read a bundle: manifest, vocabulary DataFrame and models."""
    man = read_json(spark, f"{path}/{MANIFEST}")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    models = {name: load_linear(spark, f"{path}/models/{name}", link, man["classes"])
              for name, link in man["links"].items()}
    return {"manifest": man, "vocab": vocab, "models": models, "path": path}
