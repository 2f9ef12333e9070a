"""topicloom: news-topic classification on Spark.

The package merges labelled article feeds through a taxonomy, audits and
rebalances them, builds TF-IDF and word-vector features, trains Bayesian,
linear, tree and nearest-neighbour classifiers, combines them by voting and
cascades, evaluates them and scores tables or streams of requests.

Layout:

* ``functions``  column expressions (text cleaning, n-grams, seeded hashes,
  probability arithmetic) that stay inside Spark's JVM.
* ``sources``    readers and writers (JSON lines, CSV, word-vector text,
  feature stores, model bundles).
* ``operators``  DataFrame -> DataFrame building blocks (corpus, sampling,
  audits, features, learners, ensembles, metrics).
* ``plans``      end-to-end jobs that read the feed tables from a folder.
* ``streaming``  Structured Streaming scoring of arriving requests.
"""

__version__ = "0.1.0"
