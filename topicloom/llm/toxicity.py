"""Toxicity scores from a small convolutional text classifier.

A word is the sum of three hashed embeddings: the whole word and its first four
and first six bytes, so inflected forms of an insult share most of their vector.
Filters one, two and three words wide slide over the text; the largest response
of each filter feeds a logistic output. Training is mini-batch Adam in numpy on
a bounded sample of labelled documents. Embeddings start from the smoothed log
odds of their hash bucket, which points the filters at telling words from the
first step on.

Scores depend on the text alone. What counts as toxic is decided per language by
the threshold with the fewest errors among all labelled documents that training
does not see, counted in the proportions in which both labels occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.textblocks import Block, _byte_values, blocks, span_hashes
from topicloom.session import read_table, ship_package

PREFIXES = (1 << 30, 4, 6)
BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
SIZE, FILTERS = 8, 8
EPOCHS, BATCH, RATE = 10, 32, 0.01
SAMPLE_PER_CLASS = 3000
SAMPLE_BYTES = 100_000
LOGIT_BINS = 20
LEAST_PER_CLASS = 20


def word_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (one per prefix), and each document's first word."""
    words = block.words(fold_case=True)
    values = _byte_values(True)[block.data]
    rows = [span_hashes(values, words.start, np.minimum(words.end, words.start + n)) % np.uint64(BUCKETS)
            + np.uint64(i * BUCKETS) for i, n in enumerate(PREFIXES)]
    return np.stack(rows, 1).astype(np.int32), words.bounds


@dataclass
class Classifier:
    """Embeddings, filters by width, and the output layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def start(cls, odds: np.ndarray, seed: int = 11) -> Classifier:
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.01, (len(odds), SIZE)).astype(np.float32)
        embedding[:, 0] = odds
        filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0] = np.abs(f[:, 0]) + 0.3
        return cls(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -3.0)

    def _inputs(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, and where each document starts and ends.

        Zero rows behind each document keep every filter that starts in it, or
        on the first zero row, away from the next document.
        """
        gap = max(WIDTHS)
        n = np.diff(bounds)
        x = np.zeros((len(rows) + gap * len(n), SIZE), np.float32)
        at = np.arange(len(rows)) + np.repeat(np.arange(len(n)) * gap, n)
        for column in rows.T:
            x[at] += self.embedding[column]
        starts = bounds[:-1] + np.arange(len(n)) * gap
        return x, np.stack([starts, starts + n + 1], 1)

    def _responses(self, x: np.ndarray) -> Iterator[np.ndarray]:
        for f in self.filters:
            y = x[:len(x) - len(f) + 1] @ f[0]
            for k in range(1, len(f)):
                y += x[k:len(x) - len(f) + 1 + k] @ f[k]
            yield y

    def scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        x, spans = self._inputs(rows, bounds)
        # Every second result belongs to the zero rows between two documents.
        pooled = np.concatenate([np.maximum.reduceat(y, spans.ravel()[:-1])[::2]
                                 for y in self._responses(x)], axis=1)
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.output + self.bias).astype(np.float64)))

    def train(self, docs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> None:
        """Mini-batch Adam; only the words a filter responds to most are updated."""
        rng = np.random.default_rng(5)
        dense = [*self.filters, self.output]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(docs))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                step += 1
                rows = np.concatenate([docs[i] for i in batch])
                bounds = np.concatenate([[0], np.cumsum([len(docs[i]) for i in batch])])
                x, spans = self._inputs(rows, bounds)
                word = np.full((len(x), len(PREFIXES)), -1)
                n = np.diff(bounds)
                word[np.arange(len(rows)) + np.repeat(np.arange(len(n)) * max(WIDTHS), n)] = rows
                tops, pooled = [], []
                for y in self._responses(x):
                    top = np.stack([a + y[a:b].argmax(0) for a, b in spans])
                    tops.append(top)
                    pooled.append(np.take_along_axis(y, top, 0))
                hidden = np.concatenate(pooled, 1)
                active = np.maximum(hidden, 0)
                p = 1 / (1 + np.exp(-(active @ self.output + self.bias)))
                error = ((p - labels[batch]) * weights[batch] / len(batch)).astype(np.float32)
                back = error[:, None] * self.output * (hidden > 0)
                grads = []
                for i, (f, top) in enumerate(zip(self.filters, tops)):
                    g = back[:, i * FILTERS:(i + 1) * FILTERS]
                    grad = np.zeros_like(f)
                    for k in range(len(f)):
                        grad[k] = np.einsum("dfs,df->sf", x[top + k], g)
                        change = g[..., None] * f[k].T[None]
                        for column in range(len(PREFIXES)):
                            at = word[top + k, column]
                            np.add.at(self.embedding, at[at >= 0], -RATE * 10 * change[at >= 0])
                    grads.append(grad)
                grads.append(active.T @ error)
                self.bias -= RATE * float(error.sum()) * 10
                for p_, g, (m, v) in zip(dense, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p_ -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _log_odds(docs: list[np.ndarray], labels: np.ndarray, smooth: float = 2.0) -> np.ndarray:
    """Smoothed log ratio of the documents with each hash bucket, toxic to clean."""
    seen = np.zeros((2, len(PREFIXES) * BUCKETS), np.float32)
    for doc, label in zip(docs, labels):
        seen[int(label), np.unique(doc)] += 1
    seen[0] *= max(labels.sum(), 1) / max((1 - labels).sum(), 1)
    return np.log((seen[1] + smooth) / (seen[0] + smooth))


def _threshold(bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """Cut between score bins with the fewest errors, the one nearest 0.5 among equals."""
    cuts = np.arange(min(bins.min(), 0), max(bins.max(), 0) + 2)
    errors = [round(toxic[bins < c].sum() + clean[bins >= c].sum(), 6) for c in cuts]
    return float(1 / (1 + np.exp(-min(zip(errors, np.abs(cuts), cuts))[2] / LOGIT_BINS)))


def fit(rows: Iterable[tuple[str, int]], toxic_share: float) -> Classifier:
    """Train on (text, label) rows.

    Both classes weigh the same. Without rows of both, every score is
    ``toxic_share``, the share among all labelled rows.
    """
    texts, labels = zip(*rows) if rows else ((), ())
    labels = np.array(labels, np.float32)
    docs: list[np.ndarray] = []
    for block in blocks([pa.record_batch({"text": pa.array(texts, pa.string())})]):
        words, bounds = word_buckets(block)
        docs += np.split(words, bounds[1:-1])
    if len(set(labels)) < 2:
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        model = Classifier.start(np.zeros(len(PREFIXES) * BUCKETS, np.float32))
        model.output[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    model = Classifier.start(_log_odds(docs, labels))
    own = labels.mean()
    model.train(docs, labels, np.where(labels == 1, 0.5 / own, 0.5 / (1 - own)))
    return model


def _fold(key: str) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of all, by its key."""
    return _fold(key) == 0


def calibrate(model: Classifier, docs: DataFrame, known: DataFrame, totals: dict[int, int]) -> None:
    """Set the thresholds from the scores of all ``known`` documents (doc_id, label).

    They count as if both labels were as frequent as in ``totals``. Languages with
    fewer than ``LEAST_PER_CLASS`` documents of a label share one threshold.
    """
    score = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("score")))
    # Scored first, so that no text is shuffled.
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
        F.floor(F.log(score / (1 - score)) * LOGIT_BINS).cast("int").alias("bin"))
    counts = scored.join(known, "doc_id").groupBy("lang", "bin").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toPandas()
    seen = counts[["clean", "toxic"]].sum()
    if not seen.all():
        return
    for lang, own in [(None, counts), *counts.groupby("lang")]:
        if lang is None or own[["clean", "toxic"]].sum().min() >= LEAST_PER_CLASS:
            model.thresholds[lang] = _threshold(own["bin"].to_numpy(), own["toxic"].to_numpy() * totals[1] / seen["toxic"],
                                                own["clean"].to_numpy() * totals[0] / seen["clean"])


def train_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on at most ``SAMPLE_PER_CLASS`` labelled documents of each class.

    They are the first by a hash of their id, among those of at most
    ``SAMPLE_BYTES`` bytes that are neither held out nor in the fifth kept for the
    thresholds. All other labelled documents that are not held out set those.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    ids = None
    for label in (0, 1):
        part = known.where((F.col("toxic") == label) & (_fold("doc_id") != 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        ids = part if ids is None else ids.union(part)
    # At most 2 * SAMPLE_PER_CLASS ids.
    sample = (docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text")
              .join(F.broadcast(ids), "doc_id").select("text", "toxic", F.xxhash64("doc_id").alias("h")))
    rows = sorted(sample.collect(), key=lambda r: (r["h"], r["text"]))
    total = sum(counts.values())
    model = fit([tuple(r)[:2] for r in rows], counts.get(1, 0) / total if total else 0.0)
    if len(counts) == 2:
        others = known.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_anti")
        calibrate(model, docs, others.select("doc_id", F.col("toxic").alias("label")), counts)
    return model


def score_toxicity(docs: DataFrame, model: Classifier, score: str = "score", toxic: str = "toxic") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic`` (score at or above the language's threshold).

    Whole texts are scored; null and empty ones get the score of a text without
    words. Languages without a threshold use the shared one. Repeated rows are scored
    alike and all stay. ``score`` and ``toxic`` name the added columns; existing ones
    with these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(score, toxic)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = shared.value.scores(*word_buckets(block))
            cuts = shared.value.thresholds
            cut = [cuts.get(x or "", cuts.get(None, 0.5)) for x in block.batch["lang"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*block.batch.columns, pa.array(scores), pa.array(scores >= np.array(cut))],
                [*block.batch.schema.names, score, toxic])

    schema = docs.limit(0).withColumns({score: F.lit(0.0), toxic: F.lit(False)}).schema
    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = train_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic")
