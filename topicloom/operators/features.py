"""Bag-of-n-grams features: term counts, vocabulary, TF-IDF, scalers.

Fitting a vocabulary shuffles only term statistics, summed within each task
first, and in large tables only those of terms that can be frequent enough. With a fitted vocabulary of bounded size each text becomes its TF-IDF
vector where it is, without a shuffle; larger vocabularies are joined to term
counts, for which documents are partitioned by key once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import ngrams, tokens
from topicloom.operators.vectors import sum_matrices
from topicloom.session import bounded_broadcast, materialize, ship_package

# Vocabularies above this many terms are joined by shuffle, not broadcast.
VOCAB_BROADCAST_MAX = 2_000_000
# Up to this many terms every Python worker holds the vocabulary.
VOCAB_WORKER_MAX = 200_000
# From this many documents on, rare terms are ruled out before terms are counted.
SIEVE_DOCS = 50_000
# Counters per term of the vocabulary that rule them out.
SIEVE_WIDTH = 64


def extract_ngrams(docs: DataFrame, key_cols: list[str], text_col: str = "cleaned_text",
                   ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """``(key..., n_tokens, ngrams)``: the n-grams of each cleaned text."""
    d = docs.select(*key_cols, tokens(F.col(text_col)).alias("_toks"))
    return d.select(*key_cols, F.size("_toks").cast("int").alias("n_tokens"),
                    ngrams(F.col("_toks"), *ngram_range).alias("ngrams"))


def doc_terms(docs: DataFrame, key_cols: list[str], text_col: str = "cleaned_text",
              ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """Term counts per document: ``(key..., term, tf)``.

    The cleaned text is shuffled by document key before the n-grams are
    exploded, so the count per (document, term) and later per-document
    windows need no further exchange.
    """
    d = docs.select(*key_cols, text_col).repartition(*key_cols)
    d = d.select(*key_cols, tokens(F.col(text_col)).alias("_toks"))
    e = d.select(*key_cols, F.explode(ngrams(F.col("_toks"), *ngram_range)).alias("term"))
    return e.groupBy(*key_cols, "term").agg(F.count("*").alias("tf"))


def dense_index(df: DataFrame, order_col: str, out_col: str = "idx") -> DataFrame:
    """0-based position of each row in ``order_col`` order, in parallel.

    Range-partition, sort within partitions, count rows per partition, and add
    each partition's offset to the row's position inside it - no single-task
    window.
    """
    s = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    s = s.withColumn("_mid", F.monotonically_increasing_id())
    # the id depends on the physical partitioning: fix it once, then count and
    # join against the same materialised rows
    s = materialize(s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = s.groupBy("_pid").agg(F.count("*").alias("_n"))
    cw = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_pid", F.coalesce(F.sum("_n").over(cw), F.lit(0)).alias("_off"))
    return (s.join(F.broadcast(offs), "_pid")
            .withColumn(out_col, (F.col("_off") + F.col("_pos")).cast("int"))
            .drop("_mid", "_pid", "_pos", "_off"))


def fit_vocabulary(terms: DataFrame, n_docs: int, min_df: int = 2,
                   max_features: int | None = 50000) -> DataFrame:
    """``(term, idx, total, df, idf)`` from per-document term counts.

    Terms in fewer than ``min_df`` documents are dropped; of the rest the
    ``max_features`` with the largest total count are kept (ties by term);
    ``idx`` is the position of the term in alphabetical order and
    ``idf = ln((1 + n) / (1 + df)) + 1``.
    """
    return select_terms(term_stats(terms), n_docs, min_df, max_features)


def term_stats(terms: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Documents (``df``) and occurrences (``total``) of every term, in each group of ``by``."""
    return terms.groupBy("term", *(by or [])).agg(F.count("*").alias("df"), F.sum("tf").alias("total"))


def text_term_stats(docs: DataFrame, text_col: str = "cleaned_text",
                    ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """``term_stats`` of every n-gram, with each row of ``docs`` as one document.

    Sorting a document's n-grams marks the first of each, so documents are
    counted without grouping by them.
    """
    grams = docs.select(F.array_sort(ngrams(tokens(F.col(text_col)), *ngram_range)).alias("_g"))
    marked = F.transform("_g", lambda g, i: F.struct(
        g.alias("term"), F.when((i > 0) & (F.get("_g", i - 1) == g), 0).otherwise(1).alias("_first")))
    return (grams.select(F.inline(marked)).groupBy("term")
            .agg(F.sum("_first").alias("df"), F.count("*").alias("total")))


def _coded_tokens(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of cleaned texts; document and word number of every token."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = parts.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy())
    word = coded.indices.to_numpy().astype(np.int64)
    kept = pc.utf8_length(coded.dictionary).to_numpy()[word] >= 2
    return coded.dictionary.to_pylist(), doc[kept], word[kept]


def _gram_counters(words: list[str], doc: np.ndarray, word: np.ndarray, ngram_range: tuple[int, int],
                   bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length n: where its n-grams start, and which of ``2 ** bits`` counters each falls to."""
    own = np.array([zlib.crc32(w.encode()) for w in words], np.uint64)[word]
    start, key = np.arange(len(word)), own
    for n in range(1, ngram_range[1] + 1):
        if n > 1:
            inside = start[:np.searchsorted(start, len(word) - n + 1)]
            same = doc[inside] == doc[inside + n - 1]
            start, key = inside[same], key[:len(inside)][same] * np.uint64(0xD6E8FEB86659FD93) + own[inside[same] + n - 1]
        if n >= ngram_range[0]:
            yield n, start, ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _counted_grams(words: list[str], doc: np.ndarray, word: np.ndarray, start: np.ndarray, n: int) -> pa.RecordBatch:
    """``term_stats`` of the n-grams that begin at ``start``."""
    key = word[start]
    for j in range(1, n):
        if len(words) ** (j + 1) >= 2 ** 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(words) + word[start + j]
    _, first, gram = np.unique(key, return_index=True, return_inverse=True)
    size = int(doc[-1]) + 1 if len(doc) else 1
    terms = [" ".join([words[w] for w in word[s:s + n]]) for s in start[first]]
    return pa.RecordBatch.from_pydict({
        "term": pa.array(terms, pa.string()), "total": np.bincount(gram, minlength=len(first)),
        "df": np.bincount(np.unique(gram * size + doc[start]) // size, minlength=len(first))})


def frequent_term_stats(docs: DataFrame, min_df: int, max_features: int, text_col: str = "cleaned_text",
                        ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """``text_term_stats`` of at least the ``max_features`` most frequent terms in ``min_df`` documents.

    Most n-grams of a large table are rare, and to group them all costs far more than the
    vocabulary. A first pass adds up n-grams in a fixed number of counters, each shared by
    many. A term is never more frequent than its counter says, so the second pass counts
    only terms whose counter reaches a limit. If too few terms reach it themselves, the
    limit is lowered.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bits = (SIEVE_WIDTH * max_features - 1).bit_length()
    texts = docs.select(F.col(text_col).alias("text"))

    def load(batches):
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, _, counter in _gram_counters(*_coded_tokens(batch["text"]), ngram_range, bits):
                total += np.bincount(counter, minlength=len(total))
        yield pa.RecordBatch.from_pydict({"load": pa.array([total.tobytes()], pa.binary())})

    loads = texts.mapInArrow(load, "load binary").rdd.map(lambda r: np.frombuffer(r["load"], np.int64).reshape(1, -1).copy())
    loads = sum_matrices(loads, spark.sparkContext.defaultParallelism, np.int64)[0]
    limit = max(int(np.partition(loads, -max_features)[-max_features]) // 2, min_df)
    while True:
        open_counters = spark.sparkContext.broadcast(loads >= limit)

        def count(batches):
            for batch in batches:
                tokens = _coded_tokens(batch["text"])
                for n, start, counter in _gram_counters(*tokens, ngram_range, bits):
                    yield _counted_grams(*tokens, start[open_counters.value[counter]], n)

        stats = texts.mapInArrow(count, "term string, total long, df long").groupBy("term").agg(
            F.sum("df").alias("df"), F.sum("total").alias("total"))
        stats = materialize(stats.where((F.col("total") >= limit) & (F.col("df") >= min_df)))
        if limit <= min_df or stats.count() >= max_features:
            return stats
        limit = max(limit // 4, min_df)


def text_vocabulary(docs: DataFrame, min_df: int = 2, max_features: int | None = 50000,
                    text_col: str = "cleaned_text", ngram_range: tuple[int, int] = (1, 3)) -> tuple[DataFrame, int]:
    """The vocabulary that ``fit_vocabulary`` describes, with each row as one document, and their number."""
    n = docs.count()
    if max_features is None or n < SIEVE_DOCS:
        stats = text_term_stats(docs, text_col, ngram_range)
    else:
        stats = frequent_term_stats(docs, min_df, max_features, text_col, ngram_range)
    return select_terms(stats, n, min_df, max_features), n


def select_terms(stats: DataFrame, n_docs: int, min_df: int = 2,
                 max_features: int | None = 50000) -> DataFrame:
    """The vocabulary that ``fit_vocabulary`` describes, from counts per term."""
    kept = stats.filter(F.col("df") >= min_df)
    if max_features is not None:
        kept = kept.orderBy(F.desc("total"), F.col("term")).limit(max_features)
        w = Window.orderBy("term")
        v = kept.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    else:
        v = dense_index(kept, "term")
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + 1.0
    return v.select("term", "idx", "total", "df", idf.alias("idf"))


def tfidf_long(terms: DataFrame, vocab: DataFrame, key_cols: list[str],
               sublinear: bool = True) -> DataFrame:
    """``(key..., idx, term, value)``: L2-normalised TF-IDF, non-zero entries.

    Unknown terms fall out of the (broadcast, size-checked) vocabulary join;
    a document with no vocabulary term has no rows.
    """
    v = bounded_broadcast(vocab.select("term", "idx", "idf"), VOCAB_BROADCAST_MAX,
                          "vocabulary")
    j = terms.join(v, "term", "inner")
    tf = (F.lit(1.0) + F.log(F.col("tf"))) if sublinear else F.col("tf").cast("double")
    j = j.withColumn("_w", tf * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*key_cols)))
    return j.select(*key_cols, "idx", "term", (F.col("_w") / norm).alias("value"))


def sparse_rows(docs: DataFrame, long: DataFrame, key_cols: list[str]) -> DataFrame:
    """Attach ``idx array<int>`` and ``val array<double>`` (sorted by idx) to
    every row of ``docs``; documents without terms get empty arrays."""
    vec = long.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("_e"))
    vec = vec.select(*key_cols, F.col("_e.idx").alias("idx"), F.col("_e.value").alias("val"))
    out = docs.join(vec, key_cols, "left")
    return (out.withColumn("idx", F.coalesce("idx", F.array().cast("array<int>")))
            .withColumn("val", F.coalesce("val", F.array().cast("array<double>"))))


def text_vectors(texts: list, vocab: dict, idf: np.ndarray, ngram_range: tuple[int, int],
                 sublinear: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CSR rows (bounds, idx, val) of the L2-normalised TF-IDF of cleaned texts."""
    lo, hi = ngram_range
    found, sizes = [], []
    for text in texts:
        toks = [t for t in (text or "").split(" ") if len(t) >= 2]
        before, grams = len(found), toks
        for n in range(1, hi + 1):
            if n > 1:
                grams = [f"{a} {b}" for a, b in zip(grams, toks[n - 1:])]
            if n >= lo:
                found += [vocab[g] for g in grams if g in vocab]
        sizes.append(len(found) - before)
    row = np.repeat(np.arange(len(sizes)), sizes)
    entry, tf = np.unique(row * len(idf) + np.asarray(found, np.int64), return_counts=True)
    row, idx = np.divmod(entry, max(len(idf), 1))
    val = (1.0 + np.log(tf) if sublinear else tf) * idf[idx]
    val = val / np.sqrt(np.bincount(row, val * val, len(sizes)))[row]
    return np.searchsorted(row, np.arange(len(sizes) + 1)), idx, val


@dataclass
class TfidfSettings:
    ngram_range: tuple[int, int] = (1, 3)
    min_df: int = 2
    max_features: int | None = 50000
    sublinear: bool = True

    def as_dict(self) -> dict:
        return {"ngram_range": list(self.ngram_range), "min_df": self.min_df,
                "max_features": self.max_features, "sublinear_tf": self.sublinear}


class TfidfFeaturizer:
    """A fitted vocabulary with its settings; turns cleaned text into
    TF-IDF rows (``idx``, ``val`` arrays) or long entries."""

    def __init__(self, vocab: DataFrame, settings: TfidfSettings, n_docs: int):
        self.vocab = vocab
        self.settings = settings
        self.n_docs = n_docs
        self._size = None
        self._shared = None

    @classmethod
    def fit(cls, docs: DataFrame, key_cols: list[str], settings: TfidfSettings | None = None,
            text_col: str = "cleaned_text") -> "TfidfFeaturizer":
        s = settings or TfidfSettings()
        vocab, n = text_vocabulary(docs, s.min_df, s.max_features, text_col, tuple(s.ngram_range))
        return cls(materialize(vocab), s, n)

    @property
    def size(self) -> int:
        if self._size is None:
            self._size = self.vocab.count()
        return self._size

    def vector(self, text: Column) -> Column:
        """``struct(idx, val)`` of a cleaned text, sorted by idx."""
        spark = self.vocab.sparkSession
        ship_package(spark)
        if self._shared is None:
            terms = self.vocab.select("term", "idx", "idf").toArrow()
            idx, idf = terms["idx"].to_numpy(), np.zeros(len(terms))
            idf[idx] = terms["idf"].to_numpy()
            self._shared = spark.sparkContext.broadcast((dict(zip(terms["term"].to_pylist(), idx.tolist())), idf))
        shared, span, sublinear = self._shared, tuple(self.settings.ngram_range), self.settings.sublinear

        @F.arrow_udf("struct<idx:array<int>,val:array<double>>")
        def vectors(texts: pa.Array) -> pa.Array:
            bounds, idx, val = text_vectors(texts.to_pylist(), *shared.value, span, sublinear)
            bounds = pa.array(bounds, pa.int32())
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(idx, pa.int32())),
                                               pa.ListArray.from_arrays(bounds, pa.array(val))], ["idx", "val"])

        return vectors(text)

    def long(self, docs: DataFrame, key_cols: list[str], text_col: str = "cleaned_text"
             ) -> DataFrame:
        if self.size > VOCAB_WORKER_MAX:
            terms = doc_terms(docs, key_cols, text_col, self.settings.ngram_range)
            return tfidf_long(terms, self.vocab, key_cols, self.settings.sublinear)
        entries = docs.select(*key_cols, self.vector(F.col(text_col)).alias("_v")).select(
            *key_cols, F.inline(F.arrays_zip(F.col("_v.idx").alias("idx"), F.col("_v.val").alias("value"))))
        return entries.join(F.broadcast(self.vocab.select("idx", "term")), "idx").select(
            *key_cols, "idx", "term", "value")

    def rows(self, docs: DataFrame, key_cols: list[str], text_col: str = "cleaned_text"
             ) -> DataFrame:
        if self.size > VOCAB_WORKER_MAX:
            return sparse_rows(docs, self.long(docs, key_cols, text_col), key_cols)
        return docs.withColumn("_v", self.vector(F.col(text_col))).select("*", "_v.idx", "_v.val").drop("_v")


def fit_scaler(df: DataFrame, kind: str = "standard", dims: int = 30,
               col: str = "features") -> dict:
    """Per-dimension scaler parameters, fitted in one aggregate pass.

    ``standard``: mean and population deviation (0 treated as 1).
    ``minmax``: minimum and range (0 treated as 1, so a constant gives 0).
    """
    a = F.col(col)
    if kind == "standard":
        aggs = ([F.avg(F.get(a, j)).alias(f"m{j}") for j in range(dims)] +
                [F.stddev_pop(F.get(a, j)).alias(f"s{j}") for j in range(dims)])
    else:
        aggs = ([F.min(F.get(a, j)).alias(f"m{j}") for j in range(dims)] +
                [F.max(F.get(a, j)).alias(f"s{j}") for j in range(dims)])
    r = df.agg(*aggs).first()
    shift = [float(r[f"m{j}"]) for j in range(dims)]
    if kind == "standard":
        scale = [float(r[f"s{j}"]) or 1.0 for j in range(dims)]
    else:
        scale = [(float(r[f"s{j}"]) - float(r[f"m{j}"])) or 1.0 for j in range(dims)]
    return {"kind": kind, "shift": shift, "scale": scale}


def apply_scaler(df: DataFrame, params: dict, col: str = "features",
                 out: str = "scaled") -> DataFrame:
    """``(x_j - shift_j) / scale_j`` elementwise, unclipped."""
    sh = F.array(*[F.lit(v) for v in params["shift"]])
    sc = F.array(*[F.lit(v) for v in params["scale"]])
    return df.withColumn(out, F.transform(
        F.col(col), lambda x, i: (x - F.element_at(sh, i + 1)) / F.element_at(sc, i + 1)))
