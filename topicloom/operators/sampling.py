"""Seeded sampling, capping, stratified splitting and fold assignment.

All of these rank rows inside a class by a seeded hash of their key. A plain
``row_number`` over ``partitionBy(class)`` would send a whole class to one
task, and one class may hold a third of the corpus. Instead each class is cut
into hash buckets: the bucket of a row is the top bits of its hash, so bucket
order agrees with hash order. Counting rows per (class, bucket) gives each
bucket's offset, and the rank of a row is its bucket offset plus its
``row_number`` inside the bucket - the same rank, computed by many tasks. When
only the first ``limit`` ranks are wanted, buckets whose offset is already past
the limit are dropped before any sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import hash52
from topicloom.session import bounded_broadcast

CORPUS_KEY = ["source", "record_id"]

# Target rows sorted by one window task; larger classes get more buckets.
ROWS_PER_BUCKET = 500_000
MAX_BUCKET_BITS = 12


def _bucket_bits(max_group_rows: int) -> int:
    need = max(1, math.ceil(max_group_rows / ROWS_PER_BUCKET))
    return min(MAX_BUCKET_BITS, max(0, math.ceil(math.log2(need))))


def rank_within(df: DataFrame, group_cols: list[str], key_cols: list[str],
                seed: int, purpose: str, limit: Column | int | None = None,
                max_group_rows: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) of each row inside its group by seeded hash.

    Ties of the 52-bit hash break by ``key_cols``. With ``limit``, only rows
    whose rank can be within it are kept (others may be dropped early); the
    caller still filters on ``_rank``.
    """
    d = df.withColumn("_h", hash52(seed, purpose, *[F.col(c) for c in key_cols]))
    if max_group_rows is None:
        if group_cols:
            max_group_rows = (d.groupBy(*group_cols).count()
                              .agg(F.max("count")).first()[0]) or 0
        else:
            max_group_rows = d.count()
    bits = _bucket_bits(max_group_rows)
    order = [F.col("_h")] + [F.col(c) for c in key_cols]
    if bits == 0 and group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        out = d.withColumn("_rank", F.row_number().over(w).cast("long"))
        return out.drop("_h")
    d = d.withColumn("_b", F.shiftright(F.col("_h"), 52 - bits).cast("int"))
    counts = d.groupBy(*group_cols, "_b").agg(F.count("*").alias("_n"))
    cw = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
          ).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_b",
                            F.coalesce(F.sum("_n").over(cw), F.lit(0))
                            .alias("_off"))
    d = d.join(bounded_broadcast(offsets, 4_000_000, "bucket offsets"),
               group_cols + ["_b"], "inner")
    if limit is not None:
        lim = F.lit(limit) if isinstance(limit, int) else limit
        d = d.filter(lim.isNull() | (F.col("_off") < lim))
    w = Window.partitionBy(*group_cols, "_b").orderBy(*order)
    d = d.withColumn("_rank", F.col("_off") + F.row_number().over(w))
    return d.drop("_h", "_b", "_off")


def cap_per_class(corpus: DataFrame, cap: int | None, seed: int = 42,
                  label_col: str = "category",
                  key_cols: list[str] = CORPUS_KEY) -> DataFrame:
    """Exactly ``min(n_c, cap)`` rows per class, chosen by seeded hash.

    ``cap`` None keeps every row. A smaller cap keeps a subset of a larger
    cap's rows for the same seed.
    """
    if cap is None:
        return corpus
    r = rank_within(corpus, [label_col], key_cols, seed, "cap", limit=cap)
    return r.filter(F.col("_rank") <= cap).drop("_rank")


def cap_classes(corpus: DataFrame, caps: dict[str, int],
                default_cap: int | None = None, seed: int = 42,
                label_col: str = "category",
                key_cols: list[str] = CORPUS_KEY) -> DataFrame:
    """A limit per class from ``caps``, else ``default_cap``, else no limit."""
    if caps:
        lookup = F.create_map(*[x for k, v in caps.items()
                                for x in (F.lit(k), F.lit(int(v)))])
        limit = F.coalesce(F.element_at(lookup, F.col(label_col)),
                           F.lit(default_cap).cast("long"))
    else:
        limit = F.lit(default_cap).cast("long")
    d = corpus.withColumn("_limit", limit)
    r = rank_within(d, [label_col], key_cols, seed, "cap",
                    limit=F.col("_limit"))
    return (r.filter(F.col("_limit").isNull() | (F.col("_rank") <= F.col("_limit")))
            .drop("_rank", "_limit"))


def class_quotas(counts: DataFrame, total: Column, label_col: str = "category"
                 ) -> DataFrame:
    """Share ``total`` rows among classes by largest remainder.

    ``counts`` has one row per class with ``n_c``. A class gets
    ``floor(total * n_c / n)``; the rows left over go one each to the classes
    with the largest remainders, ties to the class first in code-point order.
    Integer arithmetic keeps the remainders exact. Runs on the per-class
    table only.
    """
    all_w = Window.partitionBy()
    c = (counts.withColumn("_n", F.sum("n_c").over(all_w))
         .withColumn("_t", total.cast("long")))
    c = (c.withColumn("_base", F.expr("(_t * n_c) div _n"))
         .withColumn("_rem", F.pmod(F.col("_t") * F.col("n_c"), F.col("_n"))))
    c = c.withColumn("_left", F.col("_t") - F.sum("_base").over(all_w))
    order = Window.orderBy(F.desc("_rem"), F.col(label_col))
    c = c.withColumn("_extra", (F.row_number().over(order) <= F.col("_left")).cast("long"))
    return c.select(label_col, "n_c", (F.col("_base") + F.col("_extra")).alias("quota"))


def _class_counts(corpus: DataFrame, label_col: str) -> DataFrame:
    return corpus.groupBy(label_col).agg(F.count("*").alias("n_c"))


def _total_expr_ceil(fraction: float) -> Column:
    return F.ceil(F.sum("n_c").over(Window.partitionBy()) * F.lit(float(fraction)))


def stratified_split(corpus: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label_col: str = "category",
                     key_cols: list[str] = CORPUS_KEY) -> DataFrame:
    """Add ``split`` = 'test' or 'train' with exact per-class test counts.

    The test set has ``ceil(n * test_size)`` rows shared by largest remainder.
    """
    counts = _class_counts(corpus, label_col)
    quotas = class_quotas(counts, _total_expr_ceil(test_size), label_col)
    max_rows = counts.agg(F.max("n_c")).first()[0] or 0
    d = corpus.join(bounded_broadcast(quotas.select(label_col, "quota")),
                    label_col, "inner")
    r = rank_within(d, [label_col], key_cols, seed, "split",
                    max_group_rows=max_rows)
    return (r.withColumn("split", F.when(F.col("_rank") <= F.col("quota"), "test")
                         .otherwise("train")).drop("_rank", "quota"))


def stratified_sample(corpus: DataFrame, n: int = 10000, seed: int = 42,
                      label_col: str = "category",
                      key_cols: list[str] = CORPUS_KEY) -> DataFrame:
    """Exactly ``n`` rows in class proportions (all rows if there are fewer)."""
    counts = _class_counts(corpus, label_col)
    total = F.least(F.lit(int(n)).cast("long"),
                    F.sum("n_c").over(Window.partitionBy()))
    quotas = class_quotas(counts, total, label_col)
    d = corpus.join(bounded_broadcast(quotas.select(label_col, "quota")),
                    label_col, "inner")
    r = rank_within(d, [label_col], key_cols, seed, "sample",
                    limit=F.col("quota"))
    return r.filter(F.col("_rank") <= F.col("quota")).drop("_rank", "quota")


def stratified_folds(corpus: DataFrame, k: int = 3, seed: int = 42,
                     label_col: str = "category",
                     key_cols: list[str] = CORPUS_KEY) -> DataFrame:
    """Add ``fold`` in 0..k-1; per class the fold sizes differ by at most one.

    Ranks are dealt round-robin; each class starts at an offset (its
    cumulative row count before it, modulo k) so the folds are also balanced
    over the whole corpus.
    """
    counts = _class_counts(corpus, label_col)
    cw = Window.orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select(label_col, F.pmod(F.coalesce(F.sum("n_c").over(cw),
                                                      F.lit(0)), F.lit(k))
                         .alias("_start"))
    d = corpus.join(bounded_broadcast(offs), label_col, "inner")
    r = rank_within(d, [label_col], key_cols, seed, "fold")
    return (r.withColumn("fold", F.pmod(F.col("_rank") - 1 + F.col("_start"),
                                        F.lit(k)).cast("int"))
            .drop("_rank", "_start"))


def shuffle_rows(df: DataFrame, seed: int = 42,
                 key_cols: list[str] = CORPUS_KEY) -> DataFrame:
    """Add ``position`` 0..n-1 in a seeded pseudo-random order."""
    r = rank_within(df, [], key_cols, seed, "shuffle")
    return r.withColumn("position", F.col("_rank") - 1).drop("_rank")


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42,
                key_cols: list[str] = ("post_id",)) -> DataFrame:
    """``min(n, rows)`` distinct rows, each equally likely, by seeded hash."""
    r = rank_within(df, [], list(key_cols), seed, "sample", limit=int(n))
    return r.filter(F.col("_rank") <= n).drop("_rank")


def class_weights(corpus: DataFrame, label_col: str = "category") -> DataFrame:
    """Balanced weights ``n / (K n_c)`` and one-vs-rest ``n / (2 n_c)``,
    ``n / (2 (n - n_c))`` (null with a single class)."""
    all_w = Window.partitionBy()
    c = (corpus.groupBy(label_col).agg(F.count("*").alias("rows"))
         .withColumn("_n", F.sum("rows").over(all_w))
         .withColumn("_k", F.count("*").over(all_w)))
    neg = F.col("_n") - F.col("rows")
    return c.select(
        label_col, "rows",
        (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"),
        (F.col("_n") / (F.lit(2) * F.col("rows"))).alias("ovr_positive"),
        F.when(neg > 0, F.col("_n") / (F.lit(2) * neg)).alias("ovr_negative"))
