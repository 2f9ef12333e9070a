"""Per-partition NumPy blocks of feature rows, and Arrow-batched scoring.

A ``Block`` holds a chunk of rows either as CSR (TF-IDF ``idx``/``val``
arrays) or as a dense matrix. Blocks are what the gradient jobs iterate over,
and the same margin code scores rows inside a pandas UDF, so training and
scoring share one implementation of the linear algebra.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 20000
# Most entries of a row that are multiplied as one piece, and entries multiplied at a time.
PIECE = 32
PRODUCT_CHUNK = 16384


class Block:
    def __init__(self, y, indptr=None, indices=None, data=None, X=None, tag=0, M=None):
        self.y = np.asarray(y, dtype=np.int64) if y is not None else None
        self.indptr, self.indices, self.data, self.X = indptr, indices, data, X
        self.tag = tag
        self.M = M  # optional (rows x outputs) 0/1 mask of the rows each output uses

    @property
    def sparse(self) -> bool:
        return self.X is None

    def __len__(self):
        return self.X.shape[0] if self.X is not None else len(self.indptr) - 1

    @classmethod
    def from_sparse(cls, idx_list, val_list, y=None, tag=0) -> "Block":
        lens = np.fromiter((len(a) for a in idx_list), dtype=np.int64, count=len(idx_list))
        indptr = np.zeros(len(lens) + 1, dtype=np.int64)
        np.cumsum(lens, out=indptr[1:])
        if indptr[-1]:
            indices = np.concatenate([np.asarray(a, dtype=np.int64) for a in idx_list])
            data = np.concatenate([np.asarray(a, dtype=float) for a in val_list])
        else:
            indices, data = np.zeros(0, dtype=np.int64), np.zeros(0)
        return cls(y, indptr, indices, data, tag=tag)

    @classmethod
    def from_dense(cls, rows, y=None, tag=0) -> "Block":
        X = np.asarray([np.asarray(r, dtype=float) for r in rows]) if len(rows) else None
        return cls(y, X=X, tag=tag)

    def prepare(self) -> "Block":
        """Precompute a column-sorted copy of the entries, from which column
        sums are taken. Done once when blocks are cached."""
        if self.sparse and getattr(self, "_csc", None) is None:
            order = np.argsort(self.indices, kind="stable")
            columns, start = np.unique(self.indices[order], return_index=True)
            rows = np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.indptr))
            self._csc = (columns, np.append(start, len(order)), rows[order], self.data[order])
        return self

    def transpose_times(self, R: np.ndarray, d: int) -> np.ndarray:
        """R^T X for R of shape (rows, outputs): the summed data gradient."""
        if not self.sparse:
            return R.T @ self.X
        out = np.zeros((d, R.shape[1]), R.dtype)
        if len(self.indices) == 0:
            return out.T
        self.prepare()
        columns, bounds, rows, data = self._csc
        out[columns] = summed_products(bounds, rows, data, np.ascontiguousarray(R))
        return out.T


def summed_products(bounds: np.ndarray, idx: np.ndarray, val: np.ndarray, M: np.ndarray) -> np.ndarray:
    """Sum of ``val * M[idx]`` over the entries of each row between ``bounds``.

    Rows are cut into pieces of 32, 16, ... 1 entries. Pieces of one length are
    multiplied together, for all columns of ``M`` at once.
    """
    start, size = bounds[:-1], np.diff(bounds)
    out = np.zeros((len(size), M.shape[1]), M.dtype)
    for length in (PIECE >> i for i in range(PIECE.bit_length())):
        if length == PIECE:
            full = size // PIECE
            own = np.repeat(np.arange(len(size)), full)
            at = start[own] + PIECE * (np.arange(len(own)) - np.repeat(np.cumsum(full) - full, full))
        else:
            own = np.flatnonzero(size & length)
            at = start[own] + (size[own] & -2 * length)
        if not len(own):
            continue
        idx_pieces, val_pieces = (np.lib.stride_tricks.sliding_window_view(x, length) for x in (idx, val))
        step = PRODUCT_CHUNK // length
        for s in range(0, len(own), step):
            row, piece = own[s:s + step], at[s:s + step]
            values, factors = val_pieces[piece], M.take(idx_pieces[piece], axis=0, mode="clip")
            # A matrix product costs more than it saves on a few entries.
            sums = np.einsum("pl,plk->pk", values, factors) if length < 8 else np.matmul(values[:, None], factors)[:, 0]
            if length == PIECE:
                heads = np.flatnonzero(np.append(True, np.diff(row) > 0))
                row, sums = row[heads], np.add.reduceat(sums, heads, axis=0)
            out[row] += sums
    return out


def sum_matrices(matrices: RDD, ranges: int, kind: type) -> np.ndarray:
    """Sum of equally shaped matrices, as numbers of ``kind``.

    Each task adds up its own. Ranges of columns are then summed in tasks of their own
    and converted last, so however many tasks there are, the driver gets one matrix.
    """
    def cut(own):
        total = None
        for matrix in own:
            total = matrix if total is None else np.add(total, matrix, out=total)
        return [] if total is None else enumerate(np.array_split(total, ranges, axis=1))

    summed = matrices.mapPartitions(cut).reduceByKey(np.add, ranges).mapValues(lambda part: part.astype(kind))
    return np.concatenate([part for _, part in sorted(summed.collect(), key=lambda kv: kv[0])], axis=1)


def margins(blk: Block, W: np.ndarray, b: np.ndarray) -> np.ndarray:
    """X W^T + b; quickest for sparse blocks when ``W`` is stored by columns."""
    if len(blk) == 0:
        return np.zeros((0, W.shape[0]))
    if not blk.sparse:
        return blk.X @ W.T + b
    return summed_products(blk.indptr, blk.indices, blk.data, np.ascontiguousarray(W.T)) + np.asarray(b, dtype=float)


def build_blocks(df: DataFrame, kind: str, label_col: str = "y", mask_col: str | None = None):
    """Cache the rows of ``df`` as NumPy blocks per partition.

    ``kind`` is 'sparse' (columns ``idx``, ``val``) or 'dense' (column ``x``).
    Returns the cached RDD of blocks and the row count. The RDD is the
    per-partition state of an iterative optimiser, the one place this package
    leaves the DataFrame API. Blocks that do not fit in memory stay on disk, so
    that no step computes them again.
    """
    from topicloom.session import ship_package
    ship_package(df.sparkSession)
    cols = ["idx", "val"] if kind == "sparse" else ["x"]
    src = df.select(*[F.col(c).cast(t).alias(c) for c, t in zip(cols, ("array<int>", "array<double>")[-len(cols):])],
                    F.col(label_col).cast("long").alias("_y"),
                    *([F.col(mask_col).cast("array<double>").alias("_m")] if mask_col else []))
    # one partition per core: every step ships one gradient per partition
    cores = df.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() > cores:
        src = src.coalesce(cores)

    def make(batches):
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield _packed_block(waiting, kind)
                waiting, n = [], 0
        if n:
            yield _packed_block(waiting, kind)

    blocks = (src.mapInArrow(make, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))
              .persist(StorageLevel.MEMORY_AND_DISK))
    n = blocks.map(len).sum()
    return blocks, int(n)


def _packed_block(batches: list[pa.RecordBatch], kind: str) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    lists = lambda c: rows[c].combine_chunks()
    y = rows["_y"].to_numpy()
    if kind == "sparse":
        idx = lists("idx")
        blk = Block(y, idx.offsets.to_numpy().astype(np.int64) - idx.offsets[0].as_py(),
                    idx.flatten().to_numpy(), lists("val").flatten().to_numpy().astype(np.float32)).prepare()
    else:
        blk = Block(y, X=lists("x").flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1))
    if "_m" in rows.column_names:
        blk.M = lists("_m").flatten().to_numpy().reshape(len(y), -1)
    return pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(blk)], pa.binary())})


def linear_scores(df: DataFrame, W: np.ndarray, b: np.ndarray, link: str,
                  platt: np.ndarray | None = None, kind: str = "sparse",
                  out_col: str = "probability") -> DataFrame:
    """Add ``out_col`` = link(X W^T + b) as ``array<double>``.

    The weights travel once per executor as a broadcast variable; rows are
    scored in Arrow batches by a pandas UDF, with no shuffle.
    """
    from topicloom.operators.linear import link_fn
    from topicloom.session import ship_package

    ship_package(df.sparkSession)
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast((np.asfortranarray(W, dtype=float), np.asarray(b, dtype=float), link,
                       None if platt is None else np.asarray(platt, dtype=float)))

    if kind == "sparse":
        @F.pandas_udf("array<double>")
        def score(idx: pd.Series, val: pd.Series) -> pd.Series:
            Wm, bv, lk, pl = bc.value
            blk = Block.from_sparse(list(idx), list(val))
            P = link_fn(lk, margins(blk, Wm, bv), pl)
            return pd.Series(list(P))
        return df.withColumn(out_col, score(F.col("idx"), F.col("val")))

    @F.pandas_udf("array<double>")
    def score_dense(x: pd.Series) -> pd.Series:
        Wm, bv, lk, pl = bc.value
        blk = Block.from_dense(list(x))
        P = link_fn(lk, margins(blk, Wm, bv), pl)
        return pd.Series(list(P))
    return df.withColumn(out_col, score_dense(F.col("x")))


def class_of(classes: list[str], prob: Column) -> Column:
    """The class of the first maximum of a probability row."""
    from topicloom.functions import argmax_index
    return F.element_at(F.array(*[F.lit(c) for c in classes]), argmax_index(prob) + 1)


def with_ml_vectors(rows: DataFrame, kind: str, n_features: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(features, y)`` and the columns ``keep``, with MLlib vectors from ``idx`` and ``val`` or ``x``.

    The arrays are stored in the physical layout of a vector and read back as
    vectors, so no row passes through Python.
    """
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import DoubleType, StructField, StructType

    from topicloom.session import work_dir

    if kind == "sparse":
        entries = F.sort_array(F.arrays_zip("idx", "val"))
        columns = (F.lit(0), F.lit(n_features), F.transform(entries, lambda e: e["idx"].cast("int")),
                   F.transform(entries, lambda e: e["val"].cast("double")))
    else:
        columns = (F.lit(1), F.lit(None), F.lit(None), F.col("x"))
    parts = [c.cast(t).alias(n) for c, t, n in zip(
        columns, ("tinyint", "int", "array<int>", "array<double>"), ("type", "size", "indices", "values"))]
    path = work_dir(rows.sparkSession, "vectors") + "/rows"
    rows.select(F.struct(*parts).alias("features"), F.col("y").cast("double").alias("y"), *keep).write.parquet(path)
    schema = StructType([StructField("features", VectorUDT()), StructField("y", DoubleType()),
                         *[rows.schema[c] for c in keep]])
    return rows.sparkSession.read.schema(schema).parquet(path)
