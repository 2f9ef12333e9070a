"""Blocks of training rows."""

import pickle

import numpy as np
from topicloom.operators.vectors import Block, build_blocks, margins


def test_blocks_that_do_not_fit_in_memory_are_kept_on_disk(spark):
    rows = spark.createDataFrame([([0, 2], [0.5, 1.0], 1, [1.0, 0.0]), ([], [], 0, [0.0, 1.0])],
                                 "idx array<int>, val array<double>, y int, m array<double>").coalesce(1)
    blocks, n = build_blocks(rows, "sparse", "y", "m")
    assert n == 2 and blocks.getStorageLevel().useDisk
    block = blocks.first()
    assert block.indptr.tolist() == [0, 2, 2] and block.indices.tolist() == [0, 2]
    assert block.y.tolist() == [1, 0] and block.M.tolist() == [[1.0, 0.0], [0.0, 1.0]]
    blocks.unpersist()


def test_products_of_sparse_blocks_equal_dense_ones_and_blocks_stay_small(spark):
    rng = np.random.default_rng(2)
    # empty, short and long rows; the first column is in nearly all of them
    x = rng.random((300, 90)) * (rng.random((300, 90)) < np.linspace(0, 1, 300)[:, None])
    x[5:, 0] = 0.5
    rows = [(np.flatnonzero(v).tolist(), v[v != 0].tolist(), 0) for v in x]
    df = spark.createDataFrame(rows, "idx array<int>, val array<double>, y int").coalesce(1)
    blocks, _ = build_blocks(df, "sparse")
    block = blocks.first()
    blocks.unpersist()
    W, R, b = rng.random((4, 90)), rng.random((300, 4)), rng.random(4)
    assert np.abs(margins(block, W, b) - (x @ W.T + b)).max() < 1e-5
    assert np.abs(block.transpose_times(R, 90) - R.T @ x).max() < 1e-4
    exact = Block.from_sparse([r[0] for r in rows], [r[1] for r in rows])
    assert np.abs(margins(exact, W, b) - (x @ W.T + b)).max() < 1e-12
    assert len(pickle.dumps(block)) < 18 * np.count_nonzero(x) + 10_000
