"""Neighbour search against brute force, approximate recall, SMOTE laws."""

import numpy as np
from topicloom.plans.dense_jobs import dense_rows


def _brute(rows, k):
    X = np.array([r["features"] for r in rows])
    ids = np.array([r["sample_id"] for r in rows])
    lab = np.array([r["label"] for r in rows])
    out = {}
    for i in range(len(ids)):
        same = np.flatnonzero((lab == lab[i]) & (ids != ids[i]))
        d = np.sqrt(((X[same] - X[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[same], d))[:k]
        out[ids[i]] = list(ids[same][order])
    return out


def test_approximate_recall_over_many_chunks(spark):
    from topicloom.operators.neighbors import dense_knn_approx

    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 12)) * 2
    x = centres[rng.integers(0, 30, 3000)] + rng.standard_normal((3000, 12))
    df = spark.createDataFrame([(i, i % 2, v.tolist()) for i, v in enumerate(x)],
                               "sample_id long, label int, x array<double>")
    want = _brute([{"features": v, "sample_id": i, "label": i % 2} for i, v in enumerate(x)], 5)
    got = {}
    for r in dense_knn_approx(df, 12, 5, chunk_rows=200).collect():
        got.setdefault(r["sample_id"], []).append(r["neighbor_id"])
    assert np.mean([len(set(got[k]) & set(v)) / 5 for k, v in want.items()]) >= 0.9


def test_rows_without_terms_are_nearer_than_unrelated_ones(spark):
    from topicloom.operators.neighbors import sparse_knn_within_class

    rows = [(1, "a", [0, 1], [0.8, 0.6]), (2, "a", [0, 1], [0.6, 0.8]), (3, "a", [5], [1.0]), (4, "a", [], []),
            (5, "a", [], [])]
    df = spark.createDataFrame(rows, "rid long, label string, idx array<int>, val array<double>")
    got = {}
    for r in sparse_knn_within_class(df, 2).orderBy("rid", "rank").collect():
        got.setdefault(r["rid"], []).append(r["neighbor_id"])
    assert got == {1: [2, 4], 2: [1, 4], 3: [4, 5], 4: [5, 1], 5: [4, 1]}


def test_approximate_recall_in_a_large_class(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from topicloom.operators.neighbors import dense_knn_approx

    n, dims = 100_000, 30
    x = np.random.default_rng(6).standard_normal((n, dims)) / np.sqrt(np.arange(1, dims + 1))
    column = pa.ListArray.from_arrays(np.arange(0, n * dims + 1, dims, dtype=np.int32), x.ravel())
    pq.write_table(pa.table({"sample_id": np.arange(n), "label": np.zeros(n, np.int32), "x": column}),
                   tmp_path / "rows.parquet")
    found = dense_knn_approx(spark.read.parquet(str(tmp_path / "rows.parquet")), dims)
    got = {}
    for r in found.where("sample_id < 200").collect():
        got.setdefault(r["sample_id"], set()).add(r["neighbor_id"])
    hits = [len(got[i] & set(np.argsort(((x - x[i]) ** 2).sum(axis=1))[1:6])) for i in range(200)]
    assert np.mean(hits) / 5 >= 0.9


def test_largest_cells_match_a_full_sort():
    from topicloom.operators.neighbors import _largest_cells
    rng = np.random.default_rng(5)
    for n, k, values in ((7, 5, 3), (700, 5, 4), (4000, 3, 10**9), (640, 2, 1)):
        S = rng.integers(0, values, (20, n)) / values
        S[0, 3:] = -np.inf
        want = np.argsort(-S, axis=1, kind="stable")[:, :k]
        row, col, value = _largest_cells(S, k)
        assert (row == np.repeat(np.arange(20), k)).all() and (col.reshape(20, k) == want).all()
        assert (value == S[row, col]).all()


def test_rows_are_copied_to_few_blocks():
    from topicloom.operators.neighbors import BLOCKS, LARGEST_BLOCK, _n_blocks
    assert [_n_blocks(n, 2000) for n in (0, 2000, 2001)] == [1, 1, 2]
    assert _n_blocks(LARGEST_BLOCK * BLOCKS, 2000) == BLOCKS
    assert _n_blocks(LARGEST_BLOCK * BLOCKS * 2, 2000) == BLOCKS * 2


def test_dense_neighbours_over_several_blocks(spark):
    from topicloom.operators.neighbors import dense_knn_within_class
    x = np.random.default_rng(6).normal(size=(900, 4)).round(1)
    df = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "sample_id long, label int, x array<double>")
    d = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    want = np.argsort(d, axis=1, kind="stable")[:, :3]
    got = dense_knn_within_class(df, 3, block_rows=300).orderBy("sample_id", "rank").collect()
    assert [r["neighbor_id"] for r in got] == want.ravel().tolist()
