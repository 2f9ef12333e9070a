import tempfile

import numpy as np

from topicloom.llm import vector_dedup
from topicloom.llm.components import connected_components
from topicloom.llm.vector_dedup import near_vectors


def brute(rows, least=0.98):
    ok = [i for i, (_, v, l) in enumerate(rows) if l is not None and v and None not in v
          and np.isfinite(v).all() and any(v)]
    near, up = {k: set() for k, _, _ in rows}, {k: k for k, _, _ in rows}
    for i in ok:
        for j in ok:
            a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
            if i < j and rows[i][2] == rows[j][2] and len(a) == len(b):
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                    near[rows[i][0]].add(rows[j][0]), near[rows[j][0]].add(rows[i][0])
    for _ in rows:
        for k, others in near.items():
            up[k] = min([up[k], *(up[o] for o in others)])
    return near, up


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(20, 60)] + [(3, 3), (None, 1), (60, 61)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 141)}, **{x: 7 for x in [7, *range(20, 60)]}, 60: 60, 61: 60}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 20)
    monkeypatch.setattr(vector_dedup, "UNIT_ROWS", 500)
    rng = np.random.default_rng(4)
    rows, centres = [], rng.standard_normal((40, 16))
    for i in range(400):
        centre = centres[0] if i % 3 == 0 else centres[i % 40]
        rows.append((i, (centre + rng.standard_normal(16) * rng.choice([0.02, 0.1, 0.14])).tolist(), i % 2))
    rows += [(500 + i, rows[0][1], 0) for i in range(30)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [None] * 16, 0),
             (604, [1e30] * 16, 1), (605, [1e-30] * 16, 1), (606, rows[0][1], None), (607, [], 0), (608, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [(r[0], r[1], r[2]) for r in df.collect()]
    near, up = brute(rows)
    got = {r["vec_id"]: r for r in near_vectors(df).collect()}
    assert set(got) == set(near)
    assert all(got[k]["n_links"] <= len(near[k]) for k in near)
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * sum(map(len, near.values()))
    assert np.mean([got[k]["component_id"] == up[k] for k in up]) > 0.98
    assert all(r["kept"] == (r["component_id"] == k) for k, r in got.items())
    assert near_vectors(df.limit(0)).count() == 0


def test_near_copies_spread_over_bounded_units(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(vector_dedup, "BLOCK", 20)
    monkeypatch.setattr(vector_dedup, "UNIT_ROWS", 500)
    compare, folder = vector_dedup._compare(0.98), str(tmp_path)

    def noted(unit):
        tempfile.mkstemp(prefix=f"{unit.num_rows}-", dir=folder)
        return compare(unit)

    monkeypatch.setattr(vector_dedup, "_compare", lambda min_cosine: noted)
    x = 1 + np.random.default_rng(3).standard_normal((600, 16)) * 1e-4
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)],
                               "vec_id long, embedding array<double>, label int")
    assert {(r["n_links"], r["component_id"]) for r in near_vectors(df).collect()} == {(599, 0)}
    assert max(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) < 1500
