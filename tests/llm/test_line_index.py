from collections import defaultdict

import numpy as np

from topicloom.llm import line_index
from topicloom.llm.line_index import PerfectHash, drop_repeated_lines


def brute(rows, min_docs=5, min_chars=40):
    strip = lambda x: x.strip(" \t\n\v\f\r")
    norm = lambda x: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in strip(x))
    held = defaultdict(set)
    for k, t in rows:
        for x in (t or "").split("\n"):
            held[norm(x)].add(k)
    gone = lambda x, k: len(norm(x)) >= min_chars and len(held[norm(x)]) >= min_docs and max(held[norm(x)]) != k
    out = {}
    for k, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not gone(x, k)]
        out[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64))
    table = PerfectHash.from_bytes(*PerfectHash.build(keys).to_bytes())
    assert sorted(table.find(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).find(keys)) == len(keys)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_KEYS", 2)
    monkeypatch.setattr(line_index, "PROBE_ROWS", 10)
    # Lines made up for the test.
    hot = "This line stands in very many of the documents é"
    other = ["line number %d with enough characters to be compared" % i for i in range(6)]
    rows = []
    for i in range(60):
        lines = [f"own text {i}", "\t" + hot.upper().replace("É", "é") + " \r" if i % 2 else hot]
        lines += [x for j, x in enumerate(other) if i % (j + 5) == 0] + ["short"] * 2
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, hot + "\n" + hot), (104, hot * 200)]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n_lines int")
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in drop_repeated_lines(df).collect()}
    assert got == brute(rows)
    assert drop_repeated_lines(df.limit(0)).count() == 0
    repeated = df.union(df).union(spark.createDataFrame([(None, hot, 1)], df.schema))
    assert drop_repeated_lines(repeated).count() == 2 * len(rows) + 1


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    # Lines made up for the test.
    common = "a line that stands in more than five of the documents"
    rows = [(i, f"{common}\nown {i}", "x", i) for i in range(8)]
    rows += [(3, f"first\nsecond\n{common}", "y", None), (3, "A\nB\nC", "z", None), (3, "A\nB\nC", "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, row int")
    got = drop_repeated_lines(docs, total="lines", dropped="gone")
    assert got.columns == ["doc_id", "text", "doc", "row", "lines", "gone"]
    expected = [(i, f"own {i}" if i < 7 else f"{common}\nown {i}", "x", i, 2, int(i < 7)) for i in range(8)]
    expected += [(3, "first\nsecond", "y", None, 3, 1)] + [(3, "A\nB\nC", "z", None, 3, 0)] * 2
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_documents(spark, tiny):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in line_index.dedup_document_lines(spark, tiny).collect()}
    assert got == {k: v[:2] for k, v in brute(docs).items()}
