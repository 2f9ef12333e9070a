import random
import tempfile

import numpy as np
import pyarrow as pa

from topicloom.llm import run_index
from topicloom.llm.run_index import drop_earlier_strings, match_lengths, suffix_array


def brute(rows, size=100):
    seen, out = set(), {}
    for k, t in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            window = data[i:i + size]
            if window in seen:
                gone[i:i + size] = True
            seen.add(window)
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])[:len(data)]).sum()) if len(data) else 0
        out[k] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_suffixes_and_match_lengths():
    rng = random.Random(1)
    for alphabet, n in (("ab", 300), ("a", 70), ("a\0b", 200), ("abcdefg", 1), ("xy", 5), ("ab" * 3, 2000)):
        data = "".join(rng.choices(alphabet, k=n)).encode() * (1 + n % 3)
        text = np.frombuffer(data, np.uint8)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        got = match_lengths(text, order)
        for a, b in zip(order, order[1:]):
            x, y = data[a:], data[b:]
            assert got[b] == next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(run_index, "BUCKET_KEYS", 100)
    monkeypatch.setattr(run_index, "UNIT_BYTES", 3000)
    rng = random.Random(6)
    passage = lambda: "".join(rng.choices("abcde é\n", k=rng.randrange(60, 900)))
    passages = [passage() for _ in range(10)] + ["=" * 400, "ab" * 150, "\0" * 150]
    rows = []
    for i in range(200):
        text = []
        for _ in range(rng.randrange(1, 5)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "X"
            text += [passage()[:rng.randrange(150)], "".join(part[rng.randrange(40):])]
        rows.append((i, "".join(text)))
    rows += [(900, None), (901, ""), (902, "x" * 99), (903, "=" * 5000), (-5, rows[3][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, t, "z") for k, t in rows], "doc_id long, text string, kept string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in drop_earlier_strings(df).collect()}
    want = brute(rows)
    assert {k for k in want if got[k] != want[k]} == set()
    assert drop_earlier_strings(df.limit(0)).count() == 0
    assert drop_earlier_strings(df.union(df)).count() == 2 * len(rows)


def test_passage_in_many_contexts_spreads_over_bounded_units(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(run_index, "UNIT_BYTES", 5000)
    monkeypatch.setattr(run_index, "VARIANTS", 50, raising=False)
    index, folder = run_index._index, str(tmp_path)

    def noted_index(parts):
        run = index(parts)

        def noted(unit):
            tempfile.mkstemp(prefix=f"{unit['bytes'].nbytes}-", dir=folder)
            return run(unit)
        return noted

    monkeypatch.setattr(run_index, "_index", noted_index)
    rng = random.Random(4)
    own = lambda: "".join(rng.choices("abcdefgh ", k=rng.randrange(90, 130)))
    passage = own() + own()
    rows = [(i, own() + passage[rng.randrange(3):] + own()) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in drop_earlier_strings(df).collect()}
    assert got == brute(rows)
    assert max(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) < 60_000


def test_segments_that_share_only_their_anchor_are_not_indexed():
    rng = random.Random(8)
    own = lambda: "".join(rng.choices("abcdefgh ", k=120))
    common = "a phrase found everywhere"
    texts = [own() + common + own() for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "row": list(range(300)), "order": list(range(300))})
    asked = pa.Table.from_batches(run_index._ask(1)([batch]))
    anchors = run_index.joined(asked["anchors"], np.uint64)
    assert len(np.unique(anchors)) < len(anchors)
    assert run_index._settle(1, 1000)(asked).num_rows == 0
