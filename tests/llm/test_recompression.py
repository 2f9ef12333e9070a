import random
import re
from collections import Counter

from topicloom.llm import exchange
from topicloom.llm.recompression import drop_repeated_passages


def brute(rows, size):
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    seen = Counter(tuple(w[i:i + size]) for w in split.values() for i in range(len(w) - size + 1))
    out = {}
    for k, w in split.items():
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def sample(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é"]) if rng.random() < 0.3 else str(rng.randrange(400))
    passages = [[word() for _ in range(rng.randrange(8, 80))] for _ in range(12)]
    passages += [["ha"] * 70, ["x", "y"] * 40, ["p", "q", "r"] * 30]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            a = rng.randrange(len(passage) // 2)
            text += [word() for _ in range(rng.randrange(30))] + passage[a:rng.randrange(a, len(passage)) + 1]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    return rows + [(900, None), (901, ""), (902, " \n "), (903, "ha " * 3000), (904, rows[0][1])]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_KEYS", 500)
    for size in (35, 12):
        rows = sample(size)
        df = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, n_words int")
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
               for r in drop_repeated_passages(df, window=size).collect()}
        assert got == brute(rows, size)
    assert drop_repeated_passages(df.limit(0)).count() == 0
    once = df.where("doc_id = 0")
    assert {r["n_removed"] for r in drop_repeated_passages(once.union(once)).collect()} == {
        brute([(1, rows[0][1]), (2, rows[0][1])], 35)[1][1]}
