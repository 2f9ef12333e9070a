import random
import re
import tempfile

from topicloom.llm import jaccard_join
from topicloom.llm.jaccard_join import near_duplicate_groups


def brute(rows, percent=75):
    sets, up = {}, {k: k for k, _ in rows}
    for k, t in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(up[a], up[b])
            changed |= up[a] != low or up[b] != low
            up[a] = up[b] = low
    return {k: (len(sets[k]), up[k]) for k in up}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 15)
    monkeypatch.setattr(jaccard_join, "UNIT_ROWS", 100)
    monkeypatch.setattr(jaccard_join, "UNIT_BYTES", 20_000)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    common = " ".join(word() for _ in range(60))
    base = [[word() for _ in range(rng.choice([3, 7, 30, 200]))] for _ in range(30)]
    rows = []
    for i in range(300):
        words = list(base[0] if i % 3 == 0 else base[i % 30])
        for _ in range(rng.choice([0, 1, 1, len(words) // 40, len(words) // 20])):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else "\n".join(words) + (" " + common) * (i % 5 == 0)))
    rows += [(400, None), (401, ""), (402, " "), (403, "one two"), (404, "ONE  two"), (405, "two one"),
             (406, "z " * 20000), (407, "z " * 5)]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, node int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(df).collect()}
    assert got == brute(rows)
    assert len(set(c for _, c in got.values())) > 20
    assert near_duplicate_groups(df.limit(0)).count() == 0
    assert near_duplicate_groups(df.union(df)).count() == 2 * len(rows)


def test_long_near_copies_spread_over_bounded_units(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jaccard_join, "UNIT_BYTES", 200_000)
    verify, folder = jaccard_join._verify(75), str(tmp_path)

    def noted(unit):
        tempfile.mkstemp(prefix=f"{unit['shingles'].nbytes}-", dir=folder)
        return verify(unit)

    monkeypatch.setattr(jaccard_join, "_verify", lambda percent: noted)
    words = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join([*words[:9 * i], f"own{i}", *words[9 * i:]])) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicate_groups(df).collect()} == {0}
    assert max(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) < 2_400_000
