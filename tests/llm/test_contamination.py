import random
import re
from functools import cache

from topicloom.llm.contamination import drop_leaked, find_leaks



@cache
def grams(text):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return set(zip(*[words[i:] for i in range(5)]))


def test_finds_items_inside_long_documents(spark):
    rng = random.Random(3)
    make = lambda n: " ".join(str(rng.randrange(10 ** 6)) + "Ab" for _ in range(n))
    items = [(i, make(5 + 3 * i)) for i in range(30)] + [(50, None), (51, ""), (52, "too short item")]
    docs = []
    for i in range(120):
        item = items[i % 30][1].split(" ")
        if i % 4 == 1:  # one changed word
            item[len(item) // 2] = "changed"
        if i % 4 == 2:
            item = [x.upper() for x in item]
        if i % 4 == 3:
            item = item[: len(item) // 2]
        docs.append((i, "\n".join([make(rng.randrange(3000)), " ".join(item), make(rng.randrange(50))]), "x"))
    docs += [(200, None, "x"), (201, "", "x"), (202, "too short item", "x"), (203, items[5][1], None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, containment string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for k, t, _ in docs:
        for j, x in items:
            if grams(x) and len(grams(x) & grams(t)) / len(grams(x)) >= 0.75:
                want[k, j] = round(len(grams(x) & grams(t)) / len(grams(x)), 9)
    got = {(r[0], r[1]): round(r[2], 9) for r in find_leaks(df, tests).collect()}
    assert got == want and len(want) > 60
    kept = drop_leaked(df, tests)
    assert kept.columns == df.columns
    assert {r[0] for r in kept.collect()} == {k for k, _, _ in docs} - {k for k, _ in want}
    assert find_leaks(df, tests.limit(0)).count() == 0 and find_leaks(df.limit(0), tests).count() == 0
