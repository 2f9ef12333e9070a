import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from topicloom.llm import filter_audit


def by_hand(docs, labels):
    """Apply every order of the filters step by step."""
    rows = []
    for i, (doc, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rows.append({
            "part": source or "", "id": i, "good": labels.get(doc, (0, 0))[0] == 1, "toxic": labels.get(doc, (0, 0))[1] == 1,
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and d < doc for d, t, _ in docs)})
    out = {}
    for part in {r["part"] for r in rows}:
        mine = [r for r in rows if r["part"] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                removed = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                shapley[f] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(r[f] for r in mine) - len(removed),
                    sum(r[f] and not any(r[g] for g in "ABCDE" if g != f) for r in mine),
                    sum(r["good"] for r in removed), sum(r["toxic"] for r in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audited(spark, folder):
    rows = filter_audit.document_filter_audit(spark, folder).collect()
    found = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_sorted_lists():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 40, rng.integers(0, 30))) for _ in range(2))
        assert filter_audit.merged(a, b).tolist() == sorted({*a} | {*b})
        assert filter_audit.without(a, b).tolist() == sorted({*a} - {*b})


def test_every_order_as_when_filters_are_applied(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 2)
    long = " ".join(f"word{i}" for i in range(210))
    docs = [(1, long, "a"), (2, long, "b"), (3, long + " #", "a"), (4, "x " * 300, "a"), (5, None, None), (6, "", "a"),
            (7, "LOUD TEXT", "b"), (8, long.upper() + "%", None), (9, long + " #", "b"), (10, "x " * 300, "a"), (11, "\x0b", "a")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, 1, 0), (3, 1, 1), (7, 0, 1), (10, 1, None), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert audited(spark, str(tmp_path)) == by_hand(docs, {d: (q, t) for d, q, t in labels})


def test_given_documents(spark, tiny):
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{tiny}/labels.parquet").collect()}
    assert audited(spark, tiny) == by_hand(docs, labels)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (2, "b", "x")],
                                 "doc_id long, text string, part string")
    lists = lambda d: filter_audit.failing_lists(d, {"A": F.col("text") == "b"}, F.col("part"), copies="E")
    rows = filter_audit.audit_orders(lists(docs), ["A", "E"], []).where("filter_order = 'AE'").orderBy("step").collect()
    assert [(r["kept"], r["removed"]) for r in rows] == [(3, 1), (1, 2)]
    assert filter_audit.audit_orders(lists(docs.limit(0)), ["A", "E"], []).count() == 0
