import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from topicloom.llm import collocations as module


def by_hand(docs, min_count=10, top=2000):
    """Count every phrase, then score, drop and rank them with whole numbers."""
    counts = defaultdict(Counter)
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        rows = []
        for p, a in kept.items():
            if p not in inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.fixture
def small_parts(monkeypatch):
    """Several dictionaries, tries and blocks even for a few words."""
    monkeypatch.setattr(module, "DICTIONARY_WORDS", 12)
    monkeypatch.setattr(module, "TRIE_PHRASES", 200)
    monkeypatch.setattr(module, "STREAM_BYTES", 300)


def test_phrases_as_counted_by_hand(spark, small_parts):
    rng = random.Random(2)
    words = ["New", "york", "new", "The", "the", "Éa", "éa", "b#", "x-y", "12"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "?"]
    docs = [("".join(w + rng.choice(ends) for w in rng.choices(words, range(10, 0, -1), k=rng.randint(0, 40))),
             rng.choice(["en", "fr", None, "und"])) for _ in range(300)]
    docs += [(None, "en"), ("", None), ("new york city", "de"), ("lone", "de")] + [("same words here now", "es")] * 12
    frame = spark.createDataFrame([(t, lang, 1, "k") for t, lang in docs], "text string, lang string, word int, key string")
    assert found(module.collocations(frame)) == by_hand(docs)
    assert found(module.collocations(frame, min_count=5, top=7)) == by_hand(docs, 5, 7)


def test_empty_table_and_no_frequent_words(spark):
    docs = spark.createDataFrame([("a b c", "en")], "text string, lang string")
    assert module.collocations(docs).count() == module.collocations(docs.limit(0)).count() == 0


def test_given_documents(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("text", "lang").collect()
    assert found(module.document_collocations(spark, tiny)) == by_hand([tuple(r) for r in rows])


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(3)
    phrases = np.unique(rng.integers(0, 300, (4000, 3)) ** 2 // 200, axis=0)
    trie = module.PhraseTrie(phrases)
    stream = np.append(np.where(rng.random(20000) < 0.05, -1, rng.integers(0, 300, 20000) ** 2 // 200), -1).astype(np.int32)
    known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    at, state = trie.find(stream)
    expected = [(i, known[p]) for i in range(len(stream) - 2) if (p := tuple(stream[i:i + 3].tolist())) in known]
    assert list(zip(at.tolist(), trie.base[state].tolist())) == expected
