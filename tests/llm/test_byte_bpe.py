import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from topicloom.llm import byte_bpe
from topicloom.llm.tokens import PATTERN, vocabulary_path


@pytest.fixture(scope="module")
def library():
    with open(vocabulary_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteBPE(vocabulary_path())


def ids_of(coder, texts):
    return [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)]


def test_random_texts_as_the_library_encodes_them(coder, library):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "a", "the", "Zürich", "don't", "'ll", "12", "٣", "½", "—", "日本",
             "🙂", "é", "...", "<|endoftext|>", "͸", "꟎", "aaaa", "\x00", "�"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x20000)])) for _ in range(40))
              for _ in range(3000)]
    assert ids_of(coder, texts) == [library.encode_ordinary(t) for t in texts]
    assert [coder.decode(x).decode() for x in coder.encode(texts)] == texts


def test_long_pieces_and_texts_beyond_one_slice(coder, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_CHARS", 50)
    texts = ["a" * 3000, "-=" * 700, "word  and\n\n more " * 400, "xyzzy" * 300 + " \n " + "b" * 513]
    assert ids_of(coder, texts) == [library.encode_ordinary(t) for t in texts]


def test_forgetting_words_changes_nothing(coder, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_TEXTS", 3)
    texts = ["one two three four five six", "seven eight nine ten", "one nine two"]
    assert ids_of(coder, texts) == [library.encode_ordinary(t) for t in texts]


def test_leftmost_of_equal_pairs_merges_first():
    ranks = {bytes([i]): i for i in range(256)} | {b"aa": 256, b"ba": 257, b"aab": 258}
    merged = byte_bpe.Merger(ranks).merge([b"aaaba", b"baaab"])
    assert [np.frombuffer(x, "<u4").tolist() for x in merged] == [[256, 97, 257], [98, 256, 97, 98]]


def test_frames_keep_rows_and_other_columns(spark):
    docs = spark.createDataFrame(
        [(1, "hello world", "x"), (1, "hello world", "x"), (None, None, None), (3, "", "z")],
        "doc_id long, text string, ids string")
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(docs))
    assert out.columns == ["doc_id", "text", "ids", "data"]
    rows = sorted(out.collect(), key=str)
    assert [bytes(r["data"]).decode() for r in rows] == [r["text"] or "" for r in rows]
    assert len(rows) == 4
    assert byte_bpe.encode_texts(docs.limit(0)).count() == 0


def test_digests_of_all_documents(spark, tiny, library):
    texts = {r["doc_id"]: r["text"] or "" for r in
             spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()}
    rows = byte_bpe.document_token_digests(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
