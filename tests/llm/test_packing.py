import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from topicloom.llm.packing import pack_documents, pack_pieces, place_by_squares, token_pieces
from topicloom.llm.tokens import encoder, vocabulary_path


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizer_on_odd_text():
    rng, own, other = random.Random(5), encoder(vocabulary_path()), tokenizer()
    alphabet = [*" \n\t\r\x0b\x1c\x85\xa0　'sdtl\"aéß漢字٣½😀​-.,!12AZ", "<|endoftext|>", " the", "  "]
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(12)))
        want = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want
        assert own.decode(own.encode(text)) == text


def test_encoder_keeps_runs_of_mixed_white_space_whole():
    rng, own, other = random.Random(9), encoder(vocabulary_path()), tokenizer()
    texts = ["a \u00a0 \u00a0 b", "a \n \n b", "a b\n ", "a \u3000 \u2003 ", " \u00a0 \u00a0a b"]
    texts += ["".join(rng.choices(" \u00a0\n\t\u2003\x1c\x85a.", [8, 6, 2, 1, 1, 1, 1, 2, 1], k=rng.randrange(25)))
              for _ in range(5000)]
    for text in texts:
        want = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)


def test_packing_is_gapless_and_near_the_least_count(spark):
    rng = random.Random(2)
    sizes = np.array([rng.randrange(1, 300) for _ in range(4000)])
    sequence, offset = place_by_squares(sizes, 300)
    check(sequence, offset, sizes, 300)
    assert len(set(sequence)) <= 1.02 * sizes.sum() / 300 + 2
    assert len(place_by_squares(sizes[:0], 300)[0]) == 0


def check(sequence, offset, sizes, capacity):
    rows = defaultdict(list)
    for s, o, n in zip(sequence, offset, sizes):
        rows[s].append((o, n))
    for filled in rows.values():
        at = 0
        for o, n in sorted(filled):
            assert o == at
            at += n
        assert at <= capacity


def test_every_token_is_packed_once(spark):
    texts = [None, "", "a", "word " * 3000, "Some text.\n\nMore <|endoftext|> text", "x " * 15 + "y" * 64] * 3
    texts += [f"document {i} " * (i % 40) for i in range(300)]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    ids = token_pieces(df, capacity=64, with_ids=True).select("doc_id", "piece", "ids")
    rows = pack_documents(df, capacity=64).join(ids, ["doc_id", "piece"]).collect()
    check(*zip(*[(r["sequence_id"], r["offset"], r["length"]) for r in rows]), 64)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["length"] == 64 or r["piece"] == 0
        assert r["ids_crc32"] == zlib.crc32(bytes(r["ids"])) and len(r["ids"]) == 4 * r["length"]
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    other = tokenizer()
    assert got == {i: other.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert pack_documents(df.union(df), capacity=64).count() == 2 * len(rows)
    assert pack_documents(df.limit(0)).count() == 0


def test_an_earlier_placement_is_replaced(spark):
    pieces = spark.createDataFrame([(i, 10 + i, "old", None) for i in range(5)],
                                   "doc_id long, length long, sequence_id string, offset int")
    placed = pack_pieces(pieces, 64)
    assert placed.columns == ["doc_id", "length", "sequence_id", "offset"]
    rows = placed.collect()
    check(*zip(*[(r["sequence_id"], r["offset"], r["length"]) for r in rows]), 64)
