import re

import pyarrow as pa

from topicloom.llm.textblocks import blocks


def test_words_and_windows_follow_the_text():
    texts = ["a b  c", None, "", "é x\tb", " b c ", "a", "a", "b c d b c", "A B"] * 3
    batch = pa.record_batch({"text": pa.array(texts)})
    by_hash, seen = {}, []
    for fold in (False, True):
        for limit in (1, 9, 1 << 20):
            got = []
            for block in blocks([batch], limit=limit):
                words = block.words(fold)
                raw = bytes(block.data)
                for a, b in zip(words.bounds, words.bounds[1:]):
                    got.append([raw[s:e].decode() for s, e in zip(words.start[a:b], words.end[a:b])])
                at, two = words.windows(2)
                for i, h in zip(at, two):
                    pair = tuple(raw[s:e].decode() for s, e in zip(words.start[i:i + 2], words.end[i:i + 2]))
                    pair = tuple(x.lower() for x in pair) if fold else pair
                    assert by_hash.setdefault(int(h), pair) == pair
                    seen.append(pair)
            assert got == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert len(by_hash) == len(set(seen))
