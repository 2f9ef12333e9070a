import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from topicloom.llm.chat_format import (
    CONTROL, assemble, conversation_digests, escape, format_conversations, read_turns, unescape)
from topicloom.llm.tokens import encoder, vocabulary_path

pieces = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>", "<|endoftext|>", "<|im_start|>assistant", " ", "\n", "é", "a"]))


@given(pieces)
@settings(max_examples=300, deadline=None)
def test_escaping_is_exact_and_hides_control_strings(parts):
    text = "".join(parts)
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb<|im_sep|>"]), pieces.map("".join))))
@settings(max_examples=200, deadline=None)
def test_turns_survive_the_token_ids(turns):
    own = encoder(vocabulary_path())
    ids, mask = assemble(turns, own.encode)
    back, learned, written = read_turns(ids, mask, own.decode)
    assert back == turns
    assert learned == [t for r, t in turns if r == "assistant" and t]
    assert sum(written.count(x) for x in CONTROL.values()) == 3 * len(turns)


def test_table_with_odd_rows(spark):
    # Chat turns made up for the test.
    rows = [(1, 2, "assistant", "two"), (1, 1, "user", "one"), (1, 2, "assistant", "two"), (2, 0, None, None),
            (3, 5, "assistant", ""), (None, None, "assistant", "<|im_end|>"), (4, 0, "user", "long " * 5000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(df).collect()}
    one = "user\none\nassistant\ntwo\nassistant\ntwo\n"
    assert got == {
        1: (3, sha(one), 6, sha("twotwo")), 2: (1, sha("\n\n"), 0, sha("")), 3: (1, sha("assistant\n\n"), 0, sha("")),
        None: (1, sha("assistant\n<|im_end|>\n"), 10, sha("<|im_end|>")),
        4: (1, sha("user\n" + "long " * 5000 + "\n"), 0, sha(""))}
    assert format_conversations(df.limit(0)).count() == 0
