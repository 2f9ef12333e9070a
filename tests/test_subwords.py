"""Subword encoding of texts made up for the test."""

from tokenizers import Tokenizer, models, pre_tokenizers

from topicloom.operators import subwords


def test_texts_are_encoded_a_few_at_a_time(spark, tmp_path):
    tok = Tokenizer(models.WordLevel({"?": 1, "goal": 2, "far": 3}, unk_token="?"))
    tok.pre_tokenizer = pre_tokenizers.Whitespace()
    texts = ["goal far", None, "", "far away goal goal far"] * 100

    class Counted:
        largest = 0

        def encode_batch(self, part, **settings):
            self.largest = max(self.largest, len(part))
            return tok.encode_batch(part, **settings)

    counted = Counted()
    ids, mask = subwords.fixed_rows(counted, subwords.pa.array(texts), 4, 0)
    assert counted.largest <= subwords.ENCODED_TEXTS < len(texts)
    want = [[2, 3, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0], [3, 1, 2, 2]]
    assert ids.tolist() == want * 100
    assert mask.tolist() == [[int(i > 0) for i in row] for row in want] * 100

    tok.save(str(tmp_path / "words.json"))
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = subwords.encode(df, "text", str(tmp_path / "words.json"), 4).orderBy("id").collect()
    assert [r["input_ids"] for r in rows] == want * 100
