"""Text normalisation: worked cases, white space, Vietnamese mode, n-grams."""

from pyspark.sql import functions as F

from topicloom.functions import (
    ENGLISH_STOP_WORDS, VIETNAMESE_STOP_WORDS, clean_text, is_blank, ngrams, non_ascii_chars,
    strip_ws, tokens, vietnamese_letters)


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_clean_text_worked_cases(spark):
    stops = ["the", "of"]
    cases = {"The Rise of 5G-phones!": "rise g phones", "Café déjà": "caf d j",
             "goal GOAL goal": "goal goal goal", "the 2024": "", "": "", None: ""}
    for raw, want in cases.items():
        assert _one(spark, clean_text(F.col("t"), stops), raw) == want


def test_case_does_not_matter(spark):
    text = "Markets Rally As Rates Fall, Says The Central Bank"
    a = _one(spark, clean_text(F.col("t")), text)
    b = _one(spark, clean_text(F.col("t")), text.upper())
    assert a == b and a


def test_stop_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert ENGLISH_STOP_WORDS == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(ENGLISH_STOP_WORDS) == 181


def test_strip_and_blank(spark):
    assert _one(spark, strip_ws(F.col("t")), "　 hi  there \t\n") == "hi  there"
    for v in ["", " ", " 　\r\n", None]:
        assert _one(spark, is_blank(F.col("t")), v) is True
    assert _one(spark, is_blank(F.col("t")), " x ") is False


def test_vietnamese_letters_and_mode(spark):
    letters = vietnamese_letters()
    assert len(letters) == 67
    for c in "ăâêôơưđệữếờ":
        assert c in letters
    text = "Việt Nam và những người BẠN"
    out = _one(spark, clean_text(F.col("t"), VIETNAMESE_STOP_WORDS, "vietnamese"), text)
    assert out == "việt nam người bạn"
    english = "Markets rally, the bank said"
    assert (_one(spark, clean_text(F.col("t"), VIETNAMESE_STOP_WORDS, "vietnamese"), english)
            == _one(spark, clean_text(F.col("t"), VIETNAMESE_STOP_WORDS), english))


def test_ngrams_bridge_and_short_texts(spark):
    schema = "t string"
    expr = ngrams(tokens(F.col("t")), 1, 3)
    assert _one(spark, expr, "aa bb cc", schema) == ["aa", "bb", "cc", "aa bb", "bb cc",
                                                     "aa bb cc"]
    assert _one(spark, expr, "aa x bb", schema) == ["aa", "bb", "aa bb"]
    assert _one(spark, expr, "", schema) == []
    assert _one(spark, ngrams(tokens(F.col("t")), 2, 2), "aa", schema) == []


def test_non_ascii_chars_by_code_point(spark):
    assert _one(spark, non_ascii_chars(F.col("t")), "aé\U0001F600é b ") == [
        " ", "é", "\U0001F600"]
