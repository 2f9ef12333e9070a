"""Text normalisation as native column expressions (no Python UDF).

Everything here compiles to Catalyst expressions, so cleaning a corpus stays
inside whole-stage code generation and scales with the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: ASCII controls
# \t \n \v \f \r and \x1c-\x1f, space, next line, no-break space, Ogham space,
# the en/em space block, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space. Written with \x{...}
# escapes so that Java regex and RE2 (DuckDB) read the same class.
WS_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
            r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Vietnamese stop list used by the Vietnamese cleaning mode.
VIETNAMESE_STOP_WORDS = ["và", "của", "là", "có", "trong", "được", "cho",
                         "với", "những", "một"]


# Spark MLlib's default English stop-word list (StopWordsRemover, "english",
# 181 words), in its own order; kept here so cleaning needs no JVM call and
# the result SQL can state the same list.
ENGLISH_STOP_WORDS = [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
    'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
    'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
    'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
    'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by',
    'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before',
    'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over',
    'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why',
    'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no',
    'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will',
    'just', 'don', 'should', 'now', "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", 'cannot', 'could',
    "here's", "how's", "let's", 'ought', "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", 'would'
]


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (181 words)."""
    return list(ENGLISH_STOP_WORDS)


def vietnamese_letters() -> str:
    """Precomposed lower-case Vietnamese letters, built from a rule.

    Vowels a e i o u y and the modified vowels ă â ê ô ơ ư, each bare or
    carrying one of the five tone marks (acute, grave, hook above, tilde, dot
    below), composed to NFC; plus đ. Bare a e i o u y are already in a-z.
    """
    tones = ["́", "̀", "̉", "̃", "̣"]
    plain = "aeiouy"
    modified = "ăâêôơư"
    out = set(modified) | {"đ"}
    for base in plain + modified:
        for t in tones:
            c = unicodedata.normalize("NFC", base + t)
            if len(c) == 1:
                out.add(c)
    return "".join(sorted(out))


def strip_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends; inner text is unchanged."""
    return F.regexp_replace(c, rf"\A{WS_CLASS}+|{WS_CLASS}+\z", "")


def is_blank(c: Column) -> Column:
    """True for null, empty, or white-space-only text."""
    return c.isNull() | c.rlike(rf"\A{WS_CLASS}*\z")


def combine_text(*cols: Column) -> Column:
    """Join text fields with one space; a null field counts as ''."""
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])


def clean_text(c: Column, stop_words: list[str] | None = None,
               alphabet: str = "english") -> Column:
    """Lower-case, keep only letters of ``alphabet``, drop stop words.

    Every character outside the kept letters acts as a separator, so digits,
    punctuation and (in English mode) accented letters split words. Words keep
    their order and repeats and are joined by single spaces; null or a text
    with no remaining word gives ''. ``stop_words`` None means Spark's English
    list; an empty list keeps every word. The stop-word test compiles to a
    hash-set lookup (InSet), not a scan of the list.
    """
    if stop_words is None:
        stop_words = english_stop_words()
    letters = "a-z" if alphabet == "english" else "a-z" + vietnamese_letters()
    words = F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))),
                                 F.lit(f"[{letters}]+"), 0)
    if stop_words:
        stops = sorted(set(stop_words))
        words = F.filter(words, lambda w: ~w.isin(stops))
    return F.array_join(words, " ")


def tokens(cleaned: Column, min_len: int = 2) -> Column:
    """Words of a cleaned text with at least ``min_len`` characters."""
    return F.filter(F.split(cleaned, " "), lambda t: F.length(t) >= min_len)


def ngrams(toks: Column, lo: int = 1, hi: int = 3) -> Column:
    """All runs of n consecutive tokens, n from lo to hi, in text order.

    A text shorter than n has no n-grams of that length (guarded explicitly,
    because ``sequence(1, 0)`` would count downwards).
    """
    parts = []
    prev = toks  # (n-1)-grams, built by zipping the previous list with shifted tokens
    for n in range(1, hi + 1):
        if n > 1:
            head = F.slice(prev, 1, F.greatest(F.size(toks) - (n - 1), F.lit(0)))
            tail = F.slice(toks, n, F.greatest(F.size(toks), F.lit(1)))
            prev = F.when(F.size(toks) >= n, F.zip_with(head, tail, _pair)).otherwise(
                F.array().cast("array<string>"))
        if n >= lo:
            parts.append(prev)
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _pair(a: Column, b: Column) -> Column:
    return F.concat(a, F.lit(" "), b)


def non_ascii_chars(c: Column) -> Column:
    """Distinct characters above U+007F, sorted by code point.

    UTF-8 byte order equals code-point order, which is how Spark sorts strings.
    """
    return F.array_sort(F.array_distinct(
        F.regexp_extract_all(c, F.lit(r"[^\x{00}-\x{7F}]"), 0)))
