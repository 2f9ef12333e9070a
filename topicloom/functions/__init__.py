"""Column expressions shared by the operators; all run inside the JVM."""

from topicloom.functions.text import (
    ENGLISH_STOP_WORDS, WS_CLASS, clean_text, combine_text, english_stop_words, is_blank, ngrams,
    non_ascii_chars, strip_ws, tokens, vietnamese_letters, VIETNAMESE_STOP_WORDS,
)
from topicloom.functions.hashing import hash52, uniform
from topicloom.functions.probs import (
    argmax_index, normalize_probs, sigmoid, softmax, array_sum,
)
