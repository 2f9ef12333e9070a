"""Byte-level BPE encoding of many texts inside a task.

The vocabulary is read from a rank file (one base64 token and its id per line)
in a folder that the caller names; without one, the environment variable
``TOKENIZER_DIR`` names it. No token reaches over the front of a space that
stands beside a word; only a space between other white space (no-break spaces and
line ends too) can be inside one. Texts are cut at the former, and the ids of
each piece are kept, so most words cost one lookup.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
KEPT_PIECES = 200_000
_BEFORE_WHITE = re.compile(r" (?!\S)")
_BESIDE_WORD = re.compile(r"(?<=\S) | (?=\S)")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the rank file in ``folder`` or in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


class TextEncoder(dict):
    """Little-endian unsigned 32-bit ids of texts, as bytes.

    The dictionary holds the ids of pieces that follow a space; it starts anew
    when full, so its memory is bounded.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens=END_OF_TEXT)

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.bpe.encode_ordinary(" " + piece)).tobytes()
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str, special: bool = True) -> bytes:
        """Ids of ``text``; its control strings are one id each if ``special``."""
        if special and any(x in text for x in END_OF_TEXT):
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        pieces = _BESIDE_WORD.split(text) if _BEFORE_WHITE.search(text) else text.split(" ")
        first = array("I", self.bpe.encode_ordinary(pieces[0])).tobytes()
        return first + b"".join(map(self.__getitem__, pieces[1:]))

    def decode(self, ids: bytes) -> str:
        return self.bpe.decode(array("I", ids).tolist())


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    return TextEncoder(path)
