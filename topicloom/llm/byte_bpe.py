"""Byte-level BPE encoding and decoding of whole texts by a rank file.

The split pattern cuts a text into pieces, and each piece is merged on its own.
Over the byte positions of a piece lies a segment tree whose leaves hold the rank
of the pair that starts there, and whose root holds the lowest rank at its
leftmost place. A merge takes the root's pair, then updates three leaves: the
merged pair's, its right neighbour's and its left neighbour's. Trees of one size
are kept in one matrix, so that a step merges once in each of its pieces.

Letters, numbers and white space are told apart as the tiktoken library does:
Python's own modules follow other versions of Unicode.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from topicloom.llm.textblocks import blocks
from topicloom.llm.tokens import vocabulary_path
from topicloom.session import read_table, ship_package

SLICE_CHARS = 1 << 20
TREE_CELLS = 1 << 21
KEPT_TEXTS = 400_000
NO_PAIR = np.iinfo(np.int64).max
_PLACE = (1 << 32) - 1


def _char_class(pattern: str) -> str:
    """Every code point that the tiktoken library matches with ``pattern``, as ranges."""
    matcher = tiktoken.Encoding("class", pat_str=pattern, special_tokens={},
                                mergeable_ranks={bytes([i]): i for i in range(256)})
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    points = np.array([ord(c) for c in bytes(matcher.encode_ordinary(every)).decode()])
    runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
    return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs)


@cache
def _patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """The split pattern, words with the white space before them, and the front of white space."""
    letter, number = map(_char_class, (r"\p{L}", r"\p{N}"))
    # Python also counts four control characters as white space.
    dark, white = r"[\S\x1c-\x1f]", r"[^\S\x1c-\x1f]"
    return (re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?(?:(?![{letter}{number}]){dark})+"
                       f"|{white}+(?!{dark})|{white}+"),
            re.compile(f"{white}*{dark}+|{white}+"), re.compile(f"(?<={dark}){white}"))


def _slices(texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
    """Words of all texts with their text's number, about ``SLICE_CHARS`` characters at a time.

    White space after other text always starts a piece, so texts can be cut there.
    """
    _, word, front = _patterns()
    part, chars = [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = front.search(text, start + SLICE_CHARS)
            end = cut.start() if cut else len(text)
            part.append((i, word.findall(text, start, end)))
            start, chars = end, chars + end - start
            if chars >= SLICE_CHARS:
                yield part
                part, chars = [], 0
    yield part


class Merger:
    """Merges the bytes of pieces by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        pairs.sort()
        self.pairs, self.merged = np.array(pairs or [(-1, -1)], np.int64).T.copy()

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number; ``NO_PAIR`` if it has no rank."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self.merged[at] << 32 | place, NO_PAIR)

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Ids of each piece as packed 32-bit integers, merged in trees as wide as the longest needs."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width, n = 1 << int(lengths.max() - 1).bit_length(), len(pieces)
        # Two more places, so that the ends have neighbours without an id.
        ids = np.full((n, width + 2), -1, np.int64)
        inside = np.arange(width) < lengths[:, None]
        ids[:, 1:-1][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self._leaves(ids[:, 1:-1], ids[:, 2:], np.arange(1, width + 1))
        size = width
        while size > 1:
            size >>= 1
            tree[:, size:2 * size] = tree[:, 2 * size:4 * size].reshape(n, size, 2).min(axis=2)

        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            best = tree[row, 1]
            place = best & _PLACE
            gone = after[row, place]
            right, left = after[row, gone], before[row, place]
            ids[row, place], ids[row, gone] = best >> 32, -1
            after[row, place], before[row, right] = right, place
            leaf = np.stack([gone, place, left])
            value = np.stack([np.full(len(row), NO_PAIR), self._leaves(ids[row, place], ids[row, right], place),
                              self._leaves(ids[row, left], ids[row, place], left)])
            # The first place has no left neighbour: its update repeats its own.
            value[2], leaf[2] = np.where(left > 0, value[2], value[1]), np.where(left > 0, left, place)
            node = leaf + (width - 1)
            tree[row, node] = value
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < NO_PAIR]
        left = ids >= 0
        packed, ends = ids[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class ByteBPE:
    """Encodes and decodes texts; remembers a bounded number of words and pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.merger = Merger(ranks)
        self.token = {rank: token for token, rank in ranks.items()}
        self.known = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn_pieces(self, pieces: set[str]) -> None:
        by_width: dict[int, dict[bytes, str]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.known:
                self.pieces[piece] = self.known[data]
            else:
                by_width.setdefault((len(data) - 1).bit_length(), {})[data] = piece
        for bits, same in by_width.items():
            step = max(1, TREE_CELLS >> bits)
            for part in batched(same, step):
                self.pieces.update(zip(map(same.__getitem__, part), self.merger.merge(part)))

    def _learn_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words, which are remembered for later texts."""
        cut = {word: _patterns()[0].findall(word) for word in words}
        self._learn_pieces({p for p in chain.from_iterable(cut.values()) if p not in self.pieces})
        learned = {word: self.pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
                   for word, pieces in cut.items()}
        for kept in (self.words, self.pieces):
            if len(kept) > KEPT_TEXTS:
                kept.clear()
        self.words.update(learned)
        return learned

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        for part in _slices(texts):
            found = [list(map(self.words.get, words)) for _, words in part]
            new = {w for (_, words), ids in zip(part, found) if None in ids for w, x in zip(words, ids) if x is None}
            learned = self._learn_words(new)
            for (i, words), ids in zip(part, found):
                if None in ids:
                    ids = [learned[w] if x is None else x for w, x in zip(words, ids)]
                out[i].append(b"".join(ids))
        return [b"".join(x) for x in out]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _coder(path: str) -> ByteBPE:
    """One coder per worker process and vocabulary."""
    return ByteBPE(path)


def _with_binary(docs: DataFrame, name: str, convert: Callable[[pa.RecordBatch], list[bytes]],
                 batches_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Add the binary column ``name``, or replace it."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(convert(batch), pa.binary())],
                                             [*kept, name])

    schema = StructType([docs.schema[c] for c in kept] + [StructField(name, BinaryType())])
    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", folder: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of every whole ``text``, packed as little-endian
    unsigned 32-bit integers.

    Special tokens are ordinary text. Null text counts as empty and has no ids; all
    rows are kept, repeated ones too, with their other columns. A column that bears
    the name of ``ids`` is replaced. ``folder`` holds the vocabulary; without it,
    ``TOKENIZER_DIR`` names it.
    """
    path = vocabulary_path(folder)
    return _with_binary(docs, ids, lambda batch: _coder(path).encode(
        [x or "" for x in batch.column(text).to_pylist()]), lambda batches: (b.batch for b in blocks(batches, text)))


def decode_ids(docs: DataFrame, ids: str = "ids", data: str = "data", folder: str | None = None) -> DataFrame:
    """Add ``data``, the UTF-8 bytes that the packed ``ids`` stand for; null ids have none.

    An id outside the vocabulary is an error.
    """
    path = vocabulary_path(folder)
    return _with_binary(docs, data, lambda batch: [
        _coder(path).decode(x or b"") for x in batch.column(ids).to_pylist()], lambda batches: batches)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes, for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    ids = encode_texts(docs).select("doc_id", "ids")
    return decode_ids(ids).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                  F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
