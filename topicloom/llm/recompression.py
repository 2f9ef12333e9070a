"""Removal of long word sequences that occur more than once, by recompression.

Every text is rewritten in rounds. The first round replaces runs of one word;
each later one joins neighbouring symbols when the left one falls in the left
half of the alphabet and the right one in the right half. Names of runs, pairs
and halves are hashes of content, so all executors agree on them and equal
passages get equal symbols, except near their ends. How much text around a
symbol took part in forming it is carried along; a window that holds all of it
holds that symbol wherever it occurs.

So a window can only repeat if all such symbols in it do. Symbols are counted
over all documents, which leaves few windows, and these are compared by hashes
of their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.exchange import Keys, block_places, repeated_places, row_id, text_bytes, with_places
from topicloom.llm.textblocks import Block, Words, blocks, mix
from topicloom.session import read_table, ship_package

ROUNDS = 6


@dataclass
class Symbols:
    """Names of a block's final symbols and the words that determine each."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    doc: np.ndarray


def rewrite(words: Words, rounds: int = ROUNDS) -> Symbols:
    """Symbols after ``rounds`` rounds; ``low:high`` bounds what formed each.

    Where the edge of a document took part, the bound lies one word beyond it,
    in no window of the document.
    """
    doc, n = words.doc, len(words.hashes)
    low, high = np.arange(n), np.arange(n) + 1
    names = words.hashes
    begin, end = words.bounds[:-1][doc] - 1, words.bounds[1:][doc] + 1

    def around(low, high, doc, begin, end):
        """Bounds of the left neighbour and of the right one."""
        left, right = begin.copy(), end.copy()
        same = doc[1:] == doc[:-1]
        left[1:][same], right[:-1][same] = low[:-1][same], high[1:][same]
        return left, right

    if n:
        left, right = around(low, high, doc, begin, end)
        first = np.ones(n, bool)
        first[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(first)
        size = np.diff(np.append(at, n))
        low, high = left[at], right[at + size - 1]
        names = np.where(size > 1, mix(names[at] + size.astype(np.uint64)), names[at])
        doc, begin, end = doc[at], begin[at], end[at]
    for k in range(rounds):
        if len(names) < 2:
            break
        right_half = (mix(names ^ np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(names), bool)
        joined[:-1] = ~right_half[:-1] & right_half[1:] & (doc[1:] == doc[:-1])
        taken = np.zeros(len(names), bool)
        taken[1:] = joined[:-1]
        left, right = around(low, high, doc, begin, end)
        alone = ~joined & ~taken
        low = np.where(alone & right_half, np.minimum(low, left), low)
        high = np.where(joined | alone & ~right_half, np.maximum(high, right), high)
        at = np.flatnonzero(joined)
        names = names.copy()
        low[at] = np.minimum(low[at], low[at + 1])
        names[at] = mix(mix(names[at] + np.uint64(k + 1)) + names[at + 1])
        keep = ~taken
        names, low, high, doc, begin, end = (x[keep] for x in (names, low, high, doc, begin, end))
    return Symbols(names, low, high, doc)


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(steps)[:n] > 0


def _symbol_keys(size: int):
    def find(block: Block) -> Keys:
        """Symbols that some window of ``size`` words determines."""
        symbols = rewrite(block.words())
        place = np.arange(len(symbols.names)) - np.searchsorted(symbols.doc, symbols.doc)
        sure = symbols.high - symbols.low <= size
        return symbols.doc[sure], place[sure], symbols.names[sure]
    return find


def _window_keys(size: int):
    def find(block: Block) -> Keys:
        """Windows in which every determined symbol occurs elsewhere too."""
        words = block.words()
        symbols = rewrite(words)
        lonely = symbols.high - symbols.low <= size
        lonely[block_places(block, np.searchsorted(symbols.doc, np.arange(len(words.bounds) - 1)))] = False
        # A window from p on holds the symbol if p <= low and high <= p + size.
        first = np.maximum(symbols.high[lonely] - size, 0)
        hopeless = _covered(first, np.maximum(symbols.low[lonely] + 1, first), len(words.hashes))
        at, keys = words.windows(size)
        left = ~hopeless[at]
        at, doc = at[left], words.doc[at[left]]
        return doc, at - words.bounds[doc], keys[left]
    return find


def _keep_words(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words before and removed per document, and the rest joined by single spaces."""
    words = block.words()
    at = block_places(block, words.bounds[:-1])
    keep = ~_covered(at, at + size, len(words.hashes))
    before = np.diff(words.bounds)
    kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.bounds])
    start, doc = words.start[keep], words.doc[keep]
    length = words.end[keep] - start
    # One byte more for the space behind every word but a document's last.
    length[:-1] += doc[1:] == doc[:-1]
    ends = np.cumsum(length)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)
    data = np.append(block.data, np.uint8(32))[source]
    data[(ends - 1)[:-1][doc[1:] == doc[:-1]]] = 32
    offsets = np.concatenate([[0], ends])[np.searchsorted(doc, np.arange(len(before) + 1))]
    text = pa.LargeStringArray.from_buffers(len(before), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return before, before - kept, text.cast(pa.string())


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           window: int = 35) -> DataFrame:
    """Remove all words in any sequence of ``window`` words that occurs twice.

    Both occurrences go, whether in one document or in two; all windows are
    judged on the input. Returns ``key``, ``text`` (the words that stay, with
    single spaces between them), ``n_words`` and ``n_removed``. Null text has
    no words. A row that repeats another is a further document, so all long
    sequences in both repeat. Keys may be null.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).withColumn("row", row_id(key, "text"))
    size = text_bytes(docs, "text")
    symbols = repeated_places(docs, _symbol_keys(window), size / 30)
    windows = repeated_places(with_places(docs, symbols), _window_keys(window), size / 20)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            before, removed, left = _keep_words(block, window)
            yield pa.RecordBatch.from_arrays(
                [block.batch[key], left, pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                [key, "text", "n_words", "n_removed"])

    schema = docs.select(key, "text", F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema
    return with_places(docs, windows).mapInArrow(rest, schema).withColumnRenamed("text", text)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the SHA-256 of what stays, for every document."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
