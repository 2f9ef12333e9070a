"""Search for benchmark items inside training documents.

A test item is short and a document may be long, so MinHash signatures of whole
documents would hardly ever agree with an item's. Items are therefore put into
size classes (powers of two of their shingle count), and for each class every
document is covered by overlapping stretches of twice that size: an item that a
document contains lies wholly in one stretch, whose signature then agrees with
the item's in at least one place with a chance above 0.99999. The signature of
an item of up to 16 shingles is the shingles themselves. Every candidate is
verified by the exact share of the item's shingles found in the document.

The items are the query set. They travel to the executors in blocks of bounded
size, and each block passes over all documents once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.textblocks import Block, blocks, mix
from topicloom.session import read_table, ship_package

SHINGLE = 5
FUNCTIONS = 64
SMALL_ITEM = 16
ITEM_BLOCK_BYTES = 8 << 20
_MULTIPLIERS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


class Values:
    """Signature values and the item of each, with a bit map that most misses fail."""

    def __init__(self, values: np.ndarray, items: np.ndarray):
        order = np.argsort(values)
        self.values, self.items = values[order], items[order]
        bits = max(16, (16 * len(values)).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.values & self.mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` that are known, and the item, one entry per match."""
        at = np.flatnonzero(self.seen[values & self.mask])
        first, last = (np.searchsorted(self.values, values[at], side) for side in ("left", "right"))
        n = last - first
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), self.items[np.repeat(first, n) + nth]


@dataclass
class ItemIndex:
    """Shingle sets of a block of items, and their signatures by size class."""

    keys: list
    shingles: list[np.ndarray]
    #: Stretch size to its signature values.
    classes: dict[int, Values]

    @classmethod
    def build(cls, keys: list, texts: list[str | None]) -> ItemIndex:
        sets: list[np.ndarray] = []
        for block in blocks([pa.record_batch({"text": pa.array(texts, pa.string())})]):
            words = block.words(fold_case=True)
            at, shingles = words.windows(SHINGLE)
            sets += [np.unique(x) for x in np.split(shingles, np.searchsorted(at, words.bounds[1:-1]))]
        used = [i for i, x in enumerate(sets) if len(x)]
        sets = [sets[i] for i in used]
        small = [n for n, x in enumerate(sets) if len(x) <= SMALL_ITEM]
        classes = {}
        if small:
            classes[1] = Values(np.concatenate([sets[n] for n in small]),
                                np.repeat(small, [len(sets[n]) for n in small]))
        by_class: dict[int, list[int]] = {}
        for n, x in enumerate(sets):
            if len(x) > SMALL_ITEM:
                by_class.setdefault(1 << (len(x) - 1).bit_length(), []).append(n)
        for size, members in sorted(by_class.items()):
            values = np.array([[(sets[n] * a).min() for a in _MULTIPLIERS] for n in members])
            classes[size] = Values(values.ravel(), np.repeat(members, FUNCTIONS))
        return cls([keys[i] for i in used], sets, classes)

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (document, item) pairs whose signatures agree somewhere."""
        docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        found = []
        if 1 in self.classes:
            at, items = self.classes[1].find(shingles)
            found.append((docs[at], items))
        large = {k: v for k, v in self.classes.items() if k > 1}
        stretches = {}
        size, ends = 1, bounds
        for stretch in large:
            starts, ends = _runs(ends, stretch // size)
            doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            stretches[stretch], size = (starts, doc, np.flatnonzero(doc[:-1] == doc[1:])), stretch
        for multiplier in _MULTIPLIERS if len(shingles) else ():
            lows = shingles * multiplier
            for stretch, values in large.items():
                starts, doc, joined = stretches[stretch]
                lows = np.minimum.reduceat(lows, starts)
                both = lows.copy()
                both[joined] = np.minimum(lows[joined], lows[joined + 1])
                at, items = values.find(both)
                found.append((doc[at], items))
        if not found:
            return np.zeros((0, 2), np.int64)
        return np.unique(np.concatenate([np.stack(x, 1) for x in found]), axis=0)

    def matches(self, block: Block, share: float) -> Iterator[tuple[int, int, float]]:
        """Row in the block, item and containment of each verified pair."""
        words = block.words(fold_case=True)
        at, shingles = words.windows(SHINGLE)
        if not len(at) or not self.keys:
            return
        bounds = np.searchsorted(at, words.bounds)
        known, own = -1, shingles[:0]
        for doc, item in self.candidates(shingles, bounds):
            if doc != known:
                known, own = doc, np.unique(shingles[bounds[doc]:bounds[doc + 1]])
            contained = np.isin(self.shingles[item], own, assume_unique=True).mean()
            if contained >= share:
                yield int(doc), int(item), float(contained)


def _runs(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs of ``size`` values that begin anew in every document, and
    each document's first run."""
    runs = -(-np.diff(bounds) // size)
    ends = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], runs)
    return np.repeat(bounds[:-1], runs) + place * size, ends


def _item_blocks(items: DataFrame, key: str, text: str) -> Iterator[ItemIndex]:
    items = items.select(key, text)
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = -(-size // ITEM_BLOCK_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(text), F.lit(parts)) == part).collect()
        yield ItemIndex.build([r[0] for r in rows], [r[1] for r in rows])


def _over(docs: DataFrame, text: str, index: ItemIndex, schema, share: float,
          rows: Callable[[Block, ItemIndex, list], pa.RecordBatch]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield rows(block, shared.value, list(shared.value.matches(block, share)))

    return docs.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text", share: float = 0.75) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``share``.

    Words ignore the case of A-Z; shingles are five words. Returns ``key``,
    ``item_key`` and ``containment``, one row per pair and per input row that
    repeats. Items with fewer than five words, null or empty ones are no
    evidence and match nothing; so do such documents. Both keys may be null;
    they must be long integers. An empty table on either side gives no rows.
    """
    ship_package(docs.sparkSession)
    schema = f"`{key}` long, `{item_key}` long, containment double"

    def pairs(block: Block, index: ItemIndex, found: list) -> pa.RecordBatch:
        keys = block.batch.column(0).take(pa.array([d for d, _, _ in found], pa.int64()))
        return pa.RecordBatch.from_arrays(
            [keys.cast(pa.int64()), pa.array([index.keys[i] for _, i, _ in found], pa.int64()),
             pa.array([c for _, _, c in found], pa.float64())], [key, item_key, "containment"])

    out = docs.sparkSession.createDataFrame([], schema)
    for index in _item_blocks(items, item_key, text):
        out = out.union(_over(docs.select(key, text), text, index, schema, share, pairs))
    return out


def drop_leaked(docs: DataFrame, items: DataFrame, item_key: str = "item_id",
                text: str = "text", share: float = 0.75) -> DataFrame:
    """The documents, with all their columns, that ``find_leaks`` has nothing on."""
    ship_package(docs.sparkSession)

    def clean(block: Block, index: ItemIndex, found: list) -> pa.RecordBatch:
        keep = np.ones(block.batch.num_rows, bool)
        keep[[d for d, _, _ in found]] = False
        return block.batch.filter(pa.array(keep))

    for index in _item_blocks(items, item_key, text):
        docs = _over(docs, text, index, docs.schema, share, clean)
    return docs


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
