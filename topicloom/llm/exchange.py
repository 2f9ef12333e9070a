"""Finding keys that occur more than once among all documents.

Tasks compute 64-bit keys of places in their texts (word windows, symbols, byte
strings), drop those that repeat within a block of documents, and send the rest
in packed arrays to buckets by key. A bucket answers with the places whose key
came from elsewhere too, packed by where their documents are gathered. A key
found everywhere is sent once per block, so it does not overload its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.textblocks import Block, blocks, mix
from topicloom.session import materialize

BUCKET_KEYS = 1_500_000
PACKED = "part long, rows binary, places binary"
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def row_id(key: str, text: str) -> Column:
    """Identity of a document's row; only rows equal in key and text share it."""
    return F.xxhash64(key, text)


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def packed_answer(rows: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """Places of documents as one row per part of the documents."""
    part = (rows.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, rows, places = part[order], rows[order], places[order].astype(np.int32)
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    cut = lambda x: pa.array([y.tobytes() for y in np.split(x, heads[1:])] if len(part) else [], pa.binary())
    return pa.table({"part": part[heads], "rows": cut(rows), "places": cut(places)})


def _by_document(part: pa.Table) -> pa.Table:
    rows, places = joined(part["rows"], np.int64), joined(part["places"], np.int32)
    order = np.argsort(rows, kind="stable")
    rows, places = rows[order], places[order]
    heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return pa.table({"row": rows[heads], "places": pa.array(
        [x.tobytes() for x in np.split(places, heads[1:])], pa.binary())})


def gathered(answers: DataFrame) -> DataFrame:
    """One ``row`` with all its ``places`` (packed 32-bit numbers) per document; stored."""
    return materialize(answers.groupBy("part").applyInArrow(_by_document, "row long, places binary"))


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The packed numbers of all rows of a column."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def repeated_places(docs: DataFrame, find: Callable[[Block], Keys], expected_keys: float,
                    text: str = "text") -> DataFrame:
    """Places of each document whose key occurs at another place as well.

    ``find`` gives, for a block, the row, the place and the key of everything to
    compare. ``docs`` needs the columns ``row`` and ``text`` and those that
    ``find`` reads. Documents without such places are absent from the result.
    """
    buckets = max(1, -(-int(expected_keys) // BUCKET_KEYS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            rows = block.batch["row"].to_numpy()
            at, places, keys = find(block)
            _, first, which, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            known = n[which] > 1
            once = np.zeros(len(keys), bool)
            once[first] = True
            packed = []
            for own, what in ((once, "keys"), (known, None)):
                bucket = (mix(keys[own]) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                sent = rows[at[own]][order], places[own].astype(np.int32)[order], keys[own][order]
                for b in np.flatnonzero(np.diff(bounds)):
                    part = [x[bounds[b]:bounds[b + 1]].tobytes() for x in sent]
                    packed.append((b, part[0], part[1], part[2] if what else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in packed], kind) for i, kind in
                 enumerate((pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["bucket", "docs", "places", "keys"])

    def answer(bucket: pa.Table) -> pa.Table:
        asked = bucket.filter(bucket["keys"].is_valid())
        known = bucket.filter(bucket["keys"].is_null())
        keys = joined(asked["keys"], np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] == keys[:-1]
        hit = order[same[1:] | same[:-1]]
        docs = np.concatenate([joined(asked["docs"], np.int64)[hit], joined(known["docs"], np.int64)])
        places = np.concatenate([joined(asked["places"], np.int32)[hit], joined(known["places"], np.int32)])
        return packed_answer(docs, places, buckets)

    return gathered(docs.mapInArrow(send, "bucket int, docs binary, places binary, keys binary")
                    .groupBy("bucket").applyInArrow(answer, PACKED))


def with_places(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Put ``places`` beside each document; null where none were found."""
    return docs.join(found.hint("shuffle_hash"), "row", "left")


def block_places(block: Block, bounds: np.ndarray) -> np.ndarray:
    """All places of a block, counted from its start; ``bounds`` has each document's first."""
    found = [np.frombuffer(x or b"", np.int32) for x in block.batch["places"].to_pylist()]
    return np.concatenate(found) + np.repeat(bounds[:len(found)], [len(x) for x in found])
