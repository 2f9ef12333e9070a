"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full sequences, with the rest in
front. The remaining pieces are placed by the sum-of-squares rule: among the
open sequences with room (and a new one) take the one after which the squares
of the counts of open sequences per free length sum to the least. That keeps a
stock of every free length, so that later pieces close sequences exactly. The
few sequences left open at the end are emptied and packed once more by best
fit.

Pieces are packed in groups of bounded size, side by side; a group wastes a
fraction of a percent, so the total stays near the least possible count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from topicloom.llm.textblocks import blocks
from topicloom.llm.tokens import encoder, vocabulary_path
from topicloom.session import materialize, read_table, ship_package

GROUP_PIECES = 200_000
END_ID = 2


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (all between 1 and capacity)."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    free: list[int] = []

    def place(items: np.ndarray, squares: bool) -> list[int]:
        """Fill new sequences with the items, longest first; returns the open ones."""
        by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        count = np.zeros(capacity + 1, np.int64)
        for i in items:
            size = int(lengths[i])
            # Entry g: change of the sum (halved) when the free length g is what remains.
            change = count[:capacity + 1 - size] - count[size:] if squares else np.arange(capacity + 1 - size)
            change = np.where(count[size:] > 0, change, np.iinfo(np.int64).max)
            change[-1] = count[capacity - size] if squares else capacity
            gap = int(change.argmin())
            if gap + size == capacity:
                s = len(free)
                free.append(capacity)
            else:
                s = by_gap[gap + size].pop()
                count[gap + size] -= 1
            sequence[i], offset[i] = s, capacity - free[s]
            free[s] = gap
            if gap:
                by_gap[gap].append(s)
                count[gap] += 1
        return [s for gap in by_gap for s in gap]

    left = place(order, squares=True)
    reopened = np.isin(sequence[order], left)
    place(order[reopened], squares=False)
    return sequence, offset


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 1024,
                 tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokens of every document, closed by an end id, in pieces of at most ``capacity``.

    Returns key, piece (from 0), start, length, ids_crc32 and, if asked for,
    ids (little-endian unsigned 32-bit). Null text is empty: just the end id.
    """
    ship_package(docs.sparkSession)
    path = vocabulary_path(tokenizer_dir)
    end = np.array([END_ID], "<u4").tobytes()
    fields = [(key, pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for block in blocks(batches, text):
            rows = []
            keys, texts = (block.batch.column(i).to_pylist() for i in (0, 1))
            for k, t in zip(keys, texts):
                ids = encode(t or "") + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                bounds = [0, *range(first, total + 1, capacity)]
                for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((k, n, a, b - a, zlib.crc32(part), part)[:len(fields)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ddl = f"`{key}` long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(key).cast("long"), text).mapInArrow(cut, ddl)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` up to ``capacity``.

    Every sequence is filled from offset 0 without gaps. Sequence ids are
    unique but not consecutive. The input must be a stored table, since rows
    are grouped by a seeded draw that must come out alike when repeated. Null
    keys and repeated rows are pieces like any other. A placement that the rows
    already have is replaced.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    whole = pieces.where(F.col("length") == capacity)
    parts = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-parts.count() // GROUP_PIECES))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(group: pa.Table) -> pa.Table:
        number = group["__group"][0].as_py()
        sequence, offset = place_by_squares(group["length"].to_numpy(), capacity)
        # Odd ids are full pieces, even ids packed groups.
        ids = (sequence * groups + number) * 2
        return (group.drop(["__group"]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offset)))

    packed = (parts.withColumn("__group", F.floor(F.rand(1) * groups)).groupBy("__group")
              .applyInArrow(place, schema))
    alone = whole.withColumns({"sequence_id": F.monotonically_increasing_id() * 2 + 1,
                               "offset": F.lit(0).cast("long")})
    return packed.union(alone.select(packed.columns))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, cut and pack documents; see ``token_pieces`` and ``pack_pieces``.

    The plan holds no token ids. To write the sequences, join it with
    ``token_pieces(..., with_ids=True)`` on key and piece.
    """
    return pack_pieces(materialize(token_pieces(docs, capacity=capacity, tokenizer_dir=tokenizer_dir)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
