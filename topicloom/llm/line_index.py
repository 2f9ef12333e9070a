"""Removal of lines that many documents repeat, through a perfect-hash index.

Lines are compared by a 64-bit hash of their normalised form. The hashes that
enough documents hold are indexed by a minimal perfect hash, cut into shards of
bounded size; beside it lie arrays with a fingerprint, the document count and
the document that keeps the line. Documents send their line hashes to the
shards and get the numbers of the lines to drop: line texts are never joined.

A shard that receives many lines (one line may stand in a third of all
documents) is copied to as many tasks as its lines fill.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.exchange import row_id
from topicloom.llm.textblocks import SPACES, mix
from topicloom.session import materialize, read_table, ship_package

SHARD_KEYS = 100_000
PROBE_ROWS = 400_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Each level is a bit array in which the keys that meet no other key set
    their bit; the others go on to the next level. A key's number is the count
    of set bits before its own. Other keys get any number or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.cumsum(x) - x for x in levels]
        counts = [int(x.sum()) for x in levels]
        self.base = np.cumsum([0, *counts])[:-1]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            slots = cls._slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for i, bits in enumerate(self.levels):
            slots = self._slots(keys[left], i, len(bits))
            hit = bits[slots]
            out[left[hit]] = self.base[i] + self.before[i][slots[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> tuple[list[int], bytes]:
        bits = np.concatenate(self.levels) if self.levels else np.zeros(0, bool)
        return [len(x) for x in self.levels], np.packbits(bits).tobytes()

    @classmethod
    def from_bytes(cls, sizes: list[int], data: bytes) -> PerfectHash:
        bits = np.unpackbits(np.frombuffer(data, np.uint8), count=sum(sizes)).astype(bool)
        return cls(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])


INDEX_SCHEMA = ("shard long, sizes array<int>, bits binary, fingerprints binary, "
                "counts binary, keepers binary")


def _build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    hashes = keys["line"].to_numpy(np.int64).view(np.uint64)
    table = PerfectHash.build(hashes)
    order = np.argsort(table.find(hashes))
    sizes, bits = table.to_bytes()
    column = lambda name, kind: keys[name].to_numpy(kind)[order].tobytes()
    return pd.DataFrame({
        "shard": [keys["shard"].iloc[0]], "sizes": [sizes], "bits": [bits],
        "fingerprints": [column("mark", np.int32)], "counts": [column("docs", np.int64)],
        "keepers": [column("keeper", np.int64)]})


def _probe(lines: pa.Table, index: pa.Table) -> pa.Table:
    """Rows of ``lines`` whose line is indexed and kept by another document."""
    if not index.num_rows or not lines.num_rows:
        return lines.slice(0, 0).select(["doc", "row", "place"])
    row = index.slice(0, 1).to_pylist()[0]
    read = lambda name, kind: np.frombuffer(row[name], kind)
    at = PerfectHash.from_bytes(row["sizes"], row["bits"]).find(
        lines["line"].to_numpy().view(np.uint64))
    known = (at >= 0) & (read("fingerprints", np.int32)[at] == lines["mark"].to_numpy())
    drop = known & (read("keepers", np.int64)[at] != lines["doc"].to_numpy())
    return lines.filter(pa.array(drop)).select(["doc", "row", "place"])


def _is_set(words: str, i: Column) -> Column:
    """Whether bit ``i`` is set in an array of 64-bit words; beyond its end none is."""
    word = F.coalesce(F.get(words, F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
    return F.call_function("shiftright", word, i % 64).bitwiseAND(F.lit(1).cast("long")) == 1


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_docs: int = 5, min_chars: int = 40, total: str = "n_lines",
                        dropped: str = "n_dropped") -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, but for one copy.

    Lines are equal when they match after stripping white space at both ends
    and lower-casing A-Z; shorter ones than ``min_chars`` code points always
    stay. The document with the largest ``key`` keeps all its copies. Returns
    the input's rows with ``text`` rewritten and two added columns, ``total``
    (lines before) and ``dropped``. Null text has one empty line and stays null; a
    null ``key`` neither counts as a document nor loses lines; rows that repeat
    a key count as one document, but each loses only lines of its own text.
    ``key`` must be an integer column. Columns that already bear the added
    names are replaced, all others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = F.split(F.col(text), "\n", -1)
    norm = F.translate(F.btrim("raw", F.lit(SPACES.decode())), _UPPER, _LOWER)
    lines = materialize(
        docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), row_id(key, text).alias("row"),
                                                  F.posexplode(parts).alias("place", "raw"))
        .select("doc", "row", "place", norm.alias("norm")).where(F.length("norm") >= min_chars)
        .select("doc", "row", "place", F.xxhash64("norm").alias("line"), F.hash("norm").alias("mark")))

    frequent = materialize(
        lines.groupBy("line", "mark").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs))
    shards = max(1, -(-frequent.count() // SHARD_KEYS))
    shard = F.pmod("line", F.lit(shards)).alias("shard")
    # Two texts with one 64-bit hash would break the index; the first is kept.
    index = (frequent.dropDuplicates(["line"]).select("*", shard)
             .groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA))

    # One row per shard.
    copies = lines.groupBy(shard).agg(F.ceil(F.count("*") / PROBE_ROWS).alias("copies"))
    copies = F.broadcast(materialize(copies))
    routed = (lines.select("*", shard).join(copies, "shard")
              .withColumn("copy", F.pmod(F.xxhash64("doc", "place"), "copies")).drop("copies"))
    copied = (index.join(copies, "shard")
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))))
    drops = (routed.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy"))
             .applyInArrow(_probe, "doc long, row long, place int")
             .distinct().groupBy("doc", "row", F.expr("place div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"), F.count("*").alias("n"))
             .groupBy("doc", "row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("__words"),
                                 F.sum("n").alias("__n")))
    # A bit per line, so that dropping takes one look per line.
    drops = materialize(drops.select(F.col("doc").alias("__doc"), F.col("row").alias("__row"), "__n", F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("__words"))),
        lambda w: F.coalesce(F.element_at("__words", w), F.lit(0).cast("long"))).alias("__drop")))

    out = docs.drop(total, dropped)
    same = (F.col(key) == F.col("__doc")) & (row_id(key, text) == F.col("__row"))
    out = out.join(drops.hint("shuffle_hash"), same, "left")
    left = F.array_join(F.filter(F.split(F.col(text), "\n", -1), lambda x, i: ~_is_set("__drop", i)), "\n")
    return (out.withColumn(total, F.when(F.col(text).isNull(), 1)
                           .otherwise(F.size(F.split(F.col(text), "\n", -1))).cast("long"))
            .withColumn(dropped, F.coalesce(F.when(F.col(text).isNotNull(), F.col("__n")), F.lit(0).cast("long")))
            .withColumn(text, F.when(F.col(dropped) > 0, left).otherwise(F.col(text)))
            .drop("__doc", "__row", "__drop", "__n"))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays, for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"))
