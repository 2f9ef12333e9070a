"""Sharding along a Hilbert curve over several metadata columns.

Rows that are close in every chosen column end up in the same shard, so a
reader that filters on any of them skips most files. Each column is quantised
to a few levels, the levels are turned into one position on a Hilbert curve,
and the curve is cut into runs with equal row counts.

Only DataFrame functions are used. The curve position is computed once per
occupied cell (at most 4,096 cells), never per row. Global row numbers come
from counts per bucket: a crowded cell is split by a hash of its keys into
buckets that hold about 1/8,192 of all rows, so one value shared by a third of
the table still spreads over thousands of sort groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from topicloom.session import read_table

CELL_BITS = 12
BUCKETS = 8192


def hilbert_index(levels: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by its integer levels.

    The levels are turned into the curve's transposed form by one fold over
    (bit, column) steps that exchange or invert the lower bits, then Gray
    decoded and interleaved. With one column the position is its level.
    """
    n = len(levels)
    first = lambda x: F.element_at(x, 1)
    put = lambda x, i, v: F.transform(x, lambda e, j: F.when(j == i, v).otherwise(e))

    def turn(x: Column, step: Column) -> Column:
        low, bit, i = step["bit"] - 1, step["bit"], step["i"]
        own = F.element_at(x, i + 1)
        swap = first(x).bitwiseXOR(own).bitwiseAND(low)
        swapped = put(put(x, i, own.bitwiseXOR(swap)), F.lit(0), first(x).bitwiseXOR(swap))
        inverted = put(x, F.lit(0), first(x).bitwiseXOR(low))
        return F.when(own.bitwiseAND(bit) != 0, inverted).otherwise(swapped)

    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)]) if bits > 1 else None
    x = F.array(*[c.cast("int") for c in levels])
    if steps is not None:
        x = F.aggregate(steps, x, turn)
    # Gray decoding: a running XOR over the interleaved bits, highest first.
    places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i"))
                       for b in range(bits - 1, -1, -1) for i in range(n)])
    bit_at = lambda p: F.call_function("shiftright", F.element_at(x, p["i"] + 1), p["b"]).bitwiseAND(1)
    start = F.struct(F.lit(0).alias("code"), F.lit(0).alias("last"))

    def append(acc: Column, p: Column) -> Column:
        bit = acc["last"].bitwiseXOR(bit_at(p))
        return F.struct((acc["code"] * 2 + bit).alias("code"), bit.alias("last"))

    code = F.aggregate(places, start, append, lambda acc: acc["code"])
    # Never null, so that joins on it add no null check, which would be made per row.
    return F.coalesce(code, F.lit(0))


def _levels(df: DataFrame, dims: Sequence[str], bits: int) -> list[Column]:
    """Quantise each column to ``2**bits`` levels.

    Numbers are cut at their approximate quantiles, so levels hold similar row
    counts; other types are hashed. Nulls take level 0.
    """
    n = 1 << bits
    numeric = [d for d in dims if isinstance(df.schema[d].dataType, NumericType)]
    cuts = {}
    if numeric:
        shares = [i / n for i in range(1, n)]
        row = df.select(*[F.percentile_approx(F.col(f"`{d}`").cast("double"), shares, 1000)
                          .alias(str(i)) for i, d in enumerate(numeric)]).first()
        cuts = {d: row[i] or [] for i, d in enumerate(numeric)}
    out = []
    for d in dims:
        c = F.col(f"`{d}`")
        if d in cuts:
            level = reduce(lambda a, b: a + b, [(c > F.lit(v)).cast("int") for v in sorted(set(cuts[d]))],
                           F.lit(0))
        else:
            level = F.pmod(F.xxhash64(c.cast("string")), F.lit(n)).cast("int")
        out.append(F.when(c.isNull(), 0).otherwise(level))
    return out


def hilbert_shards(df: DataFrame, key: str, dims: Sequence[str], shards: int) -> DataFrame:
    """Add ``curve`` (int), ``shard`` (int) and ``slot`` (long) to every row.

    Shards are consecutive runs of the curve whose row counts differ by at
    most one; ``slot`` numbers the rows of a shard from 0 without gaps. Rows of
    one cell are ordered by a hash of ``key``, then ``key``; rows that repeat
    a key take any order among themselves. Null keys and null dimensions are
    ordinary values. An empty table gives an empty result. Existing columns
    with the added names are replaced.
    """
    if not dims or len(dims) > CELL_BITS:
        raise ValueError(f"between 1 and {CELL_BITS} dimensions are needed")
    bits = CELL_BITS // len(dims)
    df = df.drop("curve", "shard", "slot")
    names = [f"__level{i}" for i in range(len(dims))]
    levelled = df.withColumns(dict(zip(names, _levels(df, dims, bits))))

    cells = levelled.groupBy(*names).agg(F.count("*").alias("__rows"))
    total = cells.agg(F.sum("__rows")).first()[0] or 0
    per_bucket = max(1, -(-total // BUCKETS))
    # At most 2**CELL_BITS rows by construction.
    cells = F.broadcast(cells.select(
        *names, hilbert_index([F.col(c) for c in names], bits).alias("curve"),
        F.ceil(F.col("__rows") / per_bucket).alias("__split")))
    hashed = F.xxhash64(F.col(f"`{key}`"))
    placed = (levelled.join(cells, names).drop(*names)
              .withColumn("__bucket", F.pmod(hashed, F.col("__split")).cast("int")).drop("__split"))

    # At most 2**CELL_BITS + BUCKETS rows: one per bucket.
    order = Window.orderBy("curve", "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (levelled.select(key, *names).join(cells, names)
              .groupBy("curve", F.pmod(hashed, F.col("__split")).cast("int").alias("__bucket"))
              .agg(F.count("*").alias("__n"))
              .select("curve", "__bucket", F.coalesce(F.sum("__n").over(order), F.lit(0)).alias("__start")))
    within = Window.partitionBy("curve", "__bucket").orderBy(hashed, F.col(f"`{key}`"))
    place = F.col("__start") + F.col("__rank") - 1
    # The first place of shard s is the least p with p * shards >= s * total.
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("__rank", F.row_number().over(within))
            .join(F.broadcast(starts), ["curve", "__bucket"])
            .withColumn("__place", place)
            .withColumn("shard", F.expr(f"(__place * {shards}L) div {max(total, 1)}L").cast("int"))
            .withColumn("slot", F.col("__place") - first)
            .drop("__bucket", "__rank", "__start", "__place"))


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write each shard as its own folder of files, rows in curve order."""
    n = files_per_shard * (sharded.agg(F.max("shard")).first()[0] or 0) + files_per_shard
    (sharded.repartitionByRange(n, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard all documents by language, source, length and id.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, law ('rows'),
    shard, slot and grown_shard (always null under this law).
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source", "n_chars"])
    placed = hilbert_shards(
        docs.select("doc_id", "lang", "source", "n_chars",
                    (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                    F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32")),
        "doc_id", ["lang", "source", "n_chars", "doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
