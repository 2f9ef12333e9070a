"""Near-duplicate embeddings through p-stable hashing.

Vectors are scaled to length one and projected on random Gaussian directions;
each projection, shifted and cut into intervals, is one hash value. Eight
values make a bucket key and there are 18 tables of keys. Two vectors with a
cosine of 0.98 share a bucket with a chance of 0.99, closer ones with more.
Vectors that share a bucket are compared exactly, in double precision.

Equal vectors are compared once for all of them. A large bucket is cut into
blocks, and each pair of blocks is a unit of work of bounded size, so a group of
near copies that holds a third of all rows spreads over many tasks. Links are
counted where they are found, in the first table in which the two vectors meet;
only enough of them to keep a group connected leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from topicloom.llm.components import connected_components
from topicloom.llm.textblocks import mix
from topicloom.llm.units import comparison_units
from topicloom.session import materialize, read_table, ship_package

TABLES, VALUES, WIDTH = 18, 8, 1.0
BLOCK = 1500
UNIT_ROWS = 10_000


def bucket_keys(unit: np.ndarray, seed: int = 7) -> np.ndarray:
    """One 64-bit bucket key per table for each row of unit vectors."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], TABLES * VALUES))
    shifts = rng.uniform(0, WIDTH, TABLES * VALUES)
    cells = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
    keys = np.zeros((len(unit), TABLES), np.uint64)
    for i in range(VALUES):
        keys = mix(keys + cells[:, i::VALUES] + np.uint64(i + 1))
    return mix(keys + np.arange(TABLES, dtype=np.uint64)).view(np.int64)


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    x = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.empty((batch.num_rows, TABLES), np.int64)
        sizes = np.asarray(batch["vector"].value_lengths())
        for width in np.unique(sizes):
            rows = np.flatnonzero(sizes == width)
            keys[rows] = bucket_keys(_unit(batch["vector"].take(pa.array(rows)), int(width)))
        flat = pa.array(keys.ravel())
        offsets = pa.array(np.arange(0, keys.size + 1, TABLES, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)],
                                         [*batch.schema.names, "keys"])


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node and a representative of its component, for a symmetric link matrix."""
    low = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, low, len(low)).min(axis=1)
        new = new[new]
        if (new == low).all():
            return np.arange(len(low)), low
        low = new


def _compare(min_cosine: float):
    def compare(unit: pa.Table) -> pa.Table:
        """Link counts and connecting links of one unit of work (many small buckets)."""
        unit = unit.sort_by([("group", "ascending"), ("pair", "ascending")]).combine_chunks()
        read = lambda name: unit[name].to_numpy()
        bucket, pair, side, table = read("group"), read("pair"), read("side"), read("table")
        ids, copies = read("node"), read("copies")
        vectors, keys = (unit[c].combine_chunks() for c in ("vector", "keys"))
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1
        nodes, others, links = [], [], []
        for a, b in zip([0, *cuts], [*cuts, len(bucket)]):
            if b - a < 2:
                continue
            part = vectors.slice(a, b - a)
            x = _unit(part, len(part[0]))
            near = x @ x.T >= min_cosine
            np.fill_diagonal(near, False)
            own = side[a:b]
            if (own != own[0]).any():  # two blocks of a bucket: only links between them
                near &= own[:, None] != own[None, :]
            if not near.any():
                continue
            met = keys.slice(a, b - a).flatten().to_numpy().reshape(b - a, TABLES)
            first = near.copy()
            for t in range(table[a]):
                first &= met[:, t][:, None] != met[:, t][None, :]
            node, low = _spanning(near)
            count = first @ copies[a:b]
            keep = (count > 0) | (node != low)
            nodes.append(ids[a:b][keep])
            others.append(ids[a:b][low[keep]])
            links.append(count[keep])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return pa.table({"a": join(nodes), "b": join(others), "links": join(links).astype(np.int64)})
    return compare


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """Number of near duplicates and component of every vector.

    Only vectors with equal, non-null labels and equal width are compared.
    Returns ``key``, ``n_links``, ``component_id`` (the smallest key reachable
    by links) and ``kept`` (whether it is the vector's own key). Null and zero
    vectors and those with null or non-finite values link with nothing. ``key``
    must be a long integer; rows that repeat one are copies of a vector.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull()
    # Equal vectors form one group, known by its smallest id.
    groups = materialize(rows.where(usable).groupBy("label", "vector")
                         .agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    hashed = groups.select("rep", "copies", "label", "vector")
    schema = StructType([*hashed.schema, StructField("keys", ArrayType(LongType()))])
    hashed = materialize(hashed.mapInArrow(_hash, schema))

    buckets = hashed.select(F.col("rep").alias("node"), "label", F.posexplode("keys").alias("table", "key")).select(
        "node", "table", F.xxhash64("table", "key", "label").alias("group"))
    units = comparison_units(buckets, BLOCK, UNIT_ROWS)
    found = materialize(
        units.join(hashed.select(F.col("rep").alias("node"), "copies", "vector", "keys"), "node")
        .groupBy("unit").applyInArrow(_compare(min_cosine), "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b"))
    groups = (groups.join(links, "rep", "left").join(parts, F.col("rep") == parts["id"], "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    joined = rows.where(usable).join(groups, ["label", "vector"])
    alone = rows.where(~usable).withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id")})
    columns = [F.col("id").alias(key), "n_links", "component_id",
               F.col("id").eqNullSafe(F.col("component_id")).alias("kept")]
    return joined.select(*columns).union(alone.select(*columns))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of one label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
