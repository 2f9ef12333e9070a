"""Groups of documents that share most of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Documents with equal sets are one node.

*Candidates.* Linked sets almost surely share one of their 12 smallest shingle
hashes: a pair at exactly 0.75 is missed with a chance of 0.25 to the 12th, and
sets of up to 12 shingles never. Among documents that share such a hash,
shingles are counted in 512 hash groups, and the counts summed to 64 dimensions
form an R-tree. The summed minima of two vectors, or of a vector and a box's
upper corner, bound the overlap, so whole boxes fall away; the 512 counts then
separate long documents. What stays connected are coarse groups that contain
every link.

*Verification.* Only the coarse groups' shingle sets are shuffled, and overlaps are
counted exactly. A group whose sets take more memory than a task should hold is
cut into blocks by their bytes, and each two blocks are compared in a task. A search from linked document to linked document
compares each newly reached one only with those not reached yet, so thousands of
near copies take about as many comparisons, not their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.components import connected_components
from topicloom.llm.textblocks import Block, blocks, mix
from topicloom.llm.units import comparison_units
from topicloom.session import materialize, read_table, ship_package

SHINGLE, SMALLEST, GROUPS, FOLD, LEAF = 5, 12, 512, 8, 32
BLOCK, UNIT_ROWS, UNIT_BYTES = 4000, 20_000, 16 << 20
SET_BYTES = 200  # what a set takes in memory besides its hashes


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document."""
    words = block.words(fold_case=True)
    at, hashes = words.windows(SHINGLE)
    sets = [np.unique(x) for x in np.split(hashes, np.searchsorted(at, words.bounds[1:-1]))]
    for i in np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < SHINGLE)):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        value = np.zeros(1, np.uint64)
        for n, word in enumerate(own):
            value = mix(value + word + np.uint64(n + len(own)))
        sets[i] = value
    return sets


def set_id(shingles: np.ndarray) -> int:
    """64-bit identity of a set."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def overlap_needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of sets of sizes a and b at which they link."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """R-tree of one level over count vectors, packed by size and counts."""

    def __init__(self, fine: np.ndarray, percent: int):
        counts = fine.reshape(len(fine), -1, FOLD).sum(2)
        self.fine, self.counts, self.sizes, self.percent = fine, counts, counts.sum(1), percent
        spread = counts[:, np.argsort(-counts.var(0))[:2]]
        self.order = np.lexsort((spread[:, 1], spread[:, 0] // 4, np.log2(self.sizes + 1) * 4 // 1))
        starts = np.arange(0, len(counts), LEAF)
        self.corner = np.maximum.reduceat(counts[self.order], starts)
        self.least = np.minimum.reduceat(self.sizes[self.order], starts)

    def near(self, i: int, alive: np.ndarray) -> np.ndarray:
        """Living points whose overlap with point i may suffice."""
        bound = np.minimum(self.corner, self.counts[i]).sum(1)
        leaves = np.flatnonzero(bound >= overlap_needed(self.sizes[i], self.least, self.percent))
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = self.order[at[at < len(self.order)]]
        at = at[alive[at]]
        for counts in (self.counts, self.fine):
            bound = np.minimum(counts[at], counts[i]).sum(1)
            at = at[bound >= overlap_needed(self.sizes[i], self.sizes[at], self.percent)]
        return at


def reach(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each node's connected group; ``near`` gives links to living nodes."""
    root, alive = np.arange(n), np.ones(n, bool)
    for start in range(n):
        if not alive[start]:
            continue
        alive[start] = False
        queue = [start]
        while queue:
            found = near(queue.pop(), alive)
            alive[found] = False
            root[found] = start
            queue.extend(found.tolist())
    return root


def _each_group(unit: pa.Table) -> Iterator[pa.Table]:
    unit = unit.sort_by([("group", "ascending"), ("pair", "ascending")]).combine_chunks()
    group, pair = unit["group"].to_numpy(), unit["pair"].to_numpy()
    cuts = np.flatnonzero((group[1:] != group[:-1]) | (pair[1:] != pair[:-1])) + 1
    for a, b in zip([0, *cuts], [*cuts, len(group)]):
        if b - a > 1:
            yield unit.slice(a, b - a)


def _edges(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """A link from every node to the first of its group."""
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*parts) if parts else ((), ())))
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _coarse(percent: int):
    def run(unit: pa.Table) -> pa.Table:
        out = []
        for part in _each_group(unit):
            nodes = part["node"].to_numpy()
            counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.int32).reshape(-1, GROUPS)
            out.append((nodes, nodes[reach(len(nodes), CountTree(counts, percent).near)]))
        return _edges(out)
    return run


def _verify(percent: int):
    def run(unit: pa.Table) -> pa.Table:
        out = []
        for part in _each_group(unit):
            nodes = part["node"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            seen = np.zeros(len(values), bool)

            def near(i: int, alive: np.ndarray) -> np.ndarray:
                fits = alive & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
                at = np.flatnonzero(fits)
                if not len(at):
                    return at
                own = codes[bounds[i]:bounds[i + 1]]
                seen[own] = True
                if len(at) * 2 > len(sets):
                    overlap = np.add.reduceat(seen[codes], bounds[:-1], dtype=np.int64)[at]
                else:
                    overlap = np.array([np.count_nonzero(seen[codes[bounds[j]:bounds[j + 1]]]) for j in at])
                seen[own] = False
                return at[100 * overlap >= percent * (sizes[at] + sizes[i] - overlap)]

            out.append((nodes, nodes[reach(len(nodes), near)]))
        return _edges(out)
    return run


def _summaries(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Set size, identity, smallest hashes and count vector of every document."""
        for block in blocks(batches, text):
            sets = shingle_sets(block)
            groups = [np.bincount((x >> np.uint64(8)).astype(np.int64) % GROUPS, minlength=GROUPS) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [block.batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([set_id(x) for x in sets], pa.int64()),
                 pa.array([x[:SMALLEST].view(np.int64) for x in sets], pa.list_(pa.int64())),
                 pa.array([x.astype(np.int32).tobytes() for x in groups], pa.binary())],
                ["doc", "n_shingles", "node", "smallest", "counts"])
    return run


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(block)
        rows = pa.RecordBatch.from_arrays(
            [block.batch["node"], block.batch["group"], pa.array([x.tobytes() for x in sets], pa.binary())],
            ["node", "group", "shingles"])
        # Another text under the same key is another node.
        own = [set_id(x) == node for x, node in zip(sets, block.batch["node"].to_pylist())]
        yield rows.filter(pa.array(own, pa.bool_()))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = 75) -> DataFrame:
    """Shingle count and component of every document.

    Words ignore the case of A-Z. A text of one to four words has one shingle,
    the whole. Returns ``key``, ``n_shingles`` and ``component_id``, the
    smallest key reachable by links. Null texts and those without words link
    with nothing. ``key`` must be a long integer; a null one takes part and can
    only be a component's id if no other key is in it.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    summary = materialize(docs.mapInArrow(
        _summaries("text"), "doc long, n_shingles long, node long, smallest array<long>, counts binary"))
    filled = summary.where("n_shingles > 0")
    # One row stands for all documents with the same set.
    nodes = materialize(filled.groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("smallest").alias("smallest"), F.first("counts").alias("counts")))

    members = nodes.select("node", F.explode("smallest").alias("group"))
    units = comparison_units(members, BLOCK, UNIT_ROWS)
    coarse = (units.join(nodes.select("node", "counts"), "node").groupBy("unit")
              .applyInArrow(_coarse(percent), "a long, b long"))
    coarse = materialize(connected_components(coarse).select(F.col("id").alias("node"), F.col("component").alias("group")))

    # The text of one document per node of a coarse group.
    chosen = nodes.select("node", "doc").join(coarse, "node")
    texts = docs.join(chosen.hint("shuffle_hash"), docs["doc"].eqNullSafe(chosen["doc"])).select("node", "group", "text")
    sets = materialize(texts.mapInArrow(_node_sets, "node long, group long, shingles binary"))
    sized = sets.select("group", "node", F.octet_length("shingles").alias("bytes"))
    units = comparison_units(sized, UNIT_BYTES, UNIT_BYTES, F.col("bytes").cast("long") + SET_BYTES).drop("bytes")
    links = (units.join(sets.drop("group"), "node").groupBy("unit")
             .applyInArrow(_verify(percent), "a long, b long"))
    found = materialize(connected_components(links))

    of_node = summary.join(found.hint("shuffle_hash"), summary["node"] == found["id"], "left").select(
        "doc", "n_shingles", F.coalesce("component", "node").alias("component"))
    of_node = of_node.where("n_shingles > 0")
    lowest = of_node.groupBy("component").agg(F.min("doc").alias("component_id"))
    return (of_node.join(lowest, "component").select(F.col("doc").alias(key), "n_shingles", "component_id")
            .union(summary.where("n_shingles = 0").select("doc", "n_shingles", "doc")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
