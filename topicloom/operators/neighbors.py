"""Exact and approximate k-nearest-neighbour search by block pairs.

Rows are cut into blocks. Every (query block, base block) pair that may hold
neighbours becomes one ``cogroup().applyInPandas`` task, which scores the pair
in NumPy and emits only its best k per query row. A final window keeps the best
k over all blocks of a query. A row is copied once per block of the other side,
so there are only as many blocks as parallel work and memory need. No task holds
more than two blocks, so a large (or hot) class is spread over many tasks, and
no all-pairs table is ever written out.

* Sparse cosine (TF-IDF): base blocks are indexed by term; a query touches only
  the postings of its own terms.
* Dense Euclidean within a class: exact distances, self excluded.
* Approximate dense: a class is cut into cells around learned centres and each
  row is compared with the cells nearest to it, as many as a sample of the class
  shows to hold the neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.session import bounded_broadcast, materialize, ship_package

BLOCK_ROWS = 4000
# Blocks of larger tables grow up to this many rows before their number does.
LARGEST_BLOCK = 100_000
BLOCKS = 12
CELL_LIMIT = 4_000_000
# A chunk of scores this large stays in a core's cache.
CACHED_CELLS = 500_000
MAX_CENTRES, SAMPLE_PER_CENTRE = 4096, 40


def _n_blocks(n: int, block_rows: int) -> int:
    """Blocks of ``block_rows`` rows, but no more than ``BLOCKS`` unless they would exceed ``LARGEST_BLOCK``."""
    return max(1, min(math.ceil(n / block_rows), BLOCKS), math.ceil(n / LARGEST_BLOCK))


def _class_blocks(rows: DataFrame, block_rows: int, out: str) -> DataFrame:
    """``_n_blocks`` of every label."""
    counts = rows.groupBy("label").agg(F.count("*").alias("_n"))
    n = F.greatest(F.lit(1), F.least(F.ceil(F.col("_n") / block_rows), F.lit(BLOCKS)), F.ceil(F.col("_n") / LARGEST_BLOCK))
    return bounded_broadcast(counts.select("label", n.cast("int").alias(out)), 100_000, "class blocks")


def _at_least_kth(S: np.ndarray, k: int) -> np.ndarray:
    """A bound per row that its k largest cells reach, close to the k-th of them.

    The k largest maxima of disjoint groups of cells are k different cells of the row.
    """
    width = S.shape[1] // 32
    if width < 2 * k:
        return np.partition(S, -k, axis=1)[:, -k]
    tops = S[:, :32 * width].reshape(len(S), 32, width).max(axis=1)
    return np.partition(tops, -k, axis=1)[:, -k]


def _largest_cells(S: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each row's k largest cells, largest first, ties by column."""
    bound = _at_least_kth(S, k)
    row, col = np.nonzero(S >= bound[:, None])
    value = S[row, col]
    # Of the cells equal to the bound, a row needs its first k at most.
    tie = value == bound[row]
    nth = np.cumsum(tie)
    before = np.append(0, nth)[np.searchsorted(row, row)]
    kept = ~tie | (nth - before <= k)
    row, col, value = row[kept], col[kept], value[kept]
    order = np.lexsort((col, -value, row))
    row, col, value = row[order], col[order], value[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], col[best], value[best]


def _sparse_block_topk(q: pd.DataFrame, b: pd.DataFrame, k: int,
                       exclude_self: bool = False) -> pd.DataFrame:
    """Top-k cosine neighbours of each query row among the base rows."""
    cols = ["qid", "source", "record_id", "label", "sim"]
    if q.empty or b.empty:
        return pd.DataFrame({c: [] for c in cols})
    b = b.sort_values(["source", "record_id"], kind="stable").reset_index(drop=True)
    nb = len(b)
    blens = b["idx"].map(len).to_numpy()
    brow = np.repeat(np.arange(nb), blens)
    bidx = np.concatenate([np.asarray(a, dtype=np.int64) for a in b["idx"]]) if blens.sum() \
        else np.zeros(0, dtype=np.int64)
    bval = np.concatenate([np.asarray(a, dtype=float) for a in b["val"]]) if blens.sum() \
        else np.zeros(0)
    order = np.argsort(bidx, kind="stable")
    bidx, brow, bval = bidx[order], brow[order], bval[order]
    kk = min(k, nb)
    out_q, out_b, out_s = [], [], []
    qids = q["qid"].to_numpy()
    chunk = max(1, CACHED_CELLS // nb)
    for s in range(0, len(q), chunk):
        part = q.iloc[s:s + chunk]
        m = len(part)
        qlens = part["idx"].map(len).to_numpy()
        if qlens.sum() == 0:
            S = np.zeros((m, nb))
        else:
            qrow = np.repeat(np.arange(m), qlens)
            qidx = np.concatenate([np.asarray(a, dtype=np.int64) for a in part["idx"]])
            qval = np.concatenate([np.asarray(a, dtype=float) for a in part["val"]])
            lo = np.searchsorted(bidx, qidx, "left")
            hi = np.searchsorted(bidx, qidx, "right")
            lens = hi - lo
            tot = int(lens.sum())
            if tot:
                rep = np.repeat(np.arange(len(qidx)), lens)
                offs = np.repeat(np.cumsum(lens) - lens, lens)
                pos = lo[rep] + (np.arange(tot) - offs)
                keys = qrow[rep] * nb + brow[pos]
                S = np.bincount(keys, weights=qval[rep] * bval[pos],
                                minlength=m * nb).reshape(m, nb)
            else:
                S = np.zeros((m, nb))
        if exclude_self:
            # The distance of unit vectors falls with their cosine. A row without
            # terms has distance 1 from them, as if the cosine were one half.
            empty_q, empty_b = qlens == 0, blens == 0
            S[:, empty_b] = 0.5
            S[empty_q] = np.where(empty_b, 1.0, 0.5)
            S[qids[s:s + m, None] == b["record_id"].to_numpy()[None, :]] = -np.inf
        at, near, sims = _largest_cells(S, kk)
        keep = np.isfinite(sims)
        out_q.append(qids[s + at[keep]])
        out_b.append(near[keep])
        out_s.append(sims[keep])
    bi = np.concatenate(out_b)
    return pd.DataFrame({"qid": np.concatenate(out_q), "source": b["source"].to_numpy()[bi],
                         "record_id": b["record_id"].to_numpy()[bi],
                         "label": b["label"].to_numpy()[bi], "sim": np.concatenate(out_s)})


def sparse_knn_within_class(rows: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
                            ) -> DataFrame:
    """The k nearest other rows of each row's class by Euclidean distance d.

    ``rows``: (rid long, label, idx, val), L2-normalised or without terms.
    Returns (rid, rank, neighbor_id, sim) with sim = 1 - d^2 / 2, the cosine of
    unit vectors.
    Blocks are cut per class, so a large class spreads over many tasks.
    """
    ship_package(rows.sparkSession)
    r = rows.join(_class_blocks(rows, block_rows, "_nb"), "label")
    blk = F.pmod(F.xxhash64("rid"), F.col("_nb")).cast("int")
    q = (r.withColumn("qb", blk)
         .withColumn("bb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
         .select("label", "qb", "bb", F.col("rid").alias("qid"), "idx", "val"))
    b = (r.select(*[F.col(c).alias(c) for c in r.columns])
         .withColumn("bb", F.pmod(F.xxhash64("rid"), F.col("_nb")).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
         .select("label", "qb", "bb", F.lit("").alias("source"),
                 F.col("rid").alias("record_id"), F.col("label").cast("string").alias("lbl"),
                 "idx", "val"))
    schema = "qid long, source string, record_id long, label string, sim double"

    def fn(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        bdf = bdf.drop(columns=["label"]).rename(columns={"lbl": "label"})
        return _sparse_block_topk(qdf, bdf, k, exclude_self=True)

    cand = (q.groupBy("label", "qb", "bb").cogroup(b.groupBy("label", "qb", "bb"))
            .applyInPandas(fn, schema))
    w = Window.partitionBy("qid").orderBy(F.desc("sim"), "record_id")
    return (cand.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(F.col("qid").alias("rid"), "rank", F.col("record_id").alias("neighbor_id"),
                    "sim"))


def sparse_knn(queries: DataFrame, base: DataFrame, k: int = 5,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top-k cosine neighbours of every query among the base documents.

    ``queries``: (qid, idx, val); ``base``: (source, record_id, label, idx, val),
    vectors L2-normalised. Returns (qid, source, record_id, label, sim, rank);
    ties by source then record_id.
    """
    ship_package(queries.sparkSession)
    nq, nb = queries.count(), base.count()
    Q, B = _n_blocks(nq, block_rows), _n_blocks(nb, block_rows)
    q = (queries.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(Q)).cast("int"))
         .withColumn("bb", F.explode(F.sequence(F.lit(0), F.lit(B - 1)))))
    b = (base.withColumn("bb", F.pmod(F.xxhash64("source", "record_id"), F.lit(B)).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(Q - 1)))))
    schema = "qid long, source string, record_id long, label string, sim double"

    def fn(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        return _sparse_block_topk(qdf, bdf, k)

    cand = (q.select("qb", "bb", "qid", "idx", "val").groupBy("qb", "bb")
            .cogroup(b.select("qb", "bb", "source", "record_id", "label", "idx", "val")
                     .groupBy("qb", "bb"))
            .applyInPandas(fn, schema))
    w = Window.partitionBy("qid").orderBy(F.desc("sim"), "source", "record_id")
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))


def majority_label(neigh: DataFrame, key: str = "qid") -> DataFrame:
    """Most frequent label per query (ties to the smallest label), its count
    and the top similarity."""
    c = neigh.groupBy(key, "label").agg(F.count("*").alias("votes"), F.max("sim").alias("_sim"))
    every = Window.partitionBy(key)
    c = c.withColumn("_r", F.row_number().over(every.orderBy(F.desc("votes"), "label"))).withColumn(
        "top_similarity", F.max("_sim").over(every))
    return c.filter("_r = 1").select(key, F.col("label").alias("prediction"), F.col("votes").cast("int"), "top_similarity")


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of a and b, up to rounding."""
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)


def _dense_block_topk(q: pd.DataFrame, b: pd.DataFrame, k: int) -> pd.DataFrame:
    cols = ["sample_id", "neighbor_id", "distance"]
    if q.empty or b.empty:
        return pd.DataFrame({c: [] for c in cols})
    b = b.sort_values("sample_id", kind="stable").reset_index(drop=True)
    Xb = np.stack([np.asarray(a, dtype=float) for a in b["x"]])
    ib = b["sample_id"].to_numpy()
    Xq = np.stack([np.asarray(a, dtype=float) for a in q["x"]])
    iq = q["sample_id"].to_numpy()
    # Squares of centred rows find the candidates; exact distances then rank them.
    centre = np.where(np.isfinite(Xb), Xb, 0).mean(axis=0)
    Cq, Cb = Xq - centre, Xb - centre
    outs, outn, outd = [], [], []
    step = max(1, CACHED_CELLS // len(ib))
    own, other = (Cq ** 2).sum(axis=1), (Cb ** 2).sum(axis=1)
    # Rounding errs by far less than this share of the squares that are added up.
    slack = 2e-12 * (np.where(np.isfinite(own), own, 0) + np.where(np.isfinite(other), other, 0).max())
    left, right = (np.searchsorted(ib, iq, side) for side in ("left", "right"))
    finite = np.isfinite(own).all() and np.isfinite(other).all()
    # A row's cells fall with the squared distance; its own square is the same in all of them.
    Cq, Cb = np.column_stack((2 * Cq, np.ones(len(Cq)))), np.column_stack((Cb, -other)).T
    for s in range(0, len(iq), step):
        rough = Cq[s:s + step] @ Cb
        if not finite:
            rough[~np.isfinite(rough) | ~np.isfinite(own[s:s + step, None])] = -np.inf
        for i in np.flatnonzero(left[s:s + step] < right[s:s + step]):
            rough[i, left[s + i]:right[s + i]] = -np.inf
        last = _at_least_kth(rough, min(k, len(ib))) - slack[s:s + step]
        at, near = np.nonzero((rough >= last[:, None]) & (rough > -np.inf))
        d = np.sqrt(((Xq[s + at] - Xb[near]) ** 2).sum(axis=1))
        order = np.lexsort((near, d, at))
        at, near, d = at[order], near[order], d[order]
        keep = np.arange(len(at)) - np.searchsorted(at, at) < k
        outs.append(iq[s + at[keep]])
        outn.append(ib[near[keep]])
        outd.append(d[keep])
    return pd.DataFrame({"sample_id": np.concatenate(outs), "neighbor_id": np.concatenate(outn),
                         "distance": np.concatenate(outd)})


def _dense_pairs(rows: DataFrame, q_block, b_blocks, k: int) -> DataFrame:
    """Run the dense top-k over (label, qb, bb) pairs and keep the best k."""
    q = rows.withColumn("qb", q_block).withColumn("bb", F.explode(b_blocks))
    # fresh attribute ids for the base side, which comes from the same rows
    b = rows.select(*[F.col(c).alias(c) for c in rows.columns])
    b = b.withColumn("bb", q_block).withColumn("qb", F.explode(b_blocks))
    return _dense_best(q, b, ["label", "qb", "bb"], k)


def _dense_best(q: DataFrame, b: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Compare query and base rows with equal ``keys`` and keep the best k."""
    ship_package(q.sparkSession)
    schema = "sample_id long, neighbor_id long, distance double"

    def fn(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        return _dense_block_topk(qdf, bdf, k)

    cand = (q.select(*keys, "sample_id", "x").groupBy(*keys)
            .cogroup(b.select(*keys, "sample_id", "x").groupBy(*keys))
            .applyInPandas(fn, schema))
    w = Window.partitionBy("sample_id").orderBy("distance", "neighbor_id")
    return (cand.dropDuplicates(["sample_id", "neighbor_id"])
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("sample_id", "rank", "neighbor_id", "distance"))


def dense_knn_within_class(rows: DataFrame, k: int = 5, block_rows: int = 2000) -> DataFrame:
    """Exact k nearest same-class neighbours by Euclidean distance.

    ``rows``: (sample_id, label, x). Ties by smaller neighbour id; self
    excluded; a class of at most k rows gives all other rows of the class.
    """
    r = rows.join(_class_blocks(rows, block_rows, "_B"), "label")
    qb = F.pmod(F.xxhash64("sample_id"), F.col("_B")).cast("int")
    return _dense_pairs(r, qb, F.sequence(F.lit(0), F.col("_B") - 1), k)


def _fit_cells(x: np.ndarray, n_cells: int, k: int, recall: float, seed: int
               ) -> tuple[np.ndarray, np.ndarray, int]:
    """Centres of cells, sample rows in each, and how many cells to search.

    The neighbours of a row within the sample lie further away than those among
    all rows, so the cells that hold the former suffice for the latter.
    """
    rng = np.random.default_rng(seed)
    centres = rng.permutation(np.unique(x, axis=0))[:n_cells]
    step = max(1, CELL_LIMIT // max(len(x), len(centres)))

    def own_cells() -> np.ndarray:
        return np.concatenate([_squares(x[i:i + step], centres).argmin(axis=1)
                               for i in range(0, len(x), step)])

    for _ in range(6):
        own = own_cells()
        order = np.argsort(own, kind="stable")
        filled, first, sizes = np.unique(own[order], return_index=True, return_counts=True)
        centres[filled] = np.add.reduceat(x[order], first) / sizes[:, None]
    own = own_cells()
    ranks = []
    asked = rng.permutation(len(x))[:500]
    for at in np.split(asked, range(step, len(asked), step)):
        d = _squares(x[at], x)
        d[np.arange(len(at)), at] = np.inf
        near = np.argsort(d, axis=1)[:, :min(k, len(x) - 1)]
        place = _squares(x[at], centres).argsort(axis=1).argsort(axis=1)
        ranks.append(np.take_along_axis(place, own[near], axis=1).ravel())
    probes = int(np.quantile(np.concatenate(ranks), recall, method="higher")) + 1
    return centres, np.bincount(own, minlength=len(centres)), probes


def _nearest_cells(x: np.ndarray, centres: np.ndarray, sizes: np.ndarray, probes: int, k: int
                   ) -> list[np.ndarray]:
    """The cells to search for each row, its own first; together they hold more than k rows."""
    out = []
    step = max(1, CELL_LIMIT // len(centres))
    for s in range(0, len(x), step):
        order = np.argsort(_squares(x[s:s + step], centres), axis=1, kind="stable")
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        out += [o[:max(n, probes)].astype(np.int32) for o, n in zip(order, enough)]
    return out


def dense_knn_approx(rows: DataFrame, dims: int, k: int = 5, chunk_rows: int = 1000,
                     recall: float = 0.97, seed: int = 42) -> DataFrame:
    """Approximate same-class neighbours among the cells nearest to each row.

    A class is cut into cells of about ``chunk_rows`` rows (more if it would take
    over ``MAX_CENTRES``) around k-means centres of a sample. The sample also
    tells how many cells to search to find a share of ``recall`` of the
    neighbours, so large classes and many dimensions get a wider search. A class
    of one cell is searched whole.
    """
    ship_package(rows.sparkSession)
    rows = rows.where(F.col("label").isNotNull()).select("label", "sample_id", "x")
    counts = rows.groupBy("label").agg(F.count("*").alias("_n")).select(
        "label", "_n", F.least(F.lit(MAX_CENTRES), F.ceil(F.col("_n") / chunk_rows)).cast("int").alias("_cells"))
    share = F.pmod(F.xxhash64("sample_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sample = (rows.join(bounded_broadcast(counts.where("_cells > 1"), 100_000, "class cells"), "label")
              .where(share * F.col("_n") < SAMPLE_PER_CENTRE * F.col("_cells")))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part.sort_values("sample_id")["x"])
        centres, sizes, probes = _fit_cells(x, int(part["_cells"].iloc[0]), k, recall, seed)
        return pd.DataFrame({"label": part["label"].iloc[:1], "centres": [centres.ravel()],
                             "sizes": [sizes], "probes": [probes]})

    label = rows.schema["label"].dataType.simpleString()
    fitted = sample.groupBy("label").applyInPandas(
        fit, f"label {label}, centres array<double>, sizes array<long>, probes int").collect()
    cells = rows.sparkSession.sparkContext.broadcast({
        r["label"]: (np.array(r["centres"]).reshape(-1, dims), np.array(r["sizes"]), r["probes"]) for r in fitted})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("label"):
                found = ([np.zeros(1, np.int32)] * len(part) if name not in cells.value
                         else _nearest_cells(np.stack(part["x"]), *cells.value[name], k))
                yield part.assign(cells=found)

    placed = materialize(rows.mapInPandas(
        assign, f"label {label}, sample_id long, x array<double>, cells array<int>"))
    asked = placed.select("label", "sample_id", "x", F.posexplode("cells").alias("nth", "cell"))
    # Crowded cells are cut into blocks on both sides.
    blocks = asked.groupBy("label", "cell").agg(
        F.ceil(F.count("*") / (5 * BLOCK_ROWS)).cast("int").alias("_Q"),
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("nth") == 0) / BLOCK_ROWS)).cast("int").alias("_B"))
    blocks = bounded_broadcast(materialize(blocks), what="cell blocks")
    block = lambda n: F.pmod(F.xxhash64("sample_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    q = asked.join(blocks, ["label", "cell"]).withColumn("qb", block("_Q")).withColumn("bb", every("_B"))
    # fresh attribute ids for the base side, which comes from the same rows
    b = (placed.select(*[F.col(c).alias(c) for c in rows.columns], F.element_at("cells", 1).alias("cell"))
         .join(blocks, ["label", "cell"]).withColumn("bb", block("_B")).withColumn("qb", every("_Q")))
    return _dense_best(q, b, ["label", "cell", "qb", "bb"], k)
