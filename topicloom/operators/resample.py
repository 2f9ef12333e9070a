"""SMOTE oversampling (Chawla et al., 2002) as a Spark job.

Every class is raised to the majority count. The deficit of a class is dealt
round-robin over its rows in seeded-hash order, so each base row produces its
share of synthetic rows locally (``explode(sequence)``) - a hot class spreads
over all its rows rather than one task. Each synthetic row picks one of the
base row's k nearest same-class neighbours and a uniform ``u`` from seeded
hashes, and interpolates ``b + u (m - b)`` elementwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import hash52, uniform
from topicloom.operators.neighbors import dense_knn_within_class
from topicloom.operators.sampling import rank_within
from topicloom.session import bounded_broadcast


def smote(rows: DataFrame, k: int = 5, seed: int = 42,
          neighbors: DataFrame | None = None) -> DataFrame:
    """``rows``: (sample_id, label, x). Returns originals (synthetic false)
    and synthetic rows (sample_id null) with base_id, neighbor_id, u, x."""
    counts = rows.groupBy("label").agg(F.count("*").alias("n_c"))
    counts = counts.withColumn("_max", F.max("n_c").over(Window.partitionBy()))
    counts = counts.withColumn("_def", F.col("_max") - F.col("n_c"))
    r = rows.join(bounded_broadcast(counts, 1_000_000, "class counts"), "label")
    r = rank_within(r, ["label"], ["sample_id"], seed, "smote-base")
    # rank r (1-based) produces floor(D / n) + (r <= D mod n) rows
    g = (F.floor(F.col("_def") / F.col("n_c")) +
         F.when(F.col("_rank") <= F.pmod(F.col("_def"), F.col("n_c")), 1).otherwise(0))
    base = r.filter(F.col("_def") > 0).withColumn("_g", g.cast("int")).filter("_g > 0")
    syn = base.select("sample_id", "label", "x", "n_c",
                      F.explode(F.sequence(F.lit(0), F.col("_g") - 1)).alias("_s"))
    nn = F.least(F.lit(k), F.col("n_c") - 1)
    syn = syn.withColumn(
        "_j", F.when(nn > 0, F.pmod(hash52(seed, "smote-neighbor", F.col("sample_id"),
                                           F.col("_s")), nn) + 1).cast("int")
    ).withColumn("u", F.when(nn > 0, uniform(seed, "smote-u", F.col("sample_id"), F.col("_s")))
                 .otherwise(F.lit(0.0)))
    if neighbors is None:
        # The largest class gets no synthetic rows and needs no neighbours.
        neighbors = dense_knn_within_class(r.filter("_def > 0").select(*rows.columns), k)
    nb = neighbors.select(F.col("sample_id").alias("_b"), F.col("rank").alias("_j"),
                          "neighbor_id")
    syn = syn.join(nb, (syn["sample_id"] == nb["_b"]) & (syn["_j"] == nb["_j"]), "left") \
        .drop("_b", nb["_j"])
    feats = rows.select(F.col("sample_id").alias("neighbor_id"), F.col("x").alias("_mx"))
    syn = syn.join(feats, "neighbor_id", "left")
    interp = F.when(F.col("_mx").isNull(), F.col("x")).otherwise(
        F.zip_with("x", "_mx", lambda a, m: a + F.col("u") * (m - a)))
    synthetic = syn.select(
        F.lit(None).cast("long").alias("sample_id"), F.col("sample_id").alias("base_id"),
        F.coalesce("neighbor_id", F.col("sample_id")).alias("neighbor_id"), "u",
        interp.alias("x"), "label", F.lit(True).alias("synthetic"))
    originals = rows.select("sample_id", F.lit(None).cast("long").alias("base_id"),
                            F.lit(None).cast("long").alias("neighbor_id"),
                            F.lit(None).cast("double").alias("u"), "x", "label",
                            F.lit(False).alias("synthetic"))
    return originals.unionByName(synthetic)


def smote_sparse(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """SMOTE on L2-normalised sparse rows (rid, label, idx, val).

    Neighbours come from the within-class search, nearest first; interpolation ``(1 - u) b + u m`` runs on the union of
    both rows' terms. Returns originals and synthetic rows with the same
    columns plus ``synthetic``.
    """
    from topicloom.operators.neighbors import sparse_knn_within_class

    counts = rows.groupBy("label").agg(F.count("*").alias("n_c"))
    counts = counts.withColumn("_max", F.max("n_c").over(Window.partitionBy()))
    counts = counts.withColumn("_def", F.col("_max") - F.col("n_c"))
    r = rows.join(bounded_broadcast(counts, 1_000_000, "class counts"), "label")
    r = rank_within(r, ["label"], ["rid"], seed, "smote-base")
    g = (F.floor(F.col("_def") / F.col("n_c")) +
         F.when(F.col("_rank") <= F.pmod(F.col("_def"), F.col("n_c")), 1).otherwise(0))
    base = r.filter(F.col("_def") > 0).withColumn("_g", g.cast("int")).filter("_g > 0")
    syn = base.select("rid", "label", "idx", "val", "n_c",
                      F.explode(F.sequence(F.lit(0), F.col("_g") - 1)).alias("_s"))
    nn = F.least(F.lit(k), F.col("n_c") - 1)
    syn = syn.withColumn(
        "_j", F.when(nn > 0, F.pmod(hash52(seed, "smote-neighbor", F.col("rid"), F.col("_s")),
                                    nn) + 1).cast("int")
    ).withColumn("u", F.when(nn > 0, uniform(seed, "smote-u", F.col("rid"), F.col("_s")))
                 .otherwise(F.lit(0.0)))
    # The largest class gets no synthetic rows and needs no neighbours.
    needy = r.filter("_def > 0").select("rid", "label", "idx", "val")
    neigh = sparse_knn_within_class(needy, k).select(
        F.col("rid").alias("_b"), F.col("rank").alias("_jn"), "neighbor_id")
    syn = syn.join(neigh, (syn["rid"] == neigh["_b"]) & (syn["_j"] == neigh["_jn"]), "left") \
        .drop("_b", "_jn")
    other = rows.select(F.col("rid").alias("neighbor_id"), F.col("idx").alias("_mi"),
                        F.col("val").alias("_mv"))
    syn = syn.join(other, "neighbor_id", "left")
    mb = F.map_from_arrays("idx", "val")
    mm = F.map_from_arrays(F.coalesce("_mi", F.array().cast("array<int>")),
                           F.coalesce("_mv", F.array().cast("array<double>")))
    mix = F.map_zip_with(mb, mm, lambda key, x, y: (F.lit(1.0) - F.col("u")) *
                         F.coalesce(x, F.lit(0.0)) + F.col("u") * F.coalesce(y, F.lit(0.0)))
    ent = F.array_sort(F.map_entries(mix))
    synthetic = syn.select(F.lit(None).cast("long").alias("rid"), "label",
                           ent["key"].alias("idx"), ent["value"].alias("val"),
                           F.lit(True).alias("synthetic"))
    return rows.select("rid", "label", "idx", "val", F.lit(False).alias("synthetic")) \
        .unionByName(synthetic)
