"""Random forests: MLlib training, per-tree votes, node tables.

Trees are grown by MLlib's distributed learner. Each fitted tree is exported
as a node table ``(tree, node, feature, threshold, left, right, p1)`` so that
rows can be scored from parameters alone: a row goes left when
``x[feature] <= threshold``; a leaf holds its share of class 1.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_forest(df: DataFrame, dims: int, trees: int = 10, depth: int = 5, seed: int = 42,
               col: str = "x", label_col: str = "label"):
    """MLlib forest with bootstrap samples and floor(sqrt(d)) features per split."""
    data = df.select(array_to_vector(col).alias("fv"),
                     F.col(label_col).cast("double").alias("lbl"))
    rf = RandomForestClassifier(featuresCol="fv", labelCol="lbl", numTrees=trees,
                                maxDepth=depth, seed=seed, bootstrap=True,
                                featureSubsetStrategy=str(max(1, int(math.sqrt(dims)))))
    return rf.fit(data)


def node_table(spark: SparkSession, model) -> DataFrame:
    """Every node of every tree, read from the fitted JVM model."""
    rows = []
    for t, tree in enumerate(model.trees):
        stack = [(tree._java_obj.rootNode(), 0)]
        counter = [0]
        while stack:
            node, nid = stack.pop()
            if node.getClass().getSimpleName() == "InternalNode":
                left, right = counter[0] + 1, counter[0] + 2
                counter[0] += 2
                split = node.split()
                rows.append((t, nid, int(split.featureIndex()), float(split.threshold()),
                             left, right, None))
                stack.append((node.leftChild(), left))
                stack.append((node.rightChild(), right))
            else:
                stats = list(node.impurityStats().stats())
                total = sum(stats)
                p1 = (stats[1] / total) if len(stats) > 1 and total else 0.0
                rows.append((t, nid, None, None, None, None, float(p1)))
    schema = ("tree int, node int, feature int, threshold double, left int, right int, "
              "p1 double")
    return spark.createDataFrame(rows, schema)


def tree_expression(nodes: list[dict], col: str = "x") -> Column:
    """Nested CASE WHEN of one tree giving its leaf's share of class 1."""
    by_id = {n["node"]: n for n in nodes}

    def build(nid):
        n = by_id[nid]
        if n["left"] is None:
            return F.lit(n["p1"])
        x = F.element_at(F.col(col), n["feature"] + 1)
        return F.when(x <= F.lit(n["threshold"]), build(n["left"])).otherwise(
            build(n["right"]))
    return build(0)


def forest_scores(df: DataFrame, nodes: DataFrame, col: str = "x") -> DataFrame:
    """``votes1`` and ``p_forest`` from a node table (trees as expressions)."""
    by_tree: dict[int, list] = {}
    for r in nodes.collect():
        by_tree.setdefault(r["tree"], []).append(r.asDict())
    exprs = [tree_expression(v, col) for _, v in sorted(by_tree.items())]
    probs = F.array(*exprs)
    out = df.withColumn("_tp", probs)
    return out.select(
        "*",
        F.aggregate(F.col("_tp"), F.lit(0), lambda a, p: a + F.when(p > 0.5, 1).otherwise(0))
        .alias("votes1"),
        (F.aggregate(F.col("_tp"), F.lit(0.0), lambda a, p: a + p) / F.lit(float(len(exprs))))
        .alias("p_forest")).drop("_tp")


def forest_prediction(votes1: Column, p_forest: Column, trees: int) -> Column:
    half = trees / 2
    return (F.when(votes1 > half, 1).when(votes1 < half, 0)
            .otherwise(F.when(p_forest > 0.5, 1).otherwise(0)))
