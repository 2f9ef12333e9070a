"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns a DataFrame, which is stored and read again as the next one's ``docs``.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.contamination import drop_leaked
from topicloom.llm.exchange import row_id
from topicloom.llm.jaccard_join import near_duplicate_groups
from topicloom.llm.line_index import drop_repeated_lines
from topicloom.llm.packing import pack_documents
from topicloom.llm.toxicity import score_toxicity, train_classifier
from topicloom.session import materialize, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    model = train_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, "__score", "__toxic").where("NOT __toxic").select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that at least five of them share, but for one copy."""
    cut = drop_repeated_lines(docs, total="__total", dropped="__dropped")
    n_chars = F.when(F.col("__dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates.

    Rows are told apart by id and text: those equal in both are one document, and
    one of them stays. A document without an id stays only if its group has none with one.
    """
    rows = docs.withColumn("__row", row_id("doc_id", "text"))
    groups = near_duplicate_groups(rows, key="__row").select("__row", F.col("component_id").alias("group")).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = (groups.join(rows.select("doc_id", "__row").distinct(), "__row").groupBy("group").agg(first)
            .select(F.col("first.__row").alias("__row")))
    return rows.join(kept.hint("shuffle_hash"), "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to all documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
