"""What each filter of a corpus removes, alone and after others, in every order.

Documents get numbers, and each part of the corpus keeps, per filter and range of
numbers, the sorted list of the documents that fail. Filters are never applied:
what one removes after others is the difference of its list and the union of
theirs. The lists of a range are merged by galloping, that is by searching each
number of the shorter list from where the last was found, and the sizes of all
ranges are summed. Only 80 pairs of a filter and the filters before it are
merged; the 120 orders of five filters are read off them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.session import materialize, read_table, ship_package

RANGE_BITS = 18


def _bytes(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.int64).tobytes()


def without(numbers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``numbers`` that the sorted ``others`` lack."""
    if not len(others):
        return numbers
    at = np.minimum(np.searchsorted(others, numbers), len(others) - 1)
    return numbers[others[at] != numbers]


def merged(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Union of two sorted lists."""
    long, short = (first, second) if len(first) >= len(second) else (second, first)
    new = without(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def failing_lists(docs: DataFrame, filters: dict[str, Column], part: Column, key: str = "doc_id",
                  text: str = "text", copies: str | None = None, marks: DataFrame | None = None) -> DataFrame:
    """Sorted lists of failing documents per part and range of document numbers; stored.

    ``filters`` maps names to conditions under which a document fails; null counts
    as false. With ``copies``, a filter of that name is added that a document fails
    if a smaller ``key`` has the same text (null as empty) anywhere in the table. Of
    rows that share text and key, one counts as the first; a null key is larger than all.
    ``marks`` has one row per ``key`` and boolean columns, whose documents are listed
    as well. A null part is the empty one. Returns ``part``, ``docs`` (all documents of
    the range) and one binary column per name, with packed 64-bit numbers.
    """
    ship_package(docs.sparkSession)
    marked = [c for c in marks.columns if c != key] if marks else []
    names = [*filters, *marked]
    flag = lambda c, i: F.coalesce(c, F.lit(False)).alias(f"f{i}")
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), F.col(key).alias("key"),
                       F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256).alias("digest"),
                       *[flag(c, i) for i, c in enumerate(filters.values())])
    if marks:
        found = marks.select(F.col(key).alias("marked"), *[flag(F.col(c), len(filters) + i) for i, c in enumerate(marked)])
        rows = rows.join(found, rows["key"] == found["marked"], "left").drop("marked")
        rows = rows.fillna(False, [f"f{len(filters) + i}" for i in range(len(marked))])
    rows = materialize(rows.withColumn("number", F.monotonically_increasing_id()))
    first = rows.limit(0)
    if copies:
        kept = F.min(F.struct(F.col("key").isNull().alias("missing"), "key", "number", "part")).alias("kept")
        first = rows.groupBy("digest").agg(kept).select("kept.part", "kept.number")
    false = [F.lit(False).alias(f"f{i}") for i in range(len(names))]
    places = (rows.select("part", "number", *[f"f{i}" for i in range(len(names))], F.lit(False).alias("first"))
              .unionAll(first.select("part", "number", *false, F.lit(True))))

    def lists(table: pa.Table) -> pa.Table:
        first = table["first"].to_numpy()
        number = table["number"].to_numpy()
        order = np.argsort(number[~first])
        every = number[~first][order]
        columns = {n: every[table[f"f{i}"].to_numpy()[~first][order]] for i, n in enumerate(names)}
        if copies:
            columns[copies] = without(every, np.sort(number[first]))
        return pa.table({"part": table["part"][:1], "docs": pa.array([len(every)], pa.int64()),
                         **{n: pa.array([_bytes(x)], pa.binary()) for n, x in columns.items()}})

    schema = ", ".join(["part string", "docs long", *[f"`{n}` binary" for n in [*names, *([copies] if copies else [])]]])
    return materialize(places.groupBy("part", F.shiftright("number", RANGE_BITS).alias("range"))
                       .applyInArrow(lists, schema))


def removals(lists: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Documents that each filter removes after each set of others, per part.

    Returns ``part``, ``filter``, ``earlier`` (names in order, joined), ``docs`` of the
    part, ``failing``, ``removed`` and, per mark, the removed documents that bear it.
    """
    ship_package(lists.sparkSession)
    columns = ["part", "filter", "earlier", "docs", "failing", "removed", *marks]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            read = {n: np.frombuffer(row[n], np.int64) for n in [*filters, *marks]}
            union = {(): np.zeros(0, np.int64)}
            found = []
            for size in range(len(filters)):
                for earlier in combinations(filters, size):
                    if earlier:
                        union[earlier] = merged(union[earlier[:-1]], read[earlier[-1]])
                    for name in (f for f in filters if f not in earlier):
                        left = without(read[name], union[earlier])
                        found.append((row["part"], name, "".join(earlier), row["docs"], len(read[name]), len(left),
                                      *(len(left) - len(without(left, read[m])) for m in marks)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], columns)

    kinds = ", ".join(f"`{c}` {'string' if c in columns[:3] else 'long'}" for c in columns)
    return (lists.mapInArrow(count, kinds).groupBy("part", "filter", "earlier")
            .agg(*[F.sum(c).alias(c) for c in columns[3:]]))


def audit_orders(lists: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """One row per part, order of the single-letter ``filters`` and step, from their failing lists.

    ``kept`` documents remain after the step, whose filter has ``removed`` some;
    ``redundant`` ones fail it but were gone before; ``unique_fails`` fail no other filter.
    ``shapley`` sums what the filter removes over all orders. Marks count removed documents.
    """
    n = len(filters)
    counts = materialize(removals(lists, filters, marks))
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]),
                          F.length("earlier") + 1)
    whole = counts.groupBy("part", "filter").agg(
        F.sum(weight * F.col("removed")).alias("shapley"),
        F.max(F.when(F.length("earlier") == n - 1, F.col("removed"))).alias("unique_fails"))
    steps = [("".join(order), k + 1, order[k], "".join(sorted(order[:k], key=filters.index)))
             for order in permutations(filters) for k in range(n)]
    steps = lists.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier string")
    rows = counts.join(F.broadcast(steps), ["filter", "earlier"]).join(whole, ["part", "filter"])
    # One group holds the steps of one order in one part.
    orders = rows.groupBy("part", "filter_order").agg(F.sort_array(F.collect_list(F.struct(
        "step", "docs", "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        *marks, "shapley"))).alias("steps"))
    gone = F.aggregate(F.slice("steps", 1, F.col("s.step")), F.lit(0).cast("long"), lambda a, s: a + s["removed"])
    return (orders.select("part", "filter_order", "steps", F.explode("steps").alias("s"))
            .select("part", "filter_order", "s.step", (F.col("s.docs") - gone).alias("kept"),
                    *[f"s.{c}" for c in ("removed", "redundant", "unique_fails", *marks, "shapley")]))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of five quality filters on the documents of each source.

    A: under 200 words; B: under half of the words distinct; C: over 2% capital
    letters; D: holds one of ``#$%&*|``; E: repeats the text of a smaller id.
    """
    labels = (read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]).where("doc_id is not null")
              .groupBy("doc_id").agg((F.max("quality") == 1).alias("good_lost"), (F.max("toxic") == 1).alias("toxic_lost")))
    text = F.coalesce("text", F.lit(""))
    docs = (read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
            .withColumn("words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")))
    words = F.size("words")
    filters = {"A": words < 200, "B": 100 * F.size(F.array_distinct("words")) < 50 * words,
               "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), "D": text.rlike(r"[#$%&*|]")}
    lists = failing_lists(docs, filters, F.col("source"), copies="E", marks=labels)
    return audit_orders(lists, list("ABCDE"), ["good_lost", "toxic_lost"])
