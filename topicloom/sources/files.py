"""File sources and sinks with declared schemas.

Every reader takes an explicit schema: no inference pass over the data, and a
malformed record fails the read (FAILFAST) instead of silently becoming null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_corpus_csv(df: DataFrame, path: str, columns: list[str],
                     encoding: str = "UTF-8") -> str:
    """Headered CSV of the named columns; quotes keep commas, quotes and
    newlines intact; white space is written as is."""
    (df.select(*columns).write.mode("overwrite")
     .option("header", True).option("quoteAll", False).option("escape", '"')
     .option("emptyValue", '""').option("nullValue", "")
     .option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType,
             encoding: str = "UTF-8") -> DataFrame:
    """Headered, quoted, multi-line CSV with a declared schema.

    An unquoted empty field reads as null and a quoted empty field as '',
    the inverse of ``write_corpus_csv``.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("enforceSchema", False).option("nullValue", "\u0000")
            .option("escape", '"').option("encoding", encoding).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_jsonl(df: DataFrame, path: str) -> str:
    """JSON lines, one object per row; nulls written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One record per line with a declared schema; a malformed line fails."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_json_arrays(df: DataFrame, path: str) -> str:
    """Write each partition as one file holding a single JSON array.

    Rows are rendered with ``to_json`` in the JVM; a per-partition map only
    adds the brackets and commas, so every file is one JSON value and no
    partition waits for another.
    """
    import pandas as pd

    from topicloom.session import ship_package
    ship_package(df.sparkSession)
    lines = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                      .alias("value"))

    def wrap(batches):
        first = True
        yield pd.DataFrame({"value": ["["]})
        for b in batches:
            vals = b["value"].tolist()
            out = []
            for v in vals:
                out.append(v if first else "," + v)
                first = False
            if out:
                yield pd.DataFrame({"value": out})
        yield pd.DataFrame({"value": ["]"]})

    lines.mapInPandas(wrap, "value string").write.mode("overwrite").text(path)
    return path


def _json_files(spark: SparkSession, path: str, required: list[str]) -> dict[bool, list[str]]:
    """Files that hold one JSON value (True) and files of JSON lines (False).

    A file is one value if its first line is not a record of its own: an array, or a
    record over several lines. Blank files are left out; a file in which no record
    has a required field is rejected.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.trim(F.regexp_replace("value", r"\s+", " ")).alias("line"),
        # The order of a file's lines: by split, then as they are read.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    has = [F.bool_or(F.array_contains(F.json_object_keys("line"), c)).alias(c) for c in required]
    files = text.where(F.col("line") != "").groupBy("file").agg(
        F.min_by(F.left("line", F.lit(1)), "at").alias("first"),
        F.min_by(F.json_object_keys("line").isNull(), "at").alias("whole"),
        F.max_by(F.right("line", F.lit(1)), "at").alias("last"), *has).collect()
    whole = [r["file"] for r in files if r["whole"]]
    for r in files:
        if r["first"] == "[" and r["last"] != "]":
            raise ValueError(f"{r['file']} starts as a JSON array but goes on behind it")
    fields = {r["file"]: {c for c in required if r[c]} for r in files if not r["whole"]}
    if whole:
        records = F.coalesce(F.from_json("value", F.lit("array<string>")), F.array("value"))
        found = spark.read.text(whole, wholetext=True).select(
            F.col("_metadata.file_path").alias("file"), F.size(records).alias("n"),
            F.array_distinct(F.flatten(F.transform(records, lambda r: F.json_object_keys(r)))).alias("keys")).collect()
        fields |= {r["file"]: set(r["keys"] or ()) for r in found if r["n"] != 0}
    _require(fields, required)
    return {True: whole, False: [r["file"] for r in files if not r["whole"]]}


def _require(fields: dict[str, set[str]], required: list[str]) -> None:
    for file, found in fields.items():
        missing = [c for c in required if c not in found]
        if missing:
            raise ValueError(f"{file} lacks required column(s): {', '.join(missing)}")


def read_articles(spark: SparkSession, path: str, schema: StructType,
                  required: list[str]) -> DataFrame:
    """Read article files by extension: .jsonl, .json or .csv.

    A .json file holds JSON lines, one array of records or one record, and a folder may
    hold all kinds. A malformed record fails the read. Other extensions, and
    files lacking a required column, are rejected with a ValueError naming the
    problem.
    """
    p = path.rstrip("/")
    ext = os.path.splitext(p)[1].lower()
    if ext not in (".jsonl", ".json", ".csv"):
        raise ValueError(f"unsupported file extension {ext or '(none)'!r} for {path}")
    if ext == ".csv":
        _require({path: set(spark.read.option("header", True).csv(p).columns)}, required)
        return read_csv(spark, p, schema)
    out = spark.createDataFrame([], schema)
    for whole, files in _json_files(spark, p, required).items():
        if files:
            if whole and ext == ".jsonl":
                raise ValueError(f"{files[0]} does not hold JSON lines")
            out = out.union(spark.read.schema(schema).option("multiLine", whole)
                            .option("mode", "FAILFAST").json(files))
    return out


def write_word_vectors(df: DataFrame, path: str) -> str:
    """One line per word: the word, then its values, single-space separated.

    Floats are written with Java's shortest round-trip representation, so
    reading the text back gives the same float values.
    """
    line = F.concat_ws(" ", F.col("word"),
                       F.array_join(F.transform("vector", lambda x: x.cast("string")), " "))
    df.select(line.alias("value")).write.mode("overwrite").text(path)
    return path


def read_word_vectors(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Parse word-vector text; a line without exactly ``dim`` values fails."""
    parts = F.split(F.col("value"), " ")
    t = spark.read.text(path).filter(F.length("value") > 0).withColumn("_p", parts)
    # the check is part of the output column, so it cannot be pruned away
    vector = F.when(F.size("_p") == dim + 1,
                    F.slice("_p", 2, dim).cast("array<float>")).otherwise(
        F.raise_error(F.concat(F.lit(f"word-vector line without {dim} values: "),
                               F.substring("value", 1, 80))).cast("array<float>"))
    return t.select(F.element_at("_p", 1).alias("word"), vector.alias("vector"))
