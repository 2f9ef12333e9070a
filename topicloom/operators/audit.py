"""Data audits: class distributions, label conflicts, duplicates, text and
feature health, ingest validation and column profiles.

Every audit is a partial-plus-final aggregate; grouping by a text key is
skew-safe because the per-group state (counts and small label sets) merges
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import clean_text, is_blank, non_ascii_chars, strip_ws
from topicloom.session import bounded_broadcast, materialize


def label_distribution(corpus: DataFrame, label_col: str = "category") -> DataFrame:
    """Rows and share per class, plus the number of classes on every row."""
    all_w = Window.partitionBy()
    c = corpus.groupBy(label_col).agg(F.count("*").alias("rows"))
    return c.select(label_col, "rows",
                    (F.col("rows") / F.sum("rows").over(all_w)).alias("share"),
                    F.count("*").over(all_w).cast("int").alias("classes"))


def top_labels(corpus: DataFrame, k: int = 2, label_col: str = "category") -> DataFrame:
    """The k largest classes with share and cumulative share of all rows."""
    d = label_distribution(corpus, label_col)
    w = Window.orderBy(F.desc("rows"), F.col(label_col))
    ranked = d.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k)
    cw = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.select("rank", label_col, "rows", "share",
                         F.sum("share").over(cw).alias("cumulative_share"))


def text_key(text, lower_first: bool = False):
    """Grouping key of a text: surrounding white space stripped, lower-cased."""
    return strip_ws(F.lower(text)) if lower_first else F.lower(strip_ws(text))


def label_conflicts(posts: DataFrame, text_col: str = "text",
                    label_col: str = "label") -> DataFrame:
    """Texts (ignoring case and surrounding space) with 2+ distinct labels."""
    d = posts.filter(~is_blank(F.col(text_col))).withColumn(
        "text_key", text_key(F.col(text_col)))
    g = d.groupBy("text_key").agg(
        F.array_sort(F.collect_set(label_col)).alias("labels"),
        F.count("*").alias("rows"))
    return g.filter(F.size("labels") >= 2)


def conflicting_rows(posts: DataFrame, id_col: str = "post_id",
                     text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Every row whose text key belongs to a label-conflict group."""
    keys = label_conflicts(posts, text_col, label_col).select("text_key")
    d = posts.filter(~is_blank(F.col(text_col))).withColumn(
        "text_key", text_key(F.col(text_col)))
    return (d.join(bounded_broadcast(keys, 1_000_000, "conflict keys"),
                   "text_key", "left_semi")
            .select(id_col, "text_key", text_col, label_col))


def duplicate_groups(posts: DataFrame, text_col: str = "text",
                     label_col: str = "label") -> DataFrame:
    """Repeated non-blank texts with group size and the labels of all copies."""
    d = posts.filter(~is_blank(F.col(text_col))).withColumn(
        "text_key", text_key(F.col(text_col), lower_first=True))
    g = d.groupBy("text_key").agg(
        F.count("*").alias("size"),
        F.array_sort(F.collect_set(label_col)).alias("labels"),
        F.count_if(F.col(label_col).isNull()).alias("null_labels"))
    return (g.filter(F.col("size") >= 2)
            .withColumn("conflicting", F.size("labels") >= 2))


def text_audit(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts of all, blank, non-ASCII and U+FFFD-containing texts."""
    t = F.col(text_col)
    return posts.agg(
        F.count("*").alias("rows"),
        F.count_if(is_blank(t)).alias("blank"),
        F.count_if(F.coalesce(t.rlike(r"[^\x{00}-\x{7F}]"), F.lit(False))).alias("non_ascii"),
        F.count_if(F.coalesce(F.instr(t, "\ufffd") > 0, F.lit(False))).alias("replacement"))


def non_ascii_rows(posts: DataFrame, id_col: str = "post_id",
                   text_col: str = "text") -> DataFrame:
    """Per text with non-ASCII content, its distinct non-ASCII characters."""
    d = posts.select(id_col, non_ascii_chars(F.col(text_col)).alias("chars"))
    return (d.filter(F.size("chars") > 0)
            .withColumn("n_chars", F.size("chars").cast("int")))


def word_count(cleaned) -> F.Column:
    """White-space token count of a cleaned text; '' has 0 words."""
    return F.when(cleaned == "", F.lit(0)).otherwise(F.size(F.split(cleaned, " ")))


def with_words(corpus: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    return corpus.withColumn("words", word_count(
        clean_text(F.col("text_raw"), stop_words)).cast("long"))


def length_stats(corpus: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Mean and max word count of cleaned text per class, and overall (null)."""
    d = with_words(corpus, stop_words)
    return d.rollup("category").agg(
        F.count("*").alias("rows"),
        F.avg("words").alias("mean_words"),
        F.max("words").alias("max_words"))


def length_histogram(corpus: DataFrame, bins: int = 50,
                     stop_words: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of cleaned word counts; the last bin is closed.

    The bin index is computed with integer arithmetic,
    ``(words - lo) * bins div (hi - lo)``, so a value on an edge always lands
    in the bin that starts there.
    """
    d = materialize(with_words(corpus, stop_words).select("words"))
    spark = corpus.sparkSession
    r = d.agg(F.min("words").alias("lo"), F.max("words").alias("hi")).first()
    if r["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows long")
    lo, hi = int(r["lo"]), int(r["hi"])
    b = d.select(F.lit(0).alias("bin") if hi == lo else F.least(
        F.expr(f"((words - {lo}) * {int(bins)}) div {hi - lo}"), F.lit(bins - 1))
        .cast("int").alias("bin"))
    counts = b.groupBy("bin").agg(F.count("*").alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = F.lit(float(hi - lo)) / F.lit(float(bins))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(float(lo)) + F.col("bin") * width).alias("lower"),
                    (F.lit(float(lo)) + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).alias("rows")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and non-null count per column, in table order, plus all rows."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}")
                   for i, f in enumerate(fields)])
    spec = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', _c{i}"
        for i, f in enumerate(fields))
    return agg.select(F.expr(
        f"stack({len(fields)}, {spec}) as (position, column, type, non_null)"),
        F.col("_rows").alias("rows")).select(
        F.col("position").cast("int"), "column", "type",
        F.col("non_null").cast("long"), "rows")


def feature_health(df: DataFrame, dims: int = 30, col: str = "features") -> DataFrame:
    """NaN, infinite and missing counts per feature position in one pass.

    Position -1 counts rows with any such value; ``healthy`` is true when all
    three counts are zero.
    """
    a = F.col(col)
    inf, ninf = F.lit(float("inf")), F.lit(float("-inf"))
    exprs = []
    for j in range(dims):
        x = F.get(a, j)
        exprs += [F.count_if(F.coalesce(F.isnan(x), F.lit(False))).alias(f"nan{j}"),
                  F.count_if(F.coalesce((x == inf) | (x == ninf), F.lit(False))).alias(f"inf{j}"),
                  F.count_if(x.isNull()).alias(f"null{j}")]
    any_nan = F.coalesce(F.exists(a, lambda x: F.isnan(x)), F.lit(False))
    any_inf = F.coalesce(F.exists(a, lambda x: (x == inf) | (x == ninf)), F.lit(False))
    any_null = (a.isNull() | (F.size(a) < dims)
                | F.coalesce(F.exists(a, lambda x: x.isNull()), F.lit(False)))
    exprs += [F.count_if(any_nan).alias("nan_all"),
              F.count_if(any_inf).alias("inf_all"),
              F.count_if(any_null).alias("null_all")]
    agg = df.agg(*exprs)
    spec = ", ".join([f"-1, nan_all, inf_all, null_all"] +
                     [f"{j}, nan{j}, inf{j}, null{j}" for j in range(dims)])
    out = agg.select(F.expr(f"stack({dims + 1}, {spec}) as (position, nan, inf, null)"))
    return out.select(F.col("position").cast("int"), F.col("nan").cast("long"),
                      F.col("inf").cast("long"), F.col("null").cast("long"),
                      ((F.col("nan") == 0) & (F.col("inf") == 0) & (F.col("null") == 0))
                      .alias("healthy"))


def finite_rows(df: DataFrame, dims: int | None = None, col: str = "features") -> DataFrame:
    """Rows whose feature array holds only finite values (and ``dims`` of them)."""
    a = F.col(col)
    inf, ninf = F.lit(float("inf")), F.lit(float("-inf"))
    ok = a.isNotNull() & F.forall(
        a, lambda x: x.isNotNull() & ~F.isnan(x) & (x != inf) & (x != ninf))
    if dims is not None:
        ok = ok & (F.size(a) == dims)
    return df.filter(ok)


def validity(df: DataFrame, required: list[str]) -> DataFrame:
    """Strip each required field and flag rows whose fields are non-empty."""
    out = df
    for c in required:
        out = out.withColumn(c, strip_ws(F.col(c)))
    ok = F.lit(True)
    for c in required:
        ok = ok & F.coalesce(F.col(c) != "", F.lit(False))
    return out.withColumn("_valid", ok)


def ingest_report(df: DataFrame, required: list[str] = ("headline", "short_description",
                                                         "category")) -> DataFrame:
    """Rows read, dropped as invalid and kept, with the failing field counts."""
    fails = {c: F.coalesce(strip_ws(F.col(c)) == "", F.lit(True)) for c in required}
    bad = F.lit(False)
    for f in fails.values():
        bad = bad | f
    names = {"headline": "no_headline", "short_description": "no_description",
             "category": "no_category"}
    return df.agg(F.count("*").alias("rows_read"),
                  F.count_if(bad).alias("rows_dropped"),
                  F.count_if(~bad).alias("rows_kept"),
                  *[F.count_if(f).alias(names.get(c, f"no_{c}")) for c, f in fails.items()])


def first_valid_rows(df: DataFrame, n: int = 1000, order_col: str = "article_id",
                     required: list[str] = ("headline", "short_description", "category")
                     ) -> DataFrame:
    """The first ``n`` valid rows by ``order_col``, with stripped text."""
    v = validity(df.select(order_col, *required), list(required))
    return v.filter("_valid").drop("_valid").orderBy(order_col).limit(n)


def compare_distributions(before: DataFrame, after: DataFrame,
                          label_col: str = "category") -> DataFrame:
    """Class counts before and after a resampling; an absent side counts 0."""
    b = before.groupBy(label_col).agg(F.count("*").alias("before"))
    a = after.groupBy(label_col).agg(F.count("*").alias("after"))
    j = b.join(a, label_col, "full_outer")
    return j.select(label_col, F.coalesce("before", F.lit(0)).alias("before"),
                    F.coalesce("after", F.lit(0)).alias("after")).withColumn(
        "removed", F.col("before") - F.col("after"))
