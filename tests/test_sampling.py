"""Stratified quotas, bucketed ranks, splits, caps, folds and shuffles."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.functions import hash52
from topicloom.operators import sampling

SIZES = [46979, 27188, 24522, 23208, 19425, 15864, 8271, 7397, 4925, 4307, 3488, 3265, 1823]
TEST = [9396, 5438, 4904, 4642, 3885, 3173, 1654, 1479, 985, 861, 698, 653, 365]


def test_quotas_reproduce_published_supports(spark):
    counts = spark.createDataFrame([(f"c{i:02d}", n) for i, n in enumerate(SIZES)],
                                   "category string, n_c long")
    total = F.ceil(F.sum("n_c").over(Window.partitionBy()) * F.lit(0.2))
    q = {r["category"]: r["quota"] for r in sampling.class_quotas(counts, total).collect()}
    assert [q[f"c{i:02d}"] for i in range(len(SIZES))] == TEST
    assert sum(TEST) == 38133


def _rows(spark, n_hot=300, n_other=60):
    rows = [(i, "hot" if i < n_hot else ("b" if i % 2 else "c")) for i in range(n_hot + n_other)]
    return spark.createDataFrame(rows, "id long, category string")


def test_bucketed_rank_equals_plain_rank(spark, monkeypatch):
    df = _rows(spark)
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 7)
    got = {r["id"]: r["_rank"] for r in
           sampling.rank_within(df, ["category"], ["id"], 42, "cap").collect()}
    w = Window.partitionBy("category").orderBy(hash52(42, "cap", F.col("id")), "id")
    want = {r["id"]: r["rk"] for r in df.select("id", F.row_number().over(w).alias("rk"))
            .collect()}
    assert got == want
    got_global = {r["id"]: r["_rank"] for r in
                  sampling.rank_within(df, [], ["id"], 42, "s").collect()}
    assert sorted(got_global.values()) == list(range(1, df.count() + 1))


def test_split_is_exact_disjoint_and_partition_independent(spark):
    df = _rows(spark)
    a = sampling.stratified_split(df, 0.2, 7, key_cols=["id"])
    b = sampling.stratified_split(df.repartition(5), 0.2, 7, key_cols=["id"])
    ra = {r["id"]: r["split"] for r in a.collect()}
    rb = {r["id"]: r["split"] for r in b.collect()}
    assert ra == rb and len(ra) == df.count()
    test = a.filter("split = 'test'").groupBy("category").count().collect()
    assert sum(r["count"] for r in test) == 72  # ceil(360 * 0.2)


def test_cap_subset_and_sizes(spark):
    df = _rows(spark)
    small = {r["id"] for r in sampling.cap_per_class(df, 10, 3, key_cols=["id"]).collect()}
    large = {r["id"] for r in sampling.cap_per_class(df, 50, 3, key_cols=["id"]).collect()}
    assert small <= large and len(small) == 30
    sizes = {r["category"]: r["count"] for r in
             sampling.cap_per_class(df, 50, 3, key_cols=["id"]).groupBy("category").count()
             .collect()}
    assert sizes == {"hot": 50, "b": 30, "c": 30}


def test_folds_balanced_and_shuffle_positions(spark):
    df = _rows(spark)
    f = sampling.stratified_folds(df, 3, 1, key_cols=["id"])
    per = f.groupBy("category", "fold").count().collect()
    by = {}
    for r in per:
        by.setdefault(r["category"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by.values())
    pos = [r["position"] for r in sampling.shuffle_rows(df, 9, key_cols=["id"]).collect()]
    assert sorted(pos) == list(range(df.count()))


def test_sample_exact_size(spark):
    df = _rows(spark)
    assert sampling.sample_rows(df, 17, 5, ("id",)).count() == 17
    assert sampling.sample_rows(df, 10_000, 5, ("id",)).count() == df.count()
