from collections import Counter

from pyspark.sql import functions as F

from topicloom.llm.hilbert_shards import hilbert_index, hilbert_shards, shard_documents


def test_curve_visits_every_cell_by_unit_steps(spark):
    for dims, bits in ((2, 3), (3, 2), (1, 4)):
        n = 1 << bits
        cells = spark.range(n ** dims).select(
            *[(F.floor(F.col("id") / n ** i) % n).cast("int").alias(f"c{i}") for i in range(dims)])
        rows = cells.select("*", hilbert_index([F.col(f"c{i}") for i in range(dims)], bits).alias("h"))
        by = {r["h"]: tuple(r[:dims]) for r in rows.collect()}
        assert sorted(by) == list(range(n ** dims))
        assert all(sum(abs(a - b) for a, b in zip(by[i], by[i + 1])) == 1 for i in range(n ** dims - 1))


def test_shards_are_even_gapless_runs_with_odd_rows(spark):
    rows = [(i, "hot" if i % 3 else None, None if i % 7 == 0 else i % 50, "x") for i in range(500)]
    rows += [(7, "hot", 1, "x")] * 3 + [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "id long, source string, n int, shard string")
    out = hilbert_shards(df, "id", ["source", "n"], 8).collect()
    assert len(out) == len(rows)
    counts = Counter(r["shard"] for r in out)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        mine = sorted((r["slot"], r["curve"]) for r in out if r["shard"] == s)
        assert [a for a, _ in mine] == list(range(n))
        assert [c for _, c in mine] == sorted(c for _, c in mine)
    assert hilbert_shards(df.limit(0), "id", ["source", "n"], 8).count() == 0


def test_documents(spark, tiny):
    out = shard_documents(spark, tiny).collect()
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    import zlib
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in out} == {
        k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in docs.items()}
