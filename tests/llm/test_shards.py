"""Shards: limits, the directory's shape, odd rows."""

import random
from collections import defaultdict

from catload.llm import shards as S
from catload.sources.tables import read_table


def test_only_oversized_buckets_split(spark):
    rng = random.Random(0)
    rows = [(i, "x" * rng.choice((0, 10, 200, 3000))) for i in range(600)] + [(7, "é" * 9000), (7, "y" * 9000), (None, "z"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard")
    got = S.shard_documents(docs, 20_000).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"]) for r in got) == sorted((i or 0, len((t or "").encode())) for i, t in rows)
    sizes, ids = defaultdict(int), defaultdict(set)
    for r in got:
        sizes[r["shard"]] += r["n_bytes"]
        ids[r["shard"]].add(r["doc_id"])
    for r in got:
        assert r["shard_bytes"] == sizes[r["shard"]]
        assert r["fits"] == (sizes[r["shard"]] <= 20_000)
        assert r["fits"] or ids[r["shard"]] == {7}
    for a in sizes:  # no shard lies inside another, and every parent was over the limit
        assert not any(a != b and b.startswith(a) for b in sizes)
        assert a == "" or sum(n for b, n in sizes.items() if b.startswith(a[:-1])) > 20_000


def test_written_shards_and_small_tables(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "doc_id long, text string")
    S.write_shards(docs, scratch_dir, 1000)
    back = spark.read.parquet(scratch_dir)
    assert back.count() == 50 and back.select("shard_bits").distinct().count() >= 5
    assert [r["shard"] for r in S.shard_documents(docs.limit(3)).collect()] == [""] * 3
    assert S.shard_documents(docs.limit(0)).count() == 0


def test_columns_named_like_those_of_the_operator(spark, scratch_dir):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('x', 100) AS text", "'own' AS shard_bits", "1 AS start", "2 AS bits", "3 AS doc")
    S.write_shards(docs, scratch_dir, 1000)
    back = spark.read.parquet(scratch_dir)
    assert back.count() == 40 and back.where("shard_bits = 'own'").isEmpty()
    assert {tuple(r) for r in back.select("start", "bits", "doc").collect()} == {(1, 2, 3)}


def test_every_document_lies_in_its_shard_file(spark, tables, scratch_dir):
    docs = read_table(spark, tables["sf0.01"], "documents")
    want = sorted(map(tuple, docs.selectExpr("doc_id", "coalesce(octet_length(text), 0)").collect()))
    told = S.document_shards(spark, tables["sf0.01"])
    assert told.inputFiles() and all("/shard_bits=b" in f for f in told.inputFiles())
    assert sorted((r["doc_id"], r["n_bytes"]) for r in told.collect()) == want
    S.write_shards(docs, scratch_dir, 100_000)
    got = S.read_shards(spark, scratch_dir, 100_000)
    files = got.inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files}) > 4
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, S.shard_documents(docs, 100_000).collect()))
    assert spark.read.parquet(scratch_dir).select(docs.columns).exceptAll(docs).isEmpty()
