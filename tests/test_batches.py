"""Batches, the ledger, the limit on successful batches and run metrics."""

import pytest
from pyspark.sql import functions as F

from catload.operators import batches as B
from catload.operators.records import normalize, parse_lines
from catload.sources.lines import with_seq
from tests.helpers import BAD, GOOD, lines_frame


def batched(spark, raws, size, partitions=3):
    lines = with_seq(lines_frame(spark, raws, partitions))
    recs = normalize(parse_lines(lines), keep=("seq", "raw")).select("seq", "raw", "reject_reason")
    return B.assign_batches(recs, size)


def ledger_of(spark, raws, size, failing=(), partitions=3):
    return B.batch_ledger(batched(spark, raws, size, partitions), failing)


def test_short_last_batch_is_kept(spark):
    ledger = ledger_of(spark, [GOOD] * 25, 10)
    assert sorted((r["batch_id"], r["n_raw"]) for r in ledger.collect()) == [(1, 10), (2, 10), (3, 5)]


@pytest.mark.parametrize("size", [0, -4])
def test_size_below_one_acts_as_one(spark, size):
    assert ledger_of(spark, [GOOD] * 3, size).count() == 3


def test_ledger_does_not_depend_on_partitioning(spark):
    raws = [GOOD if i % 3 else BAD for i in range(57)]
    one = sorted(map(tuple, ledger_of(spark, raws, 5, partitions=1).collect()))
    many = sorted(map(tuple, ledger_of(spark, raws, 5, partitions=7).collect()))
    assert one == many


def test_statuses(spark):
    raws = [GOOD] * 10 + [BAD] * 10 + [GOOD] * 10
    got = {r["batch_id"]: (r["n_valid"], r["status"]) for r in ledger_of(spark, raws, 10, failing=[3]).collect()}
    assert got == {1: (10, "ok"), 2: (0, "empty"), 3: (10, "write_failed")}


def test_limit_counts_only_successes(spark):
    raws = [GOOD] * 40 + [BAD] * 10 + [GOOD] * 30
    raws[40:50] = [BAD] * 10
    # batches 1-4 ok, 5 empty, 6-8 ok
    ledger = ledger_of(spark, raws[:80], 10)
    attempted = B.limit_batches(ledger, 5, 8).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in attempted] == [1, 2, 3, 4, 5, 6]
    assert [r["cum_ok"] for r in attempted] == [1, 2, 3, 4, 4, 5]


@pytest.mark.parametrize("limit", [None, 0, -1])
def test_no_limit(spark, limit):
    ledger = ledger_of(spark, [GOOD] * 30, 10)
    assert B.limit_batches(ledger, limit, 3).count() == 3


def test_limit_never_reached(spark):
    ledger = ledger_of(spark, [GOOD] * 30, 10)
    assert B.limit_batches(ledger, 10, 3).count() == 3


def test_running_sums_across_blocks(spark):
    from catload.operators.prefix import running_sums

    df = spark.range(1, 301).withColumnRenamed("id", "k").withColumn("v", F.col("k") % 7)
    out = running_sums(df, "k", {"s": F.col("v")}, key_span=300, block_size=16).orderBy("k").collect()
    total = 0
    for r in out:
        total += r["k"] % 7
        assert r["s"] == total


def test_failed_batch_sample_takes_first_five(spark):
    raws = [BAD] * 12 + [GOOD] * 3
    recs = batched(spark, raws, 6)
    ledger = B.batch_ledger(recs)
    got = sorted((r["batch_id"], r["seq"]) for r in B.failed_batch_sample(recs, ledger, 6).collect())
    assert got == [(1, s) for s in range(5)] + [(2, s) for s in range(6, 11)]
