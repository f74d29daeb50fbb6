"""Batches of consecutive raw records, their ledger and the run's limit.

A batch is ``batch_size`` consecutive records in source order, so batch ids
follow from ``seq`` by arithmetic and need no shuffle. The ledger has one row
per batch and is the only table the run-level metrics read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catload.operators.prefix import running_sums

DEFAULT_BATCH_SIZE = 10000
SAMPLE_SIZE = 5


def effective_batch_size(batch_size: int | None) -> int:
    """The size a run uses: the default when unset, 1 when below 1."""
    if batch_size is None:
        return DEFAULT_BATCH_SIZE
    return max(1, int(batch_size))


def effective_limit(max_batches: int | None) -> int | None:
    """NULL or a value below 1 means no limit."""
    if max_batches is None or max_batches < 1:
        return None
    return int(max_batches)


def batch_id(seq: Column, batch_size: int) -> Column:
    return (F.floor(seq / F.lit(effective_batch_size(batch_size))) + 1).cast("bigint")


def assign_batches(records: DataFrame, batch_size: int | None) -> DataFrame:
    """Add batch_id = floor(seq / batch_size) + 1."""
    return records.withColumn("batch_id", batch_id(F.col("seq"), effective_batch_size(batch_size)))


def batch_ledger(batched: DataFrame, failing_batches: Iterable[int] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per batch: batch_id, n_raw, n_valid, status, led by the columns
    ``within`` when each of their values has batches of its own.

    ``batched`` holds one row per record with batch_id and reject_reason.
    A batch is 'empty' without a valid record, 'write_failed' when its write
    is in ``failing_batches``, else 'ok'.
    """
    failing = sorted({int(b) for b in failing_batches})
    counts = batched.groupBy(*within, "batch_id").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(F.col("reject_reason").isNull()).alias("n_valid")
    )
    status = (
        F.when(F.col("n_valid") == 0, "empty")
        .when(F.col("batch_id").isin(failing) if failing else F.lit(False), "write_failed")
        .otherwise("ok")
    )
    return counts.select(*within, "batch_id", "n_raw", "n_valid", status.alias("status"))


def empty_batches(ledger: DataFrame) -> DataFrame:
    """Batches without a valid record; they are never written."""
    return ledger.where(F.col("n_valid") == 0).select("batch_id", "n_raw")


def with_running_counts(ledger: DataFrame, n_batches: int) -> DataFrame:
    """Add cum_ok, cum_failed and cum_records (n_raw over ok batches) up to
    and including each batch, in batch_id order."""
    ok = F.col("status") == "ok"
    return running_sums(
        ledger,
        "batch_id",
        {
            "cum_ok": F.when(ok, 1).otherwise(0),
            "cum_failed": F.when(ok, 0).otherwise(1),
            "cum_records": F.when(ok, F.col("n_raw")).otherwise(0),
        },
        key_span=n_batches + 1,
    )


def limit_batches(ledger: DataFrame, max_batches: int | None, n_batches: int) -> DataFrame:
    """Batches a run attempts: all of them, or up to the one whose cum_ok first
    reaches the limit. Failed batches do not use up the limit."""
    limit = effective_limit(max_batches)
    counted = with_running_counts(ledger, n_batches)
    ok_before = F.col("cum_ok") - F.when(F.col("status") == "ok", 1).otherwise(0)
    attempted = counted if limit is None else counted.where(ok_before < F.lit(limit))
    return attempted.select("batch_id", "status", "cum_ok")


def first_records(batched: DataFrame, batch_size: int, k: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``k`` records of every batch, found from seq arithmetic."""
    size = effective_batch_size(batch_size)
    return batched.where(F.col("seq") - (F.col("batch_id") - 1) * F.lit(size) < F.lit(k))


def failed_batch_sample(batched: DataFrame, ledger: DataFrame, batch_size: int, k: int = SAMPLE_SIZE) -> DataFrame:
    """batch_id, seq, raw of the first ``k`` records of every batch whose
    status is not 'ok'. The ledger side has one row per failed batch."""
    failed = ledger.where(F.col("status") != "ok").select("batch_id")
    return (
        first_records(batched, batch_size, k)
        .join(failed, "batch_id", "left_semi")
        .select("batch_id", "seq", "raw")
    )


# Reference SQL (DuckDB dialect) for assign_batches at the default size.
ASSIGN_BATCHES_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS seq FROM meta_lines)
SELECT CAST(seq AS BIGINT) AS seq, CAST(seq // 10000 + 1 AS BIGINT) AS batch_id FROM s
"""
