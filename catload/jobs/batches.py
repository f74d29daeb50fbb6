"""Jobs over the batches of one load of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catload import session
from catload.jobs import common as C
from catload.operators import batches as B
from catload.operators import metrics as M

DEFAULT_EXECUTION_TIME = 100.0


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE) -> DataFrame:
    return B.assign_batches(C.lines(spark, tables_dir), batch_size).select("seq", "batch_id")


def empty_batch_guard(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE) -> DataFrame:
    ledger, _ = C.ledger(spark, tables_dir, batch_size)
    return B.empty_batches(ledger)


def batch_ledger(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
                 failing_batches=()) -> DataFrame:
    """Writes the ledger as a table and returns it."""
    ledger, _ = C.ledger(spark, tables_dir, batch_size, failing_batches)
    path = f"{session.run_dir(spark, 'batch_ledger')}/batch_ledger"
    ledger.write.parquet(path)
    return spark.read.parquet(path)


def limit_batches(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
                  max_batches: int | None = None, failing_batches=()) -> DataFrame:
    ledger, n = C.ledger(spark, tables_dir, batch_size, failing_batches)
    return B.limit_batches(ledger, max_batches, n)


def failed_batch_sample(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
                        failing_batches=()) -> DataFrame:
    """Writes the samples to a quarantine table and returns them."""
    size = B.effective_batch_size(batch_size)
    ledger, _ = C.ledger(spark, tables_dir, size, failing_batches)
    lines = B.assign_batches(C.lines(spark, tables_dir), size)
    path = f"{session.run_dir(spark, 'failed_batch_sample')}/quarantine_failed_samples"
    B.failed_batch_sample(lines, ledger, size).write.parquet(path)
    return spark.read.parquet(path)


def run_totals(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
               failing_batches=()) -> DataFrame:
    return M.run_totals(C.ledger(spark, tables_dir, batch_size, failing_batches)[0])


def success_rate(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
                 failing_batches=()) -> DataFrame:
    return M.success_rate(C.ledger(spark, tables_dir, batch_size, failing_batches)[0])


def throughput(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
               failing_batches=(), execution_time: float = DEFAULT_EXECUTION_TIME) -> DataFrame:
    return M.throughput(C.ledger(spark, tables_dir, batch_size, failing_batches)[0], execution_time)


def running_totals(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
                   failing_batches=()) -> DataFrame:
    ledger, n = C.ledger(spark, tables_dir, batch_size, failing_batches)
    return M.running_totals(ledger, n).drop("n_raw")


def progress_checkpoints(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
                         failing_batches=()) -> DataFrame:
    ledger, n = C.ledger(spark, tables_dir, batch_size, failing_batches)
    return M.progress_checkpoints(ledger, batch_size, n)
