"""Inputs shared by the jobs."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from catload import session
from catload.operators import batches as B
from catload.operators.records import DEFAULT_T, normalize, parse_lines, valid_rows
from catload.sources.lines import read_lines, spread, with_seq
from catload.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with seq, spread over the available cores."""
    return spread(with_seq(read_lines(spark, tables_dir)))


def parsed(spark: SparkSession, tables_dir: str, exact_kinds: bool = False) -> DataFrame:
    return parse_lines(lines(spark, tables_dir), exact_kinds)


def normalized(spark: SparkSession, tables_dir: str, at: datetime | None = DEFAULT_T,
               keep=("seq",)) -> DataFrame:
    return normalize(parsed(spark, tables_dir), at, keep=keep)


def valid(spark: SparkSession, tables_dir: str, at: datetime | None = DEFAULT_T) -> DataFrame:
    """drop_invalid rows: seq and the 18 target columns."""
    return valid_rows(normalized(spark, tables_dir, at))


def line_count(spark: SparkSession, tables_dir: str) -> int:
    return read_lines(spark, tables_dir).count()


def batched(spark: SparkSession, tables_dir: str, batch_size: int | None) -> DataFrame:
    """One row per line: seq, raw, batch_id, reject_reason."""
    recs = normalize(parsed(spark, tables_dir), DEFAULT_T, keep=("seq", "raw")).select("seq", "raw", "reject_reason")
    return B.assign_batches(recs, batch_size)


def ledger(spark: SparkSession, tables_dir: str, batch_size: int | None = B.DEFAULT_BATCH_SIZE,
           failing_batches=()) -> tuple[DataFrame, int]:
    """The batch ledger, checkpointed to the shared folder, and the number of
    batches. The ledger has one row per batch; reports read it several times
    (block totals and running windows), so it is materialised once instead of
    re-running the parse for each read."""
    size = B.effective_batch_size(batch_size)
    n_batches = math.ceil(line_count(spark, tables_dir) / size)
    ledger = B.batch_ledger(batched(spark, tables_dir, size), failing_batches)
    return session.checkpoint(ledger), n_batches


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
