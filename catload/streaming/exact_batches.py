"""A streaming load in batches of an exact number of records.

A micro-batch holds whatever files arrived, so its lines rarely fill whole
batches. The lines of the last, incomplete batch are kept in a folder and lead
the next micro-batch, together with a row that says how far the load has come.
Streamed batches therefore have the ids, sizes and outcomes that a one-off load
gives them, however the lines are cut into files.

All that micro-batch n writes goes to folders of its own, and it starts from what
n - 1 left. A replay after a lost session replaces its output and adds nothing.
"""

from __future__ import annotations

import math
from collections.abc import Container
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.operators import batches as B
from catload.operators.records import normalize, parse_lines, rejected_rows, valid_rows
from catload.schema import LINES_SCHEMA, TARGET_COLUMNS
from catload.sinks.tables import clustered
from catload.sources.lines import id_stats, spread, with_seq
from catload.streaming.ingest_stream import overwrite_batch, read_lines_stream, run_query

PROGRESS_SCHEMA = "load_batch bigint, n_batches bigint, n_ok bigint, last_line_id bigint"


@dataclass
class BatchPaths:
    target: str
    ledger: str
    rejects: str
    samples: str
    failed_lines: str
    incomplete: str
    progress: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "BatchPaths":
        return cls(
            target=f"{folder}/target",
            ledger=f"{folder}/batch_ledger",
            rejects=f"{folder}/quarantine_rejects",
            samples=f"{folder}/quarantine_failed_samples",
            failed_lines=f"{folder}/quarantine_failed_batches",
            incomplete=f"{folder}/incomplete_batch",
            progress=f"{folder}/progress",
            checkpoint=f"{folder}/checkpoint",
        )


@dataclass
class BatchLoad:
    """What the load does with the lines of each micro-batch.

    ``failing_batches`` holds the batches whose write is treated as failed; a
    ``range`` may name endlessly many."""

    spark: SparkSession
    paths: BatchPaths
    batch_size: int
    max_batches: int | None = None
    failing_batches: Container[int] = ()

    def progress_before(self, micro_batch: int) -> tuple[int, int, int | None]:
        """Whole batches, successful batches and the greatest line id up to ``micro_batch``."""
        if micro_batch == 0:
            return 0, 0, None
        row = self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.paths.progress}/load_batch={micro_batch - 1}").first()
        return row["n_batches"], row["n_ok"], row["last_line_id"]

    def take(self, lines: DataFrame, micro_batch: int) -> None:
        """Load the whole batches that the kept lines and the new ones make up, and keep the rest."""
        n_before, n_ok, last_id = self.progress_before(micro_batch)
        new_lines, first_id, greatest_id = id_stats(lines)
        if new_lines and last_id is not None and first_id <= last_id:
            raise ValueError(f"line {first_id} arrived after line {last_id}: the stream must deliver lines in source order")
        waiting = self._waiting(micro_batch)
        if waiting is not None:
            lines = lines.unionByName(waiting)
        stats = id_stats(lines)
        whole = stats[0] // self.batch_size
        numbered = self._numbered(lines, n_before, stats)
        n_ok += self._load(numbered, micro_batch, n_before, whole, n_ok)
        rest = numbered.where(F.col("seq") >= (n_before + whole) * self.batch_size)
        overwrite_batch(rest.select(*LINES_SCHEMA.names), self.paths.incomplete, micro_batch)
        progress = [(micro_batch, n_before + whole, n_ok, greatest_id if new_lines else last_id)]
        overwrite_batch(self.spark.createDataFrame(progress, PROGRESS_SCHEMA).drop("load_batch"), self.paths.progress, micro_batch)

    def finish(self) -> None:
        """Load the short last batch once the input has ended.

        Its output takes the place of the next micro-batch. Should more lines
        arrive after all, that micro-batch replaces it and fills the batch up."""
        # Without any micro-batch there is no progress yet.
        self.spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").partitionBy("load_batch").parquet(self.paths.progress)
        last = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.paths.progress).agg(F.max("load_batch")).first()[0]
        following = 0 if last is None else last + 1
        n_before, n_ok, _ = self.progress_before(following)
        waiting = self._waiting(following)
        if waiting is None:
            waiting = self.spark.createDataFrame([], LINES_SCHEMA)
        stats = id_stats(waiting)
        self._load(self._numbered(waiting, n_before, stats), following, n_before, math.ceil(stats[0] / self.batch_size), n_ok)

    def _waiting(self, micro_batch: int) -> DataFrame | None:
        if micro_batch == 0:
            return None
        return self.spark.read.schema(LINES_SCHEMA).parquet(f"{self.paths.incomplete}/load_batch={micro_batch - 1}")

    def _numbered(self, lines: DataFrame, n_before: int, stats: tuple) -> DataFrame:
        return with_seq(lines, stats=stats).withColumn("seq", F.col("seq") + F.lit(n_before * self.batch_size))

    def _load(self, numbered: DataFrame, micro_batch: int, n_before: int, n_new: int, n_ok: int) -> int:
        """Load batches n_before + 1 to n_before + n_new, or as many as the limit allows; returns how many succeeded."""
        limit, started = B.effective_limit(self.max_batches), datetime.now(timezone.utc)
        if limit is not None and n_ok >= limit:
            n_new = 0
        whole = numbered.where(F.col("seq") < (n_before + n_new) * self.batch_size)
        keep = ("seq", "source_file", "line_no", "raw")
        records = B.assign_batches(normalize(parse_lines(spread(whole)), started, keep), self.batch_size).persist()
        try:
            failing = [b for b in range(n_before + 1, n_before + n_new + 1) if b in self.failing_batches]
            ledger = B.batch_ledger(records, failing)
            if limit is not None:
                attempted = B.limit_batches(ledger, limit - n_ok, n_before + n_new).select("batch_id")
                ledger = ledger.join(attempted, "batch_id", "left_semi")
            overwrite_batch(ledger, self.paths.ledger, micro_batch)
            ledger = self._ledger(micro_batch)
            if not self._write_target(records, ledger, micro_batch):
                # Kept in memory: the folder is replaced while it is read. It has a row for each batch of one micro-batch.
                refused = [(r["batch_id"], r["n_raw"], r["n_valid"], "write_failed" if r["status"] == "ok" else r["status"]) for r in ledger.collect()]
                overwrite_batch(self.spark.createDataFrame(refused, ledger.schema), self.paths.ledger, micro_batch)
                ledger = self._ledger(micro_batch)
            tried = records.join(ledger.select("batch_id", "status"), "batch_id")
            rejects = rejected_rows(tried).select("seq", "batch_id", "source_file", "line_no", "raw", "reject_reason")
            overwrite_batch(rejects, self.paths.rejects, micro_batch)
            lost = tried.where("status = 'write_failed'").select("batch_id", "seq", "source_file", "line_no", "raw")
            overwrite_batch(lost, self.paths.failed_lines, micro_batch)
            overwrite_batch(B.failed_batch_sample(records, ledger, self.batch_size), self.paths.samples, micro_batch)
            return ledger.where("status = 'ok'").count()
        finally:
            records.unpersist()

    def _ledger(self, micro_batch: int) -> DataFrame:
        schema = "batch_id bigint, n_raw bigint, n_valid bigint, status string"
        return self.spark.read.schema(schema).parquet(f"{self.paths.ledger}/load_batch={micro_batch}")

    def _write_target(self, records: DataFrame, ledger: DataFrame, micro_batch: int) -> bool:
        """Write the successful batches; if that fails none of their rows stay."""
        ok = ledger.where("status = 'ok'")
        expected = ok.agg(F.sum("n_valid")).first()[0] or 0
        rows = valid_rows(records).join(ok.select("batch_id"), "batch_id", "left_semi").select("batch_id", *TARGET_COLUMNS)
        try:
            overwrite_batch(clustered(rows, expected_rows=expected), self.paths.target, micro_batch, ("ingestion_date",))
            return True
        except Exception:
            return False


def ingest_in_batches(
    spark: SparkSession,
    source_dir: str,
    paths: BatchPaths,
    batch_size: int | None = B.DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    failing_batches: Container[int] = (),
    files_per_trigger: int | None = 1,
    stop_after_batches: int | None = None,
) -> None:
    """Load all available input in batches of ``batch_size`` records.

    Files must arrive in source order; lines that come late stop the load with
    an error. The short last batch is loaded at the end, unless the load is stopped after
    ``stop_after_batches`` micro-batches; calling again goes on from there.
    """
    load = BatchLoad(spark, paths, B.effective_batch_size(batch_size), max_batches, failing_batches)
    writer = (
        read_lines_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(load.take)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
    )
    run_query(spark, writer, stop_after_batches)
    if stop_after_batches is None:
        load.finish()
