"""Load every source config of a feed in one job.

A config is the part of ``source_file`` before its first slash. Its lines have
batches, a limit and a target table of their own, as if they were the whole
feed; the feed is read and parsed once for all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catload.operators import batches as B
from catload.operators import metrics as M
from catload.operators.prefix import running_sums
from catload.operators.records import normalize, parse_lines, rejected_rows, valid_rows
from catload.schema import TARGET_COLUMNS
from catload.session import stored
from catload.sinks import tables as sinks
from catload.sources.lines import id_stats, spread

CONFIG = "source_config"
TARGETS_AT_ONCE = 4
#: A task stores so many converted lines of one config together, so that a target is read from its own files.
LINES_TOGETHER = 10_000


def config_target(folder: str, config: str) -> str:
    """Where the target table of ``config`` lies."""
    return f"{folder}/targets/config-{quote(config, safe='')}"


def with_config_seq(lines: DataFrame) -> DataFrame:
    """Add source_config and ``seq``, the line's 0-based place within its config."""
    n, lo, hi = id_stats(lines)
    named = lines.withColumn(CONFIG, F.substring_index("source_file", "/", 1)).withColumn("_key", F.col("line_id") - F.lit(lo or 0))
    return running_sums(named, "_key", {"seq": F.lit(1)}, (hi or 0) - (lo or 0), inclusive=False, within=(CONFIG,)).drop("_key")


def attempted_batches(ledger: DataFrame, max_batches: int | None) -> DataFrame:
    """The batches that each config attempts before ``max_batches`` of them have succeeded."""
    limit = B.effective_limit(max_batches)
    if limit is None:
        return ledger
    before = Window.partitionBy(CONFIG).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    ok_before = F.coalesce(F.count_if(F.col("status") == "ok").over(before), F.lit(0))
    return ledger.withColumn("_ok_before", ok_before).where(F.col("_ok_before") < limit).drop("_ok_before")


def load_configs(spark: SparkSession, lines: DataFrame, folder: str, at: datetime | None = None,
                 batch_size: int | None = B.DEFAULT_BATCH_SIZE, max_batches: int | None = None) -> DataFrame:
    """Load all configs of ``lines`` under ``folder`` and return their totals, one row for each.

    ``folder`` gets ``batch_ledger`` and ``quarantine_rejects``, both with the
    config, and a target table for each config (``config_target``). If a
    target can't be written, that config's batches count as failed and the
    others are loaded all the same.
    """
    at = at or datetime.now(timezone.utc)
    parsed = parse_lines(spread(with_config_seq(lines)))
    kept = normalize(parsed, at, keep=(CONFIG, "seq", "source_file", "line_no", "raw"))
    records = B.assign_batches(kept.withColumn("raw", F.when(F.col("reject_reason").isNotNull(), F.col("raw"))), batch_size)
    # With four times as many tasks as there are such groups, few of them meet in one task.
    tasks = max(spark.sparkContext.defaultParallelism, 4 * (lines.count() // LINES_TOGETHER + 1))
    records = stored(records.repartition(tasks, CONFIG, F.floor(F.col("seq") / LINES_TOGETHER)), "converted-configs")

    planned = stored(attempted_batches(B.batch_ledger(records, within=(CONFIG,)), max_batches), "planned-configs")
    tried = records.join(planned.select(CONFIG, "batch_id"), [CONFIG, "batch_id"], "left_semi") if B.effective_limit(max_batches) else records
    rejected_rows(tried).select(CONFIG, "batch_id", "seq", "source_file", "line_no", "raw", "reject_reason").write.parquet(f"{folder}/quarantine_rejects")

    def load(config: str, n_rows: int) -> tuple[str, str | None]:
        rows = valid_rows(tried.where(F.col(CONFIG) == config)).select(*TARGET_COLUMNS)
        try:
            sinks.write_path(rows, config_target(folder, config), "append", expected_rows=n_rows)
        except Exception as exc:
            return config, f"{type(exc).__name__}: {exc}"
        return config, None

    # One small row for each config, of which a feed has tens.
    sizes = planned.groupBy(CONFIG).agg(F.sum("n_valid").alias("n")).collect()
    with ThreadPoolExecutor(TARGETS_AT_ONCE) as pool:
        outcomes = list(pool.map(lambda r: load(r[CONFIG], r["n"]), sizes))
    errors = spark.createDataFrame([o for o in outcomes if o[1]], f"{CONFIG} string, error string")
    failed = F.col("error").isNotNull() & (F.col("status") == "ok")
    done = planned.join(F.broadcast(errors), CONFIG, "left").withColumn("status", F.when(failed, "write_failed").otherwise(F.col("status")))
    done.write.parquet(f"{folder}/batch_ledger")
    return M.run_totals(spark.read.schema(done.schema).parquet(f"{folder}/batch_ledger"), (CONFIG,))
