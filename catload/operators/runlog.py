"""Reports over the loader's run settings and shipped batch log.

The batch log can hold the same batch twice (same log_id); every report reads
it through ``distinct_batches`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catload.functions.timefns import seconds_between, utc_date
from catload.operators.metrics import rate_column, success_columns, totals_columns
from catload.schema import WAREHOUSE_TYPES

ACCEPTED_WRITE_MODES = ("append", "overwrite")
P50, P95 = 0.5, 0.95
QUANTILE_ACCURACY = 10000


def distinct_batches(batch_log: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row per logged batch: rows that share a log_id are copies.

    Because copies are identical, ``condition`` is applied before the
    deduplication, so it reaches the scan and fewer rows are shuffled.
    """
    rows = batch_log if condition is None else batch_log.where(condition)
    return rows.dropDuplicates(["log_id"])


def run_summary_from_log(runs: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Per run: totals, success rates, elapsed seconds and records per second.

    The log is aggregated per run before the join, so the join sees one row
    per run on each side.
    """
    ok = F.col("status") == "ok"
    per_run = distinct_batches(batch_log).groupBy("run_id").agg(*totals_columns(ok, F.col("n_raw"), F.col("n_valid")))
    zero = F.lit(0).cast("bigint")
    joined = runs.select("run_id", "started_at", "ended_at").join(per_run, "run_id", "left")
    counts = {c: F.coalesce(F.col(c), zero).alias(c) for c in ("total_records", "total_batches", "failed_batches", "rows_written")}
    seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    return joined.select(
        "run_id",
        *counts.values(),
        *success_columns(F.coalesce(F.col("total_batches"), zero), F.coalesce(F.col("failed_batches"), zero)),
        seconds.alias("execution_time"),
        rate_column(F.coalesce(F.col("total_records"), zero), seconds).cast("double").alias("avg_rate"),
    )


def error_kind(error: Column) -> Column:
    """Text before the first ':' of the last line that starts with neither a
    blank nor ':'; NULL when there is no such line."""
    lines = F.split(error, "\n")
    qualifying = F.filter(lines, lambda s: (F.length(s) > 0) & ~s.rlike("^[ \t:]"))
    last = F.element_at(qualifying, -1)
    return F.when(F.size(qualifying) > 0, F.split_part(last, F.lit(":"), F.lit(1)))


def failed_batch_report(batch_log: DataFrame) -> DataFrame:
    failed = distinct_batches(batch_log, F.col("status") != "ok")
    return failed.groupBy("status", error_kind(F.col("error")).alias("error_kind")).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("started_at").alias("first_started"),
    )


def unfinished_runs(runs: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Runs that never ended or did not exit 'completed', with their progress."""
    open_runs = runs.where(
        F.col("ended_at").isNull() | ~F.coalesce(F.col("exit_status") == "completed", F.lit(False))
    ).select("run_id", "target_table", "exit_status", "started_at")
    per_run = distinct_batches(batch_log).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.greatest(F.max("finished_at"), F.max("started_at")).alias("last_logged"),
    )
    zero = F.lit(0).cast("bigint")
    return open_runs.join(per_run, "run_id", "left").select(
        "run_id",
        "target_table",
        "exit_status",
        F.coalesce("n_batches", zero).alias("n_batches"),
        F.coalesce("n_ok", zero).alias("n_ok"),
        F.coalesce("last_logged", "started_at").alias("last_seen"),
    )


def daily_load_volume(batch_log: DataFrame) -> DataFrame:
    ok = distinct_batches(batch_log, F.col("status") == "ok")
    return ok.groupBy(utc_date(F.col("started_at")).alias("load_date")).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_raw").cast("bigint").alias("n_records"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
    )


def batch_latency_quantiles(runs: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Median and 95th percentile batch duration per target table, from a
    mergeable quantile sketch (relative rank error 1/10000)."""
    timed = distinct_batches(
        batch_log, F.col("finished_at").isNotNull() & (F.col("finished_at") >= F.col("started_at"))
    ).select("run_id", seconds_between(F.col("started_at"), F.col("finished_at")).alias("duration"))
    with_table = timed.join(runs.select("run_id", "target_table"), "run_id")
    q = F.percentile_approx("duration", [P50, P95], QUANTILE_ACCURACY)
    return with_table.groupBy("target_table").agg(F.count(F.lit(1)).alias("n_batches"), q.alias("_q")).select(
        "target_table", "n_batches", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds")
    )


def three_part_name(name: Column) -> Column:
    parts = F.split(name, "\\.")
    return F.coalesce((F.size(parts) == 3) & F.forall(parts, lambda p: F.length(p) > 0), F.lit(False))


def validate_run_settings(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        F.when(F.col("batch_size") < 1, F.lit(1).cast("bigint")).otherwise(F.col("batch_size")).alias("effective_batch_size"),
        F.when(F.col("max_batches") > 0, F.col("max_batches")).alias("effective_limit"),
        F.coalesce(F.col("write_mode").isin(*ACCEPTED_WRITE_MODES), F.lit(False)).alias("mode_ok"),
        three_part_name(F.col("target_table")).alias("name_ok"),
    )


def validate_table_specs(specs: DataFrame) -> DataFrame:
    """Repeated columns (case-insensitive), unknown types, partition column and
    name checks per table definition, computed inside each row."""
    names = F.transform(F.col("columns"), lambda c: F.lower(c["name"]))
    declared = F.transform(F.col("columns"), lambda c: c["name"])
    repeated = F.array_sort(F.array_distinct(F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)))
    known = list(WAREHOUSE_TYPES)
    unknown = F.array_sort(
        F.array_distinct(
            F.filter(F.transform(F.col("columns"), lambda c: c["data_type"]), lambda t: t.isNull() | ~t.isin(*known))
        )
    )
    partition_ok = F.coalesce(
        F.col("partition_by").isNotNull() & F.array_contains(declared, F.col("partition_by")), F.lit(False)
    )
    clusters_ok = F.coalesce(F.forall(F.col("cluster_by"), lambda c: F.array_contains(declared, c)), F.lit(False))
    return (
        specs.select(
            "spec_id",
            F.size("columns").cast("int").alias("n_columns"),
            repeated.alias("duplicate_columns"),
            unknown.alias("unknown_types"),
            partition_ok.alias("partition_ok"),
            three_part_name(F.col("table_name")).alias("_name_ok"),
            clusters_ok.alias("_clusters_ok"),
        )
        .withColumn(
            "valid",
            F.col("_name_ok")
            & (F.size("duplicate_columns") == 0)
            & (F.size("unknown_types") == 0)
            & F.col("partition_ok")
            & F.col("_clusters_ok"),
        )
        .drop("_name_ok", "_clusters_ok")
    )


# Reference SQL (DuckDB dialect) over the stored tables, used to test the
# reports above. Copies of a log row share its log_id, so DISTINCT removes them.

RUN_SUMMARY_FROM_LOG_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log),
per_run AS (
  SELECT run_id,
         SUM(n_raw) FILTER (WHERE status = 'ok') AS total_records,
         COUNT(*) FILTER (WHERE status = 'ok') AS ok,
         COUNT(*) FILTER (WHERE status <> 'ok') AS failed,
         SUM(n_valid) FILTER (WHERE status = 'ok') AS rows_written
  FROM b GROUP BY run_id),
j AS (
  SELECT r.run_id,
         CAST(COALESCE(p.total_records, 0) AS BIGINT) AS total_records,
         CAST(COALESCE(p.ok, 0) AS BIGINT) AS total_batches,
         CAST(COALESCE(p.failed, 0) AS BIGINT) AS failed_batches,
         CAST(COALESCE(p.rows_written, 0) AS BIGINT) AS rows_written,
         (epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1e6 AS execution_time
  FROM ingest_runs r LEFT JOIN per_run p ON r.run_id = p.run_id)
SELECT run_id, total_records, total_batches, failed_batches, rows_written,
       CASE WHEN total_batches + failed_batches > 0
            THEN round(100.0 * total_batches / (total_batches + failed_batches), 1) END AS success_pct,
       CASE WHEN total_batches > 0
            THEN round(100.0 * (total_batches - failed_batches) / total_batches, 1) END AS net_success_pct,
       execution_time,
       CASE WHEN execution_time > 0 THEN total_records / execution_time
            WHEN execution_time IS NOT NULL THEN 0.0 END AS avg_rate
FROM j
"""

FAILED_BATCH_REPORT_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log WHERE status <> 'ok'),
k AS (
  SELECT *, list_filter(string_split(error, chr(10)),
                        lambda l: length(l) > 0 AND NOT regexp_matches(l, '^[ \t:]')) AS lines
  FROM b)
SELECT status,
       CASE WHEN len(lines) > 0 THEN split_part(lines[len(lines)], ':', 1) END AS error_kind,
       COUNT(*) AS n_batches, COUNT(DISTINCT run_id) AS n_runs, MIN(started_at) AS first_started
FROM k GROUP BY ALL
"""

UNFINISHED_RUNS_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log),
per_run AS (
  SELECT run_id, COUNT(*) AS n_batches, COUNT(*) FILTER (WHERE status = 'ok') AS n_ok,
         greatest(MAX(finished_at), MAX(started_at)) AS last_logged
  FROM b GROUP BY run_id)
SELECT r.run_id, r.target_table, r.exit_status,
       CAST(COALESCE(p.n_batches, 0) AS BIGINT) AS n_batches,
       CAST(COALESCE(p.n_ok, 0) AS BIGINT) AS n_ok,
       COALESCE(p.last_logged, r.started_at) AS last_seen
FROM ingest_runs r LEFT JOIN per_run p ON r.run_id = p.run_id
WHERE r.ended_at IS NULL OR r.exit_status IS DISTINCT FROM 'completed'
"""

DAILY_LOAD_VOLUME_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log WHERE status = 'ok')
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS load_date,
       COUNT(DISTINCT run_id) AS n_runs, COUNT(*) AS n_batches,
       CAST(SUM(n_raw) AS BIGINT) AS n_records, CAST(SUM(n_valid) AS BIGINT) AS n_valid
FROM b GROUP BY 1
"""

VALIDATE_RUN_SETTINGS_SQL = """
SELECT run_id,
       CASE WHEN batch_size < 1 THEN 1 ELSE batch_size END AS effective_batch_size,
       CASE WHEN max_batches > 0 THEN max_batches END AS effective_limit,
       COALESCE(write_mode IN ('append', 'overwrite'), false) AS mode_ok,
       COALESCE(len(string_split(target_table, '.')) = 3
                AND list_bool_and(list_transform(string_split(target_table, '.'), lambda p: length(p) > 0)), false) AS name_ok
FROM ingest_runs
"""

VALIDATE_TABLE_SPECS_SQL = """
WITH s AS (
  SELECT spec_id, table_name, partition_by, cluster_by, columns,
         list_transform(columns, lambda c: c.name) AS names,
         list_transform(columns, lambda c: lower(c.name)) AS lower_names,
         list_filter(list_transform(columns, lambda c: c.data_type),
                     lambda t: t IS NULL OR t NOT IN ('STRING', 'FLOAT64', 'INT64', 'ARRAY<STRING>', 'TIMESTAMP', 'DATE'))
           AS unknown
  FROM table_specs),
c AS (
  SELECT *,
         list_sort(list_distinct(list_filter(lower_names, lambda x: len(list_filter(lower_names, lambda y: y = x)) > 1)))
           AS duplicate_columns,
         COALESCE(partition_by IS NOT NULL AND list_contains(names, partition_by), false) AS partition_ok
  FROM s)
SELECT spec_id,
       CAST(len(columns) AS INTEGER) AS n_columns,
       duplicate_columns,
       list_sort(list_distinct(unknown)) AS unknown_types,
       partition_ok,
       COALESCE(len(string_split(table_name, '.')) = 3
                AND len(list_filter(string_split(table_name, '.'), lambda p: length(p) = 0)) = 0
                AND len(duplicate_columns) = 0 AND len(unknown) = 0 AND partition_ok
                AND len(list_filter(cluster_by, lambda k: NOT list_contains(names, k))) = 0, false) AS valid
FROM c
"""
