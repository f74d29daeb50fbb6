"""Jobs over the run settings, batch log and table definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catload.jobs import common as C
from catload.operators import runlog as L


def run_summary_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_summary_from_log(C.table(spark, tables_dir, "ingest_runs"), C.table(spark, tables_dir, "batch_log"))


def failed_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.failed_batch_report(C.table(spark, tables_dir, "batch_log"))


def unfinished_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unfinished_runs(C.table(spark, tables_dir, "ingest_runs"), C.table(spark, tables_dir, "batch_log"))


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.daily_load_volume(C.table(spark, tables_dir, "batch_log"))


def batch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.batch_latency_quantiles(C.table(spark, tables_dir, "ingest_runs"), C.table(spark, tables_dir, "batch_log"))


def validate_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.validate_run_settings(C.table(spark, tables_dir, "ingest_runs"))


def validate_table_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.validate_table_specs(C.table(spark, tables_dir, "table_specs"))
