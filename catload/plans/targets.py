"""Target tables for a load: created from a definition, filled, replaced."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catload import session
from catload.operators import catalog as CAT
from catload.operators import history as H
from catload.schema import PRODUCT_SCHEMA, PRODUCTS, TARGET_COLUMNS, TableSpec
from catload.session import stored
from catload.sinks import tables as sinks


def new_database(prefix: str = "catload") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def create_target(spark: SparkSession, folder: str, spec: TableSpec = PRODUCTS, database: str | None = None) -> str:
    """Create the target table from its definition under ``folder``."""
    return sinks.create_table(spark, spec, database or new_database(), f"{folder}/target")


def target_with_rows(spark: SparkSession, folder: str, rows: DataFrame, spec: TableSpec = PRODUCTS) -> str:
    """A target table holding ``rows`` as an earlier load left them."""
    table = create_target(spark, folder, spec)
    sinks.insert(rows.select(*TARGET_COLUMNS), table, "append")
    return table


def reload_overwrite(table: str, feed_valid: DataFrame) -> None:
    """Replace the whole table, all partitions, with the feed's valid rows."""
    sinks.insert(feed_valid.select(*TARGET_COLUMNS), table, "overwrite")


def rerun_partition(table: str, feed_valid: DataFrame, day: date) -> None:
    """Replace the partition of ``day`` with the feed's valid rows. The old
    rows go when the new ones are committed, so a failed write leaves the day
    as it was. Only a feed without valid rows empties the day."""
    if not sinks.insert(feed_valid.select(*TARGET_COLUMNS), table, "overwrite", replace_partitions=True):
        empty_partition(feed_valid.sparkSession, table, day)


def empty_partition(spark: SparkSession, table: str, day: date) -> None:
    columns = [c for c in TARGET_COLUMNS if c != "ingestion_date"]
    empty = spark.createDataFrame([], PRODUCT_SCHEMA).select(*columns)
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (ingestion_date = DATE'{day}') ({names}) SELECT * FROM {{empty}}", empty=empty)


def expire_versions(spark: SparkSession, table: str, cutoff: date) -> int:
    """Drop superseded product versions loaded before ``cutoff`` from the
    table; returns how many rows went. Only days that lose rows are written anew."""
    marked = stored(H.mark_expired(spark.table(table), cutoff).where(F.col("ingestion_date") < F.lit(cutoff)), "old-versions")
    # One small row for each day before the cutoff.
    days = marked.groupBy("ingestion_date").agg(F.count_if("expired").alias("gone"), F.count_if(~F.col("expired")).alias("left")).where("gone > 0").collect()
    partly = [r["ingestion_date"] for r in days if r["left"]]
    if partly:
        kept = marked.where(~F.col("expired") & F.col("ingestion_date").isin(partly))
        sinks.insert(kept.select(*TARGET_COLUMNS), table, "overwrite", replace_partitions=True, expected_rows=sum(r["left"] for r in days))
    for row in days:
        if not row["left"]:
            empty_partition(spark, table, row["ingestion_date"])
    return sum(r["gone"] for r in days)


def merge_into_version(spark: SparkSession, table: str, feed_valid: DataFrame, version_dir: str, view: str) -> str:
    """Upsert by parent_asin and publish the result atomically.

    The merged rows are written to a new version folder, partitioned and
    clustered, while the current table is left untouched; then one catalog
    operation repoints ``view`` at the new version, so readers see either the
    old or the new table, never a mix.
    """
    merged = CAT.merge_upsert(spark.table(table), feed_valid)
    sinks.write_path(merged, version_dir, "overwrite")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{version_dir}`")
    return view


def shared_folder(spark: SparkSession, label: str) -> str:
    session.ensure_checkpoint_dir(spark)
    return session.run_dir(spark, label)


def describe_columns(spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
    """position, column_name, data_type, default_expr (as declared) and
    is_partition for each declared column of a created table, in declared
    order, with types and partitioning read from the catalog."""
    fields = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    qualified = ".".join(table.split(".")[-2:])
    parts = {c.name for c in spark.catalog.listColumns(qualified) if c.isPartition}
    rows = [
        (i + 1, c.name, fields[c.name], c.default_expr, c.name in parts)
        for i, c in enumerate(spec.columns)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, default_expr string, is_partition boolean"
    )
