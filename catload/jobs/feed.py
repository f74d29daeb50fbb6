"""Jobs that parse, convert and profile the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catload import session
from catload.jobs import common as C
from catload.operators import catalog as CAT
from catload.operators import graph as G
from catload.operators import prices
from catload.operators import profiles as P
from catload.operators import records as R
from catload.operators.records import DEFAULT_T, valid_rows
from catload.operators.typed import conform_typed
from catload.schema import TARGET_COLUMNS


def scan_meta_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scan_lines(C.lines(spark, tables_dir))


def infer_union_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.infer_union_schema(C.parsed(spark, tables_dir))


def array_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.array_or_empty(C.parsed(spark, tables_dir))


def nested_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.nested_to_json(C.parsed(spark, tables_dir))


def coerce_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coerce_double(C.parsed(spark, tables_dir))


def coerce_bigint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coerce_bigint(C.parsed(spark, tables_dir))


def coerce_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coerce_string(C.parsed(spark, tables_dir))


def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.valid(spark, tables_dir).select("seq", "ingestion_timestamp", "ingestion_date")


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalized(spark, tables_dir)


def drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.valid(spark, tables_dir)


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every reject to a quarantine table and returns it."""
    rejects = R.rejected_rows(C.normalized(spark, tables_dir, keep=("seq", "raw"))).select("seq", "raw", "reject_reason")
    path = f"{session.run_dir(spark, 'rejected_records')}/quarantine_rejects"
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def conform_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_typed(C.table(spark, tables_dir, "meta_typed"), DEFAULT_T)


def field_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.field_kind_profile(C.parsed(spark, tables_dir, exact_kinds=True))


def unknown_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unknown_key_report(C.parsed(spark, tables_dir))


def details_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.details_key_profile(C.parsed(spark, tables_dir, exact_kinds=True))


def null_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_rate_profile(C.valid(spark, tables_dir))


def repeated_source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeated_source_lines(C.lines(spark, tables_dir))


def product_redelivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_redelivery_counts(C.valid(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_lines(C.lines(spark, tables_dir), C.line_count(spark, tables_dir))


def category_store_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.category_store_skew(C.valid(spark, tables_dir))


def dangling_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dangling_bought_together(C.valid(spark, tables_dir))


def bought_together_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.ensure_checkpoint_dir(spark)
    valid = session.checkpoint(C.valid(spark, tables_dir).select("parent_asin", "bought_together"))
    return G.connected_components(G.graph_nodes(valid), G.product_links(valid))


def source_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.source_file_summary(C.normalized(spark, tables_dir, keep=("seq", "source_file", "line_no", "fetched_at")))


def _rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rejected_rows(C.normalized(spark, tables_dir, keep=("seq", "source_file", "line_no", "raw")))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reject_reason_summary(_rejected_lines(spark, tables_dir))


def reject_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reject_examples(_rejected_lines(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    from_lines = C.valid(spark, tables_dir).select(*TARGET_COLUMNS).withColumn("source", F.lit("lines"))
    typed = valid_rows(conform_typed(C.table(spark, tables_dir, "meta_typed"), DEFAULT_T))
    from_typed = typed.select(*TARGET_COLUMNS).withColumn("source", F.lit("typed"))
    return from_lines.unionByName(from_typed, allowMissingColumns=True)


def approx_rating_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.approx_rating_quantiles(C.valid(spark, tables_dir))


def approx_top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.top_stores(C.valid(spark, tables_dir))


def product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.product_prices(C.valid(spark, tables_dir))
