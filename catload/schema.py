"""Target schema, declared record keys and table definitions.

The product-catalogue record has sixteen declared keys. Six hold lists, two
are numeric and eight are text. A loaded row adds two ingestion stamps, for
eighteen target columns in all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen keys a catalogue record declares, in target-column order.
DECLARED_KEYS = (
    "main_cat", "title", "average_rating", "rating_number", "features",
    "description", "price", "images", "videos", "store", "categories",
    "details", "parent_asin", "bought_together", "subtitle", "author",
)

# Keys whose value must be a list of strings.
LIST_FIELDS = ("features", "description", "images", "videos", "categories", "bought_together")

# Keys whose value is kept as text.
TEXT_FIELDS = ("main_cat", "title", "price", "store", "details", "parent_asin", "subtitle", "author")

STAMP_COLUMNS = ("ingestion_timestamp", "ingestion_date")

DATA_COLUMNS = DECLARED_KEYS
TARGET_COLUMNS = DECLARED_KEYS + STAMP_COLUMNS

PARTITION_COLUMN = "ingestion_date"
CLUSTER_COLUMNS = ("main_cat", "store")


def _spark_type(name: str):
    if name in LIST_FIELDS:
        return ArrayType(StringType(), True)
    if name == "average_rating":
        return DoubleType()
    if name == "rating_number":
        return LongType()
    if name == "ingestion_timestamp":
        return TimestampType()
    if name == "ingestion_date":
        return DateType()
    return StringType()


PRODUCT_SCHEMA = StructType([StructField(c, _spark_type(c), True) for c in TARGET_COLUMNS])

# Every declared key read as text; from_json keeps nested values as compact JSON.
DECLARED_AS_TEXT = StructType([StructField(c, StringType(), True) for c in DECLARED_KEYS])

# The same with list keys read as lists of element texts. A value that is not
# an array reads as NULL for that key only (partial results of from_json).
DECLARED_WITH_LISTS = StructType([
    StructField(c, ArrayType(StringType(), True) if c in LIST_FIELDS else StringType(), True) for c in DECLARED_KEYS
])

# Raw feed: one row per source line.
LINES_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("source_file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("fetched_at", TimestampType(), True),
    StructField("raw", StringType(), True),
])

# Warehouse column types and the Spark types they map to.
WAREHOUSE_TYPES = {
    "STRING": "string",
    "FLOAT64": "double",
    "INT64": "bigint",
    "ARRAY<STRING>": "array<string>",
    "TIMESTAMP": "timestamp",
    "DATE": "date",
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    default_expr: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A target table definition: name, columns, layout, comment and labels."""

    table_name: str
    columns: tuple[ColumnSpec, ...]
    partition_by: str | None = PARTITION_COLUMN
    cluster_by: tuple[str, ...] = CLUSTER_COLUMNS
    description: str | None = None
    labels: tuple[tuple[str, str | None], ...] = field(default_factory=tuple)

    @classmethod
    def from_row(cls, row) -> "TableSpec":
        return cls(
            table_name=row["table_name"],
            columns=tuple(ColumnSpec(c["name"], c["data_type"], c["default_expr"]) for c in row["columns"]),
            partition_by=row["partition_by"],
            cluster_by=tuple(row["cluster_by"] or ()),
            description=row["description"],
            labels=tuple((lbl["key"], lbl["value"]) for lbl in (row["labels"] or ())),
        )


def _warehouse_type(name: str) -> str:
    t = _spark_type(name)
    if isinstance(t, ArrayType):
        return "ARRAY<STRING>"
    return {DoubleType: "FLOAT64", LongType: "INT64", TimestampType: "TIMESTAMP", DateType: "DATE"}.get(type(t), "STRING")


PRODUCTS = TableSpec(
    table_name="catalog.products.metadata",
    columns=tuple(
        ColumnSpec(c, _warehouse_type(c),
                   {"ingestion_timestamp": "CURRENT_TIMESTAMP()", "ingestion_date": "CURRENT_DATE()"}.get(c))
        for c in TARGET_COLUMNS
    ),
    description="Product catalogue metadata, loaded in batches",
)
