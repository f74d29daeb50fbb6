"""Create and write the date-partitioned, clustered target table.

Tables are Parquet tables in the session catalog. A warehouse name
``project.dataset.table`` maps to ``spark_catalog.dataset.table``; the project
belongs to the external connector's options (``export``).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from catload.schema import CLUSTER_COLUMNS, PARTITION_COLUMN, PRODUCT_SCHEMA, TARGET_COLUMNS, WAREHOUSE_TYPES, TableSpec

WRITE_MODES = ("append", "overwrite")
#: A task of a clustered write sorts and writes so many rows: some 100 MB of products.
ROWS_PER_FILE = 100_000

# Warehouse column defaults and the Spark expressions that implement them.
# The date default is the UTC date of the same instant.
DEFAULT_EXPRESSIONS = {
    "CURRENT_TIMESTAMP()": "current_timestamp()",
    "CURRENT_DATE()": "to_date(convert_timezone('UTC', current_timestamp()))",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spark_table_name(warehouse_name: str, database: str | None = None) -> str:
    """Session-catalog name for a two- or three-part warehouse name."""
    parts = warehouse_name.split(".")
    table = parts[-1]
    db = database or (parts[-2] if len(parts) >= 2 else "default")
    return f"spark_catalog.{_quote(db)}.{_quote(table)}"


def check_spec(spec: TableSpec) -> None:
    names = [c.name.lower() for c in spec.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    unknown = sorted({c.data_type for c in spec.columns if c.data_type not in WAREHOUSE_TYPES})
    if repeated or unknown:
        raise ValueError(f"invalid table definition {spec.table_name}: repeated {repeated}, unknown types {unknown}")
    if spec.partition_by is not None and spec.partition_by not in [c.name for c in spec.columns]:
        raise ValueError(f"partition column {spec.partition_by} is not declared")


def create_table_sql(spec: TableSpec, table: str, location: str | None = None) -> str:
    cols = []
    for c in spec.columns:
        col = f"{_quote(c.name)} {WAREHOUSE_TYPES[c.data_type]}"
        if c.default_expr:
            col += f" DEFAULT {DEFAULT_EXPRESSIONS.get(c.default_expr.upper(), c.default_expr)}"
        cols.append(col)
    props = {f"label.{k}": v for k, v in spec.labels if v is not None}
    props["cluster_by"] = ",".join(spec.cluster_by)
    props["warehouse_name"] = spec.table_name
    sql = f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet"
    if spec.partition_by:
        sql += f" PARTITIONED BY ({_quote(spec.partition_by)})"
    if location:
        sql += f" LOCATION {_sql_string(location)}"
    if spec.description is not None:
        sql += f" COMMENT {_sql_string(spec.description)}"
    sql += " TBLPROPERTIES (" + ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in props.items()) + ")"
    return sql


def create_table(
    spark: SparkSession, spec: TableSpec, database: str | None = None, location: str | None = None
) -> str:
    """Create the table if it does not exist; returns its session-catalog name."""
    check_spec(spec)
    table = spark_table_name(spec.table_name, database)
    db = table.rsplit(".", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(create_table_sql(spec, table, location))
    return table


def range_count(expected_rows: int) -> int:
    """Number of key ranges for a clustered write: one per ROWS_PER_FILE rows."""
    return max(1, math.ceil(expected_rows / ROWS_PER_FILE))


def clustered(df: DataFrame, cluster_by=CLUSTER_COLUMNS, partition_by: str | None = PARTITION_COLUMN,
              expected_rows: int | None = None) -> DataFrame:
    """Lay rows out so each file holds one sorted, non-overlapping range of the
    clustering keys within its date partition.

    A range shuffle on (date, keys, tiebreak) sends each key range to one task
    and each task sorts its rows. The hash tiebreak lets a very large
    (category, store) group span several tasks instead of one. Ranges are
    sized from ``expected_rows`` when the caller knows it; otherwise the
    session's shuffle partitions are used and adaptive execution merges
    ranges that turn out small.
    """
    keys = ([partition_by] if partition_by else []) + list(cluster_by) + ["_tiebreak"]
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tiebreak")
    tagged = df.withColumn("_tiebreak", tiebreak)
    if expected_rows is None:
        ranged = tagged.repartitionByRange(*keys)
    else:
        ranged = tagged.repartitionByRange(range_count(expected_rows), *keys)
    return ranged.sortWithinPartitions(*keys).drop("_tiebreak")


def counted_write(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` and return how many rows the write itself took in."""
    seen = Observation()
    save(df.observe(seen, F.count(F.lit(1)).alias("n_rows")).write)
    return seen.get["n_rows"]


def write_path(df: DataFrame, path: str, mode: str = "append", partition_by: str | None = PARTITION_COLUMN,
               cluster_by=CLUSTER_COLUMNS, expected_rows: int | None = None) -> int:
    """Write to a Parquet folder, partitioned by day and clustered; returns the number of rows written."""
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    out = clustered(df, cluster_by, partition_by, expected_rows) if cluster_by else df
    by = [partition_by] if partition_by else []
    return counted_write(out, lambda w: w.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*by).parquet(path))


def insert(df: DataFrame, table: str, mode: str = "append", cluster_by=CLUSTER_COLUMNS,
           partition_by: str | None = PARTITION_COLUMN, replace_partitions: bool = False,
           expected_rows: int | None = None) -> int:
    """Insert rows into an existing table; returns the number of rows written.

    append adds rows without deduplication; overwrite replaces the whole table
    (static mode), or only the partitions written when ``replace_partitions``.
    The table's definition, partitioning and properties stay.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    columns = spark.table(table).columns
    out = df.select(*columns)
    if cluster_by:
        out = clustered(out, cluster_by, partition_by, expected_rows)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic" if replace_partitions else "static")
    try:
        return counted_write(out, lambda w: w.option("maxRecordsPerFile", ROWS_PER_FILE).insertInto(table, overwrite=(mode == "overwrite")))
    finally:
        spark.conf.set(key, previous)


def insert_by_name(df: DataFrame, table: str) -> None:
    """INSERT INTO ... BY NAME: omitted columns take their defaults."""
    view = f"_catload_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(_quote(c) for c in df.columns)
        spark = df.sparkSession
        spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def write_new_table(df: DataFrame, table: str, location: str | None = None,
                    partition_by: str | None = PARTITION_COLUMN, cluster_by=CLUSTER_COLUMNS) -> None:
    """Append to ``table``, creating it from the rows' schema on first write."""
    spark = df.sparkSession
    db = table.rsplit(".", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    out = clustered(df, cluster_by, partition_by) if cluster_by else df
    writer = out.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def export(df: DataFrame, fmt: str, options: dict[str, str], mode: str = "append") -> tuple[bool, str | None]:
    """Write through an external connector; report failure instead of raising."""
    if mode not in WRITE_MODES:
        return False, f"unsupported write mode {mode!r}"
    try:
        df.write.format(fmt).options(**options).mode(mode).save()
        return True, None
    except Exception as exc:
        return False, f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"


def target_rows(spark: SparkSession, table_or_path: str, is_path: bool = False) -> DataFrame:
    df = spark.read.schema(PRODUCT_SCHEMA).parquet(table_or_path) if is_path else spark.table(table_or_path)
    return df.select(*[c for c in TARGET_COLUMNS if c in df.columns])


def partition_counts(spark: SparkSession, path: str, partition_by: str = PARTITION_COLUMN) -> DataFrame:
    """Rows stored under each partition of a written table, read back."""
    return spark.read.parquet(path).groupBy(partition_by).agg(F.count(F.lit(1)).alias("n_rows"))
