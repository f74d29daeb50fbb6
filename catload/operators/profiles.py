"""Profiles of the raw feed and of the converted records.

These reports find schema drift, dirty fields, re-sent lines and skew before a
load. Each is one pass over the parsed lines followed by a grouped aggregate
with map-side combining, so a key held by a third of the rows is combined
inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catload.functions import json_fields as jf
from catload.functions.timefns import seconds_between
from catload.operators.prefix import running_max_before
from catload.operators.records import object_records
from catload.schema import DATA_COLUMNS, DECLARED_KEYS, LIST_FIELDS

EXAMPLES_PER_GROUP = 3


def _keys_with_kinds(objects: DataFrame, source: Column) -> DataFrame:
    """One row per top-level key of a JSON object text: key and its kind."""
    return objects.select(
        "*", F.explode(F.from_json(source, "map<string,variant>")).alias("key", "_value")
    ).withColumn("key_kind", F.expr(jf.variant_kind_sql("_value"))).drop("_value")


def infer_union_schema(parsed: DataFrame) -> DataFrame:
    """Per top-level key: records holding it, JSON nulls, and its kinds (a set
    of at most six values, so collecting it per key is bounded)."""
    keyed = _keys_with_kinds(object_records(parsed).select("raw"), F.col("raw"))
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("key_kind") == "null").alias("n_null"),
        F.array_sort(F.collect_set("key_kind")).alias("kinds"),
    ).withColumn("declared", F.col("key").isin(*DECLARED_KEYS))


def field_kind_profile(parsed: DataFrame) -> DataFrame:
    """Per declared key: records where it is absent, null or of each kind.

    One aggregate over all object records computes the 16 x 7 counts; the
    single result row is unpivoted into one row per key.
    """
    objects = object_records(parsed)
    kinds = ("null", "string", "number", "boolean", "array", "object")
    aggs = []
    for k in DECLARED_KEYS:
        kind = F.col("kind")[k]
        aggs.append(F.count_if(kind.isNull()).alias(f"{k}__absent"))
        aggs.extend(F.count_if(kind == t).alias(f"{k}__{t}") for t in kinds)
    wide = objects.agg(*aggs)
    entries = [
        F.struct(F.lit(k).alias("field"), *[F.col(f"{k}__{t}").alias(f"n_{t}") for t in ("absent",) + kinds])
        for k in DECLARED_KEYS
    ]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select(
        "r.field", "r.n_absent", "r.n_null", "r.n_string", "r.n_number", "r.n_boolean", "r.n_array", "r.n_object"
    )


def unknown_key_report(parsed: DataFrame) -> DataFrame:
    objects = object_records(parsed).select("seq", "source_file", F.explode(F.json_object_keys("raw")).alias("key"))
    unknown = objects.where(~F.col("key").isin(*DECLARED_KEYS))
    return unknown.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("seq").alias("first_seq"),
        F.min_by("source_file", "seq").alias("first_source_file"),
    )


def details_key_profile(parsed: DataFrame) -> DataFrame:
    """Keys inside details, when details is an object or a string holding
    exactly one JSON object."""
    kind, text = F.col("kind")["details"], F.col("txt")["details"]
    candidates = (
        object_records(parsed)
        .where(kind.isin("object", "string"))
        .select(text.alias("details_text"))
        .withColumn("_wrapped", jf.wrap_record(F.col("details_text")))
        .withColumn("_doc", F.expr(jf.record_from_wrapped_sql("_wrapped")))
        .where(F.col("_doc").isNotNull() & (jf.first_char(F.col("details_text")) == "{"))
    )
    keyed = _keys_with_kinds(candidates.select("details_text"), F.col("details_text"))
    return keyed.groupBy(F.col("key").alias("detail_key")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("key_kind") == "null").alias("n_null"),
        F.count_if(F.col("key_kind").isin("object", "array")).alias("n_nested"),
    )


def null_rate_profile(valid: DataFrame) -> DataFrame:
    """Per data column of the valid rows: rows, NULLs, and empty values (no
    list elements, or text that is empty or only white space)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in DATA_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__null"))
        if c in LIST_FIELDS:
            empty = F.size(col) == 0
        elif c in ("average_rating", "rating_number"):
            empty = F.lit(False)
        else:
            empty = col.rlike(r"(?U)^\s*$")
        aggs.append(F.count_if(F.coalesce(empty, F.lit(False))).alias(f"{c}__empty"))
    wide = valid.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__empty").alias("n_empty"))
        for c in DATA_COLUMNS
    ]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def repeated_source_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines with identical raw text. Lines are grouped by a SHA-256
    of the text, so the shuffle carries 32 bytes per line, not the text."""
    hashed = lines.where(F.col("raw").isNotNull()).select("seq", F.sha2(F.col("raw"), 256).alias("_h"))
    return (
        hashed.groupBy("_h")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .drop("_h")
    )


def product_redelivery_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("title").alias("n_distinct_titles"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def late_lines(lines: DataFrame, n_lines: int) -> DataFrame:
    """Lines fetched earlier than the latest fetch among all earlier lines."""
    fetched = lines.select("seq", "source_file", "fetched_at")
    with_max = running_max_before(fetched, "seq", "fetched_at", "_latest_before", key_span=n_lines)
    return with_max.where(
        F.col("fetched_at").isNotNull() & (F.col("fetched_at") < F.col("_latest_before"))
    ).select("seq", "source_file", "fetched_at", seconds_between(F.col("fetched_at"), F.col("_latest_before")).alias("lag_seconds"))


def dangling_bought_together(valid: DataFrame) -> DataFrame:
    """Referenced ids that no valid row describes, with the number of rows
    referencing each. One pass emits every id in a row with its role (listed
    once per row, or described) and one grouped aggregate decides."""
    refs = F.transform(
        F.array_distinct(F.filter("bought_together", lambda x: x.isNotNull())),
        lambda x: F.struct(x.alias("ref_id"), F.lit(1).alias("refs"), F.lit(0).alias("described")),
    )
    own = F.when(
        F.col("parent_asin").isNotNull(),
        F.array(F.struct(F.col("parent_asin").alias("ref_id"), F.lit(0).alias("refs"), F.lit(1).alias("described"))),
    ).otherwise(F.array().cast("array<struct<ref_id:string,refs:int,described:int>>"))
    roles = valid.select(F.inline(F.concat(refs, own)))
    return (
        roles.groupBy("ref_id")
        .agg(F.sum("refs").cast("bigint").alias("n_referencing"), F.max("described").alias("_described"))
        .where((F.col("_described") == 0) & (F.col("n_referencing") > 0))
        .drop("_described")
    )


def source_file_summary(normalized_lines: DataFrame) -> DataFrame:
    """normalized_lines: one row per line with source_file, line_no, fetched_at
    and reject_reason."""
    valid = F.col("reject_reason").isNull()
    return normalized_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max("line_no").alias("max_line_no"),
    )


def reject_reason_summary(rejected_lines: DataFrame) -> DataFrame:
    return rejected_lines.groupBy("source_file", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("line_no").alias("first_line_no")
    )


def reject_examples(rejected_lines: DataFrame, k: int = EXAMPLES_PER_GROUP) -> DataFrame:
    """The ``k`` rejected lines with the smallest seq per (config, reason).

    ``row_number() <= k`` over a window is planned with a partial group limit
    before the shuffle, so a hot group moves at most ``k`` rows per task.
    """
    keyed = rejected_lines.select(
        F.split_part(F.col("source_file"), F.lit("/"), F.lit(1)).alias("config"), "reject_reason", "seq", "raw"
    )
    ranked = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("config", "reject_reason").orderBy("seq"))
    )
    return ranked.where(F.col("_r") <= k).select("config", "reject_reason", "seq", "raw")


# Reference SQL (DuckDB dialect) over the stored tables, used to test the
# profiles above. seq is the 0-based rank of line_id.

REPEATED_SOURCE_LINES_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS seq, raw FROM meta_lines)
SELECT MIN(seq) AS first_seq, MAX(seq) AS last_seq, COUNT(*) AS n_copies
FROM s WHERE raw IS NOT NULL GROUP BY raw HAVING COUNT(*) > 1
"""

LATE_LINES_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS seq, source_file, fetched_at FROM meta_lines),
m AS (SELECT *, MAX(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM s)
SELECT seq, source_file, fetched_at, (epoch_us(latest_before) - epoch_us(fetched_at)) / 1e6 AS lag_seconds
FROM m WHERE fetched_at IS NOT NULL AND fetched_at < latest_before
"""
