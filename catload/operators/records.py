"""Parse raw lines, convert declared fields and set invalid records aside.

``parse_lines`` is the single place where a line's JSON is parsed. Its output
carries, per line, the parse status, a VARIANT of the record, the text of each
declared key and each key's JSON kind; every conversion below is a projection
of those columns.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from catload.functions import json_fields as jf
from catload.schema import DECLARED_AS_TEXT, DECLARED_KEYS, DECLARED_WITH_LISTS, LIST_FIELDS, TARGET_COLUMNS, TEXT_FIELDS

#: The instant that the named jobs stamp when they are given none, so that their results can be repeated.
DEFAULT_T = datetime(2024, 1, 1, tzinfo=timezone.utc)

OTHER_KEYS = "other_keys"
OTHER_KEY = StructType([StructField("key", StringType()), StructField("value", StringType())])


# When a value's text alone cannot decide its rule. Outside these cases a
# string and a number with the same text convert alike, so the VARIANT need
# not be asked for the value's kind.
_AMBIGUOUS_TEXT = {
    **{k: "startswith({t}, '[')" for k in LIST_FIELDS},
    **{k: "{t} IN ('true', 'false', '{{}}', '[]')" for k in TEXT_FIELDS},
    "average_rating": "({t} IN ('true', 'false') OR startswith({t}, '[') OR startswith({t}, '{{'))",
    "rating_number": "NOT ({t} RLIKE '^-?[0-9]+$')",
}


def _kind_sql(key: str, exact: bool, lists_parsed: bool) -> str:
    exact_kind = jf.kind_from_schema_sql(jf.key_schema_sql("doc", key))
    if exact:
        return exact_kind
    if lists_parsed and key in LIST_FIELDS:
        return "CAST(NULL AS STRING)"
    text = f"txt.{jf.quoted(key)}"
    return (
        f"CASE WHEN {text} IS NULL THEN 'null' WHEN {_AMBIGUOUS_TEXT[key].format(t=text)} THEN {exact_kind}"
        f" ELSE 'plain' END"
    )


def _as_written(key: str, kind: DataType) -> Column:
    value, raw = F.col(f"_marked.{jf.quoted(key)}"), F.col("raw")
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: jf.unmark_numbers(x, raw)).alias(key)
    return jf.unmark_numbers(value, raw).alias(key)


def parse_lines(lines: DataFrame, exact_kinds: bool = False) -> DataFrame:
    """Add parse_status, doc (VARIANT), txt (declared keys as text) and kind
    (declared keys' JSON kinds). doc, txt and kind are NULL unless the line
    is a JSON object.

    With ``exact_kinds`` every declared key gets its JSON kind (NULL when
    absent), as the profiles need. Otherwise the kind is looked up only when
    the text leaves the rule open: 'null' stands for absent or null and
    'plain' for a string or number whose text decides the rule alone. This
    skips most VARIANT lookups, the costliest step after the parse.

    List keys are read as lists in the same text parse when from_json may
    return partial results (the default); a value that is not an array then
    reads as NULL and becomes []. Otherwise they are read as text and parsed
    again when their kind is 'array'.

    Each costly step (the VARIANT parse, the text parse) sits in its own
    column so that it runs once per line.
    """
    is_object = "parse_status = 'object'"
    spark = lines.sparkSession
    lists_parsed = spark.conf.get("spark.sql.json.enablePartialResults", "true").lower() == "true"
    text_schema = DECLARED_WITH_LISTS if lists_parsed else DECLARED_AS_TEXT
    kinds = ", ".join(f"{jf.sql_string(k)}, {_kind_sql(k, exact_kinds, lists_parsed)}" for k in DECLARED_KEYS)
    return (
        lines.withColumns({"_wrapped": jf.wrap_record(F.col("raw")), "_first": jf.first_char(F.col("raw"))})
        .withColumn("_doc", F.expr(jf.record_from_wrapped_sql("_wrapped")))
        .withColumn("parse_status", F.expr(jf.parse_status_sql("raw", "_doc", "_first")))
        .withColumns({
            "doc": F.expr(f"CASE WHEN {is_object} THEN _doc END"),
            "_marked": F.when(F.expr(is_object), F.from_json(jf.mark_numbers(F.col("raw")), text_schema)),
        })
        .withColumn("txt", F.when(F.expr(is_object), F.struct(*[_as_written(f.name, f.dataType) for f in text_schema])))
        .withColumn("kind", F.expr(f"CASE WHEN {is_object} THEN named_struct({kinds}) END"))
        .drop("_wrapped", "_first", "_doc", "_marked")
    )


def _txt(key: str) -> str:
    return f"txt.{jf.quoted(key)}"


def _kind(key: str) -> str:
    return f"kind.{jf.quoted(key)}"


def _lists_parsed(parsed: DataFrame) -> bool:
    txt = parsed.schema["txt"].dataType
    return isinstance(txt[LIST_FIELDS[0]].dataType, ArrayType)


def _list_sql(parsed: DataFrame, key: str) -> str:
    if _lists_parsed(parsed):
        return f"coalesce({_txt(key)}, CAST(array() AS ARRAY<STRING>))"
    return jf.as_string_list_sql(_kind(key), _txt(key))


def list_columns(parsed: DataFrame) -> list[Column]:
    return [F.expr(_list_sql(parsed, k)).alias(k) for k in LIST_FIELDS]


def text_columns() -> list[Column]:
    return [F.expr(jf.as_text_sql(_kind(k), _txt(k))).alias(k) for k in TEXT_FIELDS]


def rating_columns() -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    rating, rating_ok = jf.as_double_sql(_kind("average_rating"), _txt("average_rating"))
    count, count_ok = jf.as_bigint_sql(_kind("rating_number"), _txt("rating_number"))
    return (F.expr(rating), F.expr(rating_ok)), (F.expr(count), F.expr(count_ok))


def stamp_columns(at: datetime | None = None) -> list[Column]:
    """ingestion_timestamp = at (now when not given), ingestion_date = the UTC date of at."""
    at = at or datetime.now(timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    day = at.astimezone(timezone.utc).date()
    return [
        F.lit(at).cast("timestamp").alias("ingestion_timestamp"),
        F.lit(day).cast("date").alias("ingestion_date"),
    ]


def scan_lines(lines: DataFrame) -> DataFrame:
    """seq, line_id, source_file, line_no, raw and parse_status per line."""
    return parse_lines(lines).select("seq", "line_id", "source_file", "line_no", "raw", "parse_status")


def object_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parse_status") == "object")


def array_or_empty(parsed: DataFrame) -> DataFrame:
    return object_records(parsed).select("seq", *list_columns(parsed))


def coerce_double(parsed: DataFrame) -> DataFrame:
    (value, ok), _ = rating_columns()
    return object_records(parsed).select("seq", value.alias("average_rating"), ok.alias("ok"))


def coerce_bigint(parsed: DataFrame) -> DataFrame:
    _, (value, ok) = rating_columns()
    return object_records(parsed).select("seq", value.alias("rating_number"), ok.alias("ok"))


def coerce_string(parsed: DataFrame) -> DataFrame:
    return object_records(parsed).select("seq", *text_columns())


def nested_to_json(parsed: DataFrame) -> DataFrame:
    """One row per object record and non-list key holding an object or array,
    with the value as compact JSON text in source order; empty ones NULL."""
    keyed = object_records(parsed).select(
        "seq", "raw", F.explode(F.from_json(F.col("raw"), "map<string,variant>")).alias("field", "value")
    )
    nested = keyed.where(
        F.expr(jf.variant_kind_sql("value")).isin("object", "array") & ~F.col("field").isin(*LIST_FIELDS)
    )
    text = jf.unmark_numbers(F.from_json(jf.mark_numbers(F.col("raw")), "map<string,string>")[F.col("field")], F.col("raw"))
    return nested.select(
        "seq", "field", F.when(text.isin("{}", "[]"), F.lit(None).cast("string")).otherwise(text).alias("json_text")
    )


def keys_as_text(raw: Column, leave_out: tuple[str, ...] = ()) -> Column:
    """The top-level keys of a JSON object with their values as text, but for
    those to leave out: a list of key and value, in ascending order of key."""
    texts = F.from_json(jf.mark_numbers(raw), "map<string,string>")
    kept = F.map_filter(texts, lambda k, _: ~k.isin(*leave_out)) if leave_out else texts
    values = F.from_json(raw, "map<string,variant>")

    def as_text(entry: Column) -> Column:
        text = jf.unmark_numbers(entry["value"], raw)
        kind = F.schema_of_variant(values[entry["key"]])  # asked for only where the text leaves it open
        text = F.when(text.isin("true", "false") & (kind == "BOOLEAN"), F.initcap(text)).when(
            text.isin("{}", "[]") & (kind != "STRING"), F.lit(None)).otherwise(text)
        return F.struct(entry["key"].alias("key"), text.alias("value"))

    return F.array_sort(F.transform(F.map_entries(kept), as_text))


def other_keys_column() -> Column:
    """The record's keys outside the declared schema. The stamps' names count
    as declared, since a load sets them. Records without such keys are not read again."""
    known = ", ".join(jf.sql_string(k) for k in TARGET_COLUMNS)
    found = F.expr(f"size(array_except(json_object_keys(raw), array({known}))) > 0")
    return F.when(found, keys_as_text(F.col("raw"), TARGET_COLUMNS)).otherwise(F.array()).cast(ArrayType(OTHER_KEY))


def normalize(parsed: DataFrame, at: datetime | None = None, keep: tuple[str, ...] = ("seq",), other_keys: bool = False) -> DataFrame:
    """Typed target columns plus reject_reason for every parsed line.

    Rejected lines keep NULL in all target columns. Unknown keys are dropped,
    or kept in the column ``other_keys`` when that is asked for.
    """
    _, rating_ok = jf.as_double_sql(_kind("average_rating"), _txt("average_rating"))
    _, count_ok = jf.as_bigint_sql(_kind("rating_number"), _txt("rating_number"))
    reason = (
        f"CASE WHEN parse_status <> 'object' THEN parse_status WHEN NOT {rating_ok} THEN 'bad_average_rating'"
        f" WHEN NOT {count_ok} THEN 'bad_rating_number' END"
    )
    rating, _ = jf.as_double_sql(_kind("average_rating"), _txt("average_rating"))
    count, _ = jf.as_bigint_sql(_kind("rating_number"), _txt("rating_number"))
    typed = {
        **{k: _list_sql(parsed, k) for k in LIST_FIELDS},
        **{k: jf.as_text_sql(_kind(k), _txt(k)) for k in TEXT_FIELDS},
        "average_rating": rating,
        "rating_number": count,
    }
    stamps = dict(zip(("ingestion_timestamp", "ingestion_date"), stamp_columns(at)))
    with_reason = parsed.withColumn("reject_reason", F.expr(reason))
    out = []
    for c in TARGET_COLUMNS:
        if c in typed:
            out.append(F.expr(f"CASE WHEN reject_reason IS NULL THEN {typed[c]} END").alias(c))
        else:
            out.append(F.when(F.col("reject_reason").isNull(), stamps[c]).alias(c))
    if other_keys:
        out.append(F.when(F.col("reject_reason").isNull(), other_keys_column()).alias(OTHER_KEYS))
    return with_reason.select(*keep, *out, "reject_reason")


def _keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as one generator step.

    A plain filter on reject_reason would be pushed below the conversion
    projections and inline the whole parse into its condition, which makes
    planning slow. Exploding a zero- or one-element array keeps the same rows
    in one pass and gives the optimizer nothing to push down.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def valid_rows(normalized: DataFrame) -> DataFrame:
    """Rows whose reject_reason is NULL, without the reason column."""
    cols = [c for c in normalized.columns if c != "reject_reason"]
    return _keep_where(normalized, F.col("reject_reason").isNull(), cols)


def rejected_rows(normalized: DataFrame) -> DataFrame:
    """Rows whose reject_reason is set."""
    return _keep_where(normalized, F.col("reject_reason").isNotNull(), list(normalized.columns))
