"""Column expressions that turn loosely typed JSON values into target types.

Every rule here is a built-in Spark SQL expression, so a whole record converts
inside whole-stage code generation with no Python in the task. Two views of a
record are combined:

* a VARIANT of the whole line (``wrap_record`` / ``record_from_wrapped_sql``),
  which tells the JSON kind of each value and rejects malformed text,
  duplicate keys and bare ``NaN``;
* the text of each value (``from_json`` with string fields), which keeps
  strings decoded, numbers as written and nested values as compact JSON with
  keys in source order.

The rules are written as SQL text over column names (the ``*_sql``
functions); ``F.expr`` turns one rule into one column in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker appended after the line inside a JSON array; a line that is one
# complete JSON value parses to exactly [value, marker].
_END_MARK = "#end-of-record#"

# JSON white space allowed around a value.
_JSON_BLANK = "[ \\t\\r\\n]"

# A decimal number with optional sign, fraction and exponent, blanks around.
DECIMAL_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
# An optional sign and digits only, blanks around.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"
_PLAIN_NUMBER = r"^(-?\d+)(\.\d+)?$"

# Put before a number inside quotes, so that the text parse keeps it as written.
NUMBER_MARK = "#number-as-written#"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_TOKEN = rf"\G((?:[^\"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)"
_MARKED_TOKEN = f'$1"{NUMBER_MARK}$2"'
_MARKED_NUMBER = f'"?{NUMBER_MARK}([0-9.eE+-]+)"?'


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def wrap_record(raw: Column) -> Column:
    """VARIANT of the array ``[raw, marker]``; see ``record_from_wrapped_sql``.

    ``try_parse_json`` stops after the first value, so the line is wrapped in
    an array with a trailing marker; trailing text then fails the parse or
    shifts the marker. Keep the result in its own column so the parse runs
    once per line.
    """
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_END_MARK}"]')))


def record_from_wrapped_sql(wrapped: str) -> str:
    """VARIANT of the line when it held exactly one strict JSON value, else NULL."""
    return (
        f"CASE WHEN coalesce(try_variant_get({wrapped}, '$[1]', 'string') = {sql_string(_END_MARK)}"
        f" AND variant_get({wrapped}, '$[2]', 'variant') IS NULL, false)"
        f" THEN variant_get({wrapped}, '$[0]', 'variant') END"
    )


def mark_numbers(raw: Column) -> Column:
    """The line with every number outside strings turned into a marked string.

    ``from_json`` prints numbers anew when it reads them as text (``29.90``
    becomes ``29.9``); strings it keeps. A line that holds the mark itself is
    left as it is, so that real text is never taken for a number."""
    marked = F.regexp_replace(raw, _NUMBER_TOKEN, _MARKED_TOKEN)
    return F.when(F.contains(raw, F.lit(NUMBER_MARK)), raw).otherwise(marked)


def unmark_numbers(text: Column, raw: Column) -> Column:
    """A value read from a marked line, its numbers as written in ``raw``."""
    marked = F.contains(text, F.lit(NUMBER_MARK)) & ~F.contains(raw, F.lit(NUMBER_MARK))
    return F.when(marked, F.regexp_replace(text, _MARKED_NUMBER, "$1")).otherwise(text)


def first_char(raw: Column) -> Column:
    """First non-blank character of a line."""
    return F.regexp_extract(raw, f"^{_JSON_BLANK}*(.)", 1)


def parse_status_sql(raw: str, doc: str, first: str) -> str:
    """'object', 'not_an_object' or 'malformed_json' for a raw line."""
    return (
        f"CASE WHEN {raw} IS NULL THEN 'not_an_object' WHEN {doc} IS NULL THEN 'malformed_json'"
        f" WHEN {first} = '{{' THEN 'object' ELSE 'not_an_object' END"
    )


def kind_from_schema_sql(schema: str) -> str:
    """JSON kind from ``schema_of_variant`` of a value; NULL when absent.

    The rules below also accept 'plain': a string or number whose text alone
    decides the rule (see ``parse_lines``).
    """
    return (
        f"CASE WHEN {schema} IS NULL THEN CAST(NULL AS STRING) WHEN {schema} = 'VOID' THEN 'null'"
        f" WHEN startswith({schema}, 'OBJECT') THEN 'object' WHEN startswith({schema}, 'ARRAY') THEN 'array'"
        f" WHEN {schema} = 'STRING' THEN 'string' WHEN {schema} = 'BOOLEAN' THEN 'boolean' ELSE 'number' END"
    )


def key_schema_sql(doc: str, key: str) -> str:
    """``schema_of_variant`` of top-level ``key`` of an object VARIANT."""
    path = "$['" + key + "']"
    return f"schema_of_variant(variant_get({doc}, {sql_string(path)}, 'variant'))"


def variant_kind_sql(value: str) -> str:
    """JSON kind of a VARIANT column; NULL when the value is absent."""
    return kind_from_schema_sql(f"schema_of_variant({value})")


def _empty_container_sql(kind: str, text: str) -> str:
    return f"({kind} IN ('object', 'array') AND {text} IN ('{{}}', '[]'))"


def as_string_list_sql(kind: str, text: str) -> str:
    """A JSON array as a list of element texts; anything else as []."""
    marked = f"regexp_replace({text}, {sql_string(_NUMBER_TOKEN)}, {sql_string(_MARKED_TOKEN)})"
    element = f"CASE WHEN contains({text}, '{NUMBER_MARK}') THEN x ELSE regexp_replace(x, {sql_string(_MARKED_NUMBER)}, '$1') END"
    source = f"CASE WHEN contains({text}, '{NUMBER_MARK}') THEN {text} ELSE {marked} END"
    return f"CASE WHEN {kind} = 'array' THEN transform(from_json({source}, 'array<string>'), x -> {element}) ELSE CAST(array() AS ARRAY<STRING>) END"


def as_text_sql(kind: str, text: str) -> str:
    """A value as text: strings as decoded, numbers as written, booleans as
    'True'/'False', non-empty containers as compact JSON, empty ones NULL."""
    return (
        f"CASE WHEN {kind} IS NULL OR {kind} = 'null' THEN CAST(NULL AS STRING)"
        f" WHEN {kind} = 'boolean' THEN CASE WHEN {text} = 'true' THEN 'True' ELSE 'False' END"
        f" WHEN {_empty_container_sql(kind, text)} THEN CAST(NULL AS STRING) ELSE {text} END"
    )


def as_double_sql(kind: str, text: str) -> tuple[str, str]:
    """(value, ok) for a double field; ok false rejects the record."""
    pattern = sql_string(DECIMAL_TEXT)
    value = (
        f"CAST(CASE WHEN {kind} = 'number' THEN try_cast({text} AS DOUBLE)"
        f" WHEN {kind} = 'boolean' THEN CASE WHEN {text} = 'true' THEN 1.0D ELSE 0.0D END"
        f" WHEN {kind} IN ('string', 'plain') AND {text} RLIKE {pattern}"
        f" THEN try_cast(regexp_extract({text}, {pattern}, 1) AS DOUBLE) END AS DOUBLE)"
    )
    ok = (
        f"coalesce(CASE WHEN {kind} IS NULL OR {kind} IN ('null', 'number', 'boolean') THEN true"
        f" WHEN {kind} IN ('object', 'array') THEN {_empty_container_sql(kind, text)}"
        f" ELSE {text} RLIKE {pattern} END, false)"
    )
    return value, ok


def as_bigint_sql(kind: str, text: str) -> tuple[str, str]:
    """(value, ok) for a 64-bit integer field; numbers truncate toward zero."""
    pattern = sql_string(INTEGER_TEXT)
    plain = sql_string(_PLAIN_NUMBER)
    number = (
        f"CASE WHEN {text} RLIKE {plain} THEN try_cast(regexp_extract({text}, {plain}, 1) AS BIGINT)"
        f" WHEN abs(try_cast({text} AS DOUBLE)) < 9.223372036854775808e18D THEN try_cast(try_cast({text} AS DOUBLE) AS BIGINT) END"
    )
    value = (
        f"CAST(CASE WHEN {kind} = 'number' THEN {number}"
        f" WHEN {kind} = 'boolean' THEN CASE WHEN {text} = 'true' THEN 1L ELSE 0L END"
        f" WHEN {kind} IN ('string', 'plain') AND {text} RLIKE {pattern}"
        f" THEN try_cast(regexp_extract({text}, {pattern}, 1) AS BIGINT) END AS BIGINT)"
    )
    ok = (
        f"coalesce(CASE WHEN {kind} IS NULL OR {kind} IN ('null', 'boolean') THEN true"
        f" WHEN {kind} IN ('object', 'array') THEN {_empty_container_sql(kind, text)}"
        f" ELSE ({value}) IS NOT NULL END, false)"
    )
    return value, ok


def double_from_string(text: Column) -> tuple[Column, Column]:
    """(value, ok) for a typed string column holding a rating."""
    decimal = F.regexp_extract(text, DECIMAL_TEXT, 1)
    ok = text.isNull() | text.rlike(DECIMAL_TEXT)
    return F.when(text.rlike(DECIMAL_TEXT), decimal.try_cast("double")), F.coalesce(ok, F.lit(False))


def bigint_from_double(value: Column) -> tuple[Column, Column]:
    """(value, ok) for a typed double count: truncated toward zero; NaN,
    infinities and values outside 64-bit range reject."""
    out = F.when(value < F.lit(9.223372036854775808e18), value.try_cast("bigint"))
    return out, value.isNull() | out.isNotNull()
