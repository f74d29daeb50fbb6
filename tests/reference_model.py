"""A plain-Python statement of the record rules, for checking the Spark plans.

It works one line at a time with the standard json module and is only meant
for the small inputs the tests use.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

DECLARED = (
    "main_cat", "title", "average_rating", "rating_number", "features", "description", "price", "images",
    "videos", "store", "categories", "details", "parent_asin", "bought_together", "subtitle", "author",
)
LISTS = ("features", "description", "images", "videos", "categories", "bought_together")
TEXTS = ("main_cat", "title", "price", "store", "details", "parent_asin", "subtitle", "author")
_BLANK = "[ \t\n\x0b\f\r]"
_DECIMAL = re.compile(f"{_BLANK}*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?{_BLANK}*")
_INTEGER = re.compile(f"{_BLANK}*[+-]?\\d+{_BLANK}*")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class Num(str):
    """A JSON number, kept as written."""


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def load(raw):
    """(status, value) under strict JSON."""
    if raw is None:
        return "not_an_object", None
    try:
        value = json.loads(raw, object_pairs_hook=_pairs, parse_float=Num, parse_int=Num, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return "malformed_json", None
    return ("object" if isinstance(value, dict) else "not_an_object"), value


def kind(value, present=True):
    if not present:
        return None
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, Num):
        return "number"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "string"


def compact(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(compact(v) for v in value) + "]"
    if isinstance(value, Num):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if value is None:
        return "null"
    return json.dumps(value, ensure_ascii=False)


def element_text(value):
    if value is None:
        return None
    if isinstance(value, (dict, list)):
        return compact(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def as_list(record, key):
    value = record.get(key)
    if isinstance(value, list):
        return [element_text(v) for v in value]
    return []


def as_text(record, key):
    if key not in record or record[key] is None:
        return None
    value = record[key]
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, (dict, list)):
        return compact(value) if value else None
    return str(value)


def as_double(record):
    if "average_rating" not in record or record["average_rating"] is None:
        return None, True
    v = record["average_rating"]
    if isinstance(v, (dict, list)):
        return None, not v
    if isinstance(v, bool):
        return (1.0 if v else 0.0), True
    if isinstance(v, Num):
        return float(v), True
    if _DECIMAL.fullmatch(v):
        return float(v.strip(" \t\n\x0b\f\r")), True
    return None, False


def _in_range(n):
    return (n, True) if LONG_MIN <= n <= LONG_MAX else (None, False)


def as_bigint(record):
    if "rating_number" not in record or record["rating_number"] is None:
        return None, True
    v = record["rating_number"]
    if isinstance(v, (dict, list)):
        return None, not v
    if isinstance(v, bool):
        return (1 if v else 0), True
    if isinstance(v, Num):
        try:
            return _in_range(int(Decimal(str(v))))
        except (InvalidOperation, OverflowError):
            return None, False
    if _INTEGER.fullmatch(v):
        return _in_range(int(v.strip(" \t\n\x0b\f\r")))
    return None, False


def normalize(raw):
    """(reject_reason, {column: value}) for one raw line; stamps excluded."""
    status, record = load(raw)
    if status != "object":
        return status, None
    rating, rating_ok = as_double(record)
    count, count_ok = as_bigint(record)
    if not rating_ok:
        return "bad_average_rating", None
    if not count_ok:
        return "bad_rating_number", None
    row = {k: as_list(record, k) for k in LISTS}
    row.update({k: as_text(record, k) for k in TEXTS})
    row["average_rating"] = rating
    row["rating_number"] = count
    return None, row
