"""Product versions over time against plain Python."""
from datetime import date

import pytest
from catload.jobs import common as C
from catload.plans import targets as T
from catload.schema import TARGET_COLUMNS
from tests.helpers import multiset


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, tables):
    return tables[request.param]


def plain(value):
    return tuple(value) if isinstance(value, list) else "NaN" if value != value else value


def stored_rows(spark, folder):
    return C.table(spark, folder, "catalog_current").select(*TARGET_COLUMNS).collect()


def newest_loads(rows):
    load = lambda r: tuple((v is not None, v) for v in (r["ingestion_timestamp"], r["ingestion_date"]))
    key = lambda r: tuple((flag, value or 0) if flag else (flag, 0) for flag, value in load(r))
    best = {}
    for r in rows:
        if r["parent_asin"] is not None:
            best[r["parent_asin"]] = max(best.get(r["parent_asin"], ((False, 0), (False, 0))), key(r))
    return lambda r: r["parent_asin"] is not None and key(r) == best[r["parent_asin"]]


def test_expiring_again_removes_nothing(spark, tables, scratch_dir):
    table = T.target_with_rows(spark, scratch_dir, C.table(spark, tables["odd"], "catalog_current"))
    assert T.expire_versions(spark, table, date(2024, 7, 1)) > 0
    before = multiset(spark.table(table))
    assert T.expire_versions(spark, table, date(2024, 7, 1)) == 0
    assert multiset(spark.table(table)) == before
