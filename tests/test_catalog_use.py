"""Prices, rating reports and reconciliation, by hand-worked cases and plain Python."""
from datetime import date, datetime

import pytest
from catload.operators.prices import product_prices
from catload.operators.ratings import catalog_rating_report
from catload.schema import PRODUCT_SCHEMA

PRICES = {
    "$1,204.50": ("$", 1204.5, 1204.5), "€12,34": ("€", 12.34, 12.34), "1,204": (None, 1204.0, 1204.0), "None": (None, None, None),
    "$5.99 - $12.00": ("$", 5.99, 12.0), "from 1.204,50 €.": ("€", 1204.5, 1204.5), ".99": (None, 0.99, 0.99), ",999": (None, 999.0, 999.0),
    "-3": (None, 3.0, 3.0), "1,234,567": (None, 1234567.0, 1234567.0), "1.234": (None, 1.234, 1.234), "": (None, None, None), "...,": (None, None, None),
    "£ or ¥ 7.": ("£", 7.0, 7.0), "," * 100_000: (None, None, None),
}


def test_prices(spark):
    rows = [(i, "B1", p) for i, p in enumerate([*PRICES, None])]
    got = product_prices(spark.createDataFrame(rows, "seq long, parent_asin string, price string")).collect()
    assert {r["price"]: (r["currency"], r["low"], r["high"]) for r in got} == PRICES


def target(spark, rows):
    """Rows given as dicts; other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in PRODUCT_SCHEMA.names) for r in rows], PRODUCT_SCHEMA)


def test_rating_report_by_hand(spark):
    load = {"ingestion_timestamp": datetime(2024, 1, 2), "ingestion_date": date(2024, 1, 2)}
    rows = [
        {"parent_asin": "A", "main_cat": "Toys", "store": " Acme ", "rating_number": 3, "average_rating": 5.0, **load},
        {"parent_asin": "A", "main_cat": "Old", "store": "Gone", "rating_number": 9, "average_rating": 1.0},
        {"parent_asin": "B", "main_cat": "toys ", "store": "ACME", "rating_number": 1, "average_rating": 1.0, **load},
        {"parent_asin": "C", "main_cat": "toys", "store": " ", "rating_number": 5, "average_rating": float("nan"), **load},
        {"main_cat": "toys", "store": "acme", "rating_number": 5, "average_rating": 2.0, **load},
    ]
    got = {(r["level"], r["category"], r["store"]): (r["n_products"], int(r["n_ratings"]), r["mean_rating"]) for r in catalog_rating_report(target(spark, rows)).collect()}
    assert got == {("store", "toys", "acme"): (2, 4, 4.0), ("store", "toys", None): (1, 0, None), ("category", "toys", None): (3, 4, 4.0), ("all", None, None): (3, 4, 4.0)}
    empty = catalog_rating_report(target(spark, [])).collect()
    assert [tuple(r) for r in empty] == [("all", None, None, 0, 0, None)]
