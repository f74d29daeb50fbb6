"""Equal texts against reference SQL, a plain grouping, and colliding fingerprints."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catload.llm import exact_copies as X
from catload.llm import hot_keys
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, tables, folder):
    assert_same(X.document_copies(spark, tables[folder]), X.DOCUMENT_COPIES_SQL, tables[folder])


ROWS = [(i, f"text {i % 9}") for i in range(5, 60)] + [(i, "hot\tone" if i % 2 else "hot \n one") for i in range(100, 160)] + [
    (1, None), (2, ""), (3, " "), (4, "\n\r\x0b"), (None, "no id"), (None, "no id"), (None, "text 3"), (70, "again"), (70, "again"), (70, "other"),
    (80, "long " * 100_000), (81, "long  " * 100_000), (82, " "), (83, " ")]


def plain(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        want.update((i, ids[0], len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(ids))
    return want


def test_odd_rows_and_hot_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, fingerprint int").repartition(5)
    assert Counter(tuple(r) for r in X.find_copies(docs).collect()) == plain(ROWS)
    monkeypatch.setattr(X, "FILTER_ROWS", 10)
    monkeypatch.setattr(X, "RUN_ROWS", 4)
    monkeypatch.setattr(hot_keys, "SMALL_GROUPS", 0)
    monkeypatch.setattr(hot_keys, "HOT_SHARE", 0.3)
    assert Counter(tuple(r) for r in X.find_copies(docs).collect()) == plain(ROWS)
    assert X.find_copies(docs.limit(0)).count() == 0


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    monkeypatch.setattr(F, "xxhash64", lambda name: F.length(name).cast("long"))
    assert Counter(tuple(r) for r in X.find_copies(docs).collect()) == plain(ROWS)


def test_filters_merge_without_loss(spark, monkeypatch):
    monkeypatch.setattr(X, "FILTER_ROWS", 50)
    monkeypatch.setattr(X, "RUN_ROWS", 16)
    values = [hash((i, "x")) for i in range(300)] + [-1, 0, 2**63 - 1, -(2**63)] * 3 + [7] * 500
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(6)
    got = {tuple(r) for r in X.repeated_fingerprints(frame, len(values)).collect()}
    assert got == {(v, n) for v, n in Counter(values).items() if n > 1}
