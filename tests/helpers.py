"""Small inputs built by the tests."""

from __future__ import annotations

from catload.schema import LINES_SCHEMA

# Made up for the tests: a clean record and an invalid one.
GOOD = '{"title": "Clip", "average_rating": 4.2, "rating_number": 150, "parent_asin": "B000000001"}'
BAD = '{"average_rating": "n/a"}'


def lines_frame(spark, raws, partitions: int = 3):
    rows = [(i, f"meta_test/chunk-{i // 7:03d}.jsonl", i % 7 + 1, None, raw) for i, raw in enumerate(raws)]
    return spark.createDataFrame(rows, LINES_SCHEMA).repartition(partitions)


def multiset(df, columns=None):
    """Rows as a Counter of tuples (lists made hashable)."""
    from collections import Counter

    cols = columns or df.columns

    def norm(v):
        return tuple(v) if isinstance(v, list) else v

    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())
