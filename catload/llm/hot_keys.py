"""Joins of many rows with one row for each group, where a group may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many groups are broadcast whole.
SMALL_GROUPS = 250_000
#: Groups that hold at least this share of all rows are hot; there are never more of them than its inverse.
HOT_SHARE = 1e-4


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], n_rows: int, size: str, small: int = SMALL_GROUPS) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has each key once and in
    ``size`` the number of rows with it (of ``n_rows`` in all).

    Up to ``small`` groups are broadcast. Of more, only the hot ones are, so that no key
    gathers a large share of the rows in one task, and the rest is shuffled.
    """
    if groups.count() <= small:
        return rows.join(F.broadcast(groups), on, "left")
    is_hot = F.col(size) >= F.lit(n_rows * HOT_SHARE)
    met = rows.join(F.broadcast(groups.where(is_hot)), on, "left")
    rest = met.where(F.col(size).isNull()).select(*rows.columns).join(groups.where(~is_hot), on, "left")
    return met.where(F.col(size).isNotNull()).unionByName(rest)
