"""Running aggregates along an ordered key without a single-task window.

A window ordered over a whole table moves every row to one task. Here rows are
cut into blocks of consecutive keys; each block's total is computed with a
partial aggregate, the small table of block totals is prefix-summed and
broadcast, and the running value inside a block uses a window partitioned by
block. The block table has one row per ``block_size`` keys, so its size is
checked against the key range before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 16
MAX_BROADCAST_BLOCKS = 2_000_000


def _block(order_col: str, block_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")


def _maybe_broadcast(small: DataFrame, n_blocks: int) -> DataFrame:
    return F.broadcast(small) if n_blocks <= MAX_BROADCAST_BLOCKS else small


def running_sums(
    df: DataFrame,
    order_col: str,
    values: dict[str, Column],
    key_span: int,
    block_size: int = BLOCK_SIZE,
    inclusive: bool = True,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Add, for each name in ``values``, the sum of that value over all rows
    with a smaller ``order_col`` (and the row itself when ``inclusive``) and,
    when ``within`` names columns, the same values in them. These must not be
    NULL and take few different values.

    ``order_col`` must be a non-negative integer key; ``key_span`` bounds its
    largest value and so the number of blocks.
    """
    blocked = df.withColumn("_blk", _block(order_col, block_size))
    for name, value in values.items():
        blocked = blocked.withColumn(f"_v_{name}", value.cast("bigint"))
    totals = blocked.groupBy(*within, "_blk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.partitionBy(*within).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *within, "_blk", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*within, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    n_blocks = key_span // block_size + 1
    # With groups the number of rows has no bound known here, so Spark decides how to join.
    out = blocked.join(offsets if within else _maybe_broadcast(offsets, n_blocks), [*within, "_blk"])
    for n in values:
        out = out.withColumn(n, (F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0))).cast("bigint"))
    return out.drop("_blk", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, key_span: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a smaller
    ``order_col`` (NULL values ignored; NULL when there is none)."""
    blocked = df.withColumn("_blk", _block(order_col, block_size))
    totals = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.max("_bmax").over(earlier).alias("_omax"))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    n_blocks = key_span // block_size + 1
    return (
        blocked.join(_maybe_broadcast(offsets, n_blocks), "_blk")
        .withColumn(out_col, F.greatest(F.col("_omax"), F.max(value_col).over(inside)))
        .drop("_blk", "_omax")
    )
