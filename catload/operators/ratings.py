"""Products and customer ratings of the current catalogue, with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catload.operators.catalog import latest_versions

_OUTER_BLANKS = r"(?U)^\s++|(?<!\s)\s++\z"


def _name(column: str) -> Column:
    return F.nullif(F.regexp_replace(F.lower(column), _OUTER_BLANKS, ""), F.lit(""))


def catalog_rating_report(target: DataFrame) -> DataFrame:
    """One row for each category and store, each category, and everything:
    level, category, store, n_products, n_ratings and mean_rating.

    Names differ neither by case nor by outer white space; a missing name is a
    group of its own. The mean weighs each version's rating by its number of ratings. Without
    any product the row for everything is still there."""
    rated = (F.col("rating_number") > 0) & F.col("average_rating").isNotNull() & ~F.isnan("average_rating")
    number = F.when(rated, F.col("rating_number"))
    products = latest_versions(target).groupBy(_name("main_cat").alias("category"), _name("store").alias("store"), "parent_asin").agg(
        F.sum(number.cast("decimal(19,0)")).alias("ratings"), F.sum(number * F.col("average_rating")).alias("points"))
    none = F.lit(None).cast("string")
    levels = [("store", F.col("category"), F.col("store")), ("category", F.col("category"), none), ("all", none, none)]
    level = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), c.alias("category"), s.alias("store")) for n, c, s in levels]))
    counted = products.select(level.alias("of"), "parent_asin", "ratings", "points").select("of.*", "parent_asin", "ratings", "points")
    everything = target.sparkSession.range(1).select(F.lit("all").alias("level"))
    return counted.unionByName(everything, allowMissingColumns=True).groupBy("level", "category", "store").agg(
        F.count_distinct("parent_asin").alias("n_products"),
        F.coalesce(F.sum("ratings"), F.lit(0)).cast("decimal(38,0)").alias("n_ratings"),
        (F.sum("points") / F.sum("ratings").cast("double")).alias("mean_rating"),
    )
