"""Connected components of a graph given as an edge table.

``components`` alternates two steps on the edges until they stop changing.
The large step links every greater neighbour of a node to the least node
around it; the small step links a node and its lesser neighbours to the least
of them. Both keep components intact, and what remains is one star per
component with its least node in the middle. Path lengths shrink
geometrically, so the number of rounds follows the logarithm of the longest
chain. Each round is grouped minima and joins; a node with very many links is
combined inside each task before its minimum is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catload.session import stored


def product_links(valid: DataFrame) -> DataFrame:
    """Edges (src, dst) between a product and each product in its
    bought-together list; NULL ends are dropped."""
    return valid.select(F.col("parent_asin").alias("src"), F.explode("bought_together").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def graph_nodes(valid: DataFrame) -> DataFrame:
    asins = valid.where(F.col("parent_asin").isNotNull()).select(F.col("parent_asin").alias("node_id"))
    refs = valid.select(F.explode("bought_together").alias("node_id")).where(F.col("node_id").isNotNull())
    return asins.unionByName(refs).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges are (hi, lo) with hi > lo; so is the result."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("_m")).select("node", F.least("node", "_m").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    lesser = edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return lesser.unionByName(least.withColumnRenamed("least", "lo"))


def components(links: DataFrame) -> DataFrame:
    """node_id and component_id, the least node of its component, for every
    node that ``links`` (src, dst; any direction, repeats allowed) connects to
    another. Nodes without links are left out."""
    edges = links.where("src <> dst").select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    edges = stored(edges.distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("node_id"), F.col("lo").alias("component_id")).unionByName(
                edges.select(F.col("lo").alias("node_id"), F.col("lo").alias("component_id")).distinct()
            )
        before = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "edges")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node_id and component_id for all ``nodes``; a node without links is its
    own component. Strings compare in binary order."""
    return nodes.select("node_id").join(components(edges), "node_id", "left").select(
        "node_id", F.coalesce("component_id", "node_id").alias("component_id")
    )
