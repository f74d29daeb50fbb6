"""The trie of conversations that begin alike, with totals for every subtree.

A node stands for one distinct sequence of first turns and is named by its
depth and the smallest conversation that begins so. Turns that conversations
share need to be stored, tokenized or computed only once; the totals tell how
much each branch would save.

Totals over subtrees come from a centroid decomposition of the parent edges.
In each round every large component is cut at its centroid: the pieces below it
are summed up, the sums are added to the nodes on the path from the centroid to
the component's top, and the pieces go on by themselves. A round at least
halves a component, so even a chain of millions of turns needs only some tens of
rounds. Small components are added up inside tasks, many at a time.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catload.llm.hot_keys import join_groups
from catload.session import stored

#: A component with more nodes is cut by Spark; others are added up in a task.
COMPONENT_NODES = 1 << 16
#: Nodes that a task adds up at once, about.
BUCKET_NODES = 1 << 17
#: Characters of a text that order turns with equal number and role; a hash decides beyond them.
TIE_CHARACTERS = 50

TURN_ORDER = ("turn", "role", "start", "digest")
SUMS_SCHEMA = "node long, depth long, below_leaves long, below_saved long"


class Trie(NamedTuple):
    nodes: DataFrame  # node, depth, parent, n_convs, n_children, n_leaves, saved
    ends: DataFrame  # conv_id, depth, node: where each conversation ends


def _carried(turns: DataFrame, values: dict[str, Column], total: Callable, add: Callable) -> DataFrame:
    """Add each of ``values`` folded over the conversation's turns up to this
    one. A long conversation lies in several parts; what its earlier parts come
    to is one row for each part at most."""
    inside = Window.partitionBy("conv_id", "part").orderBy(*[F.asc_nulls_first(c) for c in TURN_ORDER]).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*[total(v).alias(n) for n, v in values.items()])
    earlier = parts.select("conv_id", "part", *[total(n).over(before).alias(f"before_{n}") for n in values])
    earlier = earlier.where(F.col(f"before_{next(iter(values))}").isNotNull())
    both = turns.join(F.broadcast(earlier), ["conv_id", "part"], "left")
    carried = {n: add(total(v).over(inside), F.coalesce(F.col(f"before_{n}"), F.lit(0))) for n, v in values.items()}
    return both.withColumns(carried).drop(*[f"before_{n}" for n in values])


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, from 1 in each
    conversation. NULL turns come first; equal ones follow role and text.
    NULL roles and texts become empty."""
    plain = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = plain.withColumns({"start": F.substring("text", 1, TIE_CHARACTERS), "digest": F.xxhash64("text")})
    parts = ordered.repartitionByRange("conv_id", *[F.asc_nulls_first(c) for c in TURN_ORDER]).withColumn("part", F.spark_partition_id())
    return _carried(stored(parts, "turns-in-parts"), {"place": F.lit(1)}, F.sum, lambda a, b: a + b)


def begin_alike(turns: DataFrame) -> DataFrame:
    """For every turn the first turns up to it as two hashes: conv_id, place, first, second, n_chars.

    Each turn's hash depends on its place, so hashes can be combined in any order."""
    numbered = stored(
        number_turns(turns).withColumn("n_chars", F.char_length("text")).withColumn("other", F.xxhash64(F.lit("second"), "text")).drop("text"),
        "numbered-turns")
    mixed = {"first": F.xxhash64("place", "role", "digest", "other"), "second": F.xxhash64("other", "digest", "role", "place")}
    return _carried(numbered, mixed, F.bit_xor, lambda a, b: a.bitwiseXOR(b)).select("conv_id", "place", "first", "second", "n_chars")


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text), turns ordered as in ``number_turns``.

    ``conv_ids`` (conv_id) may name conversations without turns; they end at
    the root. Rows without a conv_id are left out, repeated rows are turns of
    their own, other columns are ignored. Without conversations there is no node."""
    turns = turns.where(F.col("conv_id").isNotNull())
    prefixes = stored(begin_alike(turns), "turn-prefixes")
    convs = prefixes.groupBy("conv_id").agg(F.max("place").alias("length"))
    if conv_ids is not None:
        empty = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length")).where("conv_id IS NOT NULL")
        convs = convs.unionByName(empty).groupBy("conv_id").agg(F.max("length").alias("length"))
    convs = stored(convs, "conversations")
    root = convs.agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n"), F.sum("length").alias("turns")).first()
    n_turns = root["turns"] or 0

    rows = join_groups(prefixes, convs, ["conv_id"], n_turns, "length")
    key = ["place", "first", "second"]
    alike = stored(rows.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("n_chars").alias("n_chars"),
        F.sum(F.col("length") - F.col("place") + 1).alias("weight")), "trie-nodes")
    known = join_groups(prefixes, alike.select(*key, "node", "n_convs"), key, n_turns, "n_convs").select("conv_id", F.col("place").alias("depth"), "node")
    top = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root["node"]).cast("long").alias("node"))
    steps = stored(known.unionByName(top), "trie-steps")
    above = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    steps = stored(steps.join(above, ["conv_id", "depth"], "left"), "trie-paths")  # conv_id, depth, node, parent

    parents = steps.where("conv_id = node").select("node", "depth", "parent")
    first = convs.limit(1).select(
        F.lit(0).cast("long").alias("depth"), F.lit(root["node"]).cast("long").alias("node"), F.lit(root["n"]).alias("n_convs"),
        F.lit(0).alias("n_chars"), F.lit(n_turns + root["n"]).alias("weight"))
    nodes = alike.select(F.col("place").alias("depth"), "node", "n_convs", "n_chars", "weight").unionByName(first).join(parents, ["node", "depth"])
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "weight",
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).cast("long").alias("saved")), "trie-values")
    sums = subtree_sums(nodes, steps)
    ends = steps.join(convs.withColumnRenamed("length", "depth"), ["conv_id", "depth"]).select("conv_id", "depth", "node")
    named = sums.select("node", "depth", F.col("below_leaves").alias("n_leaves"), F.col("below_saved").alias("saved"))
    return Trie(nodes.drop("weight", "leaves", "saved").join(named, ["node", "depth"]), ends)


def subtree_sums(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """node, depth, below_leaves, below_saved: ``leaves`` and ``saved`` of each
    node summed over its subtree.

    ``steps`` tells each conversation's node and parent at every depth, and so
    a node's ancestor at any depth. ``weight`` is the number of turns at or
    below a node; the centroid is the lowest node with half its component's weight."""
    n_nodes, root = nodes.count(), nodes.where("depth = 0").first()
    start = {"more_leaves": 0, "more_saved": 0, "top": root and root["node"], "top_depth": 0}
    open_ = nodes.select(
        "node", "depth", "parent", "weight", "leaves", "saved", *[F.lit(v).cast("long").alias(n) for n, v in start.items()])
    done = []
    component = ["top", "top_depth"]
    while True:
        sizes = open_.groupBy(*component).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"))
        large = stored(sizes.where(F.col("n") > COMPONENT_NODES), "large-components")  # one for COMPONENT_NODES nodes at most
        if large.isEmpty():
            done.append(open_)
            break
        done.append(open_.join(F.broadcast(large), component, "left_anti"))
        held = open_.join(F.broadcast(large), component)
        centroids = held.where("2 * weight >= whole").groupBy(*component).agg(F.min_by(F.struct("node", "depth", "weight"), "weight").alias("c"))
        centroids = stored(centroids.select(*component, F.col("c.node").alias("c_node"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight")), "centroids")
        open_ = stored(_cut(held.drop("n", "whole"), F.broadcast(centroids), steps), "cut-components")
    sums = done[0]
    for more in done[1:]:
        sums = sums.unionByName(more)
    return _sum_small(sums, n_nodes)


def _cut(held: DataFrame, centroids: DataFrame, steps: DataFrame) -> DataFrame:
    """Cut each component at its centroid and add what lies below to the path above it."""
    component = ["top", "top_depth"]
    marked = held.join(centroids, component)
    # The step below the centroid's depth on the way to a node tells the piece that the node falls into.
    way = steps.select(F.col("conv_id").alias("node"), (F.col("depth") - 1).alias("c_depth"), F.col("node").alias("piece"), F.col("parent").alias("piece_parent"))
    deeper = marked.where("depth > c_depth").join(way, ["node", "c_depth"]).withColumn("below", F.col("piece_parent") == F.col("c_node"))
    path = steps.join(centroids, F.col("conv_id") == F.col("c_node")).where("depth <= c_depth").select(*component, steps["node"], "depth", F.lit(True).alias("on_path"))
    others = marked.where("depth <= c_depth").join(path, [*component, "node", "depth"], "left")
    totals = deeper.where("below").groupBy(*component).agg(F.sum("leaves").alias("t_leaves"), F.sum("saved").alias("t_saved"))
    at_centroid = (F.col("node") == F.col("c_node")) & (F.col("depth") == F.col("c_depth"))
    own = others.where(at_centroid).select(*component, F.col("leaves").alias("o_leaves"), F.col("saved").alias("o_saved"))
    totals = own.join(totals, component, "left")  # one row for each large component
    above = others.join(F.broadcast(totals), component)
    gain = lambda name: F.when(F.col("on_path"), F.coalesce(F.col(f"t_{name}"), F.lit(0)) + F.when(at_centroid, 0).otherwise(F.col(f"o_{name}"))).otherwise(0)
    kept = ["node", "depth", "parent", "leaves", "saved"]
    above = above.select(
        *kept, F.when(at_centroid, 1).when(F.col("on_path"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).cast("long").alias("weight"),
        (F.col("more_leaves") + gain("leaves")).alias("more_leaves"), (F.col("more_saved") + gain("saved")).alias("more_saved"),
        F.when(at_centroid, F.col("node")).otherwise(F.col("top")).alias("top"), F.when(at_centroid, F.col("depth")).otherwise(F.col("top_depth")).alias("top_depth"))
    below = deeper.select(
        *kept, "weight", "more_leaves", "more_saved",
        F.when(F.col("below"), F.col("piece")).otherwise(F.col("top")).alias("top"),
        F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
    return above.unionByName(below)


def _sum_small(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Add up whole small components in tasks, from the deepest nodes upwards."""

    def added(table: pa.Table) -> pa.Table:
        order = np.argsort(-table["depth"].to_numpy(), kind="stable")
        columns = {c: table[c].to_numpy()[order].tolist() for c in ("node", "depth", "leaves", "saved")}
        above = [table["above"][i].as_py() for i in order.tolist()]
        place = {key: i for i, key in enumerate(zip(columns["node"], columns["depth"], strict=True))}
        leaves, saved = columns["leaves"], columns["saved"]
        for i, (parent, depth) in enumerate(zip(above, columns["depth"], strict=True)):
            if parent is not None:
                at = place[parent, depth - 1]
                leaves[at] += leaves[i]
                saved[at] += saved[i]
        more = {c: table[f"more_{c}"].to_numpy()[order] for c in ("leaves", "saved")}
        return pa.table({"node": columns["node"], "depth": columns["depth"],
                         "below_leaves": more["leaves"] + leaves, "below_saved": more["saved"] + saved})

    is_top = (F.col("node") == F.col("top")) & (F.col("depth") == F.col("top_depth"))
    bucket = F.pmod(F.xxhash64("top", "top_depth"), F.lit(max(1, math.ceil(n_nodes / BUCKET_NODES)))).alias("bucket")
    return nodes.select(
        bucket, "node", "depth", F.when(~is_top, F.col("parent")).alias("above"), "leaves", "saved", "more_leaves", "more_saved"
    ).groupBy("bucket").applyInArrow(added, SUMS_SCHEMA)


def ends_digest(ends: DataFrame) -> DataFrame:
    """node, depth, ends_sha256: SHA-256 of the comma-joined ids, ascending, of
    the conversations that end at a node. Ids pass through one by one, so a
    node where very many end takes no memory."""
    names = ["node", "depth", "ends_sha256"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(names, ([at[0]], [at[1]], [digest.hexdigest()]), strict=True)))

        at, digest = None, None
        for batch in batches:
            for node, depth, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (node, depth) == at:
                    digest.update(b",%d" % conv_id)
                    continue
                if at:
                    yield row()
                at, digest = (node, depth), hashlib.sha256(b"%d" % conv_id)
        if at:
            yield row()

    ordered = ends.select("node", "depth", "conv_id").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return ordered.mapInArrow(digests, "node long, depth long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie: conv_id, depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (counted in characters: what
    storing each node of the subtree once saves) and ends_sha256."""
    trie = build_trie(turns, conv_ids)
    return trie.nodes.join(ends_digest(trie.ends), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
