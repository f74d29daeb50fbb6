"""Connected components against a plain union-find."""

import random

from catload.operators.graph import components, connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_and_loose_nodes(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    nodes = spark.range(310).withColumnRenamed("id", "node_id")
    got = {r["node_id"]: r["component_id"] for r in connected_components(nodes, spark.createDataFrame(pairs, "src long, dst long")).collect()}
    want = union_find(pairs)
    assert got == {n: want.get(n, n) for n in range(310)}


def test_long_shuffled_chain_settles(spark):
    ids = list(range(10_000))
    random.Random(2).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = components(chain).collect()
    assert len(got) == 10_000
    assert {r["component_id"] for r in got} == {0}


def test_no_links(spark):
    assert components(spark.createDataFrame([], "src long, dst long")).collect() == []
    assert components(spark.createDataFrame([(3, 3)], "src long, dst long")).collect() == []
