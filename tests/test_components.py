"""Connected components against a union-find brute force on random and odd graphs."""

import random

import pytest

from leadloom.operators.components import connected_components


def brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def run(spark, nodes, edges):
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges or [], "a string, b string")
    return {r["node"]: r["component"] for r in connected_components(nd, ed).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    assert run(spark, nodes, edges) == brute_force(nodes, edges)


def test_long_chain_star_and_self_loops(spark):
    nodes = [f"c{i:03d}" for i in range(64)] + ["hub"] + [f"s{i}" for i in range(20)] + ["alone"]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(63)][::-1]
    star = [("hub", f"s{i}") for i in range(20)]
    loops = [("alone", "alone"), ("c005", "c005")]
    edges = chain + star + loops + chain[:5]
    assert run(spark, nodes, edges) == brute_force(nodes, edges)
