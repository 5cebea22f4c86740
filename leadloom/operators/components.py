"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which converges in
O(log^2 n) rounds. Each round is a grouped minimum plus a join, so no node's
neighbourhood is ever collected into one task, and no pairs are enumerated
within a group: every edge maps to at most one new edge per step. The joins
are ones that adaptive execution can split, so a hub node with much of all
edges spreads over tasks. The edge set is checkpointed after each round to
keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, without self loops or repeats."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Every node links to the smallest node of its closed neighbourhood, seen
    # from each larger neighbour.
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("nm")).select("u", F.least("u", "nm").alias("m"))
    out = skew_join(both.where(F.col("v") > F.col("u")), m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    # Every node and its smaller neighbours link to the smallest of them.
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = skew_join(e, m, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(moved.unionByName(own))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every edge end that is not itself the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one type; edges with a null end
    are ignored. Rounds run until the graph is a set of stars.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _canonical(edges).checkpoint()
    while True:
        # In a set of stars no node is both a leaf (a "hi" end, once) and the
        # centre of another node (a "lo" end).
        leaves = e.groupBy(F.col("hi").alias("n")).agg(F.count(F.lit(1)).alias("links"))
        centres = e.select(F.col("lo").alias("n"), F.lit(True).alias("centre")).distinct()
        if leaves.join(centres, "n", "left").where((F.col("links") > 1) | F.col("centre")).isEmpty():
            return e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        e = _small_star(_large_star(e)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``
    of the same type. Returns ``(node, component)`` for every distinct node of
    ``nodes``; a node without edges is its own component. Only the edges take
    part in the rounds, so isolated nodes cost one join at the end.
    """
    labels = component_labels(edges)
    return (
        nodes.select("node").distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
