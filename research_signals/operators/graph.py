"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star method (Kiveris et al., 2014,
"Connected Components in MapReduce and Beyond"), which converges in
O(log^2 n) rounds and never materialises all pairs of a component: every
round is two aggregations and two joins over the current edge set, whose size
never exceeds the input edge count. The edge set is checkpointed to the
session's checkpoint folder each round, so lineage stays one round long and a
lost executor only recomputes the current round. The per-node minimum is stored
before it is joined to the edges: both sides of that join are then plain
shuffles, and adaptive execution can split the edges of a node that holds a
large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.workspace import shared_dir


def _directed(edges: DataFrame) -> DataFrame:
    """Both orientations of every undirected edge (u, v)."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a = larger end, b = smaller end), distinct, no loops."""
    return pairs.filter(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    d = _directed(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = d.join(m.checkpoint(), "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = _directed(edges).filter(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    linked = smaller.join(m, "u")
    out = linked.select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
        m.select(F.col("u").alias("x"), F.col("m").alias("y")))
    return _canonical(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node is either a centre or has exactly one edge, to a
    smaller centre: then each component is a star around its smallest node."""
    roles = edges.select(F.col("a").alias("n"), F.lit(1).alias("hi"), F.lit(0).alias("lo")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("hi"), F.lit(1).alias("lo")))
    bad = roles.groupBy("n").agg(F.sum("hi").alias("h"), F.max("lo").alias("l")).filter(
        (F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") == 1)))
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    nodes: column `node`; edges: columns `a`, `b` (undirected; loops and repeats
    allowed). Returns `node`, `component`. Nodes without edges are their own
    component.
    """
    shared_dir(nodes.sparkSession)  # make sure a checkpoint folder is configured
    current = _canonical(edges.select(F.col("a").alias("x"), F.col("b").alias("y"))).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    all_nodes = nodes.select("node").distinct()
    return all_nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
