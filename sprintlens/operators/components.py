"""Connected components of a graph too large for one task.

``connected_components`` alternates two steps on the edge list.  The large
star links each node's greater neighbours to the least node around it, and the
small star links its lesser neighbours to the least of them.  Both keep every
component connected, and the edges turn into one star per component around its
least node after about log n rounds, however long its chains are.

A node's least neighbour comes from a partially aggregated group-by.  It is joined
back from a stage of its own, so that adaptive execution can split a node with very
many neighbours over several tasks.  Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.operators.skew import in_own_stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    least = in_own_stage(least, "a")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the greater node ``a`` to the lesser ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(in_own_stage(least, "a"), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that some edge links to another one;
    ``component`` is the least node reachable.  Both columns have one
    orderable type.  Edges with NULL or equal ends are ignored."""
    stars = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
        .checkpoint()
    )
    # A sum of hashes tells whether a round changed any edge.
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = None
    while before != (now := tuple(stars.agg(state.alias("s")).first()["s"])):
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component, component_size) for every left node of ``edges``:
    the least left node of its component and the number of left nodes there."""
    # Left nodes sort first, so a component's least node is a left one.
    person = F.struct(F.lit(0).alias("side"), F.col(left).alias("name"))
    place = F.struct(F.lit(1).alias("side"), F.col(right).alias("name"))
    found = connected_components(edges.select(person.alias("l"), place.alias("r")), "l", "r")
    labels = found.where("node.side = 0").select(
        F.col("node.name").alias(left), F.col("component.name").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(in_own_stage(sizes, "component"), "component").select(left, "component", "component_size")
