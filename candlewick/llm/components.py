"""Connected components of an undirected graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import stored


def to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id among them and the node.

    With ``larger_only`` the neighbours above the node are linked, otherwise
    those below it and the node itself.  Either keeps the graph's components.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    if larger_only:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id, ``component``, of every ``node`` on an edge (a, b).

    Alternates the two steps of ``to_smallest`` until nothing changes; every
    node then links to its component's smallest id directly.  The number of
    rounds grows with the logarithm of the longest chain.  Each round is
    written to the work folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state = None
    while True:
        edges = stored(to_smallest(to_smallest(edges, larger_only=True), larger_only=False), "components")
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = edges.agg(F.count("*"), total).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
