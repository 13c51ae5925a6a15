"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (a, b: long, as random as hashes are) its component, as (node, root).

    Each round maps every node to the least among itself and its neighbours and draws the edges
    between the mapped nodes, until none is left. With random node values that takes a number of
    rounds that grows with the logarithm of the longest path. Aggregates are partial first, so a
    node with very many neighbours is no burden. Rounds are written down, which cuts their lineage."""
    found = None
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        step = stored(step, "least-neighbours")
        if found is None:
            found = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        a, b = (step.select(F.col("node").alias(c), F.col("root").alias(f"new_{c}")) for c in "ab")
        moved = edges.join(a, "a").join(b, "b").where("new_a <> new_b")
        edges = stored(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return stored(found, "components")
