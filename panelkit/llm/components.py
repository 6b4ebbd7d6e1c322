"""Connected components of an edge list, by alternating large-star and small-star steps.

Each step is a grouped minimum (combined before the shuffle) joined back to the
edges, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    linked = both.join(low, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        low.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (columns ``a``, ``b``); the component is its smallest id.

    Self-links and repeated or null edges do no harm; an id that has no link to
    another id is left out.  The step tables are written under the checkpoint
    folder, so a lost executor costs one step at most.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        grown = _star(_star(edges, True).where("a <> b").distinct(), False).where("a <> b").distinct()
        edges = materialize(grown, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select("b", F.col("b").alias("component")).distinct().withColumnRenamed("b", "id"))
        before = now
