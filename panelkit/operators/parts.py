"""Connected parts of a panel: sets of entities and periods linked through shared rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def count_parts(df: DataFrame, entity: str, time: str) -> int:
    """Number of connected parts of the bipartite graph of entities and periods.

    Each round gives every cluster of periods a random number and merges it into
    the smallest one it shares an entity with.  That removes a fixed share of the
    clusters that still have a neighbour, so the rounds grow with the logarithm
    of the number of periods, also along a chain of them.
    """
    named = df.select(F.col(entity).alias("entity"), F.xxhash64(F.col(time)).alias("cluster"))
    links = materialize(named.distinct(), "panel-links")
    turn = 0
    while links.groupBy("entity").count().where("count > 1").limit(1).count():
        turn += 1
        lowest = links.groupBy("entity").agg(F.min("cluster").alias("low"))
        into = links.join(lowest, "entity").groupBy("cluster").agg(F.min("low").alias("into"))
        merged = links.join(into, "cluster").select("entity", F.xxhash64("into", F.lit(turn)).alias("cluster"))
        links = materialize(merged.distinct(), "panel-links")
    return links.select("cluster").distinct().count()
