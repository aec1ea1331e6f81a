"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge.

    ``edges`` has two columns of numbers.  Each round ties all larger
    neighbours of a node to its smallest neighbour, then all smaller ones,
    until every component is a star; the number of rounds grows with the
    logarithm of the graph.  Every round is written to the shared checkpoint
    folder.  Null ends, loops and repeated edges change nothing.
    """
    a, b = edges.columns
    links = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == state:
            return links.select("node", F.col("other").alias("component"))
        state = mark
        both = links.union(links.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = large.join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = stored(small.union(lowest).where(F.col("node") != F.col("other")).distinct(), "links")
