"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min(F.least("high", "low")).alias("least"))
    return (both.join(smallest, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    ends = F.explode(F.array("high", "low")).alias("node")
    return (edges.join(smallest, "high").select(ends, "least").where("node <> least")
            .select(F.col("node").alias("high"), F.col("least").alias("low")).distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node that has an edge.

    Large-star and small-star steps alternate until the edges stop changing,
    which is when every node is tied to the smallest of its component.  The
    number of rounds grows with the logarithm of the longest chain.  The
    smallest neighbour is a map-side combined aggregate, so one node with most
    of the edges is reduced before the shuffle.  Every round is checkpointed to
    the shared checkpoint folder.  Edges with a null end, or from a node to
    itself, tie nothing and are left out.
    """
    start = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current = reliable_checkpoint(start.where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.expr("high <> low"))
                                  .distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        current = reliable_checkpoint(_small_star(_large_star(current)))
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    heads = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(heads)
