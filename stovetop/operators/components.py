"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate.  Each rewires every node's links
to the smallest node it sees, so chains shorten by half or more a round and
the number of rounds grows with the logarithm of the longest chain.  A step
is a ``min`` per node with partial aggregation and a join on the node, which
adaptive execution splits where a hub holds many links; no step gathers a
node's neighbours.  Links are checkpointed to the shared checkpoint folder
after each round, so a lost executor costs one round at most.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.session import checkpoint_root, observation

log = logging.getLogger(__name__)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a link touches.

    ``links`` has two columns of one comparable type; direction, repeats,
    loops and nulls don't matter.  A node linked only to itself has no row.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before, step = None, 0
    while True:
        seen = observation("links")
        links = _small_star(_large_star(links) if step else links).observe(
            seen, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.hash("a", "b").cast("long")), F.lit(0)).alias("sum")
        ).checkpoint()
        after, step = seen.get, step + 1
        log.info("components, round %d: %d links", step, after["n"])
        if not after["n"] or (step > 1 and after == before):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
