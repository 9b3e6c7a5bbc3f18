"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.session import store


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replaces each node's links by links of its neighbours to the smallest of them."""
    if larger_only:  # every link hangs on its larger end
        sides = links
    else:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = sides.join(smallest, "a")
    if larger_only:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", F.col("root").alias("b")))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node with a link.

    ``links`` has the columns ``a`` and ``b``. Alternately all larger neighbours and all
    smaller ones of a node are tied to its smallest neighbour, until nothing changes; that
    takes a number of steps that grows with the logarithm of the graph's size. Hot nodes are
    aggregated before the shuffle, and no component is ever gathered in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = store(_towards_smallest(_towards_smallest(links, larger_only=False), larger_only=True))
        # Sums of hashes tell whether the set of links is still the same.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
