"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``component`` node it reaches, for every node with a link to another.

    ``links`` has columns ``a`` and ``b`` of one type, in either order, repeats
    and self-links allowed.  Every round points each node at the smallest
    neighbour of its neighbours (large star) and then joins the smaller
    neighbours of a node to the smallest of them (small star), until all links
    point at the smallest node of their component.  A round moves each link
    once, so a node with most of the links costs no more than others; each
    round's links are written to the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    state = None
    while True:
        smallest = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        large = links.join(smallest, F.col("b") == F.col("hub"), "left").select(
            "a", F.coalesce("least", "b").alias("b")
        )
        smallest = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        small = large.join(smallest, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(small.where("a <> b").unionByName(smallest.select(F.col("hub").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
