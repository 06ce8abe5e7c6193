"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(member, component) for every node of links (a, b) between two different integers, but the least of each component.

    The component is named by that least node. In each round every node passes the least
    node it knows to its neighbours: first to the larger ones, then to the smaller
    ones. This halves the depth of the graph about every round, until each node is
    linked to the least node of its component alone.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        links = large.join(small, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b") \
            .unionByName(small.select("a", F.col("m").alias("b"))).distinct()
        links = staged(links, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("component"))
        before = state
