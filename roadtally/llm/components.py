"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a long, b long) with the smallest node that it is connected to: (node, component).

    Alternates two steps until nothing changes: link a node's larger
    neighbours to the smallest node around it, then its smaller ones.  Every
    component ends as a star.  Neither step makes more links than it was
    given, and no neighbourhood is gathered in one place.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
