"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.tables import stored


def _links(left, right):
    return F.greatest(left, right).alias("a"), F.least(left, right).alias("b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a smaller node in its component.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter, and rows with a null are ignored.  The
    root is the component's smallest node and has no row of its own.  Each round
    links nodes to the smallest neighbour they know, so chains shrink
    geometrically, and no group is gathered in one place.
    """
    links = edges.where(F.col("a") != F.col("b")).select(*_links(F.col("a"), F.col("b"))).distinct()
    links, state = stored(links, "components"), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        near = upper.join(least, "a").where("b != m").select(*_links(F.col("b"), F.col("m")))
        links = stored(near.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "components")
