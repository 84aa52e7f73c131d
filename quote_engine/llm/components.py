"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quote_engine.session import stored


def _to_least(near: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours, and the node itself, to the least of them all."""
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = near.join(least, "a")
    if larger_only:
        joined = joined.where("b > a")
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable from it) for every node that has a link to another.

    ``links`` has columns ``a`` and ``b`` of one integer type; direction, repeats and loops do not matter. Each round
    turns components into shallower stars, so few rounds are needed, and writes its links out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, larger_only=True)
        small = _to_least(large.where("a > b").distinct(), larger_only=False)
        links = stored(small.where("a > b").distinct(), "components")
