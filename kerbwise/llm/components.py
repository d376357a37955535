"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node for every node that has a link: (node, component).

    Each round hangs all neighbours of a node on the smallest of them, first from below and then
    from above, so long chains shorten geometrically. A round is two aggregations and two joins on
    node ids; a node with very many links is combined before the shuffle and split by the skew
    join. Links with a null end and links from a node to itself are ignored. Every round is
    checkpointed in the shared folder.
    """
    pairs = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where((F.col(a).isNotNull()) & (F.col(b).isNotNull()) & (F.col("hi") != F.col("lo")))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        new = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if new == state or new[0] == 0:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select(F.col("lo"), F.col("lo")).distinct()
            )
        state = new
        pairs = _small_star(_large_star(pairs)).checkpoint()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        pairs.select("lo", "hi")
    )
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of those."""
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    joined = pairs.join(least, "hi")
    return (
        joined.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .where("hi != lo")
        .union(least.select("hi", F.col("least").alias("lo")))
        .distinct()
    )
