"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskweave.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``links``.

    ``links`` has two columns of one type; nulls and links to oneself are left
    out. Each round hangs every node's larger neighbours, then its smaller
    ones, on its least neighbour, until each component is one star. The number
    of rounds grows with the logarithm of a component's width. Each round's
    edges are stored, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = links.where(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), "high").alias("least"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        own = edges.join(least, "high").select("high", F.col("least").alias("low"))
        stars = large.unionByName(own).where("high <> low").distinct()
        lowest = stars.groupBy("high").agg(F.min("low").alias("least"))
        rest = stars.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(rest.unionByName(lowest.select("high", F.col("least").alias("low"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
