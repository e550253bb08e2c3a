"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has two long columns ``a`` and ``b``.  Ids without links have no
    row; null ids, self-links and repeated links change nothing.

    Each round turns every id's links towards the smallest id among its
    neighbours, first for its larger neighbours and then for its smaller ones,
    until the links form stars.  The number of rounds grows with the logarithm
    of the longest chain.  Minima are aggregated before each shuffle and no
    neighbour list is ever collected, so an id may have any number of links.
    """
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "components")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (stars.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
                    .union(stars.select("v", "v").distinct()))
        before = state
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(least, "u").where("v <> m")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        stars = written(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(least).distinct(), "components")
