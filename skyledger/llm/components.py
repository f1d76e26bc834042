"""Connected components of large graphs, by star contraction.

Every round links each node's larger neighbours, then its smaller ones, to
the least neighbour (Kiveris et al., 2014).  Edges turn into stars around
the least node of each component in a few rounds.  A node with very many
neighbours is no hot key: they are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.joins import join_spread


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, for
    each node of ``edges`` (``a``, ``b``) other than the roots themselves.

    Loops, repeated edges and edges with a null are allowed and add nothing."""
    settings.checkpoint_root(edges.sparkSession)
    tidy = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), "a", "b")
    stars = tidy.filter("a is not null and b is not null and u != v").select("u", "v").distinct().checkpoint()
    before, size = None, stars.count()
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = join_spread(both.filter("v > u"), least, 2 * size, "u", "v")
        large = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        smaller = join_spread(large, least, 2 * size, "u", "v")
        small = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
        stars = small.union(least.select("u", "m")).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, size = now, now[0]
