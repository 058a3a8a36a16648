"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import Stages


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Alternates the large-star and small-star steps, which re-hang every
    node's neighbours below its smallest neighbour until each component is a
    star around its smallest node.  The number of rounds grows with the
    logarithm of a component's size, and a node with very many neighbours is
    only ever aggregated and joined, never held by one task.  Returns
    ``node`` and ``component``; the table is landed in ``stages``.
    """
    stars = stages.land(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                             .distinct())
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*")
        following = stages.land(small.where("hi <> lo").distinct())
        stages.discard(stars)
        stars = following
    labels = stages.land(stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component"))).distinct())
    stages.discard(stars)
    return labels
