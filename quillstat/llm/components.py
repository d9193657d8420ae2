"""Connected components of a link table, found by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import materialize


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest of u and all its partners.

    The minima are written first, so the join has a plain exchange on both
    sides and adaptive execution can split a node that holds many links.
    """
    smallest = materialize(links.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    return links.join(smallest, "u").withColumn("m", F.least("m", "u"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``; self-links and repeated
    links are allowed.  Returns ``node`` and ``root``, one row per node that
    has a link to another one.  An empty table gives an empty result.

    Alternating star contractions need a number of steps that grows with the
    logarithm of the longest chain.  Each step's links are written below the
    shared work folder, so a lost executor repeats one step at most.
    """
    edges = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).alias("mark")
    before = edges.select(mark).first()
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = materialize(large, "links")
        small = _with_smallest(large)
        edges = materialize(
            small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u <> v").distinct(), "links")
        now = edges.select(mark).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now
