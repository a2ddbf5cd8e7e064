"""Connected components of a graph that only exists as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Give every node of ``edges`` (a long, b long) the smallest node it can reach.

    Edges are contracted into stars: each node's larger neighbours move to its
    smallest one, then its smaller neighbours do.  Both steps only need minima
    by node, which Spark combines before the shuffle, and a skewed join that it
    can split.  The edge table is written after each round; rounds end when a
    round changes nothing.  Loops and repeated edges are allowed; an edge with
    a null end is ignored.  Returns (node, component), without single nodes.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now, before, turn = scratch.table(now, "edges-0"), None, 0
    while True:
        sign = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sign == before or not sign[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        both = now.union(now.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = scratch.table(large, f"large-{turn}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = scratch.table(small.union(least).distinct(), f"edges-{turn + 1}")
        scratch.drop(f"large-{turn}", f"edges-{turn}")
        now, before, turn = after, sign, turn + 1
