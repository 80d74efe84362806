"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.llm.rows import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The nodes of undirected ``links`` with the smallest node that each can reach: ``node``, ``component``.

    In every round each node joins the neighbour that comes first in an order shuffled
    anew, and the graph shrinks to the nodes that were joined.  Long chains shrink as
    fast as stars, so the rounds grow with the logarithm of the node count.  All tables
    stay distributed; a node with very many links is summed up before it is shuffled.
    Links with a null end, links to oneself and repeated links change nothing.
    """
    left = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    groups, round_no = None, 0
    while groups is None or not left.isEmpty():
        def place(node: str, salt: int = round_no) -> Column:
            return F.struct(F.xxhash64(F.lit(salt), node).alias("place"), F.col(node).alias("node"))

        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        joined = stored(joined.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("head")))
        if groups is None:
            groups = joined
        else:
            later = joined.select(F.col("node").alias("head"), F.col("head").alias("later"))
            groups = groups.join(later, "head", "left").select("node", F.coalesce("later", "head").alias("head"))
            groups = stored(groups)
        heads_a = joined.select(F.col("node").alias("a"), F.col("head").alias("head_a"))
        heads_b = joined.select(F.col("node").alias("b"), F.col("head").alias("head_b"))
        moved = left.join(heads_a, "a").join(heads_b, "b").where("head_a <> head_b")
        left = stored(moved.select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")).distinct())
        round_no += 1
    smallest = groups.groupBy("head").agg(F.min("node").alias("component"))
    return groups.join(smallest, "head").select("node", "component")
