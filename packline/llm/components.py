"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.frames import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them and itself.

    ``larger`` takes the neighbours above the node, otherwise the node and its
    neighbours below. Both keep the components as they are.
    """
    if larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = both.join(least, "a")
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``edges`` has the columns ``a`` and ``b`` of any one ordered type. Returns
    ``node`` and ``root``, the smallest node of its component; roots are listed
    too. Large and small stars are formed in turn until nothing changes, which
    takes a number of steps that grows with the logarithm of the longest
    chain. Links stay distributed throughout.
    """
    edges = materialize(edges.filter("a <> b").distinct())
    seen = None
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
