"""Reachability over an edge DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.session import work_dir

# Rounds whose rows are kept apart before they are written as one table.
ROUNDS_APART = 8


def _found(parts: list[DataFrame]) -> DataFrame:
    """The rows of all rounds so far; now and then they are written as one part, so plans stay small."""
    if len(parts) > ROUNDS_APART:
        parts[:] = [reduce(DataFrame.unionByName, parts).hint("rebalance").checkpoint(eager=True)]
    return reduce(DataFrame.unionByName, parts)


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All (src, dst, hops) pairs where dst is reachable from src, with the fewest hops.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge, and keeps those not already known. The
    frontier is joined to the edges on its end node, a hash join whose
    shuffle is keyed by node. Each round's new pairs are written to the shared
    work folder, and joined into one table every ``ROUNDS_APART`` rounds, so
    the plan's size does not depend on the longest path. A node is never
    paired with itself, even on a cycle.
    """
    spark = edges.sparkSession
    work_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a != b").distinct().checkpoint(eager=True)
    hops = e.select(F.col("a").alias("_ea"), F.col("b").alias("_eb"))
    parts = [e.select("a", "b", F.lit(1).alias("hops"))]
    frontier = parts[0]
    rounds = 1
    while not frontier.isEmpty():
        rounds += 1
        # The frontier is renamed so the join never pairs columns that share
        # an attribute id (every part descends from ``e``).
        ends = frontier.select(F.col("a").alias("_fa"), F.col("b").alias("_fb"))
        step = (
            ends.join(hops, F.col("_fb") == F.col("_ea"))
            .select(F.col("_fa").alias("a"), F.col("_eb").alias("b"))
            .filter("a != b")
            .distinct()
        )
        known = _found(parts).select("a", "b")
        frontier = step.join(known, ["a", "b"], "left_anti").withColumn("hops", F.lit(rounds)).checkpoint(eager=True)
        parts.append(frontier)
    return _found(parts).select(F.col("a").alias(src), F.col("b").alias(dst), F.col("hops").cast("int"))


def reachable_from(seeds: DataFrame, edges: DataFrame, node: str = "node", src: str = "src", dst: str = "dst") -> DataFrame:
    """Every node reachable from a seed node along the edges, with the fewest edges from any seed (seeds at 0).

    A breadth-first search over the whole seed set at once: each round joins
    only the newly reached nodes to the edges, keyed by node, and keeps the
    ones not reached before; its work grows with what is reached, not with
    the whole graph. Each round's new nodes are written to the shared work
    folder, and joined into one table every ``ROUNDS_APART`` rounds.
    """
    spark = seeds.sparkSession
    work_dir(spark)
    e = edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b")).filter("_a != _b").distinct().checkpoint(eager=True)
    parts = [seeds.select(F.col(node).alias("n")).filter(F.col("n").isNotNull()).distinct()
             .withColumn("hops", F.lit(0)).checkpoint(eager=True)]
    frontier = parts[0]
    rounds = 0
    while not frontier.isEmpty():
        rounds += 1
        step = frontier.select(F.col("n").alias("_f")).join(e, F.col("_f") == F.col("_a")).select(F.col("_b").alias("n")).distinct()
        frontier = step.join(_found(parts).select("n"), "n", "left_anti").withColumn("hops", F.lit(rounds)).checkpoint(eager=True)
        parts.append(frontier)
    return _found(parts).select(F.col("n").alias(node), F.col("hops").cast("int"))


def _through(edges: DataFrame, made: DataFrame, end: str) -> DataFrame:
    """What ``edges`` bring to their nodes when each ``via`` is made up as ``made`` says."""
    of_via = made.select(F.col("node").alias("via"), F.col(end).alias("_end"), F.col("share").alias("_share"))
    return edges.join(of_via, "via").select("node", F.col("_end").alias(end), (F.col("share") * F.col("_share")).alias("share"))


def _summed(parts: DataFrame, end: str) -> DataFrame:
    return parts.groupBy("node", end).agg(F.sum("share").alias("share")).checkpoint(eager=True)


def source_shares(direct: DataFrame, edges: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The final make-up of every node of a mixing graph: (node, source, share).

    ``direct`` (node, source, share) is what a node got straight from a
    source, ``edges`` (node, via, share) what it got from other nodes, mixed
    as those are; the shares of a node add up to 1, and every ``via`` is a
    node. What only circles among nodes and comes from no source has a NULL
    source; what a circle still holds below ``tolerance`` is left out.

    Each round doubles the number of steps that the edges stand for, so a
    chain of n steps takes log2(n) rounds, and a circle that lets out a little
    at a time ends after a few dozen. Rounds are written to the shared folder.
    """
    work_dir(direct.sparkSession)
    edges = _summed(edges.select("node", "via", "share"), "via")
    inner = edges.select("node").distinct().checkpoint(eager=True)
    outer = direct.select("node", "source", "share").join(inner, "node", "left_anti")
    as_via = inner.select(F.col("node").alias("via"))
    held = direct.select("node", "source", "share").join(inner, "node", "left_semi")
    made = _summed(held.unionByName(_through(edges.join(as_via, "via", "left_anti"), outer, "source")), "source")
    rest = edges.join(as_via, "via", "left_semi").select("node", "via", "share").checkpoint(eager=True)
    reached, circles_known = -1, False
    while not rest.groupBy("node").agg(F.sum("share").alias("share")).filter(F.col("share") > tolerance).isEmpty():
        if not circles_known:
            nodes = made.select("node").distinct()
            reached, before = nodes.count(), reached
        if not circles_known and reached == before:
            # No source reached a further node although the steps doubled: none reaches the others.
            circling = inner.join(nodes, "node", "left_anti").checkpoint(eager=True)
            made = made.unionByName(circling.select("node", F.lit(None).cast(made.schema["source"].dataType).alias("source"), F.lit(1.0).alias("share")))
            rest = rest.join(circling, "node", "left_anti")
            circles_known = True
        made, rest = _summed(made.unionByName(_through(rest, made, "source")), "source"), _summed(_through(rest, rest, "via"), "via")
    return outer.unionByName(made)
