"""Walking a parent-pointer tree such as the family (category) tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.session import materialize


def ancestor_paths(nodes: DataFrame, id_col: str, parent_col: str, hops_per_round: int = 8) -> DataFrame:
    """Depth and root-to-node path of every node of a parent-pointer tree.

    A root is a node whose parent is NULL or not a node. Each round moves
    every unfinished row up to ``hops_per_round`` parents in one plan (a
    chain of equi-joins to the parent list), then one check decides whether
    another round is needed; trees no deeper than that take a single round.
    Between rounds the rows are written to the shared work folder, so the
    plan does not grow with the depth of the tree.

    A tree may be of any depth; a cycle, where a node is its own ancestor, is
    an error.

    Returns (``id_col``, depth int, path array<long>) with the path from the
    root down to the node.
    """
    known = nodes.select(F.col(id_col).alias("_kid"))
    parents = (
        nodes.select(F.col(id_col).alias("_pid"), F.col(parent_col).alias("_pp"))
        .join(known, F.col("_pp") == F.col("_kid"), "left")
        .select("_pid", F.when(F.col("_kid").isNotNull(), F.col("_pp")).alias("_pparent"))
    )
    rows = parents.select(F.col("_pid").alias(id_col), F.col("_pparent").alias("_up"), F.array(F.col("_pid")).alias("path"))
    while True:
        for _ in range(hops_per_round):
            rows = rows.join(parents, F.col("_up") == F.col("_pid"), "left").select(
                id_col,
                F.col("_pparent").alias("_up"),
                F.when(F.col("_up").isNotNull(), F.concat(F.array(F.col("_up")), F.col("path"))).otherwise(F.col("path")).alias("path"),
            )
        if rows.filter(F.col("_up").isNotNull()).isEmpty():
            return rows.select(id_col, F.size("path").cast("int").alias("depth"), "path")
        rows = materialize(rows)
        if not rows.filter(F.array_contains("path", F.col("_up"))).isEmpty():
            raise ValueError("the tree has a cycle")
