"""Ancestor paths of a parent-pointer tree, including trees deeper than one round."""

from packline.operators import ancestor_paths


def test_deep_chain_and_orphans(spark):
    # Made-up tree: a chain 1 <- 2 <- ... <- 20, node 30 whose parent 99 is missing, and root 40.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 21)] + [(30, 99), (40, None)]
    nodes = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = {r.id: (r.depth, list(r.path)) for r in ancestor_paths(nodes, "id", "parent", hops_per_round=3).collect()}
    assert got[20] == (20, list(range(1, 21)))
    assert got[7] == (7, list(range(1, 8)))
    assert got[30] == (1, [30])
    assert got[40] == (1, [40])
    assert len(got) == 22
