"""Pallet lineage closure and lot recall against a breadth-first search in plain Python."""

from collections import defaultdict, deque

from pyspark.sql import functions as F

from packline.operators import transitive_closure
from packline.plans import traceability as tr
from packline.sources import Tables


def _bfs_closure(edges):
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    closure = {}
    for start in list(out):
        seen = {start: 0}
        todo = deque([start])
        while todo:
            node = todo.popleft()
            for nxt in out.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    todo.append(nxt)
        for node, hops in seen.items():
            if node != start:
                closure[(node, start)] = hops
    return closure


def _brute_edges(t):
    items = t.pallet_items.select("pallet_id", "serial", "rework_serials").collect()
    serial_to_pallets = defaultdict(set)
    for r in items:
        serial_to_pallets[r.serial.strip()].add(r.pallet_id)
    edges = set()
    for r in items:
        for s in r.rework_serials or []:
            if s is None:
                continue
            for a in serial_to_pallets.get(s.strip(), ()):
                edges.add((a, r.pallet_id))
    sums = defaultdict(lambda: 0)
    seen = set()
    for m in t.stock_moves.filter(F.col("doc_type").isin(0, 17) & F.col("pallet_id").isNotNull()).collect():
        if m.move_line_id in seen:
            continue
        seen.add(m.move_line_id)
        sums[(m.move_id, m.batch_id, m.article_id, m.pallet_id, m.direction)] += m.quantity
    outs = [(k, q) for k, q in sums.items() if k[4] == 1]
    ins = defaultdict(list)
    for k, q in sums.items():
        if k[4] == 0:
            ins[(k[0], k[1], k[2], q)].append(k[3])
    for (move, batch, art, pallet, _), q in outs:
        for b in ins.get((move, batch, art, q), ()):
            if b != pallet:
                edges.add((pallet, b))
    return {(a, b) for a, b in edges if a != b}


def test_closure_matches_breadth_first_search(spark, sf001):
    t = Tables(spark, sf001)
    want = _bfs_closure(_brute_edges(t))
    got = {(r.pallet_id, r.ancestor_pallet_id): r.hops for r in tr.pallet_lineage_closure(spark, sf001).collect()}
    assert len(want) > 0
    assert got == want


def test_closure_on_a_cycle_and_a_chain(spark):
    # Made-up edges: a chain 1 -> 2 -> 3 -> 4 and a cycle 5 -> 6 -> 5.
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (5, 6), (6, 5), (1, 1)], "src bigint, dst bigint")
    got = {(r.src, r.dst): r.hops for r in transitive_closure(edges).collect()}
    assert got == {(1, 2): 1, (2, 3): 1, (3, 4): 1, (1, 3): 2, (2, 4): 2, (1, 4): 3, (5, 6): 1, (6, 5): 1}


def test_recall_matches_forward_search(spark, sf001):
    t = Tables(spark, sf001)
    closure = _bfs_closure(_brute_edges(t))
    estate_plots = {r.plot_id for r in t.plots.filter(F.col("estate_code") == "F01").collect()}
    field = {r.batch_id for r in t.batches.collect() if r.plot_id in estate_plots}
    direct = {r.pallet_id for r in t.pallet_items.collect() if any(o.batch_id in field for o in (r.origins or []))}
    want = {p: 0 for p in direct}
    for (pallet, ancestor), hops in closure.items():
        if ancestor in direct and pallet not in direct:
            want[pallet] = min(want.get(pallet, hops), hops)
    got = {r.pallet_id: r.hops for r in tr.lot_recall(spark, sf001).collect()}
    assert len(want) > 0
    assert got == want


def test_reachable_from_seeds(spark):
    from packline.operators import reachable_from

    # Made-up graph: 1 -> 2 -> 3, 1 -> 3, 5 -> 6 -> 5 (a cycle), 7 isolated; seeds 1, 5 and a NULL.
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (5, 6), (6, 5), (3, 3)], "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,), (5,), (None,)], "node bigint")
    got = {r.node: r.hops for r in reachable_from(seeds, edges).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 5: 0, 6: 1}


def test_long_chain_keeps_the_plan_small(spark):
    from packline.operators import reachable_from

    # Made-up chain of 40 links, searched from its first node and closed over its last 20.
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src bigint, dst bigint")
    reached = reachable_from(spark.createDataFrame([(0,)], "node bigint"), edges)
    assert {r.node: r.hops for r in reached.collect()} == {i: i for i in range(41)}
    closure = transitive_closure(edges.filter("src >= 20"))
    assert {(r.src, r.dst): r.hops for r in closure.collect()} == {(i, j): j - i for i in range(20, 41) for j in range(i + 1, 41)}
    for found in (reached, closure):
        assert found._jdf.queryExecution().analyzed().collectLeaves().size() <= 9
