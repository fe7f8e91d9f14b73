"""Kilos followed through repackings and transfers: hand-worked cases and a plain linear solution."""

from collections import defaultdict

import numpy as np
import pytest

from packline.operators import source_shares
from packline.plans import origins
from packline.sources import Tables

from frames import table, ts


def _kilos(spark, items, moves=()):
    articles = table(spark, "articles", [{"article_id": 5, "article_type": 2}])
    items = table(spark, "pallet_items", [{"item_id": i, "article_id": 5, "serial": f"S{r['pallet_id']}", "rework_serials": []} | r for i, r in enumerate(items)])
    lines = []
    for i, (move, batch, direction, pallet, kilos) in enumerate(moves):
        lines.append({"move_line_id": i, "move_id": move, "doc_type": 17, "direction": direction, "pallet_id": pallet, "batch_id": batch, "article_id": 5, "quantity": kilos, "moved_at": ts("2026-01-21 08:00:00")})
    got = origins.origin_kilos(items, table(spark, "stock_moves", lines), articles).collect()
    return {(r.pallet_id, r.origin_batch_id): round(r.kilos, 6) for r in got if r.kilos > 1e-6}


def test_shares_survive_three_repackings(spark):
    # Made-up pallets: 1 holds fruit of batches 7 and 8 (3 to 1); 2 is repacked from 1, 3 from 2 and a pallet of batch 9, 4 from 3.
    got = _kilos(spark, [
        {"pallet_id": 1, "batch_id": 100, "quantity": 80.0, "origins": [(7, 30.0), (8, 10.0), (6, -5.0)]},
        {"pallet_id": 2, "batch_id": 101, "quantity": 40.0, "rework_serials": [" S1 ", "S1"]},
        {"pallet_id": 5, "batch_id": 102, "quantity": 120.0, "origins": [(9, 1.0)]},
        {"pallet_id": 3, "batch_id": 103, "quantity": 60.0, "rework_serials": ["S2", "S5"]},
        {"pallet_id": 4, "batch_id": 104, "quantity": 16.0, "rework_serials": ["S3"]},
        {"pallet_id": 6, "batch_id": 105, "quantity": 10.0, "rework_serials": ["unknown"]},
    ])
    assert got == {
        (1, 7): 60, (1, 8): 20, (2, 7): 30, (2, 8): 10, (5, 9): 120,
        (3, 7): 11.25, (3, 8): 3.75, (3, 9): 45, (4, 7): 3, (4, 8): 1, (4, 9): 12, (6, 105): 10,
    }


def test_moved_kilos_keep_their_make_up(spark):
    # Made-up moves: 40 of the 100 kg of batch 7 go from pallet 1 to 2, and 10 of them on to 3; pallet 8 never took anything in.
    moves = [(1, 7, 1, 1, 40.0), (1, 7, 0, 2, 40.0), (2, 7, 1, 2, 10.0), (2, 7, 0, 3, 10.0), (3, 9, 1, 8, 5.0), (3, 9, 0, 3, 5.0)]
    got = _kilos(spark, [{"pallet_id": 1, "batch_id": 7, "quantity": 100.0}], moves)
    assert got == {(1, 7): 100, (2, 7): 40, (3, 7): 10, (3, 9): 5}


def test_circling_kilos_have_no_origin(spark):
    # Made-up pallets repacked from each other: 1 and 2 from nothing else, 3 and 4 with fruit of batch 9 coming in.
    got = _kilos(spark, [
        {"pallet_id": 1, "batch_id": 101, "quantity": 10.0, "rework_serials": ["S2"]},
        {"pallet_id": 2, "batch_id": 102, "quantity": 10.0, "rework_serials": ["S1"]},
        {"pallet_id": 3, "batch_id": 103, "quantity": 10.0, "rework_serials": ["S4"]},
        {"pallet_id": 4, "batch_id": 104, "quantity": 9.999, "rework_serials": ["S3"]},
        {"pallet_id": 4, "batch_id": 105, "quantity": 0.001, "origins": [(9, 1.0)]},
        {"pallet_id": 5, "batch_id": 106, "quantity": 20.0, "rework_serials": ["S1", "S4"]},
    ])
    assert got == {(1, None): 10, (2, None): 10, (3, 9): 10, (4, 9): 10, (5, None): 10, (5, 9): 10}


def test_shares_of_a_long_chain(spark):
    # Made-up chain of 40 nodes, each with 9 parts from the node before and one from a source of its own.
    n = 40
    direct = spark.createDataFrame([(i, i, 1.0 if i == 0 else 0.1) for i in range(n)], "node long, source long, share double")
    edges = spark.createDataFrame([(i, i - 1, 0.9) for i in range(1, n)], "node long, via long, share double")
    got = {r.source: r.share for r in source_shares(direct, edges).filter(f"node = {n - 1}").collect()}
    assert got == {i: pytest.approx(0.9 ** (n - 1 - i) * (1 if i == 0 else 0.1)) for i in range(n)}


def test_rows_add_up_and_solve_the_balance(spark, odd):
    """Every pallet against a plain linear system built from the raw rows."""
    t = Tables(spark, odd)
    products = {r.article_id for r in t.articles.collect() if r.article_type == 2}
    rows = t.pallet_items.collect()
    latest, pallets = {}, defaultdict(set)
    for r in rows:
        pallets[r.serial.strip()].add(r.pallet_id)
        key = (r.pallet_id, r.batch_id, r.article_id)
        if r.article_id in products and (key not in latest or latest[key].item_id < r.item_id):
            latest[key] = r
    moved = [r for r in origins.transfer_links(spark, odd).collect() if r.article_id in products]
    total = defaultdict(float)
    for r in latest.values():
        total[r.pallet_id, r.batch_id] += float(r.quantity)
    for r in moved:
        total[r.to_pallet_id, r.batch_id] += float(r.quantity)
    nodes = {node: i for i, node in enumerate(total)}
    of_pallet = defaultdict(list)
    for node in nodes:
        of_pallet[node[0]].append(node)
    batches = {}
    inflow, direct = np.zeros((len(nodes), len(nodes))), defaultdict(float)
    for r in latest.values():
        node, kilos = nodes[r.pallet_id, r.batch_id], float(r.quantity)
        given = [o for o in r.origins or [] if o.quantity > 0]
        sources = [n for p in set().union(*(pallets[s.strip()] for s in r.rework_serials or [] if s)) for n in of_pallet[p]]
        if given:
            for o in given:
                direct[node, o.batch_id] += kilos * float(o.quantity) / float(sum(o.quantity for o in given))
        elif sources:
            for n in sources:
                inflow[node, nodes[n]] += kilos * total[n] / sum(total[m] for m in sources)
        else:
            direct[node, r.batch_id] += kilos
    for r in moved:
        if (r.from_pallet_id, r.batch_id) in nodes:
            inflow[nodes[r.to_pallet_id, r.batch_id], nodes[r.from_pallet_id, r.batch_id]] += float(r.quantity)
        else:
            direct[nodes[r.to_pallet_id, r.batch_id], r.batch_id] += float(r.quantity)
    for _, batch in direct:
        batches.setdefault(batch, len(batches))
    given = np.zeros((len(nodes), len(batches)))
    for (node, batch), kilos in direct.items():
        given[node, batches[batch]] += kilos
    totals = np.array(list(total.values()))
    share = np.linalg.solve(np.eye(len(nodes)) - inflow / totals[:, None], given / totals[:, None])
    want = defaultdict(float)
    for (pallet, _), i in nodes.items():
        for batch, j in batches.items():
            want[pallet, batch] += share[i, j] * totals[i]
    got = {(r.pallet_id, r.origin_batch_id): r.kilos for r in origins.pallet_origin_kilos(spark, odd).collect()}
    assert inflow.any() and {k for k, v in want.items() if v > 0.01} <= set(got)
    assert all(abs(v - want[k]) < 0.001 for k, v in got.items())


def test_splits_and_merges_of_a_transfer(spark):
    # Made-up moves of one batch: 10 out, 4 and 6 in; 4 and 6 out, 10 in; 10 out, 7 in; a pallet back onto itself.
    moves = [(1, 1, 1, 10.0), (1, 0, 2, 4.0), (1, 0, 3, 6.0), (2, 1, 4, 4.0), (2, 1, 5, 6.0), (2, 0, 6, 10.0), (3, 1, 7, 10.0), (3, 0, 8, 7.0), (4, 1, 9, 5.0), (4, 0, 9, 5.0)]
    lines = table(spark, "stock_moves", [
        {"move_line_id": i, "move_id": m, "direction": d, "pallet_id": p, "quantity": q, "batch_id": 1, "article_id": 1, "doc_type": 0} for i, (m, d, p, q) in enumerate(moves)
    ])
    got = {(r.from_pallet_id, r.to_pallet_id): float(r.quantity) for r in origins.linked_transfers(lines, table(spark, "pallet_items", [])).collect()}
    assert got == {(1, 2): 4, (1, 3): 6, (4, 6): 4, (5, 6): 6, (7, 8): 7}
