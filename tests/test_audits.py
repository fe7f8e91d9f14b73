"""Hand-derived answers for the audits and the stock report by season."""

import datetime as dt

from pyspark.sql import functions as F

from packline.plans import audits, dumping
from packline.sources import Tables

from frames import table, ts


def test_batch_overdrawn_when_more_is_packed_than_arrived(spark):
    # Made-up fruit: batch 1 arrived (100 kg, exported twice) and was tipped with a return; batch 2 never arrived.
    line = {"reception_line_id": 1, "batch_id": 1, "net_kg": 100.0}
    received = table(spark, "receptions", [line, line])
    queue = table(spark, "dump_queue", [
        {"queue_id": 1, "batch_id": 1, "started_at": ts("2026-01-21 08:00:00"), "quantity": 90.0},
        {"queue_id": 2, "batch_id": 1, "started_at": ts("2026-01-21 09:00:00"), "quantity": -10.0},
        {"queue_id": 3, "batch_id": 3, "quantity": 50.0},
    ])
    item = {"pallet_id": 7, "batch_id": 9, "article_id": 5}
    items = table(spark, "pallet_items", [
        item | {"item_id": 1, "origins": [(1, 70.0), (2, 30.0)]},
        item | {"item_id": 2, "origins": [(1, 60.0), (2, 20.0)]},  # the correction counts
        item | {"item_id": 3, "pallet_id": 8, "origins": [(1, 15.0)]},
    ])
    articles = table(spark, "articles", [{"article_id": 5, "article_type": 2, "name": "UVA"}])
    sale = {"pallet_id": 7, "batch_id": 9, "shipment_no": "G1"}
    sales = table(spark, "reservations", [sale | {"reservation_id": 1}, sale | {"reservation_id": 2}, {"reservation_id": 3, "pallet_id": 8, "batch_id": 9}])
    got = {r[0]: tuple(map(float, r[1:5])) + (r.overdrawn,) for r in audits.mass_balance(received, queue, items, articles, sales).collect()}
    assert got == {1: (100, 80, 75, 60, False), 2: (0, 0, 20, 20, True), 3: (0, 0, 0, 0, False)}


def test_declared_kilos_follow_the_origins(spark):
    # Made-up sale of 90 kg from an item of two field batches (2 to 1) and of 10 kg from an item without any.
    sales = table(spark, "reservations", [
        {"reservation_id": i, "kind": 1, "order_line_id": 1, "item_id": i, "pallet_id": i, "quantity": q, "shipment_no": "G1"} for i, q in ((1, 90.0), (2, 10.0))
    ])
    lines = table(spark, "order_lines", [{"order_line_id": 1, "order_id": 4}])
    items = table(spark, "pallet_items", [{"item_id": 1, "origins": [(1, 20.0), (2, 10.0), (3, -5.0)]}, {"item_id": 2, "origins": []}])
    batches = table(spark, "batches", [{"batch_id": b, "plot_id": b, "attrs": [(50000057, f"2026-01-0{b}")]} for b in (1, 2, 3)])
    plots = table(spark, "plots", [{"plot_id": b, "estate_code": "F01", "lot_code": f"L{b}", "variety": "RED"} for b in (1, 2, 3)])
    got = {r.lot_code: (r.shipped_kg, r.pallets, r.field_batches, r.first_harvest) for r in audits.origin_declaration(sales, lines, items, batches, plots).collect()}
    assert got == {"L1": (60.0, 1, 1, dt.date(2026, 1, 1)), "L2": (30.0, 1, 1, dt.date(2026, 1, 2)), None: (10.0, 1, 0, None)}


def test_declarations_add_up_to_what_was_shipped(spark, sf001):
    t = Tables(spark, sf001)
    shipped = t.reservations.filter("kind = 1 and shipment_no is not null").join(t.order_lines, "order_line_id").groupBy("order_id").agg(F.sum(t.reservations["quantity"]).alias("kg"))
    declared = audits.order_origin_declaration(spark, sf001).groupBy("order_id").agg(F.sum("shipped_kg").alias("declared"))
    both = shipped.join(declared, "order_id", "full")
    assert both.count() > 0 and both.filter("declared is null or kg is null or abs(declared - kg) > 0.001").isEmpty()


def test_backlog_counts_the_nights_a_pallet_waits(spark):
    # Made-up queue: one pallet waits two nights, one starts the same day, one is still waiting.
    rows = [("2026-01-20 10:00:00", "2026-01-22 10:00:00"), ("2026-01-21 10:00:00", "2026-01-21 10:30:00"), ("2026-01-22 10:00:00", None)]
    queue = table(spark, "dump_queue", [{"queue_id": i, "line_code": "P1-L1", "queued_at": ts(a), "started_at": b and ts(b)} for i, (a, b) in enumerate(rows)])
    got = [(r.day.day, r.waiting, r.started, r.mean_wait_minutes) for r in dumping.queue_backlog(queue).orderBy("day").collect()]
    assert got == [(20, 1, 0, None), (21, 1, 1, 30.0), (22, 1, 1, 2880.0)]
