"""The pallet ledger, transferred pallets and the cold-room stock listing."""

from decimal import Decimal

from pyspark.sql import functions as F

from packline.plans import pallets
from packline.plans.packing import produced
from packline.plans.traceability import matched_transfers
from packline.sources import Tables

from frames import rows_of, table, ts

KEY = ["pallet_id", "batch_id", "article_id", "source_pallet_id"]


def _small(spark):
    # Made-up packhouse: pallet 100 packs 100 kg in 10 boxes, then 40 kg move to pallet 200.
    articles = table(spark, "articles", [
        {"article_id": 10, "code": "UVA", "name": "UVA RED GLOBE", "article_type": 2, "family_id": 3},
        {"article_id": 20, "code": "PAL", "name": "PALLET", "article_type": 0, "family_id": 5},
        {"article_id": 30, "code": "EMP", "name": "EMP/CAJA (8.2 KG)", "article_type": 1, "family_id": 4},
    ])
    families = table(spark, "families", [
        {"family_id": 1, "parent_id": None, "code": "ROOT", "name": "ROOT"},
        {"family_id": 2, "parent_id": 1, "code": "FRU", "name": "FRUTA"},
        {"family_id": 6, "parent_id": 2, "code": "2", "name": "UVA"},
        {"family_id": 3, "parent_id": 6, "code": "UVR", "name": "UVA ROJA"},
        {"family_id": 4, "parent_id": 2, "code": "ENV", "name": "ENVASES"},
        {"family_id": 5, "parent_id": 2, "code": "C", "name": "PALLETS"},
    ])
    built = ts("2026-01-21 10:00:00")
    items = table(spark, "pallet_items", [
        {"item_id": 1, "batch_id": 1, "article_id": 10, "pallet_id": 100, "serial": "S100", "line_code": "P1-L01",
         "palletizer": "PP-1", "built_at": built, "quantity": 100.0, "boxes": 10.0, "net_kg": 100.0, "gross_kg": 110.0,
         "origins": [(500, 100.0)], "rework_serials": []},
        {"item_id": 2, "batch_id": 1, "article_id": 20, "pallet_id": 100, "serial": "S100", "palletizer": "PP-1",
         "built_at": built, "quantity": 1.0, "rework_serials": []},
        {"item_id": 3, "batch_id": 2, "article_id": 10, "pallet_id": 200, "serial": "S200", "line_code": "P2-L03",
         "palletizer": "PP-2", "built_at": built, "quantity": 50.0, "boxes": 5.0, "origins": [], "rework_serials": []},
    ])
    moved = ts("2026-01-22 08:00:00")
    lines = [
        {"move_line_id": 1, "move_id": 5, "moved_at": built, "logged_at": built, "doc_type": 5, "direction": 0,
         "warehouse_id": 76, "location_id": 7, "item_id": 1, "batch_id": 1, "pallet_id": 100, "article_id": 10, "quantity": 100.0},
        {"move_line_id": 2, "move_id": 6, "moved_at": built, "logged_at": built, "doc_type": 5, "direction": 0,
         "warehouse_id": 76, "location_id": 7, "item_id": 3, "batch_id": 2, "pallet_id": 200, "article_id": 10, "quantity": 50.0},
        {"move_line_id": 3, "move_id": 9, "moved_at": moved, "logged_at": moved, "doc_type": 17, "direction": 1,
         "warehouse_id": 76, "location_id": 7, "batch_id": 1, "pallet_id": 100, "article_id": 10, "quantity": 40.0},
        {"move_line_id": 4, "move_id": 9, "moved_at": moved, "logged_at": moved, "doc_type": 17, "direction": 0,
         "warehouse_id": 76, "location_id": 8, "batch_id": 1, "pallet_id": 200, "article_id": 10, "quantity": 40.0},
    ]
    # The outbound line is exported twice; it must count once.
    moves = table(spark, "stock_moves", lines + [lines[2]])
    return articles, families, items, moves


def test_transfer_rows_scale_the_source_item(spark):
    articles, families, items, moves = _small(spark)
    got = pallets.transferred(moves, items, articles)
    assert rows_of(got, "pallet_id", "batch_id", "source_pallet_id", "origin_kind", "quantity", "boxes", "net_kg",
                   "gross_kg", "line_code", "plant", "serial", "base_article_id", "origin_batches") == [
        (200, 1, 100, "TRASPASO", Decimal("40.000"), Decimal("4.000"), Decimal("40.000"), Decimal("44.000"),
         "P1-L01", "P1", "S200", 20, 1)
    ]


def test_ledger_on_hand_and_grain(spark):
    articles, families, items, moves = _small(spark)
    res = table(spark, "reservations", [
        {"reservation_id": 9, "order_line_id": 77, "item_id": 1, "batch_id": 1, "pallet_id": 100, "kind": 1,
         "reserved_at": ts("2026-01-23 00:00:00"), "quantity": 60.0},
    ])
    orders = table(spark, "order_lines", [{"order_line_id": 77, "order_id": 7, "customer_name": "C", "line_kind": "ARTICULO"}])
    batches = table(spark, "batches", [{"batch_id": 1, "article_id": 10, "brand": "SOL", "series": "PRD", "attrs": []},
                                       {"batch_id": 2, "article_id": 10, "series": "PRD", "attrs": []}])
    got = pallets.ledger(items, moves, res, orders, batches, articles, families)
    assert rows_of(got, "pallet_id", "batch_id", "origin_kind", "quantity", "on_hand", "in_stock", "order_id", "brand", "level3_code") == [
        (100, 1, "FABRICADO", Decimal("100.000"), Decimal("60.000"), True, 7, "SOL", "2"),
        (200, 1, "TRASPASO", Decimal("40.000"), Decimal("40.000"), True, None, "SOL", "2"),
        (200, 2, "FABRICADO", Decimal("50.000"), Decimal("50.000"), True, None, None, "2"),
    ]
    assert got.filter(F.col("plant") == "P1").count() == 2
    assert pallets.ledger(items, moves, res, orders, batches, articles, families, crop="3").count() == 0


def test_ledger_holds_every_packed_and_transferred_row(spark, sf001):
    t = Tables(spark, sf001)
    led = pallets.pallet_ledger(spark, sf001)
    assert led.groupBy(*KEY).count().filter("count > 1").isEmpty()
    made = produced(t.pallet_items, t.articles, None, None)
    assert led.filter(F.col("origin_kind") == "FABRICADO").count() == made.count()
    moved = led.filter(F.col("origin_kind") == "TRASPASO")
    assert moved.count() > 0
    total = matched_transfers(t.stock_moves, t.pallet_items).agg(F.sum("quantity")).first()[0]
    assert moved.agg(F.sum("quantity")).first()[0] == total
