"""Worked cases with answers derived by hand, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from packline.config import LINE_PLANT_ORDER, WAREHOUSE_PLANT_ORDER
from packline.functions import minute_part, plant_of, process_day, text_after, text_in_parens
from packline.plans import  traceability
from packline.plans.throughput import hourly_throughput

from frames import table, ts


def _one(spark, expr, ddl, values):
    return [r[0] for r in spark.createDataFrame(values, ddl).select(expr).collect()]


def test_hourly_rates(spark):
    # Made-up receptions of one day on two plants.
    rows = spark.createDataFrame(
        [("P1", "A", ts("2026-01-21 08:05:00"), 100.4), ("P1", "A", ts("2026-01-21 08:50:00"), 100.2),
         ("P1", "B", ts("2026-01-21 10:00:00"), 50.0), ("P2", "C", ts("2026-01-21 08:30:00"), 100.0)],
        "plant string, lot string, at timestamp_ntz, kg double",
    ).withColumn("kg", F.col("kg").cast("decimal(12,3)")).withColumn("day", F.to_date("at")).withColumn("bx", F.lit(1))
    out = hourly_throughput(rows, plant="plant", day="day", keys=["lot"], ts="at", kilos="kg", boxes="bx", span_start="at", span_end="at")
    got = {r.lot: (int(r.kilos), r.span_minutes, int(r.kg_hour), int(r.rate_kg)) for r in out.collect()}
    assert got == {"A": (201, 45, 151, 125), "B": (50, 0, 50, 125), "C": (100, 0, 151, 100)}


def test_span_is_the_minute_part(spark):
    assert _one(spark, minute_part("a", "b"), "a timestamp_ntz, b timestamp_ntz",
                [(ts("2026-01-21 10:10:00"), ts("2026-01-21 11:25:00"))]) == [15]


def test_plant_precedence(spark):
    assert _one(spark, plant_of("t", WAREHOUSE_PLANT_ORDER), "t string", [("P1-P2 TRANSITO",)]) == ["P2"]
    assert _one(spark, plant_of("t", LINE_PLANT_ORDER), "t string", [("P1-P2-L09",)]) == ["P1"]


def test_process_day_cutoff(spark):
    got = _one(spark, process_day("t"), "t timestamp_ntz", [(ts("2026-01-21 05:59:59"),), (ts("2026-01-21 06:00:00"),)])
    assert got == [dt.date(2026, 1, 20), dt.date(2026, 1, 21)]


def test_presentation_and_guide_number(spark):
    assert _one(spark, text_in_parens("t"), "t string", [("CAJA (8.2 KG)",), ("CAJA",), ("A) (B",)]) == ["8.2 KG", None, None]
    assert _one(spark, text_after("t", "-"), "t string", [("T01-45-B",), ("T01",)]) == ["45-B", None]


def _moves(spark, ins):
    t0 = ts("2026-01-21 10:00:00")
    base = {"move_id": 1, "moved_at": t0, "logged_at": t0, "doc_type": 0, "warehouse_id": 1, "batch_id": 5, "article_id": 9}
    rows = [dict(base, move_line_id=1, direction=1, pallet_id=100, quantity=500.0)]
    rows += [dict(base, move_line_id=2 + i, direction=0, pallet_id=p, quantity=q) for i, (p, q) in enumerate(ins)]
    return table(spark, "stock_moves", rows)


def test_transfer_pairs_only_on_equal_quantity(spark):
    # Made-up movements: 500 out of pallet 100 into pallet 200; then split 300 and 200.
    items = table(spark, "pallet_items", [])
    whole = traceability.matched_transfers(_moves(spark, [(200, 500.0)]), items)
    assert [(r.from_pallet_id, r.to_pallet_id) for r in whole.collect()] == [(100, 200)]
    assert traceability.matched_transfers(_moves(spark, [(200, 300.0), (300, 200.0)]), items).count() == 0


def test_origin_share(spark):
    # Made-up source item: 900 kg from two field batches (300 and 600); 500 kg move.
    items = table(spark, "pallet_items", [
        {"item_id": 1, "batch_id": 5, "article_id": 9, "pallet_id": 100, "quantity": 900.0, "origins": [(71, 300.0), (72, 600.0)]},
    ])
    transfers = spark.createDataFrame([(1, 5, 9, 100, 200, Decimal("500.000"))],
                                      "move_id bigint, batch_id bigint, article_id bigint, from_pallet_id bigint, to_pallet_id bigint, quantity decimal(13,3)")
    got = {r.origin_batch_id: (r.share_pct, r.allocated_kg) for r in traceability.allocations(transfers, items).collect()}
    assert got[71] == (Decimal("33.33"), Decimal("166.65"))
    assert got[72] == (Decimal("66.67"), Decimal("333.35"))
