"""Hand-derived answers for boxes, activity spans, stays and corrections."""

import datetime as dt

from packline.plans import packing, production

from frames import table, ts

DAY = dt.date(2026, 1, 21)


def test_equivalent_boxes_come_from_the_summed_kilos(spark):
    # Made-up items of 1, 1, 1 and 1.1 kg: 4.1 kg are half a box of 8.2 kg, which rounds up to 1.
    rows = spark.createDataFrame([("P1", DAY, q, ts("2026-01-21 08:00:00")) for q in ("1.000", "1.000", "1.000", "1.100")], "plant string, day date, q string, at timestamp_ntz")
    total = production._totals(rows.selectExpr("plant", "day", "cast(q as decimal(13,3)) as kilos", "at"), "CONFECCION", "day", "kilos", None, "at", "at").first()
    assert (total.kilos, total.boxes) == (4, 1)


def test_later_correction_outside_the_period_wins(spark):
    # Made-up items: pallet 1 was built on the day and corrected the day after, pallet 2 only built on the day.
    def item(i, pallet, built, quantity):
        return {"item_id": i, "pallet_id": pallet, "batch_id": 1, "article_id": 5, "built_at": ts(built), "quantity": quantity, "line_code": "P1-L1"}

    items = table(spark, "pallet_items", [item(1, 1, "2026-01-21 08:00:00", 9.0), item(2, 1, "2026-01-22 08:00:00", 8.0), item(3, 2, "2026-01-21 09:00:00", 7.0)])
    articles = table(spark, "articles", [{"article_id": 5, "article_type": 2, "name": "UVA"}])
    assert [row.pallet_id for row in packing.produced(items, articles, DAY, DAY).collect()] == [2]
    found = packing.produced(items, articles, DAY, dt.date(2026, 1, 22)).collect()
    assert sorted((row.pallet_id, float(row.quantity)) for row in found) == [(1, 8.0), (2, 7.0)]
