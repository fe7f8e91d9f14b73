"""The rotation audit on a hand-worked warehouse."""

import datetime as dt

from packline.plans import rotation

from frames import table, ts


def test_older_stock_left_behind(spark):
    # Made-up lines: (pallet, batch, direction, day and hour, kilos, document, warehouse); pallet 1 has two batches.
    lines = [
        (1, 1, 0, "01 08", 5.0, 5, 7), (1, 2, 0, "03 08", 5.0, 5, 7), (2, 1, 0, "02 08", 5.0, 5, 7), (3, 1, 0, "02 09", 5.0, 5, 8),
        (4, 1, 0, "05 08", 5.0, 5, 7), (4, 1, 1, "06 08", 5.0, 9, 7),  # leaves pallets 1 and 2 behind; 3 is elsewhere
        (1, 2, 1, "06 09", 5.0, 9, 7),  # its own older batch doesn't count, pallet 2 does
        (2, 1, 1, "06 10", 5.0, 17, 7), (2, 1, 0, "06 10", 5.0, 17, 8),  # moved to the other warehouse
        (5, 1, 0, "06 07", 5.0, 5, 7), (5, 1, 1, "06 10", 5.0, 9, 7),  # leaves pallet 1 behind
        (6, 1, 1, "07 08", 5.0, 9, 7),  # never entered
    ]
    moves = table(spark, "stock_moves", [
        {"move_line_id": i, "pallet_id": p, "batch_id": b, "article_id": 1, "direction": d, "moved_at": ts(f"2026-01-{at}:00:00"), "quantity": q, "doc_type": t, "warehouse_id": w}
        for i, (p, b, d, at, q, t, w) in enumerate(lines)
    ])
    articles = table(spark, "articles", [{"article_id": 1, "article_type": 2}])
    got = {r.pallet_id: (r.older_pallets, r.oldest_day and r.oldest_day.day, r.days_skipped) for r in rotation.rotation(moves, articles).collect()}
    assert got == {4: (2, 1, 4), 1: (1, 2, 1), 5: (1, 1, 5), 6: (0, None, None)}
    assert rotation.rotation(moves.limit(0), articles).count() == 0


def test_entry_days_are_dates(spark, tiny):
    row = rotation.oldest_first_audit(spark, tiny).filter("older_pallets > 0").first()
    assert isinstance(row.oldest_day, dt.date) and row.days_skipped == (row.entry_day - row.oldest_day).days > 0
