"""Streaming jobs: restarts do not double count, repeats count once, late rows update their group."""

import os
import tempfile
from decimal import Decimal
from pathlib import Path

from packline.streaming import (
    compact_dump_hourly,
    compact_stock_on_hand,
    read_dump_hourly,
    read_reception_plant_day,
    read_stock_on_hand,
    start_dump_hourly,
    start_reception_plant_day,
    start_stock_on_hand,
)

from frames import table, ts


def _queue(spark, rows):
    return table(spark, "dump_queue", rows)


def _entry(qid, started, kg, line="P1-L01"):
    return {"queue_id": qid, "entry_id": qid, "batch_id": 1, "entity_type": 3, "dump_point": 1, "line_code": line,
            "status": 3, "queued_at": started, "started_at": started, "quantity": kg, "boxes": 10, "available": 0.0}


def test_dump_stream_restart_repeat_and_late_row(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, log = (os.path.join(base, p) for p in ("in", "ckpt", "log"))
    # Made-up queue entries: two in the 08:00 hour on P1, one on P2.
    _queue(spark, [_entry(1, ts("2026-01-21 08:10:00"), 100.0), _entry(2, ts("2026-01-21 08:50:00"), 50.0),
                   _entry(3, ts("2026-01-21 09:05:00"), 70.0, "p2-l04")]).write.parquet(landing, mode="append")
    start_dump_hourly(spark, landing, ckpt, log).awaitTermination()
    first = {(r.plant, r.hour.hour): (r.kilos, r.entries) for r in read_dump_hourly(spark, log).collect()}
    assert first == {("P1", 8): (Decimal("150.000"), 2), ("P2", 9): (Decimal("70.000"), 1)}
    # Compacting keeps the state; later batches are read on top of it.
    assert compact_dump_hourly(spark, log) is not None
    assert {(r.plant, r.hour.hour): (r.kilos, r.entries) for r in read_dump_hourly(spark, log).collect()} == first
    # A repeat of entry 2, a late entry for the 08:00 hour, a return, and one still queued.
    queued = dict(_entry(6, None, 9.0), queued_at=ts("2026-01-21 11:00:00"))
    _queue(spark, [_entry(2, ts("2026-01-21 08:50:00"), 50.0), _entry(4, ts("2026-01-21 08:30:00"), 25.0),
                   _entry(5, ts("2026-01-21 09:15:00"), -10.0, "P2-L04"), queued]).write.parquet(landing, mode="append")
    start_dump_hourly(spark, landing, ckpt, log).awaitTermination()
    got = {(r.plant, r.hour.hour): (r.kilos, r.entries) for r in read_dump_hourly(spark, log).collect()}
    assert got == {("P1", 8): (Decimal("175.000"), 3), ("P2", 9): (Decimal("60.000"), 2)}
    # A restart with nothing new changes nothing.
    start_dump_hourly(spark, landing, ckpt, log).awaitTermination()
    assert {(r.plant, r.hour.hour): (r.kilos, r.entries) for r in read_dump_hourly(spark, log).collect()} == got


def test_stock_stream_drops_keys_back_to_zero(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, log = (os.path.join(base, p) for p in ("in", "ckpt", "log"))

    def line(i, pallet, direction, qty):
        return {"move_line_id": i, "move_id": i, "moved_at": ts(f"2026-01-2{i} 10:00:00"), "logged_at": ts(f"2026-01-2{i} 10:00:00"),
                "doc_type": 0, "direction": direction, "move_code": "M", "warehouse_id": 1, "batch_id": 1,
                "pallet_id": pallet, "article_id": 5, "quantity": qty}

    # Made-up movements: pallet 10 in and out again, pallet 11 in twice (one line re-sent).
    table(spark, "stock_moves", [line(1, 10, 0, 8.0), line(2, 11, 0, 3.0)]).write.parquet(landing, mode="append")
    start_stock_on_hand(spark, landing, ckpt, log).awaitTermination()
    assert compact_stock_on_hand(spark, log) is not None
    table(spark, "stock_moves", [line(2, 11, 0, 3.0), line(3, 10, 1, 8.0), line(4, 11, 0, 1.0), line(5, None, 0, 1.0)]).write.parquet(
        landing, mode="append")
    start_stock_on_hand(spark, landing, ckpt, log).awaitTermination()
    got = [(r.pallet_id, r.balance) for r in read_stock_on_hand(spark, log).collect()]
    assert got == [(11, Decimal("4.000"))]


def test_pallets_received_over_a_restart_count_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, log = (os.path.join(base, p) for p in ("in", "ckpt", "log"))
    # Made-up receptions: pallet 7 is weighed in two lines, the second after a restart together with a copy of the first.
    places = table(spark, "locations", [{"location_id": 1, "warehouse_id": 1, "warehouse_name": "P1 RECEPCION"}])

    def line(i, pallet, hour):
        return {"reception_line_id": i, "pallet_id": pallet, "warehouse_id": 1, "doc_date": ts("2026-01-21 00:00:00"),
                "created_at": ts(f"2026-01-21 {hour:02d}:00:00"), "boxes": 2, "net_kg": 10.0}

    table(spark, "receptions", [line(1, 7, 8), line(2, None, 9)]).write.parquet(landing, mode="append")
    start_reception_plant_day(spark, landing, places, ckpt, log).awaitTermination()
    table(spark, "receptions", [line(1, 7, 8), line(3, 7, 10), line(4, 8, 7)]).write.parquet(landing, mode="append")
    start_reception_plant_day(spark, landing, places, ckpt, log).awaitTermination()
    row = read_reception_plant_day(spark, log).first()
    assert (row.plant, row.net_kg, row.boxes, row.lines, row.pallets) == ("P1", Decimal("40.000"), 8, 4, 2)
    assert (row.first_at.hour, row.last_at.hour) == (7, 10)


def test_each_batch_saves_only_its_changes_of_the_state(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, log = (os.path.join(base, p) for p in ("in", "ckpt", "log"))
    # Made-up queue entry.
    _queue(spark, [_entry(1, ts("2026-01-21 08:10:00"), 100.0)]).write.parquet(landing)
    start_dump_hourly(spark, landing, ckpt, log).awaitTermination()
    assert list(Path(ckpt, "state").rglob("1*.changelog"))
