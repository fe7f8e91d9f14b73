"""Weekly stock snapshots: late lines renew only later days, and any moment can be asked for."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from packline.plans import ledger, snapshots
from packline.sources import Tables

from frames import rows_of, table, ts


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "stock")


def test_late_lines_renew_only_later_snapshots(spark):
    # Made-up lines of one pallet over four weeks; one line of the third week is recorded late.
    def lines(*rows):
        return table(spark, "stock_moves", [
            {"move_line_id": i, "moved_at": ts(f"2026-01-{d:02d} 10:00:00"), "direction": w, "quantity": q, "pallet_id": 1, "batch_id": 1, "article_id": 1, "warehouse_id": i} for i, d, w, q in rows
        ])

    first, late = [(1, 2, 0, 10.0), (2, 14, 1, 4.0), (3, 28, 1, 6.0)], (4, 20, 1, 1.0)
    folder = _folder()
    stored = snapshots.renew_snapshots(lines(*first), folder)
    by_day = lambda df: [(d.day, float(q), w) for d, q, w in rows_of(df, "snapshot_day", "on_hand", "warehouse_id")]
    assert by_day(stored) == [(4, 10, 1), (11, 10, 1), (18, 6, 2), (25, 6, 2)]
    before = {path: os.path.getmtime(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names}
    stored = snapshots.renew_snapshots(lines(*first, late), folder, since=dt.date(2026, 1, 20))
    assert by_day(stored) == [(4, 10, 1), (11, 10, 1), (18, 6, 2), (25, 5, 4), (1, -1, 3)]
    run = sorted(os.listdir(folder))[-1]
    assert sorted(d for d in os.listdir(os.path.join(folder, run)) if d.startswith("snapshot_day")) == ["snapshot_day=2026-01-25", "snapshot_day=2026-02-01"]
    assert all(os.path.exists(path) for path in before)


@pytest.mark.parametrize("moment", ["2026-01-21 14:30:00", "2025-11-08 09:00:00", "2026-02-01 23:59:59", "2027-01-01 00:00:00"])
def test_stock_of_any_moment(spark, sf001, moment):
    moves = Tables(spark, sf001).stock_moves
    stored = snapshots.renew_snapshots(moves, _folder())
    got = snapshots.stock_at(stored, moves, dt.datetime.fromisoformat(moment))
    want = ledger.on_hand(moves.filter(F.col("moved_at") <= F.lit(moment).cast("timestamp_ntz")))
    assert want.count() > 0
    assert got.count() == want.count() and set(got.collect()) == set(want.collect())


def test_last_snapshot_is_the_stock_on_hand(spark, sf001):
    weeks = snapshots.pallet_stock_snapshots(spark, sf001)
    last = weeks.filter(F.col("snapshot_day") == weeks.agg(F.max("snapshot_day")).first()[0]).drop("snapshot_day")
    now = ledger.pallet_on_hand(spark, sf001)
    assert last.count() == now.count() > 0 and set(last.collect()) == set(now.collect())


def test_no_lines_give_no_snapshots(spark):
    assert snapshots.renew_snapshots(table(spark, "stock_moves", []), _folder()) is None
