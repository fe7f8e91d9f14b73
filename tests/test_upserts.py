"""Arrivals in parts, late and repeated, for both merged tables."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from packline.sources.merge import last_merged_day, merge_arrivals, merge_reservation_days, merge_stock_move_days

from frames import table, ts

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")


def test_movement_lines_in_parts_late_and_repeated(spark):
    # Made-up movement lines.
    def day(arrived, *lines):
        rows = [{"move_line_id": i, "logged_at": ts(f"2026-01-0{d} 08:00:00"), "quantity": q} for i, d, q in lines]
        return table(spark, "stock_moves", rows).withColumn("arrival_day", F.lit(arrived))

    folder = _folder()
    merge_stock_move_days(spark, day(D2, (1, 2, 1.0)), folder)
    merge_stock_move_days(spark, day(D2, (2, 2, 2.0)), folder)  # the second part of a day
    merge_stock_move_days(spark, day(D1, (3, 1, 3.0), (1, 1, 9.0)), folder)  # an older day, with an older copy of line 1
    out = merge_stock_move_days(spark, day(D2, (1, 2, 1.0)), folder)  # a repeat
    assert sorted((r.move_line_id, float(r.quantity)) for r in out.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    assert last_merged_day(spark, folder) == D2


def test_reservation_changes_in_parts_late_and_repeated(spark):
    # Made-up reservation changes.
    def day(arrived, *rows):
        return spark.createDataFrame([(i, no, arrived) for i, no in rows], "reservation_id long, shipment_no string, arrival_day date")

    folder = _folder()
    merge_reservation_days(spark, day(D1, (1, None)), folder)
    merge_reservation_days(spark, day(D3, (2, "G-3")), folder)
    merge_reservation_days(spark, day(D2, (1, "G-1"), (2, None)), folder)  # late: newer for 1, older for 2
    out = merge_reservation_days(spark, day(D3, (3, None)), folder)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "G-1"), (2, "G-3"), (3, None)]


def test_a_correction_of_the_same_day_wins(spark):
    # Made-up reservation of 10 boxes, corrected to 8 on the same day; the correction is delivered twice.
    def delivery(quantity):
        return spark.createDataFrame([(1, quantity, D1)], "reservation_id long, quantity int, arrival_day date")

    folder = _folder()
    for quantity in (10, 8, 8):
        out = merge_reservation_days(spark, delivery(quantity), folder)
    assert [tuple(r) for r in out.collect()] == [(1, 8)]


def test_parts_without_arrivals_stay_as_they_were(spark):
    # Made-up rows in three parts of ten ids; a row without an id has a part of its own.
    def merge(day, *ids):
        rows = spark.createDataFrame([(i, str(day), day) for i in ids], "id long, said string, day date")
        return merge_arrivals(spark, rows, folder, ["id"], "day", part_ids=10)

    folder = _folder()
    merge(D1, 1, 12, 25, None)
    out = merge(D2, 13, 25)
    assert sorted((r.id or 0, r.said[-1]) for r in out.collect()) == [(0, "1"), (1, "1"), (12, "1"), (13, "2"), (25, "2")]
    second = os.path.join(folder, sorted(os.listdir(folder))[-1])
    assert sorted(d for d in os.listdir(second) if d.startswith("part=")) == ["part=1", "part=2"]
    # A merge that broke off has no success mark and is not part of the table.
    os.remove(os.path.join(second, "_SUCCESS"))
    assert last_merged_day(spark, folder) == D1
    assert sorted(r.id or 0 for r in merge(D2, 13, 25).collect()) == [0, 1, 12, 13, 25]
