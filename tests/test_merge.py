"""Upserting daily arrivals: latest copy wins, restarts resume, reruns change nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from packline.sources.merge import last_merged_day, merge_arrivals, merge_stock_move_days

from frames import table, ts

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def _arrivals(spark):
    # Made-up movement lines: line 1 is re-sent with a later log time, line 2 is sent twice unchanged.
    rows = [
        {"move_line_id": 1, "logged_at": ts("2026-01-01 09:00:00"), "quantity": 5.0, "direction": 0},
        {"move_line_id": 2, "logged_at": ts("2026-01-01 10:00:00"), "quantity": 7.0, "direction": 0},
        {"move_line_id": 2, "logged_at": ts("2026-01-01 10:00:00"), "quantity": 7.0, "direction": 0},
        {"move_line_id": 1, "logged_at": ts("2026-01-02 08:00:00"), "quantity": 4.0, "direction": 0},
        {"move_line_id": 3, "logged_at": ts("2026-01-03 08:00:00"), "quantity": 1.0, "direction": 1},
    ]
    return table(spark, "stock_moves", rows).withColumn("arrival_day", F.to_date("logged_at"))


def _rows(df):
    return sorted((r.move_line_id, float(r.quantity)) for r in df.collect())


def test_latest_copy_wins_and_restart_resumes(spark):
    arrivals = _arrivals(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="merge-"), "moves")
    first = merge_stock_move_days(spark, arrivals, folder, through=D1)
    assert _rows(first) == [(1, 5.0), (2, 7.0)]
    assert last_merged_day(spark, folder) == D1
    second = merge_stock_move_days(spark, arrivals, folder)
    assert _rows(second) == [(1, 4.0), (2, 7.0), (3, 1.0)]
    assert last_merged_day(spark, folder) == D3
    again = merge_stock_move_days(spark, arrivals, folder)
    assert _rows(again) == _rows(second)


def test_one_pass_equals_day_by_day(spark):
    arrivals = _arrivals(spark)
    base = tempfile.mkdtemp(prefix="merge-")
    stepwise = os.path.join(base, "a")
    for day in (D1, D2, D3):
        merge_stock_move_days(spark, arrivals, stepwise, through=day)
    once = merge_stock_move_days(spark, arrivals, os.path.join(base, "b"))
    assert _rows(merge_stock_move_days(spark, arrivals, stepwise)) == _rows(once)


def test_later_arrival_replaces_without_order(spark):
    # Made-up reservation changes: made on day 1, shipped on day 2.
    rows = spark.createDataFrame(
        [(1, None, D1), (1, "G-1", D2), (2, None, D1)], "reservation_id bigint, shipment_no string, arrival_day date"
    )
    out = merge_arrivals(spark, rows, os.path.join(tempfile.mkdtemp(prefix="merge-"), "r"), ["reservation_id"], "arrival_day")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "G-1"), (2, None)]
