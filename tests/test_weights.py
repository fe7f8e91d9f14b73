"""Weights with the factor in force, standard box weights and the season list of the forecast."""

import datetime as dt

from packline.operators import latest_before
from packline.plans import dumping, forecast, packing

from frames import rows_of, table, ts


def test_each_event_is_weighed_once_with_its_factor(spark):
    # Made-up batch 1: received at 2 kg, then at 3 kg a unit, then without a quantity; batch 2 was never received.
    lines = [(1, "2026-01-20 10:00:00", 10.0, 20.0), (2, "2026-01-21 10:00:00", 10.0, 30.0), (3, "2026-01-21 10:00:00", 30.0, 100.0), (4, "2026-01-23 10:00:00", 0.0, 5.0), (5, "2026-01-22 10:00:00", 1.0, None)]
    received = table(spark, "receptions", [{"reception_line_id": i, "batch_id": 1, "created_at": ts(at), "quantity": q, "net_kg": kg} for i, at, q, kg in lines])
    moves = [(1, 1, "2026-01-19 09:00:00"), (2, 1, "2026-01-20 10:00:00"), (3, 1, "2026-01-22 11:00:00"), (4, 1, "2026-01-24 09:00:00"), (5, 2, "2026-01-24 09:00:00"), (6, 1, "2026-01-22 00:00:00")]
    taken = table(spark, "stock_moves", [
        {"move_line_id": i, "batch_id": b, "moved_at": ts(at), "article_id": 1, "doc_type": 5, "direction": 1, "quantity": 7.0} for i, b, at in moves
    ] * 2)
    queue = table(spark, "dump_queue", [{"queue_id": 9, "batch_id": 1, "entity_type": 3, "quantity": -1.0, "started_at": ts("2026-01-21 09:59:59")}, {"queue_id": 8, "batch_id": 1, "entity_type": 3, "quantity": -1.0}])
    articles = table(spark, "articles", [{"article_id": 1, "article_type": 2, "stock_unit": "UN"}])
    batches = table(spark, "batches", [{"batch_id": 1, "article_id": 1}])
    events = dumping.tipping_events(taken, queue, batches, articles)
    got = {(k[0], i): (float(f), float(w)) for k, i, f, w in rows_of(dumping.weighed_events(events, received), "kind", "event_id", "factor", "weight_kg")}
    assert got == {("C", 1): (1, 7), ("C", 2): (2, 14), ("C", 3): (3.333333, 23.333), ("C", 4): (1, 7), ("C", 5): (1, 7), ("D", 9): (2, -2)}


def test_latest_version_is_carried_over_empty_days(spark):
    # Made-up prices of one key, asked for on days without any.
    versions = spark.createDataFrame([(1, ts("2026-01-01 08:00:00"), 1, "a"), (1, ts("2026-01-05 08:00:00"), 2, "b"), (None, ts("2026-01-01 08:00:00"), 3, "c")], "k long, at timestamp_ntz, id long, v string")
    events = spark.createDataFrame([(1, ts("2026-01-04 07:00:00"), 10), (1, ts("2026-01-09 07:00:00"), 11), (None, ts("2026-01-09 07:00:00"), 12), (1, ts("2025-12-31 07:00:00"), 13)], "k long, t timestamp_ntz, n long")
    assert dict(rows_of(latest_before(events, versions, "k", "t", "at", "id", "v"), "n", "v")) == {10: "a", 11: "b", 12: None, 13: None}


def test_giveaway_keeps_pairs_without_a_standard_weight(spark):
    # Made-up pallets of product 1 in box 2 (standard 8 kg) and of product 3 in box 2 (no standard weight).
    row = {"pallet_id": 1, "batch_id": 1, "line_code": " p1-l1 ", "built_at": ts("2026-01-21 05:59:59")}
    items = table(spark, "pallet_items", [
        row | {"item_id": 1, "article_id": 1, "quantity": 900.0, "boxes": 100.0}, row | {"item_id": 2, "article_id": 1, "quantity": 820.0, "boxes": 100.0},
        row | {"item_id": 3, "article_id": 2, "quantity": 100.0}, row | {"item_id": 4, "article_id": 3, "quantity": 10.0, "boxes": 1.0}, row | {"item_id": 5, "article_id": 4, "quantity": 10.0},
    ])
    articles = table(spark, "articles", [{"article_id": i, "article_type": 1 if i == 2 else 2} for i in (1, 2, 3, 4)])
    weights = table(spark, "product_box_standard_weights", [{"product_id": 1, "box_id": 2, "kg": 8.0}])
    got = packing.giveaway(items, articles, weights).orderBy("product_id").collect()
    assert [(r.line_code, r.process_day, r.product_id, r.box_id) for r in got] == [("P1-L1", dt.date(2026, 1, 20), p, 2) for p in (1, 3)]
    assert [float(v) for v in got[0][4:]] == [820, 100, 800, 20, 2.5] and tuple(got[1][6:]) == (None, None, None)


def test_overlapping_seasons_each_get_a_line(spark):
    # Made-up forecast lines and seasons: two grape seasons overlap, one is of another crop.
    lines = spark.createDataFrame(
        [(1, dt.date(2026, 1, 5), dt.date(2026, 1, 9), "Proyeccion", 10), (1, dt.date(2026, 1, 6), dt.date(2026, 1, 9), "Confirmacion", 8), (1, dt.date(2026, 1, 6), None, "Confirmacion", 8), (1, dt.date(2026, 1, 6), dt.date(2026, 1, 9), "9", 8)],
        "plot_id long, form_date date, harvest_date date, version_label string, crates int")
    seasons = table(spark, "seasons", [{"season_id": i, "name": n, "start_date": dt.date(2026, 1, d), "end_date": dt.date(2026, 1, 31)} for i, n, d in ((1, "uva 25", 1), (2, "UVA 26", 6), (3, "PALTA", 1))])
    plots = table(spark, "plots", [{"plot_id": 1, "crop_code": "2"}])
    received = spark.createDataFrame([(1, dt.date(2026, 1, 9), 7)], "plot_id long, harvest_date date, received long")
    got = rows_of(forecast.revisions(lines, seasons, plots, received), "season_id", "projected", "confirmed", "updated", "received")
    assert got == [(1, 10, 8, None, 7), (2, None, 8, None, 7)]
