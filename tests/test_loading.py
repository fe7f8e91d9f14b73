"""Container plans: limits hold, orders stay together, and few containers are used."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from packline.plans import loading

from frames import table, ts


def _fewest(loads, capacity):
    """The fewest containers, by trying every assignment."""
    for n in range(1, len(loads) + 1):
        for places in itertools.product(range(n), repeat=len(loads)):
            if all(sum(x for x, p in zip(loads, places) if p == c) <= capacity for c in range(n)):
                return n
    return 0


def test_first_fit_is_close_to_the_fewest():
    draw = random.Random(3)
    for _ in range(40):
        loads = np.array([draw.randint(1, 12) for _ in range(draw.randint(1, 6))], dtype=float)
        places = loading.first_fit(loads, 12)
        sums = np.bincount(places, weights=loads)
        assert sums.max() <= 12 and (sums > 0).all()
        assert len(sums) <= 11 / 9 * _fewest(loads.tolist(), 12) + 1


def test_oversized_loads_travel_alone():
    places = loading.first_fit(np.array([25.0, 1.0, 20.0, 19.0]), 20)
    assert sorted(np.bincount(places, weights=[25, 1, 20, 19])) == [20, 20, 25]


def test_orders_stay_together_in_every_part(spark):
    # Made-up pallets of two ports; order 1 needs more than one container, the others fit into one.
    rows = [(p, 1 if p < 50 else p // 5, "A" if p < 300 else None, 0.9 + p % 3 / 10) for p in range(400)]
    pallets = spark.createDataFrame(rows, "pallet_id long, order_id long, port string, load double").withColumn("ship_day", F.lit("2026-01-21").cast("date"))
    for units in (loading.UNITS_PER_TASK, 20):
        plan = loading.containers(pallets, units_per_task=units).cache()
        assert plan.count() == 400
        assert plan.groupBy("port", "container").agg(F.sum("load").alias("s")).filter("s > 20.000001").isEmpty()
        assert plan.filter("order_id != 1").groupBy("order_id").agg(F.count_distinct("container").alias("n")).filter("n > 1").isEmpty()
        per_port = plan.groupBy("port").agg(F.max("container").alias("last"), F.count_distinct("container").alias("n"), F.sum("load").alias("s")).collect()
        assert len(per_port) == 2 and all(r["last"] == r["n"] for r in per_port)
        if units == loading.UNITS_PER_TASK:
            assert all(r["n"] <= 11 / 9 * np.ceil(r["s"] / 20) + 1 for r in per_port)


def test_loads_of_reserved_pallets(spark):
    # Made-up reservations: an item reserved twice counts with its first order line; a missing figure makes a pallet count as 1.
    sale = {"kind": 1}
    res = table(spark, "reservations", [sale | r for r in (
        {"reservation_id": 1, "pallet_id": 1, "item_id": 1, "order_line_id": 2}, {"reservation_id": 2, "pallet_id": 1, "item_id": 1, "order_line_id": 1},
        {"reservation_id": 3, "pallet_id": 1, "item_id": 2, "order_line_id": 1}, {"reservation_id": 4, "pallet_id": 2, "item_id": 3, "order_line_id": 3},
        {"reservation_id": 5, "pallet_id": 3, "item_id": 4, "order_line_id": 9}, {"reservation_id": 6, "pallet_id": 4, "item_id": 4, "order_line_id": 1, "shipment_no": "G1"},
        {"reservation_id": 7, "pallet_id": 5, "item_id": 5, "order_line_id": 1})])
    header = {"ship_date": ts("2026-02-01 10:00:00"), "port": " callao "}
    lines = table(spark, "order_lines", [header | r for r in (
        {"order_line_id": 1, "order_id": 10, "boxes_per_pallet": 100}, {"order_line_id": 2, "order_id": 11, "boxes_per_pallet": 10}, {"order_line_id": 3, "order_id": 10, "boxes_per_pallet": 0})])
    items = table(spark, "pallet_items", [{"item_id": 1, "boxes": 50.0}, {"item_id": 2, "boxes": 25.0}, {"item_id": 3, "boxes": 25.0}])
    got = {r.pallet_id: (r.order_id, r.port, str(r.ship_day), r.load) for r in loading.pallet_loads(res, lines, items).collect()}
    assert got == {1: (11, "CALLAO", "2026-02-01", 0.75), 2: (10, "CALLAO", "2026-02-01", 1.0), 5: (10, "CALLAO", "2026-02-01", 1.0)}
