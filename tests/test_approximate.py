"""Approximate aggregates stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from packline.functions import minutes_between, plant_of
from packline.plans import dumping, ledger
from packline.sources import Tables


def test_distinct_pallets_per_day_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = (
        t.stock_moves.filter(F.col("pallet_id").isNotNull())
        .groupBy("warehouse_id", F.to_date("moved_at").alias("day"))
        .agg(F.count_distinct("pallet_id").alias("exact"), F.count(F.lit(1)).alias("exact_lines"))
    )
    both = ledger.approx_daily_pallets(spark, sf001).join(exact, ["warehouse_id", "day"], "full").collect()
    assert len(both) > 0
    for r in both:
        assert r.lines == r.exact_lines
        allowed = 5 if r.exact < 100 else 0.05 * r.exact
        assert abs(r.pallets_est - r.exact) <= allowed


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    t = Tables(spark, sf001)
    rows = (
        t.dump_queue.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
        .dropDuplicates()
        .select(plant_of("line_code", ["P1", "P2", "P3"]).alias("plant"), minutes_between("started_at", "ended_at").alias("d"))
        .collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault(r.plant, []).append(r.d)
    got = dumping.approx_dump_duration_quantiles(spark, sf001).collect()
    assert {r.plant for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.plant])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_estimates_and_model_run_on_odd_rows(spark, odd):
    from packline.plans import forecast_model

    assert ledger.approx_daily_pallets(spark, odd).count() > 0
    assert dumping.approx_dump_duration_quantiles(spark, odd).count() > 0
    rows = forecast_model.harvest_kilos_model(spark, odd).collect()
    learnable = any(row.received_kg is not None and not row.held_out for row in rows)
    assert rows and all((row.predicted_kg is not None) == learnable for row in rows)
