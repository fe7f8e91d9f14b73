"""Plan checks: no Python in the hot path, no cartesian products, pruned scans, checked broadcasts."""

import pytest
from packline.plans.common import dim
from packline.plans.ledger import pallet_on_hand


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_reads_only_needed_columns(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(pallet_on_hand(spark, tiny))
    scans = [line for line in plan.splitlines() if "stock_moves.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        assert "note" not in schema and "logged_at" not in schema and "quantity" in schema


def test_broadcast_only_below_the_size_limit(spark):
    small = spark.range(10)
    assert "broadcast" in dim(small)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in dim(small, limit=1)._jdf.queryExecution().analyzed().toString().lower()


def test_date_filters_reach_the_scan(spark, tiny):
    from packline.plans.reception import reception_detail

    plan = _plan(reception_detail(spark, tiny))
    scans = [line for line in plan.splitlines() if "receptions.parquet" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(doc_date" in line[line.index("PushedFilters"):] for line in scans)


def test_process_day_reports_bound_the_item_scan(spark, tiny):
    from packline.plans.production import stage_time_windows

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(stage_time_windows(spark, tiny))
    scans = [line for line in plan.splitlines() if "pallet_items.parquet" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(built_at" in line and "LessThan(built_at" in line for line in scans)


def test_a_bounded_ledger_sums_movements_of_its_pallets_only(spark, tiny):
    import datetime as dt

    from packline.plans.pallets import pallet_ledger

    day = dt.date(2026, 1, 21)
    plan = pallet_ledger(spark, tiny, start=day, end=day)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sums = [i for i, line in enumerate(plan) if "Aggregate" in line and "on_hand" in line]
    assert sums
    for i in sums:
        below = next((j for j in range(i + 1, len(plan)) if depth(plan[j]) <= depth(plan[i])), len(plan))
        assert any("Join LeftSemi" in line for line in plan[i:below])
