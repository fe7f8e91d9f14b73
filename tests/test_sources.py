"""Loading raw tables and cleaning the movement ledger."""

import pytest
from pyspark.sql import functions as F

from packline.sources import load
from packline.sources.tables import read_table

from compare import assert_same_rows
from frames import table, ts


def test_load_counts_match_sql(spark, sf001):
    assert_same_rows(load.load_packhouse_tables(spark, sf001), load.LOAD_PACKHOUSE_TABLES_SQL, sf001, min_rows=12)


def test_clean_moves_match_sql(spark, sf001):
    assert_same_rows(load.clean_stock_moves(spark, sf001), load.CLEAN_STOCK_MOVES_SQL, sf001)


def test_clean_moves_rules(spark):
    t0 = ts("2026-01-21 10:00:00")
    base = {"move_id": 1, "moved_at": t0, "logged_at": t0, "doc_type": 5, "direction": 0, "move_code": "P",
            "warehouse_id": 1, "batch_id": 3, "article_id": 4, "quantity": 2.0}
    # Made-up lines: a clean one, its exact copy, a re-sent later copy, and one broken line per rule.
    rows = [
        dict(base, move_line_id=1),
        dict(base, move_line_id=1),
        dict(base, move_line_id=2),
        dict(base, move_line_id=2, logged_at=ts("2026-01-22 10:00:00"), quantity=1.0),
        dict(base, move_line_id=3, direction=2),
        dict(base, move_line_id=4, doc_type=7),
        dict(base, move_line_id=5, quantity=-1.0),
        dict(base, move_line_id=6, batch_id=None),
        dict(base, move_line_id=None),
    ]
    clean, bad = load.validate_moves(table(spark, "stock_moves", rows))
    assert sorted((r.move_line_id, float(r.quantity)) for r in clean.collect()) == [(1, 2.0), (2, 1.0)]
    assert sorted(r.reason for r in bad.collect()) == [
        "bad_direction", "bad_doc_type", "missing_batch_id", "missing_move_line_id", "negative_quantity"
    ]


def test_schema_mismatch_is_rejected(spark, tmp_path):
    # A made-up file whose parent_id column is text and which lacks code and name.
    spark.createDataFrame([(1, "x")], "family_id bigint, parent_id string").write.parquet(str(tmp_path / "families.parquet"))
    with pytest.raises(load.SchemaMismatch):
        load.check_schema(spark, str(tmp_path), "families")


def test_clean_tables_serve_as_a_tables_folder(spark, tiny, tmp_path):
    from packline.plans.ledger import pallet_on_hand
    from packline.plans.packing import produced_pallets

    out = str(tmp_path / "load")
    load.load_packhouse_tables(spark, tiny, out)
    clean = f"{out}/clean"
    for job in (pallet_on_hand, produced_pallets):
        a = sorted(map(tuple, job(spark, tiny).collect()), key=str)
        b = sorted(map(tuple, job(spark, clean).collect()), key=str)
        assert a and a == b
    moves = read_table(spark, clean, "stock_moves")
    assert moves.count() == read_table(spark, tiny, "stock_moves").distinct().count()
