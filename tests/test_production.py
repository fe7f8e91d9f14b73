"""Production report invariants: sections, daily against hourly totals, plant filter, partition independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from packline.plans import production

WEEK = dict(start=dt.date(2026, 1, 19), end=dt.date(2026, 1, 25))


@pytest.fixture(scope="module")
def week(spark, sf001):
    df = production.production_report(spark, sf001, **WEEK).cache()
    yield df
    df.unpersist()


def test_sections_present(week):
    got = {r.section for r in week.select("section").distinct().collect()}
    assert {"RECEPCION", "VOLCADO", "CONFECCION", "HR_REP", "HR_VOL", "HR_CONF"} <= got


@pytest.mark.parametrize("daily,hourly", [("RECEPCION", "HR_REP"), ("VOLCADO", "HR_VOL")])
def test_daily_and_hourly_kilos_agree_within_rounding(week, daily, hourly):
    def total(section):
        r = week.filter(F.col("section") == section).agg(F.sum("kilos").alias("kg"), F.count(F.lit(1)).alias("n")).first()
        return float(r.kg or 0), r.n

    d_kg, d_n = total(daily)
    h_kg, h_n = total(hourly)
    assert d_n > 0 and h_n > 0
    assert abs(d_kg - h_kg) <= 0.5 * (d_n + h_n)


def test_packed_boxes_are_kilos_over_box_weight(week):
    rows = week.filter(F.col("section") == "CONFECCION").collect()
    assert rows
    for r in rows:
        assert abs(float(r.boxes) - float(r.kilos) / 8.2) <= 1.0


def test_plant_filter(spark, sf001, week):
    p1 = production.production_report(spark, sf001, plant="P1", **WEEK)
    assert p1.filter(F.col("plant") != "P1").isEmpty()
    assert p1.count() == week.filter(F.col("plant") == "P1").count()


def test_does_not_depend_on_partitioning(spark, sf001, week):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = production.production_report(spark, sf001, **WEEK)
        assert other.exceptAll(week).isEmpty() and week.exceptAll(other).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_week_matches_sql(sf001, week):
    from packline.plans import reference_sql

    from compare import assert_same_rows

    sql = (
        reference_sql("production_report")
        .replace("= DATE '2026-01-21'", "BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'")
        .replace("TIMESTAMP '2026-01-21'", "TIMESTAMP '2026-01-19'")
        .replace("TIMESTAMP '2026-01-22'", "TIMESTAMP '2026-01-26'")
    )
    assert_same_rows(week, sql, sf001, min_rows=100)
