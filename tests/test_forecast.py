import datetime as dt

from packline.plans import forecast, reference_sql

from compare import assert_same_rows


def test_confirmed_forecast_over_the_season(spark, sf001):
    df = forecast.confirmed_forecast(spark, sf001, dt.date(2025, 11, 1), dt.date(2026, 4, 30))
    sql = reference_sql("confirmed_forecast").replace(
        "harvest_date = DATE '2026-01-21'", "harvest_date BETWEEN DATE '2025-11-01' AND DATE '2026-04-30'"
    )
    assert_same_rows(df, sql, sf001, min_rows=5)


def test_integer_and_decimal_answers(spark):
    # Made-up answer texts covering clean, padded-then-trimmed and junk values.
    rows = [("12",), ("+7",), ("1.5",), ("S/N",), ("",), (None,), ("99999999999",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(forecast.as_integer("t", "int")).collect()]
    assert got == [12, 7, None, None, None, None, None]
    got = [r[0] for r in df.select(forecast.as_decimal("t")).collect()]
    assert [None if v is None else float(v) for v in got] == [12.0, 7.0, 1.5, None, None, None, None]
