"""The harvest kilos model: its rows, what it learns, and that held-out kilos stay unseen."""

import datetime as dt
import random

from pyspark.sql import functions as F

from packline.plans import forecast_model as fm
from packline.plans.forecast import forecast_lines
from packline.sources import Tables

SCHEMA = (
    "plot_id bigint, harvest_date date, forecast_crates bigint, received_kg decimal(22,3), held_out boolean, "
    "variety string, season_day double, season_day_squared double"
)


def _plot_days(spark, count, kilos):
    """Made-up plot-days; ``kilos`` gives the kilos received for crates and variety."""
    rnd = random.Random(3)
    rows = []
    for i in range(count):
        variety, crates, day = rnd.choice("ABC"), rnd.randint(100, 2000), rnd.randint(0, 120)
        rows.append((i, dt.date(2025, 11, 1) + dt.timedelta(days=day), crates, kilos(crates, variety, rnd), i % 5 == 0, variety, float(day), float(day * day)))
    return spark.createDataFrame(rows, "plot_id bigint, harvest_date date, forecast_crates bigint, received_kg double, held_out boolean, variety string, season_day double, season_day_squared double").select(
        *[F.col(c.split()[0]).cast(c.split()[1]) for c in SCHEMA.split(", ")]
    )


def _error(frame):
    return fm.held_out_error(fm.predict_kilos(fm.fit_kilos_model(frame), frame))


def test_model_learns_crates_and_variety_on_held_out_rows(spark):
    model, mean = _error(_plot_days(spark, 600, lambda crates, variety, rnd: 9 * crates + {"A": 0, "B": 1500, "C": -800}[variety] + rnd.gauss(0, 200)))
    assert model < 0.1 * mean


def test_few_rows_are_enough_for_a_fixed_multiple_and_do_not_mislead(spark):
    model, mean = _error(_plot_days(spark, 63, lambda crates, variety, rnd: 9.0 * crates))
    assert model < 0.5 * mean
    model, mean = _error(_plot_days(spark, 63, lambda crates, variety, rnd: rnd.uniform(0, 9000)))
    assert model < 1.25 * mean


def test_held_out_kilos_never_influence_predictions(spark):
    frame = _plot_days(spark, 60, lambda crates, variety, rnd: 9.0 * crates)
    other = frame.withColumn("received_kg", F.when(F.col("held_out"), F.lit(1).cast("decimal(22,3)")).otherwise(F.col("received_kg")))
    found = [{row.plot_id: round(row.predicted_kg, 3) for row in fm.predict_kilos(fm.fit_kilos_model(f), f).collect()} for f in (frame, other)]
    assert found[0] == found[1]


def test_nothing_to_learn_from_gives_no_predictions(spark):
    frame = _plot_days(spark, 10, lambda crates, variety, rnd: None)
    rows = fm.predict_kilos(fm.fit_kilos_model(frame), frame).collect()
    assert len(rows) == 10 and all(row.predicted_kg is None for row in rows)


def test_one_row_for_each_confirmed_plot_day(spark, sf001):
    t = Tables(spark, sf001)
    expected = {}
    for row in forecast_lines(t.form_answers, t.plots).collect():
        if row.version_label == "Confirmacion" and row.harvest_date:
            key = row.plot_id, row.harvest_date
            expected[key] = expected.get(key, 0) + row.crates
    rows = fm.harvest_kilos_model(spark, sf001).collect()
    assert len(rows) == len(expected) > 0
    assert {(row.plot_id, row.harvest_date): row.forecast_crates for row in rows} == expected
    assert all(row.held_out == (row.harvest_date.day % 5 == 0) for row in rows)
    learnable = any(row.received_kg is not None and not row.held_out for row in rows)
    assert all(row.predicted_kg >= 0 if learnable else row.predicted_kg is None for row in rows)
