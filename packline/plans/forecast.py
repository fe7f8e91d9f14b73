"""Harvest forecast: answers of field forms turned into forecast lines per plot and harvest day.

A form (record) has a header group G0 with the harvest date and the version
(projection, confirmation, update) and numbered groups whose ten answer
slots each describe one forecast line: plot, packing plot, crates and two
size percentages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import DEFAULT_END, DEFAULT_START, FORECAST_TEMPLATE, FORECAST_VERSION_LABELS, SEASON_END, SEASON_START
from packline.functions import parse_form_date, round_to
from packline.operators.rows import join_null_safe
from packline.plans.common import batch_attributes_of, date_period, dim, season_crops
from packline.sources import Tables

SLOTS = 10
HEADER_GROUP = "G0"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def as_integer(col: Column | str, dtype: str = "bigint") -> Column:
    """Text as an integer, NULL when it is not one (so '1.5' and 'S/N' give NULL)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(dtype))


def as_decimal(col: Column | str, dtype: str = "decimal(9,2)") -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(dtype))


def newest_template_rows(form_answers: DataFrame, template: str = FORECAST_TEMPLATE) -> DataFrame:
    """Rows of one template at its newest version."""
    rows = form_answers.filter(F.trim("template_ref") == F.lit(template))
    newest = rows.agg(F.max("template_version").alias("template_version"))
    return rows.join(F.broadcast(newest), "template_version", "left_semi")


def answer_slots(rows: DataFrame) -> DataFrame:
    """One row per non-empty answer slot (1 to 10), trimmed."""
    slots = F.posexplode(F.array(*[F.col(f"answer{i}") for i in range(1, SLOTS + 1)]))
    return (
        rows.select("answer_id", "record_id", "record_no", "recorded_at", "technician", "group_code", "concept_code", slots.alias("_pos", "_a"))
        .select(
            "answer_id",
            (F.col("_pos") + 1).cast("int").alias("slot"),
            "record_id",
            "record_no",
            "recorded_at",
            "technician",
            "group_code",
            "concept_code",
            F.trim("_a").alias("answer"),
        )
        .filter(F.col("answer").isNotNull() & (F.col("answer") != ""))
    )


def forecast_form_answers(spark: SparkSession, root: str, template: str = FORECAST_TEMPLATE) -> DataFrame:
    """Non-empty answers of the newest version of a forecast template, one row per slot."""
    return answer_slots(newest_template_rows(Tables(spark, root).form_answers, template))


def _concept(name: str) -> Column:
    return F.max(F.when(F.col("concept_code") == name, F.col("answer")))


def records(answers: DataFrame) -> DataFrame:
    """Forecast lines per (record, group, slot) with the form's harvest date, version and time."""
    header = answers.groupBy("record_id").agg(
        F.max(F.when((F.col("concept_code") == "FECHA_COSECHA") & (F.col("slot") == 1), F.col("answer"))).alias("_date"),
        F.max(F.when((F.col("concept_code") == "VERSION") & (F.col("slot") == 1), F.col("answer"))).alias("_version"),
        F.min("recorded_at").alias("recorded_at"),
    )
    lines = (
        answers.filter(F.col("group_code") != HEADER_GROUP)
        .groupBy("record_id", "group_code", "slot")
        .agg(
            _concept("PARCELA").alias("_plot"),
            _concept("PACKING").alias("_packing"),
            _concept("JABAS").alias("_crates"),
            _concept("PCT_CAL1").alias("_c1"),
            _concept("PCT_CAL2").alias("_c2"),
        )
    )
    return lines.join(header, "record_id", "left").select(
        "record_id",
        "group_code",
        "slot",
        parse_form_date("_date").alias("harvest_date"),
        as_integer("_version", "int").alias("version"),
        as_integer("_plot").alias("plot_id"),
        as_integer("_packing").alias("packing_plot_id"),
        F.coalesce(as_integer("_crates", "int"), F.lit(0)).alias("crates"),
        as_decimal("_c1").alias("pct_cal1"),
        as_decimal("_c2").alias("pct_cal2"),
        "recorded_at",
    )


def form_records(spark: SparkSession, root: str, template: str = FORECAST_TEMPLATE) -> DataFrame:
    """Forecast lines per form, group and slot, with the form's harvest date and version."""
    rows = answer_slots(newest_template_rows(Tables(spark, root).form_answers, template))
    return records(rows).drop("recorded_at")


PLOT_COLUMNS = ["site_id", "estate_code", "estate_name", "species", "variety", "lot_code", "box_factor"]


def plot_answers(form_answers: DataFrame, plots: DataFrame) -> DataFrame:
    """Every distinct plot answer of any form, resolved to its plot's site, estate, variety and lot."""
    answers = answer_slots(form_answers.filter(F.col("concept_code") == "PARCELA")).select("answer").distinct()
    return answers.withColumn("plot_id", as_integer("answer")).join(
        dim(plots.select("plot_id", *PLOT_COLUMNS)), "plot_id", "left"
    ).select("answer", "plot_id", *PLOT_COLUMNS)


def resolve_plots(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the plot answers of forecast forms to site, estate, species, variety and lot."""
    t = Tables(spark, root)
    return plot_answers(t.form_answers, t.plots)


def version_label(col: str = "version") -> Column:
    expr = None
    for code, label in FORECAST_VERSION_LABELS.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == code, F.lit(label))
    return expr.otherwise(F.col(col).cast("string"))


def forecast_lines(
    form_answers: DataFrame,
    plots: DataFrame,
    template: str = FORECAST_TEMPLATE,
    season_start: dt.date | None = SEASON_START,
    season_end: dt.date | None = SEASON_END,
    site: int | None = None,
) -> DataFrame:
    """Forecast lines of a season with plant, variety, equivalent boxes, version label and latest flag.

    Without season dates, the lines of all forms.
    """
    lines = records(answer_slots(newest_template_rows(form_answers, template))).withColumn("form_date", F.to_date("recorded_at"))
    lines = lines.filter(date_period("form_date", season_start, season_end))
    plot = dim(plots.select("plot_id", "lot_code", "plot_code", "estate_code", "variety", "box_factor", "site_id"))
    packing = dim(plots.select(F.col("plot_id").alias("packing_plot_id"), F.col("lot_code").alias("plant")))
    out = lines.join(plot, "plot_id").join(packing, "packing_plot_id")
    if site is not None:
        out = out.filter(F.col("site_id") == F.lit(site))
    latest = out.groupBy("form_date", "version").agg(F.max("harvest_date").alias("latest_harvest"))
    return join_null_safe(out, latest, ["form_date", "version"], "left").select(
        "record_id",
        "group_code",
        "slot",
        "form_date",
        "harvest_date",
        "plant",
        "estate_code",
        "variety",
        "crates",
        (F.col("crates") * F.col("box_factor")).cast("decimal(20,3)").alias("equivalent_boxes"),
        "pct_cal1",
        "pct_cal2",
        version_label().alias("version_label"),
        F.coalesce(F.col("harvest_date") == F.col("latest_harvest"), F.lit(False)).alias("is_latest"),
        "lot_code",
        "plot_code",
        "plot_id",
    )


def harvest_forecast(
    spark: SparkSession,
    root: str,
    season_start: dt.date = SEASON_START,
    season_end: dt.date = SEASON_END,
    site: int | None = None,
) -> DataFrame:
    """Harvest forecast lines of a season with plant, variety, crates, boxes, shares, version and latest flag."""
    t = Tables(spark, root)
    return forecast_lines(t.form_answers, t.plots, FORECAST_TEMPLATE, season_start, season_end, site).drop("lot_code", "plot_code", "plot_id")


def confirmed(lines: DataFrame, start: dt.date | None, end: dt.date | None, more: Sequence[str] = ()) -> DataFrame:
    """Confirmed lines summed per harvest day, plant, variety and the columns in ``more``."""
    return (
        lines.filter((F.col("version_label") == FORECAST_VERSION_LABELS[2]) & date_period("harvest_date", start, end))
        .groupBy("harvest_date", "plant", "variety", *more)
        .agg(
            F.sum("crates").cast("bigint").alias("crates"),
            F.sum("equivalent_boxes").cast("decimal(30,3)").alias("equivalent_boxes"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def confirmed_forecast(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Confirmed forecast of crates and equivalent boxes per harvest day, plant and variety."""
    t = Tables(spark, root)
    return confirmed(forecast_lines(t.form_answers, t.plots), start, end)


def received_by_harvest_day(receptions: DataFrame, batches: DataFrame, plots: DataFrame) -> DataFrame:
    """Net kilos received per harvest date of the batch and variety of the line's plot."""
    harvest = batch_attributes_of(batches.select("batch_id", "attrs")).filter(F.col("harvest_date").isNotNull())
    return (
        receptions.dropDuplicates()
        .join(harvest.select("batch_id", "harvest_date"), "batch_id")
        .join(dim(plots.select("plot_id", "variety")), "plot_id", "left")
        .groupBy("harvest_date", "variety")
        .agg(F.sum("net_kg").alias("received_kg"))
    )


def forecast_against_receptions(form_answers, plots, receptions, batches) -> DataFrame:
    forecast = (
        confirmed(forecast_lines(form_answers, plots), None, None)
        .groupBy("harvest_date", "variety")
        .agg(F.sum("equivalent_boxes").cast("decimal(30,3)").alias("forecast_boxes"))
    )
    actual = received_by_harvest_day(receptions, batches, plots)
    both = join_null_safe(forecast, actual, ["harvest_date", "variety"], "full")
    per_box = F.try_divide(F.col("received_kg"), F.when(F.col("forecast_boxes") != 0, F.col("forecast_boxes")))
    return both.select(
        "harvest_date",
        "variety",
        "forecast_boxes",
        F.col("received_kg").cast("decimal(22,3)").alias("received_kg"),
        round_to(per_box, 3, 20).alias("kg_per_box"),
    )


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed harvest forecast against fruit actually received, per harvest day and variety."""
    t = Tables(spark, root)
    return forecast_against_receptions(t.form_answers, t.plots, t.receptions, t.batches)


def crates_by_plot_and_harvest(receptions: DataFrame, batches: DataFrame) -> DataFrame:
    """Crates received per plot and harvest date of the batch, each reception line once."""
    harvest = batch_attributes_of(batches.select("batch_id", "attrs")).filter(F.col("harvest_date").isNotNull())
    return (
        receptions.dropDuplicates()
        .join(harvest.select("batch_id", "harvest_date"), "batch_id")
        .groupBy("plot_id", "harvest_date")
        .agg(F.sum("boxes").alias("received"))
    )


def revisions(lines: DataFrame, seasons: DataFrame, plots: DataFrame, received: DataFrame) -> DataFrame:
    """Crates per season, plot and harvest day in each version of the forecast, against crates received.

    A line belongs to every season of its plot's crop whose days hold the
    form's date, so overlapping seasons each get it. Lines meet the season list
    by crop, and the list is small.
    """
    crops = dim(plots.select("plot_id", "crop_code"))
    listed = dim(season_crops(seasons).select("season_id", "crop_code", "start_date", "end_date"))
    dated = lines.filter(F.col("harvest_date").isNotNull() & F.col("version_label").isin(*FORECAST_VERSION_LABELS.values()))
    of_season = dated.join(crops, "plot_id").join(listed, "crop_code").filter(F.col("form_date").between(F.col("start_date"), F.col("end_date")))
    crates = [
        F.sum(F.when(F.col("version_label") == label, F.col("crates"))).alias(name)
        for label, name in zip(FORECAST_VERSION_LABELS.values(), ("projected", "confirmed", "updated"))
    ]
    return of_season.groupBy("season_id", "plot_id", "harvest_date").agg(*crates).join(received, ["plot_id", "harvest_date"], "left").select(
        "season_id", "plot_id", "harvest_date", "projected", "confirmed", "updated", "received"
    )


def season_forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each season's harvest forecast moved from projection to confirmation to update, against crates received."""
    t = Tables(spark, root)
    lines = forecast_lines(t.form_answers, t.plots, season_start=None, season_end=None)
    return revisions(lines, t.seasons, t.plots, crates_by_plot_and_harvest(t.receptions, t.batches))
