"""Production indicators: daily and hourly kilos received, tipped, packed and forecast.

The production report stacks seven sections into one table: daily totals
of reception (RECEPCION), dumping (VOLCADO) and packing (CONFECCION), the
confirmed forecast (PREV_DIA), and the hourly throughput of the three stages
(HR_REP, HR_VOL, HR_CONF). Each section is computed by its own stage
function and conformed to the report's columns.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import DEFAULT_CROP, DEFAULT_END, DEFAULT_START, FORECAST_TEMPLATE, KG_PER_BOX, LINE_PLANT_ORDER, SEASON_END, SEASON_START
from packline.functions import plant_of, process_day, whole
from packline.plans.catalogue import grades
from packline.plans.common import batch_attributes_of, built_for_days, crop_articles, date_period, dim, period
from packline.plans.dumping import tipped_rows
from packline.plans.forecast import confirmed, forecast_lines
from packline.plans.packing import packed_products
from packline.plans.reception import received_lines
from packline.plans.throughput import hourly_throughput
from packline.plans.traceability import lot_labels_for, origin_links
from packline.session import materialize
from packline.sources import Tables

STAGE_COLUMNS = ["stage", "plant", "day", "first_at", "last_at"]


def _stage_windows(rows: DataFrame, stage: str, day: str, first: str, last: str) -> DataFrame:
    return rows.groupBy("plant", F.col(day).alias("day")).agg(F.min(first).alias("first_at"), F.max(last).alias("last_at")).select(
        F.lit(stage).alias("stage"), "plant", "day", "first_at", "last_at"
    )


def time_windows(receptions, locations, dump_queue, pallet_items, start, end) -> DataFrame:
    """First and last activity per stage, plant and day."""
    rec = received_lines(receptions, locations, start, end).withColumn("_day", F.to_date("doc_date"))
    dump = (
        dump_queue.filter(F.col("started_at").isNotNull() & period("started_at", start, end))
        .withColumn("plant", plant_of("line_code", LINE_PLANT_ORDER))
        .withColumn("_day", F.to_date("started_at"))
    )
    pack = (
        pallet_items.filter(built_for_days("built_at", start, end))
        .withColumn("_day", process_day("built_at"))
        .filter(date_period("_day", start, end))
        .withColumn("plant", plant_of("line_code", LINE_PLANT_ORDER))
    )
    return (
        _stage_windows(rec, "RECEPCION", "_day", "created_at", "created_at")
        .unionByName(_stage_windows(dump, "VOLCADO", "_day", "started_at", "ended_at"))
        .unionByName(_stage_windows(pack, "CONFECCION", "_day", "built_at", "built_at"))
    )


def stage_time_windows(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """First and last activity time per plant and day for reception, dumping and packing."""
    t = Tables(spark, root)
    return time_windows(t.receptions, t.locations, t.dump_queue, t.pallet_items, start, end)


def _totals(rows: DataFrame, stage: str, day: str, kilos: str, boxes: str | None, first: str, last: str) -> DataFrame:
    """Sums per plant and day; without a boxes column, boxes are the kilos' equivalent."""
    boxes_sum = F.sum(kilos) / F.lit(Decimal(KG_PER_BOX)) if boxes is None else F.sum(boxes)
    agg = rows.groupBy("plant", F.col(day).alias("day")).agg(
        F.sum(kilos).alias("_kg"), boxes_sum.alias("_bx"), F.min(first).alias("first_at"), F.max(last).alias("last_at")
    )
    return agg.select(F.lit(stage).alias("stage"), "plant", "day", whole("_kg").alias("kilos"), whole("_bx").alias("boxes"), "first_at", "last_at")


def stage_totals(receptions, locations, dump_queue, pallet_items, reservations, articles, families, start, end) -> DataFrame:
    """Daily kilos and boxes per plant for reception, dumping and packing, with first and last activity."""
    rec = received_lines(receptions, locations, start, end).withColumn("_day", F.to_date("doc_date"))
    dump = tipped_rows(dump_queue, start, end).withColumn("_day", F.to_date("started_at"))
    items = pallet_items.filter(built_for_days("built_at", start, end))
    pack = packed_products(items, reservations, articles, families).filter(date_period("process_day", start, end))
    return (
        _totals(rec, "RECEPCION", "_day", "net_kg", "boxes", "created_at", "created_at")
        .unionByName(_totals(dump, "VOLCADO", "_day", "quantity", "boxes", "started_at", "ended_at"))
        .unionByName(_totals(pack, "CONFECCION", "process_day", "quantity", None, "built_at", "built_at"))
    )


def daily_stage_totals(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Daily kilos and boxes per plant for reception, dumping and packing, with each plant-day's span."""
    t = Tables(spark, root)
    return stage_totals(t.receptions, t.locations, t.dump_queue, t.pallet_items, t.reservations, t.articles, t.families, start, end)


REPORT_COLUMNS = [
    ("section", "string"),
    ("plant", "string"),
    ("harvest_date", "date"),
    ("process_day", "date"),
    ("variety", "string"),
    ("lot", "string"),
    ("plot_lot", "string"),
    ("category", "string"),
    ("size", "string"),
    ("family_name", "string"),
    ("boxes", "decimal(18,0)"),
    ("kilos", "decimal(18,0)"),
    ("first_at", "timestamp_ntz"),
    ("last_at", "timestamp_ntz"),
    ("hour", "timestamp_ntz"),
    ("span_minutes", "int"),
    ("kg_hour", "decimal(18,0)"),
    ("rate_kg", "decimal(18,0)"),
    ("boxes_hour", "decimal(18,0)"),
    ("rate_boxes", "decimal(18,0)"),
]


def conform(df: DataFrame, section: str) -> DataFrame:
    """Casts a section to the report's columns; columns it lacks are NULL."""
    cols = []
    for name, dtype in REPORT_COLUMNS:
        if name == "section":
            cols.append(F.lit(section).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def _with_span(daily: DataFrame, rows: DataFrame, first: str, last: str) -> DataFrame:
    """Adds the first and last activity of each plant and day, taken from the section's own rows."""
    span = rows.groupBy("plant", "process_day").agg(F.min(first).alias("first_at"), F.max(last).alias("last_at"))
    return daily.join(span, ["plant", "process_day"], "left")


def report(
    t: Tables,
    start: dt.date,
    end: dt.date,
    crop: str,
    season_start: dt.date,
    season_end: dt.date,
    site: int | None,
    template: str = FORECAST_TEMPLATE,
) -> DataFrame:
    """The seven sections of the production report for one period and crop."""
    crop_arts = dim(crop_articles(t.articles, t.families, crop))
    harvest = batch_attributes_of(t.batches.select("batch_id", "attrs")).select("batch_id", "harvest_date")
    plots = dim(t.plots.select("plot_id", "lot_code", "plot_code", "lot_description", "variety"))
    fam_names = dim(t.articles.select("article_id", "name", "family_id").join(dim(t.families.select("family_id", F.col("name").alias("family_name"))), "family_id", "left"))

    rec = (
        received_lines(t.receptions, t.locations, start, end)
        .join(crop_arts, "article_id", "left_semi")
        .join(harvest, "batch_id", "left")
        .join(plots, "plot_id", "left")
        .join(fam_names.select("article_id", F.col("name").alias("fruit_name")), "article_id", "left")
        .select(
            "plant", "harvest_date", F.to_date("doc_date").alias("process_day"), F.col("lot_description").alias("variety"),
            F.col("lot_code").alias("lot"), F.col("plot_code").alias("plot_lot"), F.col("fruit_name").alias("family_name"),
            "net_kg", "boxes", "created_at",
        )
    )
    # Each stage detail feeds a daily and an hourly section, so it is computed once.
    rec = materialize(rec)
    keys = ["harvest_date", "variety", "lot", "plot_lot", "family_name"]
    rec_daily = rec.groupBy("plant", "process_day", *keys).agg(whole(F.sum("boxes")).alias("boxes"), whole(F.sum("net_kg")).alias("kilos"))

    dump = (
        tipped_rows(t.dump_queue, start, end)
        .join(t.batches.select("batch_id", "article_id", "plot_id"), "batch_id")
        .join(crop_arts, "article_id", "left_semi")
        .join(harvest, "batch_id", "left")
        .join(plots, "plot_id", "left")
        .join(fam_names, "article_id", "left")
        .select(
            "plant", "harvest_date", F.to_date("started_at").alias("process_day"), F.col("name").alias("variety"),
            F.col("lot_code").alias("lot"), F.col("plot_code").alias("plot_lot"), "family_name",
            "quantity", "boxes", "started_at", "ended_at",
        )
    )
    dump = materialize(dump)
    dump_daily = dump.groupBy("plant", "process_day", *keys).agg(whole(F.sum("boxes")).alias("boxes"), whole(F.sum("quantity")).alias("kilos"))

    crop_items = t.pallet_items.filter(built_for_days("built_at", start, end)).join(crop_arts, "article_id", "left_semi")
    packed = packed_products(crop_items, t.reservations, t.articles, t.families).filter(date_period("process_day", start, end))
    labels = lot_labels_for(packed, t.pallet_items, t.batches, t.plots).select(
        "batch_id", F.col("varieties").alias("variety"), F.col("lot_codes").alias("lot"), F.col("plot_codes").alias("plot_lot")
    )
    harvested = origin_links(t.pallet_items.join(packed.select("batch_id").distinct(), "batch_id", "left_semi")).select("batch_id", "origin_batch_id")
    harvested = (
        harvested.distinct().join(harvest.withColumnRenamed("batch_id", "origin_batch_id"), "origin_batch_id")
        .groupBy("batch_id").agg(F.min("harvest_date").alias("harvest_date"))
    )
    pack = (
        packed
        .join(labels, "batch_id", "left")
        .join(harvested, "batch_id", "left")
        .join(dim(grades(t.articles)), "article_id", "left")
        .select("plant", "harvest_date", "process_day", "variety", "lot", "plot_lot",
                "category", "size", "family_name", "quantity", "boxes", "built_at")
    )
    pack = materialize(pack)
    pkeys = [*keys, "category", "size"]
    pack_daily = pack.groupBy("plant", "process_day", *pkeys).agg(
        whole(F.sum("quantity") / F.lit(Decimal(KG_PER_BOX))).alias("boxes"), whole(F.sum("quantity")).alias("kilos")
    )

    lines = forecast_lines(t.form_answers, t.plots, template, season_start, season_end, site)
    forecast = confirmed(lines, start, end, ["lot_code", "plot_code"])
    prev = forecast.select(
        "plant", "harvest_date", "variety", F.col("lot_code").alias("lot"), F.col("plot_code").alias("plot_lot"), F.col("variety").alias("family_name"),
        whole("crates").alias("boxes"), whole("equivalent_boxes").alias("kilos"),
    )

    def hourly(rows, day, ts, kilos, start_col, end_col, null_rate, extra_keys):
        return hourly_throughput(
            rows, plant="plant", day=day, keys=extra_keys, ts=ts, kilos=kilos, boxes="boxes",
            span_start=start_col, span_end=end_col, null_plant_rate=null_rate, box_rates=True,
        ).withColumn("first_at", F.lit(None).cast("timestamp_ntz"))

    sections = [
        conform(_with_span(rec_daily, rec, "created_at", "created_at").withColumn("category", F.lit("S/C")).withColumn("size", F.lit("S/C")), "RECEPCION"),
        conform(_with_span(dump_daily, dump, "started_at", "ended_at").withColumn("category", F.lit("S/C")).withColumn("size", F.lit("S/C")), "VOLCADO"),
        conform(_with_span(pack_daily, pack, "built_at", "built_at"), "CONFECCION"),
        conform(prev.withColumn("category", F.lit("S/C")).withColumn("size", F.lit("S/C")), "PREV_DIA"),
        conform(hourly(rec, "process_day", "created_at", "net_kg", "created_at", "created_at", None, keys).withColumn("category", F.lit("S/C")).withColumn("size", F.lit("S/C")), "HR_REP"),
        conform(hourly(dump, "process_day", "started_at", "quantity", "started_at", "ended_at", 0, keys).withColumn("category", F.lit("S/C")).withColumn("size", F.lit("S/C")), "HR_VOL"),
        conform(hourly(pack, "process_day", "built_at", "quantity", "built_at", "built_at", None, pkeys), "HR_CONF"),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def production_report(
    spark: SparkSession,
    root: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    crop: str = DEFAULT_CROP,
    season_start: dt.date = SEASON_START,
    season_end: dt.date = SEASON_END,
    site: int | None = None,
    plant: str | None = None,
    template: str = FORECAST_TEMPLATE,
) -> DataFrame:
    """Daily and hourly packhouse indicators for one period and crop, in seven stacked sections.

    Sorted by process day, plant and section; ``plant`` optionally keeps one
    plant; ``template`` is the forecast form template and ``site`` keeps the
    forecast of one site. Packed kilos count each packed item once, so goods
    later moved to another pallet are not counted as packed again.
    """
    out = report(Tables(spark, root), start, end, crop, season_start, season_end, site, template)
    if plant is not None:
        out = out.filter(F.col("plant") == F.lit(plant))
    return out.orderBy(F.asc_nulls_first("process_day"), F.asc_nulls_first("plant"), "section", F.asc_nulls_first("hour"))
