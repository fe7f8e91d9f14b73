"""Field receptions: weighed pallets of raw fruit arriving at the packhouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import DEFAULT_CROP, DEFAULT_END, DEFAULT_START, DIRECTION_IN, DOC_RECEPTION, WAREHOUSE_PLANT_ORDER
from packline.functions import hours_between, plant_of
from packline.plans.common import article_crops, batch_attributes_of, dim, family_ancestors, period, warehouses
from packline.plans.throughput import hourly_throughput
from packline.sources import Tables


def received_lines(receptions: DataFrame, locations: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct reception lines of the period (on doc_date) with their plant.

    The plant is the first of P2, P1, P3 named in the receiving warehouse.
    """
    lines = receptions.filter(period("doc_date", start, end)).dropDuplicates()
    wh = dim(warehouses(locations)).select("warehouse_id", "warehouse_name")
    return lines.join(wh, "warehouse_id", "left").withColumn(
        "plant", plant_of("warehouse_name", WAREHOUSE_PLANT_ORDER)
    )


def reception_hours(
    receptions: DataFrame, locations: DataFrame, plots: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    lines = received_lines(receptions, locations, start, end).join(
        dim(plots.select("plot_id", "lot_code", "variety")), "plot_id", "left"
    )
    lines = lines.withColumn("day", F.to_date("doc_date"))
    return hourly_throughput(
        lines,
        plant="plant",
        day="day",
        keys=["lot_code", "variety"],
        ts="created_at",
        kilos="net_kg",
        boxes="boxes",
        span_start="created_at",
        span_end="created_at",
    )


def hourly_reception_throughput(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Fruit received per clock hour by plant, lot and variety, with hourly mean and plant-day rate."""
    t = Tables(spark, root)
    return reception_hours(t.receptions, t.locations, t.plots, start, end)


def pallet_composition(receptions: DataFrame, articles: DataFrame) -> DataFrame:
    """Per reception line: pallet label, crate article, crates and tare; loose fruit has no pallet."""
    crates = dim(articles.select(F.col("article_id").alias("crate_article_id"), F.col("name").alias("crate_name"), "tare_kg"))
    loose = F.col("pallet_id").isNull()
    n_crates = F.when(loose & F.col("boxes").isNull(), F.lit(1)).otherwise(F.col("boxes")).cast("int")
    tare = F.when(loose, F.lit(0)).otherwise(n_crates * F.col("tare_kg")).cast("decimal(23,3)")
    return (
        receptions.dropDuplicates()
        .join(crates, "crate_article_id", "left")
        .select(
            "reception_line_id",
            F.when(loose, F.lit("SIN PALLET")).otherwise(F.col("pallet_id").cast("string")).alias("pallet_label"),
            F.when(loose, F.lit("S/P")).alias("pallet_code"),
            "crate_name",
            n_crates.alias("crates"),
            tare.alias("crate_tare_kg"),
            (F.col("gross_kg") - tare).cast("decimal(24,3)").alias("fruit_kg"),
        )
    )


def reception_pallet_composition(spark: SparkSession, root: str) -> DataFrame:
    """Pallet label, crate article, crate count and tare of every weighed reception line."""
    t = Tables(spark, root)
    return pallet_composition(t.receptions, t.articles)


def reception_lines_detail(
    receptions, locations, plots, batches, articles, families, start, end, crop: str = DEFAULT_CROP
) -> DataFrame:
    """Weighed field pallets of the period with plant, supplier, lot, plot, variety and harvest date."""

    lines = received_lines(receptions, locations, start, end)
    crops = article_crops(articles, families).join(dim(articles.select("article_id", "name")), "article_id")
    harvest = batch_attributes_of(batches.select("batch_id", "attrs")).select("batch_id", "harvest_date")
    return (
        lines.join(dim(plots.select("plot_id", "lot_code", "plot_code", "variety")), "plot_id", "left")
        .join(dim(crops), "article_id", "left")
        .join(harvest, "batch_id", "left")
        .select(
            "reception_line_id",
            "plant",
            F.to_date("doc_date").alias("doc_date"),
            "created_at",
            "supplier_id",
            F.upper(F.trim("supplier_name")).alias("supplier_name"),
            "batch_id",
            F.when(F.col("pallet_id").isNull(), F.lit("SIN PALLET"))
            .otherwise(F.col("pallet_id").cast("string"))
            .alias("pallet_label"),
            "lot_code",
            "plot_code",
            "variety",
            "harvest_date",
            F.when(F.col("crop_code") == F.lit(crop), F.col("name")).alias("fruit_name"),
            "boxes",
            "net_kg",
        )
    )


def reception_detail(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, crop: str = DEFAULT_CROP
) -> DataFrame:
    """Weighed field pallets received in the period, with plant, supplier, lot, variety and harvest date."""
    t = Tables(spark, root)
    return reception_lines_detail(t.receptions, t.locations, t.plots, t.batches, t.articles, t.families, start, end, crop)


def line_factor():
    """Kilos per stock unit of a reception line, 1 when it has no quantity."""
    return F.when(F.col("quantity") == 0, F.lit(1)).otherwise(F.round(F.col("net_kg") / F.col("quantity"), 6)).cast("decimal(20,6)")


def batch_weight_factors(receptions: DataFrame, start: dt.date, end: dt.date, lookback_days: int = 2) -> DataFrame:
    """Distinct (batch, kilos per stock unit) of lines received from two days before start to end."""
    lines = receptions.filter(period("doc_date", start - dt.timedelta(days=lookback_days), end)).dropDuplicates()
    return (
        lines.filter(F.col("net_kg").isNotNull())
        .select("batch_id", line_factor().alias("factor"))
        .distinct()
    )


def weight_factors(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Kilos per stock unit of each received batch, used to turn tipped quantities into weight."""
    return batch_weight_factors(Tables(spark, root).receptions, start, end)


def supplier_weeks(receptions: DataFrame) -> DataFrame:
    lines = receptions.dropDuplicates().withColumn("week_start", F.date_trunc("week", "doc_date").cast("date"))
    out = lines.groupBy("supplier_id", "week_start").agg(
        F.min(F.upper(F.trim("supplier_name"))).alias("supplier_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_kg").alias("net_kg"),
        F.sum("boxes").alias("boxes"),
    )
    return out.withColumn(
        "kg_per_box", F.round(F.try_divide(F.col("net_kg"), F.when(F.col("boxes") != 0, F.col("boxes"))), 3).cast("decimal(20,3)")
    )


def supplier_week_receptions(spark: SparkSession, root: str) -> DataFrame:
    """Fruit received per supplier and week, with crates and kilos per crate."""
    return supplier_weeks(Tables(spark, root).receptions)


def pallet_dump_lag(receptions: DataFrame, dump_queue: DataFrame) -> DataFrame:
    """Hours between the first weighing and the first tipping of each received pallet."""

    weighed = (
        receptions.filter(F.col("pallet_id").isNotNull()).groupBy("pallet_id").agg(F.min("created_at").alias("weighed_at"))
    )
    dumped = (
        dump_queue.filter(F.col("pallet_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("pallet_id")
        .agg(F.min("started_at").alias("dumped_at"))
    )
    return weighed.join(dumped, "pallet_id", "left").select(
        "pallet_id", "weighed_at", "dumped_at", hours_between("weighed_at", "dumped_at").alias("lag_hours")
    )


def reception_to_dump_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours each field pallet waited between weighing and tipping."""
    t = Tables(spark, root)
    return pallet_dump_lag(t.receptions, t.dump_queue)


def reception_entries(stock_moves, batches, articles, families, start, end) -> DataFrame:
    """Reception entries (doc type 2, inbound) of the period's batches with three upper family levels."""

    scope = batches.filter(period("batch_date", start, end)).select("batch_id", F.col("article_id").alias("batch_article_id"))
    levels = dim(
        articles.select(F.col("article_id").alias("batch_article_id"), "family_id").join(
            dim(family_ancestors(families)), "family_id", "left"
        )
    )
    moves = stock_moves.filter((F.col("doc_type") == DOC_RECEPTION) & (F.col("direction") == DIRECTION_IN))
    moves = moves.select("move_line_id", "moved_at", "warehouse_id", "pallet_id", "batch_id", "quantity")
    # The period's batches are picked first, so repeats are looked for among their lines only.
    return (
        moves.join(scope, "batch_id")
        .distinct()
        .join(levels, "batch_article_id", "left")
        .select(
            "move_line_id",
            "moved_at",
            "warehouse_id",
            "pallet_id",
            "batch_id",
            F.col("batch_article_id").alias("article_id"),
            "quantity",
            F.col("parent_code").alias("level4_code"),
            F.col("grandparent_code").alias("level3_code"),
            F.col("great_grandparent_code").alias("level2_code"),
        )
    )


def reception_movements(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Reception entries into warehouses for the period's batches, with upper family levels."""
    t = Tables(spark, root)
    return reception_entries(t.stock_moves, t.batches, t.articles, t.families, start, end)
