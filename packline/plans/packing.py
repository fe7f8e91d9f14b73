"""Packing: product packed on pallets, process days, pallet bases and packing throughput."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import (
    ARTICLE_BOX,
    ARTICLE_PALLET,
    ARTICLE_PRODUCT,
    DAY_CUTOFF,
    DEFAULT_CROP,
    DEFAULT_END,
    DEFAULT_START,
    LINE_PLANT_ORDER,
    RESERVATION_SALE,
)
from packline.functions import plant_of, process_day, ratio, round_to
from packline.operators import latest_per_key
from packline.operators.rows import join_null_safe
from packline.plans.common import built_for_days, crop_articles, date_period, dim, period
from packline.plans.sales import packed_boxes
from packline.plans.throughput import hourly_throughput
from packline.plans.traceability import lot_labels_for
from packline.sources import Tables

ITEM_KEY = ["pallet_id", "batch_id", "article_id"]


def typed(items: DataFrame, articles: DataFrame) -> DataFrame:
    """Items with the type of their article."""
    return items.join(dim(articles.select("article_id", "article_type")), "article_id", "left")


def latest_items(pallet_items: DataFrame) -> DataFrame:
    """Per (pallet, batch, article), the item recorded last (largest item_id); corrections replace earlier rows."""
    return latest_per_key(pallet_items, ITEM_KEY, ["item_id"])


def sale_reserved(items: DataFrame, reservations: DataFrame) -> DataFrame:
    """Items with at least one sale (kind 1) reservation; each item once."""
    sold = reservations.filter(F.col("kind") == RESERVATION_SALE).select("item_id")
    return items.join(sold, "item_id", "left_semi")


def produced_batches_day(batches: DataFrame, cutoff: dt.time = DAY_CUTOFF) -> DataFrame:
    return batches.filter(F.upper(F.trim("series")) == "PRD").select(
        "batch_id", "built_at", process_day("built_at", cutoff).alias("process_day")
    )


def batch_process_day(spark: SparkSession, root: str, cutoff: dt.time = DAY_CUTOFF) -> DataFrame:
    """Process day of each produced batch; work before the cutoff belongs to the previous day."""
    return produced_batches_day(Tables(spark, root).batches, cutoff)


def pallet_base_rows(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    return typed(pallet_items, articles).filter((F.col("article_type") == ARTICLE_PALLET) & (F.col("quantity") > 0))


def items_of_pallets_built(pallet_items: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """All items of the pallets that have an item built in the period, later corrections included.

    The period reaches the scan that finds the pallets, so what follows (latest
    rows, pallet bases) works on those pallets instead of the whole history.
    """
    if start is None and end is None:
        return pallet_items
    pallets = pallet_items.filter(period("built_at", start, end)).select(F.col("pallet_id").alias("_built")).distinct()
    return pallet_items.join(pallets, F.col("pallet_id").eqNullSafe(F.col("_built")), "left_semi")


def produced(pallet_items: DataFrame, articles: DataFrame, start, end) -> DataFrame:
    """Latest product row per pallet, batch and article built in the period, with plant and pallet base."""
    pallet_items = items_of_pallets_built(pallet_items, start, end)
    products = typed(pallet_items, articles).filter(F.col("article_type") == ARTICLE_PRODUCT).drop("article_type")
    latest = latest_items(products).filter(period("built_at", start, end))
    bases = pallet_base_rows(pallet_items, articles).groupBy("pallet_id").agg(F.min("article_id").alias("base_article_id"))
    return latest.join(bases, "pallet_id", "left").select(
        *ITEM_KEY,
        "item_id",
        "serial",
        "line_code",
        plant_of("line_code", LINE_PLANT_ORDER).alias("plant"),
        "built_at",
        "boxes",
        "quantity",
        F.coalesce(F.size("origins"), F.lit(0)).cast("int").alias("origin_batches"),
        "base_article_id",
    )


def produced_pallets(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Product packed on pallets in the period, one row per pallet, batch and article."""
    t = Tables(spark, root)
    return produced(t.pallet_items, t.articles, start, end)


def bases(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    names = dim(articles.select("article_id", F.col("name").alias("base_name")))
    return (
        pallet_base_rows(pallet_items, articles)
        .groupBy("pallet_id", "article_id")
        .agg(F.min("serial").alias("serial"))
        .join(names, "article_id", "left")
        .select("pallet_id", "serial", "article_id", "base_name")
    )


def pallet_bases(spark: SparkSession, root: str) -> DataFrame:
    """The pallet-base article under each built pallet."""
    t = Tables(spark, root)
    return bases(t.pallet_items, t.articles)


def box_pairs(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    """Product and box articles packed together on one pallet and batch.

    Rows are first reduced to distinct (pallet, batch, article) per type, so
    the pairing joins at most one row per article on each side.
    """
    rows = typed(pallet_items, articles).select("pallet_id", "batch_id", "article_id", "article_type").distinct()
    prod = rows.filter(F.col("article_type") == ARTICLE_PRODUCT).select("pallet_id", "batch_id", F.col("article_id").alias("product_id"))
    box = rows.filter(F.col("article_type") == ARTICLE_BOX).select("pallet_id", "batch_id", F.col("article_id").alias("box_id"))
    return prod.join(box, ["pallet_id", "batch_id"])


def product_boxes(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    info = dim(articles.select(F.col("article_id").alias("box_id"), F.col("name").alias("box_name"), "box_kg"))
    return (
        box_pairs(pallet_items, articles)
        .groupBy("product_id", "box_id")
        .agg(F.count_distinct("pallet_id").alias("pallets"))
        .join(info, "box_id", "left")
        .select("product_id", "box_id", "box_name", "box_kg", "pallets")
    )


def product_box_weights(spark: SparkSession, root: str) -> DataFrame:
    """Product and box pairs packed together, with the box's nominal kilos and the pallets using them."""
    t = Tables(spark, root)
    return product_boxes(t.pallet_items, t.articles)


def current_quantities(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    """Box and product quantity of each pallet and batch from its latest recorded items."""
    latest = typed(latest_items(pallet_items), articles)

    def newest(kind: int, cols: dict[str, str]) -> DataFrame:
        rows = latest.filter(F.col("article_type") == kind)
        pick = F.max_by(F.struct(*[F.col(c).alias(a) for c, a in cols.items()]), F.col("item_id")).alias("_p")
        return rows.groupBy("pallet_id", "batch_id").agg(pick).select("pallet_id", "batch_id", *[f"_p.{a}" for a in cols.values()])

    product = newest(ARTICLE_PRODUCT, {"article_id": "product_article_id", "quantity": "product_qty"})
    box = newest(ARTICLE_BOX, {"quantity": "box_qty"})
    return product.join(box, ["pallet_id", "batch_id"], "left").select(
        "pallet_id", "batch_id", "product_article_id", "product_qty", "box_qty"
    )


def latest_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Current box and product quantity of each pallet and batch."""
    t = Tables(spark, root)
    return current_quantities(t.pallet_items, t.articles)


def packed_products(pallet_items, reservations, articles, families, cutoff=DAY_CUTOFF) -> DataFrame:
    """Product items reserved to a sale, each once, with plant, process day and family name."""
    fam = dim(families.select("family_id", F.col("name").alias("family_name")))
    arts = dim(articles.select("article_id", "article_type", "family_id").join(fam, "family_id", "left"))
    items = pallet_items.join(arts, "article_id", "left").filter(F.col("article_type") == ARTICLE_PRODUCT)
    return sale_reserved(items, reservations).select(
        "*",
        plant_of("line_code", LINE_PLANT_ORDER).alias("plant"),
        process_day("built_at", cutoff).alias("process_day"),
    )


def packing_hours(pallet_items, reservations, articles, families, start, end) -> DataFrame:
    items = pallet_items.filter(built_for_days("built_at", start, end))
    rows = packed_products(items, reservations, articles, families).filter(date_period("process_day", start, end))
    return hourly_throughput(
        rows,
        plant="plant",
        day="process_day",
        keys=["family_name"],
        ts="built_at",
        kilos="quantity",
        boxes="boxes",
        span_start="built_at",
        span_end="built_at",
    )


def hourly_packing_throughput(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Reserved product packed per clock hour by plant, family and process day."""
    t = Tables(spark, root)
    return packing_hours(t.pallet_items, t.reservations, t.articles, t.families, start, end)


def packed_crop_detail(pallet_items, reservations, articles, families, plots, batches, start, end, crop=DEFAULT_CROP) -> DataFrame:
    """Reserved product of one crop packed in the period, with the field lots and varieties behind its batch."""

    crop_items = pallet_items.filter(built_for_days("built_at", start, end)).join(
        dim(crop_articles(articles, families, crop)), "article_id", "left_semi"
    )
    rows = packed_products(crop_items, reservations, articles, families).filter(date_period("process_day", start, end))
    labels = lot_labels_for(rows, pallet_items, batches, plots).select("batch_id", "lot_codes", "varieties")
    return rows.join(labels, "batch_id", "left").select(
        "item_id",
        "pallet_id",
        "batch_id",
        "process_day",
        "plant",
        "family_name",
        "lot_codes",
        "varieties",
        F.col("quantity").alias("kilos"),
        "boxes",
    )


def packed_detail(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, crop: str = DEFAULT_CROP
) -> DataFrame:
    """Reserved product of one crop packed in the period, with process day, plant, family and lots."""
    t = Tables(spark, root)
    return packed_crop_detail(t.pallet_items, t.reservations, t.articles, t.families, t.plots, t.batches, start, end, crop)


def yield_by_plant_day(dump_queue, pallet_items, articles, cutoff=DAY_CUTOFF) -> DataFrame:
    """Kilos packed against kilos tipped per plant and day."""
    dumped = (
        dump_queue.filter(F.col("started_at").isNotNull())
        .dropDuplicates()
        .groupBy(plant_of("line_code", LINE_PLANT_ORDER).alias("plant"), F.to_date("started_at").alias("day"))
        .agg(F.sum("quantity").alias("dumped_kg"))
    )
    products = typed(pallet_items, articles).filter(F.col("article_type") == ARTICLE_PRODUCT).drop("article_type")
    packed = (
        latest_items(products)
        .groupBy(plant_of("line_code", LINE_PLANT_ORDER).alias("plant"), process_day("built_at", cutoff).alias("day"))
        .agg(F.sum("quantity").alias("packed_kg"))
    )
    both = join_null_safe(dumped, packed, ["plant", "day"], "full")
    pct = F.when(F.col("dumped_kg") > 0, F.col("packed_kg") * 100 / F.col("dumped_kg"))
    return both.select("plant", "day", "dumped_kg", "packed_kg", round_to(pct, 2, 12).alias("yield_pct"))


def plant_day_yield(spark: SparkSession, root: str) -> DataFrame:
    """Packing yield per plant and day: kilos packed against kilos tipped onto the lines."""
    t = Tables(spark, root)
    return yield_by_plant_day(t.dump_queue, t.pallet_items, t.articles)


def palletizer_output(pallet_items: DataFrame, articles: DataFrame, cutoff=DAY_CUTOFF) -> DataFrame:
    """Pallets, kilos and boxes built per palletizer, plant and process day, with the active span and hourly rate.

    Built from the latest recorded product items, so corrected rows count
    once. Distinct pallets and active hours are exact distinct counts, which
    Spark plans as a partial aggregate over (group, pallet) and (group, hour)
    before the group shuffle, so a busy palletizer does not gather its rows
    in one task.
    """
    products = typed(pallet_items, articles).filter(F.col("article_type") == ARTICLE_PRODUCT).drop("article_type")
    rows = latest_items(products).select(
        "palletizer",
        plant_of("line_code", LINE_PLANT_ORDER).alias("plant"),
        process_day("built_at", cutoff).alias("process_day"),
        "pallet_id",
        "quantity",
        "boxes",
        "built_at",
    )
    agg = rows.groupBy("palletizer", "plant", "process_day").agg(
        F.count_distinct("pallet_id").alias("pallets"),
        F.sum("quantity").cast("decimal(23,3)").alias("kilos"),
        F.sum("boxes").cast("decimal(23,3)").alias("boxes"),
        F.min("built_at").alias("first_at"),
        F.max("built_at").alias("last_at"),
        F.count_distinct(F.date_trunc("hour", "built_at")).alias("active_hours"),
    )
    return agg.select("*", round_to(F.col("kilos") / F.col("active_hours"), 3, 23).alias("kg_per_active_hour"))


def palletizer_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Pallets and kilos built per palletizer, plant and process day, with kilos per active hour."""
    t = Tables(spark, root)
    return palletizer_output(t.pallet_items, t.articles)


def giveaway(pallet_items: DataFrame, articles: DataFrame, standard_weights: DataFrame) -> DataFrame:
    """Packed kilos against the standard weight of the boxes, per packing line, process day, product and box.

    Items without a box count are left out. A product and box without a
    standard weight keep their packed kilos, with nothing to compare them to.
    """
    key = ["pallet_id", "batch_id", "article_id"]
    products = dim(articles.filter(F.col("article_type") == ARTICLE_PRODUCT).select("article_id"))
    items = pallet_items.select(*key, "item_id", "line_code", "built_at", "quantity", "boxes").join(products, "article_id", "left_semi")
    latest = latest_per_key(items, key, ["item_id"]).filter(F.col("boxes").isNotNull())
    box = packed_boxes(pallet_items, articles).select("pallet_id", "batch_id", F.col("box_article_id").alias("box_id"))
    sums = (
        latest.join(box, ["pallet_id", "batch_id"], "left")
        .groupBy(F.upper(F.trim("line_code")).alias("line_code"), process_day("built_at").alias("process_day"), F.col("article_id").alias("product_id"), "box_id")
        .agg(F.sum("quantity").cast("decimal(23,3)").alias("packed_kg"), F.sum("boxes").cast("decimal(23,3)").alias("boxes"))
    )
    return (
        sums.join(dim(standard_weights), ["product_id", "box_id"], "left")
        .withColumn("standard_kg", (F.col("boxes") * F.col("kg")).cast("decimal(34,6)"))
        .withColumn("giveaway_kg", (F.col("packed_kg") - F.col("standard_kg")).cast("decimal(35,6)"))
        .select(
            "line_code",
            "process_day",
            "product_id",
            "box_id",
            "packed_kg",
            "boxes",
            "standard_kg",
            "giveaway_kg",
            round_to(ratio(F.col("giveaway_kg") * 100, "standard_kg"), 2, 18).alias("giveaway_pct"),
        )
    )


def packing_giveaway(spark: SparkSession, root: str) -> DataFrame:
    """Fruit given away above the standard weight of a box, or missing from it, per line, day, product and box."""
    t = Tables(spark, root)
    return giveaway(t.pallet_items, t.articles, t.product_box_standard_weights)
