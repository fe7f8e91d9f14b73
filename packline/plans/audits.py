"""Audits across all stages: does the fruit add up, and where did an order's fruit grow?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import ARTICLE_PRODUCT, RESERVATION_SALE
from packline.plans.common import batch_attributes_of, dim
from packline.plans.packing import ITEM_KEY, latest_items
from packline.sources import Tables

STAGES = ("received_kg", "dumped_kg", "packed_kg", "shipped_kg")


def mass_balance(receptions, dump_queue, pallet_items, articles, reservations) -> DataFrame:
    """Kilos received, tipped, packed and shipped of every field batch.

    Each stage gives its own kilos per batch row, and one aggregation adds all
    stages up, so a hot batch is summed on the map side first. A batch credited
    with more packed fruit than arrived is ``overdrawn``.
    """
    received = receptions.select("reception_line_id", "batch_id", F.col("net_kg").alias("received_kg")).distinct()
    dumped = F.when(F.col("started_at").isNotNull(), F.col("quantity")).alias("dumped_kg")
    tipped = dump_queue.select("queue_id", "batch_id", "started_at", dumped).distinct()
    products = dim(articles.filter(F.col("article_type") == ARTICLE_PRODUCT).select("article_id"))
    items = latest_items(pallet_items.join(products, "article_id", "left_semi").select(*ITEM_KEY, "item_id", "origins"))
    gone = reservations.filter(F.col("shipment_no").isNotNull()).select("pallet_id", "batch_id", F.lit(True).alias("gone")).distinct()
    packed = items.join(gone, ["pallet_id", "batch_id"], "left").select("gone", F.explode("origins").alias("o"))
    packed = packed.select(
        F.col("o.batch_id").alias("batch_id"), F.col("o.quantity").alias("packed_kg"), F.when(F.col("gone"), F.col("o.quantity")).alias("shipped_kg")
    )
    rows = received.unionByName(tipped, allowMissingColumns=True).unionByName(packed, allowMissingColumns=True)
    totals = rows.groupBy("batch_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(23,3)").alias(c) for c in STAGES])
    return totals.withColumn("overdrawn", F.col("packed_kg") > F.col("received_kg"))


def batch_mass_balance(spark: SparkSession, root: str) -> DataFrame:
    """Mass balance of every field batch, flagging batches credited with more fruit than arrived."""
    t = Tables(spark, root)
    return mass_balance(t.receptions, t.dump_queue, t.pallet_items, t.articles, t.reservations)


def origin_declaration(reservations, order_lines, pallet_items, batches, plots) -> DataFrame:
    """Kilos shipped per order, estate, field lot and variety, with the harvest dates behind them.

    A shipped reservation's kilos are split over the field batches of its item,
    in proportion to their positive quantities; kilos without a known origin
    stay in a row of their own, so an order's rows add up to what it shipped.
    """
    shipped = reservations.filter((F.col("kind") == RESERVATION_SALE) & F.col("shipment_no").isNotNull())
    sold = shipped.join(order_lines.select("order_line_id", "order_id"), "order_line_id").select("order_id", "item_id", "pallet_id", F.col("quantity").cast("double").alias("kg"))
    parts = F.filter("origins", lambda o: o["quantity"] > 0)
    items = pallet_items.select("item_id", parts.alias("parts"))
    total = F.aggregate("parts", F.lit(0.0), lambda sum_, o: sum_ + o["quantity"].cast("double"))
    split = sold.join(items, "item_id", "left").withColumn("total", total).select("order_id", "pallet_id", "kg", "total", F.explode_outer("parts").alias("o"))
    split = split.select(
        "order_id",
        "pallet_id",
        F.col("o.batch_id").alias("batch_id"),
        F.when(F.col("o").isNull(), F.col("kg")).otherwise(F.col("kg") * F.col("o.quantity").cast("double") / F.col("total")).alias("kg"),
    )
    harvest = batch_attributes_of(batches.select("batch_id", "attrs")).select("batch_id", "harvest_date")
    places = dim(plots.select("plot_id", "estate_code", "lot_code", "variety"))
    return (
        split.join(batches.select("batch_id", "plot_id"), "batch_id", "left")
        .join(harvest, "batch_id", "left")
        .join(places, "plot_id", "left")
        .groupBy("order_id", "estate_code", "lot_code", "variety")
        .agg(
            F.sum("kg").alias("shipped_kg"),
            F.count_distinct("pallet_id").alias("pallets"),
            F.count_distinct("batch_id").alias("field_batches"),
            F.min("harvest_date").alias("first_harvest"),
            F.max("harvest_date").alias("last_harvest"),
        )
    )


def order_origin_declaration(spark: SparkSession, root: str) -> DataFrame:
    """Origin declaration of shipped orders: kilos per estate, field lot and variety, with harvest dates."""
    t = Tables(spark, root)
    return origin_declaration(t.reservations, t.order_lines, t.pallet_items, t.batches, t.plots)
