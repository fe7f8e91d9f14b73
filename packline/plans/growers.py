"""Grower pack-out: how much of the fruit each field supplier delivered ended up packed.

Packed kilos are credited to field batches through the origins of the latest
recorded product items: an item's kilos are split over its origin batches in
proportion to their quantities. The credit is first summed per field batch
(a partial aggregate on each task), then mapped to the batch's supplier, so
a supplier that delivers a large share of the fruit never gathers its item
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import ARTICLE_PRODUCT
from packline.plans.packing import latest_items, typed
from packline.sources import Tables


def packed_by_field_batch(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    """Packed kilos credited to each field batch by its share of the items it fed."""
    products = typed(pallet_items, articles).filter(F.col("article_type") == ARTICLE_PRODUCT).drop("article_type")
    items = latest_items(products).filter(F.size("origins") > 0)
    total = F.aggregate("origins", F.lit(0.0), lambda acc, o: acc + o["quantity"].cast("double"))
    shares = items.select(F.col("quantity").cast("double").alias("_kg"), total.alias("_total"), F.explode("origins").alias("_o"))
    credit = F.col("_kg") * F.col("_o.quantity").cast("double") / F.col("_total")
    return (
        shares.filter(F.col("_total") != 0)
        .groupBy(F.col("_o.batch_id").alias("batch_id"))
        .agg(F.sum(credit).alias("packed_kg"))
    )


def packout(pallet_items: DataFrame, receptions: DataFrame, articles: DataFrame) -> DataFrame:
    """Per supplier: field batches and kilos received, kilos packed from them, and the pack-out percentage."""
    lines = receptions.dropDuplicates()
    received = lines.groupBy("supplier_id").agg(
        F.min(F.upper(F.trim("supplier_name"))).alias("supplier_name"),
        F.count_distinct("batch_id").alias("field_batches"),
        F.sum("net_kg").cast("decimal(22,3)").alias("received_kg"),
    )
    supplier_of = lines.groupBy("batch_id").agg(F.min("supplier_id").alias("supplier_id"))
    packed = (
        packed_by_field_batch(pallet_items, articles)
        .join(supplier_of, "batch_id")
        .groupBy("supplier_id")
        .agg(F.sum("packed_kg").alias("packed_kg"))
    )
    pct = F.try_divide(F.col("packed_kg") * 100, F.when(F.col("received_kg") != 0, F.col("received_kg").cast("double")))
    return received.join(packed, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "field_batches", "received_kg", "packed_kg", pct.alias("packout_pct")
    )


def supplier_packout(spark: SparkSession, root: str) -> DataFrame:
    """Kilos packed per field supplier against kilos received from them: the grower pack-out rate."""
    t = Tables(spark, root)
    return packout(t.pallet_items, t.receptions, t.articles)
