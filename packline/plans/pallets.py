"""The pallet ledger: one wide table of packed and transferred pallets that both reports share.

A row is one product article of one batch on one pallet, from one source:
the pallet it was packed on (``FABRICADO``) or the pallet it was moved from
by a matched transfer (``TRASPASO``). Each row carries its packed or moved
quantity, what is still on hand, the plant, brand, product family levels,
palletizer, one sale reservation with its order line, the shipments and an
in-stock flag.

Every enrichment is joined on the pallet and batch (or narrower) keys, so at
scale the work is a chain of hash joins over the same keys; the catalogue
tables are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import ARTICLE_PRODUCT, LINE_PLANT_ORDER, RESERVATION_SALE
from packline.functions import plant_of, round_to
from packline.operators import first_per_key, sorted_distinct_list
from packline.plans.catalogue import family_tree_levels
from packline.plans.common import crop_articles, dim, period
from packline.plans.ledger import on_hand
from packline.plans.packing import ITEM_KEY, items_of_pallets_built, latest_items, pallet_base_rows, typed
from packline.plans.traceability import matched_transfers
from packline.session import materialize
from packline.sources import Tables

LAYOUT = [
    "pallet_id",
    "batch_id",
    "article_id",
    "source_pallet_id",
    "origin_kind",
    "item_id",
    "serial",
    "line_code",
    "plant",
    "palletizer",
    "built_at",
    "moved_at",
    "boxes",
    "quantity",
    "net_kg",
    "gross_kg",
    "origin_batches",
    "base_article_id",
]


def latest_products(pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    """The latest recorded product item per (pallet, batch, article), with the pallet's base article."""
    products = typed(pallet_items, articles).filter(F.col("article_type") == ARTICLE_PRODUCT).drop("article_type")
    bases = pallet_base_rows(pallet_items, articles).groupBy("pallet_id").agg(F.min("article_id").alias("base_article_id"))
    return latest_items(products).join(bases, "pallet_id", "left")


def made_rows(latest: DataFrame) -> DataFrame:
    """Packed rows: each latest product item on the pallet it was built on."""
    return latest.select(
        *ITEM_KEY,
        F.col("pallet_id").alias("source_pallet_id"),
        F.lit("FABRICADO").alias("origin_kind"),
        "item_id",
        "serial",
        "line_code",
        plant_of("line_code", LINE_PLANT_ORDER).alias("plant"),
        "palletizer",
        "built_at",
        F.lit(None).cast("timestamp_ntz").alias("moved_at"),
        "boxes",
        "quantity",
        "net_kg",
        "gross_kg",
        F.coalesce(F.size("origins"), F.lit(0)).cast("int").alias("origin_batches"),
        "base_article_id",
    )


def moved_rows(stock_moves: DataFrame, pallet_items: DataFrame, latest: DataFrame) -> DataFrame:
    """Transferred rows: goods moved onto a pallet, in the packed-row layout.

    Kilos come from the receiving side of the matched transfers, summed per
    (receiving pallet, batch, article, source pallet). Boxes and weights are
    the source item's, scaled by the share of its kilos that moved. Line,
    palletizer, build time, origin count and pallet base are the source
    pallet's; the serial is the receiving pallet's.
    """
    moved = (
        matched_transfers(stock_moves, pallet_items)
        .groupBy(F.col("to_pallet_id").alias("pallet_id"), "batch_id", "article_id", F.col("from_pallet_id").alias("source_pallet_id"))
        .agg(F.sum("quantity").alias("quantity"), F.min("moved_at").alias("moved_at"))
    )
    source = latest.select(
        F.col("pallet_id").alias("source_pallet_id"),
        "batch_id",
        "article_id",
        "item_id",
        "line_code",
        "palletizer",
        "built_at",
        F.col("quantity").alias("_src_qty"),
        F.col("boxes").alias("_src_boxes"),
        F.col("net_kg").alias("_src_net"),
        F.col("gross_kg").alias("_src_gross"),
        F.coalesce(F.size("origins"), F.lit(0)).cast("int").alias("origin_batches"),
        "base_article_id",
    )
    serials = pallet_items.groupBy("pallet_id").agg(F.min("serial").alias("serial"))

    def scaled(col: str, precision: int):
        # multiplied before dividing, with enough scale that rounding to thousandths is exact
        moved_part = (F.col(col) * F.col("quantity")).cast("decimal(30,6)")
        return round_to(F.try_divide(moved_part, F.when(F.col("_src_qty") != 0, F.col("_src_qty"))), 3, precision)

    return (
        moved.join(source, ["source_pallet_id", "batch_id", "article_id"], "left")
        .join(serials, "pallet_id", "left")
        .select(
            *ITEM_KEY,
            "source_pallet_id",
            F.lit("TRASPASO").alias("origin_kind"),
            "item_id",
            "serial",
            "line_code",
            plant_of("line_code", LINE_PLANT_ORDER).alias("plant"),
            "palletizer",
            "built_at",
            "moved_at",
            scaled("_src_boxes", 13).alias("boxes"),
            F.col("quantity").cast("decimal(13,3)").alias("quantity"),
            scaled("_src_net", 12).alias("net_kg"),
            scaled("_src_gross", 12).alias("gross_kg"),
            "origin_batches",
            "base_article_id",
        )
    )


def transferred(stock_moves: DataFrame, pallet_items: DataFrame, articles: DataFrame) -> DataFrame:
    return moved_rows(stock_moves, pallet_items, latest_products(pallet_items, articles))


def transferred_pallets(spark: SparkSession, root: str) -> DataFrame:
    """Pallet rows created by transfers, in the packed-pallet layout."""
    t = Tables(spark, root)
    return transferred(t.stock_moves, t.pallet_items, t.articles)


def sale_reservation(reservations: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One sale reservation per (pallet, batch), the lowest reservation id, with its order line."""
    sold = reservations.filter(F.col("kind") == RESERVATION_SALE).select("pallet_id", "batch_id", "reservation_id", "order_line_id")
    one = first_per_key(sold, ["pallet_id", "batch_id"], ["reservation_id"])
    lines = order_lines.select(
        "order_line_id", "order_id", "customer_id", "customer_name", "country", "pack_spec_code", "pack_spec_name", "boxes_per_pallet"
    )
    return one.join(lines, "order_line_id", "left")


def shipped_batches(reservations: DataFrame) -> DataFrame:
    """Per (pallet, batch): the sorted list of shipment numbers and the last shipping time."""
    return (
        reservations.filter(F.col("shipment_no").isNotNull())
        .groupBy("pallet_id", "batch_id")
        .agg(sorted_distinct_list("shipment_no", ",").alias("shipment_nos"), F.max("shipped_at").alias("shipped_at"))
    )


def product_families(articles: DataFrame, families: DataFrame) -> DataFrame:
    """Product name, family name and the level-2, 3 and 4 family codes of each product article."""
    levels = family_tree_levels(families).select("family_id", "level2_code", "level2_name", "level3_code", "level4_code")
    fam = families.select("family_id", F.col("name").alias("family_name"))
    return (
        articles.filter(F.col("article_type") == ARTICLE_PRODUCT)
        .select("article_id", F.col("name").alias("product_name"), "family_id")
        .join(dim(fam), "family_id", "left")
        .join(dim(levels), "family_id", "left")
        .drop("family_id")
    )


def ledger(
    pallet_items: DataFrame,
    stock_moves: DataFrame,
    reservations: DataFrame,
    order_lines: DataFrame,
    batches: DataFrame,
    articles: DataFrame,
    families: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    crop: str | None = None,
    include_transfers: bool = True,
) -> DataFrame:
    """The wide pallet table: packed and transferred rows built in the period, with stock, order and shipment.

    ``start``/``end`` bound the build time of the packed product (whole
    days; None is open), ``crop`` keeps one crop's products and
    ``include_transfers`` adds the rows of goods moved onto other pallets. The on-hand
    quantity belongs to the (pallet, batch, article) key, so rows that share
    that key through several source pallets each show it; ``quantity`` is
    the row's own packed or moved kilos. With a period, movements and
    reservations of other pallets are left out before anything is summed.
    """
    bounded = start is not None or end is not None
    latest = latest_products(items_of_pallets_built(pallet_items, start, end), articles)
    rows = made_rows(latest)
    if include_transfers:
        moves = stock_moves.join(latest.select("batch_id").distinct(), "batch_id", "left_semi") if bounded else stock_moves
        rows = rows.unionByName(moved_rows(moves, pallet_items, latest))
    rows = rows.filter(period("built_at", start, end))
    if crop is not None:
        rows = rows.join(dim(crop_articles(articles, families, crop)), "article_id", "left_semi")
    if bounded:
        rows = materialize(rows)
        wanted = rows.select("pallet_id").distinct()
        stock_moves, reservations = (lines.join(wanted, "pallet_id", "left_semi") for lines in (stock_moves, reservations))
    stock = on_hand(stock_moves).select(*ITEM_KEY, "on_hand", "warehouse_id", "location_id")
    brands = batches.select("batch_id", "brand")
    return (
        rows.join(stock, ITEM_KEY, "left")
        .join(sale_reservation(reservations, order_lines), ["pallet_id", "batch_id"], "left")
        .join(shipped_batches(reservations), ["pallet_id", "batch_id"], "left")
        .join(brands, "batch_id", "left")
        .join(dim(product_families(articles, families)), "article_id", "left")
        .select(
            *LAYOUT,
            "brand",
            "product_name",
            "family_name",
            "level2_code",
            "level2_name",
            "level3_code",
            "level4_code",
            "on_hand",
            F.coalesce("on_hand", "quantity").cast("decimal(23,3)").alias("current_qty"),
            F.col("on_hand").isNotNull().alias("in_stock"),
            "warehouse_id",
            "location_id",
            "reservation_id",
            "order_line_id",
            "order_id",
            "customer_id",
            "customer_name",
            "country",
            "pack_spec_code",
            "pack_spec_name",
            "boxes_per_pallet",
            "shipment_nos",
            "shipped_at",
        )
    )


def pallet_ledger(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    crop: str | None = None,
    include_transfers: bool = True,
) -> DataFrame:
    """The wide per-pallet, per-batch, per-source table shared by the production and stock reports."""
    t = Tables(spark, root)
    return ledger(
        t.pallet_items, t.stock_moves, t.reservations, t.order_lines, t.batches, t.articles, t.families, start, end, crop,
        include_transfers,
    )
