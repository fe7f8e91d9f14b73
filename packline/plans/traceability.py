"""Pallet traceability: from packed pallets back to field batches, lots and suppliers.

Lineage has three kinds of links: the origins list of a packed item (field
batches it was made from), the rework list (pallets it was repacked from)
and matched transfers in the movement ledger (goods moved from one pallet
to another).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import (
    DEFAULT_END,
    DEFAULT_START,
    DIRECTION_IN,
    DIRECTION_OUT,
    DOC_MANUAL,
    DOC_PRODUCTION,
    DOC_RECEPTION,
    DOC_RELOCATION,
    RECALL_ESTATE,
    RESERVATION_SALE,
)
from packline.functions import round_to
from packline.operators import reachable_from, sorted_distinct_list, transitive_closure
from packline.operators.rows import latest_per_key
from packline.plans.common import batch_attributes_of, dim, period, warehouses
from packline.sources import Tables


def origin_links(pallet_items: DataFrame) -> DataFrame:
    """One row per origins element of every item: (item columns..., origin_batch_id, origin_qty)."""
    return pallet_items.select(
        "item_id", "batch_id", "pallet_id", "article_id", "built_at", F.explode("origins").alias("_o")
    ).select(
        "item_id",
        "batch_id",
        "pallet_id",
        "article_id",
        "built_at",
        F.col("_o.batch_id").alias("origin_batch_id"),
        F.col("_o.quantity").alias("origin_qty"),
    )


def lot_labels(pallet_items: DataFrame, batches: DataFrame, plots: DataFrame) -> DataFrame:
    """Per produced batch, the ';'-lists of lots, names, descriptions, plots and varieties behind it.

    The lineage is first reduced to distinct (batch, origin batch) pairs, so
    the list aggregation sees each field batch once however many items name it.
    """
    pairs = origin_links(pallet_items).select("batch_id", "origin_batch_id").distinct()
    field = batches.select(F.col("batch_id").alias("origin_batch_id"), "plot_id")
    cols = ["lot_code", "lot_name", "lot_description", "plot_code", "variety"]
    return (
        pairs.join(field, "origin_batch_id")
        .join(dim(plots.select("plot_id", *cols)), "plot_id")
        .groupBy("batch_id")
        .agg(
            sorted_distinct_list("lot_code", ";").alias("lot_codes"),
            sorted_distinct_list("lot_name", ";").alias("lot_names"),
            sorted_distinct_list("lot_description", ";").alias("lot_descriptions"),
            sorted_distinct_list("plot_code", ";").alias("plot_codes"),
            sorted_distinct_list("variety", ";").alias("varieties"),
        )
    )


def lot_labels_for(wanted: DataFrame, pallet_items: DataFrame, batches: DataFrame, plots: DataFrame) -> DataFrame:
    """The lot labels of the batches in ``wanted`` only (from all the items of those batches)."""
    items = pallet_items.join(wanted.select("batch_id").distinct(), "batch_id", "left_semi")
    return lot_labels(items, batches, plots)


def batch_lot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per produced batch, the field lots, names, descriptions, plots and varieties of its product."""
    t = Tables(spark, root)
    return lot_labels(t.pallet_items, t.batches, t.plots)


def suppliers_of_batches(pallet_items: DataFrame, receptions: DataFrame, start, end) -> DataFrame:
    links = origin_links(pallet_items.filter(period("built_at", start, end))).select("batch_id", "origin_batch_id").distinct()
    received = receptions.select(F.col("batch_id").alias("origin_batch_id"), "supplier_id").distinct()
    return links.join(received, "origin_batch_id").select("batch_id", "supplier_id").distinct()


def batch_suppliers(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Field suppliers behind each produced batch, through the origins of its packed product."""
    t = Tables(spark, root)
    return suppliers_of_batches(t.pallet_items, t.receptions, start, end)


def rework_links(pallet_items: DataFrame) -> DataFrame:
    """Distinct (pallet_id, source serial) of the rework lists, serials trimmed."""
    return (
        pallet_items.select("pallet_id", F.explode("rework_serials").alias("_s"))
        .filter(F.col("_s").isNotNull())
        .select("pallet_id", F.trim("_s").alias("source_serial"))
        .distinct()
    )


def rework_lists(pallet_items: DataFrame) -> DataFrame:
    return rework_links(pallet_items).groupBy("pallet_id").agg(
        sorted_distinct_list("source_serial", ",").alias("sources"), F.count(F.lit(1)).cast("int").alias("source_count")
    )


def rework_sources(spark: SparkSession, root: str) -> DataFrame:
    """For each pallet, the list of pallets it was repacked from."""
    return rework_lists(Tables(spark, root).pallet_items)


def field_batches(pallet_items, batches, plots, receptions) -> DataFrame:
    """Field data of every batch named as an origin: plot, harvest date, guide, supplier and kilos per crate."""
    named = origin_links(pallet_items).select(F.col("origin_batch_id").alias("batch_id")).distinct()
    b = batches.join(named, "batch_id", "left_semi")
    attrs = batch_attributes_of(b.select("batch_id", "attrs")).select("batch_id", "harvest_date", "guide_suffix")
    lines = receptions.dropDuplicates().join(named, "batch_id", "left_semi")
    rec = lines.groupBy("batch_id").agg(
        F.min("supplier_id").alias("supplier_id"), F.sum("net_kg").alias("_kg"), F.sum("boxes").alias("_bx")
    )
    per_box = F.col("_kg") / F.when(F.coalesce(F.col("_bx"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_bx"))
    cols = ["lot_code", "lot_name", "plot_code", "variety", "estate_code"]
    return (
        b.select("batch_id", "plot_id")
        .join(dim(plots.select("plot_id", *cols)), "plot_id", "left")
        .join(attrs, "batch_id", "left")
        .join(rec, "batch_id", "left")
        .select("batch_id", *cols, "supplier_id", "harvest_date", "guide_suffix", round_to(per_box, 3, 18).alias("kg_per_box"))
    )


def origin_batches(spark: SparkSession, root: str) -> DataFrame:
    """Field data of each batch that fed packed product."""
    t = Tables(spark, root)
    return field_batches(t.pallet_items, t.batches, t.plots, t.receptions)


def entries(stock_moves: DataFrame, locations: DataFrame) -> DataFrame:
    lines = stock_moves.filter(
        (F.col("direction") == DIRECTION_IN) & F.col("doc_type").isin(DOC_PRODUCTION, DOC_RECEPTION) & F.col("pallet_id").isNotNull()
    )
    triples = lines.groupBy("pallet_id", "batch_id", "warehouse_id").agg(
        F.max(F.col("doc_type") == DOC_PRODUCTION).alias("_prod")
    )
    return triples.join(dim(warehouses(locations)), "warehouse_id", "left").select(
        "pallet_id",
        "batch_id",
        "warehouse_id",
        "warehouse_code",
        "warehouse_name",
        F.when(F.col("_prod"), F.lit("PRODUCCION")).otherwise(F.lit("RECEPCION")).alias("entry_kind"),
    )


def entry_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses where each pallet and batch entered stock, by production or by reception."""
    t = Tables(spark, root)
    return entries(t.stock_moves, t.locations)


def transfer_sums(stock_moves: DataFrame) -> DataFrame:
    """Manual and relocation lines summed per (move, batch, article, pallet, direction); each line once."""
    lines = (
        stock_moves.filter(F.col("doc_type").isin(DOC_MANUAL, DOC_RELOCATION) & F.col("pallet_id").isNotNull())
        .dropDuplicates(["move_line_id"])
    )
    return lines.groupBy("move_id", "batch_id", "article_id", "pallet_id", "direction").agg(
        F.sum("quantity").alias("quantity"), F.min("moved_at").alias("moved_at")
    )


def pair_transfers(sums: DataFrame) -> DataFrame:
    """Pairs an outbound sum with an inbound sum of equal move, batch, article and quantity on another pallet."""
    out = sums.filter(F.col("direction") == DIRECTION_OUT).select(
        "move_id", "batch_id", "article_id", F.col("pallet_id").alias("from_pallet_id"), "quantity", "moved_at"
    )
    inb = sums.filter(F.col("direction") == DIRECTION_IN).select(
        "move_id", "batch_id", "article_id", F.col("pallet_id").alias("to_pallet_id"), "quantity"
    )
    return (
        out.join(inb, ["move_id", "batch_id", "article_id", "quantity"])
        .filter(F.col("from_pallet_id") != F.col("to_pallet_id"))
        .select("move_id", "batch_id", "article_id", "from_pallet_id", "to_pallet_id", "quantity", "moved_at")
    )


def matched_transfers(stock_moves: DataFrame, pallet_items: DataFrame) -> DataFrame:
    """Transfers between pallets; an inbound sum onto a pallet the batch was packed on is not a transfer."""
    sums = transfer_sums(stock_moves)
    packed_on = pallet_items.select("pallet_id", "batch_id").distinct()
    inbound = sums.filter(F.col("direction") == DIRECTION_IN).join(packed_on, ["pallet_id", "batch_id"], "left_anti")
    return pair_transfers(sums.filter(F.col("direction") == DIRECTION_OUT).unionByName(inbound))


def match_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Pair each manual or relocation move out of a pallet with the move of the same goods into another."""
    t = Tables(spark, root)
    return matched_transfers(t.stock_moves, t.pallet_items)


def allocations(transfers: DataFrame, pallet_items: DataFrame) -> DataFrame:
    """Splits each transfer among the field batches of its source item, by their share of it."""
    source = latest_per_key(
        pallet_items.select("pallet_id", "batch_id", "article_id", "item_id", F.col("quantity").alias("item_qty"), "origins"),
        ["pallet_id", "batch_id", "article_id"],
        ["item_id"],
    ).withColumnRenamed("pallet_id", "from_pallet_id")
    joined = transfers.join(source, ["from_pallet_id", "batch_id", "article_id"])
    has_origins = F.coalesce(F.size("origins"), F.lit(0)) > 0
    with_o = (
        joined.filter(has_origins)
        .select("*", F.explode("origins").alias("_o"))
        .groupBy("move_id", "batch_id", "from_pallet_id", "to_pallet_id", "article_id", "quantity", "item_qty", F.col("_o.batch_id").alias("origin_batch_id"))
        .agg(F.sum("_o.quantity").alias("_oq"))
        .withColumn("share_pct", round_to(F.try_divide(F.col("_oq") * 100, F.when(F.col("item_qty") != 0, F.col("item_qty"))), 2, 12))
    )
    own = joined.filter(~has_origins).select(
        "move_id", "batch_id", "from_pallet_id", "to_pallet_id", "article_id", "quantity", "item_qty",
        F.col("batch_id").alias("origin_batch_id"), F.lit(100).cast("decimal(12,2)").alias("share_pct"),
    )
    rows = with_o.drop("_oq").unionByName(own)
    return rows.select(
        "move_id",
        "batch_id",
        "from_pallet_id",
        "to_pallet_id",
        "origin_batch_id",
        "share_pct",
        round_to(F.col("quantity") * F.col("share_pct") / 100, 2, 18).alias("allocated_kg"),
    )


def allocate_origins(spark: SparkSession, root: str) -> DataFrame:
    """Split the kilos of each matched transfer among the field batches of the source product."""
    t = Tables(spark, root)
    return allocations(matched_transfers(t.stock_moves, t.pallet_items), t.pallet_items)


def lineage_edges(pallet_items: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Edges ancestor -> pallet: repacked from (rework list) and moved into (matched transfer)."""
    serials = pallet_items.select(F.col("pallet_id").alias("src"), F.trim("serial").alias("source_serial")).distinct()
    rework = rework_links(pallet_items).join(serials, "source_serial").select("src", F.col("pallet_id").alias("dst"))
    moved = pair_transfers(transfer_sums(stock_moves)).select(F.col("from_pallet_id").alias("src"), F.col("to_pallet_id").alias("dst"))
    return rework.unionByName(moved).filter(F.col("src") != F.col("dst")).distinct()


def lineage_closure(pallet_items: DataFrame, stock_moves: DataFrame) -> DataFrame:
    closure = transitive_closure(lineage_edges(pallet_items, stock_moves), "src", "dst")
    return closure.select(F.col("dst").alias("pallet_id"), F.col("src").alias("ancestor_pallet_id"), "hops")


def pallet_lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every earlier pallet each pallet descends from, through rework and transfers, with the fewest steps."""
    t = Tables(spark, root)
    return lineage_closure(t.pallet_items, t.stock_moves)


def recall(batches, plots, pallet_items, stock_moves, reservations, order_lines, estate_code: str = RECALL_ESTATE) -> DataFrame:
    """All pallets holding fruit of one estate, directly or through rework and transfers, with their orders.

    The search starts from the pallets packed with the estate's field
    batches and follows lineage edges forward, so it touches only what the
    recall reaches, not every ancestor pair of the whole ledger.
    """
    estate_plots = plots.filter(F.col("estate_code") == F.lit(estate_code)).select("plot_id")
    field = batches.join(dim(estate_plots), "plot_id", "left_semi").select(F.col("batch_id").alias("origin_batch_id"))
    direct = origin_links(pallet_items).join(field, "origin_batch_id", "left_semi").select("pallet_id").distinct()
    reached = reachable_from(direct, lineage_edges(pallet_items, stock_moves), node="pallet_id")
    res = reservations.join(order_lines.select("order_line_id", "order_id"), "order_line_id", "left")
    per_pallet = res.groupBy("pallet_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == RESERVATION_SALE, F.col("order_id")))).alias("_orders"),
        F.max(F.col("shipment_no").isNotNull()).alias("shipped"),
    )
    return reached.join(per_pallet, "pallet_id", "left").select(
        "pallet_id",
        "hops",
        F.when(F.size("_orders") > 0, F.array_join(F.transform("_orders", lambda o: o.cast("string")), ",")).alias("orders"),
        F.coalesce("shipped", F.lit(False)).alias("shipped"),
    )


def lot_recall(spark: SparkSession, root: str, estate_code: str = RECALL_ESTATE) -> DataFrame:
    """Recall: all pallets and orders holding fruit from one estate's field lots."""
    t = Tables(spark, root)
    return recall(t.batches, t.plots, t.pallet_items, t.stock_moves, t.reservations, t.order_lines, estate_code)


def trace(pallet_items, batches, plots, receptions, reservations, order_lines, serial: str | None = None) -> DataFrame:
    """Field batches, lots, suppliers and orders behind one pallet, chosen by serial.

    Without a serial, the pallet with the smallest pallet_id is traced; that
    one-row lookup is the only value brought to the driver.
    """
    if serial is None:
        serial = pallet_items.agg(F.min_by("serial", "pallet_id")).first()[0]
    wanted = F.upper(F.trim(F.lit(serial)))
    items = pallet_items.filter((F.upper(F.trim("serial")) == wanted) & F.col("origins").isNotNull())
    linked = origin_links(items).groupBy("batch_id", "origin_batch_id").agg(F.sum("origin_qty").alias("origin_kg"))
    own = items.filter(F.size("origins") == 0).select(
        "batch_id", F.col("batch_id").alias("origin_batch_id"), F.lit(None).cast("decimal(23,3)").alias("origin_kg")
    )
    pairs = linked.unionByName(own).groupBy("batch_id", "origin_batch_id").agg(F.sum("origin_kg").alias("origin_kg"))
    field = batches.select(F.col("batch_id").alias("origin_batch_id"), "plot_id").join(
        dim(plots.select("plot_id", "lot_code", "variety")), "plot_id", "left"
    )
    received = receptions.join(pairs.select(F.col("origin_batch_id").alias("batch_id")), "batch_id", "left_semi")
    supplier = received.groupBy(F.col("batch_id").alias("origin_batch_id")).agg(F.min("supplier_id").alias("supplier_id"))
    pallets = items.select("pallet_id").distinct()
    orders = (
        reservations.join(pallets, "pallet_id", "left_semi")
        .join(order_lines.select("order_line_id", "order_id"), "order_line_id", "left")
        .groupBy("batch_id")
        .agg(F.min("order_id").alias("order_id"), F.min("shipment_no").alias("shipment_no"))
    )
    return (
        pairs.join(field, "origin_batch_id", "left")
        .join(supplier, "origin_batch_id", "left")
        .join(orders, "batch_id", "left")
        .select("batch_id", "origin_batch_id", "origin_kg", "lot_code", "variety", "supplier_id", "order_id", "shipment_no")
    )


def pallet_trace(spark: SparkSession, root: str, serial: str | None = None) -> DataFrame:
    """Full trace of one pallet: its batches, the field batches, lots and suppliers behind them, and its orders."""
    t = Tables(spark, root)
    return trace(t.pallet_items, t.batches, t.plots, t.receptions, t.reservations, t.order_lines, serial)
