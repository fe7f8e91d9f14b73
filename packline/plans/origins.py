"""Kilos of field batches in pallets, followed through every repacking and transfer.

A holding is one batch on one pallet. It takes in kilos packed onto it and
kilos moved onto it; both come from field batches directly or from other
holdings, whose make-up they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.config import ARTICLE_PRODUCT, DIRECTION_IN, DIRECTION_OUT
from packline.operators import latest_per_key, source_shares
from packline.plans.common import dim
from packline.plans.traceability import transfer_sums
from packline.session import materialize
from packline.sources import Tables

GOODS = ["move_id", "batch_id", "article_id"]


def linked_transfers(stock_moves: DataFrame, pallet_items: DataFrame) -> DataFrame:
    """Kilos that each transfer took from one pallet to another, splits and merges included.

    Within a move, what left and what arrived are laid end to end, smallest
    first; the stretches that overlap belong together. The ends of both sides
    cut the common length into stretches, and each is looked up in one ordered
    pass, so a move over many pallets never pairs all of them. What one side
    has more than the other stays unlinked.
    """
    packed_on = pallet_items.select("pallet_id", "batch_id").distinct()
    sums = transfer_sums(stock_moves).filter("quantity > 0")
    moved = sums.filter(F.col("direction") == DIRECTION_OUT).unionByName(
        sums.filter(F.col("direction") == DIRECTION_IN).join(packed_on, ["pallet_id", "batch_id"], "left_anti")
    )
    laid = Window.partitionBy(*GOODS, "direction").orderBy("quantity", "pallet_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        moved.withColumn("end", F.sum("quantity").over(laid))
        .groupBy(*GOODS, "end")
        .agg(
            F.max(F.when(F.col("direction") == DIRECTION_OUT, F.col("pallet_id"))).alias("left"),
            F.max(F.when(F.col("direction") == DIRECTION_IN, F.col("pallet_id"))).alias("arrived"),
        )
    )
    # From the far end backwards, the pallet seen last on a side is the one whose stretch covers the cut.
    back = Window.partitionBy(*GOODS).orderBy(F.desc("end"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ends.select(
            *GOODS,
            F.last("left", ignorenulls=True).over(seen).alias("from_pallet_id"),
            F.last("arrived", ignorenulls=True).over(seen).alias("to_pallet_id"),
            (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).cast("decimal(23,3)").alias("quantity"),
        )
        .filter("from_pallet_id is not null and to_pallet_id is not null and from_pallet_id != to_pallet_id")
    )


def transfer_links(spark: SparkSession, root: str) -> DataFrame:
    """Which pallet's goods went onto which pallet in each transfer, also when pallets were split or merged."""
    t = Tables(spark, root)
    return linked_transfers(t.stock_moves, t.pallet_items)


def _node(pallet: str, batch: str):
    return F.struct(F.col(pallet).alias("pallet_id"), F.col(batch).alias("batch_id"))


def origin_kilos(pallet_items: DataFrame, stock_moves: DataFrame, articles: DataFrame) -> DataFrame:
    """Kilos per pallet and field batch; the rows of a pallet add up to all that it ever took in.

    Packed kilos come from the item's origins in proportion to their
    quantities; without any, from the pallets it was repacked from, mixed by
    what each took in; else from its own batch. Moved kilos are made up like
    the holding they left, or are its own batch when it never took anything in.
    """
    products = dim(articles.filter(F.col("article_type") == ARTICLE_PRODUCT).select("article_id"))
    columns = ["pallet_id", "batch_id", "article_id", "item_id", "quantity", "origins", "rework_serials"]
    items = latest_per_key(pallet_items.join(products, "article_id", "left_semi").select(*columns), columns[:3], ["item_id"])
    given = F.filter(F.coalesce("origins", F.array().cast(items.schema["origins"].dataType)), lambda o: o["quantity"] > 0)
    packed = materialize(
        items.filter("quantity > 0").select(
            "item_id",
            _node("pallet_id", "batch_id").alias("node"),
            F.col("quantity").cast("double").alias("kilos"),
            given.alias("origins"),
            F.array_distinct(F.transform(F.coalesce("rework_serials", F.array().cast("array<string>")), lambda s: F.trim(s))).alias("serials"),
        )
    )
    moved = materialize(
        linked_transfers(stock_moves, pallet_items)
        .join(products, "article_id", "left_semi")
        .select(_node("to_pallet_id", "batch_id").alias("node"), _node("from_pallet_id", "batch_id").alias("via"), F.col("quantity").cast("double").alias("kilos"))
    )
    taken_in = materialize(packed.select("node", "kilos").unionByName(moved.select("node", "kilos")).groupBy("node").agg(F.sum("kilos").alias("total")))

    total = F.aggregate("origins", F.lit(0.0), lambda s, o: s + o["quantity"].cast("double"))
    grown = packed.filter(F.size("origins") > 0).withColumn("sum", total).select("node", "kilos", "sum", F.explode("origins").alias("o")).select(
        "node", F.col("o.batch_id").alias("source"), (F.col("kilos") * F.col("o.quantity").cast("double") / F.col("sum")).alias("kilos")
    )
    other = packed.filter(F.size("origins") == 0)
    pallets = pallet_items.select(F.trim("serial").alias("serial"), "pallet_id").distinct()
    sources = taken_in.select(F.col("node.pallet_id").alias("pallet_id"), F.col("node").alias("via"), "total")
    repacked = materialize(
        other.select("item_id", "node", "kilos", F.explode("serials").alias("serial"))
        .join(pallets, "serial")
        .select("item_id", "node", "kilos", "pallet_id")
        .distinct()
        .join(sources, "pallet_id")
        .withColumn("part", F.col("total") / F.sum("total").over(Window.partitionBy("item_id")))
        .select("item_id", "node", "via", (F.col("kilos") * F.col("part")).alias("kilos"))
    )
    own = other.join(repacked.select("item_id").distinct(), "item_id", "left_anti").select("node", F.col("node.batch_id").alias("source"), "kilos")
    holdings = taken_in.select(F.col("node").alias("via"))
    unknown = moved.join(holdings, "via", "left_anti").select("node", F.col("via.batch_id").alias("source"), "kilos")
    from_holdings = repacked.select("node", "via", "kilos").unionByName(moved.join(holdings, "via", "left_semi").select("node", "via", "kilos"))

    share = (F.col("kilos") / F.col("total")).alias("share")
    direct = grown.unionByName(own).unionByName(unknown).groupBy("node", "source").agg(F.sum("kilos").alias("kilos"))
    made = source_shares(direct.join(taken_in, "node").select("node", "source", share), from_holdings.join(taken_in, "node").select("node", "via", share))
    return (
        made.join(taken_in, "node")
        .groupBy(F.col("node.pallet_id").alias("pallet_id"), F.col("source").alias("origin_batch_id"))
        .agg(F.sum(F.col("share") * F.col("total")).alias("kilos"))
    )


def pallet_origin_kilos(spark: SparkSession, root: str) -> DataFrame:
    """Kilos of every field batch in every pallet, through any number of repackings and transfers."""
    t = Tables(spark, root)
    return origin_kilos(t.pallet_items, t.stock_moves, t.articles)
