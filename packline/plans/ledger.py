"""The warehouse movement ledger: balances, histories, daily stock and data-quality reports.

The ledger is the largest table and one packaging batch carries a tenth of
its lines, so aggregations here are keyed on the pallet or on the line id
where possible, and counts per batch are partial aggregates that combine
on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.config import DIRECTION_IN, DIRECTION_OUT, DOC_PRODUCTION
from packline.functions import hours_between
from packline.operators import latest_per_key
from packline.operators.rows import join_null_safe
from packline.session import materialize
from packline.sources import Tables

KEY = ["pallet_id", "batch_id", "article_id"]


def distinct_lines(stock_moves: DataFrame) -> DataFrame:
    """Each movement line once (repeated and re-sent copies of a line id are identical)."""
    return stock_moves.dropDuplicates(["move_line_id"])


def signed(col: str = "quantity"):
    return (
        F.when(F.col("direction") == DIRECTION_IN, F.col(col))
        .when(F.col("direction") == DIRECTION_OUT, -F.col(col))
        .otherwise(F.lit(0))
    )


def on_hand(stock_moves: DataFrame) -> DataFrame:
    """Positive balance per (pallet, batch, article) with the warehouse and location of its latest line."""
    lines = distinct_lines(stock_moves.filter(F.col("pallet_id").isNotNull()))
    agg = lines.groupBy(*KEY).agg(
        F.sum(signed()).alias("on_hand"),
        F.max_by(F.struct("warehouse_id", "location_id"), F.struct("moved_at", "move_line_id")).alias("_last"),
    )
    return agg.filter(F.col("on_hand") > 0).select(
        *KEY, F.col("on_hand").cast("decimal(23,3)").alias("on_hand"), "_last.warehouse_id", "_last.location_id"
    )


def pallet_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Current positive stock per pallet, batch and article, with where it was last moved."""
    return on_hand(Tables(spark, root).stock_moves)


def move_history(stock_moves: DataFrame) -> DataFrame:
    """Chronological lines of each (pallet, batch, article) with position, running balance and previous warehouse."""
    lines = distinct_lines(stock_moves.filter(F.col("pallet_id").isNotNull()))
    order = Window.partitionBy(*KEY).orderBy("moved_at", "move_line_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    qty = signed().cast("decimal(14,3)")
    return lines.select(
        "move_line_id",
        *KEY,
        "moved_at",
        F.row_number().over(order).cast("int").alias("seq"),
        qty.alias("signed_qty"),
        F.sum(qty).over(running).cast("decimal(24,3)").alias("balance"),
        "warehouse_id",
        F.lag("warehouse_id").over(order).alias("prev_warehouse_id"),
    )


def pallet_move_history(spark: SparkSession, root: str) -> DataFrame:
    """Movement history of each pallet with running balance and the previous warehouse."""
    return move_history(Tables(spark, root).stock_moves)


def daily_stock(stock_moves: DataFrame) -> DataFrame:
    """Closing stock per warehouse and article for every day from its first movement to the ledger's last day.

    Lines are summed per (warehouse, article, day) first; each key then gets
    a calendar from its first day to the last ledger day (generated, not
    joined), and a running sum per key gives the closing balance.
    """
    lines = distinct_lines(stock_moves).withColumn("day", F.to_date("moved_at"))
    last_day = stock_moves.agg(F.to_date(F.max("moved_at"))).first()[0]
    spark = stock_moves.sparkSession
    if last_day is None:
        return spark.createDataFrame([], "warehouse_id bigint, article_id bigint, day date, closing decimal(24,3)")
    net = lines.groupBy("warehouse_id", "article_id", "day").agg(F.sum(signed()).alias("_net"))
    keys = net.groupBy("warehouse_id", "article_id").agg(F.min("day").alias("_first"))
    calendar = keys.select("warehouse_id", "article_id", F.explode(F.sequence("_first", F.lit(last_day))).alias("day"))
    running = Window.partitionBy("warehouse_id", "article_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        join_null_safe(calendar, net, ["warehouse_id", "article_id", "day"], "left")
        .withColumn("closing", F.sum(F.coalesce("_net", F.lit(0))).over(running).cast("decimal(24,3)"))
        .select("warehouse_id", "article_id", "day", "closing")
    )


def daily_warehouse_stock(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day stock per warehouse and article for every day of the season."""
    return daily_stock(Tables(spark, root).stock_moves)


def late_lines(stock_moves: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per logging day with late lines: how many, of how many, the worst delay and the earliest late movement."""
    lines = distinct_lines(stock_moves).withColumn("_delay", hours_between("moved_at", "logged_at"))
    late = F.col("_delay") > late_hours
    out = lines.groupBy(F.to_date("logged_at").alias("logged_day")).agg(
        F.count(F.when(late, 1)).alias("late_lines"),
        F.count(F.lit(1)).alias("all_lines"),
        F.max(F.when(late, F.col("_delay"))).alias("max_delay_hours"),
        F.min(F.when(late, F.col("moved_at"))).alias("earliest_moved_at"),
    )
    return out.filter(F.col("late_lines") > 0)


def late_moves_report(spark: SparkSession, root: str) -> DataFrame:
    """Movement lines recorded more than a day after they happened, per logging day."""
    return late_lines(Tables(spark, root).stock_moves)


def busiest_batches(stock_moves: DataFrame, top: int = 10) -> DataFrame:
    """The batches with the most distinct movement lines, and their share of all lines.

    The ranking is a top-k (each task keeps its k best, the driver merges
    k rows per task). Each line belongs to one batch, so the total number of
    lines is the sum of the per-batch counts: those are written once to the
    shared folder and serve both, instead of a second pass over the ledger.
    """
    lines = stock_moves.select("batch_id", "move_line_id").distinct()
    counts = materialize(lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines")).first()[0]
    best = counts.orderBy(F.desc("lines"), F.asc("batch_id")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("batch_id"))).cast("int"))
    return ranked.select("rank", "batch_id", "lines", (F.col("lines") / F.lit(total)).cast("double").alias("share"))


def top_moved_batches(spark: SparkSession, root: str) -> DataFrame:
    """The ten batches with the most movement lines, to spot hot keys in the ledger."""
    return busiest_batches(Tables(spark, root).stock_moves)


def pallets_per_day(stock_moves: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pallets and exact line count per warehouse and day (HyperLogLog++ sketch)."""
    return (
        stock_moves.filter(F.col("pallet_id").isNotNull())
        .groupBy("warehouse_id", F.to_date("moved_at").alias("day"))
        .agg(F.approx_count_distinct("pallet_id", rsd).cast("double").alias("pallets_est"), F.count(F.lit(1)).alias("lines"))
    )


def approx_daily_pallets(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct pallets moved per warehouse and day."""
    return pallets_per_day(Tables(spark, root).stock_moves)


def ledger_check(pallet_items: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Keys where the latest packed quantity and the production entries of the ledger disagree."""
    items = latest_per_key(pallet_items.select(*KEY, "item_id", "quantity"), KEY, ["item_id"]).select(
        *KEY, F.col("quantity").alias("item_qty")
    )
    ledger = (
        distinct_lines(
            stock_moves.filter(
                (F.col("doc_type") == DOC_PRODUCTION) & (F.col("direction") == DIRECTION_IN) & F.col("pallet_id").isNotNull()
            )
        )
        .groupBy(*KEY)
        .agg(F.sum("quantity").alias("ledger_qty"))
    )
    both = items.join(ledger, KEY, "full")
    return both.filter(
        F.col("item_qty").isNull() | F.col("ledger_qty").isNull() | (F.col("item_qty") != F.col("ledger_qty"))
    ).select(*KEY, "item_qty", "ledger_qty", (F.col("ledger_qty") - F.col("item_qty")).cast("decimal(24,3)").alias("difference"))


def production_ledger_check(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile packed pallet items with production entries in the movement ledger."""
    t = Tables(spark, root)
    return ledger_check(t.pallet_items, t.stock_moves)
