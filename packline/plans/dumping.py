"""Dumping: field pallets queued and tipped onto the packing lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.config import (
    ARTICLE_PRODUCT,
    DEFAULT_CROP,
    DEFAULT_END,
    DEFAULT_START,
    DIRECTION_OUT,
    DOC_PRODUCTION,
    ENTITY_SERIAL,
    LINE_PLANT_ORDER,
    QUEUE_STATUS_LABELS,
    QUEUE_STATUS_OTHER,
)
from packline.functions import minutes_between, plant_of, round_to
from packline.operators import latest_before
from packline.operators.rows import join_null_safe
from packline.plans.common import at_midnight, crop_articles, dim, period
from packline.plans.ledger import distinct_lines
from packline.plans.reception import line_factor
from packline.plans.throughput import hourly_throughput
from packline.session import materialize
from packline.sources import Tables


def tipped_rows(dump_queue: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Distinct dump rows started in the period; rows stamped exactly at midnight are left out."""
    return (
        dump_queue.filter(F.col("started_at").isNotNull() & period("started_at", start, end) & ~at_midnight("started_at"))
        .dropDuplicates()
        .withColumn("plant", plant_of("line_code", LINE_PLANT_ORDER))
    )


def status_label(col: str = "status"):
    expr = None
    for code, label in QUEUE_STATUS_LABELS.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == code, F.lit(label))
    return expr.otherwise(F.lit(QUEUE_STATUS_OTHER))


def received_weights(receptions: DataFrame) -> DataFrame:
    """Net kilos received per (batch, pallet), loose lines forming the NULL-pallet group."""
    lines = receptions.select("reception_line_id", "batch_id", "pallet_id", "net_kg").distinct()
    return lines.groupBy("batch_id", "pallet_id").agg(F.sum("net_kg").alias("received_kg"))


def tipped_detail(dump_queue, receptions, batches, plots, articles, families, start, end, crop=DEFAULT_CROP) -> DataFrame:
    rows = tipped_rows(dump_queue, start, end)
    crop_batches = batches.select("batch_id", "article_id", "plot_id").join(
        dim(crop_articles(articles, families, crop)), "article_id"
    )
    received = received_weights(receptions.join(rows.select("batch_id").distinct(), "batch_id", "left_semi"))
    return (
        rows.join(crop_batches, "batch_id")
        .join(dim(plots.select("plot_id", "lot_code", "estate_code")), "plot_id", "left")
        .join(dim(articles.select("article_id", F.col("name").alias("product_name"))), "article_id", "left")
        .join(
            received.withColumnRenamed("batch_id", "_rb").withColumnRenamed("pallet_id", "_rp"),
            (F.col("batch_id") == F.col("_rb")) & F.col("pallet_id").eqNullSafe(F.col("_rp")),
            "left",
        )
        .select(
            "queue_id",
            "batch_id",
            "pallet_id",
            "plant",
            status_label().alias("status_label"),
            "started_at",
            "ended_at",
            "lot_code",
            "estate_code",
            "product_name",
            "quantity",
            "boxes",
            "received_kg",
        )
    )


def dump_detail(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, crop: str = DEFAULT_CROP
) -> DataFrame:
    """Field pallets tipped in the period with plant, status, lot, estate, product and received weight."""
    t = Tables(spark, root)
    return tipped_detail(t.dump_queue, t.receptions, t.batches, t.plots, t.articles, t.families, start, end, crop)


def tipped_totals(dump_queue: DataFrame, start, end) -> DataFrame:
    return (
        tipped_rows(dump_queue, start, end)
        .groupBy("batch_id", "pallet_id", F.to_date("started_at").alias("day"))
        .agg(
            F.sum("quantity").alias("kilos"),
            F.sum("boxes").alias("boxes"),
            F.count_distinct("entry_id").alias("entries"),
            F.count_distinct("queue_id").alias("queues"),
        )
    )


def dump_totals(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Kilos and crates tipped per batch, pallet and day."""
    return tipped_totals(Tables(spark, root).dump_queue, start, end)


def dump_hours(dump_queue, batches, plots, articles, start, end) -> DataFrame:
    rows = (
        tipped_rows(dump_queue, start, end)
        .join(batches.select("batch_id", "article_id", "plot_id"), "batch_id", "left")
        .join(dim(plots.select("plot_id", "lot_code")), "plot_id", "left")
        .join(dim(articles.select("article_id", F.col("name").alias("product_name"))), "article_id", "left")
        .withColumn("day", F.to_date("started_at"))
    )
    return hourly_throughput(
        rows,
        plant="plant",
        day="day",
        keys=["lot_code", "product_name"],
        ts="started_at",
        kilos="quantity",
        boxes="boxes",
        span_start="started_at",
        span_end="ended_at",
        null_plant_rate=0,
    )


def hourly_dump_throughput(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Kilos tipped per clock hour by plant, lot and product, with hourly mean and plant-day rate."""
    t = Tables(spark, root)
    return dump_hours(t.dump_queue, t.batches, t.plots, t.articles, start, end)


def queue_backlog(dump_queue: DataFrame) -> DataFrame:
    """Pallets waiting at the end of each day per plant, and the mean wait of those started that day.

    A row waits on the days from the date it was queued up to the day before
    it started. Instead of testing every row against every day, each row adds
    +1 on its queue date and -1 on its start date; a running sum per plant
    over the calendar gives the backlog. The queue is read once, into sums per
    (plant, day) that everything else is taken from.
    """
    rows = dump_queue.select("queue_id", "line_code", "queued_at", "started_at").distinct().select(
        plant_of("line_code", LINE_PLANT_ORDER).alias("plant"),
        F.to_date("queued_at").alias("qd"),
        F.to_date("started_at").alias("sd"),
        minutes_between("queued_at", "started_at").alias("wait"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("starts"),
    )
    waits = F.coalesce(F.col("sd") > F.col("qd"), F.col("sd").isNull())
    days = materialize(
        rows.groupBy("plant", F.when(F.col("starts"), F.col("sd")).otherwise(F.col("qd")).alias("day")).agg(
            F.sum(F.when(waits, F.when(F.col("starts"), -1).otherwise(1)).otherwise(0)).alias("delta"),
            F.count(F.when(~F.col("starts"), 1)).alias("queued"),
            F.count(F.when(F.col("starts"), F.col("sd"))).alias("started"),
            F.avg(F.when(F.col("starts"), F.col("wait"))).alias("_wait"),
        )
    )
    bounds = days.filter("queued > 0").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    spark = dump_queue.sparkSession
    if bounds["lo"] is None:
        schema = "plant string, day date, waiting bigint, started bigint, mean_wait_minutes double"
        return spark.createDataFrame([], schema)
    plants = days.select("plant").distinct()
    calendar = plants.select("plant", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("day"))
    by_plant = Window.partitionBy("plant").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.sum(F.coalesce("delta", F.lit(0))).over(by_plant).cast("bigint")
    out = join_null_safe(calendar, days, ["plant", "day"], "left").withColumn("waiting", waiting).select(
        "plant",
        "day",
        "waiting",
        F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
        F.round("_wait", 2).alias("mean_wait_minutes"),
    )
    return out.filter((F.col("waiting") > 0) | (F.col("started") > 0))


def dump_queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pallets waiting in the dump queue at each day's end per plant, and the mean wait."""
    return queue_backlog(Tables(spark, root).dump_queue)


def duration_quantiles(dump_queue: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tipping minutes per plant.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches after the shuffle; its rank error is 1/accuracy of the group.
    """
    rows = (
        dump_queue.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
        .dropDuplicates()
        .select(plant_of("line_code", LINE_PLANT_ORDER).alias("plant"), minutes_between("started_at", "ended_at").alias("d"))
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("plant")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("plant", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_dump_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tipping duration per plant."""
    return duration_quantiles(Tables(spark, root).dump_queue)


def tipping_events(stock_moves: DataFrame, dump_queue: DataFrame, batches: DataFrame, articles: DataFrame) -> DataFrame:
    """Product taken from stock for tipping (CONSUMO) and returned from the queue (DEVOLUCION), with its stock unit.

    Events without a time, or stamped exactly at midnight, are left out.
    """
    units = dim(articles.select("article_id", (F.upper(F.trim("stock_unit")) == "KG").alias("in_kilos"), "article_type"))
    products = units.filter(F.col("article_type") == ARTICLE_PRODUCT).drop("article_type")
    taken = distinct_lines(stock_moves.filter((F.col("doc_type") == DOC_PRODUCTION) & (F.col("direction") == DIRECTION_OUT)))
    returned = dump_queue.filter((F.col("entity_type") == ENTITY_SERIAL) & (F.col("quantity") < 0)).dropDuplicates()
    columns = ["batch_id", "pallet_id", "quantity", "in_kilos"]
    events = taken.join(products, "article_id").select(
        F.lit("CONSUMO").alias("kind"), F.col("move_line_id").alias("event_id"), F.col("moved_at").alias("event_at"), *columns
    ).unionByName(
        returned.join(batches.select("batch_id", "article_id"), "batch_id", "left")
        .join(units.drop("article_type"), "article_id", "left")
        .select(F.lit("DEVOLUCION").alias("kind"), F.col("queue_id").alias("event_id"), F.col("started_at").alias("event_at"), *columns)
    )
    return events.filter(F.col("event_at").isNotNull() & ~at_midnight("event_at"))


def weighed_events(events: DataFrame, receptions: DataFrame) -> DataFrame:
    """Each event weighed once: kilos as they are, other units by the factor of the batch's latest reception before it."""
    lines = receptions.filter(F.col("net_kg").isNotNull()).select("batch_id", "created_at", "reception_line_id", line_factor().alias("factor"))
    found = latest_before(events, lines, "batch_id", "event_at", "created_at", "reception_line_id", "factor")
    factor = F.when(F.coalesce("in_kilos", F.lit(False)) | F.col("factor").isNull(), F.lit(1)).otherwise(F.col("factor")).cast("decimal(20,6)")
    return found.select(
        "kind", "event_id", "event_at", "batch_id", "pallet_id", "quantity", factor.alias("factor"),
        round_to(F.col("quantity") * factor, 3, 23).alias("weight_kg"),
    )


def dump_weights(spark: SparkSession, root: str) -> DataFrame:
    """Fruit taken from stock for tipping, and returns, weighed with the factor in force at that moment."""
    t = Tables(spark, root)
    return weighed_events(tipping_events(t.stock_moves, t.dump_queue, t.batches, t.articles), t.receptions)
