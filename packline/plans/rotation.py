"""Stock rotation: whether the oldest fruit left first."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.config import ARTICLE_PRODUCT, DIRECTION_IN, DIRECTION_OUT, DOC_SHIPMENT
from packline.operators.rows import join_null_safe
from packline.plans.common import dim
from packline.plans.ledger import KEY, distinct_lines, signed
from packline.session import materialize
from packline.sources import Tables

PLACE = ["article_id", "warehouse_id"]


def stays(lines: DataFrame, entered: DataFrame) -> DataFrame:
    """When each pallet held an article in a warehouse, and since which day: (pallet, article, warehouse, oldest, since, until).

    A pallet may hold several batches of an article. Whenever one of them
    changes, the state of each is looked up, and the earliest entry day of
    those on hand in a warehouse counts until the next change. ``until`` is
    NULL for goods still there.
    """
    moments = lines.groupBy(*KEY, "moved_at").agg(F.sum(signed()).alias("change"), F.max_by(F.struct("warehouse_id"), "move_line_id").alias("place"))
    so_far = Window.partitionBy(*KEY).orderBy("moved_at").rowsBetween(Window.unboundedPreceding, 0)
    states = moments.select(*KEY, "moved_at", F.struct((F.sum("change").over(so_far) > 0).alias("held"), "place.warehouse_id").alias("state"))
    goods = ["pallet_id", "article_id"]
    times = moments.select(*goods, "moved_at").distinct().withColumn("next_at", F.lead("moved_at").over(Window.partitionBy(*goods).orderBy("moved_at")))
    every = times.join(entered, goods).join(states, [*KEY, "moved_at"], "left").withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    return (
        every.filter("state.held")
        .groupBy(*goods, F.col("state.warehouse_id").alias("warehouse_id"), F.col("moved_at").alias("since"), F.col("next_at").alias("until"))
        .agg(F.min("entry_day").alias("oldest"))
        .filter(F.col("oldest").isNotNull())
    )


def _left_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Goes through each article, warehouse and day in time order, with the number of pallets of each entry day."""
    group, pallets = None, {}
    for batch in batches:
        found = []
        for *of, day, change, own, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if of != group:
                group, pallets = of, {}
            if line is None:
                pallets[day] = pallets.get(day, 0) + change
                continue
            older = {d: n - (d == own) for d, n in pallets.items() if d < day and n > (d == own)}
            found.append((line, sum(older.values()), min(older, default=None)))
        if found:
            lines, counts, oldest = zip(*found, strict=True)
            yield pa.record_batch([pa.array(lines, pa.int64()), pa.array(counts, pa.int64()), pa.array(oldest, pa.int32())], ["move_line_id", "older_pallets", "oldest"])


def rotation(stock_moves: DataFrame, articles: DataFrame) -> DataFrame:
    """Per dispatch of a product, the older pallets of it that stayed in the warehouse.

    Dispatches and stock meet per article, warehouse and day: each day starts
    from the number of pallets by entry day, which doesn't depend on how much is
    moved, and only that day's changes are gone through. No dispatch is paired
    with the pallets it left behind.
    """
    products = dim(articles.filter(F.col("article_type") == ARTICLE_PRODUCT).select("article_id"))
    columns = ["move_line_id", *KEY, "warehouse_id", "moved_at", "direction", "doc_type", "quantity"]
    lines = materialize(distinct_lines(stock_moves.filter(F.col("pallet_id").isNotNull()).join(products, "article_id", "left_semi").select(*columns)))
    entered = lines.groupBy(*KEY).agg(F.to_date(F.min(F.when(F.col("direction") == DIRECTION_IN, F.col("moved_at")))).alias("entry_day"))
    held = materialize(stays(lines, entered))
    dispatches = lines.filter((F.col("doc_type") == DOC_SHIPMENT) & (F.col("direction") == DIRECTION_OUT)).join(entered, KEY)

    # What the dispatched pallet itself still holds at that moment doesn't count.
    mine = held.select("pallet_id", *PLACE, "since", "until", F.col("oldest").alias("own"))
    staying = (F.col("since") <= F.col("moved_at")) & (F.col("until").isNull() | (F.col("moved_at") < F.col("until")))
    still = dispatches.join(mine, ["pallet_id", *PLACE]).filter(staying).select("move_line_id", "own")
    asked = dispatches.filter("entry_day is not null").join(still, "move_line_id", "left").select(
        *PLACE, F.to_date("moved_at").alias("on"), F.col("moved_at").alias("at"), F.col("entry_day").alias("day"), F.lit(0).cast("long").alias("change"), "own", "move_line_id"
    )
    changes = held.select(*PLACE, F.col("since").alias("at"), F.col("oldest").alias("day"), F.lit(1).alias("change")).unionByName(
        held.filter("until is not null").select(*PLACE, F.col("until").alias("at"), F.col("oldest").alias("day"), F.lit(-1).alias("change"))
    )
    changes = changes.groupBy(*PLACE, "at", "day").agg(F.sum("change").alias("change")).withColumn("on", F.to_date("at"))
    by_day = changes.groupBy(*PLACE, "day", "on").agg(F.sum("change").alias("change"))
    of_day = Window.partitionBy(*PLACE, "day").orderBy("on")
    last = lines.agg(F.to_date(F.max("moved_at"))).first()[0] or dt.date(1970, 1, 1)
    # From the day after a change to the day of the next one, a day starts with the same number.
    opening = (
        by_day.select(*PLACE, "day", F.sum("change").over(of_day).alias("change"), F.date_add("on", 1).alias("from"), F.coalesce(F.lead("on").over(of_day), F.lit(last)).alias("to"))
        .filter("change <> 0 and from <= to")
        .select(*PLACE, F.explode(F.sequence("from", "to")).alias("on"), F.lit(None).cast("timestamp_ntz").alias("at"), "day", "change")
    )
    wanted = asked.select(*PLACE, "on").distinct()
    stock = join_null_safe(opening.unionByName(changes.select(*opening.columns)), wanted, [*PLACE, "on"], "left_semi")
    none = {"own": F.lit(None).cast("date"), "move_line_id": F.lit(None).cast("long")}
    rows = stock.withColumns(none).unionByName(asked).repartition(*PLACE, "on")
    # A day's opening numbers come first, and changes come before dispatches of the same time.
    ordered = rows.sortWithinPartitions(*PLACE, "on", "at", F.col("move_line_id").isNotNull())
    numbers = ordered.select(*PLACE, "on", F.unix_date("day").alias("day"), "change", F.unix_date("own").alias("own"), "move_line_id")
    found = materialize(numbers.mapInArrow(_left_behind, "move_line_id long, older_pallets long, oldest int"))
    found = found.select("move_line_id", "older_pallets", F.date_from_unix_date("oldest").alias("oldest_day"))

    skipped = F.when(F.col("entry_day").isNotNull(), F.coalesce(F.datediff("entry_day", "oldest_day"), F.lit(0)))
    return dispatches.join(found, "move_line_id", "left").select(
        "move_line_id", *KEY, "warehouse_id", "moved_at", "entry_day", F.coalesce("older_pallets", F.lit(0)).alias("older_pallets"), "oldest_day", skipped.cast("int").alias("days_skipped")
    )


def oldest_first_audit(spark: SparkSession, root: str) -> DataFrame:
    """Did the oldest fruit leave first? For every dispatched pallet, the older stock of its product left behind."""
    t = Tables(spark, root)
    return rotation(t.stock_moves, t.articles)
