"""Loading plans: reserved pallets dealt into containers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.config import PALLETS_PER_CONTAINER, RESERVATION_SALE
from packline.functions import ratio
from packline.operators import first_per_key
from packline.operators.rows import join_null_safe
from packline.plans.sales import attributes_of_orders
from packline.session import materialize
from packline.sources import Tables

# Pallets or whole orders that one task packs together.
UNITS_PER_TASK = 20_000
# Loads are sums of fractions, so a full container may differ from its limit by this much.
ROUNDING = 1e-9

SHARED = ["port", "ship_day"]


def pallet_loads(reservations: DataFrame, order_lines: DataFrame, pallet_items: DataFrame) -> DataFrame:
    """Pallets reserved and not shipped, with their order, port, ship day and load in pallet equivalents.

    The order is that of the pallet's first reservation. The load sums boxes
    over boxes per pallet of the reserved items, and is 1 when one of them
    does not tell.
    """
    lines = order_lines.select("order_line_id", "order_id", "boxes_per_pallet")
    open_sales = reservations.filter((F.col("kind") == RESERVATION_SALE) & F.col("shipment_no").isNull()).join(lines, "order_line_id")
    orders = first_per_key(open_sales.select("pallet_id", "reservation_id", "order_id"), ["pallet_id"], ["reservation_id"]).drop("reservation_id")
    items = first_per_key(open_sales.select("pallet_id", "item_id", "order_line_id", "boxes_per_pallet"), ["pallet_id", "item_id"], ["order_line_id"])
    part = ratio(F.col("boxes").cast("double"), F.col("boxes_per_pallet").cast("double"))
    loads = items.join(pallet_items.select("item_id", "boxes"), "item_id", "left").groupBy("pallet_id").agg(
        F.when(F.count(part) == F.count(F.lit(1)), F.sum(part)).otherwise(F.lit(1.0)).alias("load")
    )
    days = order_lines.groupBy("order_id").agg(F.to_date(F.min("ship_date")).alias("ship_day"))
    ports = attributes_of_orders(order_lines).select("order_id", F.upper(F.trim("port")).alias("port"))
    return orders.join(loads, "pallet_id").join(ports, "order_id").join(days, "order_id").select("pallet_id", "order_id", *SHARED, "load")


def first_fit(loads: np.ndarray, capacity: float) -> np.ndarray:
    """Container of each load, from 0: largest first, into the first container with room for it.

    This needs at most 11/9 of the fewest possible containers, plus one. A
    load above the capacity gets a container of its own.
    """
    room = np.full(len(loads), capacity + ROUNDING)
    places = np.empty(len(loads), dtype="int32")
    used = 0
    for i in np.argsort(-loads, kind="stable"):
        fits = room[:used] >= loads[i]
        places[i] = place = int(fits.argmax()) if fits.any() else used
        used = max(used, place + 1)
        room[place] = max(room[place] - loads[i], 0) if loads[i] <= capacity + ROUNDING else -1
    return places


def containers(pallets: DataFrame, capacity: int = PALLETS_PER_CONTAINER, units_per_task: int = UNITS_PER_TASK) -> DataFrame:
    """Adds ``container``, numbered from 1 within a port and ship day, to pallets with their loads.

    An order that fits into one container stays together; larger orders are
    dealt pallet by pallet. A port and day with more units than one task
    should hold is split at random into parts with thousands of units each,
    which fill their containers as well as the whole would.
    """
    whole = pallets.groupBy("order_id").agg((F.sum("load") <= capacity + ROUNDING).alias("together"))
    marked = materialize(
        pallets.join(whole, "order_id").withColumn("unit", F.struct("order_id", F.when(~F.col("together"), F.col("pallet_id")).alias("pallet_id")))
    )
    units = marked.groupBy(*SHARED, "unit").agg(F.sum("load").alias("load"))
    parts = marked.groupBy(*SHARED).agg(F.ceil(F.approx_count_distinct("unit") / units_per_task).alias("parts"))
    dealt = join_null_safe(units, parts, SHARED).withColumn("part", F.pmod(F.xxhash64("unit"), "parts").cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order_id", "pallet_id"])
        return group.assign(place=first_fit(group["load"].to_numpy(), capacity))

    columns = [*SHARED, "part", F.col("unit.order_id").alias("order_id"), F.col("unit.pallet_id").alias("pallet_id"), "load"]
    flat = dealt.select(*columns)
    packed = materialize(flat.groupBy(*SHARED, "part").applyInPandas(pack, flat.withColumn("place", F.lit(0)).schema))
    before = Window.partitionBy(*SHARED).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = packed.groupBy(*SHARED, "part").agg((F.max("place") + 1).alias("used")).withColumn("offset", F.coalesce(F.sum("used").over(before), F.lit(0)))
    places = join_null_safe(packed, offsets, [*SHARED, "part"]).select(
        F.struct("order_id", "pallet_id").alias("unit"), (F.col("offset") + F.col("place") + 1).cast("int").alias("container")
    )
    return marked.join(places, "unit").select("pallet_id", "order_id", *SHARED, "load", "container")


def container_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which reserved pallets go into which container, per port and ship day, with whole pallets and few containers."""
    t = Tables(spark, root)
    return containers(pallet_loads(t.reservations, t.order_lines, t.pallet_items))
