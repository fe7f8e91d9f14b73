"""Hourly throughput of a stage: sums per clock hour, span, hourly mean and plant-day rate.

Shared by the reception, dumping and packing sections of the production
report. Rows are first summed per group and hour (a partial aggregation
before the shuffle); the two derived measures then work on those sums,
which are few: one window per (day, hour) for the mean across groups, and
one small aggregate per (plant, day) joined back for the rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import floor_hour, minute_part, ratio, whole


def hourly_throughput(
    rows: DataFrame,
    *,
    plant: str,
    day: str,
    keys: Sequence[str],
    ts: str,
    kilos: str,
    boxes: str,
    span_start: str,
    span_end: str,
    null_plant_rate: int | None = None,
    box_rates: bool = False,
) -> DataFrame:
    """One row per (plant, day, *keys, hour) with kilos, boxes, span_minutes, kg_hour and rate_kg.

    kilos and boxes are the group sums rounded to whole numbers. span_minutes
    is the minute part of max(span_end) - min(span_start). kg_hour is the mean
    of the rounded kilos of every group (all plants) in the same day and hour.
    rate_kg is the plant-day's total kilos over its number of distinct active
    hours; for a NULL plant it is ``null_plant_rate``. With ``box_rates``,
    boxes_hour and rate_boxes are added the same way for boxes.
    """
    group = [plant, day, *keys]
    sums = rows.groupBy(*group, floor_hour(ts).alias("hour")).agg(
        F.sum(kilos).alias("_kg"),
        F.sum(boxes).alias("_bx"),
        F.min(span_start).alias("_t0"),
        F.max(span_end).alias("_t1"),
    )
    plant_day = (
        sums.filter(F.col(plant).isNotNull())
        .groupBy(plant, day)
        .agg(F.sum("_kg").alias("_day_kg"), F.sum("_bx").alias("_day_bx"), F.count_distinct("hour").alias("_hours"))
    )
    by_hour = Window.partitionBy(day, "hour")
    out = (
        sums.withColumn("kilos", whole("_kg"))
        .withColumn("boxes", whole("_bx"))
        .withColumn("span_minutes", minute_part("_t0", "_t1"))
        .withColumn("kg_hour", whole(F.avg("kilos").over(by_hour)))
        .join(plant_day, [plant, day], "left")
        .withColumn("rate_kg", whole(ratio("_day_kg", "_hours")))
    )
    extra = []
    if box_rates:
        out = out.withColumn("boxes_hour", whole(F.avg("boxes").over(by_hour))).withColumn(
            "rate_boxes", whole(ratio("_day_bx", "_hours"))
        )
        extra = ["boxes_hour", "rate_boxes"]
    if null_plant_rate is not None:
        for c in ["rate_kg", *extra[1:]]:
            out = out.withColumn(c, F.when(F.col(plant).isNull(), F.lit(null_plant_rate).cast("decimal(18,0)")).otherwise(F.col(c)))
    return out.select(*group, "hour", "kilos", "boxes", "span_minutes", "kg_hour", "rate_kg", *extra)
