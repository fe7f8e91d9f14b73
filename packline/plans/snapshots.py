"""Weekly snapshots of pallet stock, and the stock of any moment from them.

The snapshots are a table partitioned by day. Each run writes a folder of its
own, named after the first day it renews, and replaces what earlier runs say
of that day and all later ones; nothing stored is overwritten or removed. A
movement that is recorded late therefore renews only the snapshots from its
day on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.plans.common import ntz_midnight
from packline.plans.ledger import KEY, distinct_lines, signed
from packline.session import new_job_dir
from packline.sources import Tables
from packline.sources.merge import finished_runs

WEEK = dt.timedelta(days=7)
PLACE = ["warehouse_id", "location_id"]


def week_end(day: dt.date) -> dt.date:
    """The first Sunday on or after ``day``."""
    return day + dt.timedelta(days=6 - day.weekday())


def _changes(stock_moves: DataFrame, day) -> DataFrame:
    """Per key and ``day``, what its lines add to the balance, and the place of the latest one."""
    lines = distinct_lines(stock_moves.filter(F.col("pallet_id").isNotNull()))
    return lines.groupBy(*KEY, day.alias("snapshot_day")).agg(
        F.sum(signed()).alias("change"), F.max_by(F.struct(*PLACE), F.struct("moved_at", "move_line_id")).alias("place")
    )


def weekly_balances(stock_moves: DataFrame, last: dt.date, opening: DataFrame | None = None) -> DataFrame:
    """The balance of each (pallet, batch, article) at the end of every Sunday up to ``last``, where it isn't zero.

    Lines are summed per key and week before the running sum, and a balance
    that doesn't change is repeated up to the week of the key's next line.
    ``opening`` holds the balances of an earlier Sunday; the lines then are
    those after it. Negative balances (goods that left before their arrival
    was recorded) are kept, since later weeks build on them.
    """
    day = F.to_date("moved_at")
    changes = _changes(stock_moves, F.next_day(F.date_sub(day, 1), "Sunday"))
    if opening is not None:
        changes = changes.unionByName(opening.select(*KEY, "snapshot_day", F.col("on_hand").alias("change"), F.struct(*PLACE).alias("place")))
    weeks = Window.partitionBy(*KEY).orderBy("snapshot_day")
    until = F.coalesce(F.date_sub(F.lead("snapshot_day").over(weeks), WEEK.days), F.lit(last))
    return (
        changes.withColumn("on_hand", F.sum("change").over(weeks.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(23,3)"))
        .withColumn("until", until)
        .filter("on_hand != 0")
        .select(F.explode(F.sequence("snapshot_day", "until", F.expr("interval 7 days"))).alias("snapshot_day"), *KEY, "on_hand", "place.*")
    )


def _runs(spark: SparkSession, table_dir: str) -> list[tuple[dt.date, str]]:
    """(first day it renews, folder) of every finished run, oldest first."""
    return [(dt.date.fromisoformat(name.split(".")[1]), path) for name, path in finished_runs(spark, table_dir)]


def stored_snapshots(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current snapshots: each day as the newest run that renewed it has it."""
    parts, before = [], None
    for first, path in reversed(_runs(spark, table_dir)):
        if before is None or first < before:
            run = spark.read.parquet(path)
            parts.append(run if before is None else run.filter(F.col("snapshot_day") < F.lit(before)))
            before = first
    return reduce(DataFrame.unionByName, parts) if parts else None


def _after(stock_moves: DataFrame, day: dt.date | None) -> DataFrame:
    return stock_moves if day is None else stock_moves.filter(F.col("moved_at") >= ntz_midnight(day + dt.timedelta(days=1)))


def renew_snapshots(stock_moves: DataFrame, table_dir: str, since: dt.date | None = None) -> DataFrame | None:
    """Writes the snapshots from the day ``since`` on, the earliest day of new lines, and returns the whole table.

    ``stock_moves`` is the ledger with the new lines in it; lines before the
    last untouched snapshot are not read. Without ``since``, or without stored
    snapshots, all are written. A run that broke off leaves no trace in the
    table and is made good by running it again.
    """
    spark = stock_moves.sparkSession
    first, last = stock_moves.agg(F.to_date(F.min("moved_at")), F.to_date(F.max("moved_at"))).first()
    stored = stored_snapshots(spark, table_dir)
    if first is None:
        return stored
    opening = None
    if since is not None and stored is not None:
        opening = stored.filter(F.col("snapshot_day") < F.lit(week_end(since))).agg(F.max("snapshot_day")).first()[0]
    balances = weekly_balances(
        _after(stock_moves, opening), week_end(last), None if opening is None else stored.filter(F.col("snapshot_day") == F.lit(opening))
    )
    renewed = week_end(first) if opening is None else opening + WEEK
    target = f"{table_dir.rstrip('/')}/run={len(_runs(spark, table_dir)):06d}.{renewed.isoformat()}.{uuid.uuid4().hex[:12]}"
    new = balances.filter(F.col("snapshot_day") >= F.lit(renewed))
    new.hint("rebalance", "snapshot_day").write.partitionBy("snapshot_day").parquet(target)
    return stored_snapshots(spark, table_dir)


def stock_at(snapshots: DataFrame, stock_moves: DataFrame, moment: dt.datetime) -> DataFrame:
    """Positive stock at ``moment``, lines of that moment included, from the last snapshot before it and the lines since."""
    day = snapshots.filter(F.col("snapshot_day") < F.lit(moment.date())).agg(F.max("snapshot_day")).first()[0]
    lines = _after(stock_moves, day).filter(F.col("moved_at") <= F.lit(moment.isoformat(" ")).cast("timestamp_ntz"))
    parts = _changes(lines, F.lit(moment.date()))
    if day is not None:
        parts = parts.unionByName(
            snapshots.filter(F.col("snapshot_day") == F.lit(day)).select(*KEY, "snapshot_day", F.col("on_hand").alias("change"), F.struct(*PLACE).alias("place"))
        )
    return (
        parts.groupBy(*KEY)
        .agg(F.sum("change").cast("decimal(23,3)").alias("on_hand"), F.max_by("place", "snapshot_day").alias("place"))
        .filter("on_hand > 0")
        .select(*KEY, "on_hand", "place.*")
    )


def pallet_stock_snapshots(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Weekly snapshots of positive pallet stock, written as a table partitioned by day and read back."""
    stored = renew_snapshots(Tables(spark, root).stock_moves, table_dir or new_job_dir(spark, "pallet_stock_snapshots"))
    columns = ["snapshot_day", *KEY, "on_hand", *PLACE]
    if stored is None:
        return spark.createDataFrame([], "snapshot_day date, pallet_id bigint, batch_id bigint, article_id bigint, on_hand decimal(23,3), warehouse_id bigint, location_id bigint")
    return stored.filter("on_hand > 0").select(*columns)
