"""Dimensions and lookups shared by the jobs.

The four reference tables (families, articles, locations, plots) are
bounded by the packhouse's catalogue, not by the volume of operations, so
they are broadcast to every join; all operational tables are joined by key
and left to adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.config import ATTR_GUIDE_NO, ATTR_HARVEST_DATE, SEASON_NAME_CROPS
from packline.functions import contains_ci, parse_harvest_date, text_after


# Largest estimated size of a reference table that is broadcast to every join.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Total size of the relations a DataFrame reads (no job is run); None when unavailable.

    A reference frame is a key lookup built from catalogue tables (filters,
    projections, key joins among them), so its size is bounded by what it
    reads; the optimizer's own estimate of a join without column statistics
    multiplies its inputs and would be useless here. A relation of unknown
    size (such as a checkpointed frame) counts as too large.
    """
    try:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except Exception:
        return None


def dim(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Marks a reference (catalogue) frame for broadcast when what it reads is within ``limit`` bytes.

    Catalogue tables are bounded by the packhouse's catalogue, not by the
    volume of operations; the check keeps a catalogue that is larger than
    expected from being copied to every task. Beyond the limit the join is
    left to the planner and adaptive execution (a shuffle join, or a
    broadcast chosen from runtime sizes).
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df


def ntz_midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal, whatever the session and process time zones."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def period(col: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """Whole days from ``start`` to ``end`` inclusive on a timestamp; a NULL bound is open."""
    col = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ntz_midnight(start))
    if end is not None:
        cond = cond & (col < ntz_midnight(end + dt.timedelta(days=1)))
    return cond


def built_for_days(col: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """A filter on build time that keeps every row whose process day can fall in [start, end].

    The process day is the build date or the day before, so the build date
    lies in [start, end + 1]. Unlike a filter on the computed process day,
    this one reaches the Parquet scan and skips row groups by their time
    statistics; the exact process-day filter is applied after it.
    """
    return period(col, start, None if end is None else end + dt.timedelta(days=1))


def date_period(col: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive range on a date column; a NULL bound is open."""
    col = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond


def at_midnight(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col == F.date_trunc("day", col).cast("timestamp_ntz")


def warehouses(locations: DataFrame) -> DataFrame:
    """One row per warehouse with its code and name (all its locations agree)."""
    return locations.groupBy("warehouse_id").agg(
        F.min("warehouse_code").alias("warehouse_code"), F.min("warehouse_name").alias("warehouse_name")
    )


def family_ancestors(families: DataFrame) -> DataFrame:
    """family_id with the codes of its parent, grandparent and great-grandparent."""
    f = dim(families)
    p1 = f.select(F.col("family_id").alias("_f1"), F.col("parent_id").alias("_p1"), F.col("code").alias("parent_code"))
    p2 = f.select(F.col("family_id").alias("_f2"), F.col("parent_id").alias("_p2"), F.col("code").alias("grandparent_code"))
    p3 = f.select(F.col("family_id").alias("_f3"), F.col("code").alias("great_grandparent_code"))
    return (
        families.select("family_id", "parent_id", "code", "name")
        .join(p1, F.col("parent_id") == F.col("_f1"), "left")
        .join(p2, F.col("_p1") == F.col("_f2"), "left")
        .join(p3, F.col("_p2") == F.col("_f3"), "left")
        .select("family_id", "code", "name", "parent_code", "grandparent_code", "great_grandparent_code")
    )


def article_crops(articles: DataFrame, families: DataFrame) -> DataFrame:
    """article_id with its crop: the code of the grandparent of its family (NULL if none)."""
    anc = family_ancestors(families).select("family_id", F.col("grandparent_code").alias("crop_code"))
    return articles.select("article_id", "family_id").join(dim(anc), "family_id", "left").select("article_id", "crop_code")


def crop_articles(articles: DataFrame, families: DataFrame, crop: str) -> DataFrame:
    """article_id of the articles of one crop."""
    return article_crops(articles, families).filter(F.col("crop_code") == F.lit(crop)).select("article_id")


def season_crops(seasons: DataFrame, name_col: str = "name") -> DataFrame:
    """Adds ``crop_code`` to a season list from the first crop word found in the season name (NULL if none)."""
    expr = None
    for word, code in SEASON_NAME_CROPS:
        expr = (F.when if expr is None else expr.when)(contains_ci(name_col, word), F.lit(code))
    return seasons.withColumn("crop_code", expr)


def _largest_value(attr_id: int) -> Column:
    """The largest text that the batch's attribute list holds for one attribute."""
    return F.array_max(F.transform(F.filter("attrs", lambda a: a["attr_id"] == attr_id), lambda a: a["value"]))


def batch_attributes_of(batches: DataFrame) -> DataFrame:
    """Harvest date and guide number per batch from its attribute list.

    One row per batch with at least one harvest-date or guide attribute; the
    largest text wins when an attribute is repeated. A batch has one row, so
    its list is read in place and nothing is shuffled.
    """
    return (
        batches.filter(F.exists("attrs", lambda a: a["attr_id"].isin(ATTR_HARVEST_DATE, ATTR_GUIDE_NO)))
        .select("batch_id", _largest_value(ATTR_HARVEST_DATE).alias("harvest_date_text"), _largest_value(ATTR_GUIDE_NO).alias("guide_no"))
        .select(
            "batch_id",
            "harvest_date_text",
            parse_harvest_date("harvest_date_text").alias("harvest_date"),
            "guide_no",
            text_after("guide_no", "-").alias("guide_suffix"),
        )
    )
