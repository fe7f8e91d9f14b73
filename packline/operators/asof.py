"""Looking up the version of a value that was in force at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, versions: DataFrame, key: str, event_at: str, version_at: str, order: str, value: str) -> DataFrame:
    """Every event with the ``value`` of its key's newest version at or before it, NULL when there is none.

    Versions of equal time are ordered by ``order``. Events and versions meet
    per key and day, so one key with a large share of the rows is spread over
    its days; the version that a day starts with is found beforehand from one
    row per key and day. No event is paired with more than one version.
    """
    none = F.lit(None)
    version = F.struct(F.col(version_at).alias("at"), F.col(order).alias("order"), F.col(value).alias("value"))
    known = versions.filter(F.col(key).isNotNull() & F.col(version_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(version_at).alias("_at"), version.alias("_version")
    )
    kind = known.schema["_version"].dataType
    asked = events.select(F.col(key).alias("_key"), F.col(event_at).alias("_at"), none.cast(kind).alias("_version"), F.struct(*events.columns).alias("_event"))
    row = asked.schema["_event"].dataType
    both = asked.unionByName(known.withColumn("_event", none.cast(row))).withColumn("_day", F.to_date("_at"))
    earlier_days = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        both.groupBy("_key", "_day")
        .agg(F.max("_version").alias("_last"))
        .select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_version"))
        .filter(F.col("_version").isNotNull())
        .select("_key", none.cast("timestamp_ntz").alias("_at"), "_version", none.cast(row).alias("_event"), "_day")
    )
    # Within a day: the opening version, then versions before events of the same time.
    so_far = (
        Window.partitionBy("_key", "_day")
        .orderBy(F.asc_nulls_first("_at"), F.col("_event").isNotNull(), "_version")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.unionByName(opening)
        .withColumn("_found", F.last("_version", ignorenulls=True).over(so_far))
        .filter(F.col("_event").isNotNull())
        .select("_event.*", F.col("_found.value").alias(value))
    )
