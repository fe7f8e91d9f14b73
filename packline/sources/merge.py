"""Keeping a keyed table current by merging daily arrivals (upserts).

The table is stored in parts, ranges of its integer key. Each merge writes a
folder ``<table_dir>/run=<number>.<yyyy-mm-dd>.<id>`` that holds, in full, only
the parts it touched; the current table is the newest copy of every part.
Nothing stored is ever overwritten or removed, a merge that broke off leaves no
trace in the table, and parts without arrivals are neither read nor written.
Since ids grow with time, the arrivals of a day touch few parts.

A run is named after the latest arrival day merged so far, from which a caller
can resume; every delivered row is merged, whatever its day, so the second part
of a day and late days count, and a repeated delivery changes nothing. Each
stored row keeps its arrival day and the number of the run that delivered it,
which decide between rows that the caller's order columns leave equal.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.operators import latest_per_key

# The stored columns that hold each row's arrival day and the run it came with.
ARRIVED, DELIVERY = "_arrived_on", "_delivery"
# Ids per part of a merged table.
PART_IDS = 10_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _folders(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    """(name after the prefix, path) of the sub-folders whose name starts with ``prefix``, sorted."""
    fs, root = _fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return sorted((p.getName()[len(prefix):], p.toString()) for p in found if p.getName().startswith(prefix))


def finished_runs(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    """(name, folder) of every completely written ``run=`` folder, oldest first."""
    fs, _ = _fs(spark, table_dir)
    return [(name, path) for name, path in _folders(spark, table_dir, "run=") if fs.exists(_fs(spark, f"{path}/_SUCCESS")[1])]


def _current_parts(spark: SparkSession, runs: Iterable[tuple[str, str]]) -> dict[int, str]:
    """The folder with the newest copy of each part."""
    return {int(part): path for _, run in runs for part, path in _folders(spark, run, "part=")}


def last_merged_day(spark: SparkSession, table_dir: str) -> dt.date | None:
    runs = finished_runs(spark, table_dir)
    return max((dt.date.fromisoformat(name.split(".")[1]) for name, _ in runs), default=None)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    parts = _current_parts(spark, finished_runs(spark, table_dir))
    return spark.read.parquet(*parts.values()).drop(ARRIVED, DELIVERY) if parts else None


def merge_arrivals(
    spark: SparkSession,
    arrivals: DataFrame,
    table_dir: str,
    key: Sequence[str],
    day_col: str,
    order: Sequence[str] = (),
    through: dt.date | None = None,
    part_ids: int = PART_IDS,
) -> DataFrame:
    """Upserts all ``arrivals`` (up to the day ``through``) and returns the table.

    ``arrivals`` holds every arriving row with its arrival day in ``day_col``;
    the first column of ``key`` is an integer id. Within the merge, a row
    replaces the stored row of its key when it is larger in ``order`` (for
    example a later ``logged_at``), or equal there and arrived on a later day,
    or on the same day with a later delivery; with no ``order`` the latest
    arrival wins. ``last_merged_day`` tells from which day on a caller has to
    deliver again after a restart. ``part_ids`` must stay the same for a table.
    """
    columns = [c for c in arrivals.columns if c != day_col]
    runs = finished_runs(spark, table_dir)
    stored = _current_parts(spark, runs)
    pending = arrivals if through is None else arrivals.filter(F.col(day_col) <= F.lit(through))
    part = F.coalesce(F.floor(F.col(key[0]) / part_ids), F.lit(-1)).cast("bigint")
    touched = pending.groupBy(part.alias("part")).agg(F.max(F.col(day_col).cast("date")).alias("day")).collect()
    if not touched:
        return current_table(spark, table_dir) if stored else spark.createDataFrame([], arrivals.select(*columns).schema)
    both = pending.select(*columns, F.col(day_col).cast("date").alias(ARRIVED), F.lit(len(runs)).alias(DELIVERY))
    before = [stored[row["part"]] for row in touched if row["part"] in stored]
    if before:
        both = spark.read.parquet(*before).select(*columns, ARRIVED, DELIVERY).unionByName(both)
    rest = [c for c in columns if c not in key and c not in order]
    merged = latest_per_key(both, list(key), [*order, ARRIVED, DELIVERY, *rest]).select(*columns, ARRIVED, DELIVERY, part.alias("part"))
    days = [*(row["day"] for row in touched), last_merged_day(spark, table_dir)]
    newest = max(day for day in days if day is not None)
    target = f"{table_dir.rstrip('/')}/run={len(runs):06d}.{newest.isoformat()}.{uuid.uuid4().hex[:12]}"
    merged.hint("rebalance", "part").write.partitionBy("part").parquet(target)
    return current_table(spark, table_dir)


def merge_stock_move_days(
    spark: SparkSession, arrivals: DataFrame, table_dir: str, day_col: str = "arrival_day", through: dt.date | None = None
) -> DataFrame:
    """Merges daily arrivals of movement lines into the movement table, keyed by line id.

    A re-sent line replaces the stored copy when its ``logged_at`` is later
    or equal, so the table holds, per line id, the copy logged last.
    """
    return merge_arrivals(spark, arrivals, table_dir, ["move_line_id"], day_col, order=["logged_at"], through=through)


def merge_reservation_days(
    spark: SparkSession, arrivals: DataFrame, table_dir: str, day_col: str = "arrival_day", through: dt.date | None = None
) -> DataFrame:
    """Merges daily reservation changes into the reservation table, keyed by reservation id.

    A change that arrives later replaces the stored row, also on the same day:
    a reservation is made, corrected, and gets its shipment on a later day.
    """
    return merge_arrivals(spark, arrivals, table_dir, ["reservation_id"], day_col, through=through)
