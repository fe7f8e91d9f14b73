"""Shards that all hold the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; a row's place
in its source, as a fraction, orders all sources together. Any stretch of that
order holds every source in proportion, so cutting it into equal parts gives
shards whose mixtures match to within a row of each source and cut.

No source is ranked in one task. Rows are dealt into small buckets by their
hash (then by their fraction), ranked inside the bucket, and shifted by the
number of rows in the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packline.llm.frames import read

SHARDS = 16
SEED = 17
# Rows that one bucket holds on average.
BUCKET_ROWS = 512


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the place of each row in its ``group`` from 0, and ``name``_of, the group's size.

    ``bucket`` must not fall as ``order`` rises.
    """
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("held").over(earlier), F.lit(0))
    shifts = counts.select(*group, "bucket", shift.alias("shift"), F.sum("held").over(Window.partitionBy(*group)).alias(f"{name}_of"))
    place = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order)) - 1
    return rows.withColumn("place_in", place).join(shifts, [*group, "bucket"]).withColumn(name, F.col("shift") + F.col("place_in")).drop("bucket", "shift", "place_in")


def interleaved(documents: DataFrame, shards: int = SHARDS, seed: int = SEED, key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Deals documents into ``shards`` whose row counts differ by one at most.

    Returns all columns with ``shard`` (from 0) and ``slot``, the place in the
    shard from 0 without gaps; columns of these names are replaced. The rows'
    order depends on the ``key`` columns and the seed alone; rows of one key
    are taken as alike. A null ``source`` is a source of its own. An empty
    table gives an empty one.
    """
    total = documents.count()
    buckets = max(1, total // BUCKET_ROWS)
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    rows = documents.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of"),
        F.xxhash64(F.lit(seed), *key).alias("mark"),
    )
    # Hashes run from -2^63 to 2^63; buckets cut that range evenly.
    ranked = _ranked(rows, ["of"], F.floor((F.col("mark") / 2.0**64 + 0.5) * buckets), ["mark"], "place")
    ranked = ranked.withColumn("fraction", (F.col("place") + 0.5) / F.col("place_of"))
    # Every stretch of fractions holds its share of each source, so these buckets are even, too.
    ranked = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("fraction") * buckets), ["fraction", "mark", "of"], "rank")
    shard = F.expr(f"rank * {shards} div rank_of")
    first = F.expr(f"(shard * rank_of + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first).select("row.*", F.col("shard").cast("int"), "slot")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards of equal row counts and mixture, with each text's size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = interleaved(rows, key=("doc_id", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
