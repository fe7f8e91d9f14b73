"""Loading and validating raw packhouse exports.

Each raw table is read with its declared schema (a file whose columns or
types differ is rejected before any row is read), exact repeats are
collapsed, and rows without a key are set aside with a reason. Clean tables
are written as Parquet; the movement ledger is partitioned by day, so a reader
that filters on ``move_day`` skips whole folders.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packline.config import VALID_DOC_TYPES
from packline.operators import latest_per_key
from packline.session import materialize, new_job_dir
from packline.sources.tables import TABLES, read_table, table_path

COUNT_SCHEMA = "table_name string, rows_read bigint, rows_repeated bigint, rows_quarantined bigint, rows_written bigint"


class SchemaMismatch(ValueError):
    """A raw file does not have the declared columns and types."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compares the file's own schema with the declared one, ignoring nullability."""
    found = spark.read.parquet(table_path(root, name)).schema
    declared = TABLES[name]

    def shape(s: T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in s.fields]

    if shape(found) != shape(declared):
        raise SchemaMismatch(f"{name}: file has {shape(found)}, declared {shape(declared)}")


def by_day(moves: DataFrame) -> DataFrame:
    """Movement lines with their day, range-partitioned on the movement time before a day-partitioned write.

    Each task then holds a contiguous stretch of time and writes into one or
    two day folders, instead of every task writing a small file into every
    day; a busy day is still split over several tasks by the range sampling.
    """
    return moves.repartitionByRange("moved_at").withColumn("move_day", F.to_date("moved_at"))


def load_table(spark: SparkSession, root: str, name: str, out_dir: str) -> tuple:
    """Writes the clean and quarantined rows of one table and returns its counts."""
    check_schema(spark, root, name)
    df = read_table(spark, root, name)
    cols = df.columns
    key = cols[0]
    grouped = materialize(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    clean = grouped.filter(F.col(key).isNotNull()).select(*cols)
    writer = clean.write.mode("errorifexists")
    if name == "stock_moves":
        writer = by_day(clean).write.mode("errorifexists").partitionBy("move_day")
    writer.parquet(table_path(os.path.join(out_dir, "clean"), name))
    quarantined = grouped.filter(F.col(key).isNull()).select(
        *cols, F.lit(f"missing_{key}").alias("reason"), "_copies"
    )
    quarantined.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine", name))
    c = grouped.agg(
        F.sum("_copies").alias("read"),
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("quarantined"),
    ).first()
    read, repeated, quarantined_n = int(c["read"] or 0), int(c["repeated"] or 0), int(c["quarantined"] or 0)
    return (name, read, repeated, quarantined_n, read - repeated - quarantined_n)


def load_packhouse_tables(spark: SparkSession, root: str, out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Reads the twelve raw tables with declared schemas and writes clean and quarantined copies.

    The clean tables go to ``out_dir``/clean/<table>.parquet, so that folder
    can be given to every job as its tables folder. The tables are independent, so up to ``parallel`` of them are loaded at
    once as concurrent Spark jobs. Returns one row of counts per table (also
    written under ``out_dir``/counts).
    """
    out_dir = out_dir or new_job_dir(spark, "load_packhouse_tables")
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(lambda name: load_table(spark, root, name, out_dir), TABLES))
    result = spark.createDataFrame(counts, COUNT_SCHEMA)
    result.write.mode("errorifexists").parquet(os.path.join(out_dir, "counts"))
    return spark.read.parquet(os.path.join(out_dir, "counts"))


def _load_counts_sql(name: str) -> str:
    key = TABLES[name].fieldNames()[0]
    return (
        f"SELECT '{name}' AS table_name, n AS rows_read, n - d AS rows_repeated, q AS rows_quarantined, d - q AS rows_written\n"
        f"FROM (SELECT (SELECT count(*) FROM {name}) AS n,\n"
        f"             (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS d,\n"
        f"             (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {key} IS NULL)) AS q)"
    )


# The load counts per table in plain SQL: rows, exact repeats, distinct rows
# without a first-column value, and distinct rows written.
LOAD_PACKHOUSE_TABLES_SQL = "\nUNION ALL\n".join(_load_counts_sql(name) for name in TABLES)


def invalid_reason():
    """Reason code of the first rule a movement line breaks, NULL when it is valid."""
    reason = None
    rules = [(F.col(c).isNull(), f"missing_{c}") for c in ("move_line_id", "batch_id", "article_id", "moved_at", "quantity")]
    rules += [
        (~F.col("direction").isin(0, 1) | F.col("direction").isNull(), "bad_direction"),
        (~F.col("doc_type").isin(*VALID_DOC_TYPES) | F.col("doc_type").isNull(), "bad_doc_type"),
        (F.col("quantity") < 0, "negative_quantity"),
    ]
    for cond, code in rules:
        reason = (F.when if reason is None else reason.when)(cond, F.lit(code))
    return reason


def validate_moves(stock_moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits movement lines into clean lines (one per line id) and quarantined lines with a reason.

    Exact repeats collapse; among valid rows that share a line id but
    differ, the latest logged_at wins, then the largest quantity, then the
    remaining columns, so the choice does not depend on input order.
    """
    grouped = distinct_with_reason(stock_moves)
    return clean_lines(grouped, stock_moves.columns), grouped.filter(F.col("reason").isNotNull())


def distinct_with_reason(stock_moves: DataFrame) -> DataFrame:
    """Each distinct raw row once, with how many copies it had and the rule it breaks (NULL when valid)."""
    cols = stock_moves.columns
    return stock_moves.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).withColumn("reason", invalid_reason())


def clean_lines(grouped: DataFrame, cols) -> DataFrame:
    valid = grouped.filter(F.col("reason").isNull()).select(*cols)
    order = ["logged_at", "quantity", *[c for c in cols if c not in ("move_line_id", "logged_at", "quantity")]]
    return latest_per_key(valid, ["move_line_id"], order).select(*cols)


def clean_stock_moves(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validates raw movement lines and publishes a clean movement table, day-partitioned.

    The raw table is read once: its distinct rows, with their number of
    copies and reason, are written once to the shared folder, and the quarantine, the
    clean table and the counts (lines read, repeated, invalid, superseded
    and written, under ``out_dir``/counts) are all derived from them.
    """
    out_dir = out_dir or new_job_dir(spark, "clean_stock_moves")
    raw = read_table(spark, root, "stock_moves")
    grouped = materialize(distinct_with_reason(raw))
    grouped.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    clean_path = os.path.join(out_dir, "stock_moves")
    clean = clean_lines(grouped, raw.columns)
    by_day(clean).write.mode("errorifexists").partitionBy("move_day").parquet(clean_path)
    valid = F.col("reason").isNull()
    c = grouped.agg(
        F.sum("copies").alias("read"),
        F.sum(F.when(valid, F.col("copies") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(~valid, F.col("copies")).otherwise(0)).alias("invalid"),
        F.count(F.when(valid, 1)).alias("distinct_valid"),
        F.count_distinct(F.when(valid, F.col("move_line_id"))).alias("written"),
    ).first()
    counts = [("read", c["read"]), ("repeated", c["repeated"]), ("invalid", c["invalid"]),
              ("superseded", c["distinct_valid"] - c["written"]), ("written", c["written"])]
    spark.createDataFrame([(k, int(v or 0)) for k, v in counts], "count_name string, lines bigint").write.mode(
        "errorifexists"
    ).parquet(os.path.join(out_dir, "counts"))
    return spark.read.parquet(clean_path).select(*raw.columns)


# The clean movement table in plain SQL: valid lines, each distinct row once,
# the copy logged last (then the largest quantity) per line id.
CLEAN_STOCK_MOVES_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM stock_moves
  WHERE move_line_id IS NOT NULL AND batch_id IS NOT NULL AND article_id IS NOT NULL
    AND moved_at IS NOT NULL AND quantity IS NOT NULL
    AND direction IN (0, 1) AND doc_type IN (0, 2, 5, 9, 17) AND quantity >= 0
)
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY move_line_id ORDER BY logged_at DESC, quantity DESC) = 1
"""
