"""Three streaming jobs: tipped kilos per plant and hour, running pallet stock, and receptions per plant and day.

Each has a function that turns a streaming DataFrame of the raw table into
the running aggregate (usable on any streaming source), a ``start_*``
function that runs it from a folder of Parquet files into an update log,
and a ``read_*`` function that returns the current result from the log.

Repeats are removed with ``dropDuplicates`` on the line id across the whole
stream, so the state holds every id seen; that state is spread over the
shuffle partitions and kept in RocksDB on disk, not in executor memory.
No watermark is set, because late rows must still change their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from packline.config import DIRECTION_IN, DIRECTION_OUT, LINE_PLANT_ORDER, WAREHOUSE_PLANT_ORDER
from packline.functions import floor_hour, plant_of
from packline.plans.common import dim, warehouses
from packline.sources.tables import TABLES
from packline.streaming.sink import batch_writer, compact_log, read_log

# RocksDB keeps the state on local disk instead of executor memory. A
# micro-batch uploads its changes only, not whole state files, and writes rows
# without first looking them up to count the state's rows.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DUMP_KEYS = ["plant", "hour"]
DUMP_SCHEMA = "plant string, hour timestamp_ntz, kilos decimal(23,3), entries bigint, boxes bigint"
STOCK_KEYS = ["pallet_id", "batch_id", "article_id"]
STOCK_SCHEMA = "pallet_id bigint, batch_id bigint, article_id bigint, balance decimal(23,3), last_moved_at timestamp_ntz"
RECEPTION_KEYS = ["plant", "day", "pallet_id"]
RECEPTION_SCHEMA = (
    "plant string, day date, pallet_id bigint, net_kg decimal(22,3), boxes bigint, lines bigint, "
    "first_at timestamp_ntz, last_at timestamp_ntz"
)


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream with the declared schema, oldest files first."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def dump_hourly(dump_queue: DataFrame) -> DataFrame:
    """Kilos, distinct entries and boxes tipped per plant and clock hour; each queue id once."""
    started = dump_queue.filter(F.col("started_at").isNotNull()).dropDuplicates(["queue_id"])
    return started.groupBy(
        plant_of("line_code", LINE_PLANT_ORDER).alias("plant"), floor_hour("started_at").alias("hour")
    ).agg(
        F.sum("quantity").cast("decimal(23,3)").alias("kilos"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("boxes").cast("bigint").alias("boxes"),
    )


def stock_on_hand(stock_moves: DataFrame) -> DataFrame:
    """Running balance and last movement time per pallet, batch and article; each line id once."""
    lines = stock_moves.filter(F.col("pallet_id").isNotNull()).dropDuplicates(["move_line_id"])
    signed = (
        F.when(F.col("direction") == DIRECTION_IN, F.col("quantity"))
        .when(F.col("direction") == DIRECTION_OUT, -F.col("quantity"))
        .otherwise(F.lit(0))
    )
    return lines.groupBy(*STOCK_KEYS).agg(
        F.sum(signed).cast("decimal(23,3)").alias("balance"), F.max("moved_at").alias("last_moved_at")
    )


def reception_pallets(receptions: DataFrame, locations: DataFrame) -> DataFrame:
    """Fruit received per plant, day and pallet; each reception line once.

    The plant comes from the warehouse name, through a broadcast of the
    (static, small) warehouse list. Each pallet has a state row of its own,
    so no row grows with a day's receptions; ``read_reception_plant_day`` adds
    the pallets up.
    """
    plants = dim(
        warehouses(locations).select("warehouse_id", plant_of("warehouse_name", WAREHOUSE_PLANT_ORDER).alias("plant"))
    )
    lines = receptions.dropDuplicates(["reception_line_id"]).join(plants, "warehouse_id", "left")
    return lines.groupBy("plant", F.to_date("doc_date").alias("day"), "pallet_id").agg(
        F.sum("net_kg").cast("decimal(22,3)").alias("net_kg"),
        F.sum("boxes").cast("bigint").alias("boxes"),
        F.count(F.lit(1)).alias("lines"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def _start(updates: DataFrame, checkpoint_dir: str, log_dir: str, name: str, available_now: bool) -> StreamingQuery:
    spark = updates.sparkSession
    # What the session already sets is left as it is.
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    writer = (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(log_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_dump_hourly(spark, source_dir, checkpoint_dir, log_dir, files_per_batch=None, available_now=True) -> StreamingQuery:
    """Runs the tipped-kilos stream over the dump queue files in ``source_dir``."""
    updates = dump_hourly(read_stream(spark, source_dir, "dump_queue", files_per_batch))
    return _start(updates, checkpoint_dir, log_dir, "dump_hourly", available_now)


def start_stock_on_hand(spark, source_dir, checkpoint_dir, log_dir, files_per_batch=None, available_now=True) -> StreamingQuery:
    """Runs the running-stock stream over the movement line files in ``source_dir``."""
    updates = stock_on_hand(read_stream(spark, source_dir, "stock_moves", files_per_batch))
    return _start(updates, checkpoint_dir, log_dir, "stock_on_hand", available_now)


def start_reception_plant_day(spark, source_dir, locations: DataFrame, checkpoint_dir, log_dir, files_per_batch=None, available_now=True) -> StreamingQuery:
    """Runs the receptions stream over the reception line files in ``source_dir``."""
    updates = reception_pallets(read_stream(spark, source_dir, "receptions", files_per_batch), locations)
    return _start(updates, checkpoint_dir, log_dir, "reception_plant_day", available_now)


def read_dump_hourly(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_log(spark, log_dir, DUMP_KEYS, _schema(spark, DUMP_SCHEMA))


def read_stock_on_hand(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current balances; keys whose balance came back to zero are left out."""
    return read_log(spark, log_dir, STOCK_KEYS, _schema(spark, STOCK_SCHEMA)).filter(F.col("balance") != 0)


def read_reception_plant_day(spark: SparkSession, log_dir: str) -> DataFrame:
    """Fruit received per plant and day, with the number of pallets."""
    pallets = read_log(spark, log_dir, RECEPTION_KEYS, _schema(spark, RECEPTION_SCHEMA))
    return pallets.groupBy("plant", "day").agg(
        F.sum("net_kg").cast("decimal(22,3)").alias("net_kg"),
        F.sum("boxes").alias("boxes"),
        F.sum("lines").alias("lines"),
        F.count("pallet_id").alias("pallets"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def compact_dump_hourly(spark: SparkSession, log_dir: str) -> int | None:
    return compact_log(spark, log_dir, DUMP_KEYS, _schema(spark, DUMP_SCHEMA))


def compact_stock_on_hand(spark: SparkSession, log_dir: str) -> int | None:
    return compact_log(spark, log_dir, STOCK_KEYS, _schema(spark, STOCK_SCHEMA))


def compact_reception_plant_day(spark: SparkSession, log_dir: str) -> int | None:
    return compact_log(spark, log_dir, RECEPTION_KEYS, _schema(spark, RECEPTION_SCHEMA))
