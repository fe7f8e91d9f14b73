"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import packline
from packline.session import materialize

# Functions of this package travel to the executors with their code, so the
# package needs to be installed on the machine that starts the job only.
cloudpickle.register_pickle_by_value(packline)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


class Shared:
    """A value that every task can read; its size must be bounded by the caller."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> object:
        return cloudpickle.loads(self._sent.value)


def map_batches(df: DataFrame, task: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Applies ``task`` to each Arrow batch of ``df``; it gives zero or more batches of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                if batch.num_rows:
                    yield from task(batch)

    return df.mapInArrow(run, schema)


def map_column(column: Column | str, task: Callable[[pa.Array], pa.Array], kind: str) -> Column:
    """A new column of type ``kind`` from one other, batch by batch.

    Only that column goes to Python and only the new one comes back; the rest
    of each row stays where it is.
    """

    def run(values: pa.Array) -> pa.Array:
        return task(values)

    return F.arrow_udf(run, kind).asNondeterministic()(column)


__all__ = ["Shared", "map_batches", "map_column", "materialize", "read"]
