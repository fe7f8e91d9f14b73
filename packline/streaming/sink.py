"""The update log: where streaming jobs write the groups each micro-batch changed.

A micro-batch writes its rows to ``<log>/batch=<id>/run=<token>``; a batch
replayed after a failure writes a new run folder with the same rows, so
nothing written is ever overwritten or removed. Reading takes one complete
run per batch and, per key, the row of the highest batch.

``compact_log`` writes the current state once to
``<log>/compacted=<id>/run=<token>`` (``<id>`` being the last batch it
covers); reads then start from the newest compaction and only add the
batches after it, so reading does not grow with the stream's history. The
folders a compaction covers can be removed by whoever manages the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.operators import latest_per_key
from packline.sources.merge import _fs


def batch_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends one micro-batch's rows to the update log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{log_dir.rstrip('/')}/batch={batch_id}/run={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(target)

    return write


def _complete(spark: SparkSession, log_dir: str, prefix: str) -> list[tuple[int, str]]:
    """(number, folder) of one complete run per ``<prefix>=<number>`` folder, in number order."""
    fs, root = _fs(spark, log_dir)
    if not fs.exists(root):
        return []
    chosen = []
    for entry in fs.listStatus(root):
        name = entry.getPath().getName()
        if not (entry.isDirectory() and name.startswith(prefix + "=")):
            continue
        runs = sorted(
            r.getPath().toString()
            for r in fs.listStatus(entry.getPath())
            if r.isDirectory() and fs.exists(r.getPath().suffix("/_SUCCESS"))
        )
        if runs:
            chosen.append((int(name[len(prefix) + 1 :]), runs[0]))
    return sorted(chosen)


def complete_runs(spark: SparkSession, log_dir: str) -> list[str]:
    """One complete run folder per batch, in batch order."""
    return [path for _, path in _complete(spark, log_dir, "batch")]


def read_log(spark: SparkSession, log_dir: str, keys: Sequence[str], schema) -> DataFrame:
    """The newest row of every key in the update log (empty with ``schema`` when nothing was written)."""
    compactions = _complete(spark, log_dir, "compacted")
    since, base = compactions[-1] if compactions else (-1, None)
    paths = [path for batch, path in _complete(spark, log_dir, "batch") if batch > since]
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(base).select(*schema.fieldNames(), F.lit(since).cast("int").alias("batch")))
    if paths:
        rows = spark.read.option("basePath", log_dir).parquet(*paths)
        parts.append(rows.select(*schema.fieldNames(), F.col("batch").cast("int")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(rows, list(keys), ["batch"]).select(*schema.fieldNames())


def compact_log(spark: SparkSession, log_dir: str, keys: Sequence[str], schema) -> int | None:
    """Writes the current state of the log as one compacted version; returns the last batch it covers."""
    batches = _complete(spark, log_dir, "batch")
    if not batches:
        return None
    last = batches[-1][0]
    state = read_log(spark, log_dir, keys, schema)
    state.write.mode("errorifexists").parquet(f"{log_dir.rstrip('/')}/compacted={last}/run={uuid.uuid4().hex[:12]}")
    return last
