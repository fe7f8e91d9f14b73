"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster it must be set to shared storage; only
a local session gets a fresh temporary folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of the package should run with. Adaptive execution
# re-plans joins and coalesces shuffle partitions at runtime; skew-join
# splitting handles hot keys such as the packaging batch that carries a
# tenth of all movements.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Spark removes the checkpoint files of this session's own materialized
    # frames once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the package's settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("packline")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder (set as the checkpoint folder too); a cluster session
    without it is an error, since executors cannot share a local folder.
    """
    path = _configured_dir(spark)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="packline-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it read back, with its lineage cut.

    Used where one intermediate feeds several parts of a plan (so it is
    computed once) or where a plan would otherwise grow with the data, and
    where a lost executor must not force recomputing everything before it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
