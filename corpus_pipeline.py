"""Prepares a corpus for training: from ``documents`` to balanced shards.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables folder),
works on all that the step before kept, and returns a DataFrame; ``run`` writes
each result as Parquet and reads it again for the next step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm import decontamination, interleave, mixing, near_copies, toxicity
from packline.llm.frames import read
from packline.llm.storage import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the lexicon learnt from ``labels`` scores as toxic."""
    lexicon = toxicity.fit(toxicity.labelled_sample(docs, read(spark, folder, "labels"), "toxic"))
    return docs.filter(toxicity.toxicity_of("text", lexicon) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once."""
    return near_copies.without_near_copies(docs, length=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a passage of ``benchmark``."""
    found = decontamination.benchmark_hits(docs, read(spark, folder, "benchmark"))
    hit = found.filter("contaminated").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    return docs.join(hit, docs["doc_id"].cast("long").eqNullSafe(hit["id"]) & (F.xxhash64(docs["text"]) == hit["text_hash"]), "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents so that the languages reach their target shares; none is lost."""
    return mixing.mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals the documents into shards of equal size and mixture."""
    return interleave.interleaved(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("language mixture", mix_languages),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``folder``."""
    docs, written = read(spark, folder, "documents"), new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{i}")
        docs = spark.read.parquet(f"{written}/{i}")
    return docs
