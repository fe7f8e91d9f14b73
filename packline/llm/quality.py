"""Quality rules: plain text statistics and a likelihood ratio of hashed n-grams.

Byte n-grams are hashed into ``BUCKETS``. Their shares in trusted texts and in
the whole corpus are two multinomials; a text's score is the mean, over its
n-grams, of the logarithm of trusted share over corpus share. A text is kept if
its score reaches a fixed threshold, so the same text always fares the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import map_batches, map_column, read
from packline.llm.wordhash import SPACED_CASED, mix, runs, words_of

NGRAM = 3  # bytes
BUCKETS = 1 << 14
# A task's counts are added up in this many packed slices, not bucket by bucket.
SLICES = 16
# Texts of this many n-grams count their score at half; short texts say little.
HALF_NGRAMS = 60
# The threshold keeps this share of the trusted texts at least.
TRUSTED_KEPT = 0.999
# Thresholds are multiples of this, so that scores can be counted instead of sorted.
STEP = 2.0**-14
# Words in a window that must not repeat within a text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\v\f\r"
_SPREAD = mix(np.arange(256 * NGRAM, dtype=np.uint64)).reshape(NGRAM, 256).astype(np.uint32) % BUCKETS


class Model(NamedTuple):
    ratios: np.ndarray  # log of trusted share over corpus share, for each bucket
    threshold: float


ANY_TEXT = Model(np.zeros(BUCKETS), -math.inf)


def ngram_buckets(text: str | None) -> np.ndarray:
    """The bucket of each byte n-gram of ``text``."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = len(data) - NGRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    found = _SPREAD[0][data[:n]]
    for k in range(1, NGRAM):
        found = found ^ _SPREAD[k][data[k : n + k]]
    return found


def score(text: str | None, ratios: np.ndarray) -> float:
    """Mean log ratio of the text's n-grams, drawn towards 0 for short texts; 0 for an empty one."""
    found = ngram_buckets(text)
    return float(ratios[found].sum() / (len(found) + HALF_NGRAMS))


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``text``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        yield pa.record_batch([range(SLICES), [part.tobytes() for part in np.split(total, SLICES)]], ["slice", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in parts.column("counts"))
        return pa.table([parts.column("slice")[:1], [total.tobytes()]], ["slice", "counts"])

    schema = "slice long, counts binary"
    slices = texts.select("text").mapInArrow(task, schema).groupBy("slice").applyInArrow(add, schema).orderBy("slice").collect()
    return np.frombuffer(b"".join(row["counts"] for row in slices), np.int64) if slices else np.zeros(BUCKETS, np.int64)


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray | None:
    """For each bucket the log of its share in all ``trusted`` texts over that in all ``documents``; None without trusted n-grams."""
    corpus, target = ngram_counts(documents) + 1.0, ngram_counts(trusted)
    if not target.any():
        return None
    # The trusted texts are smoothed with the corpus, so n-grams rare in both stay near 0.
    share = corpus / corpus.sum()
    return np.log((target + BUCKETS * share) / (target.sum() + BUCKETS) / share)


def score_of(text: Column | str, ratios: np.ndarray) -> Column:
    """The score of each text."""
    return map_column(text, lambda texts: pa.array([score(text.as_py(), ratios) for text in texts], pa.float64()), "double")


def threshold_of(scores: DataFrame, kept: float = TRUSTED_KEPT) -> float:
    """The largest multiple of ``STEP`` that at least the share ``kept`` of all rows' ``score`` reach."""
    steps = scores.groupBy(F.floor(F.col("score") / STEP).alias("step")).count().orderBy("step").toArrow()
    counts = steps.column("count").to_numpy()
    below = np.cumsum(counts) - counts
    return float(steps.column("step").to_numpy()[below <= (1 - kept) * counts.sum()][-1] * STEP)


def fit(documents: DataFrame, trusted: DataFrame, kept: float = TRUSTED_KEPT) -> Model:
    """Compares all ``trusted`` texts with all ``documents``.

    ``trusted`` is read twice. Without trusted texts every text scores 0 and passes.
    """
    ratios = log_ratios(documents, trusted)
    if ratios is None:
        return ANY_TEXT
    return Model(ratios, threshold_of(trusted.select(score_of("text", ratios).alias("score")), kept))


def fit_labelled(documents: DataFrame, labels: DataFrame, kept: float = TRUSTED_KEPT) -> Model:
    """Like ``fit``; the trusted texts are all ``documents`` whose ``doc_id`` is in ``labels``.

    Texts are shuffled once, to count n-grams; the threshold needs only scores to meet their labels.
    """
    # Only ids are hashed on the labels' side, so texts need no sorting.
    labelled = labels.select("doc_id").hint("shuffle_hash")
    ratios = log_ratios(documents, documents.join(labelled, "doc_id", "left_semi"))
    if ratios is None:
        return ANY_TEXT
    scores = documents.select("doc_id", score_of("text", ratios).alias("score"))
    return Model(ratios, threshold_of(scores.join(labelled, "doc_id", "left_semi"), kept))


def _repeated_words(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """For each text its words, and those inside a window that occurs again in it."""
    for words in words_of(texts, SPACED_CASED):
        windows, bounds = runs(words, WINDOW)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        _, which, counts = np.unique(windows ^ mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[which] > 1)
        starts = again + (words.bounds[:-1] - bounds[:-1])[text[again]]
        size = len(words.hashes) + 1
        inside = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + WINDOW, minlength=size)) > 0
        total = np.concatenate(([0], np.cumsum(inside)))[words.bounds]
        yield from zip(np.diff(words.bounds).tolist(), np.diff(total).tolist(), strict=True)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def quality_rules(documents: DataFrame, model: Model) -> DataFrame:
    """Statistics and verdict for each row of ``documents``.

    Returns ``doc_id``, ``n_words`` (split at white space), ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    (words in windows of ``WINDOW`` words that a text holds more than once),
    ``base_failed`` (too few words or too many repeated), ``quality_score`` and
    ``kept``. Null and empty texts have no words and are not kept. Other
    columns are not read.
    """

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        column = batch.column("text")
        for text, (n, repeated) in zip(column.to_pylist(), _repeated_words(column), strict=True):
            text = text or ""
            failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
            value = score(text, model.ratios)
            rows.append((n, len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated, failed, value, not failed and value >= model.threshold))
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], [c.split()[0] for c in schema.split(", ")])

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, quality_score double, kept boolean"
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), task, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table; all texts labelled as good are the trusted ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").filter("quality = 1")
    return quality_rules(documents, fit_labelled(documents, good))
