"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits written for
letters become the letters they stand for, and what is no letter becomes a
space. Lexicon entries are word beginnings, so that inflected forms match, or
whole words of two or three letters, which end with a space; and an Aho-Corasick automaton finds all of them in one pass over the text. An
exception is a longer beginning that contains an entry but is harmless; it
cancels the match. The summed weights are normalised by the text's length.

``fit`` learns entries, weights, exceptions and the cut from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import map_batches, map_column, materialize, read

# Labelled texts of each class that the lexicon is learnt from, about.
SAMPLE = 5000
# Word beginnings that can become entries, in letters. Shorter words count as a whole.
SHORTEST, LONGEST = 4, 10
# Toxic texts that hold an entry, at least.
LEAST_TEXTS = 3
# The likelihood ratio statistic of an entry's counts, at least; one in ten thousand is higher by chance.
SIGNIFICANT = 15.1
# The log of how many times more often an entry occurs in toxic texts than in clean ones, at least.
LEAST_WEIGHT = 2
ENTRIES_A_TEXT = 3
# A text of this many letters counts its matches at half their weight.
HALF_LENGTH = 100_000

# Cyrillic and Greek letters, digits and signs, and the Latin letters they stand for.
_STANDS_FOR = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_INVISIBLE = "­​‌‍⁠﻿"
_FOLDED = {i: " " for i in range(128) if not chr(i).isalpha()} | {ord(c): to for c, to in _STANDS_FOR.items()} | dict.fromkeys(map(ord, _INVISIBLE))


class Lexicon(NamedTuple):
    entries: dict[str, float]  # word beginning and weight
    exceptions: list[str]  # longer beginnings that cancel an entry
    cut: float  # normalised weight from which a text counts as toxic


def fold(text: str | None) -> str:
    """The text's letters as they are meant, with a space before and after each word."""
    return " " + (text or "").lower().translate(_FOLDED) + " "


class Scorer:
    """Scores texts with one lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.cut = lexicon.cut
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.entries.items():
            self.automaton.add_word(" " + entry, (len(entry), weight))
        for entry in lexicon.exceptions:
            self.automaton.add_word(" " + entry, (len(entry), None))
        self.automaton.make_automaton()

    def weight(self, text: str | None) -> float:
        """The summed weights of the entries found, normalised by length."""
        if not len(self.automaton):
            return 0.0
        folded = fold(text)
        found: dict[int, float] = {}
        for end, (length, weight) in self.automaton.iter(folded):
            # Longer beginnings of a word come later and replace shorter ones.
            found[end - length] = weight or 0.0
        return sum(found.values()) / (1 + len(folded) / HALF_LENGTH)

    def score(self, text: str | None) -> float:
        """From 0 to 1; at least 0.5 from the lexicon's cut on, 0 without a match."""
        weight = self.weight(text)
        return weight / (weight + self.cut) if weight else 0.0


def _beginnings(text: str) -> set[str]:
    words = set(fold(text).split())
    return {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)} | {word + " " for word in words if 1 < len(word) < SHORTEST}


def _choose(weights: dict[str, float], held: list[list[str]]) -> dict[str, float]:
    """Takes the entry that most toxic texts still need, by weight, again and again.

    ``held`` has each toxic text's candidates. A text first needs
    ``ENTRIES_A_TEXT`` of the words that a hundredth of the toxic texts share,
    not every word of a few copied ones. Texts that hold none of them then need
    one rarer entry, which ``LEAST_TEXTS`` of these texts share.
    """
    texts: dict[str, list[int]] = {}
    for i, found in enumerate(held):
        for entry in found:
            texts.setdefault(entry, []).append(i)
    ranked = sorted(texts, key=lambda entry: (len(entry), entry), reverse=True)
    entries: dict[str, float] = {}
    longer: set[str] = set()  # beginnings of the entries
    explained = Counter[int]()
    for need, least in ((ENTRIES_A_TEXT, max(2, len(held) // 100)), (1, LEAST_TEXTS)):
        left = Counter(entry for i, found in enumerate(held) if explained[i] < need for entry in found)
        # Needs only fall, so an entry whose place in the queue is still right is the best one.
        queue = [(-left[entry] * weights[entry], rank, left[entry]) for rank, entry in enumerate(ranked)]
        heapify(queue)
        while queue:
            _, rank, n = heappop(queue)
            best = ranked[rank]
            if left[best] < least or best in longer or any(best[:k] in entries for k in range(1, len(best) + 1)):
                continue
            if left[best] < n:
                heappush(queue, (-left[best] * weights[best], rank, left[best]))
                continue
            entries[best] = weights[best]
            longer.update(best[:k] for k in range(1, len(best)))
            for i in texts[best]:
                explained[i] += 1
                if explained[i] == need:
                    left.subtract(held[i])
    return entries


def fit(labelled: DataFrame) -> Lexicon:
    """Learns a lexicon from ``text`` and ``toxic`` (0 or 1) of some labelled texts.

    All rows are read, so the caller bounds their number. Without toxic texts
    the lexicon is empty and all scores are 0.
    """
    labelled = materialize(labelled.filter("toxic is not null").select("text", F.col("toxic").cast("int")))
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = Counter[str](), Counter[str]()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[label].update(_beginnings(text))
        terms = [term for term in counts[1] if counts[1][term]]
        rest = [term for term in counts[0] if term not in counts[1]]
        yield pa.record_batch([terms + rest, [counts[1][t] for t in terms + rest], [counts[0][t] for t in terms + rest]], ["term", "yes", "no"])

    counted = materialize(map_batches(labelled, count, "term string, yes long, no long").groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    weight = F.log((F.col("yes") + 0.5) / (toxic + 1) / ((F.col("no") + 0.5) / (clean + 1)))
    both = (F.col("yes") + F.col("no")) / max(toxic + clean, 1)
    ratio = 2 * sum(F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (both * max(size, 1)))).otherwise(0.0) for n, size in (("yes", toxic), ("no", clean)))
    leaning = counted.filter((F.col("yes") >= LEAST_TEXTS) & (weight >= LEAST_WEIGHT) & (ratio >= SIGNIFICANT))
    weights = {row["term"]: row["weight"] for row in leaning.select("term", weight.alias("weight")).collect()}

    def hold(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [sorted(_beginnings(text) & weights.keys()) for text in batch.column("text").to_pylist()]
        yield pa.record_batch([pa.array(found, pa.list_(pa.string()))], ["found"])

    held = [row["found"] for row in map_batches(labelled.filter("toxic = 1"), hold, "found array<string>").collect()]
    entries = _choose(weights, held)
    if not entries:
        return Lexicon({}, [], 1.0)

    def within(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([[term for term in batch.column("term").to_pylist() if any(term[:n] in entries for n in range(1, len(term)))]], pa.schema([("term", pa.string())]))

    harmless = counted.filter((F.col("no") > 1) & (F.col("no") * toxic > 2 * F.col("yes") * clean)).select("term")
    lexicon = Lexicon(entries, sorted(row["term"] for row in map_batches(harmless, within, "term string").collect()), 1.0)

    def weigh(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        yield pa.record_batch([batch.column("toxic"), pa.array([scorer.weight(t) for t in batch.column("text").to_pylist()], pa.float64())], ["toxic", "weight"])

    rows = map_batches(labelled, weigh, "toxic int, weight double").toArrow()
    return lexicon._replace(cut=_cut(rows.column("weight").to_numpy(), rows.column("toxic").to_numpy()))


def _cut(weights: np.ndarray, labels: np.ndarray) -> float:
    """The weight above 0 that divides the labels with the fewest errors; in the lowest third of the gap around it."""
    order = np.argsort(weights)
    weights, labels = weights[order], labels[order]
    errors = np.concatenate(([0], np.cumsum(labels))) + np.concatenate((np.cumsum((labels == 0)[::-1])[::-1], [0]))
    errors = np.where(np.append(weights, np.inf) > np.concatenate(([-np.inf], weights)), errors, len(labels) + 1)
    errors[: np.searchsorted(weights, 0, "right")] = len(labels) + 1
    k = int(errors.argmin())
    below = max(weights[k - 1], 0.0) if k else 0.0
    return float(below + (weights[k] - below) / 3) if k < len(weights) else float(below + 1)


def toxicity_of(text: Column | str, lexicon: Lexicon) -> Column:
    """The score of each text, from 0 to 1; null and empty texts score 0."""

    def task(texts: pa.Array) -> pa.Array:
        scorer = Scorer(lexicon)
        return pa.array([scorer.score(text.as_py()) for text in texts], pa.float64())

    return map_column(text, task, "double")


def toxicity_scores(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``toxicity`` to each row, the score of its ``text`` alone; a column of that name is replaced."""
    return documents.withColumn("toxicity", toxicity_of("text", lexicon))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE) -> DataFrame:
    """About ``size`` documents of each value of ``label``, chosen by their ids' hash: ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``; rows without either are left out,
    and of several labels of a document the largest counts. Only the chosen ids, a bounded number, are sent to all tasks.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    sizes = known.groupBy(label).count().collect()
    keep = F.lit(False)
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    for row in sizes:
        keep = keep | ((F.col(label) == row[label]) & (place < size / row["count"]))
    return documents.select("doc_id", "text").join(F.broadcast(known.filter(keep)), "doc_id").select("text", label)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the whole ``documents`` table with a lexicon learnt from four fifths of the labels."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = fit(labelled_sample(documents, read(spark, folder, "labels").filter(~held_out), "toxic"))
    scored = toxicity_scores(documents, lexicon)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
