"""Benchmark passages inside documents.

A benchmark item's windows are its runs of ``WINDOW`` words. A document that
holds a window holds all its words, so looking for the window's rarest word is
enough to find every occurrence. The rarity is counted over the documents.
Each place of that word gives one possible start of the window; starts that
leave the document are dropped and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import Shared, map_batches, read
from packline.llm.wordhash import ALNUM, Words, runs, words_of

WINDOW = 10
# The benchmark is searched for in parts of about this many characters, one
# pass over the documents each, so what a task holds of it is bounded.
PART_CHARS = 16 << 20


class Keys:
    """Looks up hashes in a fixed set of them."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = np.unique(values)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.values >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of known hashes, and which value each one is."""
        if not len(self.values):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        which = np.minimum(np.searchsorted(self.values, hashes[places]), len(self.values) - 1)
        known = self.values[which] == hashes[places]
        return places[known], which[known]


class Windows(NamedTuple):
    """Windows of benchmark items, grouped by their rarest word."""

    keys: Keys
    bounds: np.ndarray  # windows of key i are bounds[i] to bounds[i + 1]
    words: np.ndarray  # a row of word hashes for each window
    lengths: np.ndarray
    offsets: np.ndarray  # place of the rarest word in its window
    items: np.ndarray


def windows_of(items: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, lengths and item rows of all windows, equal ones of an item once; an item of fewer words is one window."""
    rows, lengths, owners = [np.zeros((0, window), np.uint64)], [], []
    for words in words_of(items.column("text"), ALNUM):
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            found = words.hashes[a:b]
            if 0 < len(found) < window:
                rows.append(np.pad(found, (0, window - len(found)))[None])
            elif len(found):
                places = np.unique(runs(Words(0, found, np.array([0, len(found)])), window)[0], return_index=True)[1]
                rows.append(np.lib.stride_tricks.sliding_window_view(found, window)[places])
            else:
                continue
            lengths += [min(len(found), window)] * len(rows[-1])
            owners += [words.first + i] * len(rows[-1])
    return np.concatenate(rows), np.array(lengths, np.int64), np.array(owners, np.int64)


def index_windows(rows: np.ndarray, lengths: np.ndarray, owners: np.ndarray, known: np.ndarray, counts: np.ndarray) -> Windows:
    """Groups windows by their rarest word; ``counts`` are those of the sorted words ``known``."""
    inside = np.arange(rows.shape[1]) < lengths[:, None]
    rarity = np.where(inside, counts[np.minimum(np.searchsorted(known, rows), len(known) - 1)] if len(known) else 0, np.iinfo(np.int64).max)
    offsets = rarity.argmin(axis=1)
    rare = rows[np.arange(len(rows)), offsets]
    order = np.argsort(rare, kind="stable")
    keys = Keys(rare)
    bounds = np.searchsorted(rare[order], np.append(keys.values, 0)[:-1])
    return Windows(keys, np.append(bounds, len(rows)), rows[order], lengths[order], offsets[order], owners[order])


def occurrences(hashes: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all window occurrences that lie within one text, and the windows."""
    places, which = windows.keys.find(hashes)
    each = windows.bounds[which + 1] - windows.bounds[which]
    ends = np.concatenate(([0], np.cumsum(each)))
    found = np.arange(ends[-1]) + np.repeat(windows.bounds[which] - ends[:-1], each)
    starts = np.repeat(places, each) - windows.offsets[found]
    text = np.searchsorted(bounds, np.repeat(places, each), "right")
    good = (starts >= bounds[text - 1]) & (starts + windows.lengths[found] <= bounds[text])
    starts, found = starts[good], found[good]
    for k in range(windows.words.shape[1]):
        good = (k >= windows.lengths[found]) | (hashes[np.minimum(starts + k, len(hashes) - 1)] == windows.words[found, k])
        starts, found = starts[good], found[good]
    return starts, found


def _word_counts(documents: DataFrame, keys: Keys) -> np.ndarray:
    """How often the documents hold each of ``keys``."""
    shared = Shared(documents.sparkSession, keys)

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.values), np.int64)
        for words in words_of(batch.column("text"), ALNUM):
            total += np.bincount(shared.value.find(words.hashes)[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch([some, total[some]], ["word", "n"])

    counts = np.zeros(len(keys.values), np.int64)
    for row in map_batches(documents.select("text"), task, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        counts[row["word"]] = row["n"]
    return counts


def _search(documents: DataFrame, items: pa.Table, window: int) -> DataFrame:
    """Per document row: its words, the places of hit words and the items found, for some of the benchmark."""
    with np.errstate(over="ignore"):
        rows, lengths, owners = windows_of(items, window)
    vocabulary = Keys(rows[np.arange(window) < lengths[:, None]])
    windows = index_windows(rows, lengths, owners, vocabulary.values, _word_counts(documents, vocabulary))
    shared = Shared(documents.sparkSession, (windows, np.array(items.column("item_id").cast(pa.string()).to_pylist(), object)))

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for words in words_of(batch.column("text"), ALNUM):
            n = len(words.bounds) - 1
            starts, found = occurrences(words.hashes, words.bounds, index)
            edges = np.bincount(starts, minlength=len(words.hashes) + 1) - np.bincount(starts + index.lengths[found], minlength=len(words.hashes) + 1)
            hit = np.flatnonzero(np.cumsum(edges) > 0)
            cuts = np.searchsorted(hit, words.bounds)
            hit_places = pa.LargeListArray.from_arrays(cuts, hit - np.repeat(words.bounds[:-1], np.diff(cuts)))
            by_text: list[set[str]] = [set() for _ in range(n)]
            for text, name in zip(np.searchsorted(words.bounds, starts, "right") - 1, names[index.items[found]], strict=True):
                if name is not None:
                    by_text[text].add(name)
            some = batch.slice(words.first, n)
            yield pa.record_batch(
                [some.column("doc_id"), some.column("tie"), np.diff(words.bounds), hit_places.cast(pa.list_(pa.int64())), pa.array([sorted(x) for x in by_text], pa.list_(pa.string()))],
                ["doc_id", "tie", "n_words", "hits", "items"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    return map_batches(rows, task, "doc_id long, tie long, n_words long, hits array<long>, items array<string>")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document holds of the benchmark's texts.

    Words are lower-cased runs of letters, digits and non-ASCII characters.
    Returns a row for each row of ``documents``: ``doc_id``, ``text_hash``
    (xxhash64, which tells rows of one id apart), ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``items`` (sorted ids,
    as text, of items with an occurring window) and ``contaminated``. Null and
    empty texts, of documents or items, have no words. Items without an id
    count as hits but are not listed. Other columns are not read.
    """
    benchmark = benchmark.select("item_id", "text")
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_CHARS))
    dealt = benchmark.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    searched = [_search(documents, dealt.filter(F.col("part") == i).drop("part").toArrow(), window) for i in range(parts)]
    rows = searched[0]
    for other in searched[1:]:
        rows = rows.union(other)
    if parts > 1:  # a document's parts are put together; repeated rows stay repeated
        joined = F.array_distinct(F.flatten(F.collect_set("hits"))).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
        grouped = rows.groupBy("doc_id", "tie", "n_words").agg(*joined, (F.count("*") / parts).cast("int").alias("copies"))
        rows = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select("doc_id", F.col("tie").alias("text_hash"), "n_words", F.size("hits").cast("long").alias("n_hit"), "items", (F.size("hits") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table; the found items as their number and the digest of their ids."""
    found = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )
