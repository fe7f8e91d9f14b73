"""Near copies among documents, found through HyperMinHash registers.

A document's set is its distinct runs of ``SHINGLE_WORDS`` words. Two sets are
linked when their Jaccard similarity is at least ``SIMILARITY``.

1. Each set is summed up in ``REGISTERS`` one-byte registers: hashes are dealt
   into buckets, and a bucket keeps the leading-zero count and the first
   mantissa bits of its smallest hash. Documents of equal sets become one node.
2. Nodes that agree on all registers of a band meet under that band's key.
   Where few meet, all are compared; otherwise each is compared with one of
   them (another one for each key), so a large group costs one comparison a
   member and key.
3. The registers estimate the similarity, corrected for registers that agree by
   chance; pairs that may reach the threshold are confirmed on the full sets.
4. Nodes of a large key that are still apart from its main component are then
   compared with all others there, so no link is lost to the shortcut. This
   part grows with the number of such nodes times the size of the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.components import components
from packline.llm.frames import map_batches, materialize, read
from packline.llm.wordhash import mix, runs, words_of

SHINGLE_WORDS = 4
SIMILARITY = 80  # percent
REGISTERS = 128
BAND = 4
# Registers of different sets agree by chance about this often.
CHANCE = 0.025
# Pairs are confirmed from an estimate of this on; it lies 4.5 standard errors
# below the threshold, so the estimate loses about 3 true links in a million.
LEAST_ESTIMATE = 0.64
# Nodes that share a key with at most this many are compared with all of them.
FEW = 32
# Shingles of one side in a block-wise comparison, about.
BLOCK = 1 << 18

_BUCKET_BITS = REGISTERS.bit_length() - 1
_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct word runs; a shorter text is one run, an empty one none."""
    for words in words_of(texts):
        hashes, bounds = runs(words, length)
        for i in range(len(bounds) - 1):
            found = hashes[bounds[i] : bounds[i + 1]]
            if not len(found) and words.bounds[i + 1] > words.bounds[i]:
                whole = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                found = np.frombuffer(xxhash.xxh3_64_digest(whole.tobytes()), np.uint64)
            yield np.unique(found)


def registers(hashes: np.ndarray) -> np.ndarray:
    """One byte per bucket: leading zeros of its smallest hash, then four mantissa bits.

    An empty bucket takes the value of another one, tried in an order that is
    the same for all sets, so that small sets compare as well as large ones.
    """
    first = np.searchsorted(hashes, _STARTS)
    filled = np.diff(np.append(first, len(hashes))) > 0
    low = hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(_BUCKET_BITS)
    zeros = np.minimum(64 - np.frexp(low.astype(np.float64))[1], 15).astype(np.uint64)
    values = (zeros << np.uint64(4)) | ((low << (zeros + np.uint64(1))) >> np.uint64(60))
    empty, source, turn = np.flatnonzero(~filled), np.arange(REGISTERS), 0
    while len(empty):
        turn += 1
        tried = (mix(empty.astype(np.uint64) + np.uint64(turn * REGISTERS)) % np.uint64(REGISTERS)).astype(np.int64)
        good = filled[tried]
        source[empty[good]] = tried[good]
        empty = empty[~good]
    return values[source].astype(np.uint8)


def _place() -> Column:
    """Orders the documents of a group; those without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def signatures(documents: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``node`` (digest of the set), ``text_hash`` and ``registers`` (array of longs)."""

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, nodes, packed = [], [], []
        for found in shingle_sets(batch.column("text"), length):
            counts.append(len(found))
            nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            packed.append(registers(found).view(np.int64) if len(found) else None)
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), batch.column("text_hash"), pa.array(packed, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "node", "text_hash", "registers"],
        )

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return map_batches(rows, task, "doc_id long, n_shingles long, node binary, text_hash long, registers array<long>")


def estimate(left: Column, right: Column) -> Column:
    """Jaccard similarity estimated from two register arrays."""
    differ = F.lit(0)
    for i in range(REGISTERS // 8):
        bits = left[i].bitwiseXOR(right[i])
        for shift in (4, 2, 1):  # gathers each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differ = differ + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return (1 - differ / REGISTERS - CHANCE) / (1 - CHANCE)


def _may_link(similarity: int) -> Column:
    shorter, longer = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    return (100 * shorter >= similarity * longer) & (estimate(F.col("a.registers"), F.col("b.registers")) >= LEAST_ESTIMATE - (SIMILARITY - similarity) / 100)


def _confirmed(pairs: DataFrame, texts: DataFrame, length: int, similarity: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets reach the similarity."""

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left = shingle_sets(batch.column("text_a"), length)
        right = shingle_sets(batch.column("text_b"), length)
        keep = []
        for x, y in zip(left, right, strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= similarity * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep))

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(with_b.select("a", "b", "text_a", "text_b"), task, "a binary, b binary")


def _texts(documents: DataFrame, nodes: DataFrame, named: DataFrame) -> DataFrame:
    """One text for each node of ``named``."""
    wanted = nodes.join(named, "node").select("node", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("hash"))
    found = rows.join(wanted, rows["id"].eqNullSafe(wanted["id"]) & (rows["hash"] == wanted["hash"]))
    return found.groupBy("node").agg(F.min("text").alias("text"))


def _apart(placed: DataFrame) -> DataFrame:
    """The nodes (``key``, ``node``, ``root``, ``n``) under keys with several components, with the key's ``main`` one and its ``shingles``."""
    held = placed.groupBy("key", "root").agg(F.count("*").alias("members"), F.sum("n").alias("n"))
    split = held.groupBy("key").agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.sum("n").alias("shingles"), F.count("*").alias("roots"))
    return placed.join(split.filter("roots > 1").drop("roots"), "key")


def _apart_links(apart: DataFrame, texts: DataFrame, length: int, similarity: int) -> DataFrame:
    """Links between different components (``root``) under one key.

    The nodes outside a key's ``main`` component are compared with all nodes
    of the key on the full sets, block by block, so that a task holds two
    blocks at most. Each set is sent once for each block that it meets. Gives one link for each node and component it reaches.
    """

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = [found.tobytes() for found in shingle_sets(batch.column("text"), length)]
        yield pa.record_batch([batch.column("node"), pa.array(values, pa.binary())], ["node", "found"])

    def compare(table: pa.Table) -> pa.Table:
        nodes, roots, seeks = (table.column(c).to_pylist() for c in ("node", "root", "seeks"))
        found = [np.frombuffer(x, np.uint64) for x in table.column("found").to_pylist()]
        sizes = np.array([len(x) for x in found])
        known, codes = np.unique(np.concatenate(found), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        links = []
        for i in np.flatnonzero(seeks):
            own = np.zeros(len(known), np.int64)
            own[codes[starts[i] : starts[i] + sizes[i]]] = 1
            both = np.add.reduceat(own[codes], starts)
            reached = {roots[j]: nodes[j] for j in np.flatnonzero(100 * both >= similarity * (sizes + sizes[i] - both)) if roots[j] != roots[i]}
            links += [(nodes[i], node) for node in reached.values()]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    blocks = F.ceil(F.col("shingles") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    seekers = apart.filter("root <> main").select("key", "node", "root", own.alias("i"), every.alias("j"), F.lit(True).alias("seeks"))
    others = apart.select("key", "node", "root", "main", every.alias("i"), own.alias("j"), F.lit(False).alias("seeks"))
    # Within a block, those that seek are there already.
    others = others.filter("i <> j or root = main").drop("main")
    others = others.join(seekers.select("key", "i").distinct(), ["key", "i"])
    rows = seekers.unionByName(others).join(map_batches(texts, sets, "node binary, found binary"), "node")
    return rows.groupBy("key", "i", "j").applyInArrow(compare, "a binary, b binary")


def near_copy_groups(documents: DataFrame, length: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents that are linked directly or through others.

    Returns one row for each row of ``documents`` with ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id`` of
    its group), ``kept`` (whether it is that document), ``text_hash`` and
    ``is_first``, true for one ``doc_id`` and text of each group. Null and empty texts
    have no set and stay alone. Rows without a ``doc_id`` take part; a group of
    only such rows has a null ``component_id`` and keeps them all. Repeated
    rows are in one group. Other columns are not read.
    """
    found = materialize(signatures(documents, length))
    nodes = materialize(
        found.filter("node is not null").groupBy("node").agg(F.min(_place()).alias("first"), F.min("n_shingles").alias("n"), F.min("registers").alias("registers"))
    )
    marks = nodes.select("node", "n", "registers")

    per_long = 8 // BAND
    keys = [F.xxhash64(F.lit(i), F.shiftrightunsigned(F.col("registers")[i // per_long], 8 * BAND * (i % per_long)).bitwiseAND(F.lit((1 << 8 * BAND) - 1))) for i in range(REGISTERS // BAND)]
    banded = nodes.select("node", "n", F.explode(F.array(*keys)).alias("key"))
    hubs = banded.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("hub"), F.count("*").alias("members")).filter("members > 1")
    met = materialize(banded.join(hubs, "key"))

    few = met.filter(F.col("members") <= FEW).select("key", "node").join(marks, "node")
    near = few.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & _may_link(similarity))
    to_hub = met.filter(F.col("members") > FEW).select(F.least("node", "hub").alias("x"), F.greatest("node", "hub").alias("y")).filter("x <> y").distinct()
    to_hub = to_hub.join(marks.alias("a"), F.col("x") == F.col("a.node")).join(marks.alias("b"), F.col("y") == F.col("b.node")).filter(_may_link(similarity))
    ends = [F.col("a.node").alias("a"), F.col("b.node").alias("b")]
    pairs = materialize(near.select(*ends).union(to_hub.select(*ends)).distinct())
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = components(_confirmed(pairs, _texts(documents, nodes, named), length, similarity))

    placed = met.filter(F.col("members") > FEW).join(groups, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"), "n")
    apart = materialize(_apart(placed))
    late = _apart_links(apart, _texts(documents, nodes, apart.select("node").distinct()), length, similarity)
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(late))

    members = nodes.select("node", "first").join(groups, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    heads = members.groupBy("root").agg(F.min("first").alias("head"))
    labels = members.join(heads, "root").select("node", "head")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return found.join(labels, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_hash",
        (F.col("node").isNull() | (_place() == F.col("head"))).alias("is_first"),
    )


def without_near_copies(documents: DataFrame, length: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, and only once if its row is repeated.

    Documents without words all stay. Columns stay as they are.
    """
    groups = near_copy_groups(documents, length, similarity).groupBy("doc_id", "text_hash").agg(F.min("is_first").alias("is_first"), F.count("*").alias("rows"), F.max("n_shingles").alias("n"))
    marked = groups.filter(~F.col("is_first") | ((F.col("rows") > 1) & (F.col("n") > 0))).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "is_first")
    marked = materialize(marked)
    same = documents["doc_id"].cast("long").eqNullSafe(marked["id"]) & (F.xxhash64(documents["text"]) == marked["hash"])
    once = documents.join(marked, same, "left_anti")
    again = documents.join(marked.filter("is_first"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(again)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return near_copy_groups(read(spark, folder, "documents"))
