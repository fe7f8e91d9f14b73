"""Fill-in-the-middle texts: a document's middle is moved to its end.

A text is cut at two places into prefix, middle and suffix, and written either
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each part
after its mark. Cuts fall between units: runs of the letters A-Z, or single
other characters. The original text can always be rebuilt.

Places are counted in units but needed in characters. A Fenwick tree over
blocks of the text holds how many units and characters each stretch of blocks
has; walking down from its largest stretch finds a cut's block in a logarithmic
number of steps, and only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import map_batches, read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of a hundred texts, how many are cut, and how many of those get the suffix first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
# Characters of a block.
BLOCK = 4096


class Places:
    """Finds where the k-th unit of a text starts."""

    def __init__(self, text: str, block: int = BLOCK) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = ((codes | 0x20) - 0x61) < 26
        self.starts = ~letter
        self.starts[:1] = True
        self.starts[1:] |= ~letter[:-1]
        self.block, self.length = block, len(codes)
        firsts = np.arange(0, len(codes), block)
        # Row i of the tree, from 1, holds units and characters of the blocks i - (i & -i) + 1 to i.
        self.tree = np.zeros((len(firsts) + 1, 2), np.int64)
        if len(firsts):
            self.tree[1:, 0] = np.add.reduceat(self.starts, firsts, dtype=np.int64)
            self.tree[1:, 1] = np.diff(np.append(firsts, len(codes)))
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]
        self.units = int(self.starts.sum())

    def of_unit(self, k: int) -> int:
        """Characters before unit ``k``, counted from 0; the text's length for ``k`` equal to the number of units."""
        if k >= self.units:
            return self.length
        at, characters, step = 0, 0, 1 << (len(self.tree) - 1).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step, 0] <= k:
                at += step
                k -= int(self.tree[at, 0])
                characters += int(self.tree[at, 1])
            step >>= 1
        return characters + int(np.flatnonzero(self.starts[characters : characters + self.block])[k])


class Cut(NamedTuple):
    """A rewritten text."""

    units: int
    form: str  # plain, psm or spm
    prefix: int | None  # characters; None for plain
    middle: int | None
    text: str


def rewrite(text: str | None, draws: tuple[int, int, int, int]) -> Cut:
    """Cuts and reorders ``text`` as four random numbers decide: two places, whether to cut, and which form.

    Empty texts, and texts that contain a mark, stay as they are; a null text counts as empty.
    """
    text = text or ""
    places = Places(text)
    n = places.units
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= CUT_PERCENT:
        return Cut(n, "plain", None, None, text)
    first, second = (places.of_unit(k) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    form, parts = ("spm", (suffix, prefix, middle)) if draws[3] % 100 < SUFFIX_FIRST_PERCENT else ("psm", (prefix, suffix, middle))
    return Cut(n, form, first, second - first, "".join(parts))


def restore(text: str, form: str) -> str:
    """The original of a rewritten text."""
    if form == "plain":
        return text
    inner = SUFFIX if form == "psm" else PREFIX
    first, rest = text[len(PREFIX) :].split(inner, 1)
    second, middle = rest.split(MIDDLE, 1)
    prefix, suffix = (first, second) if form == "psm" else (second, first)
    return prefix + middle + suffix


def draws_of(doc_id: int | None, seed: int = 1) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on the document's id alone."""
    digest = sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def infilled(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and the rewritten ``text``.

    How a text is cut depends on its ``doc_id`` and its length in units, so
    repeated rows fare alike; other columns are not read.
    """

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch.column("doc_id")
        cuts = [rewrite(text.as_py(), draws_of(doc.as_py())) for doc, text in zip(ids, batch.column("text"), strict=True)]
        yield pa.record_batch([ids, *(pa.array(values, kind) for values, kind in zip(zip(*cuts, strict=True), kinds, strict=True))], names)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), task, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(rewritten: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, to rows with ``text`` and ``form``; a column of that name is replaced."""
    columns = [c for c in rewritten.columns if c != "restored"]
    kept = rewritten.select(*columns)

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [restore(text, form) for text, form in zip(batch.column("text").to_pylist(), batch.column("form").to_pylist(), strict=True)]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*columns, "restored"])

    return map_batches(kept, task, kept.withColumn("restored", F.lit("")).schema)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the whole ``documents`` table and gives hashes of the new and the rebuilt texts."""
    return restored(infilled(read(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")
    )
