"""Token ids of a corpus in compact binary files.

A file holds the ids of consecutive documents in blocks of ``BLOCK`` ids, as
patched frame of reference: each id is stored as its distance from the block's
smallest one, in as many bits as ``PERCENTILE`` percent of the distances need.
The few wider ones go to an exception list. An index of block starts lets a
reader take any stretch of ids without decoding what comes before.

Layout, little-endian: the blocks; then the index as arrays (block starts
uint64; smallest ids uint32; exception counts uint16; widths uint8), the
documents (lengths uint64, ids int64, whether the id is set uint8); then the
footer of three uint64: number of ids, of documents, and the index's place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from packline.llm.frames import map_batches, materialize, read
from packline.llm.storage import create, new_folder, open_file

BLOCK = 4096
PERCENTILE = 95
END_ID = 2
STOPS = ".,"
# A task starts a new file after this many ids, which bounds its memory.
FILE_IDS = 8 << 20
# Words whose ids a task remembers; others are encoded again.
REMEMBERED = 500_000


def pack_block(ids: np.ndarray) -> tuple[int, int, int, bytes]:
    """Smallest id, bit width, number of exceptions and the bytes of one block."""
    low = int(ids.min())
    apart = ids - np.uint32(low)
    width = int(np.partition(apart, k := (len(ids) - 1) * PERCENTILE // 100)[k]).bit_length()
    out = np.flatnonzero(apart >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    planes = (apart >> np.arange(width, dtype=np.uint32)[:, None]).astype(np.uint8) & 1
    return low, width, len(out), np.packbits(planes, axis=1).tobytes() + out.astype("<u2").tobytes() + apart[out].astype("<u4").tobytes()


def unpack_block(data: bytes, count: int, low: int, width: int, exceptions: int) -> np.ndarray:
    """The ids of one block."""
    row = (count + 7) // 8
    planes = np.unpackbits(np.frombuffer(data, np.uint8, width * row).reshape(width, row), axis=1, count=count)
    apart = np.zeros(count, np.uint32)
    for bit in range(width):
        apart |= planes[bit].astype(np.uint32) << np.uint32(bit)
    places = np.frombuffer(data, "<u2", exceptions, width * row)
    apart[places] = np.frombuffer(data, "<u4", exceptions, width * row + 2 * exceptions)
    return apart + np.uint32(low)


def write_file(out: pa.NativeFile, ids: np.ndarray, lengths: list[int], doc_ids: list[int | None]) -> None:
    """Writes the ids of some documents as one file."""
    starts, lows, counts, widths, place = [], [], [], [], 0
    for i in range(0, len(ids), BLOCK):
        low, width, count, data = pack_block(ids[i : i + BLOCK])
        starts.append(place)
        lows.append(low)
        counts.append(count)
        widths.append(width)
        place += out.write(data)
    known = [x is not None for x in doc_ids]
    for values, kind in ((starts, "<u8"), (lows, "<u4"), (counts, "<u2"), (widths, "u1"), (lengths, "<u8"), ([x or 0 for x in doc_ids], "<i8"), (known, "u1"), ([len(ids), len(lengths), place], "<u8")):
        out.write(np.array(values, kind).tobytes())


class TokenFile:
    """Reads a file that ``write_file`` wrote."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.count, docs, place = map(int, np.frombuffer(data, "<u8", 3, len(data) - 24))
        blocks = -(-self.count // BLOCK)
        self.index_start, arrays = place, []
        for kind, n in (("<u8", blocks), ("<u4", blocks), ("<u2", blocks), ("u1", blocks), ("<u8", docs), ("<i8", docs), ("u1", docs)):
            arrays.append(np.frombuffer(data, kind, n, place))
            place += arrays[-1].nbytes
        self.starts, self.lows, self.exceptions, self.widths, self.lengths, doc_ids, known = arrays
        self.doc_ids = [int(x) if k else None for x, k in zip(doc_ids, known, strict=True)]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, of the whole file's."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        parts = []
        for b in range(first, last + 1):
            end = int(self.starts[b + 1]) if b + 1 < len(self.starts) else self.index_start
            parts.append(unpack_block(self.data[int(self.starts[b]) : end], min(BLOCK, self.count - b * BLOCK), int(self.lows[b]), int(self.widths[b]), int(self.exceptions[b])))
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]


def _gather(ids: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins the stretches of ``ids`` at ``places``; ``bounds`` divides the stretches. Also returns the bounds of the result."""
    sizes = bounds[places + 1] - bounds[places]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids[np.arange(ends[-1]) + np.repeat(bounds[places] - ends[:-1], sizes)], ends


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    For tokenizers that never join what white space separates and give white
    space no ids; a text's ids are then those of its words in turn. A word goes
    through the tokenizer's own steps (normalizer, pre-tokenizer, model), and
    the ids of the pieces are remembered, too. Most words are Latin letters
    with a full stop or comma; if the tokenizer takes such letters one by one
    into a single piece, which is tried out first, the letters are looked up
    apart from the stop, and in lower case if case makes no difference.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.steps = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        letters = [chr(i) for i in range(0x250) if chr(i).isalpha() and len(self._pieces(chr(i))) == 1]
        self.letters = str.maketrans({c: self._pieces(c)[0] for c in letters})
        marked = any(set(letters).union(STOPS).issuperset(mark) for mark in self.marks)
        if marked or self._pieces("".join(letters) + STOPS) != ["".join(letters).translate(self.letters), STOPS]:
            self.letters = {}
        self.latin = {chr(i) for i in self.letters}
        self.latin_word = f"^[{''.join(self.latin)}]+[{STOPS}]?$" if self.latin else "^$"
        self.caseless = all(self.letters.get(ord(c)) == self.letters.get(ord(c.lower())) for c in ascii_uppercase)
        self.clear()

    def clear(self) -> None:
        self.pieces: dict[str, list[int]] = {}
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._places(["", *STOPS])

    def _pieces(self, word: str) -> list[str]:
        normalize, split, _ = self.steps
        return [piece for piece, _ in split(normalize(word))]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        if word and self.latin.issuperset(word):
            return [token.id for token in self.steps[2](word.translate(self.letters))]
        if any(mark in word for mark in self.marks):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids: list[int] = []
        for piece in self._pieces(word):
            found = self.pieces.get(piece)
            if found is None:
                found = self.pieces[piece] = [token.id for token in self.steps[2](piece)]
            ids += found
        return ids

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of some distinct words are."""
        if fresh := [w for w in words if w not in self.known]:
            found = [self.encode_word(w) for w in fresh]
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.fromiter(map(len, found), np.int64))])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's end; a null text has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = pc.list_flatten(split).dictionary_encode()
        words = coded.dictionary
        if len(self.known) > REMEMBERED:
            self.clear()
        latin = pc.match_substring_regex(words, self.latin_word)
        bare = pc.ascii_rtrim(words, STOPS)
        parts = pc.if_else(latin, pc.ascii_lower(bare) if self.caseless else bare, words).dictionary_encode()
        stops = np.zeros(len(words), np.int64)
        for place, stop in enumerate(STOPS, 1):
            stops[pc.and_(latin, pc.ends_with(words, stop)).to_numpy(zero_copy_only=False)] = place
        places = self._places(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        ids, bounds = _gather(self.ids, self.bounds, np.column_stack([places, stops]).ravel())
        ids, ends = _gather(ids, bounds[::2], coded.indices.to_numpy())
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets[1:] - offsets[0]]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encodes every text and writes the ids in ascending ``doc_id`` order.

    Appends ``end_id`` to each document; a null or empty text has only that.
    Rows without a ``doc_id`` come first; rows of one ``doc_id`` are ordered by
    their text's hash. Returns the list of files in order: ``file``,
    ``n_tokens`` and ``start``, the number of ids in the files before it.
    Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = documents.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_json.value), 0
        ids: list[np.ndarray] = []
        lengths: list[int] = []
        doc_ids: list[int | None] = []

        def flush() -> pa.RecordBatch:
            nonlocal part
            part += 1
            joined = np.concatenate(ids)
            address, out = create(folder, ".ids")
            with out:
                write_file(out, joined, lengths, doc_ids)
            for kept in (ids, lengths, doc_ids):
                kept.clear()
            return pa.record_batch([[TaskContext.get().partitionId()], [part], [address], [len(joined)]], ["task", "part", "file", "n_tokens"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                found, ends = encoder.encode(some.column("text"))
                ids.append(np.insert(found, ends, end_id))
                lengths += (np.diff(ends, prepend=0) + 1).tolist()
                doc_ids += some.column("doc_id").to_pylist()
                if sum(map(len, ids)) >= FILE_IDS:
                    yield flush()
        if lengths:
            yield flush()

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    files = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    written = materialize(files.mapInArrow(write, "task long, part long, file string, n_tokens long"))
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("file", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """What the ``files`` hold of each document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its ids as little-endian uint32."""

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            with open_file(row["file"]) as source:
                held = TokenFile(source.read())
            ends = np.cumsum(held.lengths.astype(np.int64))
            for first in range(0, len(ends), 1000):
                stops = ends[first : first + 1000]
                starts = stops - held.lengths[first : first + 1000].astype(np.int64)
                ids = held.ids(int(starts[0]), int(stops[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts - starts[0], stops - starts[0], strict=True)]
                yield pa.record_batch(
                    [pa.array(held.doc_ids[first : first + 1000], pa.int64()), starts + row["start"], stops - starts, pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return map_batches(files.repartition(max(1, files.count())), task, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_ids(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes the whole ``documents`` table into token files and reads them back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read(spark, folder, "documents"), path, new_folder(spark, "token-ids")))
