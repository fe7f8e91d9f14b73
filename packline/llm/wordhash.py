"""Words of a batch of texts as 64-bit hashes, computed on the whole batch at once.

Several corpus operators compare word sequences. They need each word's
identity and its place, not the string itself, so a batch of texts is turned
into one array of word hashes with the offsets of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in groups of about this many bytes.
CHUNK_BYTES = 4 << 20
# Words are hashed in slices of this many bytes, however long a text is, which
# bounds the memory of the intermediate arrays (about fifty times as much).
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = 0x20


def _byte_table(separators: set[int], lower: bool = True) -> bytes:
    lowered = [b + 32 if lower and 0x41 <= b <= 0x5A else b for b in range(256)]
    return bytes(_SPACE if b in separators else lowered[b] for b in range(256))


# Lower-cases A-Z; words are what white space separates.
SPACED = _byte_table({0x20, *range(0x09, 0x0E)})
# The same with letters as they are.
SPACED_CASED = _byte_table({0x20, *range(0x09, 0x0E)}, lower=False)
# Lower-cases A-Z; words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = _byte_table({b for b in range(128) if not chr(b).isalnum()})


class Words(NamedTuple):
    """The words of some consecutive texts of a batch."""

    first: int  # index of the first text in the batch
    hashes: np.ndarray  # uint64, one for each word
    bounds: np.ndarray  # words of text i are bounds[i] to bounds[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, ()  # grown anew where it is unpickled

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), _BASE, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _hash_slice(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``raw``, which ends with a space."""
    inside = np.empty(len(raw) + 1, bool)
    inside[0] = False
    np.not_equal(raw, _SPACE, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * up[:-1], out=sums[1:])
    return starts, mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def _hash_chunk(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and the word bounds of texts ending at ``ends`` (each followed by a space)."""
    raw, at, starts, hashes = np.frombuffer(data, np.uint8), 0, [], []
    while at < len(data):
        # A slice ends with the last space in it, or the first one after it.
        stop = (data.rfind(b" ", at, at + SLICE_BYTES) + 1) or (data.find(b" ", at + SLICE_BYTES) + 1)
        some, found = _hash_slice(raw[at:stop])
        starts.append(some + at)
        hashes.append(found)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), np.concatenate(([0], ends)))


def words_of(texts: pa.Array | pa.ChunkedArray, table: bytes = SPACED, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of ``texts`` in groups of whole texts, of about ``chunk_bytes``; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    first, size, parts = 0, 0, []
    for i, value in enumerate(texts):
        data = value.as_buffer()
        parts.append(b"" if data is None else data.to_pybytes())
        size += len(parts[-1]) + 1
        if size >= chunk_bytes or i == len(texts) - 1:
            ends = np.cumsum([len(p) + 1 for p in parts])
            yield Words(first, *_hash_chunk((b" ".join(parts) + b" ").translate(table), ends))
            first, size, parts = i + 1, 0, []


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within one text, and the bounds of each text's runs."""
    n = len(words.hashes) - length + 1
    counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    if n <= 0:
        return np.zeros(0, np.uint64), bounds
    total = words.hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_BASE)
        total += words.hashes[k : k + n]
    starts = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    return mix(total[starts]), bounds
