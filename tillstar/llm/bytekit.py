"""Vectorised text primitives over the UTF-8 bytes of Arrow string columns.

Everything here works on one chunk of whole documents at a time: a byte array
plus document offsets.  Hashes of arbitrary byte ranges come from one running
sum (a polynomial hash modulo 2**64), so hashing every word, n-gram or window
of a chunk costs a few vector operations, whatever their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: For steps that keep several numbers for each byte, or run beside others in one task.
SMALL_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


EXACT = _byte_values(fold_case=False)
FOLDED = _byte_values(fold_case=True)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(ASCII_SPACE)] = False

#: Digits, letters and every byte of a non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[ord("0"):ord("9") + 1] = ALNUM[ord("a"):ord("z") + 1] = ALNUM[ord("A"):ord("Z") + 1] = ALNUM[128:] = True


@dataclass
class Chunk:
    """Some whole documents: ``data[offsets[i]:offsets[i + 1]]`` is document ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into chunks of whole documents; nulls read as empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield Chunk(start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is built for one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


#: Powers of the base and of its inverse, as many as the longest chunk so far needed.
_POWERS: list[np.ndarray] = []


def _powers(length: int) -> list[np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < length:
        _POWERS.clear()
        for base in (_BASE, _INVERSE):
            out = np.full(1 << (length - 1).bit_length(), base, dtype=np.uint64)
            out[0] = 1
            _POWERS.append(np.multiply.accumulate(out))
    return _POWERS


class RangeHash:
    """Hashes of byte ranges of one chunk; equal bytes give equal hashes anywhere."""

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        power, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has them."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n] + np.uint64(length))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order looks random (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a chunk in order; those of document i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, member: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of member bytes, never across two documents."""
    n = len(chunk.data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = member[chunk.data]
    first = np.zeros(n + 1, dtype=bool)
    first[chunk.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets))


def grams(word_hashes: np.ndarray, pattern: tuple[int, ...]) -> np.ndarray:
    """Combine the word hashes at the given distances from each position.

    ``pattern`` (0, 1, 2) gives ordinary trigrams; gaps skip words.  The
    result is as long as the positions whose whole span exists.
    """
    span = pattern[-1] + 1
    n = len(word_hashes) - span + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, len(pattern), dtype=np.uint64)
    for k, at in enumerate(pattern):
        total = total * np.uint64(0xD6E8FEB86659FD93) + mix(word_hashes[at:at + n] + np.uint64(k + 1))
    return mix(total)
