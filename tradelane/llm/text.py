"""Vectorised access to the bytes and words of Arrow text columns, shared by the corpus operators.

Texts are read as UTF-8 bytes straight from the Arrow buffers; a null text counts
as empty. Words are runs of bytes of a class, with A-Z lower-cased, and are
represented by 64-bit hashes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1_000_000


def _byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Letters, digits and every non-ASCII character.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x41, 0x60), (0x7B, 0x7F)])
ALPHANUMERIC[0x41:0x5B] = True  # upper case becomes lower case before words are cut
#: Everything but ASCII white space.
NON_SPACE = _byte_class([(0x20, 0x20), (0x09, 0x0D)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_LOWER_CODES = _BYTE_CODES[LOWER]
_BASE = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Texts(NamedTuple):
    """Consecutive texts as one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Word hashes with their byte spans; the words of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a text column into runs of texts of about ``limit`` bytes (one text is never split)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        yield Texts(start, data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start])
        start = stop


def hash_words(texts: Texts, word_bytes: np.ndarray, prefix: int | None = None) -> Words:
    """Cut every text into words of ``word_bytes`` and hash each, ignoring ASCII case.

    With ``prefix``, words that share their first ``prefix`` bytes get the same hash.
    """
    data, bounds = texts.data, texts.bounds
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[heads], finishes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    longest = int(lengths.max())
    codes = _LOWER_CODES[data[inside]] * _powers(1 << max(6, longest.bit_length()))[place]
    if prefix:
        codes[place >= prefix] = 0
    return Words(mix(np.add.reduceat(codes, offsets)), starts, ends, first)


def hash_word_list(text: str, word_bytes: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(Texts(0, raw, np.array([0, len(raw)])), word_bytes).hashes
