"""Words of whole text batches and their hashes, computed in numpy on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; in UTF-8 those bytes never occur inside another
character. Texts stay bytes: no Python string is made per text or word.

Hashes are polynomial over a random value per byte (or per word), modulo 2^64,
so the hash of any span comes from two prefix sums. They are the same in every
process, and are used as 64-bit identities of words and word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13  # odd, so powers of it can be inverted modulo 2^64
SLICE_BYTES = 1 << 19      # texts are handled together up to this size, longer ones alone

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` to the powers 0, 1, 2, ... and their inverses, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]))
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal spans wherever they lie."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(index of the first text, bytes, offsets)`` of consecutive texts; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(byte_buffer, np.uint8) if byte_buffer else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie one after the other in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    begins, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A hash per word; ``lower`` takes A-Z as a-z."""
    table = LOWER_VALUES if lower else BYTE_VALUES
    return span_hashes(table[words.data], words.starts, words.ends)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """The first word of every run of ``size`` consecutive words inside one text."""
    lengths = np.diff(first)
    counts = np.maximum(lengths - size + 1, 0)
    return np.arange(counts.sum()) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``start, start + 1, ...`` of the given lengths, in order."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
