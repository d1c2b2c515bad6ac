"""Words of many texts at once, as hashes in numpy arrays.

Words are runs of bytes outside space and the control characters 9 to 13, with
A-Z in lower case.  Equal words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, *range(9, 14)]] = True
# A fixed random number for every byte; upper-case letters share that of the lower-case ones.
BYTE_CODE = np.random.default_rng(20240513).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODE[65:91] = BYTE_CODE[97:123]
STEP = np.uint64(0x9E3779B97F4A7C15)
# Splitting takes about 40 times this in memory; a longer text is split as a whole.
PIECE_BYTES = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: those of text ``first + i`` lie from ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte offset in the text where each word starts
    stops: np.ndarray


def split_words(texts: pa.Array) -> Iterator[Words]:
    """Words of an Arrow text column, some whole texts at a time; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield _words_of(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def _words_of(data: np.ndarray, offsets: np.ndarray, first: int) -> Words:
    inside = ~SEPARATOR[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(first, np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none)
    bytes_at = np.flatnonzero(inside)
    firsts = np.flatnonzero(opens[bytes_at])
    lengths = np.diff(np.append(firsts, len(bytes_at)))
    place = np.arange(len(bytes_at)) - np.repeat(firsts, lengths)
    powers = np.full(int(lengths.max()), STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    hashes = mix(np.add.reduceat(BYTE_CODE[data[bytes_at]] * powers[place], firsts))
    bounds = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(first, bounds, hashes, starts - base, starts + lengths - base)
