"""Words of whole texts as arrays, for the operators that read every word.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]`` in a text's UTF-8 form.
Texts are taken from Arrow columns in blocks of a few megabytes, so a task's
memory follows its longest text and not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that part words without punctuation: all of ASCII but letters and digits.
BORDERS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class TextBlock(NamedTuple):
    """Consecutive texts of one column: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of the words of a block; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; null counts as empty.

    Memory of earlier columns goes back to the system first: Arrow would keep it for
    as long as the Python worker lives, next to all that later steps need.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: TextBlock, space: np.ndarray = SPACE) -> Words:
    """Spans of the words in a block; ``space`` marks the bytes that separate them."""
    solid = ~space[block.data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(solid))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers under which every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = mix(eight[starts] & _LOW_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64)
    at, rest = 8, np.flatnonzero(left > 8)
    while len(rest):
        part = eight[starts[rest] + at] & _LOW_BYTES[np.minimum(left[rest] - at, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) ^ part)
        at += 8
        rest = rest[left[rest] > at]
    return mix(hashes)


def hash_runs(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive values; one per start, across text edges too."""
    if len(values) < length:
        return np.empty(0, dtype=np.uint64)
    factor = np.uint64(2 * seed + 0x9E3779B97F4A7C15)
    count = len(values) - length + 1
    runs = values[:count].copy()
    for step in range(1, length):
        runs *= factor
        runs += values[step : step + count]
    return mix(runs)


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """For every word of a block, whether a run of ``length`` words of its own text starts there."""
    total = int(bounds[-1])
    inside = np.ones(total, dtype=bool)
    for back in range(1, length):
        ends = bounds[1:] - back
        inside[ends[ends >= bounds[:-1]]] = False
    return inside
