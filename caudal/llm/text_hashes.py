"""Hashes of word shingles, computed over whole Arrow columns of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
"""Text that one step works on; a longer document is a step of its own."""

_RANDOM = np.random.default_rng(7)
_LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_LETTER[_SPACES] = 0
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes, offsets of the rows in them); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (split at ASCII white space, A-Z read as a-z), and words before each row's end."""
    visible = np.ones(256, dtype=bool)
    visible[_SPACES] = False
    shown = visible[data]
    first = shown.copy()
    first[1:] &= ~shown[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = shown[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = _LETTER[data[starts[0]:]] * powers[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets[1:])


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of rows as (first row, sorted distinct shingle hashes of each row).

    A row with fewer words than a shingle has its whole sequence as its only
    shingle; a row without words has none.
    """
    for row, data, offsets in text_slices(column):
        hashes, ends = word_hashes(data, offsets)
        joined = hashes[:max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            joined = joined * _STEP + hashes[k:k + len(joined)]
        joined = mixed(joined)
        sets, start = [], 0
        for end in ends:
            if end - start >= words:
                found = np.unique(joined[start:end - words + 1])
            elif end > start:
                whole = np.uint64(end - start)
                with np.errstate(over="ignore"):
                    for h in hashes[start:end]:
                        whole = whole * _STEP + h
                found = mixed(np.array([whole]))
            else:
                found = np.zeros(0, dtype=np.uint64)
            sets.append(found)
            start = end
        yield row, sets
