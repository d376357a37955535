"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes other than space and the controls 0x09 to 0x0D. Everything works
on blocks of about a megabyte of text, so the memory a task needs follows its longest single
document and not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def strings(column: pa.Array, at_once: int = 256) -> Iterator[str]:
    """The texts of a column, null as empty, of which only a few exist as Python strings at a time."""
    for first in range(0, len(column), at_once):
        for text in column.slice(first, at_once).to_pylist():
            yield text or ""


class Block(NamedTuple):
    """The texts of rows `first` to `last` (exclusive) as one byte array and their offsets in it."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, row within the block, and byte span of every word, in text order."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    table = np.full((2, n), _BASE, np.uint64)
    table[1] = pow(_BASE, -1, 1 << 64)
    table[:, 0] = 1
    return np.multiply.accumulate(table, axis=1, out=table)


@lru_cache(maxsize=1)
def _usual_powers() -> np.ndarray:
    return _power_table(BLOCK_BYTES + 1)


def powers(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, enough for a block of n bytes. Only those for a usual
    block are kept; a longer text's last as long as its own block."""
    return _usual_powers() if n <= BLOCK_BYTES + 1 else _power_table(n)


def words(block: Block, lower: bool = True) -> Words:
    """All words of a block; `lower` folds A-Z first. No word crosses from one text to the next."""
    data = _LOWER[block.data] if lower else block.data
    inside = ~_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = block.offsets[:-1]
    before[edges[edges < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = block.offsets[1:] - 1
    after[edges[edges >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    return Words(mix((total[ends] - total[starts]) * inverse[starts]), rows, starts, ends)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of `width` words, by row; a text with fewer words has its whole
    word sequence as its only shingle, and a text without words has none."""
    hashes, rows = found.hashes, found.rows
    n = max(len(hashes) - width + 1, 0)
    whole = rows[:n] == rows[len(rows) - n :]
    out, owners = [_fold(hashes, np.flatnonzero(whole), width)], [rows[:n][whole]]
    counts = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    firsts = np.cumsum(counts) - counts
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            out.append(_fold(hashes, firsts[short], size))
            owners.append(short)
    if len(out) == 1:
        return out[0], owners[0]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(out)[order], owner[order]


def _fold(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """One hash for the `width` words that start at each of the given word positions."""
    total = np.full(len(at), width, np.uint64)
    for k in range(width):
        total = (total ^ hashes[at + k]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return total


def by_row(values: np.ndarray, rows: np.ndarray, n_rows: int) -> Iterator[np.ndarray]:
    """The values of each row, for values that are sorted by row."""
    bounds = np.searchsorted(rows, np.arange(n_rows + 1))
    for i in range(n_rows):
        yield values[bounds[i] : bounds[i + 1]]
