"""Array helpers that cut whole texts into words and hash them, one bounded block of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
"""A block holds this many bytes of text, or one longer text."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base of hashes and of its inverse, from 0 to `n`."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, x))) for x in (_BASE, _INVERSE))


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers_to(BLOCK_BYTES)


def byte_table(separators: bytes) -> np.ndarray:
    """Table of 256 flags that is false for `separators`: which bytes belong to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


SPACES = b" \t\n\x0b\x0c\r"
NOT_SPACE = byte_table(SPACES)
LETTERS_AND_DIGITS = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
"""For lower-cased text: digits, a to z and everything outside ASCII."""
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block(NamedTuple):
    """UTF-8 bytes of consecutive rows; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Block:
        """The same texts with A to Z in lower case."""
        return self._replace(data=_LOWER[self.data])


class Spans(NamedTuple):
    """Words (or lines) of a block: their row, and their first and end byte."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks; a null counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_spans(block: Block, inside: np.ndarray) -> Spans:
    """Longest runs of bytes that `inside` flags, never reaching over the end of a text."""
    flags = inside[block.data]
    starts = flags.copy()
    starts[1:] &= ~flags[:-1]
    ends = flags.copy()
    ends[:-1] &= ~flags[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(flags))]
    starts[edges] = flags[edges]
    ends[edges - 1] = flags[edges - 1]
    start = np.flatnonzero(starts)
    return Spans(np.searchsorted(block.offsets, start, "right") - 1, start, np.flatnonzero(ends) + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each data[start:end]; it depends on those values alone. Spans are in order and don't overlap.

    Runs of spans of up to BLOCK_BYTES values are hashed at a time, so memory doesn't follow the length of `data`.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, "right")))
        run = data[start[i] : end[j - 1]]
        powers, inverses = _block_powers() if len(run) <= BLOCK_BYTES else _powers_to(len(run))
        sums = np.zeros(len(run) + 1, np.uint64)
        np.cumsum((run.astype(np.uint64) + np.uint64(1)) * powers[: len(run)], out=sums[1:])
        low, high = start[i:j] - start[i], end[i:j] - start[i]
        out[i:j] = mix((sums[high] - sums[low]) * inverses[low] + (high - low).astype(np.uint64))
        i = j
    return out


def gram_hashes(hashes: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every k consecutive words of one row, and the index of its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, np.uint64(k))
    for j in range(k):
        total = total * _BASE + hashes[j : n + j]
    at = np.flatnonzero(row[:n] == row[k - 1 :])
    return mix(total[at]), at


def within_rows(row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """How many spans each row has, and each span's number within its row."""
    counts = np.bincount(row, minlength=rows)
    return counts, np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
