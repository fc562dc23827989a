"""Vectorised word positions and 64-bit word hashes of a batch of texts.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. All functions work on the UTF-8 bytes of many texts at once, so the
cost per text is small and no Python string is made for a word.
"""
from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240501).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of a batch: byte range and hash of each, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray  # len(texts) + 1 positions in the arrays above


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and each text's offset (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < size:
        size = max(1 << 16, 1 << (size - 1).bit_length())
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        have = _powers[base] = (out[0], out[1])
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of every text; with ``lower``, A-Z hash as a-z."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~_SPACE[data]
    head = np.zeros(n + 1, dtype=bool)  # a text begins here, or the batch ends
    head[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~head[:n]
    after = np.concatenate((solid[1:], [False])) & ~head[1:]
    start = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    up, down = _power_table(_BASE, n + 1)
    total = np.empty(n + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(codes[data] * up[:n], out=total[1:])
    return Words(start, end, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets))


def window_hashes(code: np.ndarray, k: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Hash of every run of ``k`` consecutive word hashes (empty when there are fewer)."""
    if len(code) < k:
        return np.zeros(0, np.uint64)
    up, down = _power_table(base, len(code) + 1)
    total = np.zeros(len(code) + 1, dtype=np.uint64)
    np.cumsum(code * up[: len(code)], out=total[1:])
    return mix((total[k:] - total[:-k]) * down[: len(code) - k + 1])


def text_codes(words: Words) -> np.ndarray:
    """Hash of each text's whole word sequence."""
    sizes = np.diff(words.first)
    place = np.arange(len(words.code)) - np.repeat(words.first[:-1], sizes)
    total = np.zeros(len(words.code) + 1, dtype=np.uint64)
    np.cumsum(mix(words.code + mix(place.astype(np.uint64) + np.uint64(1))), out=total[1:])
    return mix(total[words.first[1:]] - total[words.first[:-1]] + sizes.astype(np.uint64)).astype(np.int64)


def pieces(column: pa.Array, size: int = 1 << 21):
    """Consecutive ``(begin, end)`` row ranges of about ``size`` bytes of text each."""
    _, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, stop
        row = stop
