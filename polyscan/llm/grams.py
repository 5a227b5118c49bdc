"""Hashed subword features of many texts at once."""

from __future__ import annotations

import numpy as np

# Small letters and all bytes beyond ASCII stay; everything else is a word boundary.
FOLD = np.full(256, 0x20, np.uint8)
FOLD[0x61:0x7B] = FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
FOLD[0x80:] = np.arange(0x80, 0x100)


def gram_buckets(data: np.ndarray, offsets: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Bucket from 1 to 2^bits - 1 of the `order`-byte string at each place; 0 where the text ends before."""
    folded = FOLD[data].astype(np.uint64)
    codes = folded.copy()
    for i in range(1, order):
        codes[:-i] |= folded[i:] << np.uint64(8 * i)
    with np.errstate(over="ignore"):
        codes += np.uint64(order << 56)
        codes *= np.uint64(0x9E3779B97F4A7C15)
    found = np.maximum(codes >> np.uint64(64 - bits), 1).astype(np.int32)
    sizes = np.diff(offsets)
    for i in range(1, order):
        found[(offsets[1:] - i)[sizes >= i]] = 0
    return found
