"""Hashes of many byte or word spans at once, by numpy."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))
_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_powers = {STEP: np.ones(1, np.uint64), UNSTEP: np.ones(1, np.uint64)}


def powers(of: np.uint64, n: int) -> np.ndarray:
    """of^0 to of^(n-1), modulo 2^64."""
    if len(_powers[of]) < n:
        with np.errstate(over="ignore"):
            factors = np.full(max(n, 1 << 20), of)
            factors[0] = 1
            _powers[of] = np.cumprod(factors)
    return _powers[of][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any span of `values` (unsigned 64-bit)."""
    sums = np.zeros(len(values) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(values * powers(STEP, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of the values behind `sums`."""
    with np.errstate(over="ignore"):
        h = (sums[ends] - sums[starts]) * powers(UNSTEP, len(sums))[starts]
        return mix(h + (ends - starts).astype(np.uint64))
