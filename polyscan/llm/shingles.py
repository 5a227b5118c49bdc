"""Sets of word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from polyscan.llm.common import bytes_of
from polyscan.llm.spans import BYTE_VALUES, prefix_sums, span_hashes

# Small letters count as the capitals A to Z.
FOLDED = BYTE_VALUES.copy()
FOLDED[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]
GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words.

    Words are what stands between spaces and ASCII control breaks. A text
    with fewer words has one shingle of them all; one without words has none.
    """
    data, offsets = bytes_of(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    filled = np.ones(len(data) + 2, bool)
    filled[0] = filled[-1] = False
    filled[1:-1] = ~GAP[data]
    begins = filled[1:] & ~filled[:-1]
    ends = filled[:-1] & ~filled[1:]
    # Words end where their text does.
    inner = offsets[1:-1]
    touching = inner[filled[inner] & filled[inner + 1]]
    begins[touching] = ends[touching] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = prefix_sums(span_hashes(prefix_sums(FOLDED[data]), starts, stops))
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    windows = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    upto = np.concatenate([[0], np.cumsum(windows)])
    first = np.arange(upto[-1]) + np.repeat(bounds[:-1] - upto[:-1], windows)
    last = np.minimum(first + words, np.repeat(bounds[1:], windows))
    hashes = span_hashes(sums, first, last)
    return [np.unique(hashes[a:b]) for a, b in zip(upto[:-1], upto[1:], strict=True)]
