"""Suffix order with common-prefix values, by induced sorting whose queues lie on disk.

Queues are filled and read in blocks, so numpy does the work on many suffixes at once.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

from polyscan.llm.spans import mix, prefix_sums, span_hashes

CHUNK = 1 << 16
IN_MEMORY = 1 << 10

Block = tuple[np.ndarray, np.ndarray]


class DiskQueue:
    """Suffix starts and common prefixes in arrival order; all but small blocks lie in a temporary file.

    Can be read while it grows, and backwards once it is complete.
    """

    def __init__(self, file):
        self.file, self.blocks, self.tail, self.held = file, [], [], 0

    def push(self, starts: np.ndarray, shared: np.ndarray) -> None:
        self.tail.append(np.stack([starts, shared]))
        self.held += len(starts)
        if self.held >= CHUNK:
            self._close_block()

    def _close_block(self) -> None:
        block = np.concatenate(self.tail, axis=1)
        if self.held > IN_MEMORY:
            place = self.file.seek(0, 2)
            self.file.write(block.tobytes())
            block = place, self.held
        self.blocks.append(block)
        self.tail, self.held = [], 0

    def _block(self, i: int) -> Block:
        block = self.blocks[i]
        if isinstance(block, tuple):
            self.file.seek(block[0])
            block = np.frombuffer(self.file.read(16 * block[1]), np.int64).reshape(2, -1)
        return block[0], block[1]

    def __iter__(self) -> Iterator[Block]:
        i = 0
        while self.tail or i < len(self.blocks):
            if i == len(self.blocks):
                self._close_block()
            yield self._block(i)
            i += 1

    def backwards(self) -> Iterator[Block]:
        for i in range(len(self.blocks) - 1, -1, -1):
            starts, shared = self._block(i)
            yield starts[::-1], shared[::-1]


class Inducer:
    """Sorts suffixes by the order of those one character shorter: a queue per first character."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, limit: int, file):
        self.text, self.limit = text, limit
        self.before = np.append(False, wanted[:-1])  # whether the suffix one character longer is wanted
        self.queues = [DiskQueue(file) for _ in range(int(text.max()) + 1)]
        # Smallest common prefix since a queue last got a suffix; -1 before its first.
        self.since = np.full(len(self.queues), -1)

    def feed(self, starts: np.ndarray, shared: np.ndarray) -> None:
        """Take the next suffixes in order, with the characters each shares with the one before it."""
        at = np.flatnonzero(self.before[starts])
        lowest = np.minimum(self.since, shared.min())
        if len(at):
            longer = starts[at] - 1
            symbols = self.text[longer]
            order = np.argsort(symbols, kind="stable")
            at, longer, symbols = at[order], longer[order], symbols[order]
            padded = np.append(shared, self.limit)
            new = np.append(True, symbols[1:] != symbols[:-1])
            froms = np.where(new, 0, np.append(0, at[:-1] + 1))
            common = np.minimum.reduceat(padded, np.stack([froms, at + 1], axis=1).ravel())[::2]
            common[new] = np.minimum(common[new], self.since[symbols[new]])
            common = np.minimum(common + 1, self.limit)
            first = np.flatnonzero(new)
            ends = np.append(first[1:], len(at))
            lowest[symbols[first]] = np.minimum.accumulate(padded[::-1])[::-1][at[ends - 1] + 1]
            for symbol, a, b in zip(symbols[first].tolist(), first.tolist(), ends.tolist(), strict=True):
                self.queues[symbol].push(longer[a:b], common[a:b])
        self.since = lowest


def induced(text: np.ndarray, small: np.ndarray, run: np.ndarray, seeds: np.ndarray, shared: np.ndarray, limit: int) -> Iterator[Block]:
    """All suffixes from the largest to the smallest, given the order of the seeds.

    `small` marks suffixes smaller than the next one, `run` counts equal
    characters from each place. A suffix of either kind that starts with the
    same character shares just the shorter run with one of the other kind.
    """
    symbols = np.unique(text).tolist()
    lows, highs = (np.searchsorted(text[seeds], symbols, side) for side in ("left", "right"))
    with tempfile.TemporaryFile() as file:
        rising = Inducer(text, ~small, limit, file)
        for symbol, low, high in zip(symbols, lows, highs, strict=True):
            last = None
            for starts, common in rising.queues[symbol]:
                rising.feed(starts, common)
                last = starts[-1]
            if low < high:
                common = shared[low:high].copy()
                common[0] = 0 if last is None else min(run[last], run[seeds[low]], limit)
                rising.feed(seeds[low:high], common)

        falling = Inducer(text, small, limit, file)
        falling.queues[0].push(np.array([len(text) - 1]), np.array([0]))
        for symbol in reversed(symbols):
            last = None
            for starts, common in falling.queues[symbol]:
                falling.feed(starts, common)
                yield starts, common
                last = starts[-1]
            following = None
            for starts, common in rising.queues[symbol].backwards():
                if following is None:
                    following = 0 if last is None else min(run[last], run[starts[0]], limit)
                turned = np.append(following, common[:-1])
                falling.feed(starts, turned)
                yield starts, turned
                following = common[-1]


def order_of_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of names, by doubling the length they are compared on."""
    step = 1
    while names.max() + 1 < len(names):
        following = np.zeros(len(names), np.int64)
        following[:-step] = names[step:] + 1
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        step *= 2
    return np.argsort(names, kind="stable")


def suffix_order(text: np.ndarray, limit: int) -> Iterator[Block]:
    """Suffixes of `text` from the largest to the smallest: starts, and characters shared with the one before.

    Common prefixes count up to `limit` characters. The text is of small whole
    numbers and ends with a 0 that stands nowhere else. Suffixes
    smaller than their right neighbour and preceded by a larger one are
    sorted first: inducing from them in any order sorts the pieces between
    them, whose names then give their own order. All others follow from it.
    """
    n = len(text)
    if n == 1:
        yield np.array([0]), np.array([0])
        return
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    turn = turns[np.searchsorted(turns, np.arange(n))]
    small = np.append(text[turn[:-1]] < text[turn[:-1] + 1], True)
    run = turn - np.arange(n) + 1
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sums = prefix_sums(mix(text.astype(np.uint64) + np.uint64(1)))

    rough = seeds[np.argsort(text[seeds], kind="stable")]
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    found = np.concatenate([s[is_seed[s]] for s, _ in induced(text, small, run, rough, np.zeros(len(seeds), np.int64), limit)])[::-1]
    number = np.searchsorted(seeds, found)
    pieces = span_hashes(sums, found, np.append(seeds[1:], n - 1)[number] + 1)
    names = np.empty(len(seeds), np.int64)
    names[number] = np.cumsum(np.append(False, pieces[1:] != pieces[:-1]))
    seeds = seeds[order_of_names(names)]

    shared = np.zeros(len(seeds), np.int64)
    for step in (1 << b for b in range(limit.bit_length() - 1, -1, -1)):
        a, b = seeds[:-1] + shared[1:], seeds[1:] + shared[1:]
        fits = np.flatnonzero(np.maximum(a, b) + step <= n)
        same = span_hashes(sums, a[fits], a[fits] + step) == span_hashes(sums, b[fits], b[fits] + step)
        shared[1 + fits[same]] += step
    yield from induced(text, small, run, seeds, np.minimum(shared, limit), limit)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all strings of `length` characters that the text holds twice or more."""
    found, previous = [], np.zeros(1, np.int64)
    for starts, shared in suffix_order(text, length):
        again = shared >= length
        found += [starts[again], np.append(previous, starts[:-1])[again]]
        previous = starts[-1:]
    return np.unique(np.concatenate(found))
