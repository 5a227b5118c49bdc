"""Token ids of many texts, encoded word by word through a cache."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from polyscan.llm.common import bytes_of
from polyscan.llm.spans import BYTE_VALUES, prefix_sums, span_hashes

# Byte-level vocabularies write the bytes that have no visible Latin-1 character as the characters from 256 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}

_bytes = np.arange(256)
LETTER = (_bytes | 32 >= ord("a")) & (_bytes | 32 <= ord("z"))
BREAK = np.isin(_bytes, [0x20, 0x0A])
STOP = np.isin(_bytes, [ord("."), ord(",")])
# First bytes of white space, and of characters that may be.
SPACE = np.isin(_bytes, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their tokens.

    These are before a space or line break that precedes a visible
    character, between a line break and a letter, and between a letter and
    a stop or comma. Byte-level pre-tokenizers split there anyway.
    """
    cut = np.zeros(len(data) + 1, bool)
    now, before = data[1:], data[:-1]
    letter = LETTER[now]
    cut[1:-1] = letter & (before == 0x0A) | STOP[now] & LETTER[before]
    space = BREAK[data] & ~SPACE[np.append(now, 0x20)]
    space[offsets[1:][np.diff(offsets) > 0] - 1] = False  # nothing of its own text follows
    cut[:-1] |= space
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceCache:
    """Encodes texts piece by piece and remembers the ids of pieces.

    Subclasses say where a text can be cut (`cuts`) and encode one piece
    (`piece`). `slots` pieces are remembered, each in the place that its hash
    names; a new piece takes the place of an older one. The cache is emptied
    when the ids behind it fill `most` places.
    """

    def __init__(self, slots: int = 1 << 21, most: int = 1 << 23):
        self.shift = np.uint64(64 - slots.bit_length() + 1)
        self.hashes = np.zeros(slots, np.uint64)
        self.first = np.zeros(slots, np.int32)
        self.count = np.zeros(slots, np.int32)
        self.ids = np.zeros(most, "<u4")
        self.used = 0

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def piece(self, text: str) -> list[int]:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of an array of texts without nulls, and the offsets of each text's ids in them."""
        data, offsets = bytes_of(texts)
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        at = self.cuts(data, offsets)
        starts, ends = at[:-1], at[1:]
        hashes = span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
        places = (hashes >> self.shift).astype(np.int64)
        known = self.hashes[places] == hashes
        first, count = self.first[places], self.count[places]
        missing = np.flatnonzero(~known)
        if len(missing):
            new, one, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            whole = data.tobytes()
            found = [self.piece(whole[a:b].decode()) for a, b in zip(starts[missing[one]].tolist(), ends[missing[one]].tolist(), strict=True)]
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            total = int(sizes.sum())
            ids, base = self.ids, self.used
            if base + total > len(ids):
                # Start over: the pieces known so far keep their ids for this call only.
                kept = ids[:base]
                self.hashes[:] = 0
                ids, base = np.concatenate([kept, np.zeros(total, "<u4")]), len(kept)
                self.used = 0
            else:
                self.used += total
            ids[base : base + total] = np.fromiter((i for x in found for i in x), "<u4", total)
            begin = (base + np.cumsum(sizes) - sizes).astype(np.int32)
            if ids is self.ids:
                slot = places[missing[one]]
                self.hashes[slot], self.first[slot], self.count[slot] = new, begin, sizes
            first[missing], count[missing] = begin[which], sizes[which]
        else:
            ids = self.ids
        upto = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        out = ids[np.arange(upto[-1]) + np.repeat(first - upto[:-1], count)]
        return out, upto[np.searchsorted(at, offsets)]


class TextEncoder(PieceCache):
    """Encodes texts exactly as a tokenizer file says."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.one = self.tokenizer.model.tokenize
        self.lowers = self.raw("A") == self.raw("a")
        self.space = "" if self.raw(" a") == self.raw("a") else chr(BYTE_CHARACTERS[0x20])

    cuts = staticmethod(cuts)

    def raw(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def piece(self, text: str) -> list[int]:
        """Ids of one piece; words of Latin-1 letters go straight to the model."""
        spaced = text[:1] == " "
        word = text[1:] if spaced else text
        if not word.isalpha() or not word.isascii() and max(word) > "\xff":
            return self.raw(text)
        if self.lowers:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [t.id for t in self.one(self.space + word if spaced else word)]


def ids_of(path: str, texts: pa.Array, end_id: int) -> list[np.ndarray]:
    """Ids of each text with `end_id` after them."""
    ids, offsets = encoder(path).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    return np.split(ids, offsets[1:-1] + np.arange(1, len(offsets) - 1))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return TextEncoder(path)
