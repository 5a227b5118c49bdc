"""SentencePiece BPE ids from a table of each prefix's last token, and text from ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from polyscan.llm.common import text_batches
from polyscan.llm.tokens import PieceCache

BLANK = "▁"  # stands for a space in pieces
MOST_PAIRS = 400_000
DECODED_IDS = 1 << 18  # decoded together


class PrefixEncoder(PieceCache):
    """Encodes texts as a SentencePiece BPE model without normalization does.

    The tokens of a prefix end in one certain token: the vocabulary entry
    that ends there and may follow the last token of the prefix before it.
    Two tokens may follow each other if merging their characters gives back
    just these two. So one pass over the automaton's matches fills a table
    of last tokens, and the ids are read from it backwards.
    """

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        self.numbers, self.ranks, self.byte_ids = {}, {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.numbers[piece], self.ranks[piece] = i, -model.get_score(i)
        self.unknown = model.unk_id()
        self.follows: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.numbers:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        whole = "".join(self.numbers)
        self.lone_breaks = "\n" not in whole
        self.cuts_at_spaces = not any(BLANK in piece.lstrip(BLANK) for piece in self.numbers)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text, by merging the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, last: str, token: str) -> bool:
        pair = last, token
        if (known := self.follows.get(pair)) is None:
            if len(self.follows) >= MOST_PAIRS:
                self.follows.clear()
            known = self.follows[pair] = self.merged(last + token) == [last, token]
        return known

    def piece(self, text: str) -> list[int]:
        text = text.replace(" ", BLANK)
        if text in self.numbers and self.automaton.exists(text):
            return [self.numbers[text]]
        ending: list[list[str]] = [[] for _ in text]
        for end, token in self.automaton.iter(text):
            ending[end].append(token)
        last: list[str] = []
        for end, tokens in enumerate(ending):
            for token in tokens or (text[end],):
                start = end + 1 - len(token)
                if not start or self.may_follow(last[start - 1], token):
                    last.append(token)
                    break
            else:
                last.append(text[end])  # a character that only longer entries hold
        ids, at = [], len(text)
        while at:
            token = last[at - 1]
            at -= len(token)
            if token in self.numbers:
                ids.append(self.numbers[token])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(token.encode())]
            else:
                ids.append(self.unknown)
        return ids[::-1]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Before a space after another character, and around line breaks, if no entry spans them."""
        cut = np.zeros(len(data) + 1, bool)
        if self.cuts_at_spaces:
            # The blank sign itself ends in byte 0x81.
            cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
        if self.lone_breaks:
            breaks = data == 0x0A
            cut[:-1] |= breaks
            cut[1:] |= breaks
        cut[offsets] = True
        return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


def encode_texts(docs: DataFrame, model_path: str, end_id: int, decode: bool = False) -> DataFrame:
    """Ids of each row of `docs` (doc_id, text) by a SentencePiece BPE model, `end_id` last.

    Equals the library's result without sampling. A null or empty text has
    only the end id. Rows are encoded one by one, so repeated rows and ids
    stay as they are. Returns doc_id and ids and, with `decode`, the text
    `decoded` from them in the same task. A task holds about 1 MB of texts at
    a time, or one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            text = batch["text"]
            spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
            ids, offsets = prefix_encoder(model_path).encode(spaced)
            ids = np.insert(ids, offsets[1:], end_id).astype(np.int32)
            ends = (offsets + np.arange(len(offsets))).astype(np.int32)
            columns = {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(ends, ids)}
            if decode:
                columns["decoded"] = pa.array(decoder(model_path).decode(ids, ends), pa.string())
            yield pa.record_batch(columns)

    kinds = "doc_id BIGINT, ids ARRAY<INT>" + ", decoded STRING" * decode
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, kinds)


class Decoder:
    """Text from ids: the bytes of all pieces, without the space put before the first."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                pieces.append(b"")
            else:
                pieces.append((" ⁇ " if model.is_unknown(i) else piece.replace(BLANK, " ")).encode())
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(x) for x in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], sizes)].tobytes()
        cut = ends[offsets].tolist()
        out = []
        for a, b in zip(cut, cut[1:], strict=False):
            text = data[a + 1 : b] if data[a : a + 1] == b" " else data[a:b]
            try:
                out.append(text.decode())
            except UnicodeDecodeError:
                out.append(_with_marks(text))
        return out


def _with_marks(data: bytes) -> str:
    """Decode UTF-8, with a replacement character for each byte that belongs to no character."""
    out = []
    while data:
        try:
            out.append(data.decode())
            break
        except UnicodeDecodeError as wrong:
            out.append(data[: wrong.start].decode() + "�" * (wrong.end - wrong.start))
            data = data[wrong.end :]
    return "".join(out)


@lru_cache(maxsize=1)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def decoded(ids: Column, model_path: str) -> Column:
    """Text of an array column of ids; null for null."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        ids = np.asarray(arrays.flatten())
        ends = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(arrays), 0)), dtype=np.int64)])
        texts, first = [], 0
        while first < len(arrays):  # a bounded number of ids at a time
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODED_IDS, "right")) - 1)
            texts += decoder(model_path).decode(ids[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last
        return pc.if_else(pc.is_valid(arrays), pa.array(texts, pa.string()), None)

    return decode(ids)
