"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import bytes_of, join_groups, stored, text_batches
from polyscan.llm.spans import BYTE_VALUES, mix, prefix_sums, span_hashes
from polyscan.llm.suffixes import repeated_starts

GRAM = 32
LOW = (1 << 24) - 1
MOST = 1 << 20  # bytes of different segments of one anchor that are sorted together
SEGMENTS = "anchor BIGINT, context BIGINT, doc_id BIGINT, start BIGINT, starts BIGINT, place BIGINT"
TEXTS = "anchor BIGINT, doc_id BIGINT, start BIGINT, place BIGINT, bytes BINARY"
SPANS = "doc_id BIGINT, start BIGINT, stop BIGINT"


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the starts of all `length`-byte strings by the anchor in them.

    The anchor is the 32-byte piece with the smallest hash, the last one if
    several are equal, so equal strings have the same anchor at the same
    place. Strings that follow each other with one anchor form a segment.
    Returns text number, start in the text, number of starts, hashes of the
    anchor and of all bytes that the segment's strings cover, and the
    anchor's place in the text.
    """
    none = tuple(np.zeros(0, np.int64) for _ in range(6))
    if len(data) < length:
        return none
    sums = prefix_sums(BYTE_VALUES[data])
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    keys = grams & ~np.uint64(LOW) | (LOW - (at & LOW)).astype(np.uint64)
    reach, window = 1, length - GRAM + 1
    while reach < window:
        step = min(reach, window - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    at = at[: len(keys)]
    anchors = at + (LOW - (keys & np.uint64(LOW)).astype(np.int64) - at & LOW)
    owner = np.searchsorted(offsets, at, "right") - 1
    valid = at + length <= offsets[owner + 1]
    at, anchors, owner = at[valid], anchors[valid], owner[valid]
    if not len(at):
        return none
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])]))
    counts = np.diff(np.append(new, len(at)))
    first, anchor = at[new], anchors[new]
    covered = mix(span_hashes(sums, first, first + counts + length - 1) ^ mix((anchor - first).astype(np.uint64)))
    begin = offsets[owner[new]]
    return owner[new], first - begin, counts, grams[anchor].view(np.int64), covered.view(np.int64), anchor - begin


def split_segments(data: np.ndarray, parts: tuple[np.ndarray, ...], width: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut segments of one text so that their strings share more than the `width` bytes of the anchor.

    `parts` has anchor, start, starts and place of each segment. What a
    string has besides the anchor lies at least by half on one side of it, so
    the anchor grows by that half. Equal strings grow on the same side and
    stay together. Returns anchor, context, start, starts and place.
    """
    anchor, start, starts, place = parts
    more = (length - width + 1) // 2
    sums = prefix_sums(BYTE_VALUES[data])
    turn = np.clip(place - more + 1, start, start + starts)  # strings before it grow to the left
    first = np.concatenate([start, turn])
    counts = np.concatenate([turn - start, start + starts - turn])
    at = np.concatenate([place - more, place])
    path = mix(np.concatenate([anchor, anchor]).view(np.uint64) ^ np.repeat(np.array([1, 2], np.uint64), len(start)))
    some = counts > 0
    first, counts, at, path = first[some], counts[some], at[some], path[some]
    grown = mix(span_hashes(sums, at, at + width + more) ^ path)
    covered = mix(span_hashes(sums, first, first + counts + length - 1) ^ mix((at - first).astype(np.uint64) ^ grown))
    return grown.view(np.int64), covered.view(np.int64), first, counts, at


def _segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            owner, start, starts, anchor, context, place = segments(*bytes_of(batch["text"]), length)
            columns = [pa.array(anchor), pa.array(context), batch["doc_id"].take(pa.array(owner)), pa.array(start), pa.array(starts), pa.array(place)]
            yield pa.record_batch(columns, [x.split()[0] for x in SEGMENTS.split(", ")])

    return run


def _split(length: int, width: int):
    """Task function: finer segments of segments given with their bytes, by longer anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in (SEGMENTS + ", bytes BINARY").split(", ")]
        for batch in text_batches(batches, "bytes"):
            rows = []
            for row in batch.to_pylist():
                data, base = row["bytes"], row["start"]
                parts = tuple(np.array([x], np.int64) for x in (row["anchor"], 0, len(data) - length + 1, row["place"] - base))
                found = split_segments(np.frombuffer(data, np.uint8), parts, width, length)
                for anchor, context, start, starts, place in zip(*(x.tolist() for x in found), strict=True):
                    rows.append((anchor, context, row["doc_id"], base + start, starts, base + place, data[start : start + starts + length - 1]))
            if rows:
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def _cut(length: int):
    """Task function: the bytes that each segment of a document covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            for row in batch.to_pylist():
                text = row["text"].encode()
                parts = sorted(row["parts"], key=lambda p: p["start"])
                numbers = {x: pa.array([p[x] for p in parts], pa.int64()) for x in ("anchor", "start", "place")}
                cut = pa.array([text[p["start"] : p["start"] + p["starts"] + length - 1] for p in parts], pa.binary())
                doc = pa.array([row["doc_id"]] * len(parts), pa.int64())
                yield pa.record_batch({"anchor": numbers["anchor"], "doc_id": doc, "start": numbers["start"], "place": numbers["place"], "bytes": cut})

    return run


def runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last numbers of the runs without gaps in a sorted array."""
    gaps = np.flatnonzero(np.diff(places) != 1)
    return places[np.concatenate([[0], gaps + 1])], places[np.append(gaps, len(places) - 1)]


def shard_repeats(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Starts of all strings of `length` bytes that some texts hold twice or more, judged by suffix order.

    Hashes of all such strings pick out what is worth sorting: for each hash
    that occurs more than once, the text around two of its places.
    """
    at = np.arange(max(0, len(data) - length + 1))
    at = at[at + length <= offsets[np.searchsorted(offsets, at, "right")]] if len(at) else at
    if not len(at):
        return at
    hashes = span_hashes(prefix_sums(BYTE_VALUES[data]), at, at + length)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    again, before = np.append(False, same), np.append(same, False)
    second = again & ~np.append(False, again[:-1])
    chosen = np.sort(at[order[(before & ~again) | second]])
    if not len(chosen):
        return chosen
    first, last = runs(chosen)  # starts in different texts are never neighbours
    sizes = last - first + length + 1  # with a separator
    places = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) + np.repeat(first - places, sizes)
    text = np.append(data[np.minimum(source, len(data) - 1)].astype(np.int16) + 2, 0).astype(np.int16)
    text[places + sizes - 1] = 1
    found = repeated_starts(text, length)
    part = np.searchsorted(places, found, "right") - 1
    inside = found + length < (places + sizes)[part]  # not across a separator
    sure = (first - places)[part[inside]] + found[inside]
    known = np.unique(hashes[np.searchsorted(at, sure)])
    return at[np.isin(hashes, known)]


def _repeats(length: int, most: int = MOST):
    """Task function: spans of the strings that a shard holds twice or more.

    Rows come in order of their anchor. Whole anchors are taken together
    until they hold `most` bytes, which bounds the memory of a task.
    """

    def spans(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        data, offsets = bytes_of(rows["bytes"].combine_chunks())
        found = shard_repeats(data, offsets, length)
        if len(found):
            first, last = runs(found)  # starts in different texts are never neighbours
            part = np.searchsorted(offsets, first, "right") - 1
            start = rows["start"].to_numpy()[part] + first - offsets[part]
            doc = rows["doc_id"].combine_chunks().take(pa.array(part))
            yield pa.record_batch([doc, pa.array(start), pa.array(start + last - first + length)], ["doc_id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_batches(batches, "bytes", most):
            anchors = batch["anchor"].to_numpy()
            # What belongs to the last anchor may go on in the next batch.
            edge = int(np.searchsorted(anchors, anchors[-1]))
            if size + batch.nbytes >= most and (edge or held and held[-1]["anchor"][-1].as_py() != anchors[0]):
                yield from spans([*held, batch.slice(0, edge)])
                held, size = [], 0
                batch = batch.slice(edge)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield from spans(held)

    return run


def shared_segments(docs: DataFrame, length: int, most: int = MOST) -> tuple[DataFrame, DataFrame]:
    """Spans that repeat as a whole, and the bytes (anchor, doc_id, start, place, bytes) of segments that may share strings.

    Strings can only be equal if their anchors are. Anchors whose different
    segments have more than `most` bytes are made longer, until they have
    less or cover whole strings. Documents are only read for the first
    anchors; longer ones are found in the bytes of the segments.
    """
    found = stored(docs.mapInArrow(_segments(length), SEGMENTS), "segments")
    width, spans, texts = GRAM, None, None
    while True:
        fields = ["doc_id", "start", "starts", "place", *(["bytes"] if texts else [])]
        anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1"), "anchors")
        shared = stored(join_groups(found, anchors, "anchor", "size").drop("size"), "shared-segments")
        contexts = shared.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(F.struct(*fields)).alias("one"))
        contexts = stored(contexts, "contexts")
        whole = join_groups(shared.drop("anchor", "bytes"), contexts.where("copies > 1").select("context", "copies"), "context", "copies")
        whole = whole.select("doc_id", "start", (F.col("start") + F.col("starts") + (length - 1)).alias("stop"))
        spans = spans.unionByName(whole) if spans else whole

        n_bytes = F.sum(F.col("one.starts") + (length - 1)).alias("n_bytes")
        mixed = contexts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"), n_bytes)
        mixed = stored(mixed.where("kinds > 1 AND least = 1").drop("least"), "mixed-anchors")
        parts = join_groups(contexts, mixed.drop("n_bytes"), "anchor", "kinds").select("anchor", *(f"one.{x}" for x in fields))
        if not texts:
            part = F.struct("anchor", "start", "starts", "place")
            by_doc = stored(parts.groupBy("doc_id").agg(F.collect_list(part).alias("parts")), "segments-by-document")
            parts = docs.join(by_doc, "doc_id").mapInArrow(_cut(length), TEXTS)
        parts = stored(parts.select(*(x.split()[0] for x in TEXTS.split(", "))), "shard-texts")
        large = stored(mixed.where((F.col("n_bytes") > most) & F.lit(width < length)).select("anchor", F.col("kinds").alias("size")), "large-anchors")
        # Each large anchor has over `most` bytes, so there are few beside the texts; Spark broadcasts them if they are small.
        small = parts.join(large, "anchor", "left_anti")
        texts = texts.unionByName(small) if texts else small
        if large.isEmpty():
            return spans, texts
        found = stored(join_groups(parts, large, "anchor", "size").drop("size").mapInArrow(_split(length, width), SEGMENTS + ", bytes BINARY"), "segments")
        width += (length - width + 1) // 2


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, start, stop), in bytes, of all strings of `length` bytes that `docs` holds twice or more.

    Spans may overlap. Equal strings share an anchor. Segments that are equal
    as a whole repeat with all their strings. Where only some segments of an
    anchor differ, one copy of each goes to a shard, and the order of the
    shard's suffixes shows which strings they have in common.
    """
    spans, texts = shared_segments(docs, length)
    shards = texts.repartition("anchor").sortWithinPartitions("anchor")
    return spans.unionByName(shards.mapInArrow(_repeats(length), SPANS))


def _remove(whole_characters: bool):
    """Task function: texts without the spans given with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            removed, counts, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, out, at, runs, gone = text.encode(), [], 0, 0, 0
                stop = -1
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    first, last = span["start"], span["stop"]
                    if whole_characters:  # bytes from 0x80 to 0xBF go on with a character
                        while data[first] & 0xC0 == 0x80:
                            first -= 1
                        while last < len(data) and data[last] & 0xC0 == 0x80:
                            last += 1
                    if first > stop:
                        out.append(data[at:first])
                        runs += 1
                    gone += max(0, last - max(stop, first))
                    at = stop = max(stop, last)
                out.append(data[at:])
                removed.append(gone)
                counts.append(runs)
                kept.append(b"".join(out))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            sizes = np.diff(bytes_of(batch["text"])[1])
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())], names)

    return run


def without_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Remove from `docs` (doc_id, text) every byte of a `length`-byte string that also starts elsewhere.

    Texts are taken as UTF-8, null as empty; strings may overlap and repeat
    within one document, but don't cross documents. All copies go, and
    matches are judged on the texts as given. Returns doc_id, n_bytes,
    n_removed, n_spans (runs removed) and kept (the remaining bytes, which
    may begin or end inside a character, unless `whole_characters` removes
    the rest of such characters too). Rows that repeat a doc_id repeat each
    other's text; rows without one stay whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = stored(repeated_spans(texts, length), "spans").distinct()
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kinds = "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY"
    return texts.join(by_doc, "doc_id", "left").mapInArrow(_remove(whole_characters), kinds)
