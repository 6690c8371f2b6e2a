"""Removal of long passages that stand anywhere else too, found by sorting suffixes.

A passage of `length` bytes that starts at two places, in one text or in two, is
a repeat, and every byte that a repeat covers goes.  Sorting the suffixes of all
texts brings equal passages together.  To sort few of them:

1. Every window of `length` bytes has an anchor: the place inside it where a hash
   of the next ANCHOR bytes is least.  Equal windows have it at the same offset,
   so only suffixes that start at anchors, about one in 90, need sorting.
   Neighbouring windows with one anchor form a segment.
2. Segments that are alike as a whole are repeats without further work.  Others
   matter only if another segment has the same ANCHOR bytes at its anchor.
3. Those are sorted twice, by what follows the anchor and by what precedes it
   read backwards.  Multikey quicksort orders them to SHALLOW bytes; what is
   still equal there goes through blind tries.  The common prefixes of
   neighbours then tell for each window whether another segment agrees with it
   on both sides of the anchor.

Spark deals the segments out by anchor.  An anchor with more than GROUP_ROWS
different surroundings is judged window by window, so that no task holds it all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import whole
from starcast.session import discard, materialize

LENGTH = 200             # bytes of a passage that may stand only once
ANCHOR = 24              # bytes that decide which place in a window is its anchor
SHALLOW = 32             # bytes that multikey quicksort orders
UNIT_ROWS = 20_000       # segments that one task sorts at a time
GROUP_ROWS = 20_000      # different segments around one anchor, above which windows are counted
BLOCK_BYTES = 1 << 18    # bytes of text that are searched for anchors at once

POSITION = np.uint64(0xFFFFFFFF)


def anchored_windows(data: bytes, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first, windows, anchor, key) of each segment of the texts joined in `data`.

    `sizes` are the texts' lengths; first and anchor are positions in `data`,
    key is a hash of the bytes at the anchor.  Windows never reach into the next text.
    """
    places = len(data) - ANCHOR + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    words = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    keys = np.zeros(places, np.uint64)
    for at in range(0, ANCHOR, 8):
        keys ^= words[at:at + places]
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    least = (keys & ~POSITION) | np.arange(places, dtype=np.uint64)  # of equal hashes the first place
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:places - span + 1], least[span - width:])
    ends = np.repeat(np.cumsum(sizes), sizes)[:len(least)]
    window = np.flatnonzero(ends - np.arange(len(least)) >= length)
    if not len(window):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchor = (least[window] & POSITION).astype(np.int64)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    text = np.repeat(np.arange(len(sizes)), sizes)[window[start]]
    return text, window[start], np.diff(np.append(start, len(window))), anchor[start], keys[anchor[start]].view(np.int64)


def _find_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments of each text: where they start, how many windows they have, and hashes.

    Equal segments in a row, as in text with a short period, are one row with `times`.
    """
    for batch in batches:
        texts = [value.as_buffer() for value in batch.column("bytes")]
        sizes = np.array([text.size for text in texts], np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES, prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], len(texts)]):
            data = b"".join(texts[low:high])
            text, first, windows, anchor, key = anchored_windows(data, sizes[low:high], length)
            view = memoryview(data)
            same = np.array([xxhash.xxh64_intdigest(view[a:b]) for a, b in
                             zip(first.tolist(), (first + windows + length - 1).tolist())], np.uint64).view(np.int64)
            new = np.flatnonzero(np.append(True, (same[1:] != same[:-1]) | (text[1:] != text[:-1]))[:len(same)])
            names = pa.array([hashlib.md5(text).digest() for text in texts[low:high]], pa.binary())
            starts = np.cumsum(sizes[low:high]) - sizes[low:high]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(text[new])), pa.array(key[new]), pa.array(same[new]),
                 pa.array((first - starts[text])[new].astype(np.int32)), pa.array(windows[new].astype(np.int32)),
                 pa.array((anchor - first)[new].astype(np.int32)),
                 pa.array(np.diff(np.append(new, len(same))).astype(np.int32))],
                ["text_md5", "key", "segment", "first", "windows", "anchor", "times"])


def blind_trie_order(values: list[int], members: list[int]) -> list[int]:
    """`members`, sorted by their big-endian numbers in `values`, by way of a blind trie.

    An inner node knows only the bit in which its two sides differ.  A new string
    runs down blindly to some leaf, and one comparison with that leaf tells where
    it branches off.
    """
    root: list | None = None
    for member in members:
        value = values[member]
        if root is None:
            root = [-1, [member], None]
            continue
        node = root
        while node[0] >= 0:
            node = node[2] if value >> node[0] & 1 else node[1]
        differs = (value ^ values[node[1][0]]).bit_length() - 1
        if differs < 0:
            node[1].append(member)
            continue
        node = root
        while node[0] > differs:
            node = node[2] if value >> node[0] & 1 else node[1]
        old, leaf = node[:], [-1, [member], None]
        node[:] = [differs, old, leaf] if value >> differs & 1 else [differs, leaf, old]
    order, waiting = [], [root]
    while waiting:
        bit, low, high = waiting.pop()
        if bit < 0:
            order += low
        else:
            waiting += [high, low]
    return order


def deep_shallow_order(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, common): the sorted order of `strings` of up to `width` bytes, and how many
    leading bytes each shares with the one before it in that order."""
    bits = 8 * (width + 4)
    values = [int.from_bytes(s.ljust(width, b"\0") + len(s).to_bytes(4, "big"), "big") for s in strings]
    order: list[int] = []
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            order += group
        elif depth >= min(SHALLOW, width):
            order += blind_trie_order(values, group)
        else:
            words = [strings[member][depth:depth + 8] for member in group]
            pivot = sorted((words[0], words[len(words) // 2], words[-1]))[1]
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for member, word in zip(group, words):
                parts[(word >= pivot) + (word > pivot)].append(member)
            waiting += [(parts[2], depth), (parts[1], depth + 8), (parts[0], depth)]
    common = [0] * len(order)
    for at in range(1, len(order)):
        a, b = order[at - 1], order[at]
        shared = (bits - (values[a] ^ values[b]).bit_length()) // 8
        common[at] = min(shared, len(strings[a]), len(strings[b]))
    return np.array(order, np.int64), np.array(common, np.int64)


def repeated_windows(bodies: list[bytes], anchors: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each segment and offset of the anchor in a window, whether that window stands in another segment too."""
    after = deep_shallow_order([body[at:at + length] for body, at in zip(bodies, anchors)], length)
    before = deep_shallow_order([body[:at + ANCHOR][::-1] for body, at in zip(bodies, anchors)], length)
    repeated = np.zeros((len(bodies), length - ANCHOR + 1), bool)
    alike = np.empty((2, len(bodies)), np.int64)
    for offset in range(length - ANCHOR + 1):
        there = np.flatnonzero((anchors >= offset) & (anchors - offset < windows))
        if len(there) < 2:
            continue
        for side, ((order, common), need) in enumerate(((after, length - offset), (before, offset + ANCHOR))):
            alike[side, order] = np.cumsum(common < need)
        pair = alike[0, there] * (len(bodies) + 1) + alike[1, there]
        order = np.argsort(pair)
        equal = np.append(False, pair[order][1:] == pair[order][:-1])
        repeated[there[order], offset] = equal | np.append(equal[1:], False)
    return repeated


def _sort_segments(table: pa.Table, length: int) -> pa.Table:
    """Runs of repeated windows, as (key, segment, start, stop), of segments that stand only once."""
    anchors, windows = (table.column(name).to_numpy().astype(np.int64) for name in ("anchor", "windows"))
    found = repeated_windows(table.column("body").to_pylist(), anchors, windows, length)
    found[table.column("copies").to_numpy() > 1] = False
    edges = np.diff(np.pad(found[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1]
    first = anchors[row] - (length - ANCHOR)  # the window in which the anchor comes last
    return pa.table({"key": table.column("key").take(pa.array(row)), "segment": table.column("segment").take(pa.array(row)),
                     "start": pa.array((first + low).astype(np.int32)), "stop": pa.array((first + high).astype(np.int32))})


def _name_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A 128-bit name of each window of each segment."""
    for batch in batches:
        for key, segment, body, windows in zip(*(batch.column(c).to_pylist() for c in ("key", "segment", "body", "windows"))):
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * windows), pa.array([segment] * windows), pa.array(range(windows), pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(body[at:at + length]) for at in range(windows)], pa.binary())],
                ["key", "segment", "start", "window"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the runs of windows in `repeats`."""
    for batch in batches:
        rows = []
        for text, copies, repeats in zip(*(batch.column(c).to_pylist() for c in ("bytes", "copies", "repeats"))):
            if copies > 1 and len(text) >= length:
                repeats = [{"start": 0, "stop": len(text) - length + 1}]
            kept, end, spans = [], 0, 0
            for start, stop in sorted((r["start"], r["stop"] + length - 1) for r in repeats or []):
                if start > end or not spans:
                    kept.append(text[end:start])
                    spans += 1
                end = max(end, stop)
            left = b"".join([*kept, text[end:]])
            rows.append((len(text), len(text) - len(left), spans, left, hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_md5"), *map(pa.array, columns[:3], [pa.int64()] * 3), pa.array(columns[3], pa.binary()),
             pa.array(columns[4], pa.string())],
            ["text_md5", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def _name(text: Column) -> Column:
    return F.unhex(F.md5(text))


def repeated_runs(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """(text_md5, start, stop): runs of windows of each distinct text that stand elsewhere too."""
    bodies = documents.select(whole(text).cast("binary").alias("bytes"))
    segments = materialize(bodies.mapInArrow(
        lambda batches: _find_segments(batches, length),
        "text_md5 binary, key bigint, segment bigint, first int, windows int, anchor int, times int"), "passage-segments")
    shared = (segments.groupBy("key").agg(F.sum("times").alias("seen"), F.min("segment").alias("low"), F.max("segment").alias("high"))
              .where("seen > 1").select("key", (F.col("low") != F.col("high")).alias("varied")))
    live = materialize(segments.join(shared, "key"), "passage-candidates")
    discard(segments)

    # Segments whose anchors stand in different surroundings, each once, with a text that holds it.
    place = F.struct("text_md5", "first", "windows", "anchor")
    varied = materialize(live.where("varied").groupBy("key", "segment").agg(
        F.sum("times").alias("copies"), F.min(place).alias("place")), "passage-surroundings")
    crowded = varied.groupBy("key").count().where(F.col("count") > GROUP_ROWS).select("key", F.lit(True).alias("crowded"))
    asked = (varied.join(crowded, "key", "left")
             .groupBy("place.text_md5").agg(F.collect_list(F.struct("key", "segment", "copies", "crowded", "place")).alias("asked")))
    bytes_of = lambda ask: F.substring("bytes", ask["place"]["first"] + 1, ask["place"]["windows"] + length - 1)
    pieces = materialize(
        _distinct_texts(documents, text).join(asked, "text_md5").select(F.inline(F.transform("asked", lambda ask: F.struct(
            ask["key"].alias("key"), ask["segment"].alias("segment"), ask["copies"].alias("copies"),
            ask["crowded"].alias("crowded"), ask["place"]["windows"].alias("windows"),
            ask["place"]["anchor"].alias("anchor"), bytes_of(ask).alias("body"))))), "passage-pieces")

    units = varied.count() // UNIT_ROWS + 1
    ranges = "key bigint, segment bigint, start int, stop int"
    partly = (pieces.where("crowded IS NULL").groupBy(F.pmod(F.xxhash64("key"), F.lit(units)))
              .applyInArrow(lambda table: _sort_segments(table, length), ranges))
    if not pieces.where("crowded").isEmpty():
        named = materialize(pieces.where("crowded").mapInArrow(
            lambda batches: _name_windows(batches, length), "key bigint, segment bigint, start int, window binary"), "passage-windows")
        again = named.groupBy("window").count().where("count > 1").select("window")
        partly = partly.union(named.join(again, "window").select("key", "segment", "start", F.col("start") + 1))
    whole_segments = (live.groupBy("key", "segment").agg(F.sum("times").alias("copies")).where("copies > 1")
                      .select("key", "segment", F.lit(0).alias("start"), F.lit(None).cast("int").alias("stop")))
    return live.join(partly.union(whole_segments), ["key", "segment"]).select(
        "text_md5", (F.col("first") + F.col("start")).alias("start"),
        (F.col("first") + F.coalesce("stop", F.col("windows") * F.col("times"))).alias("stop"))


def _distinct_texts(documents: DataFrame, text: str) -> DataFrame:
    """(text_md5, bytes, copies) of each distinct text."""
    return (documents.select(_name(whole(text)).alias("text_md5"), whole(text).cast("binary").alias("bytes"))
            .groupBy("text_md5").agg(F.first("bytes").alias("bytes"), F.count("*").alias("copies")))


def remove_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, into: str = "rest") -> DataFrame:
    """Each document's columns and, as the struct `into`, its text without repeated passages.

    The struct holds n_bytes, n_removed and n_spans (runs of removed bytes), kept
    (the remaining bytes joined, which may cut a character) and kept_sha256.
    Repeats are judged on the texts as given, so all places of a passage go.
    Null texts count as empty; a text of under `length` bytes stays whole, even
    if it has copies.  An empty table gives no rows.
    """
    runs = (repeated_runs(documents, text, length)
            .groupBy("text_md5").agg(F.collect_set(F.struct("start", "stop")).alias("repeats")))
    left = _distinct_texts(documents, text).join(runs, "text_md5", "left").mapInArrow(
        lambda batches: _cut(batches, length),
        "text_md5 binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
    rest = left.select(F.col("text_md5").alias("__text_md5"),
                       F.struct("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256").alias(into))
    return (documents.withColumn("__text_md5", _name(whole(text))).join(rest, "__text_md5").drop("__text_md5"))
