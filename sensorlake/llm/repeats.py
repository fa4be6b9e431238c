"""Removal of long byte strings that occur more than once in a collection of texts.

A suffix array of a whole collection is never built in one place. Anchors, places
that any repeated string picks alike because they depend on its bytes only, choose
which suffixes to sort: each string of the wanted length holds one. Anchors seen once
are dropped. For the rest, Spark's shuffle and sort bring the suffixes that start with
one anchor together in order, and a stack scan over their common prefixes finds the
maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.graph import in_blocks, whole_groups
from sensorlake.llm.text import mix, pieces, utf8

#: Bytes whose hash makes a place an anchor. Must be a power of two.
ANCHOR_BYTES = 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0xD1342543DE82EF95


def text_key() -> Column:
    """The 64-bit hash of column `text`, null as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """`key, text, copies`: every different text once, null as empty; `key` is its `text_key`."""
    return documents.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).groupBy("key").agg(
        F.first("text").alias("text"), F.count("*").alias("copies"))


def without_repeats(texts: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts elsewhere.

    `texts` comes from `distinct_texts`. Texts are UTF-8 bytes; strings lie within one
    text, may overlap, and are judged on the input. Returns a row for each text:
    `key, n_bytes, n_removed, n_spans, kept`, where n_spans counts the
    maximal removed runs and `kept` (binary) joins the bytes that stay, which may end
    inside a character. A text with copies goes whole if it has `length` bytes; shorter
    texts stay as they are. `length` must be above ANCHOR_BYTES.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must be above {ANCHOR_BYTES}")
    texts = texts.select("key", "text", "copies")  # the same columns in all uses, so that texts are shuffled once
    anchors = texts.where(F.octet_length("text") >= length).mapInArrow(_anchors(length), "anchor long, key long, positions array<int>")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("total"), F.sum(F.size("positions")).alias("times")).where("times > 1").drop("times")
    places = anchors.join(repeated, "anchor").groupBy("key").agg(F.collect_list(F.struct("positions", "anchor", "total")).alias("places"))
    suffixes = texts.join(places, "key").mapInArrow(
        _suffixes(length), "anchor long, total long, key long, positions array<int>, before binary, after binary")
    order = ["anchor", "block", "after", "before"]
    spans = in_blocks(suffixes.withColumn("place", F.xxhash64("key", F.get("positions", F.lit(0)))), "total", "place").drop("place", "total").repartition(
        "anchor", "block").sortWithinPartitions(*order).mapInArrow(_maximal_repeats(length), "key long, start int, stop int")
    found = spans.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    return texts.join(found, "key", "left").select(
        "key", "text", F.when((F.col("copies") > 1) & (F.octet_length("text") >= length),
                              F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("stop")))
                              ).otherwise(F.col("spans")).alias("spans")).mapInArrow(
        _cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each `width` neighbours, by the first one's place."""
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(length: int):
    """Places whose hash is the least within some `length`-byte string around them.

    Places of one text with equal surroundings, as in a run of one phrase, make one row."""
    width = length - ANCHOR_BYTES + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = utf8(piece["text"])
            hashes, size, step = _BYTE_VALUES[data], 1, _STEP
            while size < ANCHOR_BYTES:
                hashes = hashes[:-size] * np.uint64(step) + hashes[size:]
                size, step = size * 2, step * step % (1 << 64)
            order = ((hashes * np.uint64(_STEP)) >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
            least = _sliding(order, width, np.minimum)
            for edge in offsets[1:-1]:  # no string crosses from one text into the next
                least[max(0, edge - length + 1):edge] = 0
            reached = np.concatenate([np.zeros(width - 1, np.uint32), least, np.zeros(width - 1, np.uint32)])
            at = np.flatnonzero(_sliding(reached, width, np.maximum) == order)
            row = np.searchsorted(offsets, at, "right") - 1
            anchor, around = mix(hashes[at]), np.zeros(len(at), np.uint64)
            order = np.lexsort((anchor, row))
            again = (anchor[order[1:]] == anchor[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
            for i in order[np.append(again, False) | np.append(False, again)] if len(at) else ():
                first = max(offsets[row[i]], at[i] - width + 1)
                around[i] = xxhash.xxh3_64_intdigest(data[first:min(offsets[row[i] + 1], at[i] + length)].tobytes(), int(at[i] - first))
            order = np.lexsort((at, around, anchor, row))
            at, row, anchor, around = at[order], row[order], anchor[order], around[order]
            starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1]))[:len(at)])
            yield pa.record_batch(
                [anchor[starts].view(np.int64), piece["key"].to_numpy()[row[starts]],
                 pa.ListArray.from_arrays(np.append(starts, len(at)).astype(np.int32), (at - offsets[row]).astype(np.int32))],
                ["anchor", "key", "positions"])

    return find


def _suffixes(length: int):
    """For each anchor, the bytes from it on, and those before it backwards, as far as
    a `length`-byte string that holds the anchor can reach."""
    back = length - ANCHOR_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for key, text, places in zip(piece["key"], piece["text"], piece["places"]):
                data, places = text.as_py().encode(), places.values
                positions = places.field("positions")
                firsts = positions.flatten().to_numpy()[positions.offsets.to_numpy()[:-1] - positions.offsets[0].as_py()]
                for at in range(0, len(firsts), 10_000):
                    some = firsts[at:at + 10_000]
                    yield pa.record_batch(
                        [places.field("anchor").slice(at, len(some)), places.field("total").slice(at, len(some)),
                         pa.array(np.full(len(some), key.as_py())), positions.slice(at, len(some)),
                         pa.array([data[max(0, p - back):p][::-1] for p in some], pa.binary()),
                         pa.array([data[p:p + length] for p in some], pa.binary())],
                        ["anchor", "total", "key", "positions", "before", "after"])

    return cut


def _matrix(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, and their lengths."""
    values = column.to_pylist()
    return (np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), np.uint8).reshape(-1, width),
            np.fromiter(map(len, values), np.int64, len(values)))


def _common(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the row before it; the first has 0."""
    out = np.zeros(len(rows), np.int64)
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    out[1:] = np.minimum(first, np.minimum(lengths[1:], lengths[:-1]))
    return out


def _maximal_repeats(length: int):
    """Where the strings that hold an anchor and occur elsewhere begin and end."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["anchor", "block"]):
            for first, end in _runs(bounds, 20_000):
                rows = table.slice(first, end - first)
                yield _scan(rows, bounds[(bounds >= first) & (bounds <= end)] - first, length)

    return scan


def _runs(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Neighbouring groups in runs of about `size` rows, one group at least."""
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield int(bounds[at]), int(bounds[end])
        at = end


def _scan(rows: pa.Table, bounds: np.ndarray, length: int) -> pa.RecordBatch:
    after, after_length = _matrix(rows["after"], length)
    before, before_length = _matrix(rows["before"], length)
    right, left = _common(after, after_length), _common(before, before_length)
    same = (right == after_length) & (left == before_length)
    same[1:] &= (after_length[1:] == after_length[:-1]) & (before_length[1:] == before_length[:-1])
    same[bounds[:-1]] = False
    forward, backward = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
    for first, end in zip(bounds[:-1], bounds[1:]):
        one = first + np.flatnonzero(~same[first:end])  # equal surroundings are looked at once
        if len(one) == 2:
            if right[one[1]] + left[one[1]] >= length:
                forward[one], backward[one] = right[one[1]], left[one[1]]
        elif len(one) > 2:
            forward[one], backward[one] = _extents(right[one], before[one], before_length[one], length)
    # Rows with equal surroundings repeat all of these, which is more than any other match of theirs.
    twice = same.copy()
    twice[:-1] |= same[1:]
    positions = rows["positions"].combine_chunks()
    times = positions.value_lengths().to_numpy()
    twice |= times > 1
    whole = twice & (after_length + before_length >= length)
    forward[whole], backward[whole] = after_length[whole], before_length[whole]
    found = np.repeat(np.arange(len(times)), times)
    position = positions.flatten().to_numpy()[forward[found] > 0]
    found = found[forward[found] > 0]
    return pa.record_batch([rows["key"].to_numpy()[found], (position - backward[found]).astype(np.int32),
                            (position + forward[found]).astype(np.int32)], ["key", "start", "stop"])


def _extents(right: np.ndarray, before: np.ndarray, before_length: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats reach on and back from an anchor at each of its sorted suffixes.

    `right[i]` is the common prefix of suffixes i - 1 and i. The stack holds the open
    intervals of suffixes that share a prefix. When one closes, its occurrences are
    told apart by what stands before them: those that agree far enough back form a
    maximal repeat, since the prefix cannot grow on either side for all of them.
    """
    count = len(right)
    rank = np.empty(count, np.int64)
    by_before = np.lexsort((before_length, *before.T[::-1]))
    rank[by_before] = np.arange(count)
    forward, backward = np.zeros(count, np.int64), np.zeros(count, np.int64)
    furthest = before_length.max()
    open_intervals = [(0, 0)]  # common prefix, first suffix
    for i in range(1, count + 1):
        depth = int(right[i]) if i < count else -1
        first = i - 1
        while open_intervals and open_intervals[-1][0] > depth:
            shared, first = open_intervals.pop()
            if i - first < 2 or shared + furthest < length or (backward[first:i] >= before_length[first:i]).all() and forward[first:i].all():
                continue
            members = by_before[np.sort(rank[first:i])]
            left = _common(before[members], before_length[members])
            best = np.maximum(left, np.append(left[1:], 0))
            members, best = members[best + shared >= length], best[best + shared >= length]
            forward[members] = np.maximum(forward[members], shared)
            backward[members] = np.maximum(backward[members], best)
        if not open_intervals or open_intervals[-1][0] < depth:
            open_intervals.append((depth, first))
    return forward, backward


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(piece["text"], piece["spans"]):
            data, parts, at, stop, count = text.as_py().encode(), [], 0, -1, 0
            for span in spans.as_py() or []:
                if span["start"] > stop:
                    parts.append(data[at:span["start"]])
                    count += 1
                at = stop = max(stop, span["stop"])
            parts.append(data[at:])
            kept.append(b"".join(parts))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            runs.append(count)
        yield pa.record_batch([piece["key"], *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                              ["key", "n_bytes", "n_removed", "n_spans", "kept"])
