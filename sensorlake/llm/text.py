"""Words, shingles and hashes of whole Arrow columns of text, without a Python
loop over words. Used inside Arrow tasks by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: The ASCII white space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: The same and all ASCII punctuation, for comparing wording only.
NOT_WORDING = SPACE.copy()
NOT_WORDING[[b for b in range(128) if not chr(b).isalnum()]] = True
_GAP = re.compile(rb"[\x20\x09-\x0D]")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of text handled at once; a batch of long texts is cut into pieces of about this size.
PIECE_BYTES = 4_000_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LONG_SPAN = 1024


class Words(NamedTuple):
    """Words of several texts: `data[starts[i]:ends[i]]` is word i, and text t
    has the words from `rows[t]` to `rows[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offset in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about PIECE_BYTES, one row at least."""
    for batch in batches:
        _, offsets = utf8(batch[column])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def words(texts: pa.Array, between: np.ndarray = SPACE) -> Words:
    """Runs of bytes other than those marked in `between`, with A-Z lower-cased."""
    data, offsets = utf8(texts)
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[offsets < len(data)]  # neighbouring texts touch in `data`
    begins[edges] = inside[edges]
    edges = offsets[offsets > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(LOWER[data], starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def spans(found: Words) -> pa.Array:
    """The words themselves, as strings."""
    ends = np.cumsum(found.ends - found.starts)
    edges = np.zeros(len(found.data) + 1, np.int8)
    edges[found.starts] += 1
    edges[found.ends] -= 1
    data = found.data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIERS[1]
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLIERS[0]
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `data[starts[i]:ends[i]]`, equal for equal bytes."""
    left = ends - starts
    hashes = left.astype(np.uint64) * _MULTIPLIERS[0]
    eight = np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    for i in np.flatnonzero(left > _LONG_SPAN):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    todo = np.flatnonzero((left > 0) & (left <= _LONG_SPAN))
    at, left = starts[todo], left[todo]
    while len(todo):
        hashes[todo] = mix(hashes[todo] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return hashes


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` neighbouring values, by its first position."""
    count = max(0, len(hashes) - length + 1)
    out = hashes[:count]
    for k in range(1, length):
        out = mix(out * _MULTIPLIERS[0] + hashes[k:k + count])
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `size` words as sorted 64-bit hashes. A text
    with fewer words has its whole word sequence as its only shingle; one without
    words has none."""
    found = words(texts)
    hashes = hash_spans(found.data, found.starts, found.ends)
    runs = chain(hashes, size)
    for first, end in zip(found.rows[:-1], found.rows[1:]):
        if end - first >= size:
            yield np.unique(runs[first:end - size + 1])
        else:
            yield chain(hashes[first:end], int(end - first)) if end > first else runs[:0]


def schema_with(rows: DataFrame, kind: str, *names: str) -> StructType:
    """The columns of `rows` and new ones of one type."""
    schema = StructType(list(rows.schema.fields))
    for name in names:
        schema = schema.add(name, kind)
    return schema


def text_parts(text: str | None, size: int = 1_000_000) -> Iterator[bytes]:
    """A text's UTF-8 bytes with A-Z lower-cased, cut before white space into parts of about `size`."""
    data = (text or "").encode().lower()
    at = 0
    while at < len(data):
        gap = _GAP.search(data, at + size)
        end = gap.start() if gap else len(data)
        yield data[at:end]
        at = end
