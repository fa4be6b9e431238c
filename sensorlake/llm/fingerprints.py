"""Spot signatures: a text's fingerprint from its wording around common words.

Each word that is common in the collection, and the start of a text, is an anchor; the
chain of the next content words after it is a signature. Navigation, numbers and markup
hold few common words, so they hardly count within a text. A text that has few throughout
gets anchors along its whole length, chosen by the hashes of its words. Two texts are alike
as far as their sets of signatures overlap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.similarity import near_duplicates
from sensorlake.llm.text import NOT_WORDING, hash_spans, mix, pieces, schema_with, words

#: Common words are the most frequent ones: so many, and so large a share of all words, at most.
COMMON_WORDS = 200
COMMON_SHARE = 0.4
#: A text has few common words if fewer than one in so many is.
FEW = 10
#: Content words in a chain.
CHAIN = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


def common_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that are most frequent in column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = words(piece["text"], NOT_WORDING)
            word, n = np.unique(hash_spans(found.data, found.starts, found.ends), return_counts=True)
            yield pa.record_batch([pa.array([None, *word.view(np.int64).tolist()], pa.int64()), np.append(len(found.starts), n)], ["word", "n"])

    # The row without a word counts all of them, so it comes first.
    rows = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), F.asc_nulls_first("word")).limit(COMMON_WORDS + 1).toArrow()
    n = rows["n"].to_numpy()
    fits = np.cumsum(n[1:]) <= COMMON_SHARE * n[:1].sum()
    return rows["word"].slice(1).to_numpy()[fits].astype(np.int64).view(np.uint64)


def signature_sets(texts: pa.Array, common_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's signatures as distinct, sorted 64-bit hashes. Every text has the
    signature of its start; a chain that meets the end stops there."""
    found = words(texts, NOT_WORDING)
    hashes = hash_spans(found.data, found.starts, found.ends)
    common = np.isin(hashes, common_hashes)
    content = np.flatnonzero(~common)
    first_content = np.searchsorted(content, found.rows)
    anchors = np.union1d(np.flatnonzero(common), content[_spread(hashes[content], first_content, np.diff(found.rows))])
    row = np.concatenate([np.arange(len(texts)), np.searchsorted(found.rows, anchors, "right") - 1])
    place = np.concatenate([first_content[:-1], np.searchsorted(content, anchors, "right")])
    signature = np.concatenate([np.zeros(len(texts), np.uint64), hashes[anchors]])
    padded = np.append(hashes[content], np.uint64(0))
    for k in range(CHAIN):
        inside = place + k < first_content[row + 1]
        signature = mix(signature * _STEP + np.where(inside, padded[np.minimum(place + k, len(content))], np.uint64(1)))
    order = np.lexsort((signature, row))
    signature, ends = signature[order], np.searchsorted(row[order], np.arange(len(texts) + 1))
    for first, end in zip(ends[:-1], ends[1:]):
        yield np.unique(signature[first:end])


def _spread(content: np.ndarray, rows: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Which content words are anchors in texts with few common words: the least hash of each
    CHAIN + 1 neighbours, so that the chains reach every word."""
    few = FEW * (n_words - np.diff(rows)) < n_words
    at = np.arange(max(0, len(content) - CHAIN))
    row = np.searchsorted(rows, at, "right") - 1
    at = at[few[row] & (at + CHAIN < rows[row + 1])]
    return np.unique(at + mix(content[at[:, None] + np.arange(CHAIN + 1)]).argmin(1))


def with_fingerprints(rows: DataFrame, columns: dict[str, str], common: np.ndarray | None = None) -> DataFrame:
    """Add a fingerprint for each text column named in `columns`, under the given name.

    `common` comes from `common_words`, by default of the first of these columns; only
    fingerprints made with the same can be compared.

    A fingerprint is the base64 text of a text's sorted signatures, 32 bits of each. Equal texts
    have equal ones; null and empty texts have that of a text without words.
    """
    if common is None:
        common = common_words(rows.select(F.col(next(iter(columns))).alias("text")))

    rows = rows.drop(*columns.values())
    return rows.mapInArrow(lambda batches: add_fingerprints(batches, columns, common), schema_with(rows, "string", *columns.values()))


def add_fingerprints(batches: Iterator[pa.RecordBatch], columns: dict[str, str], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """`with_fingerprints` for the batches of a task, to be joined with other steps in one Python worker."""
    for piece in pieces(batches, next(iter(columns))):
        for column, name in columns.items():
            found = [base64.b64encode(np.unique(s >> np.uint64(32)).astype("<u4").tobytes()).decode() for s in signature_sets(piece[column], common)]
            piece = piece.append_column(name, pa.array(found, pa.string()))
        yield piece


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the Jaccard similarity (0 to 1) of two fingerprint columns for each new column in `pairs`."""
    rows = rows.drop(*pairs)
    return rows.mapInArrow(lambda batches: add_likeness(batches, pairs), schema_with(rows, "double", *pairs))


def add_likeness(batches: Iterator[pa.RecordBatch], pairs: dict[str, tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """`with_likeness` for the batches of a task."""
    for batch in batches:
        for name, (one, other) in pairs.items():
            batch = batch.append_column(name, pa.array([likeness(a.as_py(), b.as_py()) for a, b in zip(batch[one], batch[other])], pa.float64()))
        yield batch


def likeness(one: str, other: str) -> float:
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (one, other))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def spot_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group `documents` (`doc_id, text`) whose signature sets overlap by `percent` of
    their union. Sets only meet others of similar length, and most pairs are dropped before
    their sets are compared. Returns `doc_id, n_shingles, component_id` as
    `near_duplicates` does, with signatures for shingles."""
    common = common_words(documents)
    return near_duplicates(documents, CHAIN, percent, lambda texts, _: signature_sets(texts, common))
