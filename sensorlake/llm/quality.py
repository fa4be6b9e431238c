"""A quality classifier on statistics of a text's form: a regularised quadratic
discriminant. Each class is a normal distribution of transformed statistics, with a
covariance shrunk towards that of both classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import chain, hash_spans, pieces, utf8, words

#: Kinds of ASCII characters whose shares of a text are statistics.
KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "end": ".?", "comma": ",;:", "shout": "!", "space": " ", "line": "\n",
    "bar": "|<>{}[]()=/\\_", "symbol": "#$%&*+@^~", "quote": "\"'`-",
}
STATISTICS = [*KINDS, "other", "words", "word_length", "distinct_words", "distinct_pairs", "commonest_word", "distinct_lines"]
#: How far a class covariance is moved towards the common one, and that towards a diagonal.
SHRINK = 0.1
_KIND = np.full(256, len(KINDS))
for _k, _characters in enumerate(KINDS.values()):
    _KIND[[ord(c) for c in _characters]] = _k
_KIND[128:] = len(KINDS) + 1


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text, transformed to be nearly normal."""
    data, offsets = utf8(texts)
    count = len(texts)
    row = np.repeat(np.arange(count), np.diff(offsets))
    kinds = np.bincount(row * (len(KINDS) + 2) + _KIND[data], minlength=count * (len(KINDS) + 2)).reshape(count, -1)
    sizes = np.diff(offsets)
    found = words(texts)
    n_words = np.diff(found.rows)
    hashes = hash_spans(found.data, found.starts, found.ends)
    owner = np.repeat(np.arange(count), n_words)
    letters = np.bincount(owner, found.ends - found.starts, count)
    distinct, commonest = _distinct(hashes, owner, count)
    pairs, _ = _distinct(chain(hashes, 2), owner[:-1], count)
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1][sizes > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    lines = row[starts]
    distinct_lines, _ = _distinct(hash_spans(data, starts, np.where(data[ends - 1] == 10, ends - 1, ends)), lines, count)
    share = lambda part, whole: np.log((part + 0.5) / (whole - part + 1.5))
    columns = [share(kinds[:, k], sizes) for k in (*range(len(KINDS)), len(KINDS) + 1)]
    columns += [np.log(n_words + 1), np.log((letters + 5) / (n_words + 1)), share(distinct, n_words), share(pairs, n_words),
                share(commonest, n_words), share(distinct_lines, np.bincount(lines, minlength=count))]
    return np.stack(columns, 1)


def _distinct(hashes: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different values each owner has, and how often its commonest one occurs."""
    if not len(hashes):
        return np.zeros(count, np.int64), np.zeros(count, np.int64)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]))
    commonest = np.zeros(count, np.int64)
    np.maximum.at(commonest, owner[first], np.diff(np.append(first, len(hashes))))
    return np.bincount(owner[first], minlength=count), commonest


def with_statistics(documents: DataFrame) -> DataFrame:
    """`doc_id` and the `statistics` of each row's whole `text`; null is an empty text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values = statistics(piece["text"])
            yield pa.record_batch([piece["doc_id"], pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(pa.list_(pa.float64()))],
                                  ["doc_id", "statistics"])

    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {dict(documents.dtypes)['doc_id']}, statistics array<double>")


class QualityModel:
    """Two normal distributions, from each class's count, sums and sums of products."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        size = len(STATISTICS)
        empty = (0.0, np.zeros(size), np.zeros((size, size)))
        classes = [moments.get(k, empty) for k in (0, 1)]
        total = sum(n for n, _, _ in classes)
        means = [s / max(n, 1) for n, s, _ in classes]
        scatters = [p - n * np.outer(m, m) for (n, _, p), m in zip(classes, means)]
        common = sum(scatters) / max(total, 1)
        common = (1 - SHRINK) * common + SHRINK * np.diag(np.diag(common)) + 1e-3 * np.eye(size)
        self.means, self.factors, self.offsets = [], [], []
        for (n, _, _), mean, scatter in zip(classes, means, scatters):
            weight = n / (n + size) * (1 - SHRINK)
            factor = np.linalg.cholesky(weight * scatter / max(n, 1) + (1 - weight) * common)
            self.means.append(mean if n else sum(s for _, s, _ in classes) / max(total, 1))
            self.factors.append(np.linalg.inv(factor))
            self.offsets.append(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum())

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        zero, one = (offset - 0.5 * (((values - mean) @ factor.T) ** 2).sum(1)
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets))
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def train(labelled: DataFrame) -> QualityModel:
    """Learn from every row of `statistics, quality` (0 or 1; null is ignored). Each task
    sends its sums alone, so all labelled rows count."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["statistics"].to_pylist(), float).reshape(batch.num_rows, len(STATISTICS))
            values = np.column_stack([np.ones(len(values)), values])
            quality = batch["quality"].to_numpy()
            products = [(k, (values[quality == k].T @ values[quality == k]).ravel()) for k in (0, 1)]
            yield pa.record_batch([np.repeat([k for k, _ in products], len(products[0][1])), np.tile(np.arange(len(products[0][1])), 2),
                                   np.concatenate([p for _, p in products])], ["quality", "at", "value"])

    rows = labelled.where("quality in (0, 1)").select("statistics", F.col("quality").cast("int").alias("quality")).mapInArrow(
        sums, "quality long, at long, value double").groupBy("quality", "at").agg(F.sum("value").alias("value")).collect()
    size = len(STATISTICS) + 1
    found = {k: np.zeros(size * size) for k in (0, 1)}
    for quality, at, value in rows:
        found[quality][at] = value
    found = {k: v.reshape(size, size) for k, v in found.items()}
    return QualityModel({k: (v[0, 0], v[0, 1:], v[1:, 1:]) for k, v in found.items()})


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id, score` for each row of `with_statistics`: the probability of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["statistics"].to_pylist(), float).reshape(batch.num_rows, len(STATISTICS))
            yield pa.record_batch([batch["doc_id"], model.score(values)], ["doc_id", "score"])

    return measured.mapInArrow(score, f"doc_id {dict(measured.dtypes)['doc_id']}, score double")
