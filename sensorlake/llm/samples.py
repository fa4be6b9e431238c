"""Folds and bounded training samples, and words for the text classifiers."""

from __future__ import annotations

import math

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text in a training sample; only the last text of each label may go beyond its part.
SAMPLE_BYTES = 64_000_000
#: Words whose scores a task remembers.
REMEMBERED = 500_000

LETTERS = regex.compile(r"\p{L}+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return LETTERS.findall((text or "").lower())


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text falls into a fold; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def sample(documents: DataFrame, label: str, rows: int, labels: DataFrame | None = None) -> list[tuple[str, object]]:
    """Texts and their labels, in about equal shares for each label, for a model to learn from.

    `documents` has `doc_id` and `text`; `label` is a column of it, or of `labels`, which has a
    row for each labelled `doc_id`. Null texts and labels are left out, copies of a row count
    once. A label's share ends after its number of rows, or with the row that brings its texts to
    its part of SAMPLE_BYTES, so that texts of any length can be learned from; each has one text
    at least. Rows are chosen by
    a hash of id and text, so a rerun learns the same; texts travel only once chosen.
    """
    place, size = F.xxhash64("doc_id", "text"), F.octet_length("text").cast("long")
    sizes = documents.where("text is not null").select("doc_id", *([label] if labels is None else []), place.alias("place"), size.alias("size"))
    if labels is not None:
        sizes = sizes.join(labels.select("doc_id", label), "doc_id")
    sizes = sizes.where(F.col(label).isNotNull()).select("place", "size", F.col(label).alias("label")).checkpoint()
    counts = sizes.groupBy("label").agg(F.count("*").alias("n")).checkpoint()
    share = max(1, rows // max(1, counts.count()))
    # Low hashes alone are ranked: about twice the share, however many rows a label has.
    low = (F.col("place") / 2.0 ** 64 + 0.5) * F.col("n") <= 2 * share + 50
    by_label = Window.partitionBy("label").orderBy("place")
    before = F.coalesce(F.sum("size").over(by_label.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = (sizes.join(counts, "label").where(low).dropDuplicates(["label", "place"])
              .select("label", "place", F.row_number().over(by_label).alias("nth"), before.alias("before"))
              .where((F.col("nth") <= share) & (F.col("before") < SAMPLE_BYTES * share // rows)).select("place", "label"))
    found = documents.select("text", place.alias("place")).join(F.broadcast(chosen), "place").dropDuplicates(["label", "place"])
    texts = sorted((r.place, r.label, r.text) for r in found.select("place", "label", "text").toLocalIterator())
    return [(text, value) for _, value, text in texts]


class Remembered(dict):
    """Values of `function(word)` kept for REMEMBERED words at most."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, word):
        value = self._function(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression of y on the columns of x, by Newton's steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        weights += step
        if abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-min(max(x, -500.0), 500.0)))
