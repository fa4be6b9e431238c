"""Spelling variants: words that differ by one letter, and the common form of rare ones.

One inserted, deleted or replaced letter changes the letter counts of a word by two at
most. Words are therefore points in a space of letter counts, kept in k-d trees, and a
search for a word's neighbours skips every box that lies further off. What the counts
let through is verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.graph import whole_groups
from sensorlake.llm.text import text_parts

#: Runs of Latin letters, signs between them included as they stand in Latin-1.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Different runs that a task counts before it passes them on.
COUNTED = 500_000
#: Words to a cell of the tree that deals them to tasks.
CELL_WORDS = 50_000
#: About so many words, chosen by their hashes, from which the splits of that tree are read.
SAMPLE_WORDS = 20_000
#: Points of a leaf inside a task, and pairs that are verified together.
_LEAF = 24
_PAIRS = 200_000
#: Letters are counted modulo this number and up to the next one, which only lowers distances.
_COUNTS = 32
_MOST = 100

def word_counts(documents: DataFrame) -> DataFrame:
    """`word, n`: how often each run of letters occurs in all texts, with A-Z lower-cased.

    `documents` needs `text`; other columns are ignored, and null is an empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in text_parts(text.as_py()):
                    total.update(LETTERS.findall(part.decode()))
                if len(total) > COUNTED:
                    yield _counted(total)
                    total.clear()
        yield _counted(total)

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(total: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])


def spelling_variants(counts: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word's neighbours at one edit, and the common word that it may be a variant of.

    `counts` has `word` (Latin-1 letters, each once) and `n`. Words of at least
    `least_length` letters and `least_count` occurrences come back as `word, form, root,
    n, n_near, form_n`. `n_near` counts the words one edit away; `form` is the most
    frequent of them (of equals, the first by code points) if it is at least `ratio` times
    as frequent as the word, else null; `root` follows forms to the last one.
    """
    words = counts.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n").checkpoint()
    near = neighbours(words)
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")).checkpoint()
    return known.join(_roots(known.where("best is not null").select("word", F.col("best.word").alias("form"))), "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """`word, root` for `word, form`. Forms grow more frequent, so no chain closes; each
    step doubles how far a word has been followed."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if roots.where("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def neighbours(words: DataFrame) -> DataFrame:
    """`word, n_near, best` for words with a word at one edit; `best` is a struct `n, word`.

    The upper levels of the tree are read from a bounded sample and deal all words to
    cells. A word is stored in its own cell and looks for neighbours in every cell whose
    box is near enough; inside a task each cell and length has a tree of its own.
    """
    total = words.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total / CELL_WORDS)))))
    chosen = (F.char_length("word") <= 64) & (F.pmod(F.xxhash64("word"), F.lit(total // SAMPLE_WORDS + 1)) == 0)
    sample = [r["word"] for r in words.where(chosen).select("word").collect()] if depth else []
    splits = _splits(letter_counts(_latin(sample)), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _by_width(whole)):
            latin = _latin(batch["word"].to_pylist())
            lengths = np.char.str_len(latin).astype(np.int64)
            row, cell, gap = _cells(letter_counts(latin), splits)
            for change in (None, 0, 1):
                # Stored once, in the cell without a gap; sought among words as long and one letter longer.
                at = np.flatnonzero(gap == 0 if change is None else gap <= (1 if change else 2))
                yield pa.record_batch(
                    [cell[at], lengths[row[at]] + (change or 0), np.full(len(at), change is not None),
                     batch["word"].take(pa.array(row[at])), batch["n"].take(pa.array(row[at]))],
                    ["cell", "length", "seeks", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["cell", "length"]):
            for first, end in zip(bounds[:-1], bounds[1:]):
                group = table.slice(first, end - first)
                seeks = group["seeks"].to_numpy()
                stored, seeking = group.filter(pa.array(~seeks)), group.filter(pa.array(seeks))
                if stored.num_rows and seeking.num_rows:
                    yield from _nearest(stored, seeking)

    dealt = words.mapInArrow(deal, "cell long, length long, seeks boolean, word string, n long")
    found = (dealt.repartition("cell", "length").sortWithinPartitions("cell", "length")
             .mapInArrow(search, "word string, n_near long, best_n long, best string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("b")).select(
        "word", "n_near", F.struct((-F.col("b.n")).alias("n"), F.col("b.word").alias("word")).alias("best"))


def _by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in batches of words of similar length, as arrays of words have one width."""
    width = np.array([len(w).bit_length() for w in batch["word"].to_pylist()])
    for bits in np.unique(width):
        yield batch.filter(pa.array(width == bits))


def _latin(words: list[str]) -> np.ndarray:
    return np.array([w.encode("latin-1") for w in words], dtype=np.bytes_)


def _letters(words: np.ndarray) -> np.ndarray:
    """Words as rows of letter codes, zero after the end."""
    return words.view(np.uint8).reshape(len(words), -1) if len(words) else np.zeros((0, 1), np.uint8)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each word has each letter, by its code modulo _COUNTS."""
    codes = _letters(words)
    row, column = np.nonzero(codes)
    place = row * _COUNTS + codes[row, column] % _COUNTS
    return np.minimum(np.bincount(place, minlength=len(words) * _COUNTS), _MOST).reshape(-1, _COUNTS).astype(np.int8)


def _middle(points: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that part points most evenly, if any does."""
    # Few letters are repeated often in many words: the first few counts hold a good split.
    below = np.stack([(points <= most).sum(0) for most in range(min(4, int(points.max())))] or [np.full(_COUNTS, len(points))])
    most, letter = np.unravel_index(np.argmin(abs(2 * below - len(points))), below.shape)
    if 0 < below[most, letter] < len(points):
        return int(letter), int(most)
    spread = points.max(0) - points.min(0)
    letter = int(np.argmax(spread))
    return (letter, int(points[:, letter].max()) - 1) if spread[letter] else None


def _splits(sample: np.ndarray, depth: int) -> dict[int, tuple[int, int]]:
    """The upper levels of the tree: node to (letter, greatest count on its lower side).
    Node i has the nodes 2i and 2i + 1 below it; the root is 1."""
    splits, level = {}, {1: sample}
    for _ in range(depth):
        below = {}
        for node, points in level.items():
            middle = _middle(points) if len(points) > 1 else None
            if middle:
                splits[node] = middle
                low = points[:, middle[0]] <= middle[1]
                below |= {2 * node: points[low], 2 * node + 1: points[~low]}
        level = below
    return splits


def _cells(counts: np.ndarray, splits: dict[int, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells and gaps: every cell whose box is within two of a row's letter counts."""
    found = []
    todo = [(1, np.arange(len(counts)), np.zeros((len(counts), _COUNTS), np.int8))]
    while todo:
        node, row, gaps = todo.pop()
        if node not in splits:
            found.append((row, np.full(len(row), node), gaps.sum(1)))
            continue
        letter, most = splits[node]
        own = counts[row, letter]
        for child, gap in ((2 * node, own - most), (2 * node + 1, most + 1 - own)):
            beyond = gaps.copy()
            beyond[:, letter] = np.maximum(beyond[:, letter], np.clip(gap, 0, 3))
            near = beyond.sum(1) <= 2
            todo.append((child, row[near], beyond[near]))
    return tuple(np.concatenate(parts).astype(np.int64) for parts in zip(*found))


def _nearest(stored: pa.Table, seeking: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each word, how many words of the other table are one edit away and the best of them.

    Longer words are only stored, so what is found between two lengths counts for both sides.
    """
    own, others = _latin(seeking["word"].to_pylist()), _latin(stored["word"].to_pylist())
    pairs = [np.zeros((2, 0), np.int64)]
    lengths, length = np.char.str_len(own), np.char.str_len(others[0])
    points = letter_counts(others)
    for shorter in (False, True):
        rows = np.flatnonzero((lengths < length) == shorter)
        if len(rows):
            for at in _in_box(letter_counts(own[rows]), points, 1 if shorter else 2):
                a, b = rows[at[0]], at[1]
                pairs.append(np.stack([a, b])[:, _one_edit(own[a], others[b])])
    row, other = np.concatenate(pairs, axis=1)
    yield _best(seeking, row, stored, others, other)
    back = lengths[row] < length
    yield _best(stored, other[back], seeking, own, row[back])


def _best(words: pa.Table, row: np.ndarray, near: pa.Table, latin: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For each word in `row`, the number of its neighbours `other` and the most frequent one."""
    n = near["n"].to_numpy()
    order = np.lexsort((latin[other], -n[other], row))  # Latin-1 bytes sort as code points do
    row, other = row[order], other[order]
    rows, first, count = np.unique(row, return_index=True, return_counts=True)
    best = other[first]
    return pa.record_batch([words["word"].combine_chunks().take(pa.array(rows)), count, n[best],
                            near["word"].combine_chunks().take(pa.array(best))], ["word", "n_near", "best_n", "best"])


def _in_box(queries: np.ndarray, points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Pairs (query, point) within `radius`, found by going down a k-d tree of the points
    with all queries that are near enough to each box."""
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    found, size = [np.zeros((2, 0), np.int64)], 0
    while todo:
        if size > _PAIRS:
            yield np.concatenate(found, axis=1)
            found, size = found[:1], 0
        inside, asking = todo.pop()
        box = points[inside]
        gaps = np.maximum(np.maximum(box.min(0) - queries[asking], queries[asking] - box.max(0)), 0)
        asking = asking[gaps.sum(1, dtype=np.int16) <= radius]
        if not len(asking):
            continue
        middle = _middle(box) if len(inside) > _LEAF else None
        if middle:
            low = box[:, middle[0]] <= middle[1]
            todo += [(inside[low], asking), (inside[~low], asking)]
            continue
        for at in range(0, len(inside), _LEAF):
            for first in range(0, len(asking), 1000):
                some = asking[first:first + 1000]
                far = abs(queries[some][:, None] - points[inside[at:at + _LEAF]][None]).sum(2, dtype=np.int16)
                query, point = np.nonzero(far <= radius)
                found.append(np.stack([some[query], inside[at + point]]))
                size += len(query)
    yield np.concatenate(found, axis=1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal rows are exactly one inserted, deleted or replaced letter apart."""
    if not len(a):
        return np.zeros(0, bool)
    x, y = _letters(a), _letters(b)
    width = max(x.shape[1], y.shape[1])
    x, y = (np.pad(z, ((0, 0), (0, width - z.shape[1]))) for z in (x, y))
    if np.char.str_len(a[0]) == np.char.str_len(b[0]):
        return (x != y).sum(1) == 1
    if np.char.str_len(a[0]) < np.char.str_len(b[0]):
        x, y = y, x
    # x is longer: equal up to some place, and from there on when one letter of x is passed over.
    before = np.argmax(x != y, axis=1)
    shifted = np.pad(x[:, 1:], ((0, 0), (0, 1))) != y
    after = np.where(shifted.any(1), width - np.argmax(shifted[:, ::-1], axis=1), 0)
    return after <= before
