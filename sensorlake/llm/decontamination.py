"""Finding benchmark passages in training documents, with some words replaced.

Spaced seeds hash a few words of a short stretch and ignore those between, so a hit
survives replaced words that fall into the gaps. Hits that a document shares with a
benchmark item are then compared word by word around the seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import NOT_WORDING, chain, hash_spans, mix, pieces, words

#: Which words of a stretch count (1) and which may differ (0).
MASKS = ("1101100101", "1011010011", "1110001011")
SPAN = len(MASKS[0])
#: Words compared on each side of a seed.
REACH = 40
#: Shorter items are only found as whole documents.
RUN = 5
#: Bits of the filter that tells most seeds of documents to be no seeds of the benchmark.
FILTER_BITS = 1 << 25
_PROBES = 3
_ODD = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least_words: int = 12, least_share: float = 0.8) -> DataFrame:
    """List the passages that documents share with benchmark items.

    `documents` has `doc_id, text` and `benchmark` has `item_id, text`; other columns
    are ignored. Case, ASCII punctuation and white space don't matter. A passage counts
    when at least `least_words` words agree in place, or `least_share` of the item if that is
    fewer, and these are `least_share` of the passage. Returns a row for each document
    and item that share one: `doc_id, item_id, first_word, last_word, n_equal`, the words
    counted from 0, over all its passages, and the most words that agree in one.
    Words are compared up to REACH words beyond a seed, so n_equal stays below that of a very
    long passage. Items of fewer than SPAN words are found word for word as a whole, and
    those of fewer than RUN words only in documents that hold nothing else, as so few words
    meet by chance. Documents without a passage have no row; null and empty texts are
    never found. Rows that share an id are reported together.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").mapInArrow(
        _seeds(None, list(range(1, SPAN))), _SEED_COLUMNS.format("string")).select(
        "seed", F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.col("around").alias("item_around"))
    short = [r["item_words"] for r in items.where(F.col("item_words") < SPAN).select("item_words").distinct().collect()]
    hits = documents.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _seeds(_filter(items), short), _SEED_COLUMNS.format(dict(documents.dtypes)["doc_id"]))
    found = hits.join(items, "seed").select("id", "item", "position", "item_words", "around", "item_around").mapInArrow(
        _compare(least_words, least_share), f"id {dict(documents.dtypes)['doc_id']}, item string, first_word int, last_word int, n_equal int")
    return found.groupBy(F.col("id").alias("doc_id"), F.col("item").cast(dict(benchmark.dtypes)["item_id"]).alias("item_id")).agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("n_equal").alias("n_equal"))


_SEED_COLUMNS = "seed long, id {}, position int, n_words int, around binary"


def _slots(seeds: np.ndarray) -> list[np.ndarray]:
    return [(seeds >> np.uint64(k * 13)) & np.uint64(FILTER_BITS - 1) for k in range(_PROBES)]


def _filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of the benchmark's seeds, FILTER_BITS long whatever their number."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate(_slots(batch["seed"].to_numpy().view(np.uint64)))
            yield pa.record_batch([(found >> np.uint64(6)).astype(np.int32), (np.uint64(1) << (found & np.uint64(63))).view(np.int64)], ["at", "bit"])

    rows = items.select("seed").mapInArrow(slots, "at int, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _seeds(known: np.ndarray | None, short: list[int]):
    """Each seed of a text with the hashes of the words around it; of documents, only
    seeds that pass the filter of `known` ones. Runs of `short` lengths are seeds too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = words(piece["text"], NOT_WORDING)
            tokens = hash_spans(found.data, found.starts, found.ends)
            count = max(0, len(tokens) - SPAN + 1)
            row = np.searchsorted(found.rows, np.arange(count), "right") - 1
            fits = np.arange(count) + SPAN <= found.rows[row + 1]
            padded = np.concatenate([np.zeros(REACH, np.uint64), tokens, np.zeros(SPAN + REACH, np.uint64)])
            seeded = []
            for number, mask in enumerate(MASKS):
                seeds = np.full(count, number + 1, np.uint64)
                for k in (k for k in range(SPAN) if mask[k] == "1"):
                    seeds += tokens[k:k + count] * _ODD[k]
                seeded.append((mix(seeds), fits))
            held = np.diff(found.rows)
            for length in (n for n in short if n <= len(tokens)):
                # A short item is one run; a document has one at each word.
                first = np.arange(len(tokens) - length + 1)
                text = np.searchsorted(found.rows, first, "right") - 1
                whole = held[text] == length
                fit = first + length <= found.rows[text + 1]
                seeded.append((mix(chain(tokens, length) + np.uint64(length)), whole if known is None or length < RUN else fit))
            for seeds, fit in seeded:
                keep = fit.copy()
                for slot in _slots(seeds) if known is not None else ():
                    keep &= (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                at = np.flatnonzero(keep)
                for some in (at[i:i + 10_000] for i in range(0, len(at), 10_000)):
                    row = np.searchsorted(found.rows, some, "right") - 1
                    first, end = found.rows[row], found.rows[row + 1]
                    place = some[:, None] + np.arange(-REACH, SPAN + REACH)
                    around = padded[place + REACH]
                    around[(place < first[:, None]) | (place >= end[:, None])] = 0
                    yield pa.record_batch(
                        [seeds[some].view(np.int64), piece["id"].take(pa.array(row)), (some - first).astype(np.int32),
                         (end - first).astype(np.int32), pa.array([a.tobytes() for a in around], pa.binary())],
                        ["seed", "id", "position", "n_words", "around"])

    return find


def _furthest(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words on, and how many equal ones, a passage best reaches from a seed:
    equal words count 1 and others -2."""
    score = np.cumsum(np.where(equal, 1, -2), axis=1)
    best = np.where(score.max(1) > 0, score.argmax(1) + 1, 0)
    return best, np.where(np.arange(equal.shape[1]) < best[:, None], equal, False).sum(1)


def _compare(least_words: int, least_share: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ours, theirs = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("around", "item_around"))
            equal = (ours == theirs) & (ours != 0)
            span = np.minimum(SPAN, batch["item_words"].to_numpy())
            on, equal_on = _furthest(equal[:, REACH + SPAN:])
            back, equal_back = _furthest(equal[:, :REACH][:, ::-1])
            same = equal[:, REACH:REACH + SPAN].sum(1) + equal_on + equal_back
            wanted = np.minimum(least_words, np.ceil(least_share * batch["item_words"].to_numpy()))
            keep = np.flatnonzero((same >= wanted) & (same >= least_share * (span + on + back)))
            position = batch["position"].to_numpy()[keep]
            yield pa.record_batch(
                [batch["id"].take(pa.array(keep)), batch["item"].take(pa.array(keep)), (position - back[keep]).astype(np.int32),
                 (position + span[keep] - 1 + on[keep]).astype(np.int32), same[keep].astype(np.int32)],
                ["id", "item", "first_word", "last_word", "n_equal"])

    return compare
