"""A word-pair language model whose counts go into a filter that tasks read in slices.

Word and pair counts go on a logarithmic scale into a Bloom filter: a count of level k
is stored as k + 1 members. Reading it back is a run of membership probes that ends at
the first miss. The filter grows with the words and pairs seen, all of which it holds;
its slices have a fixed size, and a task holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import hash_spans, mix, pieces, words
from sensorlake.settings import new_run_dir

#: A word's exact count goes to all tasks if it is at least one in COMMON of all tokens.
COMMON = 1 << 19
#: Each level stands for counts BASE times those of the one below.
BASE = 1.5
#: Bits in which all members of one word or pair lie, those it takes up on average, and such regions in a slice.
REGION_BITS = 1 << 16
GRAM_BITS = 32
SLICE_REGIONS = 1 << 12
#: Probability given to pairs rather than to single words.
PAIR_SHARE = 0.05
#: Tokens counted together in a task before their counts are shuffled.
COUNTED = 4_000_000
#: Words and pairs sorted together before they are dealt out to the filter, and neighbouring regions that are filled together.
PLACED = 1_000_000
FILLED_REGIONS = 64
#: Tokens looked up together in each slice, and words or pairs in one step of that.
LOOKED_UP = 4_000_000
PROBED = 500_000
END, START = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_PAIR = np.uint64(0xA4093822299F31D1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the place of each text's first one and of the end."""
    found = words(texts)
    tokens = np.insert(hash_spans(found.data, found.starts, found.ends), found.rows[1:], END)
    return tokens, found.rows + np.arange(len(found.rows))


def _before(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[firsts[:-1]] = START
    return before


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + tokens)


def _counts(texts: DataFrame) -> DataFrame:
    """`pair, gram, n`: the count of every word and of every pair."""

    def counted(pair: bool, grams: list[np.ndarray]) -> pa.RecordBatch:
        gram = np.concatenate(grams)
        grams.clear()
        gram.sort()
        bounds = _bounds(gram)
        gram, n = gram[bounds[:-1]], np.diff(bounds)
        return pa.record_batch([pa.array(np.full(len(gram), pair)), gram.view(np.int64), n.astype(np.int32)], ["pair", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, pairs, size = [], [], 0
        for piece in pieces(batches):
            tokens, firsts = _tokens(piece["text"])
            singles.append(np.concatenate([tokens, np.full(len(firsts) - 1, START)]))
            pairs.append(_pair(_before(tokens, firsts), tokens))
            size += len(tokens)
            if size >= COUNTED:
                yield counted(False, singles)
                yield counted(True, pairs)
                singles, pairs, size = [], [], 0
        if size:
            yield counted(False, singles)
            yield counted(True, pairs)
        pa.default_memory_pool().release_unused()  # the worker lives on beside later stages

    return texts.select("text").mapInArrow(count, "pair boolean, gram long, n int").groupBy("pair", "gram").agg(
        F.sum("n").alias("n"))


def _bounds(values: np.ndarray) -> np.ndarray:
    """Where each different one of these sorted values starts, and the end."""
    return np.concatenate([np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])), [len(values)]])


class CountFilter(NamedTuple):
    """Counts on a logarithmic scale, in slices of `size` out of all `regions`."""

    slices: list[Broadcast]
    size: int
    regions: int

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How many members each has, added up over the slices: 0 if it was never counted."""
        places = np.argsort(grams)
        grams = grams[places]
        bounds = _bounds(grams)
        grams = grams[bounds[:-1]]
        found = np.zeros(len(grams), np.int8)
        region = _region(grams, self.regions)
        order = np.argsort(region // self.size, kind="stable")
        ends = np.searchsorted(region[order] // self.size, np.arange(len(self.slices) + 1))
        for number, part in enumerate(self.slices):
            own = order[ends[number]:ends[number + 1]]
            for at in range(0, len(own), PROBED):
                some = own[at:at + PROBED]
                found[some] = _probe(part.value, grams[some], region[some] % self.size)
            if len(self.slices) > 1:
                vars(part).pop("_value", None)  # a worker would keep every slice that it has read
        levels = np.empty(len(places), np.int8)
        levels[places] = np.repeat(found, np.diff(bounds))
        return levels


def _probe(bits: np.ndarray, grams: np.ndarray, region: np.ndarray) -> np.ndarray:
    found = np.zeros(len(grams), np.int8)
    todo, level = np.arange(len(grams)), 0
    while len(todo):
        word, bit = _members(grams[todo], level)
        todo = todo[((bits[region[todo] * (REGION_BITS // 64) + word] >> bit) & np.uint64(1) == 1).all(0)]
        level += 1
        found[todo] = level
    return found


def _at_least(levels: np.ndarray) -> np.ndarray:
    """The smallest count at each level."""
    return np.where(levels > 0, BASE ** (levels - 1.0), 0.0)


def _region(grams: np.ndarray, regions: int) -> np.ndarray:
    return (mix(grams) % np.uint64(regions)).astype(np.int64)


def _members(grams: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four bits within the gram's region, as words of the region and bits in them."""
    spread = mix(grams + np.asarray(level, np.uint64) * _PAIR + np.uint64(1))
    at = np.stack([(spread >> np.uint64(16 * k)) & np.uint64(REGION_BITS - 1) for k in range(4)])
    return (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)


def _filter(counts: DataFrame) -> CountFilter:
    spark = counts.sparkSession
    regions = max(1, -(-GRAM_BITS * counts.count() // REGION_BITS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= PLACED:
                yield from in_order(held)
                held, size = [], 0
        if held:
            yield from in_order(held)

    def in_order(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each part of the filter: its words and pairs together take less room than a row for each."""
        rows = pa.Table.from_batches(held)
        held.clear()
        grams = rows["gram"].to_numpy().view(np.uint64)
        levels = (1 + np.floor(np.log(rows["n"].to_numpy()) / np.log(BASE) + 1e-9)).astype(np.uint8)
        part = _region(grams, regions) // FILLED_REGIONS
        order = np.argsort(part, kind="stable")
        part, grams, levels = part[order], grams[order], levels[order]
        bounds = _bounds(part)
        packed = [pa.array([x[first:end].tobytes() for first, end in zip(bounds[:-1], bounds[1:])], pa.binary()) for x in (grams, levels)]
        yield pa.record_batch([pa.array(part[bounds[:-1]]), *packed], ["part", "grams", "levels"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own = None, None
        for batch in batches:
            for number, grams, levels in zip(*(column.to_pylist() for column in batch.columns)):
                if number != part:
                    if part is not None:
                        yield filled_part(part, own)
                    part, own = number, np.zeros(FILLED_REGIONS * REGION_BITS // 64, np.uint64)
                grams, levels = np.frombuffer(grams, np.uint64), np.frombuffer(levels, np.uint8)
                region = _region(grams, regions) % FILLED_REGIONS
                for level in range(levels.max()):
                    some = levels > level
                    word, bit = _members(grams[some], level)
                    np.bitwise_or.at(own, region[some] * (REGION_BITS // 64) + word, np.uint64(1) << bit)
        if part is not None:
            yield filled_part(part, own)
        pa.default_memory_pool().release_unused()

    def filled_part(part: int, own: np.ndarray) -> pa.RecordBatch:
        numbers = np.arange(part * FILLED_REGIONS, min((part + 1) * FILLED_REGIONS, regions))
        bits = own.reshape(FILLED_REGIONS, -1)
        return pa.record_batch([pa.array(numbers), pa.array([bits[k].tobytes() for k in range(len(numbers))], pa.binary())], ["region", "bits"])

    path = new_run_dir(spark, "count-filter")
    counts.select("gram", "n").mapInArrow(place, "part long, grams binary, levels binary").repartition("part").sortWithinPartitions(
        "part").mapInArrow(fill, "region long, bits binary").write.parquet(path)
    filled, slices = spark.read.schema("region long, bits binary").parquet(path), []
    for first in range(0, regions, SLICE_REGIONS):
        rows = filled.where(F.col("region").between(first, first + SLICE_REGIONS - 1)).toArrow()
        bits = np.zeros((min(SLICE_REGIONS, regions - first), REGION_BITS // 64), np.uint64)
        for region, own in zip(rows["region"], rows["bits"]):
            bits[region.as_py() - first] = np.frombuffer(own.as_py(), np.uint64)
        slices.append(spark.sparkContext.broadcast(bits.ravel()))
    return CountFilter(slices, SLICE_REGIONS, regions)


def _looked_up(batches: Iterator[pa.RecordBatch], table: CountFilter) -> Iterator[tuple]:
    """Pieces of the rows without their texts, with their tokens, each text's first one, and
    the smallest counts at the levels of each token's pair and of the word before it."""

    def look_up(held: list[tuple]) -> Iterator[tuple]:
        ends = np.cumsum([len(tokens) for _, tokens, _ in held])[:-1]
        pairs = table.levels(np.concatenate([_pair(_before(tokens, firsts), tokens) for _, tokens, firsts in held]))
        singles = table.levels(np.concatenate([_before(tokens, firsts) for _, tokens, firsts in held]))
        for (piece, tokens, firsts), pair, single in zip(held, np.split(pairs, ends), np.split(singles, ends)):
            yield piece, tokens, firsts, _at_least(pair), _at_least(single)

    held, size = [], 0
    for piece in pieces(batches):
        tokens, firsts = _tokens(piece["text"])
        held.append((piece.select(["doc_id", "key"]), tokens, firsts))
        size += len(tokens)
        if size >= LOOKED_UP:
            yield from look_up(held)
            held, size = [], 0
    if held:
        yield from look_up(held)
    held.clear()
    pa.default_memory_pool().release_unused()


def score_texts(documents: DataFrame, training: Column, pair_share: float = PAIR_SHARE) -> DataFrame:
    """Log10 probabilities of every text under a model of the `training` rows.

    `documents` needs `doc_id` and `text`; `training` is a condition on it. Tokens are
    words, with A-Z lower-cased, then one end for each text; null is an empty text.
    Returns a row for each row: `doc_id, n_tokens, n_known, train_tokens, base_score,
    score`. base_score takes words alone, by (c + 1) / (N + V + 1) for a word seen c
    times among N training tokens, V of them different; score also takes the word
    before into account. Without training rows, every token has probability one.
    """
    path = new_run_dir(documents.sparkSession, "counts")
    _counts(documents.where(training)).write.parquet(path)
    counts = documents.sparkSession.read.schema("pair boolean, gram long, n long").parquet(path)
    total = counts.where(f"not pair and gram <> {START.view(np.int64)}").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, norm = total[0], total[0] + total[1] + 1
    table = _filter(counts)
    words_only = counts.where("not pair").select("gram", "n")
    common = words_only.where(F.col("n") >= max(1, -(-n_train // COMMON))).orderBy("gram").toArrow()
    known = documents.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(), common["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = known.value
        for piece, tokens, firsts, pairs, singles in _looked_up(batches, table):
            count = piece.num_rows
            row = np.repeat(np.arange(count), np.diff(firsts))
            signed = tokens.view(np.int64)
            at = np.minimum(np.searchsorted(grams, signed), max(len(grams) - 1, 0))
            is_common = grams[at] == signed if len(grams) else np.zeros(len(tokens), bool)
            c = np.where(is_common, n[at] if len(grams) else 0, 0)
            share = pair_share * np.minimum(1.0, pairs / np.maximum(singles * BASE, 1.0))
            base = np.log10((c + 1) / norm)
            full = np.log10(share + (1 - pair_share) * (c + 1) / norm)
            sums = [np.bincount(row, np.where(is_common, x, 0), count) for x in (base, full, np.ones(len(tokens)))]
            rare = np.flatnonzero(~is_common)
            ids, keys = piece["doc_id"], piece["key"]
            yield pa.record_batch(
                [ids, keys, pa.nulls(count, pa.int64()), np.diff(firsts), *sums], ["doc_id", "key", "gram", "tokens", "base", "full", "known"])
            yield pa.record_batch(
                [ids.take(pa.array(row[rare])), keys.take(pa.array(row[rare])), signed[rare], np.zeros(len(rare), np.int64), np.zeros(len(rare)),
                 share[rare], np.zeros(len(rare))], ["doc_id", "key", "gram", "tokens", "base", "full", "known"])

    kind = dict(documents.dtypes)["doc_id"]
    parts = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text").mapInArrow(
        score, f"doc_id {kind}, key long, gram long, tokens long, base double, full double, known double")
    single = (F.coalesce("n", F.lit(0)) + 1) / F.lit(norm)
    rare = F.col("gram").isNotNull()
    joined = parts.join(words_only, "gram", "left").select(
        "doc_id", "key", "tokens", F.when(rare, 0).otherwise(1).alias("rows"),
        F.when(rare, F.log10(single)).otherwise(F.col("base")).alias("base"),
        F.when(rare, F.log10(F.col("full") + (1 - pair_share) * single)).otherwise(F.col("full")).alias("full"),
        F.when(rare, F.when(F.col("n") > 0, 1.0).otherwise(0.0)).otherwise(F.col("known")).alias("known"))
    sums = joined.groupBy("doc_id", "key").agg(*(F.sum(c).alias(c) for c in ("tokens", "rows", "base", "full", "known")))
    whole = lambda c: (F.col(c) / F.col("rows")).cast("long")
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(  # equal rows were summed together
        "doc_id", whole("tokens").alias("n_tokens"), whole("known").alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base_score"), (F.col("full") / F.col("rows")).alias("score"))
