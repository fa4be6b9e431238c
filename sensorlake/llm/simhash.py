"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

The comparison is exact. Fingerprints are dealt into tiles by how many bits are set in
each quarter. Two fingerprints within the radius cannot differ by more than it in those
population counts together, so most pairs of tiles are skipped; the others are compared
whole, by exclusive-or and bit counts over arrays.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.graph import connected, representatives
from sensorlake.llm.text import text_parts

#: The seed of the shingle hashes (XXH64).
SEED = 42
#: Fingerprints of a tile that are compared at once; a larger tile has several parts.
TILE_ROWS = 1024
_BITS = np.arange(64, dtype=np.uint64)


def simhash(text: str | None, words: int = 4) -> int:
    """The fingerprint of a text: a bit is set if it is set in over half of the hashes
    of its `words`-word shingles, repeats included. A shorter text is one shingle; one
    without words has the fingerprint zero."""
    total, ones, before = 0, np.zeros(64, np.int64), []
    for part in text_parts(text):
        found = before + part.split()
        joined = b" ".join(found)
        ends = np.cumsum([len(w) + 1 for w in found]) - 1
        starts = [0, *(ends + 1).tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:].tolist())]
        if hashes:
            total += len(hashes)
            ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            before = found[len(found) - words + 1:]
        else:
            before = found
    if not total and before:
        return xxhash.xxh64_intdigest(b" ".join(before), SEED)
    return int((np.uint64(1) << _BITS[2 * ones > total]).sum(dtype=np.uint64))


def simhash_duplicates(documents: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in `radius` bits or fewer.

    `documents` needs `doc_id` (bigint) and `text`; other columns are ignored. Returns a
    row for each row of it: `doc_id, fingerprint, component_id`, the fingerprint as 16
    hexadecimal digits and the component as the smallest id reached through links.

    Null and blank texts have the fingerprint zero and are linked like any others. Rows
    without an id keep their place in a group but never name it; a group of such rows
    alone has no component id. Repeated rows come back as often as they went in.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], prints.view(np.int64)], ["doc_id", "bits"])

    prints = documents.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, bits long").checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    links = connected(close_fingerprints(distinct, radius))
    named = distinct.join(links, distinct.bits == links.node, "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links `a, b` that join all fingerprints (column `bits`) within `radius` of each other.

    Not every close pair has its own link, but each is connected through links, so a
    large group of near copies gives few rows for each of its members.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    # A quarter has 0 to 16 bits set; steps of 64 keep sums of counts and differences apart.
    place = sum((count * 64 ** i for i, count in enumerate(quarters)), F.lit(0)).cast("int")
    placed = distinct.select("bits", place.alias("tile"))
    # At most 17 to the power of 4 tiles.
    sizes = placed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    tiles = (placed.join(F.broadcast(sizes), "tile")
             .groupBy("tile", F.pmod(F.xxhash64("bits"), "parts").alias("part")).agg(F.collect_list("bits").alias("own"))
             .checkpoint())
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    steps = sorted(t for t in (sum(d * 64 ** i for i, d in enumerate(s)) for s in steps) if t >= 0)
    meets = tiles.select("tile", "part", "own", F.explode(F.transform(
        F.lit(steps), lambda step: F.col("tile") + step)).alias("other")).join(
            F.broadcast(sizes.select(F.col("tile").alias("other"))), "other")
    pairs = meets.join(tiles.select(F.col("tile").alias("other"), F.col("part").alias("other_part"), F.col("own").alias("others")),
                       "other").where("tile <> other or part <= other_part")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_links(own.values.to_numpy(), others.values.to_numpy(), radius)
                     for own, others in zip(batch["own"], batch["others"])]
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            yield pa.record_batch([a, b], ["a", "b"])

    return pairs.select("own", "others").mapInArrow(link, "a long, b long")


def _links(own: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect whatever is close between two tiles: at most one for each fingerprint."""
    rows, columns = np.nonzero(np.bitwise_count((own[:, None] ^ others[None, :]).view(np.uint64)) <= radius)
    close, first = np.unique(rows, return_index=True)
    joined = list(representatives(np.split(columns, first[1:]) if len(close) else [], len(others)))
    a, b = np.repeat(own[close], [len(j) for j in joined]), others[np.concatenate([np.zeros(0, np.int64), *joined])]
    return np.stack([a, b])[:, a != b]
