"""Near-duplicate documents by the Jaccard similarity of their word shingles.

An exact similarity join. Every document orders its shingles rare first; two sets
that are similar enough must share one of their first few, so documents meet by
those alone. Lengths, the shared shingle's positions and a bound on the difference
of the whole sets discard most meetings before any set is compared, and each text
travels once, to the group in which it may have partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.graph import connected, in_blocks, reach, representatives, whole_groups
from sensorlake.llm.text import pieces, shingle_sets

#: Counters of shingle frequency, one for many shingles; they only set the order.
COUNTERS = 1 << 17
_SLOT = np.uint64(64 - 17)
#: Shingles of a group of documents that are compared in one task; a larger group is dealt out in blocks.
BLOCK_SHINGLES = 2_000_000
#: Documents of a larger group that are compared with all of it first.
VISITORS = 8
#: Longs of parity bits that bound how much two sets differ. Sets of over twice as many shingles as bits pass
#: whatever they hold, and would join into groups that grow with the collection.
PARITY_LONGS = 16
#: Most bits of a wide parity; one has at least as many bits as its set has shingles, as it may be folded in half.
WIDEST_PARITY = 1 << 16
#: Wide parities that are compared in one task.
BLOCK_PARITIES = 5_000


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, sets_of=shingle_sets) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    `documents` needs `doc_id` (bigint) and `text`; other columns are ignored. Two
    documents are linked when their sets of distinct `words`-word shingles
    have 100 * intersection >= `percent` * union; A-Z is lower-cased and words end at
    ASCII white space. Returns a row for each row of `documents`:
    `doc_id, n_shingles, component_id`, the last being the smallest id that
    the document reaches through links, its own included.

    A text of fewer words is one shingle. Null and blank texts have no shingles and
    are linked with nothing. Rows that share an id count as linked. A row without id
    takes no part and gets no component. `sets_of` may give other sets of hashes for
    the texts of an Arrow array.
    """
    texts = documents.select("doc_id", "text")
    rarity = _rarity(texts, words, sets_of)
    sets = texts.mapInArrow(_summaries(words, percent, rarity, sets_of),
                            "doc_id long, n_shingles int, high long, low long, prefix array<long>, parity binary, wide binary").checkpoint()
    classes = sets.where("doc_id is not null and n_shingles > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
        F.first("prefix").alias("prefix"), F.first("parity").alias("parity"), F.first("wide").alias("wide"))
    groups = connected(_refined(connected(_meetings(classes, percent)), classes, percent))
    same_id = sets.where("doc_id is not null and n_shingles > 0").join(
        classes.select("high", "low", "node"), ["high", "low"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = connected(_verified(texts, groups.join(classes.select("node", "n"), "node"), words, percent, sets_of).union(same_id.where("a <> b")))
    return sets.join(links, sets.doc_id == links.node, "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))


def _rarity(texts: DataFrame, words: int, sets_of) -> np.ndarray:
    """How many shingles of all texts fall on each of COUNTERS counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for piece in pieces(batches):
            for shingles in sets_of(piece["text"], words):
                np.add.at(total, shingles >> _SLOT, 1)
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["slot", "n"])

    rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return total


def _summaries(words: int, percent: int, rarity: np.ndarray, sets_of):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sizes, high, low, prefixes, parities, wide = [], [], [], [], [], []
            for shingles in sets_of(piece["text"], words):
                size = len(shingles)
                digest = xxhash.xxh3_128_intdigest(shingles.tobytes())
                sizes.append(size)
                high.append((digest >> 64) - (1 << 63))
                low.append((digest & (1 << 64) - 1) - (1 << 63))
                order = np.argsort(rarity[shingles >> _SLOT], kind="stable")
                prefixes.append(shingles[order[:size - (percent * size + 99) // 100 + 1 if size else 0]].view(np.int64))
                parities.append(_parity(shingles, 64 * PARITY_LONGS))
                wide.append(_parity(shingles, max(64, min(1 << size.bit_length(), WIDEST_PARITY))))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            yield pa.record_batch(
                [piece["doc_id"], pa.array(sizes, pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *prefixes])),
                 pa.array(parities, pa.binary()), pa.array(wide, pa.binary())],
                ["doc_id", "n_shingles", "high", "low", "prefix", "parity", "wide"])

    return summarise


def _parity(shingles: np.ndarray, width: int) -> bytes:
    """Whether an odd number of shingles falls on each of `width` bits. Two sets differ in
    at least as many shingles as their parities do in bits."""
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _refined(groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links `a, b` that join all classes of a group that may be similar by their wide parities.

    Rare shingles join many long documents that have little else in common. Parities as
    wide as each set tell those apart before any text travels. Similar sets
    have similar sizes, so only neighbouring bands of size are compared.
    """
    # Slightly wide, so that rounding never parts two sizes at the very limit.
    band = F.floor(F.log("n") / (1.001 * max(math.log(100 / percent), 0.001)))
    rows = groups.join(classes.select("node", "n", "wide"), "node").withColumn("band", F.explode(F.array(band, band + 1)))
    totals = rows.groupBy("component", "band").agg(F.count("*").alias("total")).where("total > 1")
    rows = rows.join(totals, ["component", "band"]).withColumn("component", F.xxhash64("component", "band"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "block"]):
            node, n = (table[c].to_numpy().astype(np.int64) for c in ("node", "n"))
            for first, end in zip(bounds[:-1], bounds[1:]):
                here, sizes = node[first:end], n[first:end]
                bits = _folded(table["wide"].slice(first, end - first).to_pylist())

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    differ = np.maximum(np.bitwise_count(bits[i] ^ bits[others]).sum(1, dtype=np.int64), abs(sizes[i] - sizes[others]))
                    return (100 + percent) * differ <= (100 - percent) * (sizes[i] + sizes[others])

                root = here[reach(len(here), near)]
                yield pa.record_batch([here[here != root], root[here != root]], ["a", "b"])

    return in_blocks(rows, "total", "node", BLOCK_PARITIES).select("component", "block", "node", "n", "wide").repartition(
        "component", "block").sortWithinPartitions("component", "block", "node").mapInArrow(link, "a long, b long")


def _folded(parities: list[bytes]) -> np.ndarray:
    """Parities as rows of equal width: folding one in half gives that of half the width."""
    width = min(map(len, parities))
    rows = []
    for parity in parities:
        row = np.frombuffer(parity, np.uint8)
        while len(row) > width:
            row = row[:len(row) // 2] ^ row[len(row) // 2:]
        rows.append(row)
    return np.stack(rows).view(np.uint64)


def _meetings(classes: DataFrame, percent: int) -> DataFrame:
    """Links `a, b` that join all classes that share a rare shingle and pass the filters."""
    tokens = classes.select("node", "n", F.posexplode("prefix").alias("position", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("total")).where("total > 1")
    rows = in_blocks(tokens.join(shared, "token"), "total", "node").join(classes.select("node", "parity"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["token", "block"]):
            node, n, position = (table[c].to_numpy().astype(np.int64) for c in ("node", "n", "position"))
            parity = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(-1, PARITY_LONGS)
            root = np.arange(len(node))

            def near(i: int | np.ndarray, others: np.ndarray) -> np.ndarray:
                both = n[i] + n[others]
                common = np.minimum(position[i], position[others]) + np.minimum(n[i] - position[i], n[others] - position[others])
                differ = np.maximum(both - 2 * common, np.bitwise_count(parity[i] ^ parity[others]).sum(1, dtype=np.int64))
                return (100 + percent) * np.maximum(differ, abs(n[i] - n[others])) <= (100 - percent) * both

            # Most shared shingles join two texts; all of those are compared at once.
            sizes = np.diff(bounds)
            one = bounds[:-1][sizes == 2]
            one = one[near(one, one + 1)]
            root[one + 1] = one
            for first, end in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
                root[first:end] = first + reach(end - first, lambda i, others: near(i + first, others + first))
            apart = root != np.arange(len(node))
            yield pa.record_batch([node[apart], node[root[apart]]], ["a", "b"])

    return rows.select("token", "block", "node", "n", "position", "parity").repartition("token", "block").sortWithinPartitions(
        "token", "block", "node").mapInArrow(link, "a long, b long")


def _verified(texts: DataFrame, groups: DataFrame, words: int, percent: int, sets_of) -> DataFrame:
    """Links `a, b` that join all documents of a group whose sets really are similar.

    A group within BLOCK_SHINGLES is compared in one task. A larger one is dealt into
    blocks, and a few of its documents visit every block; most of the group is usually
    similar to one of them. Whatever they leave apart from the largest part then visits
    every block as well, so that each pair not yet connected is compared somewhere.
    """
    totals = groups.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = groups.join(totals, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).checkpoint()
    large = members.where("blocks > 1")
    order = Window.partitionBy("component").orderBy(F.xxhash64("node"), "node")
    first = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= VISITORS).drop("place")
    alone = members.where("blocks = 1").select("component", "block", F.lit(0).cast("long").alias("part"), F.lit(False).alias("guest"), "node")
    links = _compared(texts, alone.union(_visits(large, first)), words, percent, sets_of).checkpoint()
    if large.isEmpty():
        return links
    reached = connected(links).select("node", F.col("component").alias("reached"))
    large = large.join(reached, "node", "left").withColumn("reached", F.coalesce("reached", "node")).checkpoint()
    most = large.groupBy("component", "reached").count().groupBy("component").agg(F.max_by("reached", "count").alias("most"))
    apart = large.join(most, "component").where("reached <> most").select(members.columns)
    return links.union(_compared(texts, _visits(large.select(members.columns), apart), words, percent, sets_of))


def _visits(members: DataFrame, guests: DataFrame) -> DataFrame:
    """`component, block, part, guest, node`: members in their own blocks, and guests in every
    block of their group. Many guests come in parts, each of which meets all members."""
    parts = guests.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    stay = members.join(parts, "component").select(
        "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("guest"), "node")
    come = guests.join(parts, "component").select(
        "component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("node"), "parts").alias("part"), F.lit(True).alias("guest"), "node")
    return stay.union(come)


def _compared(texts: DataFrame, visits: DataFrame, words: int, percent: int, sets_of) -> DataFrame:
    """Links `a, b` between similar texts that meet: guests with all, or all with all where none came."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "block", "part"]):
            node, guest = table["node"].to_numpy(), table["guest"].to_numpy()
            for first, end in zip(bounds[:-1], bounds[1:]):
                shingles = [s for piece in pieces(table.slice(first, end - first).to_batches()) for s in sets_of(piece["text"], words)]
                near, here = _similar(shingles, percent), node[first:end]
                guests, rows = np.flatnonzero(guest[first:end]), np.arange(end - first)
                if len(guests):
                    joined = list(representatives((rows[near(i, rows)] for i in guests), len(rows)))
                    a, b = np.repeat(here[guests], [len(j) for j in joined]), here[np.concatenate(joined)]
                else:
                    a, b = here, here[reach(len(rows), near)]
                yield pa.record_batch([a[a != b], b[a != b]], ["a", "b"])

    rows = texts.join(visits, texts.doc_id == visits.node).select("component", "block", "part", "guest", "node", "text")
    return rows.repartition("component", "block", "part").sortWithinPartitions("component", "block", "part", "node").mapInArrow(
        link, "a long, b long")


def _similar(sets: list[np.ndarray], percent: int):
    """A test of one set against others by their exact intersections."""
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes, marked = codes.astype(np.int32), np.zeros(len(distinct), bool)
    del distinct

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[offsets[i]:offsets[i + 1]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[codes[offsets[o]:offsets[o + 1]]])
                           if 100 * min(sizes[i], sizes[o]) >= percent * max(sizes[i], sizes[o]) else 0 for o in others])
        marked[own] = False
        return (sizes[i] > 0) & (100 * common >= percent * (sizes[i] + sizes[others] - common))

    return near
