"""Packing documents into training sequences of a fixed length.

Best-fit decreasing: each document goes where it leaves the least room, except that a
sequence never holds two documents of one source or of one duplicate cluster.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.graph import whole_groups

#: Documents packed together in one task. More give little better a fit.
SHARD_ROWS = 10_000


def pack(documents: DataFrame, capacity: int) -> DataFrame:
    """Place every document in sequences of `capacity` units.

    `documents` has `doc_id, length, source, cluster` (length in the same units; source a
    string, cluster a bigint); other columns are ignored. A longer document is cut: its
    full pieces fill sequences of their own and only the rest shares one. Returns a row for
    each piece: `doc_id, piece, start, length, sequence, position`: where it
    starts in its document, and its place in the sequence. Null sources and clusters
    empty pieces conflict with nothing, a null or zero length gives one empty piece, and
    repeated rows are packed each on their own.
    """
    shards = max(1, -(-documents.count() // SHARD_ROWS))
    columns = ["doc_id", F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"), "source", F.col("cluster").cast("long").alias("cluster")]
    rows = documents.select(*columns).withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))
    rest = F.when(F.col("length") > capacity, F.pmod("length", F.lit(capacity))).otherwise(F.col("length"))
    rows = rows.withColumn("rest", rest)
    return rows.repartition("shard").sortWithinPartitions("shard", F.desc("rest"), "doc_id", "length", "source", "cluster").mapInArrow(
        _pack_shards(capacity), f"doc_id {dict(documents.dtypes)['doc_id']}, piece int, start long, length long, sequence long, position long")


def _pack_shards(capacity: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["shard"]):
            for first, end in zip(bounds[:-1], bounds[1:]):
                rows = table.slice(first, end - first)
                shard, sizes = rows["shard"][0].as_py(), rows["rest"].to_pylist()
                lengths = rows["length"].to_pylist()
                sources, clusters = ([v if size else None for v, size in zip(rows[c].to_pylist(), sizes)] for c in ("source", "cluster"))
                places, used = best_fit(sizes, sources, clusters, capacity)
                pieces = []
                for row, (length, size, (sequence, position)) in enumerate(zip(lengths, sizes, places)):
                    full = (length - size) // capacity
                    pieces += [(row, k, k * capacity, capacity, used + k, 0) for k in range(full)]
                    used += full
                    if size or not length:
                        pieces.append((row, full, full * capacity, size, sequence, position))
                for some in (pieces[i:i + 10_000] for i in range(0, len(pieces), 10_000)):
                    row, piece, start, length, sequence, position = zip(*some)
                    yield pa.record_batch(
                        [rows["doc_id"].take(pa.array(row)).combine_chunks(), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                         pa.array([(shard << 32) + s for s in sequence]), pa.array(position)],
                        ["doc_id", "piece", "start", "length", "sequence", "position"])

    return shards


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[tuple[int, int]], int]:
    """The bin and the place in it of each item, in the given order, and how many bins.

    Open bins are kept by the room they have left; `rooms` has a bit for each room that
    occurs. `taken[source]` marks rooms of which every bin has that source already, so
    the search steps over them to the tightest bin that may be compatible.
    """
    source_bit = {s: 1 << k for k, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    repeated = (c for c, n in Counter(clusters).items() if n > 1 and c is not None)
    cluster_bit = {c: 1 << k for k, c in enumerate(repeated)}
    bins: list[list[int]] = []  # room left, sources, clusters
    by_room: dict[int, dict[int, dict[int, None]]] = defaultdict(dict)  # room -> sources -> bins
    taken: dict[int, int] = defaultdict(int)
    common: dict[int, int] = {}  # room -> sources that all of its bins have
    rooms, places = 0, []

    def note(room: int) -> None:
        """Bring `common` and `taken` up to date after a change at `room`."""
        now = 0
        if room in by_room:
            now = -1
            for held in by_room[room]:
                now &= held
        changed = common.get(room, 0) ^ now
        common[room] = now
        while changed:
            bit = changed & -changed
            taken[bit] ^= 1 << room
            changed ^= bit

    for size, source, cluster in zip(sizes, sources, clusters):
        own, copy = source_bit.get(source, 0), cluster_bit.get(cluster, 0)
        left = (rooms & ~taken[own] if own else rooms) >> size
        chosen = None
        while left and chosen is None:
            low = left & -left
            room = size + low.bit_length() - 1
            chosen = next((b for held, members in by_room[room].items() if not held & own for b in members if not bins[b][2] & copy), None)
            left ^= low
        if chosen is None:
            chosen = len(bins)
            bins.append([capacity, 0, 0])
        else:
            room, held = bins[chosen][:2]
            del by_room[room][held][chosen]
            if not by_room[room][held]:
                del by_room[room][held]
            if not by_room[room]:
                del by_room[room]
                rooms ^= 1 << room
            note(room)
        room, held, copies = bins[chosen]
        places.append((chosen, capacity - room))
        bins[chosen] = [room - size, held | own, copies | copy]
        by_room[room - size].setdefault(held | own, {})[chosen] = None
        rooms |= 1 << room - size
        note(room - size)
    return places, len(bins)
