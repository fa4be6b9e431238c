"""Groups of linked rows: comparing the rows of one key in bounded tasks, and
connected components of the links found."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that are compared in one task; a larger key is dealt out in blocks.
BLOCK_ROWS = 20_000


def in_blocks(rows: DataFrame, total: str, own: str, size: int = BLOCK_ROWS) -> DataFrame:
    """Add `block`, so that any two rows of a key share a block and none exceeds
    about twice `size` rows. `total` is the number of rows that the key has; `own`
    tells its rows apart. A key within `size` has one block and is not copied."""
    blocks = F.ceil(F.col(total) / size).cast("int")
    mine = F.pmod(F.xxhash64(own), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1),
                         lambda other: F.least(mine, other) * blocks + F.greatest(mine, other))
    return rows.withColumn("block", F.explode(others))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with each group's first row and the end, from batches
    sorted by integer `keys`."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            changes[1:] |= values[1:] != values[:-1]
            changes[0] |= bool(held) and held[-1][key][-1].as_py() != values[0]
        at = np.flatnonzero(changes)
        if len(at):
            yield _table(held + [batch.slice(0, at[-1])], keys)
            held = [batch.slice(at[-1])]
        else:
            held.append(batch)
    if held:
        yield _table(held, keys)
    held.clear()
    pa.default_memory_pool().release_unused()  # the worker lives on beside later stages


def _table(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches([b for b in batches if b.num_rows]).combine_chunks()
    changes = np.zeros(table.num_rows, bool)
    for key in keys:
        values = table[key].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return table, np.concatenate([[0], np.flatnonzero(changes), [table.num_rows]])


def reach(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of `count` rows, the first row that it is linked with, directly or
    through others. `near(i, others)` tells which of `others` link with row i; only
    rows that have no group yet are asked about, so a tight group takes few calls."""
    first = np.full(count, -1)
    free = np.arange(count)
    while len(free):
        seed, free = free[0], free[1:]
        first[seed] = seed
        todo = [seed]
        while todo and len(free):
            linked = near(todo.pop(), free)
            found = free[linked]
            first[found] = seed
            todo.extend(found)
            free = free[~linked]
    return first


def representatives(near: Iterator[np.ndarray], count: int) -> Iterator[np.ndarray]:
    """For each array of rows (of `count`) that something is linked with: one row of every
    part that earlier arrays have not joined yet. Links to these alone connect the same."""
    part = np.arange(count)
    for rows in near:
        parts = np.unique(part[rows])
        if len(parts) > 1:
            part[np.isin(part, parts)] = parts[0]
        yield parts


def connected(links: DataFrame) -> DataFrame:
    """`node, component` for every node in `links` (columns `a`, `b`, both bigint):
    component is the smallest node that it reaches.

    Each step points a node's neighbours at their smallest one, until every node
    points straight at its component. Hubs are safe: minima combine before the
    shuffle, and the joins back are plain ones that adaptive execution can split."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = links.checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = down.union(least).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
