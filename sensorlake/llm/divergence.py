"""How the wording of sources differs, language by language.

Every source of a language is compared with every other one by the terms that the language
keeps. Each pair of sources is a task of its own: it merges the two sorted lists of term
ids, and prices what both have, what one has, and what neither has, in both directions.
Only terms that occur travel, cut into blocks, so a list is bounded whatever its source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.text import pieces, spans, words

#: Letters of any script: all but ASCII signs, digits and white space. UTF-8 bytes above 127 belong to letters.
NOT_TERM = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Counts that a task adds up before it passes them on.
COUNTED = 2_000_000
#: Terms of a language in one block.
BLOCK_TERMS = 50_000
#: Shares are whole numbers, this many to the whole.
SCALE = 1_000_000_000


def term_counts(documents: DataFrame) -> DataFrame:
    """`lang, source, term, n, documents`: occurrences of each term in each source, and how
    many documents of the source have it.

    A-Z is lower-cased; null is read as an empty string in every column.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in pieces(batches):
            found = words(piece["text"], NOT_TERM)
            rows = pa.table({"row": np.repeat(np.arange(len(piece)), np.diff(found.rows)), "term": spans(found)})
            rows = rows.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
            held.append(pa.table([piece["lang"].take(rows["row"]), piece["source"].take(rows["row"]), rows["term"], rows["count_all"],
                                  np.ones(len(rows), np.int64)], columns))
            size += len(rows)
            if size > COUNTED:
                held = [summed(held)]
                size = len(held[0])
                if size > COUNTED // 2:
                    yield from held.pop().to_batches()
                    size = 0
        if held:
            yield from summed(held).to_batches()

    def summed(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by(columns[:3], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
        return found.select([*columns[:3], "n_sum", "documents_sum"]).rename_columns(columns)

    columns = ["lang", "source", "term", "n", "documents"]
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return rows.mapInArrow(count, "lang string, source string, term string, n long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column) -> Column:
    """One more than `SCALE * n / total` rounded down, exact for n up to `total` and totals below 9e15."""
    digits, rest = F.lit(0).cast("long"), n
    for _ in range(3):
        scaled = rest * 1000
        rest = scaled % total
        digits = digits * 1000 + F.round((scaled - rest) / total).cast("long")
    return digits + 1


def source_divergence(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """How each source's wording differs from other sources and from its whole language.

    `documents` needs `lang`, `source` and `text`; other columns are ignored and nulls are
    empty strings. A language keeps the terms that at least `least_documents` of its
    documents have. A term's share p in a source is its smoothed frequency among kept
    terms in billionths, and it diverges from a share q by (p - q)**2 / q, rounded down.

    Returns `lang, source, part, item, value, rank`. Part `pair` has every other source of
    the language as `item`, with the divergence from it summed over all kept terms. Part
    `term` has the `top` terms that the source uses more than its language does. Ranks
    fall with the value; equal values are ranked by item.
    """
    counts = term_counts(documents).checkpoint()
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= least_documents).drop("documents")
    kept = _numbered(kept)
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    own = counts.drop("documents").join(kept, ["lang", "term"])
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    groups = groups.withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(1).cast("long"), F.col("total") + F.col("terms")))).checkpoint()
    own = own.join(groups.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"]).select(
        "lang", "source", "term", "block", "id", share(F.col("n") + 1, F.col("total") + F.col("terms")).alias("p"),
        share(F.col("lang_n") + 1, F.col("lang_total") + F.col("terms")).alias("q")).checkpoint()
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = own.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                      F.expr("(p - q) * (p - q) div q").alias("value"))
    pairs = _pairs(own, groups, kept).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return (terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .union(pairs.withColumn("rank", F.row_number().over(order))))


def _numbered(kept: DataFrame) -> DataFrame:
    """Add `block`, of about BLOCK_TERMS terms of a language, and each term's `id` inside it."""
    blocks = kept.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("blocks"))
    place = Window.partitionBy("lang", "block").orderBy("term")
    return (kept.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
            .withColumn("id", F.row_number().over(place)).drop("blocks").checkpoint())


def _pairs(own: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """`lang, source, item, value` for both directions of every pair of a language's sources."""
    lists = own.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "p"))).alias("terms"))
    blocks = kept.groupBy("lang", "block").agg(F.count("*").alias("kept"))
    # Every source has a row for each block of its language, without terms if need be; a language without kept terms has one.
    sides = (groups.select("lang", "source", "absent").join(blocks, "lang", "left")
             .join(lists, ["lang", "source", "block"], "left").select(
                 "lang", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce("kept", F.lit(0)).alias("kept"), "source",
                 F.coalesce("absent", F.lit(1)).alias("absent"), F.col("terms.id").alias("ids"), F.col("terms.p").alias("shares")))
    sides = sides.checkpoint()
    other = sides.select("lang", "block", *[F.col(c).alias(f"other_{c}") for c in ("source", "absent", "ids", "shares")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there, back = [], []
            for kept_terms, *sides_of in zip(*(batch[c] for c in ("kept", "absent", "ids", "shares", "other_absent", "other_ids", "other_shares"))):
                a, b = divergences(kept_terms.as_py(), *[s.as_py() if i % 3 == 0 else _array(s) for i, s in enumerate(sides_of)])
                there.append(a)
                back.append(b)
            yield pa.record_batch([batch["lang"], batch["source"], batch["other_source"], pa.array(there, pa.int64())], ["lang", "source", "item", "value"])
            yield pa.record_batch([batch["lang"], batch["other_source"], batch["source"], pa.array(back, pa.int64())], ["lang", "source", "item", "value"])

    return (sides.join(other, ["lang", "block"]).where("source < other_source")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _array(values: pa.ListScalar) -> np.ndarray:
    return np.zeros(0, np.int64) if values.values is None else values.values.to_numpy().astype(np.int64)


def divergences(kept: int, absent: int, ids: np.ndarray, shares: np.ndarray,
                other_absent: int, other_ids: np.ndarray, other_shares: np.ndarray) -> tuple[int, int]:
    """The divergence of one list of terms from another over `kept` terms, and the way back.

    Each id of the shorter list is sought in the longer one by bisection; `absent` is the
    share of a term that a list lacks.
    """
    if len(ids) > len(other_ids):
        return divergences(kept, other_absent, other_ids, other_shares, absent, ids, shares)[::-1]
    at = np.searchsorted(other_ids, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    both[inside] = other_ids[at[inside]] == ids[inside]
    alone = np.ones(len(other_ids), bool)
    alone[at[both]] = False
    p = np.concatenate([shares[both], shares[~both], np.full(alone.sum(), absent)])
    q = np.concatenate([other_shares[at[both]], np.full((~both).sum(), other_absent), other_shares[alone]])
    squares, neither = (p - q) ** 2, kept - len(p)
    apart = (absent - other_absent) ** 2
    return (int((squares // q).sum()) + neither * (apart // other_absent),
            int((squares // p).sum()) + neither * (apart // absent))
