import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import graph, similarity
from sensorlake.llm.similarity import near_duplicates

SCHEMA = "doc_id long, text string, lang string, component long, node string, token int"


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def expected(rows, size, percent):
    """Components by comparing every pair."""
    sets = [(i, shingles(t, size)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if i == j or a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return sorted(((i, len(shingles(t, size)), None if i is None else top(i)) for i, t in rows), key=str)


def found(spark, rows, size, percent):
    frame = spark.createDataFrame([(i, t, "en", 7, "x", None) for i, t in rows], SCHEMA)
    return sorted(map(tuple, near_duplicates(frame, size, percent).collect()), key=str)


def edited(words, rng, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.randrange(5000)}"
    return " ".join(out)


def collection():
    """Invented word sequences in groups of near copies, with exact copies and odd rows."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 150]))]
        rows += [edited(base, rng, rng.choice([0, 0, 1, 1, 2, 3, 5])) for _ in range(rng.choice([1, 5, 14]))]
    rows += [rows[0].upper(), rows[0] + " ", None, "", " \t\n ", "one", "ONE", "one two", "same " * 500, "same " * 900, "é é x y"]
    ids = rng.sample(range(10, 10_000), len(rows))
    return list(zip(ids, rows)) + [(ids[3], rows[3]), (ids[4], rows[9]), (None, rows[3]), (None, None)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 60)])
def test_components_match_comparing_every_pair(spark, size, percent):
    rows = collection()
    assert found(spark, rows, size, percent) == expected(rows, size, percent)


def test_a_frequent_shingle_is_dealt_out_in_blocks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(graph.in_blocks, "__defaults__", (4,))
    rows = collection()
    assert found(spark, rows, 3, 90) == expected(rows, 3, 90)


@pytest.mark.parametrize("parities, visitors", [(5_000, 2), (6, 8)])
def test_a_large_group_is_verified_in_blocks_without_losing_links(spark, monkeypatch, parities, visitors):
    """Chains of texts that each change a little: only neighbours in a chain are similar."""
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(similarity, "BLOCK_PARITIES", parities)
    monkeypatch.setattr(similarity, "VISITORS", visitors)
    rng, rows = random.Random(9), []
    for _ in range(3):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        for step in range(14):
            words = words[2:] + [f"x{rng.randrange(10**6)}", "end"]
            rows += [" ".join(words)] + [edited(words, rng, 1)] * (step % 3 == 0)
    rows = list(zip(rng.sample(range(1000), len(rows)), rows))
    for percent in (60, 90):
        assert found(spark, rows, 2, percent) == expected(rows, 2, percent)


def test_long_texts_that_share_one_shingle_are_told_apart_before_texts_travel(spark):
    """Sizes on both sides of a power of two, whose parities have different widths."""
    rng = np.random.default_rng(4)
    sets = [np.unique(np.append(rng.integers(1, 2**63, n, np.uint64), np.uint64(0))) for n in (1020, 1270)]
    summarise = similarity._summaries(3, 70, np.zeros(similarity.COUNTERS, np.int64), lambda texts, words: sets)
    found = pa.Table.from_batches(summarise(iter([pa.record_batch([[1, 2], ["one", "two"]], ["doc_id", "text"])])))
    classes = spark.createDataFrame(found).withColumnsRenamed({"doc_id": "node", "n_shingles": "n"})
    assert similarity._meetings(classes, 70).isEmpty()
    assert similarity._refined(spark.createDataFrame([(1, 1), (2, 1)], "node long, component long"), classes, 70).isEmpty()


def test_empty_table(spark):
    assert found(spark, [], 3, 90) == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    assert dict(map(tuple, graph.connected(links).collect())) == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
