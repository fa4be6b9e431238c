import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import graph
from sensorlake.llm.repeats import distinct_texts, without_repeats


def expected(texts, length):
    """Look up every string of the length in a count of all of them."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def found(spark, texts, length):
    rows = spark.createDataFrame([(i, t, 5, 6) for i, t in enumerate(texts)], "doc_id long, text string, copies int, position int")
    kept = without_repeats(distinct_texts(rows), length)
    both = rows.withColumn("key", F.xxhash64(F.coalesce("text", F.lit("")))).join(kept, "key").orderBy("doc_id")
    return [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in both.collect()]


def collection(length, seed):
    """Invented letters with shared passages, copies, near copies and periodic text."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [letters(n) for n in (length - 5, length - 1, length, length + 1, 2 * length, 5 * length)]
    texts = [letters(rng.randrange(3 * length)) + rng.choice(shared) + letters(rng.randrange(length)) for _ in range(40)]
    texts += [letters(50) + rng.choice(shared) + rng.choice(shared) for _ in range(10)]
    base = letters(6 * length)
    for _ in range(12):
        at = rng.randrange(len(base))
        texts.append(base[:at] + rng.choice(["x", "yz", ""]) + base[at + 1:])
    texts += [base, base, shared[0], shared[0], "", None, "a", "ab" * length, "a" * (length + 3), "a" * length, "\0" * (length + 2), letters(9000)]
    return texts


@pytest.mark.parametrize("length, seed", [(50, 1), (50, 2), (200, 3), (64, 4)])
def test_removes_what_counting_every_string_removes(spark, length, seed):
    texts = collection(length, seed)
    assert found(spark, texts, length) == expected(texts, length)


def test_removes_a_long_passage_that_only_one_text_repeats(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))  # invented text
    passage = letters(2000)
    texts = [letters(300) + passage + letters(300) + passage + letters(300), letters(900)]
    assert found(spark, texts, 200) == expected(texts, 200)
    assert found(spark, texts, 200)[0][1] >= 4000


def test_a_frequent_anchor_is_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph.in_blocks, "__defaults__", (3,))
    texts = collection(50, 5)
    assert found(spark, texts, 50) == expected(texts, 50)


def test_empty_table(spark):
    assert found(spark, [], 200) == []


def test_rejects_lengths_without_room_for_an_anchor(spark):
    with pytest.raises(ValueError):
        found(spark, ["a"], 20)
