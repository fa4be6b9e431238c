import tracemalloc
from types import SimpleNamespace

import numpy as np

from sensorlake.llm import perplexity


def test_each_different_word_is_looked_up_once(monkeypatch):
    asked = []

    def probe(bits, grams, region):
        asked.extend(grams.tolist())
        return (grams % np.uint64(5)).astype(np.int8)

    monkeypatch.setattr(perplexity, "_probe", probe)
    table = perplexity.CountFilter([SimpleNamespace(value=None)] * 2, 4, 8)
    grams = np.array([7, 3, 7, 7, 9, 3], np.uint64)
    assert table.levels(grams).tolist() == [2, 3, 2, 2, 4, 3]
    assert sorted(asked) == [3, 7, 9]


def test_looking_up_takes_few_times_the_memory_of_the_words(monkeypatch):
    monkeypatch.setattr(perplexity, "_probe", lambda bits, grams, region: np.ones(len(grams), np.int8))
    table = perplexity.CountFilter([SimpleNamespace(value=None)], 4, 4)
    grams = np.random.default_rng(1).integers(0, 200_000, 2_000_000).astype(np.uint64)
    tracemalloc.start()
    try:
        assert table.levels(grams).all()
        assert tracemalloc.get_traced_memory()[1] < 3 * grams.nbytes
    finally:
        tracemalloc.stop()
