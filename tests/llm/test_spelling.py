import random
import re
from collections import Counter

import pytest

from sensorlake.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, cell string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, least_length, least_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in near.items() if o}
    forms = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted(((w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()))


def invented(rng, size):
    """Counts of made-up words and their variants, with letters beyond ASCII and long runs."""
    counts = Counter()
    for _ in range(size):
        word = "".join(rng.choice("abcdeéàÿÀ×") for _ in range(rng.choice([4, 5, 6, 7, 9])))
        n = rng.choice([1, 2, 30, 500])
        counts[word] += n
        for _ in range(rng.choice([0, 1, 3])):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é" + word[at:at + 1]]) + word[at + 1:]
            n = max(1, n // rng.choice([1, 10, 12]))
            counts[word] += n
    counts.update({"a" * 700: 20, "a" * 701: 2, "b" + "a" * 700: 2, "a" * 350 + "b" + "a" * 350: 2, "abcdabcd": 5, "bacdabcd": 5})
    return counts


@pytest.mark.parametrize("cell_words", [4000, 12])
def test_variants_match_comparing_every_pair(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    counts = invented(random.Random(4), 250)
    frame = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, best int")
    assert sorted(map(tuple, spelling.spelling_variants(frame, 4, 2, 10).collect())) == expected(counts, 4, 2, 10)


def test_counts_of_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 5)
    texts = ["Été ÉTÉ foo-bar Foo ß÷x", None, "", "foo x9y", "naïve " * 40 + "日本 naïve"]
    want = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run)
                   for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    frame = spark.createDataFrame([(None, t, None, 1, None) for t in texts], SCHEMA)
    assert dict(map(tuple, spelling.word_counts(frame).collect())) == want


def test_empty_table(spark):
    assert spelling.spelling_variants(spelling.word_counts(spark.createDataFrame([], SCHEMA))).collect() == []
