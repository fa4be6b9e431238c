"""Learned scores and fingerprints on small invented texts, with nulls, empty texts and empty tables."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import language, perplexity, toxicity
from sensorlake.llm.fingerprints import likeness, spot_duplicates, with_fingerprints
from sensorlake.llm.perplexity import score_texts
from sensorlake.llm.samples import Remembered, letter_words, sample

TEXTS = ["the cat sat on the mat", "The dog\tsat", None, "", "le chat est sur la table", "le chien est la", "the cat sat on the mat"]


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "fr" if t and t.startswith("le") else "en", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, score int")


def test_base_scores_are_those_of_plain_counting(spark):
    tokens = [(t or "").lower().split() + [None] for t in TEXTS]
    counts = Counter(x for i, found in enumerate(tokens) if i % 2 == 0 for x in found)
    total = sum(counts.values())
    got = score_texts(rows(spark), F.col("doc_id") % 2 == 0).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(TEXTS)))
    for r, found in zip(got, tokens):
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in found)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[x] > 0 for x in found), total)
        assert r.base_score == pytest.approx(base)


def test_every_pair_counts_whatever_the_slices(spark, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(200)) for _ in range(100)]  # most pairs occur once
    tokens = [[None, *t.split(), "\n"] for t in texts]
    words, pairs = Counter(x for t in tokens for x in t), Counter(p for t in tokens for p in zip(t, t[1:]))
    total, level = sum(words.values()) - len(texts), lambda n: perplexity.BASE ** math.floor(math.log(n, perplexity.BASE) + 1e-9)
    single = lambda x: (words[x] + 1) / (total + len(words))
    share = lambda p: perplexity.PAIR_SHARE * min(1.0, level(pairs[p]) / (level(words[p[0]]) * perplexity.BASE))
    wanted = [sum(math.log10(share(p) + (1 - perplexity.PAIR_SHARE) * single(p[1])) for p in zip(t, t[1:])) for t in tokens]
    whole = [r.score for r in score_texts(rows(spark, texts), F.lit(True)).orderBy("doc_id").collect()]
    monkeypatch.setattr(perplexity, "SLICE_REGIONS", 3)
    sliced = [r.score for r in score_texts(rows(spark, texts), F.lit(True)).orderBy("doc_id").collect()]
    # The filter takes a few counts for one level more, which moves a sum of 201 logarithms by less than this.
    assert whole == pytest.approx(wanted, rel=1e-3) and sliced == pytest.approx(whole)


def test_language_of_texts_and_of_none(spark):
    table = rows(spark, TEXTS * 4)
    got = language.identify_language(table, language.train(table)).orderBy("doc_id").collect()
    for r in got:
        assert r.lang_pred == (r.lang if r.text else "und") and 0 <= r.lang_score <= 1 and r.score == 7


def test_numerals_are_no_letters(spark):
    assert letter_words("½ ² ① Ⅷ 3 _ - \n") == [] and letter_words("x² Éa 五") == ["x", "éa", "五"]
    table = rows(spark, TEXTS * 4)
    found = language.identify_language(spark.createDataFrame([(1, "½"), (2, "le")], "doc_id long, text string"), language.train(table))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "fr"}


def test_samples_take_long_texts_and_copies_once(spark, monkeypatch):
    texts = [f"en {i}" for i in range(300)] + ["le " * 100_000, "le long"] + ["en copy"] * 5 + [None, ""]
    table = rows(spark, texts).withColumn("doc_id", F.when(F.col("text") != "en copy", F.col("doc_id"))).drop("score")
    found = sample(table, "lang", 1000)
    assert sorted(found) == sorted({(t, "fr" if t.startswith("le") else "en") for t in texts if t is not None})
    few = sample(table, "lang", 20)
    assert [k for _, k in few].count("en") == 10 and [k for _, k in few].count("fr") == 2 and sample(table, "lang", 20) == few
    monkeypatch.setattr("sensorlake.llm.samples.SAMPLE_BYTES", 10)
    assert {k for _, k in sample(table, "lang", 1000)} == {"en", "fr"} and len(sample(table, "lang", 1000)) < 4
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (301, None), (999, 1)], "doc_id long, toxic int")
    assert sorted(sample(table, "toxic", 10, labels)) == [("en 1", 0), ("en 2", 1)]


def test_toxic_phrases_deep_inside_a_run_of_letters_count():
    rng = random.Random(1)
    clause = lambda n: "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(n))  # invented, in a script without spaces
    harmless, toxic = [clause(40) for _ in range(12)], [clause(40) for _ in range(3)]
    text = lambda label: clause(30 + rng.randrange(30)) + rng.choice(toxic if label else harmless) + rng.choice(harmless)
    labels = [0, 1] * 200
    model = toxicity.ToxicityModel([text(y) for y in labels], labels)
    weights = Remembered(model.weight)
    assert all((model.score(text(y), weights) > 0.7) == y for y in labels[:60])


def test_windows_cover_long_words_whole():
    word = "".join(chr(0x4E00 + i) for i in range(1000))
    found = sorted(toxicity.windows_of(f"short {word}") - {"short"})
    assert {len(w) for w in found} == {toxicity.WINDOW} and found[0][0] == word[0] and found[-1][-1] == word[-1]
    assert all(ord(b[0]) - ord(a[0]) <= toxicity.STEP for a, b in zip(found, found[1:]))


def test_equal_texts_have_equal_fingerprints(spark):
    got = with_fingerprints(rows(spark), {"text": "print"}).orderBy("doc_id").collect()
    assert got[0]["print"] == got[6]["print"] != got[1]["print"] and got[2]["print"] == got[3]["print"]


def test_texts_without_common_words_differ_after_their_start(spark):
    rng = random.Random(3)
    listed = lambda n: " ".join(f"item{rng.randrange(10**6)}" for _ in range(n))  # invented lists
    ends = [listed(60) for _ in range(3)]
    texts = ["one same start " + end for end in ends] + ["one same start " + ends[0] + " more", "one same start " + listed(4), "one same start " + listed(4)]
    table = rows(spark, texts + ["the cat and the dog and the bird"] * 40)
    prints = [r["print"] for r in with_fingerprints(table, {"text": "print"}).orderBy("doc_id").collect()]
    assert max(likeness(prints[0], prints[1]), likeness(prints[1], prints[2])) < 0.1 and likeness(prints[0], prints[3]) > 0.8
    assert prints[4] != prints[5]
    groups = {r.doc_id: r.component_id for r in spot_duplicates(table).collect()}
    assert [groups[i] for i in range(6)] == [0, 1, 2, 0, 4, 5]


def test_empty_tables(spark):
    none = rows(spark).limit(0)
    assert score_texts(none, F.lit(True)).collect() == []
    assert language.identify_language(none, language.train(none)).collect() == []
    assert with_fingerprints(none, {"text": "print"}).collect() == []
    model = toxicity.train(none, none.withColumn("toxic", F.lit(0)))
    assert toxicity.score_toxicity(none, model).collect() == []
