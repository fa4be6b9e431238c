import random

from sensorlake.llm.decontamination import benchmark_overlaps

# All texts here are invented word sequences.
SCHEMA = "doc_id long, text string, seed long, item_id int, position string"


def sentence(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_finds_whole_and_edited_passages_and_leaves_others(spark):
    rng = random.Random(1)
    items = [sentence(rng, n) for n in (15, 20, 40, 60, 11, 300)] + [sentence(rng, 5), []]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (2, " ".join(items[2]))]
    documents, wanted = [], set()
    for k in range(60):
        item = k % 6
        words = list(items[item])
        for at in range(3, len(words), 7) if k % 2 else ():
            words[at] = "replaced"
        text = " ".join(sentence(rng, 50)) + " \n" + ", ".join(words).upper() + "! " + " ".join(sentence(rng, 30))
        documents.append((k, text))
        wanted.add((k, item))
    documents += [(100 + k, " ".join(sentence(rng, 200) + items[k % 6][:6])) for k in range(40)]
    documents += [(200, None), (201, ""), (202, "w1 " * 3000), (203, " ".join(items[6])), (None, " ".join(items[1]))]
    rows = benchmark_overlaps(spark.createDataFrame([(i, t, 1, 2, "p") for i, t in documents], SCHEMA),
                              spark.createDataFrame(benchmark, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == wanted | {(None, 1), (203, 6)}
    first = next(r for r in rows if r.doc_id == 2)
    assert (first.first_word, first.last_word, first.n_equal) == (50, 89, 40)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "item_id int, text string")
    some = spark.createDataFrame([(1, "a b c d e f g h i j k l m", 0, 0, "")], SCHEMA)
    assert benchmark_overlaps(none, items).collect() == []
    assert benchmark_overlaps(some, items.limit(0)).collect() == []
    assert benchmark_overlaps(some, items).count() == 1


def test_short_items_are_found_as_a_whole(spark):
    items = [("eight", "which river runs through the old harbour town"), ("two", "the river"), ("one", "Yes")]
    docs = [(1, "Which river runs through the old harbour town?"), (2, "x y which river runs through the old harbour town z"),
            (3, "which river runs through the new harbour town"), (4, "the river"), (5, "see the river, yes"), (6, "yes"), (7, None), (8, "")]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, "eight", 0, 7, 8), (2, "eight", 2, 9, 8), (4, "two", 0, 1, 2), (6, "one", 0, 0, 1)]
