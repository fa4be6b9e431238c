import random
from collections import defaultdict

from sensorlake.llm import packing
from sensorlake.llm.packing import best_fit, pack

SCHEMA = "doc_id long, length int, source string, cluster long, piece string, shard int, rest string"


def test_each_item_leaves_the_least_room_that_any_allowed_bin_would():
    for seed in range(60):
        rng = random.Random(seed)
        n = rng.randrange(1, 120)
        sizes = sorted((rng.randrange(1, 41) for _ in range(n)), reverse=True)
        sources = [rng.choice([None, "hot", "hot", "a", "b", "c"]) for _ in sizes]
        clusters = [rng.choice([None, 1, rng.randrange(50)]) for _ in sizes]
        places, used = best_fit(sizes, sources, clusters, 40)
        assert used == len({b for b, _ in places})
        held = defaultdict(list)
        for size, source, cluster, (b, at) in zip(sizes, sources, clusters, places):
            rooms = {k: 40 - sum(x[0] for x in items) for k, items in held.items() if not any(
                source is not None and source == s or cluster is not None and cluster == c for _, s, c in items)}
            assert 40 - at == min((room for room in rooms.values() if room >= size), default=40)
            assert at == sum(s for s, _, _ in held[b]) and at + size <= 40
            assert not any(source is not None and source == s or cluster is not None and cluster == c for _, s, c in held[b])
            held[b].append((size, source, cluster))


def check(rows, found, capacity):
    held = defaultdict(list)
    texts = defaultdict(list)
    for r in found:
        held[r.sequence].append((r.position, r.length))
        texts[r.doc_id].append((r.piece, r.start, r.length))
    for places in held.values():
        places = sorted(p for p in places if p[1])
        assert all(a + n <= b for (a, n), (b, _) in zip(places, places[1:] + [(capacity, 0)]))
    for doc_id, length, *_ in rows:
        at = 0
        for k, (piece, start, size) in enumerate(sorted(texts[doc_id])):
            assert (piece, start) == (k, at)
            at += size
        assert at == (length or 0)


def test_pieces_cover_every_document_and_never_overlap(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 100)
    rng = random.Random(5)
    rows = [(i, rng.choice([rng.randrange(1, 60), 100, 200, 517]), rng.choice("aab"), rng.randrange(40), "x", 1, "y") for i in range(300)]
    rows += [(1000, None, "a", 3, None, None, None), (1001, 0, None, None, None, None, None)]
    found = pack(spark.createDataFrame(rows, SCHEMA), 100).collect()
    check(rows, found, 100)
    sources = {r[0]: r[2] for r in rows}
    shared = defaultdict(list)
    for r in found:
        if r.length:
            shared[r.sequence].append(sources[r.doc_id])
    assert all(len(s) == len(set(s)) for s in shared.values())


def test_repeated_rows_and_null_ids_are_packed_each(spark):
    rows = [(None, 30, "a", 1, "", 0, "")] * 3 + [(5, 30, "a", 1, "", 0, "")] * 3
    found = pack(spark.createDataFrame(rows, SCHEMA), 100).collect()
    assert len(found) == 6 and len({r.sequence for r in found}) == 6


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), 100).collect() == []
