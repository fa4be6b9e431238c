import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import token_files
from sensorlake.llm.token_files import TokenFile, encode, file_bytes, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  ", "a  b", "a   b", "a \n b", "a\n b", "a \nb", "a\t  b ", "a  　b", "  x", "it's I'll x's",
       "<|endoftext|>", "a <|endoftext|> b", "x  <|endoftext|>", "é ñ 漢字 🙂 x", "12 345  6", "a" * 3000, "\x00 \x1c \x85 z", "tab\tb \t c"]


def random_texts():
    rng = random.Random(2)
    return ["".join(rng.choice(["a", "the", "Zx", " ", " ", " ", "\n", "\t", "1", "!", "'s", "é", " ", "<|"]) for _ in range(rng.randrange(30))) for _ in range(3000)]


def test_word_by_word_encoding_equals_encoding_whole_texts():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = ODD + random_texts()
    ids, ends = encode(pa.array(texts, pa.string()), tokenizer)
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("values", [
    [], [7], [0] * 1000, list(range(500)), [5, 2**32 - 1, 0] * 100, [3] * 127 + [2**31] + [9] * 200,
    np.random.default_rng(1).zipf(1.3, 5000).clip(0, 2**32 - 1).tolist(), np.random.default_rng(2).integers(0, 2**32, 3000).tolist()])
def test_ids_come_back_whole_and_in_part(values):
    ids = np.array(values, np.uint32)
    file = TokenFile(file_bytes([4, None], np.array([len(ids), 0]), ids) + b"\n")
    assert file.doc_ids == [4, None] and file.counts.tolist() == [len(ids), 0]
    assert np.array_equal(file.ids(), ids)
    for first, end in ((0, 1), (1, 130), (127, 129), (300, 5000), (128, 256)):
        assert np.array_equal(file.ids(first, end), ids[first:end])


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 300)
    texts = (ODD + random_texts()[:200]) * 2
    ids = random.Random(3).sample(range(-50, 10_000), len(texts))
    ids[5] = None
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in zip(ids, texts)], "doc_id long, text string, start int, file int").repartition(4)
    write_token_files(rows, str(tmp_path / "tokens"), VOCABULARY, 2)
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(VOCABULARY), 0
    order = sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0]))
    assert len(found) == len(order)
    for (i, text), r in zip(order, found):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, at, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        at += len(want)


def test_starts_count_on_through_all_files_of_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 20)
    monkeypatch.setattr(token_files, "pieces", lambda batches: (b.slice(k, 1) for b in batches for k in range(b.num_rows)))
    rows = spark.createDataFrame([(i, "a b c d " * (i % 5)) for i in range(300)], "doc_id long, text string").coalesce(1)
    write_token_files(rows, str(tmp_path / "tokens"), VOCABULARY, 2)
    assert len(list((tmp_path / "tokens").glob("*-c003*"))) > 1
    at = 0
    for r in sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.doc_id):
        assert r.start == at
        at += r.n_tokens


def test_files_are_placed_by_task_and_count_alone():
    names = [f"file:/part-7-c9/part-{task:05}-ac19bd22-1c34-4c5f-c077-3c2c1c0c9c8c-c{k:03}.txt" for task in (0, 1, 12) for k in (0, 1, 999, 1000)]
    places = [token_files._file_place(name) for name in names]
    assert places == sorted(set(places))


def test_remembered_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(token_files, "MOST_WORDS", 40)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    known, texts = token_files.KnownWords(tokenizer), (ODD + random_texts()[:300]) * 2
    for first in range(0, len(texts), 7):
        some = pa.array(texts[first:first + 7], pa.string())
        assert all(map(np.array_equal, encode(some, tokenizer, known), encode(some, tokenizer)))


def test_plain_words_split_as_the_tokenizer_splits_them(monkeypatch):
    rng, tokenizer = random.Random(4), Tokenizer.from_file(VOCABULARY)
    signs = ["'", "s", "ll", "re", "D", "é", "ß", "ÿ", "ω", "Ж", "ї", "ب", "ひ", "漢", "한", "7", "42", "\n", "_", "[", "]", "^", "\\", "-", ".", "{", "~", "the"]
    texts = [" ".join("".join(rng.choices(signs, k=rng.randrange(1, 7))) for _ in range(rng.randrange(6))) for _ in range(5000)]
    monkeypatch.setattr(token_files, "_encode_words", lambda words, _: (np.zeros(0, np.uint32), np.zeros(len(words), np.int64)))
    ids, ends = encode(pa.array(texts, pa.string()), tokenizer)
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_tokenizer_without_special_tokens_encodes_the_same():
    plain = json.loads(open(VOCABULARY).read())
    plain["added_tokens"] = []
    tokenizer, texts = Tokenizer.from_str(json.dumps(plain)), ODD + random_texts()[:300]
    ids, ends = encode(pa.array(texts, pa.string()), tokenizer)
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), VOCABULARY, 2)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
