"""Token ids of documents in compact binary files.

A file holds whole documents in blocks of BLOCK ids. Each block stores its least id
and how far the others lie above it, in just enough bits for most; the few that
need more bits keep the rest in a list of exceptions. An index of block starts lets a
reader decode any stretch alone.

All numbers are little-endian. A file is:

    8 bytes     magic "TOKENS01"
    int64 x 2   documents, ids
    int64       each document's id
    uint8       each document's flag: 1 if its id is null
    int64       each document's number of ids
    uint32      each block's least id
    uint8       each block's width in bits
    uint8       each block's number of exceptions
    int64       each block's start, counted from the first block's, and the end
    blocks      the low bits, packed in 64-bit words; the exceptions' places (uint8 each)
                and high bits (uint32 each)
    1 byte      line feed
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.text import pieces, utf8

MAGIC = b"TOKENS01"
BLOCK = 128
#: Share of a block's ids that its width fits, in percent.
FITTING = 95
#: A file ends with the document that brings it to this many ids.
FILE_IDS = 2_000_000
#: Different words whose ids a task remembers.
MOST_WORDS = 500_000
#: Words that the tokenizer gets at once.
WORDS_AT_ONCE = 10_000
#: Places where splitting at single spaces could differ from the tokenizer's own splits.
_UNSAFE = r"[\s\p{Z}\x0b\x1c-\x1f\x85] [\s\p{Z}\x0b\x1c-\x1f\x85]|[\s\p{Z}\x0b\x1c-\x1f\x85] $|<\|"
#: Letters of the commonest alphabets, and ASCII punctuation: characters whose class is the same in every Unicode version.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԓء-ي\u3041-\u3096\u4E00-\u9FA5\uAC00-\uD7A3"
_MARKS = r"!-/:-@\[-`{-~"
#: Words of these characters alone are split here, just as a byte-level tokenizer splits them; a zero byte ends each word.
_PLAIN = rf"^[ \n0-9{_LETTERS}{_MARKS}]*$"
_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|[ \n]+(?![^ \n\0])|[ \n]+|\0")
#: The character by which a byte-level model knows each byte: its own if that is visible. Zero bytes stay, as ends of words.
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[[*range(1, 33), *range(127, 161), 173]] = np.arange(257, 324)


def encode(texts: pa.Array, tokenizer, known: KnownWords | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and where each text's ids start and the last's end.

    For a byte-level tokenizer that splits before each space and a word, every different
    word is encoded once; words in `known` are not encoded again. Texts with runs of white
    space that would not split so, or with what may be a special token, are encoded whole.
    """
    texts = texts.cast(pa.string()).fill_null("")
    whole = pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
    split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    starts = split.offsets.to_numpy() - split.offsets[0].as_py()
    words = split.flatten()
    spaced = np.ones(len(words), bool)
    spaced[starts[:-1][np.diff(starts) > 0]] = False  # a text's first word has no space before it
    words = pc.binary_join_element_wise(pc.if_else(pa.array(spaced), " ", ""), words, "")
    codes = words.dictionary_encode()
    known = known or KnownWords(tokenizer)
    places = known.find(codes.dictionary)
    ids, bounds = _gather(known.ids, known.sizes, places[codes.indices.to_numpy()])
    ends = bounds[starts]
    if whole.any():
        counts = np.diff(ends)
        pieces_ = np.split(ids, ends[1:-1])
        for k in np.flatnonzero(whole):
            pieces_[k] = _ids(texts[k].as_py(), tokenizer)
            counts[k] = len(pieces_[k])
        ids, ends = np.concatenate(pieces_), np.concatenate([[0], np.cumsum(counts)])
    return ids, ends


def _ids(text: str, tokenizer) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


def _encode_words(words: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, each encoded as if alone, and each one's number of ids.

    Words are joined by a special token, at which the tokenizer always splits: one result
    for many words takes far less time and memory than one for each. No word holds "<|".
    """
    marks = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items()
             if t.special and t.content.startswith("<|") and not (t.lstrip or t.rstrip or t.single_word)]
    if not marks:
        tokenizer = type(tokenizer).from_str(tokenizer.to_str())
        tokenizer.add_special_tokens(["<|end of word|>"])
        marks = [(tokenizer.token_to_id("<|end of word|>"), "<|end of word|>")]
    (mark_id, mark), ids, ends, size = marks[0], [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
    for first in range(0, len(words), WORDS_AT_ONCE):
        found = _ids("".join(word + mark for word in words.slice(first, WORDS_AT_ONCE).to_pylist()), tokenizer)
        at = np.flatnonzero(found == mark_id)
        ids.append(np.delete(found, at))
        ends.append(size + at - np.arange(len(at)))
        size += len(ids[-1])
    return np.concatenate(ids), np.diff(np.concatenate(ends))


def _splits_alike(tokenizer) -> bool:
    """Whether the tokenizer splits plain words as _PARTS does, and finds no added token in them."""
    from tokenizers import models, pre_tokenizers

    split = tokenizer.pre_tokenizer
    return (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space and tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE) and not tokenizer.model.dropout
            and all("<|" in t.content for t in tokenizer.get_added_tokens_decoder().values()))


def _encode_plain_words(words: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The same for plain words: each different part of them goes straight to the tokenizer's model."""
    parts = pa.array(_PARTS.findall(_with_ends(words).decode()), pa.string())
    ends = np.flatnonzero(pc.equal(parts, "\0").to_numpy(zero_copy_only=False))
    parts = pc.if_else(pc.equal(parts, "\0"), "", parts).dictionary_encode()
    model, ids, sizes = tokenizer.model, array("I"), array("q")
    characters = _BYTE_CHARACTERS[np.frombuffer(_with_ends(parts.dictionary), np.uint8)].tobytes().decode("utf-16-le")
    for part in characters.split("\0")[:-1]:
        found = [token.id for token in model.tokenize(part)]
        ids.extend(found)
        sizes.append(len(found))
    joined, bounds = _gather(np.array(ids, np.uint32), np.array(sizes, np.int64), parts.indices.to_numpy())
    return joined, np.diff(bounds[ends], prepend=0)


def _with_ends(words: pa.Array) -> bytes:
    """All words in UTF-8, a zero byte after each."""
    data, offsets = utf8(words)
    return np.insert(data, offsets[1:], 0).tobytes()


class KnownWords:
    """Token ids of the words met so far, at most MOST_WORDS beside those asked for last."""

    def __init__(self, tokenizer):
        self._tokenizer, self._splits_alike = tokenizer, _splits_alike(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._words, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each of these different words in `sizes`; `ids` has their ids in the same order."""
        if len(self._words) > MOST_WORDS:
            self._forget()
        places = pc.fill_null(pc.index_in(words, self._words), -1).to_numpy().astype(np.int64)
        new = places < 0
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False) & self._splits_alike
        for some, encoded in ((new & plain, _encode_plain_words), (new & ~plain, _encode_words)):
            unknown = words.filter(pa.array(some))
            places[some] = len(self._words) + np.arange(len(unknown))
            ids, sizes = encoded(unknown, self._tokenizer)
            self._words = pa.concat_arrays([self._words, unknown])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return places


def _gather(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join part i of `flat` for each i in `order`; also each one's start and the end. `sizes` are the parts' lengths."""
    begins = np.cumsum(sizes) - sizes
    counts = sizes[order]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return flat[np.repeat(begins[order] - bounds[:-1], counts) + np.arange(bounds[-1])], bounds


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Blocks of ids as least ids, widths, exception counts, starts and bytes."""
    count = -(-len(ids) // BLOCK)
    blocks = np.concatenate([ids, np.full(count * BLOCK - len(ids), ids[-1] if len(ids) else 0, np.uint32)]).reshape(count, BLOCK)
    least = blocks.min(1) if count else np.zeros(0, np.uint32)
    above = blocks - least[:, None]
    place = BLOCK * FITTING // 100
    widths = np.ceil(np.log2(np.partition(above, place, 1)[:, place].astype(np.float64) + 1)).astype(np.int64)
    high = above >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    high[widths == 32] = 0
    row, column = np.nonzero(high)
    exceptions = np.bincount(row, minlength=count)
    starts = np.concatenate([[0], np.cumsum(BLOCK // 8 * widths + 5 * exceptions)])
    out = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        some = np.flatnonzero(widths == width)
        packed = _shift_in(above[some], int(width)).view(np.uint8).reshape(len(some), -1)
        out[starts[some][:, None] + np.arange(packed.shape[1])] = packed
    nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    lists = starts[row] + BLOCK // 8 * widths[row]
    out[lists + nth] = column
    out[(lists + exceptions[row] + 4 * nth)[:, None] + np.arange(4)] = high[row, column].astype("<u4").view(np.uint8).reshape(-1, 4)
    return least, widths.astype(np.uint8), exceptions.astype(np.uint8), starts, out.tobytes()


def _shift_in(values: np.ndarray, width: int) -> np.ndarray:
    columns = (values & np.uint32((1 << width) - 1)).T.astype(np.uint64)
    words = np.zeros((BLOCK * width // 64, len(values)), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * width, 64)
        words[word] |= columns[k] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[k] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _shift_out(words: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(words.T)
    out = np.empty((BLOCK, words.shape[1]), np.uint32)
    for k in range(BLOCK):
        word, shift = divmod(k * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[word + 1] << np.uint64(64 - shift)
        out[k] = value & np.uint64((1 << width) - 1)
    return out.T


def file_bytes(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of these documents, without its final line feed."""
    least, widths, exceptions, starts, blocks = pack_ids(ids)
    return b"".join([
        MAGIC, np.array([len(doc_ids), len(ids)], "<i8").tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        bytes(d is None for d in doc_ids), counts.astype("<i8").tobytes(), least.astype("<u4").tobytes(), widths.tobytes(),
        exceptions.tobytes(), starts.astype("<i8").tobytes(), blocks])


class TokenFile:
    """The documents in a file's bytes; `ids` decodes only the blocks that it needs."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self._content, self._at = content, 8
        documents, self.n_ids = self._read("<i8", 2)
        blocks = -(-self.n_ids // BLOCK)
        doc_ids = self._read("<i8", documents)
        self.doc_ids = [None if null else int(d) for d, null in zip(doc_ids, self._read("u1", documents))]
        self.counts = self._read("<i8", documents)
        self._least, self._widths, self._exceptions = self._read("<u4", blocks), self._read("u1", blocks), self._read("u1", blocks).astype(np.int64)
        self._starts = self._read("<i8", blocks + 1)
        self._blocks = np.frombuffer(content, np.uint8, self._starts[-1], self._at)

    def _read(self, kind: str, count: int) -> np.ndarray:
        values = np.frombuffer(self._content, kind, count, self._at)
        self._at += values.nbytes
        return values

    def ids(self, first: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from `first` to before `end`, counted in the whole file."""
        end = int(self.n_ids) if end is None else min(end, int(self.n_ids))
        if end <= first:
            return np.zeros(0, np.uint32)
        low, high = first // BLOCK, -(-end // BLOCK)
        out = np.zeros((high - low, BLOCK), np.uint32)
        widths, exceptions, starts = self._widths[low:high].astype(np.int64), self._exceptions[low:high], self._starts[low:high]
        for width in np.unique(widths[widths > 0]):
            some = np.flatnonzero(widths == width)
            packed = self._blocks[starts[some][:, None] + np.arange(BLOCK // 8 * width)]
            out[some] = _shift_out(packed.view("<u8"), int(width))
        row = np.repeat(np.arange(high - low), exceptions)
        nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
        lists = starts[row] + BLOCK // 8 * widths[row]
        rest = np.ascontiguousarray(self._blocks[(lists + exceptions[row] + 4 * nth)[:, None] + np.arange(4)]).view("<u4")[:, 0]
        out[row, self._blocks[lists + nth]] |= rest << widths[row].astype(np.uint32)
        return (out + self._least[low:high, None]).ravel()[first - low * BLOCK:end - low * BLOCK]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write each document's token ids, then `end_id`, to a new folder of files.

    `documents` has `doc_id` (bigint) and `text`. Documents are in ascending order of
    their ids, nulls first, from file to file by name. A null text is empty. Each host
    needs the tokenizer at `tokenizer_file`.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        known = KnownWords(tokenizer)
        doc_ids, counts, parts, size = [], [], [], 0
        for piece in pieces(batches):
            ids, ends = encode(piece["text"], tokenizer, known)
            ids = np.insert(ids, ends[1:], end_id)
            doc_ids += piece["doc_id"].to_pylist()
            counts.append(np.diff(ends) + 1)
            parts.append(ids)
            size += len(ids)
            if size >= FILE_IDS:
                yield pa.record_batch([pa.array([file_bytes(doc_ids, np.concatenate(counts), np.concatenate(parts))], pa.binary())], ["content"])
                doc_ids, counts, parts, size = [], [], [], 0
        if doc_ids:
            yield pa.record_batch([pa.array([file_bytes(doc_ids, np.concatenate(counts), np.concatenate(parts))], pa.binary())], ["content"])

    documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        files, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _file_place(path: str) -> int:
    """A number that rises from file to file, from the task and the file's place in it: `part-<task>-<run>-c<place>.txt`.
    The run is a random text that may itself hold a c before digits."""
    task, place = re.search(r"part-(\d+)-[^/]*-c(\d+)\.[^/]*$", path).groups()
    return (int(task) << 32) + int(place)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: `doc_id, start, n_tokens, ids_crc32`.

    start counts the ids of all documents before; ids_crc32 is the unsigned CRC-32 of the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                if not len(content.as_py()):  # an empty table leaves an empty file
                    continue
                file = TokenFile(content.as_py())
                ends = np.cumsum(file.counts)
                data = file.ids().astype("<u4").tobytes()
                sums = [zlib.crc32(data[4 * (end - n):4 * end]) for n, end in zip(file.counts, ends)]
                count = len(sums)
                yield pa.record_batch(
                    [pa.array(np.full(count, _file_place(name.as_py()))), pa.array(file.doc_ids, pa.int64()), pa.array(ends - file.counts),
                     pa.array(file.counts), pa.array(sums, pa.int64())], ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        decode, "file long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
