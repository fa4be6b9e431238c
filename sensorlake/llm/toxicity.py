"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on wording typical of toxic texts and
one on that of others. Each word of a text is a window that both compress, and a long
run of letters, as in scripts without spaces, is covered by overlapping windows: how short
each makes it, held against thresholds measured on labelled texts, tells whether
the window speaks for toxicity, also for spellings never seen before.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sensorlake.llm.samples import Remembered, letter_words, logistic, sample, sigmoid
from sensorlake.llm.text import mix, pieces, schema_with

#: Labelled texts that a model learns from, at most.
SAMPLE_ROWS = 10_000
DICTIONARY_BYTES = 20_000
LEVEL = 12
#: Letters of a window, and the most between the starts of those that cover a longer word.
WINDOW = 24
STEP = 12
#: Texts that must hold a window before it is typical of either kind.
LEAST_TEXTS = 5
#: Log odds from which a pair of compressed lengths speaks for toxicity.
LEAST_WEIGHT = 2.5
# Each byte is written as four, so that a match saves far more than it costs.
_CODES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype("<u4")


def _written(text: str) -> bytes:
    return _CODES[np.frombuffer(text.encode(), np.uint8)].tobytes()


def windows_of(text: str | None) -> set[str]:
    """The different words of a text, those above WINDOW letters as overlapping windows that
    cover them whole. The letters choose where windows start, so that a phrase has the same
    ones wherever it stands in a run."""
    found = set(letter_words(text))
    for word in [w for w in found if len(w) > WINDOW]:
        found.remove(word)
        at, last = 0, len(word) - WINDOW
        while at < last:
            found.add(word[at:at + WINDOW])
            at = min(range(at + 1, min(at + STEP, last) + 1), key=lambda i: zlib.crc32(word[i:i + 4].encode()))
        found.add(word[last:])
    return found


class ToxicityModel:
    """Learned from texts and their labels (1 toxic, 0 not)."""

    def __init__(self, texts: list[str], toxic: list[int]):
        same: dict[str, str] = {}  # texts share their windows' strings, which else fill the memory
        windows = [[same.setdefault(w, w) for w in windows_of(t)] for t in texts]
        counts = {k: Counter(w for found, y in zip(windows, toxic) if y == k for w in found) for k in (0, 1)}
        totals = Counter(toxic)
        odds = self._odds(counts, totals)
        typical = [[w for w in counts[k] if counts[k][w] >= LEAST_TEXTS and (odds(w) >= math.log(10)) == k and (k or odds(w) < math.log(2))] for k in (0, 1)]
        # The end of a dictionary is the cheapest to refer to, so the most frequent come last.
        self._contents = [_written("".join(f" {w}" for w in sorted(words, key=lambda w: (counts[k][w], w))) + " ")[-4 * DICTIONARY_BYTES:]
                          for k, words in enumerate(typical)]
        self._start()
        lengths = Remembered(self._lengths)
        pairs = [{lengths[w] for w in found} for found in windows]
        seen = {k: Counter(p for found, y in zip(pairs, toxic) if y == k for p in found) for k in (0, 1)}
        odds = self._odds(seen, totals)
        self._weights = {p: odds(p) for p in seen[1] if odds(p) >= LEAST_WEIGHT}
        self._promising = {length for _, length in self._weights}
        weight = np.array([sum(self._weights.get(lengths[w], 0.0) for w in found) for found in windows])
        self._fit = logistic(np.stack([np.ones(len(weight)), np.log1p(weight)], 1), np.array(toxic, float))
        self._fit[1] = max(self._fit[1], 0.0)

    @staticmethod
    def _odds(counts: dict[int, Counter], totals: Counter):
        return lambda x: math.log((counts[1][x] + 0.5) / (totals[1] + 1) * (totals[0] + 1) / (counts[0][x] + 0.5))

    def _start(self) -> None:
        self._compressors = []
        for content in self._contents:
            trained = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False))

    def __getstate__(self):
        return self._contents, self._weights, self._promising, self._fit

    def __setstate__(self, state):
        self._contents, self._weights, self._promising, self._fit = state
        self._start()

    def _lengths(self, window: str) -> tuple[int, int]:
        data = _written(f" {window} ")
        return tuple(len(c.compress(data)) for c in self._compressors)

    def weight(self, window: str) -> float:
        """How strongly a window speaks for toxicity, or 0."""
        data = _written(f" {window} ")
        toxic = len(self._compressors[1].compress(data))
        if toxic not in self._promising:
            return 0.0
        return self._weights.get((len(self._compressors[0].compress(data)), toxic), 0.0)

    def score(self, text: str | None, weights: dict) -> float:
        """The probability that a text is toxic; `weights` remembers those of windows."""
        return sigmoid(self._fit[0] + self._fit[1] * math.log1p(sum(map(weights.__getitem__, windows_of(text)))))


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most `rows` of the `doc_id, text` that have a row `doc_id, toxic` (0 or 1, null ignored)."""
    found = sample(documents, "toxic", rows, labels)
    return ToxicityModel([t for t, _ in found], [int(y) for _, y in found])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, from 0 to 1, to `documents`, judged by the whole `text`.

    Null and empty texts get the score of a text without toxic windows. A column of
    that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Remembered(shared.value.weight)
        for piece in pieces(batches):
            yield piece.append_column("toxicity", pa.array([shared.value.score(t.as_py(), weights) for t in piece["text"]], pa.float64()))

    return documents.mapInArrow(score, schema_with(documents, "double", "toxicity"))
