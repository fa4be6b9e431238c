"""Language identification by words, and by their letters where a word is unknown."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.samples import Remembered, letter_words, sample
from sensorlake.llm.text import pieces, schema_with

#: The longest character n-grams that stand in for an unknown word.
LONGEST = 5
#: Times that a word or n-gram must occur in the sample to be known.
LEAST_COUNT = 3
UNKNOWN = "und"


class LanguageModel:
    """Learned from texts and their languages."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        words = {language: Counter() for language in self.languages}
        for text, language in zip(texts, languages):
            words[language].update(letter_words(text))
        self._words = self._logs(words)
        self._grams = {}
        for size in range(1, LONGEST + 1):
            grams = {language: Counter() for language in self.languages}
            for language, counts in words.items():
                for word, n in counts.items():
                    for gram in self._split(word, size):
                        grams[language][gram] += n
            self._grams |= self._logs(grams)

    @staticmethod
    def _split(word: str, size: int) -> list[str]:
        marked = f" {word} " if size > 1 else word
        return [marked[i:i + size] for i in range(len(marked) - size + 1)]

    def _logs(self, counts: dict[str, Counter]) -> dict[str, tuple[float, ...]]:
        """Each known string's log frequency by language, one half added to all counts."""
        total = Counter()
        for found in counts.values():
            total.update(found)
        known = {x for x, n in total.items() if n >= LEAST_COUNT}
        sizes = np.array([sum(counts[k].values()) + 0.5 * len(known) + 1 for k in self.languages])
        return {x: tuple(np.log((np.array([counts[k][x] for k in self.languages]) + 0.5) / sizes).tolist()) for x in known}

    def word(self, word: str) -> tuple[float, ...]:
        """Log frequencies by language: of the word if it is known, else the mean of its
        longest n-grams of which half are known, else of any known letters."""
        if word in self._words:
            return self._words[word]
        for size in range(LONGEST, 0, -1):
            grams = self._split(word, size)
            known = [self._grams[g] for g in grams if g in self._grams]
            if known and (2 * len(known) >= len(grams) or size == 1):
                return tuple(sum(x) / len(known) for x in zip(*known))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None, remembered: dict) -> tuple[str, float]:
        """The likeliest language and its share of the probability of all."""
        words = letter_words(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), 100_000):
            total += np.array(list(map(remembered.__getitem__, words[at:at + 100_000]))).sum(0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, rows: int = 8_000) -> LanguageModel:
    """Learn from about `rows` rows of `doc_id, text, lang` at most; null languages are ignored."""
    found = sample(labelled, "lang", rows)
    return LanguageModel([t for t, _ in found], [k for _, k in found])


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1) to `documents`, from the whole `text`.

    A text without letters, or null, has the language `und` and the score 0. Equal
    scores go to the first language in order. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "lang_score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = Remembered(shared.value.word)
        for piece in pieces(batches):
            found = [shared.value.predict(t.as_py(), remembered) for t in piece["text"]]
            yield piece.append_column("lang_pred", pa.array([k for k, _ in found], pa.string())).append_column(
                "lang_score", pa.array([s for _, s in found], pa.float64()))

    return documents.mapInArrow(identify, schema_with(documents, "string", "lang_pred").add("lang_score", "double"))
