"""Language identification, words first.

A word seen in training scores by its log frequency in each language.  An
unseen word backs off to its longest character n-grams that are known,
shorter ones only if none is.  The scores of all words add up.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.frames import per_text

LONGEST = 5  # characters of the longest n-grams
KNOWN_WORDS = 500_000
UNKNOWN = "und"
# Python's word characters include number signs such as ½ and ², which are no letters.
_signs = re.compile("[" + "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal()) + "]+")
_words = re.compile(r"[^\W\d_]+").findall


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = _words(text.lower())
    # Number signs are rare, and looking for them is slow.
    return words if "".join(words).isalpha() or not words else _words(_signs.sub(" ", text.lower()))


class Languages:
    """Word and n-gram frequencies by language, from (language, word, count)."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.names = sorted({language for language, _, _ in counts})
        place = {name: i for i, name in enumerate(self.names)}
        words: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(self.names))
        grams: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(self.names))
        for language, word, count in counts:
            words[word][place[language]] += count
            for gram in self.grams(word):
                grams[gram][place[language]] += count
        self.words, self.parts = self._logs(words), self._logs(grams)

    @staticmethod
    def grams(word: str):
        padded = f" {word} "
        return (padded[i : i + n] for n in range(1, LONGEST + 1) for i in range(len(padded) - n + 1))

    def _logs(self, counts: dict[str, list[float]]) -> dict[str, tuple[float, ...]]:
        """Smoothed log frequency of each key in each language."""
        totals = [sum(column) + 0.5 * len(counts) for column in zip(*counts.values())]
        return {k: tuple(math.log((c + 0.5) / t) for c, t in zip(row, totals)) for k, row in counts.items()}

    def scores(self, word: str) -> tuple[float, ...]:
        """The word's score in each language."""
        if found := self.words.get(word):
            return found
        padded = f" {word} "
        for n in range(min(LONGEST, len(padded)), 0, -1):
            known = [s for i in range(len(padded) - n + 1) if (s := self.parts.get(padded[i : i + n]))]
            if known:
                return tuple(sum(column) / len(known) for column in zip(*known))
        return (0.0,) * len(self.names)


class Identifier:
    """Predicts with a table of the words met so far and their scores."""

    def __init__(self, languages: Languages):
        self.languages = languages
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((4096, len(self.languages.names)))

    def __call__(self, text: str | None) -> tuple[str, float]:
        counts = Counter(words_of(text or ""))
        if not counts or not self.languages.names:
            return UNKNOWN, 0.0
        if len(self.rows) > KNOWN_WORDS:
            self.clear()
        rows = self.rows
        for word in [word for word in counts if word not in rows]:
            at = rows[word] = len(rows)
            if at == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[at] = self.languages.scores(word)
        at = np.fromiter(map(rows.__getitem__, counts), np.int64, len(counts))
        totals = np.fromiter(counts.values(), np.float64, len(counts)) @ self.table[at]
        best = int(totals.argmax())
        return self.languages.names[best], float(1 / np.exp(totals - totals[best]).sum())


def learned(labelled: DataFrame, texts_per_language: int = 1000, words_per_language: int = 50_000) -> Languages:
    """Learns from about ``texts_per_language`` texts of each language.

    ``labelled`` has doc_id, text and lang; rows without text or lang are left
    out.  A hash of doc_id picks the texts.  The most frequent
    ``words_per_language`` words of each language make the model, which
    bounds what the driver receives.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Languages([])
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))]), F.col("lang"))
    picked = labelled.where(F.shiftrightunsigned(F.xxhash64(F.lit("language"), "doc_id"), 11) / float(2**53) < share)
    words = picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    # The words of a bounded number of texts, ranked for all languages at once.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= words_per_language)
    found = [(row["lang"], row["word"], row["count"]) for row in top.orderBy("lang", "place").collect()]
    return Languages(found)


_identifiers: dict[str, Identifier] = {}


def identified(docs: DataFrame, languages: Languages, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``lang_pred`` and ``score`` (0 to 1) of every text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.  Equal scores go to the first language
    by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # bounded by ``learned``
    name = f"{docs.sparkSession.sparkContext.applicationId}-{id(shared)}"

    def start() -> Identifier:
        if name not in _identifiers:
            _identifiers.clear()
            _identifiers[name] = Identifier(shared.value)
        return _identifiers[name]

    return per_text(docs, "lang_pred string, score double", start, keep)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure accuracy: a quarter by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
