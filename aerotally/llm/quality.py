"""Quality rules on documents, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field reads a document as a sequence of
lines.  Viterbi decoding marks each line as content or boilerplate, and the
document stays if enough of its words are content.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import per_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent
LEAST_CONTENT = 0.5
CONTENT, BOILERPLATE = 0, 1
COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_MARKS = SYMBOLS.encode() + b"!@^~=_{}[]\\"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight which the text has twice or more."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashes[i : i + count] ^ (hashes[i : i + count] >> np.uint64(29)))
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    found = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(found, starts, 1)
    np.add.at(found, starts + WINDOW, -1)
    return int((np.cumsum(found) > 0).sum())


def line_features(line: bytes, seen: bool) -> tuple[float, ...]:
    """What the labeller sees of a line with words."""
    size = len(line)
    parts = line.split()
    words = len(parts)
    marks = size - len(line.translate(None, _MARKS))
    upper = size - len(line.translate(None, _UPPER))
    lower = size - len(line.translate(None, _LOWER))
    digits = size - len(line.translate(None, b"0123456789"))
    return (
        1.0,
        min(marks / words, 2.0),
        upper / (upper + lower + 1),
        min(digits / size, 1.0),
        float(seen),
        float(marks * 4 > words),
        sum(map(eq, parts, parts[1:])) / words,
    )


FEATURES = len(line_features(b"a", False))


def lines_of(text: bytes) -> tuple[list[bytes], list[bool], int]:
    """The lines with a word, whether each equals an earlier one, and how many do."""
    lines, again, seen = [], [], set()
    for line in text.split(b"\n"):
        if line.strip():
            lines.append(line)
            again.append(line in seen)
            seen.add(line)
    return lines, again, sum(again)


class LineLabeller:
    """A two-label linear-chain conditional random field over lines.

    ``weights`` (features) score a line as boilerplate, ``moves`` (2 x 2) the
    step from one label to the next.
    """

    def __init__(self, weights: np.ndarray | None = None, moves: np.ndarray | None = None):
        self.weights = np.zeros(FEATURES) if weights is None else weights
        self.moves = np.zeros((2, 2)) if moves is None else moves

    def labels(self, features: np.ndarray) -> list[int]:
        """The most probable labels (Viterbi); ties go to content."""
        (a, b), (c, d) = self.moves.tolist()
        content, boilerplate, came = 0.0, 0.0, []
        for at, score in enumerate((features @ self.weights).tolist()):
            if at:
                to_content, to_boilerplate = boilerplate + c > content + a, boilerplate + d > content + b
                came.append((to_content, to_boilerplate))
                content, boilerplate = (
                    boilerplate + c if to_content else content + a,
                    boilerplate + d if to_boilerplate else content + b,
                )
            boilerplate += score
        label = int(boilerplate > content)
        found = [label]
        for step in reversed(came):
            found.append(label := int(step[label]))
        return found[::-1]

    @classmethod
    def fitted(cls, texts: list[np.ndarray], labels: list[int], rounds: int = 600, decay: float = 0.001, stretch: int = 30) -> LineLabeller:
        """Maximises the likelihood of label sequences by gradient ascent.

        Every line of a text carries the text's label, and every text weighs
        the same.  Longer texts count as several sequences of up to ``stretch``
        lines, so that one long text doesn't pad all others to its length.
        """
        self = cls()
        if len(set(labels)) < 2:
            return self
        share = np.array([1 / len(rows) / len(texts) for rows in texts for _ in range(0, len(rows), stretch)])
        labels = [label for rows, label in zip(texts, labels) for _ in range(0, len(rows), stretch)]
        texts = [rows[at : at + stretch] for rows in texts for at in range(0, len(rows), stretch)]
        longest = max(map(len, texts))
        x = np.zeros((len(texts), longest, FEATURES))
        there = np.zeros((len(texts), longest))
        for i, rows in enumerate(texts):
            x[i, : len(rows)], there[i, : len(rows)] = rows, 1
        truth = np.array(labels)
        momentum, size = [0.0, 0.0], [0.0, 0.0]
        for turn in range(1, rounds + 1):
            emitted = np.stack([np.zeros(there.shape), x @ self.weights], -1)
            forward, backward = emitted.copy(), np.zeros_like(emitted)
            for t in range(1, longest):
                into = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, 1) + emitted[:, t]
                forward[:, t] = np.where(there[:, t, None] > 0, into, forward[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back = np.logaddexp.reduce((backward[:, t + 1] + emitted[:, t + 1])[:, None, :] + self.moves, 2)
                backward[:, t] = np.where(there[:, t + 1, None] > 0, back, 0)
            total = np.logaddexp.reduce(forward[:, -1], 1)[:, None]
            wrong = (truth[:, None] - np.exp(forward[:, :, 1] + backward[:, :, 1] - total)) * there * share[:, None]
            steps = forward[:, :-1, :, None] + self.moves + (emitted + backward)[:, 1:, None, :] - total[:, :, None, None]
            expected = np.exp(np.where(there[:, 1:, None, None] > 0, steps, -np.inf))
            actual = np.zeros_like(expected)
            actual[np.arange(len(texts)), :, truth, truth] = there[:, 1:]
            gradients = (
                np.einsum("nt,ntf->f", wrong, x) - decay * self.weights / FEATURES,
                ((actual - expected) * share[:, None, None, None]).sum((0, 1)) - decay * self.moves,
            )
            for k, (name, gradient) in enumerate(zip(("weights", "moves"), gradients)):
                momentum[k] = 0.9 * momentum[k] + 0.1 * gradient
                size[k] = 0.99 * size[k] + 0.01 * gradient**2
                step = momentum[k] / (1 - 0.9**turn) / (np.sqrt(size[k] / (1 - 0.99**turn)) + 1e-8)
                setattr(self, name, getattr(self, name) + 0.05 * step)
        return self


def line_table(text: str | None) -> tuple[bytes]:
    """The features of all lines of a text, as the bytes of an array."""
    lines, again, _ = lines_of((text or "").encode())
    return (np.array([line_features(a, b) for a, b in zip(lines, again)], np.float64).tobytes(),)


def learned(docs: DataFrame, labels: DataFrame, texts: int = 1000) -> LineLabeller:
    """Fits the labeller to at most ``texts`` labelled documents, each with all its lines.

    ``labels`` has doc_id and quality (0 or 1).  A hash of doc_id picks the
    documents, half of them of low quality if there are as many.  Without both
    kinds of label everything counts as content.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64(F.lit("quality"), "doc_id")
    picked = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(texts // 2) for q in (0, 1)]
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows, truth = [], []
    tables = per_text(sample, "lines binary", lambda: line_table, ("doc_id", "quality"))
    for row in tables.orderBy("doc_id", "lines").toLocalIterator():
        if row["lines"]:
            rows.append(np.frombuffer(row["lines"]).reshape(-1, FEATURES))
            truth.append(1 - int(row["quality"]))
    return LineLabeller.fitted(rows, truth)


def judge(labeller: LineLabeller):
    """A function from a text to the figures and verdicts in ``COLUMNS``."""

    def answer(text: str | None) -> tuple:
        text = text or ""
        data = text.encode()
        words = data.split()
        lines, again, repeated_lines = lines_of(data)
        repeated = repeated_words(words)
        failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
        kept = False
        if not failed:
            features = np.array([line_features(a, b) for a, b in zip(lines, again)])
            marked = labeller.labels(features)
            content = sum(len(line.split()) for line, label in zip(lines, marked) if label == CONTENT)
            kept = content >= LEAST_CONTENT * len(words)
        return (
            len(words),
            len(text) - sum(map(text.count, SPACES)),
            sum(map(text.count, SYMBOLS)),
            repeated_lines,
            repeated,
            failed,
            kept,
        )

    return answer


def judged(docs: DataFrame, labeller: LineLabeller, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and the figures and verdicts of every text.

    A text fails the base rules with under 20 words or if over 30 % of its
    words lie in repeated windows of eight.  Otherwise it is kept if at least
    half of its words are in content lines.  A null or empty text has no words.
    """
    return per_text(docs, COLUMNS, lambda: judge(labeller), keep)


def good(docs: DataFrame, labeller: LineLabeller) -> DataFrame:
    """The documents that pass, with their columns."""

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        answer = judge(labeller)
        return pd.Series([answer(text)[-1] for text in texts], dtype=bool)

    return docs.where(passes("text"))
