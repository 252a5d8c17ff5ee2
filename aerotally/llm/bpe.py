"""Byte-pair encoding and decoding with a word vocabulary.

A word starts as a doubly linked list of symbols.  A priority queue holds the
possible merges by rank and place; the best is applied, its neighbours are
queued anew, and entries whose symbols have changed since are skipped.
Decoding joins the vocabulary's strings of the ids.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
import zlib
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from aerotally.llm.frames import per_text

KNOWN_PIECES = 600_000


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes like the tokenizer file it is made from.

    The file must describe a BPE model with word ends over bytes, as its
    splitting pattern and normalisation are taken from there.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [""] * (max(self.ids.values()) + 1)
        for string, i in self.ids.items():
            self.strings[i] = string
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.end = model["end_of_word_suffix"]
        self.bytes = byte_symbols()
        words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(words).findall
        self.special = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) + ")").split
        self.known_words: dict[str, tuple[int, ...]] = {}
        self.known_pieces: dict[str, bytes] = {"": b""}

    def merged(self, word: str) -> tuple[int, ...]:
        """The ids of one word after all merges."""
        symbols = [self.bytes[b] for b in word.encode()]
        symbols[-1] += self.end
        count, rank = len(symbols), self.ranks.get
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        queue = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapify(queue)
        while queue:
            _, i, (left, right) = heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= count or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (r := rank(pair := (symbols[i], symbols[k]))) is not None:
                    heappush(queue, (r, i, pair))
            h = before[i]
            if h >= 0 and (r := rank(pair := (symbols[h], symbols[i]))) is not None:
                heappush(queue, (r, h, pair))
        return tuple(self.ids[s] for s in symbols if s)

    def _word(self, word: str) -> tuple[int, ...]:
        ids = self.known_words.get(word)
        if ids is None:
            ids = self.known_words[word] = self.merged(word)
        return ids

    def _piece(self, piece: str) -> bytes:
        """The ids of a stretch of text without spaces."""
        ids: list[int] = []
        for at, part in enumerate(self.special(piece)):
            if at % 2:
                ids.append(self.ids[part])
                continue
            lower = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            for word in self.words(lower):
                ids.extend(self._word(word))
        packed = self.known_pieces[piece] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.known_pieces) > KNOWN_PIECES or len(self.known_words) > KNOWN_PIECES:
            self.known_words, self.known_pieces = {}, {"": b""}
        known = self.known_pieces.get
        return b"".join([ids if (ids := known(piece)) is not None else self._piece(piece) for piece in text.split(" ")])

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The worker's tokenizer; it outlives a task, so later tasks find its words."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(tokenizer_json)
    return _tokenizers[key]


def encoded(docs: DataFrame, tokenizer_json: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``ids`` (little-endian unsigned 32-bit integers) of every text.

    A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, a few MB

    def start():
        tokenizer = _tokenizer(shared.value)
        return lambda text: (tokenizer.encode(text or ""),)

    return per_text(docs, "ids binary", start, keep)


def round_trips(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encodes and decodes every text: doc_id, n_tokens and digests of ids and decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, a few MB

    def start():
        tokenizer = _tokenizer(shared.value)

        def both(text: str | None):
            ids = tokenizer.encode(text or "")
            decoded = tokenizer.decode(ids)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return both

    return per_text(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
