"""How the tokens of two tokenizers line up in the same texts.

Both token lists of a text are laid along its bytes.  A dictionary of each
list leads from the byte where a token ends to the token's place; the ends
that both dictionaries hold cut the lists into groups that cover the same
bytes, and the tokens that end together are linked.  Counted over a corpus,
the links say which ids of the two vocabularies stand for each other.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.bpe import byte_symbols
from aerotally.llm.frames import per_text, stored

# How byte-level vocabularies of this family cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{5000}")
CUT = re.compile(r"(?<=\S) (?=\S)")
MIXED_SPACE = re.compile(r"[^\S ] | [^\S ]")
KNOWN_PIECES = 500_000  # kept by a worker, then forgotten all at once
LONG_PIECE = 100  # characters; longer pieces are not kept
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class ByteTokens:
    """Byte-level tokens by a tokenizer file; special tokens in a text are plain text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        own = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in own.items()}
        self.bytes = [b""] * (max({*ranks.values(), *special.values()}) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        # Ids of such a file are the ranks of its merges, which is all this faster encoder needs.
        self.fast = tiktoken.Encoding("from file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):  # the faster encoder fails on very long white space
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast(text)


class PieceTokens:
    """Word pieces with byte fallback, by a model that puts a space before the text."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.bytes = [
            bytes.fromhex(byte[1]) if (byte := BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode() for name in names
        ]
        # White space is a token of its own or begins one.
        self.within_words = not any("▁" in name.lstrip("▁") for name in names)
        self.encode = pieces.encode


def groups_of(ends_a: Sequence[int], ends_b: Sequence[int]) -> list[tuple[int, int, int]]:
    """Where both token lists can be cut together.

    The arguments are the ascending ends of all tokens.  Found are the common
    ends, each with the places of the two tokens that end there.
    """
    place_a, place_b = ({end: at for at, end in enumerate(ends)} for ends in (ends_a, ends_b))
    return [(end, place_a[end], place_b[end]) for end in sorted(place_a.keys() & place_b.keys())]


class Aligner:
    """Aligns texts piece by piece, each distinct piece once.

    No token of either side reaches over a single space between two visible
    characters, so both lists can be cut there.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = ByteTokens(tokenizer_json), PieceTokens(model)
        self.size_a, self.size_b = ([len(token) for token in side.bytes] for side in (self.a, self.b))
        self.name_a, self.name_b = ([str(i) for i in range(len(side.bytes))] for side in (self.a, self.b))
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def pieces(self, text: str) -> list[str]:
        if not self.b.within_words:
            return [text]
        return CUT.split(text) if "  " in text or MIXED_SPACE.search(text) or text[0] == " " or text[-1] == " " else text.split(" ")

    def learn(self, pieces: list[str]) -> None:
        """Aligns pieces, each after a space, and keeps their groups, links and numbers of tokens."""
        joined = " ".join(pieces)
        a, b, data = self.a.encode(" " + joined), self.b.encode(joined), f" {joined}".encode()
        if b"".join(map(self.b.bytes.__getitem__, b)) != data or b"".join(map(self.a.bytes.__getitem__, a)) != data:
            if len(pieces) == 1:
                self.known[joined] = None
            else:
                for piece in pieces:
                    self.learn([piece])
            return
        cuts = groups_of(list(accumulate(map(self.size_a.__getitem__, a))), list(accumulate(map(self.size_b.__getitem__, b))))
        names_a, names_b = [self.name_a[i] for i in a], [self.name_b[i] for i in b]
        ends = accumulate(len(piece) + 1 if piece.isascii() else len(piece.encode()) + 1 for piece in pieces)
        groups, links, from_a, from_b, first_a, first_b = [], [], 0, 0, 0, 0
        rest = iter(zip(pieces, ends))
        piece, piece_end = next(rest)
        for end, at_a, at_b in cuts:
            # No token is empty, so one of each side ends with the group.
            if from_a == at_a and from_b == at_b:
                groups.append(names_a[at_a] + "|" + names_b[at_b])
            else:
                groups.append(",".join(names_a[from_a : at_a + 1]) + "|" + ",".join(names_b[from_b : at_b + 1]))
            links.append((a[at_a] << 32) | b[at_b])
            from_a, from_b = at_a + 1, at_b + 1
            if end == piece_end:
                self.known[piece] = ";".join(groups), array("q", links).tobytes(), from_a - first_a, from_b - first_b
                groups, links, first_a, first_b = [], [], from_a, from_b
                piece, piece_end = next(rest, ("", 0))

    def __call__(self, text: str | None):
        """n_a, n_b, n_groups, the groups as text, and each distinct link with its count."""
        none = (0, 0, 0, "", [], [], [])
        if not text:
            return none
        pieces = self.pieces(text)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [piece for piece in set(pieces) if piece not in self.known]
        # White space at the end of a piece would run into the space after it.
        plain = [piece for piece in new if piece == piece.strip() != ""]
        if plain:
            self.learn(plain)
        for piece in new:
            if piece not in self.known:
                self.learn([piece])
        found = list(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
        if None in found:
            return none
        groups, links, n_a, n_b = zip(*found)
        links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return sum(n_a), sum(n_b), int(times.sum()), ";".join(groups), links >> 32, links & 0xFFFFFFFF, times


_aligners: dict[int, Aligner] = {}


def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The worker's aligner; it outlives a task."""
    key = zlib.crc32(model, zlib.crc32(tokenizer_json.encode()))
    if key not in _aligners:
        _aligners[key] = Aligner(tokenizer_json, model)
    return _aligners[key]


def aligned(
    docs: DataFrame, tokenizer_json: str, model: bytes, *, keep: tuple[str, ...] = ("doc_id",), shown: Callable[[str], str] = str
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and how the tokens of each text line up.

    Adds n_a and n_b (tokens), n_groups, ``groups`` and ``links``.  Groups are
    written ``a1,a2|b1;a3|b2,b3`` in the order of the text; ``shown`` may turn
    that into something shorter.  Links (a, b, n) are the pairs of ids whose
    tokens end together, with how often they do so in the text.  A text that
    is null, empty or changed by a tokenizer has no tokens, and so no groups.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))  # vocabulary files, a few MB

    def start():
        align = _aligner(*shared.value)

        def answer(text: str | None):
            n_a, n_b, n_groups, groups, *links = align(text)
            return n_a, n_b, n_groups, shown(groups) if groups else "", *links

        return answer

    columns = "n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>, link_n array<int>"
    links = F.transform(
        F.arrays_zip("link_a", "link_b", "link_n"),
        lambda link: F.struct(link["link_a"].alias("a"), link["link_b"].alias("b"), link["link_n"].alias("n")),
    )
    return per_text(docs, columns, start, keep).withColumn("links", links).drop("link_a", "link_b", "link_n")


def link_counts(aligned_docs: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: a, b, n, and whether it is b's most frequent."""
    counts = aligned_docs.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    # An id of b has at most as many rows as the other vocabulary has ids.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def scored(aligned_docs: DataFrame) -> DataFrame:
    """Adds to each text how common its links are in the whole corpus.

    ``n_links`` counts its links, ``n_best`` those that are the most frequent
    of their second id (ties included), and ``count_sum`` adds up how often
    the corpus has each of them.  ``links`` is left out.
    """
    own = stored(aligned_docs.withColumn("_text", F.monotonically_increasing_id()), "aligned_tokens")
    # Stored, so that the planner knows the size of this table and broadcasts only a small one.
    counts = stored(link_counts(own).withColumnRenamed("n", "_corpus"), "aligned_tokens")
    sums = (
        own.select("_text", F.inline("links"))
        .join(counts, ["a", "b"])
        .groupBy("_text")
        .agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("_corpus")).alias("count_sum"),
        )
    )
    return own.drop("links").join(sums, "_text", "left").drop("_text").fillna(0, ["n_links", "n_best", "count_sum"])
