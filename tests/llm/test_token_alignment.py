"""Aligned tokens equal a search over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotally.llm import alignment, queries
from aerotally.llm.bpe import byte_symbols

# Made up for the test: odd characters, a special token's name, repeated and missing texts.
TEXTS = [
    "The quick brown fox, naïve café.", "The quick brown fox, naïve café.", None, "", " ", "a", "  two  spaces\n\nand lines\t",
    "<|endoftext|> and <s> are plain text", "日本語 emoji 👩‍👩‍👧 ½ ②", "x" * 300, "word " * 500, " " * 6000 + "end", "▁ itself",
]


def spans(tokens: list[bytes]):
    at = 0
    for token in tokens:
        yield at, at + len(token)
        at += len(token)


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    rows, links = [], []
    for text in TEXTS:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = []
        for piece in map(b_side.id_to_piece, b):
            b_bytes.append(bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode())
        if not text or b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        a_ends, b_ends = ([end for _, end in spans(side)] for side in (a_bytes, b_bytes))
        links.append([(i, j) for i, end in zip(a, a_ends) for j, other in zip(b, b_ends) if end == other])
        groups, low = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            inside = [",".join(str(i) for i, e in zip(ids, ends) if low < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(inside))
            low = end
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for own in links for link in own)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    scores = [(len(own), sum(counts[link] == most[link[1]] for link in own), sum(counts[link] for link in own)) for own in links]
    return [(i, *row[:3], *score, row[3]) for i, (row, score) in enumerate(zip(rows, scores))]


def written(spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, links int")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_alignment_equals_brute_force(spark, scratch, expected):
    tables = written(spark, scratch, [(i, text, "own", 1) for i, text in enumerate(TEXTS)])
    found = sorted(map(tuple, queries.token_alignment(spark, tables).collect()))
    assert found == expected
    assert sum(row[1] == 0 for row in found) >= 2


def test_no_texts_have_no_links(spark, scratch):
    assert queries.token_alignment(spark, written(spark, scratch, [])).collect() == []


def test_groups_cover_both_token_lists(spark):
    docs = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        found = alignment.aligned(docs, queries.tokenizer("byte_bpe_50k.json"), f.read(), keep=())
    sides = F.split(F.regexp_replace("groups", r"[^|;]", ""), ";")
    for n_a, n_b, n_groups, groups, n_sides in found.select("n_a", "n_b", "n_groups", "groups", F.size(sides)).collect():
        a, b = (sum(len(group.split("|")[side].split(",")) for group in groups.split(";")) if groups else 0 for side in (0, 1))
        assert (n_a, n_b) == (a, b) and n_groups in (n_sides, 0)
