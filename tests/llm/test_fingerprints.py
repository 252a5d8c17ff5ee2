"""Fingerprints against sets of passages compared directly."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from aerotally.llm import fingerprints

# Made up for the test: texts that are long, empty, missing, repetitive or differ a little.
RNG = random.Random(3)
LONG = " ".join(RNG.choice(["ra", "tomi", "lek.", "suna,", "ova\n"]) + str(RNG.randrange(99)) for _ in range(6000))
PAIRS = [
    (LONG, LONG), (LONG, LONG[:-9000] + "!" * 9000), (LONG, LONG[:100] + "changed" + LONG[100:]), (LONG, ""), ("", None), (None, None),
    ("One. Two.", "Two. One."), ("same\n" * 50, "same\n" * 30), ("a", "b"), ("no stop at all " * 20, "no stop at all " * 15 + "other words " * 5),
]


def shared(one, other):
    one, other = (Counter(fingerprints.passages(text or "")) for text in (one, other))
    total = one.total() + other.total()
    return 2 * (one & other).total() / total if total else 1.0


def test_likeness_equals_the_share_of_common_passages(spark):
    rows = spark.createDataFrame([(i, *pair, "own") for i, pair in enumerate(PAIRS)], "doc_id long, text string, later string, fingerprint string")
    found = fingerprints.compared(rows, {"later": "later"}).orderBy("doc_id").collect()
    assert [row.near_later for row in found] == pytest.approx([shared(*pair) for pair in PAIRS])
    for row, (one, other) in zip(found, PAIRS):
        assert (row.fingerprint == row.later_fingerprint) == ((one or "") == (other or ""))
    assert fingerprints.compared(rows.limit(0), {"later": "later"}).collect() == []


def test_changed_digests_are_recovered_at_any_size():
    one = fingerprints.digests(LONG)
    versions = ["".join(f"New {i}." for i in range(changed)) + LONG[len(LONG) // 4 :] for changed in (0, 1, 5, 40, 3000)]
    others = [fingerprints.digests(text) for text in [*versions, LONG, ""]]
    for other, (lost, new) in zip(others, fingerprints.changes([one] * len(others), others), strict=True):
        assert set(lost.tolist()) == set(one.tolist()) - set(other.tolist())
        assert set(new.tolist()) == set(other.tolist()) - set(one.tolist())


def test_passages_join_to_the_text():
    assert "".join(fingerprints.passages(LONG)) == LONG
    assert max(map(len, fingerprints.passages("x" * 1000))) == fingerprints.PASSAGE
