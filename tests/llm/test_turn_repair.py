"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from aerotally.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"


def made_up_turns():
    """Conversations for the test with faults of all kinds, one of them long."""
    rng, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(700 if conv == 7 else rng.randrange(1, 9)):
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
                text = rng.choice(["Yes.", f"Number {rng.randrange(99)}!", "cut off", "A question? \n", " \t", "", None])
                rows.append((conv, rng.choice([turn, turn, turn, None]), role, text, "own"))
    return rows


def cheapest(rows):
    """Counts, cost, edits and digest of one conversation, edit by edit from the left."""
    seen, faults, illegal = set(), [], 0
    for turn, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [turn for turn, _, _ in rows if turn is not None]

    def better(ways, last, way):
        if last not in ways or way[:2] < ways[last][:2]:
            ways[last] = way

    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, audit, kept) in list(ways.items()):
                for letter in set(FOLLOWS[last]) & set(ROLES):
                    better(ways, letter, (cost + 5, audit + "I", (*kept, f"{ROLES[letter]}:")))
        return ways

    ways = with_inserts({"": (0, "", ())})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, kept) in ways.items():
            better(after, last, (cost + 2, audit + "D", kept))
            if fault in (None, "truncated"):
                cost += 5 * (fault == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    better(after, role[:1], (cost, audit + "K", (*kept, f"{role}:{text}")))
                for letter in set(FOLLOWS[last]) & set(ROLES):
                    better(after, letter, (cost + 1, audit + "R", (*kept, f"{ROLES[letter]}:{text}")))
        ways = with_inserts(after)
    cost, audit, kept = min((ways[last] for last in ("", "a") if last in ways), key=lambda way: way[:2])
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [256, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    rows, talks = made_up_turns(), defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn, role or "", text or ""))
    order = lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).hexdigest())
    expected = [(conv, *cheapest(sorted(talk, key=order))) for conv, talk in sorted(talks.items())]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    assert sorted(map(tuple, turn_repair.repair_report(table).collect())) == expected


def test_repaired_turns_and_odd_tables(spark):
    schema = "conv_id string, turn int, role string, text string"
    table = spark.createDataFrame([(None, 1, "user", "Why?"), ("x", 0, "assistant", "Hello."), ("x", 2, "user", "Hi.")], schema)
    rows = turn_repair.checked(table)
    plans = turn_repair.planned(rows)
    found = turn_repair.repaired(rows, plans).orderBy("conv_id", "place")
    assert [tuple(row) for row in found.collect()] == [("x", 1, "user", "Hello."), ("x", 2, "assistant", "Hi.")]
    report = {row.conv_id: (row.gaps, row.audit) for row in turn_repair.repair_report(table).collect()}
    assert report == {None: (0, "D"), "x": (1, "RR")}
    assert turn_repair.repair_report(table.limit(0)).collect() == []
