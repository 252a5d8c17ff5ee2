"""The topic list is taken as typed: names are not trimmed, and repeats count once."""

from __future__ import annotations

import pytest

from aerotally.plans.steps import topic_source


@pytest.mark.parametrize("typed, read", [
    ("ontime.east", {"ontime.east"}),
    ("ontime.east,ontime.west,ontime.east", {"ontime.east", "ontime.west"}),
    ("ontime.east, ontime.west", {"ontime.east"}),
    ("nothing.here,,ontime.charter", {"ontime.charter"}),
    ("", set()),
])
def test_topics_as_typed(spark, sf0001, typed, read):
    found = topic_source(spark, sf0001, typed)
    assert {row.topic for row in found.select("topic").distinct().collect()} == read
    assert found.count() == topic_source(spark, sf0001, ",".join(sorted(read))).count()
