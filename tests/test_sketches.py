"""Bounded-memory summaries meet their stated error bounds."""

from __future__ import annotations

import math

import pytest

from aerotally.plans import reference_sql as ref
from aerotally.plans import sketches
from tests.compare import duck_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


def test_distinct_airports_within_five_percent(spark, sf001, duck):
    exact = dict(duck.execute(ref.PRELUDE + "SELECT topic, count(DISTINCT airport_code) FROM endpoints GROUP BY 1").fetchall())
    got = {r.topic: r.approx_airports for r in sketches.approx_distinct_airports_per_topic(spark, sf001).collect()}
    assert set(got) == set(exact)
    for topic, n in exact.items():
        assert abs(got[topic] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf001, duck):
    share = 0.01
    true = dict(duck.execute(ref.AIRPORT_TOTALS).fetchall())
    total = sum(true.values())
    got = {r.airport_code: r.est_count for r in sketches.approx_top_airports(spark, sf001, share).collect()}
    for code, n in true.items():
        if n >= share * total:
            assert code in got
    for code, est in got.items():
        assert true[code] >= share * total / 2
        assert true[code] <= est <= true[code] + share * total / 2


def test_quantiles_within_rank_tolerance(spark, sf001, duck):
    sql = ref.PRELUDE + f"""
        SELECT fields[5], CAST(trim(fields[9], ' ') AS DOUBLE) FROM usable
        WHERE trim(fields[12], ' ' || chr(13)) IN ('0', '0.00', '0.0') AND regexp_full_match(trim(fields[9], ' '), '-?[0-9]+(\\.[0-9]*)?')"""
    values: dict[str, list[float]] = {}
    for carrier, v in duck.execute(sql).fetchall():
        values.setdefault(carrier, []).append(v)
    for row in sketches.approx_delay_quantiles(spark, sf001).collect():
        vals = sorted(values[row.carrier])
        n = len(vals)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not a value of {row.carrier}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
