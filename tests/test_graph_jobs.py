"""Route-graph jobs against plain-Python graph algorithms on the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from aerotally.plans import graph
from aerotally.plans import reference_sql as ref
from tests.compare import duck_connection


@pytest.fixture(scope="module")
def routes(sf0001):
    con = duck_connection(sf0001)
    return con.execute(ref.ROUTE_COUNTS).fetchall()


def test_components_match_union_find(spark, sf0001, routes):
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d, _ in routes:
        a, b = find(o), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.airport_code: (r.component_id, r.component_size) for r in graph.route_graph_components(spark, sf0001).collect()}
    assert got == want


def test_min_legs_match_breadth_first_search(spark, sf0001, routes):
    adj = defaultdict(set)
    totals = defaultdict(int)
    for o, d, n in routes:
        adj[o].add(d)
        totals[o] += n
        totals[d] += n
    source = min(totals, key=lambda c: (-totals[c], c))
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.airport_code: r.legs for r in graph.min_legs_from_hub(spark, sf0001).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, sf0001, routes):
    nodes = sorted({o for o, _, _ in routes} | {d for _, d, _ in routes})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d, c in routes:
        if o != d:
            w[index[o], index[d]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
        done = np.abs(nxt - r).sum() < 1e-12
        r = nxt
        if done:
            break
    got = {row.airport_code: row.score for row in graph.airport_pagerank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for c in nodes:
        assert got[c] == pytest.approx(r[index[c]], abs=1e-9)
