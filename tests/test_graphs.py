"""Graph analytics agree with plain Python breadth-first search and union-find."""

from __future__ import annotations

from collections import defaultdict, deque

import duckdb
import pytest

from tests.compare import assert_same
from wayfare.operators import graphs
from wayfare.plans import jobs


def _pairs(folder: str):
    rows = duckdb.sql(
        f"SELECT DISTINCT passenger_id, flight_id FROM read_parquet('{folder}/flight_legs.parquet') "
        "WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL"
    ).fetchall()
    aboard = defaultdict(set)
    for p, f in rows:
        aboard[f].add(p)
    shared = defaultdict(int)
    for people in aboard.values():
        people = sorted(people)
        for i, a in enumerate(people):
            for b in people[i + 1 :]:
                shared[(a, b)] += 1
    return shared


def _groups(shared, at_least):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in shared.items():
        if n >= at_least:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    out = {}
    for group in members.values():
        for m in group:
            out[m] = (min(group), len(group))
    return out


def _hops(shared, source):
    adjacent = defaultdict(set)
    for a, b in shared:
        adjacent[a].add(b)
        adjacent[b].add(a)
    if source not in adjacent:
        return {}
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adjacent[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


@pytest.mark.parametrize("which", ["small", "odd"])
def test_travel_groups(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["passenger_id"]: (r["group_id"], r["size"]) for r in jobs.travel_groups(spark, folder).collect()}
    assert got == _groups(_pairs(folder), 3)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_companion_hops(spark, request, which):
    folder = request.getfixturevalue(which)
    legs = jobs.legs_of(spark, folder)
    source = graphs.most_travelled_passenger(legs)
    got = {r["passenger_id"]: r["hops"] for r in graphs.companion_hops(legs, source).collect()}
    assert got == _hops(_pairs(folder), source)


def test_companion_hops_unknown_source(spark, small):
    assert graphs.companion_hops(jobs.legs_of(spark, small), -12345).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_route_reachability(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.route_reachability(spark, folder), graphs.ROUTE_REACHABILITY_SQL, folder)
