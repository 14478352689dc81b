"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import duckdb
import pytest

from tests.compare import spark_rows
from wayfare.plans import jobs
from wayfare.operators.companions import SIMILAR_TRAVELERS_SQL
from tests.compare import duckdb_rows

FOLDERS = ["small", "odd"]


def _sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flight_legs AS SELECT * FROM read_parquet('{folder}/flight_legs.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_flights_per_month(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(_sql(folder, "SELECT month(flight_date), COUNT(DISTINCT flight_id) FROM flight_legs GROUP BY 1"))
    got = {r[0]: r[1] for r in jobs.approx_flights_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_passengers_per_country(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(
        _sql(
            folder,
            "SELECT from_country, COUNT(DISTINCT passenger_id) FROM flight_legs "
            "WHERE from_country IS NOT NULL GROUP BY 1",
        )
    )
    got = {r[0]: r[1] for r in jobs.approx_passengers_per_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


@pytest.mark.parametrize("which", FOLDERS)
def test_flights_per_passenger_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    values = sorted(
        v
        for (v,) in _sql(
            folder,
            "SELECT COUNT(DISTINCT flight_id) FROM flight_legs WHERE passenger_id IS NOT NULL GROUP BY passenger_id",
        )
    )
    n = len(values)
    got = {r["percentile"]: r["value"] for r in jobs.flights_per_passenger_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, f"{v} is not a population value"
        target = p * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n or ranks[0] <= target <= ranks[-1]


@pytest.mark.parametrize("which", FOLDERS)
def test_heavy_hitters(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = dict(
        _sql(folder, "SELECT passenger_id, COUNT(*) FROM flight_legs WHERE passenger_id IS NOT NULL GROUP BY 1")
    )
    total = sum(counts.values())
    got = {r[0]: r[1] for r in jobs.heavy_hitter_passengers(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.001 * total:
            assert p in got
        if c < 0.0005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.0005 * total


def test_legs_sample(spark, small):
    first = spark_rows(jobs.legs_sample(spark, small))
    again = spark_rows(jobs.legs_sample(spark, small))
    assert first == again
    everything = spark_rows(jobs.legs_of(spark, small))
    assert not (first - everything)
    n = sum(everything.values())
    size = sum(first.values())
    assert abs(size - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_pair_count(spark, request, which):
    folder = request.getfixturevalue(which)
    (exact,) = _sql(
        folder,
        "SELECT SUM(n * (n - 1) / 2) FROM (SELECT flight_id, COUNT(DISTINCT passenger_id) AS n FROM flight_legs "
        "WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL GROUP BY flight_id)",
    )[0]
    (got,) = jobs.approx_pair_count(spark, folder).collect()[0]
    assert abs(got - exact) <= 0.1 * exact


@pytest.mark.parametrize("which", FOLDERS)
def test_similar_travelers_approx(spark, request, which):
    folder = request.getfixturevalue(which)
    all_pairs_sql = SIMILAR_TRAVELERS_SQL.replace(
        "WHERE shared >= 2 AND CAST(shared AS DOUBLE) / CAST(a.size + b.size - shared AS DOUBLE) >= 0.5", ""
    )
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(all_pairs_sql, folder)}
    rows = jobs.similar_travelers_approx(spark, folder).collect()
    got = {(r[0], r[1]): r[2] for r in rows}
    assert len(got) == len(rows)
    for pair, estimate in got.items():
        shared, jaccard = exact[pair]
        assert jaccard >= 0.3
        assert abs(estimate - jaccard) <= 0.1
    wanted = [pair for pair, (shared, jaccard) in exact.items() if shared >= 2 and jaccard >= 0.7]
    found = sum(1 for pair in wanted if pair in got)
    assert found >= 0.9 * len(wanted)
