"""Cases that once gave wrong results or failed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from wayfare.operators import companions
from wayfare.operators.companions import flown_together
from wayfare.operators.graphs import connected_components
from wayfare.plans import jobs
from wayfare.schemas import LEGS, SchemaMismatch


def test_undated_shared_flights_are_listed(spark):
    dates = {1: "2017-10-05", 2: "2017-10-06", 3: "2017-10-07", 4: None}
    rows = [(p, f, "uk", "fr", day) for p in (1, 2) for f, day in dates.items()]
    legs = spark.createDataFrame(rows, "passenger_id long, flight_id long, from_country string, to_country string, d string")
    pair = flown_together(legs.withColumn("flight_date", F.to_date("d"))).first()
    assert (pair["numberOfFlightsTogether"], pair["flightsFlownTogether"]) == (4, [1, 2, 3, 4])


def _union_find(edges):
    parent = {n: n for edge in edges for n in edge}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


@pytest.mark.parametrize("seed", range(4))
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] if seed else [(1, 4), (4, 3), (3, 5), (5, 2)]
    edges = [(a, b) for a, b in edges if a != b]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({n for n, _ in found})
    assert dict(map(tuple, found)) == _union_find(edges)


def test_schema_job_names_a_missing_column(spark, tmp_path):
    columns = [f for f in LEGS.fields if f.name != "flight_date"]
    spark.createDataFrame([], type(LEGS)(columns)).write.parquet(f"{tmp_path}/flight_legs.parquet")
    with pytest.raises(SchemaMismatch, match="flight_date"):
        jobs.legs_schema_conform(spark, str(tmp_path))


def test_more_pairs_are_listed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(companions, "PAIRS_PER_LISTING", 10)
    rows = [(p, f, None, None) for f in range(20) for p in range(5)]
    aboard = spark.createDataFrame(rows, "passenger_id long, flight_id long, first_date date, last_date date")
    lists, pairs = companions._companion_lists(aboard, companions.PAIR_BLOCK)
    assert (pairs, lists.rdd.getNumPartitions()) == (200, 20)
    assert lists.selectExpr("sum(size(others))").first()[0] == 200
