"""Small hand-checked tables that pin the semantics of the core analytics."""

from __future__ import annotations

import datetime as dt

import pytest
from wayfare.operators import companions
from wayfare.schemas import LEGS, LEGS_RECORD, PASSENGERS, SchemaMismatch, conform

D = dt.date.fromisoformat
T = dt.datetime(2018, 1, 1)


def legs_df(spark, rows):
    return spark.createDataFrame([(*r, T) for r in rows], LEGS)


@pytest.fixture()
def counts_fixture(spark):
    rows = [
        (1, 10, "fr", "uk", D("2017-01-05")),  # first visit to the avoided country
        (1, 10, "fr", "uk", D("2017-01-05")),  # exact copy
        (1, 11, "uk", "fr", D("2017-02-01")),  # repeated country
        (1, 12, "fr", "de", D("2017-02-01")),  # same-day tie, broken by flight id
        (1, 13, "de", "uk", D("2018-01-09")),  # second January, second visit
        (2, 10, "fr", "uk", D("2017-01-05")),  # ends in the avoided country
        (3, 14, "us", "cn", D("2017-03-01")),  # never there; has no name
    ]
    passengers = spark.createDataFrame([(1, "Ann", "Ames"), (2, "Bo", "Bell"), (4, "Cy", "Cole")], PASSENGERS)
    return legs_df(spark, rows), passengers


PAIR_DATES = [
    ((1, 112), ["10-02", "10-10", "10-30"]),  # exactly three, just inside both bounds
    ((11, 12), ["10-03", "10-04", "10-05"]),  # text key collides with the pair above
    ((20, 21), ["10-01", "10-10", "10-20"]),  # start is exclusive
    ((30, 31), ["10-10", "10-20", "10-31"]),  # end is exclusive
    ((40, 41), ["03-01", "10-05", "10-06", "10-07"]),  # one flight outside the window
    ((50, 51), ["10-05", "10-06"]),  # too few
    ((60, 61), ["10-08", "10-08", "10-09"]),  # two flights on one day
]


@pytest.fixture()
def pairs_fixture(spark):
    rows, flight = [], 0
    for (a, b), days in PAIR_DATES:
        for day in days:
            flight += 1
            for p in (a, b):
                rows.append((p, flight, "fr", "de", D(f"2017-{day}")))
    return legs_df(spark, rows)


def test_pairs_fixture(pairs_fixture):
    shared = companions.shared_flights(pairs_fixture).collect()
    assert len(shared) == 21 and all(r["date"] is not None for r in shared)
    assert companions.pair_summary(pairs_fixture).count() == 7
    got = {(r[0], r[1]): r[3] for r in companions.flown_together(pairs_fixture).collect()}
    assert got == {(1, 112): [1, 2, 3], (11, 12): [4, 5, 6], (60, 61): [19, 20, 21]}


def test_pair_keys_flag_collisions(pairs_fixture):
    got = {(r[0], r[1]): (r[2], r[3]) for r in companions.pair_keys(pairs_fixture).collect()}
    assert got[(1, 112)] == ("1112", True) and got[(11, 12)] == ("1112", True)
    assert got[(20, 21)] == ("2021", False)


def test_pair_keys_are_made_after_the_shuffle(pairs_fixture):
    plan = companions.pair_keys(pairs_fixture)._jdf.queryExecution().executedPlan().toString()
    assert "pair_key#" in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "pair_key#" in line]


def test_hundred_passengers_make_4950_pairs(spark):
    legs = legs_df(spark, [(i, 0, "fr", "de", D("2017-01-01")) for i in range(1, 101)])
    assert companions.pairs_on_flight(legs, 0).count() == 4950


def test_hot_flight_is_split_without_changing_pairs(spark):
    legs = legs_df(spark, [(i, 7, "fr", "de", D("2017-01-01")) for i in range(300)])
    aboard = companions.passenger_flights(legs).select("passenger_id", "flight_id", "first_date", "last_date")
    split = companions.pairs_of(aboard, block=50)
    whole = companions.pairs_of(aboard, block=10_000)
    assert split.count() == whole.count() == 300 * 299 // 2
    assert split.subtract(whole).count() == 0


def test_conform(spark):
    df = spark.createDataFrame(
        [(1, 2, "fr", "de", D("2017-01-01"), "x")],
        "flight_id bigint, passenger_id bigint, from_country string, to_country string, flight_date date, extra string",
    )
    assert conform(df, LEGS_RECORD).columns == [f.name for f in LEGS_RECORD.fields]
    assert conform(df, LEGS_RECORD).first()["passenger_id"] == 2
    with pytest.raises(SchemaMismatch, match="to_country"):
        conform(df.drop("to_country"), LEGS_RECORD)
    with pytest.raises(SchemaMismatch, match="flight_date"):
        conform(df.withColumnRenamed("flight_date", "Flight_Date"), LEGS_RECORD)
