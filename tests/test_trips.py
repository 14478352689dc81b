"""Trips against a plain loop over each passenger's legs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from wayfare.operators.trips import trip_segments
from wayfare.sources.tables import read_legs, table_path


def trips_by_loop(rows, gap_days):
    last = (1, "")
    flights = {}
    for who, flight, away, back, day in rows:
        if None not in (who, flight, day):
            leg = (day, last if away is None else (0, away), last if back is None else (0, back))
            flights[who, flight] = min(flights.get((who, flight), leg), leg)
    legs = defaultdict(list)
    for (who, flight), (day, away, back) in flights.items():
        legs[who].append((day, flight, None if away == last else away[1], None if back == last else back[1]))
    found = []
    for who, own in legs.items():
        own.sort(key=lambda leg: leg[:2])
        trips, trip = [], []
        for i, leg in enumerate(own):
            trip.append(leg)
            home = trip[0][2]
            done = home is not None and leg[3] == home
            if done or i + 1 == len(own) or (own[i + 1][0] - leg[0]).days > gap_days:
                trips.append((trip, done))
                trip = []
        for no, (trip, done) in enumerate(trips, 1):
            countries = list(dict.fromkeys(c for leg in trip for c in leg[2:] if c is not None))
            start, end = trip[0][0], trip[-1][0]
            found.append((who, no, start, end, (end - start).days, len(trip), countries, done))
    return sorted(found, key=lambda t: t[:2])


@pytest.mark.parametrize("block_legs", [3, 40, 200_000])
def test_trips_of_busy_and_ordinary_passengers(spark, block_legs):
    rng = random.Random(block_legs)
    rows = []
    for who, n in [(0, 700), (1, 60), (2, 1), (3, 25), (4, 25), (None, 5)]:
        for _ in range(n):
            # The second passenger flies rarely, the fourth never comes home.
            day = dt.date(2017, 1, 1) + dt.timedelta(rng.randrange(90 if who != 1 else 900))
            away, back = rng.choice(["uk", "fr", "de", "UK", None]), rng.choice(["uk", "fr", "de", None])
            row = (who, rng.randrange(400), away, back if who != 4 else "xx", day if rng.random() > 0.02 else None)
            rows += [row] * rng.choice([1, 1, 2])
    schema = "passenger_id long, flight_id long, from_country string, to_country string, flight_date date"
    found = trip_segments(spark.createDataFrame(rows, schema).repartition(4), 14, block_legs)
    assert sorted(map(tuple, found.collect()), key=lambda t: t[:2]) == trips_by_loop(rows, 14)


def test_trips_of_the_odd_tables(spark, odd):
    legs = read_legs(spark, table_path(odd, "flight_legs"))
    rows = legs.select("passenger_id", "flight_id", "from_country", "to_country", "flight_date").collect()
    found = trip_segments(legs, block_legs=50).collect()
    assert sorted(map(tuple, found), key=lambda t: t[:2]) == trips_by_loop(map(tuple, rows), 14)


def test_trips_without_legs(spark):
    schema = "passenger_id long, flight_id long, from_country string, to_country string, flight_date date"
    found = trip_segments(spark.createDataFrame([], schema))
    assert found.count() == 0
    assert dict(found.dtypes)["countries"] == "array<string>"


@pytest.mark.parametrize("job", [trip_segments])
def test_legs_are_read_once(spark, small, job):
    legs = read_legs(spark, table_path(small, "flight_legs"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    job(legs.mapInArrow(counted, legs.schema)).collect()
    assert read.value == legs.count()
