"""Clean legs stay clean, exposure agrees with a day-by-day walk, samples ignore file splits."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.compare import assert_same, spark_rows
from wayfare.operators import journeys
from wayfare.plans import jobs
from wayfare.schemas import LEGS


def exposed_by_walking(rows, flight_id: int, days: int) -> set[tuple]:
    """Exposures found one day at a time over plain Python sets."""
    aboard, dates = defaultdict(set), {}
    for passenger, flight, date in rows:
        if passenger is None or flight is None:
            continue
        aboard[flight].add(passenger)
        if date is not None:
            dates[flight] = min(date, dates.get(flight, date))
    if flight_id not in dates:
        return set()
    start = dates[flight_id]
    exposed = {p: (start, flight_id) for p in aboard[flight_id] - {0}}
    for later in range(1, days + 1):
        day, earlier = start + dt.timedelta(later), set(exposed)
        for flight in sorted(f for f, d in dates.items() if d == day and aboard[f] & earlier):
            for passenger in aboard[flight] - {0}:
                exposed.setdefault(passenger, (day, flight))
    return {(p, *how) for p, how in exposed.items()}


@pytest.mark.parametrize("flight_id,days", [(0, 14), (0, 0), (-5, 14)])
def test_contact_tracing(spark, odd, flight_id, days):
    legs = jobs.legs_of(spark, odd)
    rows = legs.select("passenger_id", "flight_id", "flight_date").collect()
    got = journeys.contact_tracing(legs, flight_id, days)
    assert set(spark_rows(got)) == exposed_by_walking(rows, flight_id, days)
    assert got.count() == got.select("passenger_id").distinct().count()


def test_cleaning_twice_changes_nothing(spark, odd):
    once = journeys.clean_legs(jobs.legs_of(spark, odd))
    assert spark_rows(journeys.clean_legs(once)) == spark_rows(once)


def test_country_codes(spark):
    written = ["uk", " UK\t", "ＵＫ", "　fr", "u k", "", "France", None]
    rows = spark.createDataFrame([(w,) for w in written], "w string").select(journeys.country_code("w"))
    assert [r[0] for r in rows.collect()] == ["uk", "uk", "uk", "fr", None, None, None, None]


def test_nights_of_passengers_split_over_tasks(spark, odd):
    nights = journeys.nights_in_country(jobs.legs_of(spark, odd), legs_per_task=200)
    assert_same(nights, journeys.NIGHTS_IN_COUNTRY_SQL, odd)


def test_nights_number_stored_legs(spark, monkeypatch):
    plans, number_rows = [], journeys.number_rows

    def numbered(legs, *args):
        plans.append(legs._jdf.queryExecution().executedPlan().toString())
        return number_rows(legs, *args)

    monkeypatch.setattr(journeys, "number_rows", numbered)
    days = [dt.date(2017, 1, 1), dt.date(2017, 1, 4)]
    rows = [(1, 1, "uk", "fr", days[0], dt.datetime(2017, 1, 9)), (1, 2, "fr", "uk", days[1], dt.datetime(2017, 1, 9))]
    nights = journeys.nights_in_country(spark.createDataFrame(rows, LEGS)).collect()
    assert [tuple(row) for row in nights] == [(1, "fr", 2017, 3)]
    assert len(plans) == 1 and "Exchange" not in plans[0]
