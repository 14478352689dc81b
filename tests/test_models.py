"""Models: the next-destination model beats its baseline; segments and forecasts are whole."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from wayfare.operators import models
from wayfare.plans import jobs

FOLDERS = ["small", "odd"]


def _baseline_accuracy(folder: str) -> float:
    """Always predicting the most frequent arrival among training legs."""
    con = duckdb.connect()
    con.execute(
        f"""
        CREATE VIEW u AS SELECT *, ROW_NUMBER() OVER (PARTITION BY passenger_id ORDER BY
            flight_date DESC NULLS LAST, flight_id DESC NULLS LAST, from_country DESC NULLS LAST,
            to_country DESC NULLS LAST, received_at DESC NULLS LAST) AS back,
            COUNT(*) OVER (PARTITION BY passenger_id) AS n
        FROM read_parquet('{folder}/flight_legs.parquet')
        WHERE passenger_id IS NOT NULL AND from_country IS NOT NULL AND to_country IS NOT NULL
        """
    )
    (top,) = con.execute(
        "SELECT to_country FROM u WHERE n >= 2 AND back > 1 GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1"
    ).fetchone()
    (acc,) = con.execute(f"SELECT AVG(CASE WHEN to_country = '{top}' THEN 1.0 ELSE 0.0 END) FROM u "
                         "WHERE n >= 2 AND back = 1").fetchone()
    return acc


@pytest.mark.parametrize("which", FOLDERS)
def test_next_destination_beats_baseline(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.next_destination_model(spark, folder).collect()
    con = duckdb.connect()
    (expected,) = con.execute(
        f"SELECT COUNT(*) FROM (SELECT passenger_id FROM read_parquet('{folder}/flight_legs.parquet') "
        "WHERE passenger_id IS NOT NULL AND from_country IS NOT NULL AND to_country IS NOT NULL "
        "GROUP BY 1 HAVING COUNT(*) >= 2)"
    ).fetchone()
    assert len(rows) == expected == len({r["passenger_id"] for r in rows})
    accuracy = sum(r["predicted_country"] == r["actual_country"] for r in rows) / len(rows)
    assert accuracy >= _baseline_accuracy(folder)


def test_passenger_segments(spark, small):
    rows = jobs.passenger_segments(spark, small).collect()
    (named,) = duckdb.sql(
        f"SELECT COUNT(DISTINCT passenger_id) FROM read_parquet('{small}/flight_legs.parquet')"
    ).fetchall()[0]
    assert len(rows) == named == len({r["passenger_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(6))


def test_route_demand_forecast(spark, small):
    rows = jobs.route_demand_forecast(spark, small).collect()
    (routes, last) = duckdb.sql(
        f"SELECT COUNT(DISTINCT (from_country, to_country)), CAST(MAX(date_trunc('month', flight_date)) AS DATE) "
        f"FROM read_parquet('{small}/flight_legs.parquet') "
        "WHERE flight_date IS NOT NULL AND from_country IS NOT NULL AND to_country IS NOT NULL"
    ).fetchall()[0]
    assert len(rows) == 3 * routes
    assert all(r["month"] > last for r in rows)
    assert all(r["forecast_passengers"] >= 0 for r in rows)


def test_resent_last_leg_is_held_out_whole(spark):
    from wayfare.operators.models import next_destination_model

    # The last flight of the first passenger was recorded twice, with another route at first.
    at = [dt.datetime(2018, 1, d) for d in (1, 2, 3)]
    rows = [(1, 10, "fr", "uk", dt.date(2017, 1, 1), at[0])]
    rows += [(1, 11, "de", "fr", dt.date(2017, 2, 1), at[1]), (1, 11, "fr", "de", dt.date(2017, 2, 1), at[2])]
    rows += [(p, 10 * p + i, "fr", "uk", dt.date(2017, 1, 1 + i), at[0]) for p in range(2, 6) for i in range(3)]
    schema = "passenger_id long, flight_id long, from_country string, to_country string, flight_date date, received_at timestamp"
    found = {r["passenger_id"]: r for r in next_destination_model(spark.createDataFrame(rows, schema)).collect()}
    assert found[1]["actual_country"] == "de"
    assert found[1]["predicted_country"] == "uk"


FLOWN = "passenger_id long, flight_id long, from_country string, to_country string, flight_date date"


def _monthly_legs(passengers):
    """One leg a passenger in each month; ``passengers`` maps the month's first day to their number."""
    return [(p, 100 * i + p, "fr", "uk", month) for i, (month, n) in enumerate(passengers.items()) for p in range(1, n + 1)]


def test_forecast_meets_held_out_months(spark):
    # Every month of the second year has twice the passengers of the same month before.
    months = {dt.date(year, m, 28): (2 + m % 5) * (year - 2015) for year in (2016, 2017) for m in range(1, 13)}
    known = {day: n for day, n in months.items() if day < dt.date(2017, 10, 1)}
    rows = _monthly_legs(known) + [(1, 9001, "fr", "uk", dt.date(2017, 9, 30))]
    # The month after has only begun, so it is forecast, not learned from.
    begun = [(1, 9002, "fr", "uk", dt.date(2017, 10, 1))]
    for legs in (rows, rows + begun):
        found = models.route_demand_forecast(spark.createDataFrame(legs, FLOWN)).collect()
        assert {r["month"]: r["forecast_passengers"] for r in found} == {
            day.replace(day=1): n for day, n in months.items() if day >= dt.date(2017, 10, 1)
        }


def test_forecast_without_a_whole_year_before(spark):
    months = {dt.date(2016 + (m + 1) // 12, (m + 1) % 12 + 1, 28): 6 for m in range(13)}
    rows = _monthly_legs(months) + [(1, 9001, "fr", "uk", dt.date(2017, 2, 28))]
    found = models.route_demand_forecast(spark.createDataFrame(rows, FLOWN)).collect()
    assert [(r["forecast_passengers"], r["basis"]) for r in found] == [(6.0, "level")] * 3


def test_segments_tell_planted_groups_apart(spark):
    countries = ["fr", "uk", "de", "it", "es", "nl", "be", "pl"]
    rows = []
    for p in range(0, 20):  # one winter flight
        rows.append((p, p, "fr", "uk", dt.date(2017, 1, 1 + p)))
    for p in range(20, 40):  # there and back in summer
        rows += [(p, 1000 + 2 * p + i, *("it", "es")[:: 1 - 2 * i], dt.date(2017, 7 + i, p - 19)) for i in (0, 1)]
    for p in range(40, 60):  # all year, everywhere
        rows += [
            (p, 2000 + 24 * p + i, countries[i % 8], countries[(i + 1) % 8], dt.date(2017, 1 + i // 2, 1 + (p + i) % 28))
            for i in range(24)
        ]
    found = {r["passenger_id"]: r["segment"] for r in models.passenger_segments(spark.createDataFrame(rows, FLOWN), k=3).collect()}
    groups = [{found[p] for p in range(start, start + 20)} for start in (0, 20, 40)]
    assert [len(g) for g in groups] == [1, 1, 1]
    assert len(set.union(*groups)) == 3
