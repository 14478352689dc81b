"""Data-quality reports over legs and passengers: copies, conflicts, gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.dates import strictly_between
from wayfare.schemas import LEGS


def legs_between_dates(
    legs: DataFrame, start: str | dt.date = "2017-10-01", end: str | dt.date = "2017-10-31"
) -> DataFrame:
    """Legs whose flight day lies strictly between ``start`` and ``end``.

    The bounds reach the Parquet scan as pushed filters, so row groups
    outside the window are skipped.
    """
    return legs.where(strictly_between(F.col("flight_date"), start, end))


def duplicate_legs_report(legs: DataFrame) -> DataFrame:
    """Passenger-flight combinations recorded more than once, and whether copies agree.

    Exact copies are first collapsed with a count (a partial aggregate that
    absorbs even a huge group of copies map-side); the second aggregate then
    sees one row per distinct leg.  ``distinct_rows`` compares all six
    columns with NULL equal to NULL.
    """
    cols = [f.name for f in LEGS.fields]
    named = legs.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
    distinct_legs = named.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_legs.groupBy("passenger_id", "flight_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("flight_date").alias("distinct_dates"),
        )
        .where(F.col("rows") >= 2)
    )


def flight_conflicts_report(legs: DataFrame) -> DataFrame:
    """Flights whose rows disagree on the date or on the route.

    ``dates`` counts distinct non-NULL dates and ``routes`` distinct (from, to)
    pairs among rows where both are non-NULL; text is compared exactly.
    """
    route = F.when(
        F.col("from_country").isNotNull() & F.col("to_country").isNotNull(),
        F.struct("from_country", "to_country"),
    )
    counts = (
        legs.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count_distinct("flight_date").alias("dates"), F.count_distinct(route).alias("routes"))
    )
    return counts.where((F.col("dates") >= 2) | (F.col("routes") >= 2))


def passenger_name_conflicts(passengers: DataFrame) -> DataFrame:
    """Ids listed more than once and how many different (first, last) names they carry.

    Names compare exactly; two NULL names are equal.
    """
    return (
        passengers.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("first_name", "last_name")).alias("distinct_names"),
        )
        .where(F.col("rows") >= 2)
    )


def unnamed_flyers(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passengers who flew but have no row in the passenger list.

    Legs are aggregated per passenger first; the anti-join then compares one
    row per passenger with the list's distinct ids.
    """
    flown = (
        legs.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count_distinct("flight_id").alias("flights"), F.count(F.lit(1)).alias("rows"))
    )
    listed = passengers.where(F.col("passenger_id").isNotNull()).select("passenger_id").distinct()
    return flown.join(listed, "passenger_id", "left_anti")


# DuckDB statements of the same results, used by the tests as an independent check.

LEGS_BETWEEN_DATES_SQL = """
SELECT * FROM flight_legs WHERE flight_date > DATE '2017-10-01' AND flight_date < DATE '2017-10-31'
"""

DUPLICATE_LEGS_REPORT_SQL = """
WITH g AS (
  SELECT passenger_id, flight_id, COUNT(*) AS rows, COUNT(DISTINCT flight_date) AS distinct_dates
  FROM flight_legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
  GROUP BY passenger_id, flight_id HAVING COUNT(*) >= 2
), d AS (
  SELECT passenger_id, flight_id, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM flight_legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL)
  GROUP BY passenger_id, flight_id
)
SELECT g.passenger_id, g.flight_id, g.rows, d.distinct_rows, g.distinct_dates
FROM g JOIN d USING (passenger_id, flight_id)
"""

FLIGHT_CONFLICTS_REPORT_SQL = """
WITH dt AS (
  SELECT flight_id, COUNT(DISTINCT flight_date) AS dates FROM flight_legs
  WHERE flight_id IS NOT NULL GROUP BY flight_id
), rt AS (
  SELECT flight_id, COUNT(*) AS routes FROM (
    SELECT DISTINCT flight_id, from_country, to_country FROM flight_legs
    WHERE flight_id IS NOT NULL AND from_country IS NOT NULL AND to_country IS NOT NULL
  ) GROUP BY flight_id
)
SELECT dt.flight_id, dt.dates, coalesce(rt.routes, 0) AS routes
FROM dt LEFT JOIN rt USING (flight_id)
WHERE dt.dates >= 2 OR coalesce(rt.routes, 0) >= 2
"""

PASSENGER_NAME_CONFLICTS_SQL = """
WITH r AS (
  SELECT passenger_id, COUNT(*) AS rows FROM passengers WHERE passenger_id IS NOT NULL
  GROUP BY passenger_id HAVING COUNT(*) >= 2
), n AS (
  SELECT passenger_id, COUNT(*) AS distinct_names
  FROM (SELECT DISTINCT passenger_id, first_name, last_name FROM passengers WHERE passenger_id IS NOT NULL)
  GROUP BY passenger_id
)
SELECT r.passenger_id, r.rows, n.distinct_names FROM r JOIN n USING (passenger_id)
"""

UNNAMED_FLYERS_SQL = """
SELECT passenger_id, COUNT(DISTINCT flight_id) AS flights, COUNT(*) AS rows
FROM flight_legs l
WHERE passenger_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = l.passenger_id)
GROUP BY passenger_id
"""
