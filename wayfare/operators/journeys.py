"""Clean legs and what follows from them: nights abroad, retention, exposure on flights.

:func:`clean_legs` settles each flight's date and route by the passengers who
report them, so that everyone aboard agrees.  The other analytics here follow
passengers over time.  Work per passenger is an aggregate or an equi-join on
numbered legs, so a passenger with very many legs is spread over many tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import utc_day
from wayfare.operators.skew import number_rows
from wayfare.session import materialize

LEGS_PER_TASK = 2_000_000

# A-Z and the full-width forms of A-Z and a-z, and the plain lower-case letters they stand for.
_FULL_WIDTH = 0xFEE0  # distance of a full-width character from its plain form
_WRITTEN = ascii_uppercase + "".join(chr(ord(c) + _FULL_WIDTH) for c in ascii_uppercase + ascii_lowercase)
_PLAIN = ascii_lowercase * 3


def country_code(written: Column | str) -> Column:
    """The two-letter lower-case code in a country field, NULL if it holds anything else.

    Outer white space, upper case and full-width letters are accepted.
    """
    plain = F.translate(written, _WRITTEN, _PLAIN)
    return F.nullif(F.regexp_extract(plain, r"(?U)^\s*([a-z]{2})\s*$", 1), F.lit(""))


def clean_legs(legs: DataFrame) -> DataFrame:
    """One row per passenger and flight, with one date and route per flight.

    Each of ``from_country``, ``to_country`` and ``flight_date`` is the value
    reported by most passengers of the flight (ties: the smallest), NULL if
    nobody reports one.  ``received_at`` is the passenger's earliest.  Rows
    without a passenger or flight id are left out.  Cleaning the result again
    changes nothing.
    """
    known = legs.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull()).select(
        "passenger_id",
        "flight_id",
        country_code("from_country").alias("from_country"),
        country_code("to_country").alias("to_country"),
        "flight_date",
        "received_at",
    )
    fields = ["from_country", "to_country", "flight_date"]
    reported = F.inline(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    )
    votes = (
        known.select("flight_id", "passenger_id", reported)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("flight_id", "field", "value")
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    ranked = F.struct(-F.col("passengers"), F.col("value").alias("value"))
    settled = votes.groupBy("flight_id").agg(
        *[F.min(F.when(F.col("field") == f, ranked))["value"].alias(f) for f in fields]
    )
    aboard = known.groupBy("passenger_id", "flight_id").agg(F.min("received_at").alias("received_at"))
    return aboard.join(settled, "flight_id", "left").select(
        "passenger_id",
        "flight_id",
        "from_country",
        "to_country",
        F.col("flight_date").cast("date").alias("flight_date"),
        "received_at",
    )


def nights_in_country(legs: DataFrame, legs_per_task: int = LEGS_PER_TASK) -> DataFrame:
    """Nights per passenger, country and calendar year, from the clean legs.

    A passenger who arrives in a country and next departs from it spent all
    nights between the two flights there.  Nights are not counted where the
    two countries differ or one is unknown.  A night belongs to the year in
    which it begins.  Output: ``passenger_id, country, year, nights``.
    """
    # Numbering reads the legs several times.
    dated = materialize(clean_legs(legs).drop("received_at").where(F.col("flight_date").isNotNull()))
    order = [F.col("flight_date"), F.col("flight_id")]
    numbered = materialize(
        number_rows(dated, "passenger_id", order, "leg_no", legs_per_task).select(
            "passenger_id", "leg_no", "from_country", "to_country", "flight_date"
        )
    )
    arrivals = numbered.select(
        "passenger_id", "leg_no", F.col("to_country").alias("country"), F.col("flight_date").alias("arrived")
    )
    departures = numbered.select(
        "passenger_id",
        (F.col("leg_no") - 1).alias("leg_no"),
        F.col("from_country").alias("country"),
        F.col("flight_date").alias("left"),
    )
    stays = arrivals.join(departures, ["passenger_id", "leg_no", "country"]).where("arrived < left")
    years = F.sequence(F.year("arrived"), F.year(F.date_sub("left", 1)))
    by_year = stays.withColumn("year", F.explode(years))
    first = F.greatest("arrived", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("left", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    return by_year.groupBy("passenger_id", "country", "year").agg(
        F.sum(F.datediff(last, first)).cast("bigint").alias("nights")
    )


def flyer_retention(legs: DataFrame) -> DataFrame:
    """Per month of first flight: how many of its passengers flew in each later month.

    Output: ``cohort`` (first day of the month), ``months_after, passengers,
    cohort_size, share``.
    """
    flown = (
        legs.where(F.col("passenger_id").isNotNull() & F.col("flight_date").isNotNull())
        .select("passenger_id", F.trunc("flight_date", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("passenger_id"))  # at most one row per month
    after = F.months_between("month", "cohort").cast("int")
    counts = (
        flown.withColumn("cohort", cohort)
        .groupBy("cohort", after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    # Everyone in a cohort flew in its own month, which so has the most passengers.
    sized = counts.withColumn("cohort_size", F.max("passengers").over(Window.partitionBy("cohort")))
    return sized.withColumn("share", F.col("passengers") / F.col("cohort_size"))


def contact_tracing(legs: DataFrame, flight_id: int = 0, days: int = 14) -> DataFrame:
    """Passengers exposed to an infection that started on one flight.

    Everyone aboard ``flight_id`` is exposed on its date.  On each of the next
    ``days`` days, a flight with someone exposed on an earlier day exposes
    everyone aboard.  A flight's date is its earliest one.  The placeholder
    passenger 0 is nobody, so it neither catches nor passes on anything.
    Output: ``passenger_id, exposed_on, via_flight`` (lowest flight id of that day).
    """
    known = legs.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
    start = known.where(F.col("flight_id") == flight_id).agg(F.min("flight_date").alias("d")).first()["d"]
    empty = legs.sparkSession.createDataFrame([], "passenger_id bigint, exposed_on date, via_flight bigint")
    if start is None:
        return empty
    dates = known.groupBy("flight_id").agg(F.min("flight_date").alias("day"))
    last = F.date_add(F.lit(start), days)
    dates = dates.where((F.col("day") >= F.lit(start)) & (F.col("day") <= last))
    aboard = known.where("passenger_id != 0").select("passenger_id", "flight_id").distinct()
    aboard = materialize(aboard.join(dates, "flight_id"))
    exposed = materialize(
        aboard.where(F.col("flight_id") == flight_id).select(
            "passenger_id", F.col("day").alias("exposed_on"), F.col("flight_id").alias("via_flight")
        )
    )
    for later in range(1, days + 1):
        today = aboard.where(F.col("day") == F.date_add(F.lit(start), later))
        carriers = today.join(exposed, "passenger_id", "left_semi").select("flight_id").distinct()
        caught = (
            today.join(carriers, "flight_id", "left_semi")
            .join(exposed, "passenger_id", "left_anti")
            .groupBy("passenger_id", F.col("day").alias("exposed_on"))
            .agg(F.min("flight_id").alias("via_flight"))
        )
        exposed = materialize(exposed.unionByName(caught))
    return exposed


def _code_sql(column: str) -> str:
    plain = f"regexp_replace(translate({column}, '{_WRITTEN}', '{_PLAIN}'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({plain}, '[a-z]{{2}}') THEN {plain} END"


def _settled_sql(field: str) -> str:
    return f"""(
  SELECT flight_id, arg_min({field}, (-n, {field})) AS {field} FROM (
    SELECT flight_id, {field}, COUNT(DISTINCT passenger_id) AS n FROM known
    WHERE {field} IS NOT NULL GROUP BY ALL
  ) GROUP BY flight_id
)"""


def report_completeness(legs: DataFrame) -> DataFrame:
    """How much of each month's clean legs was known at the end of that month and of each later one.

    Tells how long to wait before a monthly report can be trusted.  Months are
    calendar months in UTC.  Returns ``flight_month, months_after, known,
    total, share``, up to the last month in which any leg arrived.
    """

    def month(day: Column) -> Column:
        return (F.year(day) * 12 + F.month(day)).cast("int")

    dated = clean_legs(legs).where("flight_date is not null")
    flown = F.trunc("flight_date", "month").cast("date")
    # From here on there is one row for each month of flight and month of receipt.
    arrived = materialize(
        dated.groupBy(flown.alias("flight_month"), month(utc_day(F.col("received_at"))).alias("received")).agg(
            F.count("*").alias("legs")
        )
    )
    after = F.greatest(F.col("received") - month(F.col("flight_month")), F.lit(0))
    counts = arrived.groupBy("flight_month", after.alias("months_after")).agg(F.sum("legs").alias("legs"))
    last = arrived.agg(F.max("received")).scalar()
    every = arrived.select("flight_month").distinct().withColumn(
        "months_after", F.explode(F.sequence(F.lit(0), F.greatest(last - month(F.col("flight_month")), F.lit(0))))
    )
    so_far = Window.partitionBy("flight_month").orderBy("months_after")
    known = F.coalesce(F.sum("legs").over(so_far), F.lit(0)).alias("known")
    total = F.sum("legs").over(Window.partitionBy("flight_month")).alias("total")
    shown = every.join(counts, ["flight_month", "months_after"], "left").select("flight_month", "months_after", known, total)
    return shown.withColumn("share", F.col("known") / F.col("total"))


CLEAN_LEGS_SQL = f"""
WITH known AS (
  SELECT passenger_id, flight_id, {_code_sql("from_country")} AS from_country,
         {_code_sql("to_country")} AS to_country, flight_date, received_at
  FROM flight_legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
), aboard AS (
  SELECT passenger_id, flight_id, MIN(received_at) AS received_at FROM known GROUP BY ALL
)
SELECT passenger_id, flight_id, from_country, to_country, flight_date, received_at
FROM aboard LEFT JOIN {_settled_sql("from_country")} USING (flight_id)
LEFT JOIN {_settled_sql("to_country")} USING (flight_id)
LEFT JOIN {_settled_sql("flight_date")} USING (flight_id)
"""

# Counts night by night instead of year by year.
NIGHTS_IN_COUNTRY_SQL = f"""
WITH clean AS ({CLEAN_LEGS_SQL}), o AS (
  SELECT passenger_id, to_country AS country, flight_date AS arrived,
         LEAD(from_country) OVER w AS next_from, LEAD(flight_date) OVER w AS departed
  FROM clean WHERE flight_date IS NOT NULL
  WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date, flight_id)
), nights AS (
  SELECT passenger_id, country, unnest(range(arrived, departed, INTERVAL 1 DAY)) AS night
  FROM o WHERE country = next_from
)
SELECT passenger_id, country, CAST(year(night) AS INTEGER) AS year, COUNT(*) AS nights
FROM nights GROUP BY ALL
"""

FLYER_RETENTION_SQL = """
WITH f AS (
  SELECT passenger_id, date_trunc('month', flight_date) AS month FROM flight_legs
  WHERE passenger_id IS NOT NULL AND flight_date IS NOT NULL
), c AS (
  SELECT passenger_id, CAST(MIN(month) AS DATE) AS cohort FROM f GROUP BY passenger_id
), s AS (
  SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
       COUNT(DISTINCT passenger_id) AS passengers, cohort_size,
       COUNT(DISTINCT passenger_id) / cohort_size AS share
FROM f JOIN c USING (passenger_id) JOIN s USING (cohort) GROUP BY cohort, months_after, cohort_size
"""

# Counts the legs received before the end of each month anew.
REPORT_COMPLETENESS_SQL = f"""
WITH clean AS ({CLEAN_LEGS_SQL}), legs AS (
  SELECT CAST(date_trunc('month', flight_date) AS DATE) AS flight_month,
         DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS received
  FROM clean WHERE flight_date IS NOT NULL
), months AS (
  SELECT flight_month, unnest(range(0, greatest(
    date_diff('month', flight_month, (SELECT MAX(received) FROM legs)), 0) + 1)) AS months_after
  FROM (SELECT DISTINCT flight_month FROM legs)
)
SELECT flight_month, CAST(months_after AS INTEGER) AS months_after,
       COUNT(*) FILTER (WHERE months_after = date_diff('month', flight_month, (SELECT MAX(received) FROM legs))
         OR received < flight_month + to_months(CAST(months_after + 1 AS INTEGER))) AS known,
       COUNT(*) AS total, known / total AS share
FROM months JOIN legs USING (flight_month) GROUP BY ALL
"""
