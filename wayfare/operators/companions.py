"""Companions: passengers who share flights, as pair-flight rows and pair summaries.

Every analytic here starts from the same steps:

1. :func:`passenger_flights` collapses the legs to one row per (passenger,
   flight) with the earliest and latest date seen.  Copies and the repeated
   rows of the placeholder passenger are removed map-side by a partial
   aggregate, before the quadratic step sees them.
2. :func:`_companion_lists` gathers each flight's passengers and gives every
   one of them the list of those after it, so each unordered pair stands in
   one list per shared flight and no passenger is paired with itself.
3. :func:`pairs_of` unfolds the lists where they are.  To group by pair,
   :func:`gathered_pairs` sends the lists, which are a fraction of the size of
   the rows in them, to one partition per passenger and unfolds them there.

A flight with very many passengers would make one task produce all of its
pairs.  If a flight has more than :data:`PAIR_BLOCK` passengers, they are dealt
into blocks, and every two blocks of a flight meet in a group of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import as_date, strictly_between
from wayfare.functions.keys import pair_key
from wayfare.session import materialize

# Passengers of one flight handled by one task before the flight is split.
PAIR_BLOCK = 4096

# Pair-flight rows that one task groups, about.
PAIRS_PER_TASK = 1_000_000

# Pair-flight rows in the lists that one task makes, about.  It holds them until they are sent.
PAIRS_PER_LISTING = 4_000_000

# A passenger aboard more than one in this many passenger-flights counts as heavy.
HEAVY_ONE_IN = 10_000


def passenger_flights(legs: DataFrame) -> DataFrame:
    """One row per (passenger, flight): copies and the dates seen.

    Rows with a NULL passenger or flight id are left out.  Output:
    ``passenger_id, flight_id, copies, first_date, last_date`` (dates NULL when
    every copy lacks one).
    """
    return (
        legs.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
        .groupBy("passenger_id", "flight_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )


def _heavy_passengers(stored: DataFrame, rows: int) -> DataFrame:
    """Passengers aboard more than one in :data:`HEAVY_ONE_IN` of all ``rows``: ``passenger_id, _weight``."""
    weights = stored.groupBy("passenger_id").agg(F.count("*").alias("_weight"))
    return materialize(weights.where(F.col("_weight") * HEAVY_ONE_IN > F.lit(rows)))


def _companion_lists(aboard: DataFrame, block: int, heavy: DataFrame | None = None) -> tuple[DataFrame, int]:
    """For every passenger of a flight, the passengers after it, and the number of pairs in all lists.

    Passengers stand in one order on all flights: heavy ones last, those with
    most flights at the end, and others by id.  So a placeholder aboard most
    flights is in the lists of others and hardly has any of its own.  At most
    :data:`HEAVY_ONE_IN` passengers can be heavy, so their table is broadcast.
    If ``heavy`` is given, ``aboard`` is stored already, and every passenger that is
    not heavy gets those before it as well.
    Output: ``p1, flightId, first, last``, ``others``, an array of ``passenger_id,
    first_date, last_date`` and the id's ``upper`` and ``lower`` half, and whether
    ``dates_differ`` or ``uppers_differ`` among the flight's passengers.
    """
    both = heavy is not None
    stored = aboard if both else materialize(aboard)
    sizes = stored.groupBy("flight_id").agg(F.count("*").alias("n"))
    rows, pairs, fullest = sizes.agg(F.sum("n"), F.sum(F.expr("n * (n - 1) div 2")), F.max("n")).first()
    heavy = heavy if both else _heavy_passengers(stored, rows or 0)
    people = stored.join(F.broadcast(heavy), "passenger_id", "left").fillna(0, ["_weight"])
    group, fields = ["flight_id"], ["_weight", "passenger_id", "first_date", "last_date", "upper", "lower"]
    crowded = (fullest or 0) > block
    if crowded:
        blocks = sizes.where(F.col("n") > block).select("flight_id", F.ceil(F.col("n") / block).cast("int").alias("_blocks"))
        people = people.join(blocks, "flight_id", "left").fillna(1, ["_blocks"])
        people = people.withColumn("_block", F.pmod(F.xxhash64("passenger_id"), F.col("_blocks")).cast("int"))
        people = people.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        people = people.withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other"))
        group, fields = [*group, "_low", "_high"], [*fields, "_block"]
    # The lists are many times the size of the rows they are made of, so tasks are dealt out by pairs, not by rows.
    tasks = max(aboard.sparkSession.sparkContext.defaultParallelism, -(-int(pairs or 0) // PAIRS_PER_LISTING))
    people = people.repartition(tasks, *group).withColumns({"upper": _upper("passenger_id"), "lower": _lower("passenger_id")})
    dates = F.struct("first_date", "last_date")
    flights = people.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("people"),
        (F.min(dates) != F.max(dates)).alias("dates_differ"),
        (F.min("upper") != F.max("upper")).alias("uppers_differ"),
    )
    each = flights.select("*", F.posexplode("people").alias("pos", "own"))
    others = F.slice("people", F.col("pos") + 2, F.size("people"))
    if both:
        light = F.col("own._weight") == 0
        each = each.where((F.size("people") > 1) & (light | (F.col("pos") + 1 < F.size("people"))))
        others = F.when(light, F.concat(F.slice("people", F.lit(1), F.col("pos")), others)).otherwise(others)
    else:
        each = each.where("pos + 1 < size(people)")
    if crowded:
        met = F.filter(others, lambda other: other["_block"] != F.col("own._block"))
        others = F.when(F.col("_low") == F.col("_high"), others).otherwise(met)
    lists = each.select(
        F.col("own.passenger_id").alias("p1"),
        F.col("flight_id").alias("flightId"),
        F.col("own.first_date").alias("first"),
        F.col("own.last_date").alias("last"),
        others.alias("others"),
        "dates_differ",
        "uppers_differ",
    )
    return lists.where(F.size("others") > 0) if crowded else lists, int(pairs or 0)


def _upper(passenger: str) -> Column:
    """The upper 32 bits of an id."""
    return F.shiftright(passenger, 32).cast("int")


def _lower(passenger: str) -> Column:
    """The lower 32 bits of an id, less 2^31 to fit an int."""
    return (F.col(passenger).bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(1 << 31)).cast("int")


def _unfolded(lists: DataFrame) -> DataFrame:
    """Pair-flight rows from the lists of companions, none empty: ``p1, p2, flightId, date, last``."""
    # For a plain inline, Spark would build every list once more to test whether it is empty.
    return lists.select("p1", "flightId", "first", F.col("last").alias("_last"), F.inline_outer("others")).select(
        "p1",
        F.col("passenger_id").alias("p2"),
        "flightId",
        F.least("first", "first_date").alias("date"),
        F.greatest("_last", "last_date").alias("last"),
    )


def pairs_of(aboard: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """All unordered pairs of passengers sharing a flight in ``aboard``.

    ``aboard`` holds one row per (passenger_id, flight_id) with
    ``first_date`` and ``last_date``.  It is stored once in the checkpoint
    folder.  Passengers of a flight with more than ``block`` are dealt into
    blocks of about that size, and a task pairs at most one block with another,
    however full the flight.  Output: ``p1 < p2, flightId, date`` (the earliest
    of both passengers' dates) and ``last`` (the latest).
    """
    rows = _unfolded(_companion_lists(aboard, block)[0])
    return rows.select(F.least("p1", "p2").alias("p1"), F.greatest("p1", "p2").alias("p2"), "flightId", "date", "last")


def gathered_pairs(aboard: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """The rows of :func:`pairs_of`, with all rows of a pair in one partition.

    Grouping them by ``p1`` and ``p2`` needs no further shuffle.  More pairs make
    more partitions, not larger ones.  A pair has the same ``p1`` on all flights,
    but it may be the greater id; :func:`in_id_order` puts a pair's ids in order.
    """
    return _sent_to_passengers(*_companion_lists(aboard, block))


def _sent_to_passengers(lists: DataFrame, pairs: int) -> DataFrame:
    """Pair-flight rows from the lists of companions, with all rows of a passenger ``p1`` in one partition.

    The lists are nearly all that is sent, so they hold no more than half of each
    id.  The other half goes along only if it differs among a flight's passengers,
    and so do the dates; else they are those of the passenger who gets the list.
    """
    tasks = max(lists.sparkSession.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))
    sent = lists.select(
        "p1",
        "flightId",
        "first",
        "last",
        F.col("others.lower").alias("lowers"),
        F.when(F.col("uppers_differ"), F.col("others.upper")).alias("uppers"),
        F.when(F.col("dates_differ"), F.col("others.first_date")).alias("firsts"),
        F.when(F.col("dates_differ"), F.col("others.last_date")).alias("lasts"),
    ).repartition(tasks, "p1")

    def other(values: str, own: Column) -> Column:
        return F.when(F.col(values).isNull(), own).otherwise(F.get(values, F.col("pos")))

    upper = other("uppers", _upper("p1")).cast("bigint")
    return sent.select("*", F.posexplode_outer("lowers").alias("pos", "lower")).select(
        "p1",
        (F.shiftleft(upper, 32) + F.col("lower") + F.lit(1 << 31)).alias("p2"),
        "flightId",
        F.least("first", other("firsts", F.col("first"))).alias("date"),
        F.greatest("last", other("lasts", F.col("last"))).alias("last"),
    )


def in_id_order(pairs: DataFrame) -> DataFrame:
    """The same pairs with the smaller id in ``p1``."""
    return pairs.withColumns({"p1": F.least("p1", "p2"), "p2": F.greatest("p1", "p2")})


def shared_flight_rows(legs: DataFrame) -> DataFrame:
    """Pair-flight rows with both the earliest and the latest date, gathered by pair."""
    return gathered_pairs(passenger_flights(legs).select("passenger_id", "flight_id", "first_date", "last_date"))


def shared_flights(legs: DataFrame) -> DataFrame:
    """Every unordered pair once per flight they both took, with its date.

    ``date`` is the earliest of both passengers' dates on the flight, NULL
    when neither has one.  Output: ``p1, p2, flightId, date``.
    """
    aboard = passenger_flights(legs).select("passenger_id", "flight_id", "first_date", "last_date")
    return pairs_of(aboard).select("p1", "p2", "flightId", "date")


def summarize_pairs(rows: DataFrame) -> DataFrame:
    """Pair summary from pair-flight rows: count, flight ids, first and last date."""
    pairs = rows.groupBy("p1", "p2").agg(
        F.count(F.lit(1)).alias("numberOfFlightsTogether"),
        F.sort_array(F.collect_list("flightId")).alias("flightsFlownTogether"),
        F.min("date").alias("from"),
        F.max("last").alias("to"),
    )
    return in_id_order(pairs).select(
        F.col("p1").alias("passengerId1"),
        F.col("p2").alias("passengerId2"),
        "numberOfFlightsTogether",
        "flightsFlownTogether",
        "from",
        "to",
    )


def pair_summary(legs: DataFrame) -> DataFrame:
    """For every pair who shared a flight: how many, which, first and last date.

    Output: ``passengerId1 < passengerId2, numberOfFlightsTogether,
    flightsFlownTogether array<bigint> (ascending), from date, to date``.
    """
    return summarize_pairs(shared_flight_rows(legs))


def flown_together(
    legs: DataFrame,
    at_least: int = 3,
    start: str | dt.date = "2017-10-01",
    end: str | dt.date = "2017-10-31",
) -> DataFrame:
    """Pairs with at least ``at_least`` shared flights, all strictly inside a window.

    One shared flight outside ``(start, end)`` drops a pair, both bounds are
    excluded, and a pair without any dated flight is dropped too.

    All flights of a pair that passes lie inside the window or have no date, so
    only those rows are paired and counted.  Few pairs reach the count; they are
    then checked against their other flights, looked up from whichever
    passenger of a pair took fewer.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    inside = F.col("first_date").isNull() | ((F.col("first_date") > lo) & (F.col("last_date") < hi))
    aboard = passenger_flights(legs).select("passenger_id", "flight_id", "first_date", "last_date", inside.alias("inside"))
    aboard = materialize(aboard)
    often = summarize_pairs(gathered_pairs(aboard.where("inside").drop("inside")))
    often = materialize(often.where((F.col("numberOfFlightsTogether") >= at_least) & F.col("from").isNotNull()))
    ids = often.select(F.explode(F.array("passengerId1", "passengerId2")).alias("passenger_id")).distinct()
    taken = aboard.join(ids, "passenger_id", "left_semi").groupBy("passenger_id").agg(F.count("*").alias("flights"))
    first = taken.select(F.col("passenger_id").alias("passengerId1"), F.col("flights").alias("flights1"))
    second = taken.select(F.col("passenger_id").alias("passengerId2"), F.col("flights").alias("flights2"))
    fewer = F.col("flights1") < F.col("flights2")
    pairs = often.join(first, "passengerId1").join(second, "passengerId2").select(
        "passengerId1",
        "passengerId2",
        F.when(fewer, F.col("passengerId1")).otherwise(F.col("passengerId2")).alias("passenger_id"),
        F.when(fewer, F.col("passengerId2")).otherwise(F.col("passengerId1")).alias("other"),
    )
    flights = pairs.join(aboard.select("passenger_id", "flight_id", "inside"), "passenger_id").drop("passenger_id")
    others = aboard.select(F.col("passenger_id").alias("other"), "flight_id", F.col("inside").alias("other_inside"))
    outside = flights.join(others, ["other", "flight_id"]).where("not (inside and other_inside)")
    return often.join(outside.select("passengerId1", "passengerId2"), ["passengerId1", "passengerId2"], "left_anti")


def flown_together_order() -> list:
    """Report order: most shared flights first, then both ids."""
    return [F.desc("numberOfFlightsTogether"), F.asc("passengerId1"), F.asc("passengerId2")]


def frequent_companions(legs: DataFrame, at_least: int = 3) -> DataFrame:
    """Pairs who shared at least ``at_least`` flights over their whole history."""
    return pair_summary(legs).where(F.col("numberOfFlightsTogether") >= at_least)


def companion_churn(legs: DataFrame, last_day: str | dt.date = "2017-10-31", at_least: int = 3) -> DataFrame:
    """Pairs who stopped flying together by ``last_day``, per month of their last shared flight.

    Pairs without any dated shared flight are left out.  Output: ``year, month,
    pairs`` and ``regular_pairs``, those with at least ``at_least`` shared flights.
    """
    pairs = shared_flight_rows(legs).groupBy("p1", "p2").agg(
        F.count(F.lit(1)).alias("flights"), F.max("last").alias("last")
    )
    stopped = pairs.where(F.col("last") <= F.lit(as_date(last_day)))
    return stopped.groupBy(F.year("last").alias("year"), F.month("last").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("flights") >= at_least).alias("regular_pairs")
    )


COMPANION_CHURN_SQL = """
WITH a AS (
  SELECT passenger_id, flight_id, MAX(flight_date) AS last FROM flight_legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT x.passenger_id AS p1, y.passenger_id AS p2, COUNT(*) AS flights, MAX(greatest(x.last, y.last)) AS last
  FROM a x JOIN a y ON x.flight_id = y.flight_id AND x.passenger_id < y.passenger_id GROUP BY ALL
)
SELECT CAST(year(last) AS INTEGER) AS year, CAST(month(last) AS INTEGER) AS month, COUNT(*) AS pairs,
       COUNT(*) FILTER (WHERE flights >= 3) AS regular_pairs
FROM p WHERE last <= DATE '2017-10-31' GROUP BY 1, 2
"""


def flown_together_window_only(
    legs: DataFrame,
    at_least: int = 3,
    start: str | dt.date = "2017-10-01",
    end: str | dt.date = "2017-10-31",
) -> DataFrame:
    """Pairs with at least ``at_least`` shared flights dated inside the window.

    A shared flight's date is the earliest of both passengers' dates on it;
    only flights dated strictly between ``start`` and ``end`` count, and
    flights outside do not exclude the pair.  Because that date is a minimum,
    a passenger-flight whose earliest date is on or before ``start`` can never
    give an in-window shared flight, so those rows are dropped before the
    self-join.
    """
    aboard = passenger_flights(legs).where(
        F.col("first_date").isNull() | (F.col("first_date") > F.lit(as_date(start)))
    )
    dated = aboard.groupBy("flight_id").agg(F.min("first_date").alias("first_date"))
    within = dated.where(F.col("first_date") < F.lit(as_date(end))).select("flight_id")
    aboard = aboard.join(within, "flight_id", "left_semi")
    rows = gathered_pairs(aboard.select("passenger_id", "flight_id", "first_date", "last_date"))
    inside = rows.where(strictly_between(F.col("date"), start, end))
    return (
        in_id_order(inside.groupBy("p1", "p2")
        .agg(
            F.count(F.lit(1)).alias("numberOfFlightsTogether"),
            F.sort_array(F.collect_list("flightId")).alias("flightsFlownTogether"),
            F.min("date").alias("from"),
            F.max("date").alias("to"),
        ))
        .where(F.col("numberOfFlightsTogether") >= at_least)
        .select(
            F.col("p1").alias("passengerId1"),
            F.col("p2").alias("passengerId2"),
            "numberOfFlightsTogether",
            "flightsFlownTogether",
            "from",
            "to",
        )
    )


def pairs_on_flight(legs: DataFrame, flight_id: int = 0) -> DataFrame:
    """All unordered pairs of distinct passengers aboard one flight.

    The flight filter reaches the scan.  Output: ``flightId, p1, p2``.
    """
    one = legs.where((F.col("flight_id") == F.lit(flight_id)) & F.col("passenger_id").isNotNull())
    aboard = (
        one.select("passenger_id", "flight_id")
        .distinct()
        .select("passenger_id", "flight_id", F.lit(None).cast("date").alias("first_date"),
                F.lit(None).cast("date").alias("last_date"))
    )
    return pairs_of(aboard).select(F.lit(flight_id).cast("bigint").alias("flightId"), "p1", "p2")


def pair_counts(legs: DataFrame) -> DataFrame:
    """``p1 < p2`` and ``shared``: the number of flights they shared."""
    aboard = passenger_flights(legs).select(
        "passenger_id", "flight_id", F.lit(None).cast("date").alias("first_date"),
        F.lit(None).cast("date").alias("last_date")
    )
    return in_id_order(gathered_pairs(aboard).groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("shared")))


def pair_keys(legs: DataFrame) -> DataFrame:
    """Each co-travelling pair with its text key and whether the key collides.

    The key is the two ids' digits with no separator, so (1, 112) and (11, 12)
    share ``"1112"``.  A key is split from one digit string, so at most a few
    dozen pairs can share it and the per-key window stays small.
    """
    pairs = pair_counts(legs).select(F.col("p1").alias("passengerId1"), F.col("p2").alias("passengerId2"))
    key = pair_key(F.col("passengerId1"), F.col("passengerId2"))
    # Only the ids are sent; the text is made where the pairs of a key meet.
    keyed = pairs.repartition(key).withColumn("pair_key", key)
    return keyed.withColumn(
        "key_collides", F.count(F.lit(1)).over(Window.partitionBy("pair_key")) > 1
    )


def companion_counts(legs: DataFrame) -> DataFrame:
    """``passenger_id, companion_id, shared``: each pair seen from both sides.

    Every passenger gets the lists of everyone aboard with them, so what is asked
    of a passenger is reduced where the lists arrive.  Heavy passengers would get
    too many; their side is turned around from the counts of their companions.
    """
    none = F.lit(None).cast("date")
    aboard = passenger_flights(legs).select("passenger_id", "flight_id", none.alias("first_date"), none.alias("last_date"))
    aboard = materialize(aboard)
    heavy = _heavy_passengers(aboard, aboard.count())
    lists, pairs = _companion_lists(aboard, PAIR_BLOCK, heavy)
    counts = _sent_to_passengers(lists, 2 * pairs).groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("shared"))
    counts = counts.join(F.broadcast(heavy.withColumnRenamed("passenger_id", "p2")), "p2", "left")
    seen, turned = [F.struct(F.col(a).alias("passenger_id"), F.col(b).alias("companion_id"), "shared") for a, b in (("p1", "p2"), ("p2", "p1"))]
    return counts.select(F.inline(F.when(F.col("_weight").isNull(), F.array(seen)).otherwise(F.array(seen, turned))))


def companion_degree(legs: DataFrame) -> DataFrame:
    """Per passenger: distinct companions and the most flights shared with one.

    Pairs are already distinct, so counting rows counts companions; both
    aggregates are partial, so what is shuffled is about one row per passenger.
    """
    return companion_counts(legs).groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("companions"), F.max("shared").alias("max_shared")
    )


def top_companions(legs: DataFrame, n: int = 3) -> DataFrame:
    """Per passenger, the ``n`` companions with most shared flights (ties by id).

    The rank filter plans as a window group limit: each task keeps only its
    top ``n`` per passenger before the shuffle, so a passenger with millions of
    companions sends ``n`` rows per task, not millions.
    """
    w = Window.partitionBy("passenger_id").orderBy(F.desc("shared"), F.asc("companion_id"))
    ranked = companion_counts(legs).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "passenger_id", "rank", "companion_id", F.col("shared").alias("shared_flights")
    )


def companion_milestones(legs: DataFrame, at_least: int = 3) -> DataFrame:
    """Per pair, the day their count of dated shared flights first reached ``at_least``.

    Pair-flight rows are first counted per (pair, day); a running sum over
    each pair's days then finds the first day reaching the threshold, and
    ``flights_by_then`` is the count on that day (more than ``at_least`` when
    several flights fall on it).
    """
    rows = shared_flight_rows(legs).where(F.col("date").isNotNull())
    per_day = rows.groupBy("p1", "p2", "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("p1", "p2").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.withColumn("by_then", F.sum("n").over(w)).where(F.col("by_then") >= at_least)
    first = running.groupBy("p1", "p2").agg(F.min(F.struct("date", "by_then")).alias("m"))
    return in_id_order(first).select(
        F.col("p1").alias("passengerId1"),
        F.col("p2").alias("passengerId2"),
        F.col("m.date").alias("milestone_date"),
        F.col("m.by_then").cast("bigint").alias("flights_by_then"),
    )


def flight_set_sizes(legs: DataFrame) -> DataFrame:
    """``passenger_id, size``: each passenger's number of distinct flights."""
    return passenger_flights(legs).groupBy("passenger_id").agg(F.count(F.lit(1)).alias("size"))


def similar_travelers(legs: DataFrame, min_shared: int = 2, threshold: float = 0.5) -> DataFrame:
    """Pairs whose flight sets overlap strongly: Jaccard similarity at least ``threshold``.

    ``jaccard = shared / (size1 + size2 - shared)``.  The ``min_shared`` filter
    runs on the pair counts first, so set sizes are joined only to the pairs
    that can qualify.
    """
    counts = pair_counts(legs).where(F.col("shared") >= min_shared)
    sizes = flight_set_sizes(legs)
    s1 = sizes.select(F.col("passenger_id").alias("p1"), F.col("size").alias("size1"))
    s2 = sizes.select(F.col("passenger_id").alias("p2"), F.col("size").alias("size2"))
    scored = counts.join(s1, "p1").join(s2, "p2").withColumn(
        "jaccard", F.col("shared") / (F.col("size1") + F.col("size2") - F.col("shared"))
    )
    return scored.where(F.col("jaccard") >= threshold).select(
        F.col("p1").alias("passengerId1"), F.col("p2").alias("passengerId2"), "shared", "jaccard"
    )


# DuckDB statements of the same results over ``flight_legs``, used by the tests
# as an independent check.

_PAIRS_SQL = """
WITH pf AS (
  SELECT passenger_id, flight_id, MIN(flight_date) AS fd, MAX(flight_date) AS ld
  FROM flight_legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
  GROUP BY passenger_id, flight_id
), pr AS (
  SELECT a.passenger_id AS p1, b.passenger_id AS p2, a.flight_id, least(a.fd, b.fd) AS d, greatest(a.ld, b.ld) AS l
  FROM pf a JOIN pf b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
)
"""

SHARED_FLIGHTS_SQL = _PAIRS_SQL + "SELECT p1, p2, flight_id AS flightId, d AS date FROM pr"

_SUMMARY_SELECT = """
SELECT p1 AS passengerId1, p2 AS passengerId2, COUNT(*) AS numberOfFlightsTogether,
       list(flight_id ORDER BY flight_id) AS flightsFlownTogether, MIN(d) AS "from", MAX(l) AS "to"
FROM pr GROUP BY p1, p2
"""

PAIR_SUMMARY_SQL = _PAIRS_SQL + _SUMMARY_SELECT

FLOWN_TOGETHER_SQL = (
    _PAIRS_SQL
    + _SUMMARY_SELECT
    + "HAVING COUNT(*) >= 3 AND MIN(d) > DATE '2017-10-01' AND MAX(l) < DATE '2017-10-31'"
)

FREQUENT_COMPANIONS_SQL = _PAIRS_SQL + _SUMMARY_SELECT + "HAVING COUNT(*) >= 3"

FLOWN_TOGETHER_WINDOW_ONLY_SQL = _PAIRS_SQL + """
SELECT p1 AS passengerId1, p2 AS passengerId2, COUNT(*) AS numberOfFlightsTogether,
       list(flight_id ORDER BY flight_id) AS flightsFlownTogether, MIN(d) AS "from", MAX(d) AS "to"
FROM pr WHERE d > DATE '2017-10-01' AND d < DATE '2017-10-31'
GROUP BY p1, p2 HAVING COUNT(*) >= 3
"""

PAIRS_ON_FLIGHT_SQL = """
WITH p AS (SELECT DISTINCT passenger_id FROM flight_legs WHERE flight_id = 0 AND passenger_id IS NOT NULL)
SELECT CAST(0 AS BIGINT) AS flightId, a.passenger_id AS p1, b.passenger_id AS p2
FROM p a JOIN p b ON a.passenger_id < b.passenger_id
"""

PASSENGER_FLIGHTS_SQL = """
SELECT passenger_id, flight_id, COUNT(*) AS copies, MIN(flight_date) AS first_date, MAX(flight_date) AS last_date
FROM flight_legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
GROUP BY passenger_id, flight_id
"""

_COUNTS_SQL = _PAIRS_SQL + ", pc AS (SELECT p1, p2, COUNT(*) AS shared FROM pr GROUP BY p1, p2)\n"

PAIR_KEYS_SQL = _COUNTS_SQL + """
SELECT p1 AS passengerId1, p2 AS passengerId2, CAST(p1 AS VARCHAR) || CAST(p2 AS VARCHAR) AS pair_key,
       COUNT(*) OVER (PARTITION BY CAST(p1 AS VARCHAR) || CAST(p2 AS VARCHAR)) > 1 AS key_collides
FROM pc
"""

_BOTH_SQL = _COUNTS_SQL + """, bd AS (
  SELECT p1 AS passenger_id, p2 AS companion_id, shared FROM pc
  UNION ALL SELECT p2, p1, shared FROM pc
)
"""

COMPANION_DEGREE_SQL = _BOTH_SQL + """
SELECT passenger_id, COUNT(*) AS companions, MAX(shared) AS max_shared FROM bd GROUP BY passenger_id
"""

TOP_COMPANIONS_SQL = _BOTH_SQL + """
SELECT passenger_id, rank, companion_id, shared AS shared_flights FROM (
  SELECT passenger_id, companion_id, shared,
         CAST(ROW_NUMBER() OVER (PARTITION BY passenger_id ORDER BY shared DESC, companion_id) AS INTEGER) AS rank
  FROM bd
) WHERE rank <= 3
"""

COMPANION_MILESTONES_SQL = _PAIRS_SQL + """
, dd AS (SELECT p1, p2, d, COUNT(*) AS n FROM pr WHERE d IS NOT NULL GROUP BY p1, p2, d)
, run AS (SELECT p1, p2, d, SUM(n) OVER (PARTITION BY p1, p2 ORDER BY d) AS by_then FROM dd)
SELECT p1 AS passengerId1, p2 AS passengerId2, MIN(d) AS milestone_date,
       CAST(arg_min(by_then, d) AS BIGINT) AS flights_by_then
FROM run WHERE by_then >= 3 GROUP BY p1, p2
"""

SIMILAR_TRAVELERS_SQL = _COUNTS_SQL + """
, sz AS (
  SELECT passenger_id, COUNT(DISTINCT flight_id) AS size FROM flight_legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL GROUP BY passenger_id
)
SELECT p1 AS passengerId1, p2 AS passengerId2, shared,
       CAST(shared AS DOUBLE) / CAST(a.size + b.size - shared AS DOUBLE) AS jaccard
FROM pc JOIN sz a ON a.passenger_id = pc.p1 JOIN sz b ON b.passenger_id = pc.p2
WHERE shared >= 2 AND CAST(shared AS DOUBLE) / CAST(a.size + b.size - shared AS DOUBLE) >= 0.5
"""
