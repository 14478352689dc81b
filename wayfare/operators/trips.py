"""Trips: a passenger's legs from leaving home until the return.

Where a trip ends depends on where it began, so legs have to be followed in
order.  A passenger's legs are numbered and dealt into blocks of consecutive
legs.  A task follows one block at a time, so even a passenger with a large
share of all legs is spread over many.

What a block needs to know of those before it is the trip that is open when it
begins.  For passengers with several blocks, each block is first summed up by
what becomes of any trip that may be open: a home that its legs return to, or
none.  Going through these summaries in order gives each block its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.skew import number_rows
from wayfare.session import materialize

BLOCK_LEGS = 200_000

_STATE = "open boolean, home string, trips bigint"
_SUMMARY = f"passenger_id bigint, block bigint, fresh struct<{_STATE}>, other struct<{_STATE}>, homes map<string, struct<{_STATE}>>"


def _sum_up(legs: pa.Table) -> pa.Table:
    """What follows a block, for each trip that may be open when it begins.

    ``fresh`` holds if none is open, ``homes`` if one is open that began in the
    given country, ``other`` for all other homes (null: the trip stays open).
    ``trips`` counts the trips that begin in the block.
    """
    legs = legs.sort_by("leg_no")
    away, back, breaks = (legs.column(c).to_pylist() for c in ("from_country", "to_country", "breaks"))
    size = len(back)
    # From the last leg to the first: the state after the block if a trip begins with the leg.
    after = [(False, None, 0)] * (size + 1)
    returns: dict[str, int] = {}
    gap = size
    for i in range(size - 1, -1, -1):
        if back[i] is not None:
            returns[back[i]] = i
        end = returns.get(away[i], size) if away[i] is not None else size
        if end < size:
            opened, home, trips = after[end + 1]
        elif gap < size:
            opened, home, trips = after[gap]
        else:
            opened, home, trips = True, away[i], 0
        after[i] = (opened, home, trips + 1)
        if breaks[i]:
            # Trips do not reach beyond a break.
            returns, gap = {}, i
    states = [dict(zip(("open", "home", "trips"), s, strict=True)) for s in after]
    row = {
        "passenger_id": legs.column("passenger_id")[0].as_py(),
        "block": legs.column("block")[0].as_py(),
        "fresh": states[0],
        "other": states[gap] if gap < size else None,
        "homes": [(home, states[i + 1]) for home, i in returns.items()],
    }
    state = pa.struct([("open", pa.bool_()), ("home", pa.string()), ("trips", pa.int64())])
    types = [pa.int64(), pa.int64(), state, state, pa.map_(pa.string(), state)]
    return pa.table([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def _starts(blocks: pa.Table) -> pa.Table:
    """The trip that is open at the start of each of a passenger's blocks."""
    opened, home, trips = False, None, 0
    rows = []
    for row in blocks.sort_by("block").to_pylist():
        rows.append((row["passenger_id"], row["block"], opened, home, trips))
        state = row["fresh"] if not opened else dict(row["homes"]).get(home, row["other"])
        if state is not None:
            opened, home, trips = state["open"], state["home"], trips + state["trips"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64()]
    names = ["passenger_id", "block", "open", "home", "trips"]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the trip of each leg; the legs of a block come in order."""
    current, opened, home, trip = None, False, None, 0
    for batch in batches:
        trips, returned = [], []
        columns = ("passenger_id", "block", "from_country", "to_country", "breaks", "open", "home", "trips")
        for who, block, away, back, breaks, was_open, old_home, before in zip(
            *(batch.column(c).to_pylist() for c in columns), strict=True
        ):
            if (who, block) != current:
                current, opened, home, trip = (who, block), bool(was_open), old_home, before or 0
            if breaks or not opened:
                opened, home, trip = True, away, trip + 1
            returned.append(home is not None and back == home)
            opened = not returned[-1]
            trips.append(trip)
        kept = [batch.column(c) for c in ("passenger_id", "leg_no", "flight_date", "from_country", "to_country")]
        names = ["passenger_id", "leg_no", "flight_date", "from_country", "to_country", "trip_no", "returned"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(trips, pa.int32()), pa.array(returned, pa.bool_())], names)


def ordered_legs(legs: DataFrame, gap_days: int, block_legs: int = BLOCK_LEGS) -> DataFrame:
    """One leg per passenger and flight, numbered, with ``breaks`` where ``gap_days`` have passed since the last."""
    first = F.min(
        F.struct("flight_date", F.col("from_country").isNull(), "from_country", F.col("to_country").isNull(), "to_country")
    )
    known = legs.where("passenger_id is not null and flight_id is not null and flight_date is not null")
    single = materialize(known.groupBy("passenger_id", "flight_id").agg(first.alias("leg")).select(
        "passenger_id", "flight_id", "leg.flight_date", "leg.from_country", "leg.to_country"
    ))
    # A break depends on days only, of which even a busy passenger has few.
    days = single.select("passenger_id", "flight_date").distinct()
    last = F.lag("flight_date").over(Window.partitionBy("passenger_id").orderBy("flight_date"))
    late = days.withColumn("late", F.datediff("flight_date", last) > gap_days).where("late")
    opening = single.groupBy("passenger_id", "flight_date").agg(F.min("flight_id").alias("flight_id"))
    breaks = late.join(opening, ["passenger_id", "flight_date"]).select("passenger_id", "flight_id", F.lit(True).alias("b"))
    marked = single.join(breaks, ["passenger_id", "flight_id"], "left").withColumn("breaks", F.coalesce("b", F.lit(False)))
    # Numbering reads the legs several times.
    numbered = number_rows(materialize(marked.drop("b")), "passenger_id", [F.col("flight_date"), F.col("flight_id")], "leg_no")
    return numbered.withColumn("block", F.floor((F.col("leg_no") - 1) / block_legs))


def trip_segments(legs: DataFrame, gap_days: int = 14, block_legs: int = BLOCK_LEGS) -> DataFrame:
    """Each passenger's trips: from leaving home until the first leg that arrives there.

    A trip also ends when the next leg is more than ``gap_days`` days later.
    Rows without passenger, flight or date are left out; of several rows for
    one flight the first by date and route counts.  Returns ``passenger_id,
    trip_no, start_date, end_date, days, legs, countries`` (in the order
    visited, each once) and ``returned``.
    """
    ordered = materialize(ordered_legs(legs, gap_days, block_legs))
    busy = ordered.where("block > 0").select("passenger_id").distinct()
    blocks = ordered.join(busy, "passenger_id", "left_semi").groupBy("passenger_id", "block")
    starts = blocks.applyInArrow(_sum_up, _SUMMARY).groupBy("passenger_id").applyInArrow(
        _starts, f"passenger_id bigint, block bigint, {_STATE}"
    )
    placed = ordered.join(materialize(starts), ["passenger_id", "block"], "left")
    placed = placed.repartition("passenger_id", "block").sortWithinPartitions("passenger_id", "block", "leg_no")
    followed = placed.mapInArrow(
        _follow,
        "passenger_id bigint, leg_no int, flight_date date, from_country string, to_country string, "
        "trip_no int, returned boolean",
    )
    # Countries are thinned out before they are listed, so a trip of many legs stays a short row.
    visits = F.array(
        F.struct(F.col("from_country").alias("country"), (F.col("leg_no") * 2).alias("at"), F.lit(1).alias("leg")),
        F.struct(F.col("to_country").alias("country"), (F.col("leg_no") * 2 + 1).alias("at"), F.lit(0).alias("leg")),
    )
    visited = followed.select("passenger_id", "trip_no", "flight_date", "returned", F.inline(visits))
    per_country = visited.groupBy("passenger_id", "trip_no", "country").agg(
        F.min("at").alias("at"),
        F.sum("leg").alias("legs"),
        F.min("flight_date").alias("start_date"),
        F.max("flight_date").alias("end_date"),
        F.max("returned").alias("returned"),
    )
    listed = F.sort_array(F.collect_list(F.when(F.col("country").isNotNull(), F.struct("at", "country"))))
    return (
        per_country.groupBy("passenger_id", "trip_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("legs").alias("legs"),
            listed["country"].alias("countries"),
            F.max("returned").alias("returned"),
        )
        .select(
            "passenger_id",
            "trip_no",
            "start_date",
            "end_date",
            F.datediff("end_date", "start_date").alias("days"),
            "legs",
            "countries",
            "returned",
        )
    )
