"""Graph analytics over co-travel and routes, as iterated DataFrame joins.

Each iteration is a handful of joins and aggregates; its result is written
to the shared checkpoint folder before the next round, so the plan never
grows with the number of rounds and a lost executor costs one round at most.
Only small scalars (a row count deciding whether to go on) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.companions import pair_counts, passenger_flights
from wayfare.session import materialize


def _large_star(parents: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour."""
    both = parents.select(F.col("node").alias("u"), F.col("parent").alias("v")).unionByName(
        parents.select(F.col("parent").alias("u"), F.col("node").alias("v"))
    )
    # One row per node is hashed; sorting would hold all neighbours of a hub in one task.
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).hint("shuffle_hash")
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("node"), F.col("m").alias("parent"))
    )


def _small_star(parents: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = parents.groupBy("node").agg(F.min("parent").alias("m"))
    spokes = parents.join(smallest.hint("shuffle_hash"), "node").select(F.col("parent").alias("node"), F.col("m").alias("parent"))
    centres = smallest.select("node", F.col("m").alias("parent"))
    return spokes.unionByName(centres).where(F.col("node") != F.col("parent")).distinct()


def _unsettled(parents: DataFrame) -> DataFrame:
    """Nodes with several parents, or with a parent and a child."""
    ends = parents.select(F.col("node").alias("id"), F.lit(1).alias("parents"), F.lit(0).alias("children")).unionByName(
        parents.select(F.col("parent").alias("id"), F.lit(0).alias("parents"), F.lit(1).alias("children"))
    )
    counts = ends.groupBy("id").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    return counts.where(F.col("parents") + F.col("children") > 1).where("parents > 0")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``a, b``.  Uses the alternating large-star and
    small-star rounds of Kiveris et al. (2014), which converge in a
    logarithmic number of rounds; each round works on the edge list only,
    with no per-component gathering.  The graph has converged when every
    node has one parent and no parent has a parent itself.
    Output: ``node, component``.
    """
    parents = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    while _unsettled(parents).limit(1).count():
        parents = materialize(_small_star(_large_star(parents)))
    roots = parents.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return parents.select("node", F.col("parent").alias("component")).unionByName(roots)


def travel_groups(legs: DataFrame, at_least: int = 3) -> DataFrame:
    """Travel groups: connected sets of passengers linked by ``at_least`` shared flights.

    Output: ``passenger_id, group_id`` (the smallest id of the group) and
    ``size`` (passengers in the group), one row per linked passenger.
    """
    links = pair_counts(legs).where(F.col("shared") >= at_least).select(
        F.col("p1").alias("a"), F.col("p2").alias("b")
    )
    members = connected_components(links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("passenger_id"), F.col("component").alias("group_id"), "size"
    )


def companion_hops(legs: DataFrame, source: int) -> DataFrame:
    """Fewest co-travel steps from ``source`` to every reachable passenger.

    A breadth-first search over the passenger-flight graph: each round takes
    the flights of the newest passengers, then everyone aboard those flights
    who has not been reached yet.  Each flight and each passenger is expanded
    once, so the search never forms the pairs of a full flight.  Output:
    ``passenger_id, hops int``; empty when ``source`` has no flight.
    """
    aboard = materialize(passenger_flights(legs).select("passenger_id", "flight_id"))
    reached = materialize(
        aboard.where(F.col("passenger_id") == F.lit(source))
        .select("passenger_id")
        .distinct()
        .withColumn("hops", F.lit(0))
    )
    frontier = reached.select("passenger_id")
    used_flights = materialize(aboard.limit(0).select("flight_id"))
    hop = 0
    while True:
        flights = (
            aboard.join(frontier, "passenger_id", "left_semi")
            .select("flight_id")
            .distinct()
            .join(used_flights, "flight_id", "left_anti")
        )
        flights = materialize(flights)
        found = (
            aboard.join(flights, "flight_id", "left_semi")
            .select("passenger_id")
            .distinct()
            .join(reached, "passenger_id", "left_anti")
        )
        found = materialize(found)
        if found.limit(1).count() == 0:
            break
        hop += 1
        reached = materialize(reached.unionByName(found.withColumn("hops", F.lit(hop))))
        used_flights = materialize(used_flights.unionByName(flights))
        frontier = found
    return reached


def most_travelled_passenger(legs: DataFrame) -> int | None:
    """The named passenger (id other than 0) with most distinct flights; ties by id."""
    top = (
        passenger_flights(legs)
        .where(F.col("passenger_id") != 0)
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.desc("flights"), F.asc("passenger_id"))
        .limit(1)
        .collect()
    )
    return top[0]["passenger_id"] if top else None


def route_reachability(legs: DataFrame, origin: str = "uk") -> DataFrame:
    """Fewest flights from ``origin`` to every country reachable over the routes flown.

    Routes are the distinct (from, to) pairs with both ends present, compared
    exactly as text.  ``origin`` is included with 0 when it appears in the
    legs at all.  Output: ``country, legs int``.
    """
    routes = materialize(
        legs.where(F.col("from_country").isNotNull() & F.col("to_country").isNotNull())
        .select(F.col("from_country").alias("src"), F.col("to_country").alias("dst"))
        .distinct()
    )
    present = legs.where((F.col("from_country") == origin) | (F.col("to_country") == origin)).limit(1).count()
    spark = legs.sparkSession
    if present == 0:
        return spark.createDataFrame([], "country string, legs int")
    reached = materialize(spark.createDataFrame([(origin, 0)], "country string, legs int"))
    frontier = reached.select("country")
    step = 0
    while True:
        nxt = (
            routes.join(frontier.select(F.col("country").alias("src")), "src", "left_semi")
            .select(F.col("dst").alias("country"))
            .distinct()
            .join(reached, "country", "left_anti")
        )
        nxt = materialize(nxt)
        if nxt.limit(1).count() == 0:
            break
        step += 1
        reached = materialize(reached.unionByName(nxt.withColumn("legs", F.lit(step))))
        frontier = nxt
    return reached


ROUTE_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT from_country AS s, to_country AS d FROM flight_legs
  WHERE from_country IS NOT NULL AND to_country IS NOT NULL
), n AS (
  SELECT COUNT(*) AS k FROM (SELECT s FROM e UNION SELECT d FROM e)
), r(country, legs) AS (
  SELECT 'uk', 0 WHERE EXISTS (SELECT 1 FROM flight_legs WHERE from_country = 'uk' OR to_country = 'uk')
  UNION
  SELECT e.d, r.legs + 1 FROM r JOIN e ON e.s = r.country, n WHERE r.legs < n.k
)
SELECT country, CAST(MIN(legs) AS INTEGER) AS legs FROM r GROUP BY country
"""
