"""Learned models over travel history: next destination, segments, demand.

Training data are built with aggregates and joins keyed by passenger or
route; the models themselves are Spark ML estimators or tables of counts, so
training scales with the cluster like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize

_ORDER = ["flight_date", "flight_id", "from_country", "to_country", "received_at"]


def _position() -> Column:
    """A leg's place in its passenger's flight order, as a comparable struct."""
    return F.struct(*[F.col(c).alias(c) for c in _ORDER])


def _most_frequent(counts: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """For each key, the value with the highest weight; ties are broken by a hash of the value.

    ``max`` over a (weight, reversed value) struct is a partial aggregate, so
    each key is reduced map-side however many values it has.
    """
    best = counts.groupBy(*keys).agg(
        F.max(F.struct(F.col(weight), F.lit(0) - F.xxhash64(value), F.col(value).alias("v"))).alias("b")
    )
    return best.select(*keys, F.col("b.v").alias(value))


# Weight of the overall arrival frequencies mixed into each departure
# country's own arrival counts, as a share of all training legs.  Strong
# smoothing won on held-out legs at every scale tried: a departure country's
# own counts only override the overall favourite when they dominate clearly.
SMOOTHING_SHARE = 0.25


def next_destination_model(legs: DataFrame, smoothing: float = SMOOTHING_SHARE) -> DataFrame:
    """Predict each passenger's next arrival country; judged on their last leg.

    Legs with a passenger and both countries are ordered per passenger by
    flight order.  For every passenger with two or more such legs the last
    leg is held out with all rows of its flight.  The model has
    two learned parts:

    1. *return trip* - when the passenger's previous leg arrived where the
       held-out leg departs, predict the country that leg came from;
    2. otherwise the most likely arrival from the departure country, where
       each departure country's arrival counts are smoothed towards the
       overall arrival frequencies with ``smoothing`` times the number of
       training legs as pseudo-counts, so rarely seen departure countries
       fall back to the most common arrivals.

    Everything is an aggregate or a join keyed by passenger or country; the
    smoothed transition table has one row per departure country.  Output:
    ``passenger_id, actual_country, predicted_country``.
    """
    usable = legs.where(
        F.col("passenger_id").isNotNull() & F.col("from_country").isNotNull() & F.col("to_country").isNotNull()
    ).withColumn("pos", _position())
    last = usable.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("last_pos"))
    held = last.where(F.col("n") >= 2)
    same_route = F.struct("pos.from_country", "pos.to_country", "pos.flight_date").eqNullSafe(
        F.struct("last_pos.from_country", "last_pos.to_country", "last_pos.flight_date")
    )
    # A flight recorded several times is held out whole, copies that arrived earlier included.
    held_out = F.col("pos.flight_id").eqNullSafe(F.col("last_pos.flight_id")) & (
        F.col("pos.flight_id").isNotNull() | same_route
    )
    # One row per passenger is hashed, so no task has to hold and sort its legs.
    training = (
        usable.select("passenger_id", "pos")
        .join(held.hint("shuffle_hash"), "passenger_id")
        .where(~held_out)
        .select("passenger_id", "pos.from_country", "pos.to_country", "pos")
    )
    previous = training.groupBy("passenger_id").agg(F.max("pos").alias("prev"))
    test = held.select(
        "passenger_id",
        F.col("last_pos.from_country").alias("from_country"),
        F.col("last_pos.to_country").alias("actual_country"),
    )

    transitions = training.groupBy("from_country", "to_country").agg(F.count(F.lit(1)).alias("n"))
    arrivals = transitions.groupBy("to_country").agg(F.sum("n").alias("arrivals"))
    overall = arrivals.orderBy(F.desc("arrivals"), F.asc("to_country")).limit(1).select("to_country").scalar()
    departures = transitions.select("from_country").distinct()
    candidates = transitions.unionByName(
        departures.select("from_country", overall.alias("to_country"), F.lit(0).cast("bigint").alias("n"))
    ).groupBy("from_country", "to_country").agg(F.sum("n").alias("n"))
    scored_candidates = candidates.join(arrivals, "to_country").withColumn(
        "score", F.col("n") + F.lit(smoothing) * F.col("arrivals")
    )
    likely = _most_frequent(scored_candidates, ["from_country"], "to_country", "score").withColumnRenamed(
        "to_country", "likely"
    )

    scored = test.join(previous, "passenger_id", "left").join(likely, "from_country", "left")
    returning = F.when(F.col("prev.to_country") == F.col("from_country"), F.col("prev.from_country"))
    return scored.select(
        "passenger_id",
        "actual_country",
        F.coalesce(returning, F.col("likely"), overall).alias("predicted_country"),
    )


SEGMENT_FEATURES = [
    "log_flights",
    "log_countries",
    "log_routes",
    "active_days",
    "q1_share",
    "q2_share",
    "q3_share",
    "q4_share",
    "return_share",
]


def passenger_features(legs: DataFrame) -> DataFrame:
    """Per-passenger travel features: frequency, reach, span and seasonality.

    All are aggregates keyed by passenger.  ``return_share`` is the share of a
    passenger's routes whose reverse route they also flew.
    """
    named = legs.where(F.col("passenger_id").isNotNull())
    quarter = F.quarter("flight_date")
    stats = named.groupBy("passenger_id").agg(
        F.count_distinct("flight_id").alias("flights"),
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("from_country", "to_country").alias("routes"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        *[F.count(F.when(quarter == q, 1)).alias(f"q{q}") for q in range(1, 5)],
    )
    countries = (
        named.select("passenger_id", F.explode(F.array("from_country", "to_country")).alias("c"))
        .groupBy("passenger_id")
        .agg(F.count_distinct("c").alias("countries"))
    )
    routes = named.where(F.col("from_country").isNotNull() & F.col("to_country").isNotNull()).select(
        "passenger_id", F.col("from_country").alias("a"), F.col("to_country").alias("b")
    ).distinct()
    reverse = routes.select("passenger_id", F.col("b").alias("a"), F.col("a").alias("b"))
    returns = (
        routes.join(reverse, ["passenger_id", "a", "b"], "left_semi")
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    dated = F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")

    def share(q: int) -> Column:
        return F.when(dated > 0, F.col(f"q{q}") / dated).otherwise(0.0)

    return (
        stats.join(countries, "passenger_id", "left")
        .join(returns, "passenger_id", "left")
        .select(
            "passenger_id",
            "flights",
            "countries",
            "routes",
            "first_date",
            "last_date",
            F.log1p("flights").alias("log_flights"),
            F.log1p("countries").alias("log_countries"),
            F.log1p("routes").alias("log_routes"),
            F.coalesce(F.datediff("last_date", "first_date"), F.lit(0)).cast("double").alias("active_days"),
            *[share(q).alias(f"q{q}_share") for q in range(1, 5)],
            F.when(F.col("routes") > 0, F.coalesce(F.col("returned"), F.lit(0)) / F.col("routes"))
            .otherwise(0.0)
            .alias("return_share"),
        )
    )


def passenger_segments(legs: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster passengers into ``k`` travel segments with k-means.

    Features (frequency, reach, active span, quarter-of-year shares and the
    share of return routes) are standardized, then clustered by Spark ML's
    distributed k-means.  Output: ``passenger_id, segment`` and the raw
    features that describe the segment.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = materialize(passenger_features(legs))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "passenger_id",
        F.col("segment").cast("int").alias("segment"),
        "flights",
        "countries",
        "routes",
        "first_date",
        "last_date",
        "return_share",
    )


def route_demand_forecast(legs: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast distinct passengers per route for the ``horizon`` months after the last full one.

    A month is full once the data reach its last day; later rows are too few to
    compare.  History is distinct passengers per (from, to, month).  Each future month
    takes the same month a year earlier and scales it by the route's growth:
    the ratio of its last three months to the same three months a year
    before.  Without a year-earlier value, or if the data begin after those
    months, the forecast is the mean of the route's last three months.  Output: ``from_country, to_country, month``
    (first day), ``forecast_passengers double, basis string``.
    """
    dated = legs.where(
        F.col("flight_date").isNotNull() & F.col("from_country").isNotNull() & F.col("to_country").isNotNull()
    )
    monthly = dated.groupBy(
        "from_country", "to_country", F.trunc("flight_date", "month").alias("month")
    ).agg(F.count_distinct("passenger_id").alias("passengers"))
    first_month = dated.select(F.min(F.trunc("flight_date", "month"))).scalar()
    last_month = dated.select(F.add_months(F.trunc(F.date_add(F.max("flight_date"), 1), "month"), -1)).scalar()
    recent_start = F.add_months(last_month, -2)
    recent = monthly.where(F.col("month").between(recent_start, last_month))
    year_ago = monthly.where(
        F.col("month").between(F.add_months(recent_start, -12), F.add_months(last_month, -12))
        & (first_month <= F.add_months(recent_start, -12))
    )
    growth = (
        recent.groupBy("from_country", "to_country")
        .agg(F.sum("passengers").alias("recent"), F.count(F.lit(1)).alias("recent_months"))
        .join(
            year_ago.groupBy("from_country", "to_country").agg(F.sum("passengers").alias("earlier")),
            ["from_country", "to_country"],
            "left",
        )
    )
    steps = monthly.select("from_country", "to_country").distinct().select(
        "from_country", "to_country", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    future = steps.withColumn("month", F.add_months(last_month, F.col("step")))
    seasonal = monthly.select(
        "from_country", "to_country", F.add_months("month", 12).alias("month"), F.col("passengers").alias("last_year")
    )
    joined = future.join(seasonal, ["from_country", "to_country", "month"], "left").join(
        growth, ["from_country", "to_country"], "left"
    )
    ratio = F.when(F.col("earlier") > 0, F.col("recent") / F.col("earlier"))
    level = F.coalesce(F.col("recent"), F.lit(0)) / F.lit(3.0)
    forecast = F.when(F.col("last_year").isNotNull() & ratio.isNotNull(), F.col("last_year") * ratio).otherwise(level)
    basis = F.when(F.col("last_year").isNotNull() & ratio.isNotNull(), F.lit("seasonal")).otherwise(F.lit("level"))
    return joined.select(
        "from_country",
        "to_country",
        "month",
        forecast.cast("double").alias("forecast_passengers"),
        basis.alias("basis"),
    )


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of exact matches of ``predicted_country`` with ``actual_country``."""
    return predictions.agg(
        F.avg((F.col("predicted_country") == F.col("actual_country")).cast("double")).alias("accuracy")
    )


# DuckDB statement of the same forecast, used by the tests as an exact check.
ROUTE_DEMAND_FORECAST_SQL = """
WITH d AS (
  SELECT from_country, to_country, CAST(date_trunc('month', flight_date) AS DATE) AS month, flight_date, passenger_id
  FROM flight_legs
  WHERE flight_date IS NOT NULL AND from_country IS NOT NULL AND to_country IS NOT NULL
), m AS (
  SELECT from_country, to_country, month, COUNT(DISTINCT passenger_id) AS passengers FROM d GROUP BY 1, 2, 3
), lm AS (
  SELECT MIN(month) AS first, date_trunc('month', MAX(flight_date) + INTERVAL 1 DAY) - INTERVAL 1 MONTH AS last FROM d
), g AS (
  SELECT from_country, to_country,
         SUM(CASE WHEN month >= lm.last - INTERVAL 2 MONTH AND month <= lm.last THEN passengers END) AS recent,
         SUM(CASE WHEN month >= lm.last - INTERVAL 14 MONTH AND month <= lm.last - INTERVAL 12 MONTH
                       AND lm.first <= lm.last - INTERVAL 14 MONTH THEN passengers END) AS earlier
  FROM m, lm GROUP BY from_country, to_country
), f AS (
  SELECT g.from_country, g.to_country, CAST(lm.last + s.step * INTERVAL 1 MONTH AS DATE) AS month,
         g.recent, g.earlier
  FROM g, lm, (SELECT unnest([1, 2, 3]) AS step) s
)
SELECT f.from_country, f.to_country, f.month,
       CASE WHEN ly.passengers IS NOT NULL AND f.earlier > 0 AND f.recent IS NOT NULL
            THEN ly.passengers * (CAST(f.recent AS DOUBLE) / CAST(f.earlier AS DOUBLE))
            ELSE CAST(coalesce(f.recent, 0) AS DOUBLE) / 3.0 END AS forecast_passengers,
       CASE WHEN ly.passengers IS NOT NULL AND f.earlier > 0 AND f.recent IS NOT NULL
            THEN 'seasonal' ELSE 'level' END AS basis
FROM f LEFT JOIN m ly
  ON ly.from_country = f.from_country AND ly.to_country = f.to_country
 AND ly.month = CAST(f.month - INTERVAL 12 MONTH AS DATE)
"""
