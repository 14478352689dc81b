"""A third of all rows on one passenger and one flight: split paths give exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wayfare.operators import companions, graphs, models
from wayfare.plans import jobs


@pytest.fixture(scope="module")
def skewed(spark, small, tmp_path_factory):
    """The small tables with every third leg moved onto passenger 0 and flight 0 (made up for the test)."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    legs = jobs.legs_of(spark, small)
    hot = F.pmod(F.xxhash64("passenger_id", "flight_id", "received_at"), F.lit(3)) == 0
    moved = legs.select(
        F.when(hot, F.lit(0)).otherwise(F.col("passenger_id")).cast("bigint").alias("passenger_id"),
        F.when(hot, F.lit(0)).otherwise(F.col("flight_id")).cast("bigint").alias("flight_id"),
        "from_country", "to_country", "flight_date", "received_at",
    )
    moved.write.parquet(f"{folder}/flight_legs.parquet")
    jobs.passengers_of(spark, small).write.parquet(f"{folder}/passengers.parquet")
    return folder


def test_hot_flight_pairs_split_into_blocks(spark, skewed):
    legs = jobs.legs_of(spark, skewed)
    aboard = companions.passenger_flights(legs).select("passenger_id", "flight_id", "first_date", "last_date")
    rows = companions.pairs_of(aboard, block=64)
    assert_same(rows.select("p1", "p2", "flightId", "date"), companions.SHARED_FLIGHTS_SQL, skewed)
    assert_same(companions.summarize_pairs(rows), companions.PAIR_SUMMARY_SQL, skewed)


def test_pairs_are_grouped_where_their_lists_arrive(spark, skewed):
    """No pair-flight row is shuffled, and the hot passenger stands in the lists of others."""
    legs = jobs.legs_of(spark, skewed)
    summary = companions.pair_summary(legs)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "p1#" in line and "p2#" in line]
    assert_same(summary, companions.PAIR_SUMMARY_SQL, skewed)
    aboard = companions.passenger_flights(legs).select("passenger_id", "flight_id", "first_date", "last_date")
    rows = companions.gathered_pairs(aboard, block=64)
    assert rows.where("p1 = 0").isEmpty() and not rows.where("p2 = 0").isEmpty()
    assert_same(companions.summarize_pairs(rows), companions.PAIR_SUMMARY_SQL, skewed)


def test_a_passengers_companions_are_counted_in_one_place(spark, skewed, monkeypatch):
    monkeypatch.setattr(companions, "HEAVY_ONE_IN", 20)
    legs = jobs.legs_of(spark, skewed)
    counts = companions.companion_counts(legs).withColumn("part", F.spark_partition_id())
    parts = counts.groupBy("passenger_id").agg(F.count_distinct("part").alias("parts"))
    assert [row[0] for row in parts.where("parts > 1").collect()] == [0]
    assert_same(companions.companion_degree(legs), companions.COMPANION_DEGREE_SQL, skewed)
    assert_same(companions.top_companions(legs), companions.TOP_COMPANIONS_SQL, skewed)


def test_pairs_keep_ids_of_any_size_and_dates_that_differ(spark):
    ids = [-(1 << 63), -(1 << 32), -1, 0, (1 << 31) - 1, 1 << 31, (1 << 32) + 5, (1 << 63) - 1]
    days = [None, "2017-05-02", "2017-05-01"]
    rows = [(who, flight, days[(n + flight) % 3] if flight else None) for n, who in enumerate(ids) for flight in range(3)]
    aboard = spark.createDataFrame(rows, "passenger_id long, flight_id long, day string").select(
        "passenger_id", "flight_id", F.to_date("day").alias("first_date"), F.to_date("day").alias("last_date")
    )
    found = companions.in_id_order(companions.gathered_pairs(aboard)).select("p1", "p2", "flightId", "date", "last")
    expected = companions.pairs_of(aboard).select("p1", "p2", "flightId", "date", "last")
    assert found.count() == 3 * 28
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_destinations_are_learnt_without_sorting_legs_to_join_them(spark, skewed, large_tables):
    assert "ShuffledHashJoin [passenger_id" in _plan(models.next_destination_model(jobs.legs_of(spark, skewed)))


def test_neighbours_of_a_hub_are_not_sorted(spark, large_tables):
    parents = spark.createDataFrame([(n, 0) for n in range(1, 50)], "node long, parent long")
    for rounds in (graphs._large_star, graphs._small_star):
        assert "SortMergeJoin" not in _plan(rounds(parents))
