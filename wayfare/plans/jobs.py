"""Ready-to-run jobs over a folder of Parquet tables, with default parameters.

Each job takes a session and a folder holding ``flight_legs.parquet``,
``passengers.parquet``, ``leg_lines.parquet`` and ``passenger_lines.parquet``
and returns the analytic's DataFrame.  Jobs that must write (reports, tables)
write under the shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import companions, graphs, groups, itineraries, journeys, models, quality, sketches, traffic, trips
from wayfare.plans import ingest, reports, tables
from wayfare.schemas import LEGS_CSV_TO_TABLE, LEGS_RECORD, PASSENGERS_CSV_TO_TABLE, conform
from wayfare.session import RECOMMENDED_CONF, durable_root, work_folder
from wayfare.sources import landing, sinks
from wayfare.sources.tables import read_legs, read_lines, read_passengers, read_table, table_path


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def legs_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_legs(spark, table_path(folder, "flight_legs"))


def passengers_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_passengers(spark, table_path(folder, "passengers"))


def leg_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "leg_lines"))


def passenger_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "passenger_lines"))


# --- the four reports -------------------------------------------------------


def _report_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where a report over ``folder`` goes if the caller names no folder; a rerun replaces it."""
    return f"{durable_root(spark)}/reports/{hashlib.sha256(folder.encode()).hexdigest()[:16]}/{name}"


def flights_per_month(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _report_folder(spark, folder, "flights_per_month")
    return reports.report_flights_per_month(legs_of(spark, folder), out)[0]


def frequent_flyers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _report_folder(spark, folder, "frequent_flyers")
    return reports.report_frequent_flyers(legs_of(spark, folder), passengers_of(spark, folder), out)[0]


def longest_run_avoiding(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _report_folder(spark, folder, "longest_run_avoiding")
    return reports.report_longest_run_avoiding(legs_of(spark, folder), out)[0]


def flown_together(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _report_folder(spark, folder, "flown_together")
    return reports.report_flown_together(legs_of(spark, folder), out)[0]


def report_suite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _report_folder(spark, folder, "report_suite")
    return reports.report_suite(spark, table_path(folder, "flight_legs"), table_path(folder, "passengers"), out)


# --- traffic ------------------------------------------------------------------


def flights_per_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.flights_per_year_month(legs_of(spark, folder))


def frequent_flyers_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.frequent_flyers_top_n(legs_of(spark, folder), passengers_of(spark, folder))


def legs_with_names(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.legs_with_names(legs_of(spark, folder), passengers_of(spark, folder))


def flight_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.flight_manifest(legs_of(spark, folder), passengers_of(spark, folder))


def monthly_active_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.monthly_active_passengers(legs_of(spark, folder))


def route_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.route_flight_counts(legs_of(spark, folder))


def country_departures_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.country_departures_per_month(legs_of(spark, folder))


def country_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.country_visitors(legs_of(spark, folder))


def flight_loads(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.flight_loads(legs_of(spark, folder))


def largest_flights_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.largest_flights_top_k(legs_of(spark, folder))


# --- itineraries --------------------------------------------------------------


def origin_history(spark: SparkSession, folder: str) -> DataFrame:
    return itineraries.origin_history(legs_of(spark, folder))


def itinerary_runs_all_visits(spark: SparkSession, folder: str) -> DataFrame:
    return itineraries.itinerary_runs_all_visits(legs_of(spark, folder))


def leg_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return itineraries.leg_sequence(legs_of(spark, folder))


def itinerary_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return itineraries.itinerary_breaks(legs_of(spark, folder))


def passenger_profile(spark: SparkSession, folder: str) -> DataFrame:
    return itineraries.passenger_profile(legs_of(spark, folder))


# --- tables -----------------------------------------------------------------


def legs_partitioned_table(spark: SparkSession, folder: str, name: str = "legs_by_passenger") -> DataFrame:
    """Write the legs as a catalog table partitioned by passenger; read it back.

    Listing one directory per passenger runs as a Spark job; it is given a
    few hundred tasks that each list many directories.
    """
    before = spark.conf.get(LISTING_PARALLELISM)
    spark.conf.set(LISTING_PARALLELISM, RECOMMENDED_CONF[LISTING_PARALLELISM])
    try:
        sinks.write_partitioned_table(
            legs_of(spark, folder), name, "passenger_id", path=work_folder(spark, f"tables/{name}")
        )
        return read_table(spark, name)
    finally:
        spark.conf.set(LISTING_PARALLELISM, before)


def origin_runs(spark: SparkSession, folder: str, name: str = "legs_by_passenger") -> DataFrame:
    """Store legs partitioned by passenger, then split departure histories from the table."""
    stored = legs_partitioned_table(spark, folder, name)
    return itineraries.origin_runs(stored)


def legs_table_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the legs partitioned by ``yyyy-MM`` of the flight day and read them back."""
    path = work_folder(spark, "tables/legs_by_month")
    return tables.write_legs_by_month(spark, legs_of(spark, folder), path)


def legs_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the legs as files that, read in name order, are sorted by flight day."""
    path = work_folder(spark, "exports/legs_sorted")
    return tables.export_sorted_legs(spark, legs_of(spark, folder), path)


def legs_schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The legs checked against the leg record type by name and returned in its exact shape."""
    return conform(spark.read.parquet(f"{folder}/flight_legs.parquet"), LEGS_RECORD)


# --- companions ----------------------------------------------------------------


def passenger_flights(spark: SparkSession, folder: str) -> DataFrame:
    return companions.passenger_flights(legs_of(spark, folder))


def shared_flights(spark: SparkSession, folder: str) -> DataFrame:
    return companions.shared_flights(legs_of(spark, folder))


def pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    return companions.pair_summary(legs_of(spark, folder))


def pairs_on_flight(spark: SparkSession, folder: str) -> DataFrame:
    return companions.pairs_on_flight(legs_of(spark, folder))


def pair_keys(spark: SparkSession, folder: str) -> DataFrame:
    return companions.pair_keys(legs_of(spark, folder))


def companion_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return companions.companion_milestones(legs_of(spark, folder))


def companion_degree(spark: SparkSession, folder: str) -> DataFrame:
    return companions.companion_degree(legs_of(spark, folder))


def top_companions(spark: SparkSession, folder: str) -> DataFrame:
    return companions.top_companions(legs_of(spark, folder))


def frequent_companions(spark: SparkSession, folder: str) -> DataFrame:
    return companions.frequent_companions(legs_of(spark, folder))


def flown_together_window_only(spark: SparkSession, folder: str) -> DataFrame:
    return companions.flown_together_window_only(legs_of(spark, folder))


def similar_travelers(spark: SparkSession, folder: str) -> DataFrame:
    return companions.similar_travelers(legs_of(spark, folder))


def groups_flown_together(spark: SparkSession, folder: str) -> DataFrame:
    return groups.groups_flown_together(legs_of(spark, folder))


def companion_churn(spark: SparkSession, folder: str) -> DataFrame:
    return companions.companion_churn(legs_of(spark, folder))


# --- journeys -----------------------------------------------------------------


def legs_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean legs as a table, and apart from it the rows without passenger or flight.

    A rerun replaces what readers of both tables see.
    """
    legs = legs_of(spark, folder)
    root = _stable_folder(spark, "tables/legs_clean", *_files(folder, "flight_legs"))
    nameless = legs.where(F.col("passenger_id").isNull() | F.col("flight_id").isNull())
    ingest.write_version(spark, nameless, f"{root}/quarantine")
    return ingest.write_version(spark, journeys.clean_legs(legs), f"{root}/legs")


def nights_in_country(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.nights_in_country(legs_of(spark, folder))


def report_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.report_completeness(legs_of(spark, folder))


def trip_segments(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_segments(legs_of(spark, folder))


def flyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.flyer_retention(legs_of(spark, folder))


def contact_tracing(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.contact_tracing(legs_of(spark, folder))


# --- quality ------------------------------------------------------------------


def legs_between_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.legs_between_dates(legs_of(spark, folder))


def duplicate_legs_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_legs_report(legs_of(spark, folder))


def flight_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flight_conflicts_report(legs_of(spark, folder))


def passenger_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.passenger_name_conflicts(passengers_of(spark, folder))


def unnamed_flyers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unnamed_flyers(legs_of(spark, folder), passengers_of(spark, folder))


# --- landed files -------------------------------------------------------------


def legs_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Landed leg lines parsed permissively with the legs CSV layout."""
    return landing.read_leg_lines(leg_lines_of(spark, folder))


def passengers_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Landed passenger lines parsed permissively with the passenger CSV layout."""
    return landing.read_passenger_lines(passenger_lines_of(spark, folder))


def legs_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed leg line; store accepted lines as legs and rejected ones with a reason."""
    verdicts = landing.leg_line_verdicts(leg_lines_of(spark, folder))
    out = work_folder(spark, "landing/legs")
    return ingest.quarantine(verdicts, f"{out}/accepted", f"{out}/quarantine", LEGS_CSV_TO_TABLE)


def passengers_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed passenger line; store accepted lines and rejected ones with a reason."""
    verdicts = landing.passenger_line_verdicts(passenger_lines_of(spark, folder))
    out = work_folder(spark, "landing/passengers")
    return ingest.quarantine(verdicts, f"{out}/accepted", f"{out}/quarantine", PASSENGERS_CSV_TO_TABLE)


def landing_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, empty lines, header, accepted and rejected lines, identical copies."""
    return landing.landing_audit(leg_lines_of(spark, folder), passenger_lines_of(spark, folder))


# --- graphs -------------------------------------------------------------------


def travel_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.travel_groups(legs_of(spark, folder))


def companion_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Hops from the most travelled named passenger (most flights, then lowest id)."""
    legs = legs_of(spark, folder)
    source = graphs.most_travelled_passenger(legs)
    if source is None:
        return spark.createDataFrame([], "passenger_id bigint, hops int")
    return graphs.companion_hops(legs, source)


def route_reachability(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.route_reachability(legs_of(spark, folder))


# --- estimates ----------------------------------------------------------------


def approx_flights_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_flights_per_month(legs_of(spark, folder))


def approx_passengers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_passengers_per_country(legs_of(spark, folder))


def flights_per_passenger_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.flights_per_passenger_quantiles(legs_of(spark, folder))


def heavy_hitter_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_passengers(legs_of(spark, folder))


def legs_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.legs_sample(legs_of(spark, folder))


def approx_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_pair_count(legs_of(spark, folder))


def similar_travelers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.similar_travelers_approx(legs_of(spark, folder))


# --- models -------------------------------------------------------------------


def next_destination_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.next_destination_model(legs_of(spark, folder))


def passenger_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.passenger_segments(legs_of(spark, folder))


def route_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.route_demand_forecast(legs_of(spark, folder))


# --- loads --------------------------------------------------------------------


def _stable_folder(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder that is the same for every application that runs a job over the same files.

    Files are told apart by path, length and time of change.  Tables that landed
    files are loaded into are named for the table they started as, so files that
    land later are added to them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(inputs))
    key = files.agg(F.hex(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string"))).first()
    return f"{durable_root(spark)}/{name}/{hashlib.sha256(str(key[0]).encode()).hexdigest()[:16]}"


def _files(folder: str, *tables: str) -> list[str]:
    return [f"{folder}/{table}.parquet" for table in tables]


def legs_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed leg files into a legs table that starts as ``flight_legs``."""
    root = _stable_folder(spark, "tables/legs_loaded", *_files(folder, "flight_legs"))
    return ingest.append_landed_legs(
        spark,
        legs_of(spark, folder),
        leg_lines_of(spark, folder),
        f"{root}/legs",
        f"{root}/quarantine",
        f"{root}/loaded_files",
    )


def passengers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed passenger files into a passenger table that starts as ``passengers``."""
    root = _stable_folder(spark, "tables/passengers_merged", *_files(folder, "passengers"))
    return ingest.upsert_passengers(spark, passengers_of(spark, folder), passenger_lines_of(spark, folder), root)


def pair_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the pair summary of ``flight_legs`` up to date with the landed leg files."""
    root = _stable_folder(spark, "tables/pair_summary", *_files(folder, "flight_legs"))
    return ingest.merge_landed_pairs(spark, legs_of(spark, folder), leg_lines_of(spark, folder), root)


def report_refresh(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    avoid: str = "uk",
    at_least: int = 3,
    start: str = "2017-10-01",
    end: str = "2017-10-31",
) -> DataFrame:
    """Load all newly landed files, rewrite the four reports in ``out`` and tell what changed in each.

    The stored tables are those of :func:`legs_incremental_append` and
    :func:`passengers_upsert`; rejected lines are kept beside them with their reason.
    """
    return reports.refresh(
        (legs_of(spark, folder), passengers_of(spark, folder)),
        (legs_incremental_append(spark, folder), passengers_upsert(spark, folder)),
        out or _report_folder(spark, folder, "report_refresh"),
        avoid,
        at_least,
        start,
        end,
    )


def return_trips(spark: SparkSession, folder: str) -> DataFrame:
    return itineraries.return_trips(legs_of(spark, folder))
