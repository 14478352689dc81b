"""Report files, stored layouts and incremental loads."""

from __future__ import annotations

import csv
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_csv as ref
from tests.compare import spark_rows
from wayfare.operators.companions import pair_summary
from wayfare.plans import jobs


def _single_csv(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as handle:
        return list(csv.reader(handle))


def test_partitioned_table_round_trip_and_overwrite(spark, small):
    first = spark_rows(jobs.legs_partitioned_table(spark, small, "legs_by_passenger_test"))
    second = jobs.legs_partitioned_table(spark, small, "legs_by_passenger_test")
    assert second.columns[-1] == "passenger_id"
    assert spark_rows(second) == first == spark_rows(
        jobs.legs_of(spark, small).select(*second.columns)
    )


def test_sorted_export_is_sorted_in_file_order(spark, small):
    exported = jobs.legs_sorted_export(spark, small)
    files = sorted(exported.inputFiles())
    keys = []
    for path in files:
        part = spark.read.parquet(path).collect()
        keys.extend((r["flight_date"], r["flight_id"], r["passenger_id"], r["received_at"]) for r in part)

    def order(key):
        return tuple((v is not None, v if v is not None else 0) for v in key)

    assert keys == sorted(keys, key=order)


def test_incremental_append_loads_each_file_once(spark, odd):
    first = spark_rows(jobs.legs_incremental_append(spark, odd))
    again = spark_rows(jobs.legs_incremental_append(spark, odd))
    assert first == again
    lines = [tuple(r) for r in jobs.leg_lines_of(spark, odd).collect()]
    accepted = sum(1 for _, n, ok, _ in ref.leg_verdicts(lines) if ok and n != 1)
    assert sum(first.values()) == jobs.legs_of(spark, odd).count() + accepted


def test_passengers_upsert(spark, odd):
    got = spark_rows(jobs.passengers_upsert(spark, odd))
    lines = [tuple(r) for r in jobs.passenger_lines_of(spark, odd).collect()]
    ok = {(f, n) for f, n, accepted, _ in ref.passenger_verdicts(lines) if accepted and n != 1}
    newest = {}
    for f, n, pid, first, last in sorted(ref.read_passengers(lines)):
        if (f, n) in ok:
            newest[pid] = (pid, first, last)
    base = [tuple(r) for r in jobs.passengers_of(spark, odd).collect()]
    want = Counter(r for r in base if r[0] not in newest) + Counter(newest.values())
    assert got == want
    assert spark_rows(jobs.passengers_upsert(spark, odd)) == want


def test_csv_file_readers(spark, scratch):
    from wayfare.sources.tables import read_legs_csv, read_passengers_csv

    # Made-up landed files: a header with other names, a bad id, a bad date.
    os.makedirs(f"{scratch}/legs")
    with open(f"{scratch}/legs/a.csv", "w", encoding="utf-8") as handle:
        handle.write("a,b,c,d,e\n1,10,fr,uk,2017-01-05\nx,11,uk,fr,2017-02-01\n3,12,fr,,not-a-date\n")
    got = Counter(tuple(r) for r in read_legs_csv(spark, f"{scratch}/legs").collect())
    assert got == Counter([
        (1, 10, "fr", "uk", dt_date("2017-01-05")),
        (None, 11, "uk", "fr", dt_date("2017-02-01")),
        (3, 12, "fr", None, None),
    ])
    os.makedirs(f"{scratch}/names")
    with open(f"{scratch}/names/p.csv", "w", encoding="utf-8") as handle:
        handle.write('passengerId,firstName,lastName\n7," Ann ","O""Hare"\n8,Bo,\n')
    names = {r[0]: (r[1], r[2]) for r in read_passengers_csv(spark, f"{scratch}/names").collect()}
    assert names == {7: (" Ann ", 'O"Hare'), 8: ("Bo", None)}


def dt_date(text):
    import datetime

    return datetime.date.fromisoformat(text)


@pytest.fixture()
def landing_folder(spark, small, scratch):
    """The small tables with half of the landed files; the second function lands the rest."""
    import shutil

    for name in ("flight_legs", "passengers"):
        source = f"{small}/{name}.parquet"
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{scratch}/{name}.parquet")

    def land(every: bool) -> None:
        for name in ("leg_lines", "passenger_lines"):
            lines = spark.read.parquet(f"{small}/{name}.parquet")
            part = lines if every else lines.where(F.crc32("file_name") % 2 == 0)
            part.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    land(False)
    return scratch, lambda: land(True)


def test_files_that_land_later_are_added(spark, small, landing_folder):
    folder, land_rest = landing_folder
    early = spark_rows(jobs.legs_incremental_append(spark, folder))
    jobs.passengers_upsert(spark, folder).count()
    jobs.pair_summary_merge(spark, folder).count()
    land_rest()
    late = spark_rows(jobs.legs_incremental_append(spark, folder))
    # Rows of the first files keep the time they were loaded at.
    assert not early - late
    assert sum(late.values()) == jobs.legs_incremental_append(spark, small).count()
    assert spark_rows(jobs.passengers_upsert(spark, folder)) == spark_rows(jobs.passengers_upsert(spark, small))
    assert spark_rows(jobs.pair_summary_merge(spark, folder)) == spark_rows(jobs.pair_summary_merge(spark, small))


def test_report_refresh(spark, small, scratch):
    first = jobs.report_refresh(spark, small, scratch)
    assert first.columns == ["report", "rows", "added", "removed"]
    rows = {r["report"]: r for r in first.collect()}
    before = {r["report"]: r["rows"] for r in jobs.report_suite(spark, small).collect()}
    assert {name: r["rows"] - r["added"] + r["removed"] for name, r in rows.items()} == before
    assert rows["frequent_flyers"]["added"] > 0
    for name, row in rows.items():
        (file,) = [f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".csv")]
        assert spark.read.csv(f"{scratch}/{name}/{file}", header=True, escape='"').count() == row["rows"]
    assert spark_rows(jobs.report_refresh(spark, small, scratch)) == Counter(map(tuple, rows.values()))
