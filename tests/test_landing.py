"""Landed-line parsing, validation and audit against a plain character-by-character reading."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from tests import plain_csv as ref
from tests.compare import spark_rows
from wayfare.plans import jobs

FOLDERS = ["small", "odd"]

# Made-up landed lines covering the grammar's corners.
MADE_UP_LEG_LINES = [
    ("f1.csv", 1, "passengerId,flightId,from,to,date"),
    ("f1.csv", 2, "1,10,fr,uk,2017-01-05"),
    ("f1.csv", 3, "x,11,uk,fr,2017-02-01"),
    ("f1.csv", 4, "3,12,fr,,not-a-date"),
    ("f1.csv", 5, '4,13,"f,r",UK,2017-02-30\r'),
    ("f1.csv", 6, ""),
    ("f1.csv", 7, "\r"),
    ("f1.csv", 8, "5,9223372036854775808,fr,de,2017-03-01"),
    ("f1.csv", 9, "-6,1e5,fr,de,2017-3-1"),
    ("f1.csv", 10, ' 7,14,"a""b"c,de,2017-03-01,extra'),
    ("f1.csv", 11, '8,15,"open, to the end'),
    ("f1.csv", 12, "passengerId,flightId,from,to,date"),
    ("f2.csv", 1, "9,16,fr,de,2017-04-01"),
    ("f2.csv", 2, ',,,,'),
    ("f2.csv", 3, '10,17,"",de,2017-04-02'),
]


def _lines(folder, name):
    return duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{folder}/{name}.parquet')"
    ).fetchall()


def _frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_quarantine_jobs_return_verdicts(spark, small):
    got = spark_rows(jobs.legs_csv_quarantine(spark, small))
    assert got == Counter(ref.leg_verdicts(_lines(small, "leg_lines")))


@pytest.mark.parametrize("which", FOLDERS)
def test_landing_audit(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = []
    for kind, name, verdicts, header in [
        ("legs", "leg_lines", ref.leg_verdicts, ref.LEGS_HEADER),
        ("passengers", "passenger_lines", ref.passenger_verdicts, ref.PASSENGERS_HEADER),
    ]:
        lines = _lines(folder, name)
        files = defaultdict(list)
        for row in lines:
            files[row[0]].append(row)
        outcome = defaultdict(lambda: [0, 0])
        for file_name, line_no, ok, _ in verdicts(lines):
            if line_no != 1:
                outcome[file_name][0 if ok else 1] += 1
        content = {f: tuple(sorted((n, text) for _, n, text in rows)) for f, rows in files.items()}
        same = Counter(content.values())
        for f, rows in files.items():
            first = [ref.clean(text) for _, n, text in rows if n == 1]
            expected.append(
                (
                    f,
                    kind,
                    len(rows),
                    sum(1 for _, _, text in rows if ref.clean(text) == ""),
                    bool(first) and first[0] == header,
                    outcome[f][0],
                    outcome[f][1],
                    same[content[f]] - 1,
                )
            )
    assert spark_rows(jobs.landing_load_audit(spark, folder)) == Counter(expected)
