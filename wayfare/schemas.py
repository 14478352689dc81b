"""Record types of the travel data and a strict by-name conformance check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One passenger on one flight: the record type every analytic consumes.
LEGS_RECORD = StructType(
    [
        StructField("passenger_id", LongType(), True),
        StructField("flight_id", LongType(), True),
        StructField("from_country", StringType(), True),
        StructField("to_country", StringType(), True),
        StructField("flight_date", DateType(), True),
    ]
)

# The stored legs table: the record plus the time the row reached the store.
LEGS = StructType(LEGS_RECORD.fields + [StructField("received_at", TimestampType(), True)])

PASSENGERS = StructType(
    [
        StructField("passenger_id", LongType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
    ]
)

# Column layout of landed leg and passenger CSV files, bound by position.
LEGS_CSV = StructType(
    [
        StructField("passengerId", LongType(), True),
        StructField("flightId", LongType(), True),
        StructField("from", StringType(), True),
        StructField("to", StringType(), True),
        StructField("date", DateType(), True),
    ]
)

PASSENGERS_CSV = StructType(
    [
        StructField("passengerId", LongType(), True),
        StructField("firstName", StringType(), True),
        StructField("lastName", StringType(), True),
    ]
)

# Header lines that landed files carry, exactly as written.
LEGS_CSV_HEADER = "passengerId,flightId,from,to,date"
PASSENGERS_CSV_HEADER = "passengerId,firstName,lastName"

# Rename maps from landed CSV names to stored table names.
LEGS_CSV_TO_TABLE = {
    "passengerId": "passenger_id",
    "flightId": "flight_id",
    "from": "from_country",
    "to": "to_country",
    "date": "flight_date",
}

PASSENGERS_CSV_TO_TABLE = {
    "passengerId": "passenger_id",
    "firstName": "first_name",
    "lastName": "last_name",
}


class SchemaMismatch(ValueError):
    """A table lacks a column its record type requires."""


def conform(df: DataFrame, schema: StructType = LEGS_RECORD) -> DataFrame:
    """Return ``df`` in exactly the shape of ``schema``.

    Columns are matched by name, case-sensitively, whatever the session's
    case-sensitivity setting.  A missing column raises :class:`SchemaMismatch`
    naming it; extra columns are dropped; values are cast to the declared type.
    Columns are addressed by position after a rename, so two names that differ
    only in case never resolve to the wrong one.
    """
    names = df.columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise SchemaMismatch(f"missing column(s): {', '.join(missing)}")
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(
        [F.col(f"_c{names.index(f.name)}").cast(f.dataType).alias(f.name) for f in schema.fields]
    )
