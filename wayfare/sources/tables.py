"""Readers for stored tables and landed CSV files, each with a fixed schema.

Nothing is inferred: every reader declares its schema, so a scan reads only
the columns a query uses and filters reach the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.schemas import LEGS, LEGS_CSV, PASSENGERS, PASSENGERS_CSV


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_legs(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet legs table with the fixed legs schema."""
    return spark.read.schema(LEGS).parquet(path)


def read_passengers(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet passenger table with the fixed passenger schema."""
    return spark.read.schema(PASSENGERS).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing line table (``file_name, line_no, line``)."""
    return spark.read.schema("file_name string, line_no bigint, line string").parquet(path)


def read_legs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the leg CSV files in a folder and below it: first lines skipped, columns bound by position.

    Spark's permissive mode turns malformed values into NULL.  A time after the
    date is ignored.  Output columns are ``passengerId, flightId, from, to, date``.
    """
    return spark.read.csv(
        path,
        schema=LEGS_CSV,
        header=True,
        mode="PERMISSIVE",
        enforceSchema=True,
        recursiveFileLookup=True,
    )


def read_passengers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read passenger CSV files: header skipped, names kept as written."""
    return spark.read.csv(
        path,
        schema=PASSENGERS_CSV,
        header=True,
        mode="PERMISSIVE",
        enforceSchema=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name; partition columns come back last."""
    return spark.table(name)
