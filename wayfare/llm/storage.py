"""Intermediate tables of long text jobs, kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wayfare.session import SHUFFLE_CLEANUP, work_folder


def _write(df: DataFrame, name: str) -> str:
    spark = df.sparkSession
    folder, before = work_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Later steps read only the columns they need, a lost executor costs no
    recomputation, and the shuffle files behind the rows go before the next step.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`stored`, for large tables that nothing reads after the ``with`` block; it removes them."""
    spark = df.sparkSession
    folder = _write(df, name)
    yield spark.read.schema(df.schema).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
