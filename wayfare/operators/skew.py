"""Finding and splitting hot keys.

Travel data is skewed by nature: a placeholder passenger holds a large share
of all legs, one month or one flight can dominate a load.  A shuffle on such a
key sends all its rows to one task.  The helpers here find the hot keys with
an ordinary partial aggregate and give their rows a salt, so that a
repartition or a join spreads each hot key over several tasks.

Every key with more rows than one task should take is split, however much data
there is.  Whether the hot-key table is broadcast is left to Spark, which knows
its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import materialize

SALT = "_salt"
WAYS = "_ways"


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Keys holding at least ``rows_per_task`` rows.

    Output: the key columns and ``_ways``, the number of tasks the key's rows
    should be spread over (``ceil(rows / rows_per_task)``).
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= rows_per_task).select(
        *keys, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias(WAYS)
    )


def _attach_ways(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Left-join the hot-key table, matching NULL keys to NULL keys."""
    renamed = hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], WAYS)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(F.col(f"_hot_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_hot_{k}" for k in keys]).withColumn(WAYS, F.coalesce(F.col(WAYS), F.lit(1)))


def salt_rows(df: DataFrame, keys: list[str], hot: DataFrame, by: Column | None = None) -> DataFrame:
    """Add ``_salt``: 0 for ordinary keys, ``0.._ways-1`` for rows of hot keys.

    By default rows are dealt out by position, so even a hot group of exact
    copies is split; pass ``by`` to salt by a column's hash instead (rows with
    equal ``by`` then share a salt).
    """
    spread_by = F.xxhash64(by) if by is not None else F.xxhash64(F.monotonically_increasing_id())
    with_ways = _attach_ways(df, keys, hot)
    return with_ways.withColumn(SALT, F.pmod(spread_by, F.col(WAYS)).cast("int"))


def spread_repartition(df: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Hash-partition by ``keys`` with hot keys split over several partitions.

    Used before writing a table partitioned by ``keys``: an ordinary key lands
    in one task (one file per directory) while a hot key is written by
    ``ceil(rows / rows_per_task)`` tasks in parallel.
    """
    hot = hot_keys(df, keys, rows_per_task)
    salted = salt_rows(df, keys, hot)
    return salted.repartition(*[F.col(k) for k in keys], F.col(SALT)).drop(SALT, WAYS)


def number_rows(
    df: DataFrame,
    key: str,
    order: list[Column],
    out: str = "row_no",
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Number the rows of each ``key`` from 1 in ``order``, splitting hot keys.

    Ordinary keys are numbered with a window partitioned by ``key``.  A hot
    key would put all its rows in one window task, so hot keys take another
    path: their rows are
    range-partitioned on ``(key, order)``, which spreads one key over many
    tasks in order; each task sorts its slice and gives it consecutive ids;
    a per-(task, key) summary - at most one row per task plus one per hot
    key, so it is broadcast - turns those ids into numbers that continue
    across tasks.  NULL keys form one group.  Ties in ``order`` get
    consecutive numbers in either order.
    """
    window = Window.partitionBy(key).orderBy(*order)
    hot = materialize(hot_keys(df, [key], rows_per_task))
    if hot.limit(1).count() == 0:
        return df.withColumn(out, F.row_number().over(window))
    tagged = _attach_ways(df, [key], hot)
    cold = tagged.where(F.col(WAYS) == 1).drop(WAYS)
    numbered_cold = cold.withColumn(out, F.row_number().over(window))

    # A row id after the order keys lets range partitioning split even a
    # large group of identical rows.
    warm = tagged.where(F.col(WAYS) > 1).drop(WAYS).withColumn("_tie", F.monotonically_increasing_id())
    ranged_order = [F.col(key).asc_nulls_first(), *order, F.col("_tie")]
    ranged = warm.repartitionByRange(*ranged_order).sortWithinPartitions(*ranged_order).drop("_tie")
    with_ids = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    )
    slices = with_ids.groupBy("_part", key).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slices.select(
        F.col("_part").alias("_o_part"),
        F.col(key).alias("_o_key"),
        "_first",
        F.coalesce(before, F.lit(0)).alias("_offset"),
    )
    joined = with_ids.join(
        F.broadcast(offsets),
        (F.col("_part") == F.col("_o_part")) & F.col(key).eqNullSafe(F.col("_o_key")),
    )
    numbered_hot = joined.withColumn(
        out, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_rid", "_o_part", "_o_key", "_first", "_offset")
    return numbered_cold.unionByName(numbered_hot)
