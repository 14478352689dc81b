"""Session settings and the shared folder that jobs write scratch tables to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the analytics are tuned for.  Adaptive execution re-plans joins at
# run time, coalesces small shuffle partitions and splits skewed join
# partitions; a hot passenger or flight holding a large share of the rows is
# the normal case in travel data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Listing a table partitioned by a high-cardinality key (one directory per
    # passenger) runs as a Spark job; a few hundred tasks each listing many
    # directories beat one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options in :data:`RECOMMENDED_CONF`."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is storage every executor can reach (HDFS, an object
    store), never a machine-local folder.  The cluster names it and jobs read
    it from the session.  When it is unset, a folder inside the session's
    warehouse directory (which is shared storage wherever tables are shared)
    is used instead.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """A shared folder that later applications find again, for tables that keep growing.

    Spark names a new folder inside the checkpoint folder for every
    application, so this is the folder the cluster named, or else the warehouse.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{named.rstrip('/')}/wayfare"


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for ``name``.

    With ``fresh`` each call gets its own sub-folder, so concurrent or repeated
    runs never overwrite each other's scratch output.
    """
    base = f"{checkpoint_root(spark)}/wayfare/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of what runs inside as soon as it is done.

    Once rows are stored, the shuffle files behind them serve nothing; kept, they
    fill the executors' disks in long jobs.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later actions read the stored rows instead of re-running the plan, and a
    lost executor costs a re-read rather than a recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        # The setting holds for plans made while it is on, hence the select.
        return df.select("*").checkpoint(eager=True)
