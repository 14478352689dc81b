"""Mixing sources to target weights by weighted fair queueing.

Every document waits in the queue of its source, in shuffled order.  Its
virtual finish time is the number of words its source has sent by then,
divided by the source's target, so all sources reach their target at the same
virtual time.  Documents of all queues, each as often as it may be repeated,
are sorted by finish time, and the mix ends where its budget is used up.

Running sums never gather a source in one task: a source is split by the
document's shuffled position, and the sorted rows by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.storage import stored
from wayfare.operators.skew import number_rows

WEIGHTS = (5.0, 2.0, 1.0)
SPLITS = 14  # each source is summed up in 2^14 parts


def source_targets(sources: DataFrame, budget: Column, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """Adds ``target``, the words to take of each source, to ``source, source_size``.

    Sources in code-point order, null last, have the ``weights`` in turn.  No
    target exceeds ``repeats`` times its source; what is over goes to the others
    by weight, until no source is above.
    """
    ranked = number_rows(sources.withColumn("all", F.lit(0)), "all", [F.col("source").asc_nulls_last()], "no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("no") - 1, F.lit(len(weights))) + 1).cast("int"))
    most = (F.col("source_size") * repeats).cast("double")
    shares = stored(ranked.select("source", "source_size", weight.alias("weight"), most.alias("most")), "shares")
    level, full = 0.0, -1
    while True:
        # Words for each unit of weight, once the sources that are full at the last level are served.
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        row = shares.agg(
            F.count_if(is_full).alias("full"),
            ((budget - F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)))
             / F.nullif(F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)), F.lit(0.0))).alias("level"),
        ).first()
        if row["full"] == full or row["level"] is None:
            break
        level, full = row["level"], row["full"]
    target = F.when(is_full, F.col("most")).otherwise(F.col("weight") * F.lit(level))
    return shares.select("source", "source_size", target.alias("target"))


def _sum_before(amount: str, group: list[str], order: list[str]) -> Column:
    rows = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(rows), F.lit(0))


def _last_within(copies: DataFrame, budget: float) -> tuple[float, int] | None:
    """Finish time and position of the last row that fits when all are taken in that order."""
    ranged = copies.repartitionByRange("finish", "position").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "queue")
    sums = ranged.groupBy("part").agg(F.sum("size").alias("size"))
    # One row for each task of the sort.
    before = sums.withColumn("before", _sum_before("size", [], ["part"])).where(F.col("before") < budget)
    edge = before.orderBy(F.desc("part")).first()
    if edge is None:
        return None
    last = ranged.where(F.col("part") == edge["part"])
    taken = last.withColumn("before", _sum_before("size", ["part"], ["finish", "position"]) + edge["before"])
    row = taken.where(F.col("before") < budget).agg(F.max(F.struct("finish", "position")).alias("last")).first()
    return tuple(row["last"])


def mix(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = WEIGHTS,
    repeats: int = 2,
    doc: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often a mix takes each document, so that its sources meet their targets.

    The mix holds ``share`` times the words of all documents, each at most
    ``repeats`` times.  Returns per input row the id, ``source``, ``size``
    (words), ``source_size``, ``target`` (the source's words in the mix),
    ``copies`` and ``finish`` (its virtual finish time, which orders the mix).
    The order depends on ids only, so reruns agree.  Null and blank texts have
    size 0 and are never taken; a null source is one like others; an empty
    table gives no rows.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    position = F.xxhash64(F.lit("mix"), doc)
    rows = docs.select(F.col(doc).alias("doc"), F.col(source).alias("source"), size.alias("size"), position.alias("position"))
    rows = stored(rows.withColumn("split", F.shiftright("position", 64 - SPLITS)), "sizes")
    splits = rows.groupBy("source", "split").agg(F.sum("size").alias("split_size"))
    splits = stored(splits.withColumn("before", _sum_before("split_size", ["source"], ["split"])), "splits")
    sources = splits.groupBy("source").agg(F.sum("split_size").alias("source_size"))
    budget = share * (splits.agg(F.sum("split_size")).first()[0] or 0)
    targets = source_targets(sources, F.lit(budget), weights, repeats)
    starts = splits.join(targets, splits["source"].eqNullSafe(targets["source"])).select(
        splits["source"].alias("of"), F.col("split").alias("at"), "before", "source_size", "target"
    )
    queued = rows.withColumn("sent", _sum_before("size", ["source", "split"], ["position", "doc", "size"]) + F.col("size"))
    queued = queued.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("split") == F.col("at")))
    sent = F.col("before") + F.col("sent")

    def finish(turn: Column) -> Column:
        return F.when(F.col("target") > 0, (sent + F.col("source_size") * turn) / F.col("target"))

    queued = stored(queued.withColumn("turns", F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), finish)), "queued")
    copies = queued.where("size > 0 and target > 0").select(F.explode("turns").alias("finish"), "position", "size")
    last = _last_within(copies, budget)
    fits = F.lit(False)
    if last is not None:
        end = F.struct(F.lit(last[0]).alias("finish"), F.lit(last[1]).alias("position"))
        fits = F.col("size") > 0
    taken = F.filter("turns", lambda t: F.struct(t.alias("finish"), F.col("position")) <= end) if last else F.array()
    return queued.select(
        F.col("doc").alias(doc),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        F.when(fits, F.size(taken)).otherwise(0).alias("copies"),
        F.element_at("turns", 1).alias("finish"),
    )
