"""Finding benchmark passages inside documents by winnowing.

Both sides are fingerprinted alike: every run of ``GRAM`` words is hashed, and
of every window of consecutive hashes the smallest is kept.  Two texts that
share ``SPAN`` consecutive words therefore share a fingerprint inside that
span, so a join on fingerprints misses none of them.  Each match is then
checked and extended word by word on both sides.  Words are compared by 64-bit
hashes, and each fingerprint carries only those around it, so what is held of a
benchmark in memory does not depend on how long its items or words are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.text import alphanumeric_words

SPAN = 10  # words in a row that count as a leak
GRAM = 4  # words hashed together
# A fingerprint is a non-negative long: 32 bits of hash above 31 bits of word position.
POSITION = (1 << 31) - 1
HASH = POSITION << 31 | 1 << 62
# Fingerprints of the benchmark held in memory at once; a larger benchmark is matched block by block.
BLOCK_ROWS = 200_000
SUMMARY = -1  # a key that no fingerprint has


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.size(values))


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(HASH)).bitwiseOR(position.cast("long"))


def with_fingerprints(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` plus ``words``, their ``hashes`` and ``fingerprints`` (an array of packed longs)."""

    def hashed(a, b):
        return F.xxhash64(a, b)

    def smaller(a, b):
        return F.least(a, b)

    n = F.size("words")
    return (
        texts.withColumn("words", alphanumeric_words(F.col(text)))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("_g2", F.zip_with("hashes", _shifted(F.col("hashes"), 1), hashed))
        .withColumn("_g4", F.zip_with("_g2", _shifted(F.col("_g2"), 2), hashed))
        .withColumn("_p", F.transform("_g4", _packed))
        # Sliding minima over 2, 4 and then SPAN - GRAM + 1 = 7 hashes.
        .withColumn("_m2", F.zip_with("_p", _shifted(F.col("_p"), 1), smaller))
        .withColumn("_m4", F.zip_with("_m2", _shifted(F.col("_m2"), 2), smaller))
        .withColumn("_m7", F.zip_with("_m4", _shifted(F.col("_m4"), 3), smaller))
        .withColumn("fingerprints", F.array_distinct(F.slice("_m7", 1, F.greatest(n - SPAN + 1, F.lit(0)))))
        .drop("_g2", "_g4", "_p", "_m2", "_m4", "_m7")
    )


def _word_keys(hashes: Column) -> Column:
    """One packed key per single word, apart from the keys of longer runs."""
    return F.transform(hashes, lambda h, i: _packed(F.xxhash64(h, F.lit("word")), i))


def _benchmark_keys(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Fingerprints of the items; an item shorter than ``SPAN`` is found by its longest word."""
    items = with_fingerprints(benchmark.select(F.col(item).cast("string").alias("item"), text), text)
    items = items.withColumn("need", F.least(F.size("words"), F.lit(SPAN))).where("need > 0")
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.char_length(w), -i)))
    anchor = F.slice(_word_keys(F.col("hashes")), 1 - longest["col2"], 1)
    is_short = F.col("need") < SPAN

    def entry(key: Column) -> Column:
        at = key.bitwiseAND(F.lit(POSITION)).cast("int")
        before = F.least(at, F.lit(SPAN - 1))
        return F.struct(
            F.shiftright(key, 31).alias("hash"),
            before.alias("item_at"),
            F.slice("hashes", at - before + 1, 2 * (SPAN - 1) + GRAM).alias("around"),
        )

    return items.select(
        F.explode(F.transform(F.when(is_short, anchor).otherwise(F.col("fingerprints")), entry)).alias("entry"),
        F.when(is_short, 1).otherwise(GRAM).alias("gram"),
        "need",
        "item",
    ).select("entry.*", "gram", "need", "item")


def _same(offset: Column | int) -> Column:
    """Whether document and item have the same word ``offset`` words after the start of the match."""
    same = F.get("hashes", F.col("at") + offset) == F.get("around", F.col("item_at") + offset)
    return F.coalesce(same, F.lit(False))


def _agreeing(start: Column | int, step: int) -> Column:
    """How many words from ``start`` on agree in the given direction, up to ``SPAN - 1``."""
    run = F.lit(0)
    for j in range(SPAN - 2, -1, -1):
        run = F.when(_same(start + j * step), run + 1).otherwise(0)
    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """What each document shares with the benchmark, one row per input row.

    A window is ``SPAN`` consecutive words of an item, or all words of a
    shorter item.  Returns the document's id, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window) and ``items`` (sorted ids, as strings, of
    items with an occurring window).  Null and empty texts have no words and no
    hits; an item without an id marks words but is not listed.  Other input
    columns are left out.
    """
    keys = _benchmark_keys(benchmark, item, text)
    size = keys.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.col("gram") == 1), F.lit(False)).alias("short"))
    rows, has_short_items = size.first()
    blocks = max(1, -(-rows // BLOCK_ROWS))

    fingerprinted = with_fingerprints(
        docs.select(F.col(doc).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")), "text"
    )
    own = F.col("fingerprints")
    if has_short_items:
        own = F.concat(own, _word_keys(F.col("hashes")))

    found = reduce(lambda all_same, j: all_same & ((F.col("gram") <= j) | _same(j)), range(1, GRAM), _same(0))

    def block(number: int) -> DataFrame:
        # The summary key matches once per document, so documents without hits stay in the result.
        summary = keys.sparkSession.range(1 if number == 0 else 0).select(F.lit(SUMMARY).cast("long").alias("hash"))
        part = keys.where(F.pmod("hash", F.lit(blocks)) == number)
        wanted = F.broadcast(part.unionByName(summary, allowMissingColumns=True))
        return (
            fingerprinted.select("doc", "text_hash", "hashes", F.explode(F.array_append(own, F.lit(SUMMARY).cast("long"))).alias("key"))
            .withColumn("hash", F.shiftright("key", 31))
            .join(wanted, "hash")
            .withColumn("at", F.col("key").bitwiseAND(POSITION).cast("int"))
            .where(F.col("need").isNull() | found)
            .withColumn("left", _agreeing(-1, -1))
            .withColumn("right", _agreeing(F.col("gram"), 1))
            .where("need is null or left + gram + right >= need")
            .select(
                "doc",
                "text_hash",
                F.when(F.col("need").isNull(), F.size("hashes")).alias("n_words"),
                "item",
                F.when(
                    F.col("need").isNotNull(),
                    F.struct(
                        (F.col("at") - F.col("left")).alias("first"),
                        (F.col("at") + F.col("gram") + F.col("right") - 1).alias("last"),
                    ),
                ).alias("span"),
            )
        )

    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    return (
        reduce(DataFrame.unionByName, [block(b) for b in range(blocks)])
        .groupBy("doc", "text_hash")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count("n_words").alias("copies"),
            F.collect_set("span").alias("spans"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
        .withColumn("n_hit", F.size(F.array_distinct(hit)).cast("long"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(F.col("doc").alias(doc), "n_words", "n_hit", "items")
    )
