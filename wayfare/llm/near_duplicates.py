"""Near-duplicate documents by min-max hashing.

Every random permutation of a document's word shingles yields two signature
values, the smallest and the largest, so half the hash evaluations give a
signature of the same length.  Bands of the signature propose pairs, and each
link is confirmed on the full shingle sets.

Groups of any size are handled without forming all their pairs.  Equal sets are
collapsed first.  In a few rounds every document is then compared with one
leader per bucket, which links nearly all of a large group.  Documents that share
too few shingles with all other groups together cannot be linked to any of them
and drop out.  Those left form families, connected by the buckets they share.
Last, the documents of a family outside its largest group are compared with all
others there, so no link between groups is left out.  That happens in blocks of
bounded size inside the tasks, which pass on links only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.graphs import connected_components
from wayfare.session import materialize

SHINGLE = 5  # words
SIMILARITY = 0.75  # intersection over union of two shingle sets
PERMUTATIONS = 72  # 144 signature values
BAND = 4  # values per band: a pair at the threshold is missed about once in a million
_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, np.uint32)
_MIX = _RANDOM.integers(0, 1 << 63, (2, max(BAND, SHINGLE)), np.uint64) * np.uint64(2) + np.uint64(1)
# Signatures are compared on one byte per value before full sets are fetched.  A pair at the
# threshold agrees on 108 of 144 values or more on average; below 80 is over six deviations away.
LEAST_AGREEING = 80
LEADER_ROUNDS = 2
# Bytes of text in one block of a family, and the least that a document counts for.
BLOCK_BYTES, LEAST_BYTES = 1 << 22, 1 << 10
MEETING = ["family", "ask_block", "answer_block"]


def _mixed(values: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit values, so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of :data:`SHINGLE` words, A-Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # splits at space, \t, \n, \v, \f and \r
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs += hashes[i : i + len(runs)] * _MIX[0, i]
    return np.unique(_mixed(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest, then largest value of the shingles under each permutation."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    least, most = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(low), 512):  # blocks that stay in the processor's cache
        values = np.multiply.outer(_FACTORS, low[start : start + 512]) + _OFFSETS[:, None]
        np.minimum(least, values.min(1), least)
        np.maximum(most, values.max(1), most)
    return np.concatenate([least, most])


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; each band takes its values from different permutations."""
    bands = values.reshape(-1, BAND).astype(np.uint64)
    return _mixed((bands * _MIX[1, :BAND]).sum(1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document (``doc``, ``text``): set size, key of the set, band keys and a short signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                values = signature(shingles)
                key = xxhash.xxh3_128_digest(shingles.tobytes())
                rows.append((len(shingles), key, band_keys(values), values.astype(np.uint8).tobytes()))
            sizes, keys, bands, short = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(short, pa.binary()),
                ],
                ["doc", "n_shingles", "set_key", "bands", "signature"],
            )

    schema = "doc bigint, n_shingles bigint, set_key binary, bands array<bigint>, signature binary"
    return docs.mapInArrow(run, schema)


def _agreeing(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` plus ``agreeing``, leaving out those that cannot reach the threshold."""
    known = sketches.select("doc", "n_shingles", "signature")
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(known.toDF(side, f"n_{side}", f"signature_{side}"), side)
    possible = joined.where(F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
            same = (left == right).reshape(batch.num_rows, -1).sum(1) if batch.num_rows else np.zeros(0, int)
            counted = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(same, pa.int64())], ["a", "b", "agreeing"])
            yield counted.filter(pa.array(same >= LEAST_AGREEING))

    return possible.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a bigint, b bigint, agreeing bigint")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    joined = pairs.select("a", "b")
    for side in ("a", "b"):
        joined = joined.join(texts.toDF(side, f"text_{side}"), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(shingle_set)
        for batch in batches:
            similar = []
            for first, second in zip(batch.column(2), batch.column(3), strict=True):
                x, y = known(first.as_py()), known(second.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc, component`` for every node, linked or not."""
    found = connected_components(links).toDF("doc", "component")
    return nodes.join(found, "doc", "left").select("doc", F.coalesce("component", "doc").alias("component"))


def _undecided(buckets: DataFrame, component: DataFrame) -> DataFrame:
    """``bucket, doc, component`` of the buckets that hold several components."""
    grouped = buckets.join(component, "doc").select("bucket", "doc", "component")
    spread = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(grouped.join(spread.where("low != high").select("bucket"), "bucket"))


def _linkable(undecided: DataFrame, texts: DataFrame) -> DataFrame:
    """Documents of ``undecided`` that could be similar enough to one of another component.

    Two sets have no more in common than the shingles that occur in several
    components, so a document with too few of those has no such link.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shingles = shingle_set(batch.column(2)[i].as_py()).view(np.int64)
                owner = [pa.repeat(batch.column(c)[i], len(shingles)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*owner, pa.array(shingles)], ["doc", "component", "shingle"])

    rows = undecided.select("doc", "component").distinct().join(texts, "doc").select("doc", "component", "text")
    shingles = materialize(rows.mapInArrow(run, "doc bigint, component bigint, shingle bigint"))
    spread = shingles.groupBy("shingle").agg((F.min("component") != F.max("component")).alias("common"))
    counts = shingles.join(spread, "shingle").groupBy("doc").agg(F.count_if("common").alias("n"), F.count("*").alias("all"))
    return materialize(counts.where(F.col("n") >= SIMILARITY * F.col("all")).select("doc"))


def _families(undecided: DataFrame) -> DataFrame:
    """``doc, family``: documents connected by shared buckets belong to one family."""
    hubs = undecided.groupBy("bucket").agg(F.min("doc").alias("a"))
    shared = undecided.join(hubs, "bucket").select("a", F.col("doc").alias("b"))
    return connected_components(shared).toDF("doc", "family")


def _meetings(undecided: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of bounded size in which the documents of a family meet.

    Documents outside the largest component of the family ask, and all answer.
    Both sides are dealt into blocks; every asking block meets every answering
    block once, in the group ``family, ask_block, answer_block``.
    """
    size = F.greatest(F.octet_length("text"), F.lit(LEAST_BYTES)).alias("size")
    members = undecided.select("doc", "component").distinct().join(_families(undecided), "doc")
    members = materialize(members.join(texts.select("doc", size), "doc"))
    plan = (
        members.groupBy("family", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("family")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("main"),
            F.ceil((F.sum("size") - F.max("size")) / F.lit(BLOCK_BYTES)).cast("int").alias("ask_blocks"),
            F.ceil(F.sum("size") / F.lit(BLOCK_BYTES)).cast("int").alias("answer_blocks"),
        )
    )
    rows = members.join(plan, "family").withColumn("is_main", F.col("component") == F.col("main"))

    def role(asks: bool) -> DataFrame:
        own, other = ("ask_block", "answer_block") if asks else ("answer_block", "ask_block")
        return rows.where(~F.col("is_main") if asks else F.lit(True)).select(
            "family",
            "doc",
            "component",
            "is_main",
            F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("doc"), F.col(f"{own}s")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
        )

    return role(True).unionByName(role(False))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting, from batches sorted by meeting."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[name].to_numpy() for name in MEETING])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if held and any(held[-1][name][0] != batch[name][start] for name in MEETING):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _links_of(group: pa.Table) -> Iterator[tuple[int, int]]:
    """Similar pairs of one meeting, at most one for each document and component."""
    doc, component, size, is_main, asks = (
        group[name].to_numpy() for name in ("doc", "component", "n_shingles", "is_main", "asks")
    )
    signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(doc), -1)
    shingles = lru_cache(maxsize=None)(lambda row: shingle_set(group["text"][row].as_py()))
    for i in np.flatnonzero(asks):
        others = ~asks & (component != component[i]) & (is_main | (doc > doc[i]))
        others &= np.minimum(size, size[i]) >= SIMILARITY * np.maximum(size, size[i])
        others = np.flatnonzero(others)
        others = others[(signatures[others] == signatures[i]).sum(1) >= LEAST_AGREEING]
        if not len(others):
            continue
        own, theirs = shingles(int(i)), [shingles(int(j)) for j in others]
        flat = np.concatenate(theirs)
        shared = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        both = np.add.reduceat(shared.astype(np.int64), np.cumsum([0, *map(len, theirs[:-1])]))
        linked = others[both >= SIMILARITY * (size[i] + size[others] - both)]
        for j in linked[np.unique(component[linked], return_index=True)[1]]:
            yield int(doc[i]), int(doc[j])


def _links_in_families(undecided: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents of one family that are in different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _met(batches):
            links = np.array(list(_links_of(group)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    documents = sketches.select("doc", "n_shingles", "signature").join(texts, "doc")
    rows = _meetings(undecided, texts).join(documents, "doc")
    return rows.repartition(*MEETING).sortWithinPartitions(*MEETING).mapInArrow(run, "a bigint, b bigint")


def _one_text_each(source: DataFrame) -> DataFrame:
    """``doc, text`` with the first text by order of each repeated id; rows without an id all stay."""
    repeated = materialize(source.where("doc is not null").groupBy("doc").count().where("count > 1").select("doc"))
    if repeated.isEmpty():
        return source
    firsts = source.join(repeated, "doc", "left_semi").groupBy("doc").agg(F.min("text").alias("text"))
    return materialize(source.join(repeated, "doc", "left_anti").unionByName(firsts))


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest linked id) and ``kept``.

    One document of each group is kept.  Texts without words have no shingles
    and are linked with nothing.  Rows with the same id are one document of
    which the first text by order counts; rows without an id cannot be linked
    and come back with a null component, kept.
    """
    source = _one_text_each(docs.select(F.col(doc).cast("bigint").alias("doc"), F.col(text).alias("text")))
    sketches = materialize(_sketches(source))
    worded = sketches.where("n_shingles > 0 and doc is not null")
    # Documents with equal sets share the fate of the first of them.
    firsts = worded.groupBy("set_key").agg(F.min("doc").alias("first"))
    members = materialize(worded.select("doc", "set_key").join(firsts, "set_key").select("doc", "first"))
    nodes = members.select(F.col("first").alias("doc")).distinct()
    distinct = worded.join(nodes, "doc", "left_semi").dropDuplicates(["doc"])

    entries = distinct.select("doc", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(entries.join(shared.select("bucket"), "bucket"))
    texts = materialize(source.join(buckets.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]))

    component, links = nodes.withColumn("component", F.col("doc")), []
    for turn in range(LEADER_ROUNDS):
        undecided = _undecided(buckets, component)
        leader = F.min_by(F.struct(F.col("doc").alias("a"), F.col("component").alias("component_a")), F.xxhash64("doc", F.lit(turn)))
        leaders = undecided.groupBy("bucket").agg(leader.alias("leader")).select("bucket", "leader.*")
        pairs = leaders.join(undecided.toDF("bucket", "b", "component_b"), "bucket")
        pairs = pairs.where("component_a != component_b").drop("bucket").distinct()
        # One link joins two groups, so only the most promising pair between them is confirmed.
        agreeing = _agreeing(pairs.select("a", "b"), distinct).join(pairs, ["a", "b"])
        best = agreeing.groupBy(
            F.least("component_a", "component_b").alias("low"), F.greatest("component_a", "component_b").alias("high")
        ).agg(F.max_by(F.struct("a", "b"), F.struct("agreeing", "a", "b")).alias("pair"))
        links.append(materialize(_confirmed(best.select("pair.*"), texts)))
        component = materialize(_components(nodes, reduce(DataFrame.unionByName, links)))

    linkable = _linkable(_undecided(buckets, component), texts)
    undecided = _undecided(buckets.join(linkable, "doc", "left_semi"), component)
    links.append(_links_in_families(undecided, distinct, texts))
    component = _components(nodes, reduce(DataFrame.unionByName, links))

    component = members.join(component.toDF("first", "component"), "first").select("doc", "component")
    return (
        sketches.select("doc", "n_shingles")
        .join(component.distinct(), "doc", "left")
        .withColumn("component_id", F.coalesce("component", "doc"))
        .select(F.col("doc").alias(doc), "n_shingles", "component_id", _is_kept().alias("kept"))
    )


def _is_kept() -> Column:
    return F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True))
