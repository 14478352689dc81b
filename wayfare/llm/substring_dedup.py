"""Removing repeated passages: every byte inside a string that also starts earlier.

Bucket-pointer refinement gives each position the identifier of its bucket,
that is, of all positions where the same bytes follow.  The first buckets hold
equal 8-byte strings; a bucket is refined by the identifier of a later offset,
and the refined identifiers are used again to double the depth, up to
``LENGTH``.  Identifiers are hashes of the pair they refine, so they mean the
same in every task and only a sparse choice of suffixes has to be exchanged:

1. Of each window of ``LENGTH`` bytes the smallest 32-byte bucket is its anchor.
   Equal windows have equal anchors, wherever they stand.
2. Neighbouring windows with one anchor form a stretch.  A stretch that also
   occurs earlier is repeated as a whole.
3. Where an anchor occurs in different stretches (at the edges of a repeated
   passage), first occurrences of stretches are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import briefly_stored, stored

LENGTH = 100  # bytes that must be equal
ANCHOR = 32  # bytes
PARTS = 4
SLICE = 1 << 18  # windows worked on at once, which bounds a task's memory
_PLACE = np.uint64((1 << 19) - 1)  # low bits that hold a position while anchors are chosen


def refine(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of buckets refined by the bucket that stands ``offset`` later."""
    pair = bucket[:-offset] * np.uint64(0x9E3779B97F4A7C15) + (bucket[offset:] ^ np.uint64(0xD1B54A32D192ED03))
    pair ^= pair >> np.uint64(29)
    pair *= np.uint64(0xBF58476D1CE4E5B9)
    pair ^= pair >> np.uint64(32)
    return pair


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers at depths :data:`ANCHOR` and :data:`LENGTH` of at least ``LENGTH`` bytes."""
    first = data.astype(np.uint64)
    for width in (1, 2, 4):
        first = first[:-width] | first[width:] << np.uint64(8 * width)
    anchor = refine(refine(first, 8), 16)
    return anchor, refine(refine(anchor, 32), LENGTH - 64)


def stretches(anchor: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the stretches of windows with one anchor, and where each anchor stands.

    Of equal buckets in a window the leftmost is the anchor.
    """
    low = (anchor & ~_PLACE) | np.arange(len(anchor), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16, 32):
        low = np.minimum(low[:-width], low[width:])
    low = np.minimum(low[:windows], low[LENGTH - ANCHOR + 1 - 64 :][:windows])
    at = (low & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return starts, at[starts]


def _slices(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each of its windows once."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, SLICE):
        yield start, data[start : start + SLICE + LENGTH - 1]


def _record(columns: dict[str, np.ndarray], doc: int) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    arrays = [pa.array(np.full(size, doc)), *(pa.array(c.view(np.int64)) for c in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, ["doc", *columns])


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for offset, data in _slices(text.as_py()):
                anchor, window = buckets(data)
                starts, at = stretches(anchor, len(window))
                ends = np.append(starts[1:], len(window)) - 1
                # Two overlapping windows and their distance fix all bytes of a stretch.
                whole = refine(np.stack([window[starts], window[ends]], 1).ravel(), 1)[::2]
                whole += (ends - starts).astype(np.uint64)
                spread = (starts + offset) << 7 | (ends - starts)
                rows.append(_record({"anchor": anchor[at], "stretch": whole, "place": spread}, doc))
        yield from pa.Table.from_batches(rows).combine_chunks().to_batches() if rows else []


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the stretches listed in the third column, with both their identifiers."""
    for batch in batches:
        for doc, text, places in zip(batch.column(0).to_pylist(), *batch.columns[1:3], strict=True):
            wanted = np.array(places.as_py(), np.int64)
            for offset, data in _slices(text.as_py()):
                here = wanted[(wanted >> 7 >= offset) & (wanted >> 7 < offset + SLICE)]
                if len(here):
                    anchor, window = buckets(data)
                    at = np.concatenate([np.arange(p >> 7, (p >> 7) + (p & 127) + 1) for p in here])
                    own = window[at - offset]
                    check = (anchor[at - offset] >> np.uint64(33)).astype(np.int64)
                    yield _record({"window": own, "check": check, "place": at << 7}, doc)


def _removed(size: int, places: list[int] | None) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated window."""
    change = np.zeros(size + 1, np.int64)
    for place in places or []:
        change[place >> 7] += 1
        change[(place >> 7) + (place & 127) + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = _removed(len(data), places.as_py())
            spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
            kept = data[~gone].tobytes()
            digest = hashlib.sha256(kept).hexdigest()
            rows.append((doc.as_py(), len(data), int(gone.sum()), spans, digest, kept.decode("utf-8", "ignore")))
        names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        types = [pa.int64()] * 4 + [pa.string()] * 2
        columns = zip(*rows, strict=True) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _firsts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first row of each key by document and place, and how many rows it has."""
    return rows.groupBy(keys).agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))


# Below, keys are stored before rows are joined with them.  Spark splits a hot key's rows over
# several tasks only in a join whose sides both come straight from a shuffle.


def _recurring(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once, found in :data:`PARTS` turns."""
    found = []
    for part in range(PARTS):
        own = rows.where(F.pmod(key, F.lit(PARTS)) == part)
        several = own.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
        with briefly_stored(several, "recurring_keys") as keys:
            found.append(stored(own.join(keys, key, "left_semi"), "recurring"))
    return reduce(DataFrame.unionByName, found)


def _later(rows: DataFrame, keys: list[str]) -> DataFrame:
    """All rows but the first of each key.

    Keys are taken in :data:`PARTS` turns, so only a part of the rows is in
    shuffle files at a time.
    """
    found = []
    for part in range(PARTS):
        own = rows.where(F.pmod(keys[0], F.lit(PARTS)) == part)
        several = _firsts(own, keys).where("n > 1").select(*keys, "first")
        with briefly_stored(several, "repeated_keys") as known:
            later = own.join(known, keys).where(F.struct("doc", "place") != F.col("first"))
            found.append(stored(later.select("doc", "place"), "repeats"))
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes of any ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; strings never span documents.  Returns per input row the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept_text`` (cut characters left out).  Null and
    shorter texts lose nothing.  Rows with one id count as one document; rows
    without an id are returned whole.
    """
    source = docs.select(F.col(doc).cast("bigint").alias("doc"), F.col(text).alias("text"))
    known = source.where("doc is not null")
    rows = known.mapInArrow(_stretch_rows, "doc bigint, anchor bigint, stretch bigint, place bigint")
    # Most anchors stand in one place only, so neither their stretches nor their windows occur again.
    with briefly_stored(rows, "stretches") as every:
        rows = _recurring(every, "anchor")
    later, firsts = _later(rows, ["anchor", "stretch"]), _firsts(rows, ["anchor", "stretch"])
    contested = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    contested = stored(contested, "contested")
    edges = firsts.join(contested, "anchor").groupBy("first.doc").agg(F.collect_list("first.place").alias("places"))
    windows = known.join(edges, "doc").select("doc", "text", "places")
    windows = windows.mapInArrow(_window_rows, "doc bigint, window bigint, check bigint, place bigint")
    with briefly_stored(windows.withColumn("check", F.col("check").cast("int")), "windows") as every:
        later_windows = _later(every, ["window", "check"])
    places = stored(later.unionByName(later_windows).groupBy("doc").agg(F.collect_set("place").alias("places")), "places")
    schema = "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string"
    joined = source.join(places, "doc", "left").select("doc", "text", "places")
    return joined.mapInArrow(_results, schema).withColumnRenamed("doc", doc)
