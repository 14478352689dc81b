"""Phrases whose words stand together more often than chance, per language.

Counting starts from a prefix-free parse.  Texts are cut wherever two words
hash to a trigger, so equal passages are cut alike, wherever they stand.  Each
chunk runs on into the next by one word less than the longest phrase; the
phrases that begin in this overlap belong to the next chunk.  Every occurrence
so lies in exactly one chunk, and distinct chunks, stored once with their
frequency, hold all counts.

A phrase is as frequent as its rarest part at most.  So pairs of words are
counted only where both words are frequent, by a hash of 64 bits, and phrases
only where all their pairs are, by their text.  Tasks test that on a bitmap of
fixed size.  A wrong hit adds a row to count, never a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.storage import stored

LONGEST = 5  # words of a phrase
BITS = 26  # the bitmap of frequent phrases has 2^26 bits, 8 MB
PARSE_BYTES = 1 << 18  # text parsed at once
_LOW = (1 << BITS) - 1
PAIRS = range(2, 3)
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"\xff"  # stands in no UTF-8 text
_PLAIN = bytes.maketrans(_BREAKS + b"\t", _BREAK * len(_BREAKS) + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 62, 256, np.uint64)


def _plain(text: str | None) -> bytes:
    data = (text or "").encode().lower().translate(_PLAIN)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def parse(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Chunks of texts from :func:`_plain`, how many words begin in each, and its text's number."""
    raw = _BREAK + b"".join(t + _BREAK for t in texts)
    data = np.frombuffer(raw, np.uint8)
    gap = (data == 0x20) | (data == 0xFF)
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    if not len(starts):
        return [], np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    piece = np.cumsum(data == 0xFF)[starts]
    opens = np.concatenate([[True], piece[1:] != piece[:-1]])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data], dtype=np.uint64)])
    word = total[ends] - total[starts]
    # The words of a trigger stand in one piece, so it looks the same everywhere.
    trigger = np.zeros(len(word), bool)
    trigger[:-1] = ((word[:-1] * np.uint64(3) + word[1:]) * _MIX >> np.uint64(60) == 0) & ~opens[1:]
    first = np.flatnonzero(opens | trigger)
    following = np.append(first[1:], len(starts))
    closes = np.append(np.flatnonzero(opens)[1:], len(starts))[np.cumsum(opens)[first] - 1]
    last = np.minimum(following + LONGEST - 1, closes) - 1
    chunks = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return chunks, following - first, np.searchsorted(begins, starts[first], "right") - 1


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(langs: list[str], texts: list[bytes]) -> list[pa.RecordBatch]:
        chunks, owned, text = parse(texts)
        table = pa.table(
            {
                "lang": pa.array(langs, pa.string()).take(pa.array(text)),
                "chunk": pa.array(chunks, pa.binary()).cast(pa.string()),
                "owned": pa.array(owned),
            }
        )
        counted = table.group_by(["lang", "chunk", "owned"], use_threads=False).aggregate([([], "count_all")])
        return counted.rename_columns(["lang", "chunk", "owned", "times"]).to_batches()

    for batch in batches:
        langs, texts, size = [], [], 0
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            langs.append(lang)
            texts.append(_plain(text.as_py()))
            size += len(texts[-1])
            if size > PARSE_BYTES:
                yield from rows(langs, texts)
                langs, texts, size = [], [], 0
        yield from rows(langs, texts)


def _hashes(words: pa.Array) -> np.ndarray:
    """A rolling hash of each word, for all at once."""
    if not len(words):
        return np.empty(0, np.uint64)
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: bounds[-1]]
    power, inverse = (np.cumprod(np.full(len(data) + 1, x, np.uint64)) for x in (_MIX, _UNMIX))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:-1], dtype=np.uint64)])
    return (total[bounds[1:]] - total[bounds[:-1]]) * inverse[bounds[:-1]]


def _phrase_rows(sizes: range, part: int = 0, frequent: Callable[[], np.ndarray] | None = None) -> Callable:
    """Counts phrases of some ``sizes`` in chunks, given the bitmap of frequent phrases of ``part`` words.

    Without ``frequent`` all are counted.  Pairs alone are counted by hash, others by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = frequent() if frequent else None
        for batch in batches:
            lists = pc.split_pattern(batch.column("chunk"), " ")
            bounds = lists.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            spelled = lists.flatten().dictionary_encode()
            code, names = spelled.indices.to_numpy(), spelled.dictionary
            chunk = np.repeat(np.arange(len(batch)), np.diff(bounds))
            at = np.arange(len(code))
            owned = at - bounds[chunk] < batch.column("owned").to_numpy()[chunk]
            langs = batch.column("lang").dictionary_encode()
            lang = _hashes(langs.dictionary)[langs.indices.to_numpy()]
            word = _hashes(names)[code]

            def key(start: np.ndarray, length: int) -> np.ndarray:
                mixed = lang[chunk[start]]
                for k in range(length):
                    mixed = (mixed ^ word[start + k]) * _MIX
                    mixed ^= mixed >> np.uint64(29)
                return mixed.view(np.int64)

            fits = np.ones(len(code), bool)
            if bitmap is not None:
                # Whether a frequent part begins at each word.
                begin = np.flatnonzero(at + part <= bounds[chunk + 1])
                bit = key(begin, part) & _LOW
                fits[:] = False
                fits[begin] = bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
            times = batch.column("times")
            for words in sizes:
                begin = np.flatnonzero(owned & (at + words <= bounds[chunk + 1]))
                for k in range(words - part + 1 if bitmap is not None else 0):
                    begin = begin[fits[begin + k]]
                where = pa.array(chunk[begin])
                if sizes == PAIRS:
                    table = pa.table({"key": pa.array(key(begin, words)), "f": times.take(where)})
                    yield from table.group_by("key", use_threads=False).aggregate([("f", "sum")]).rename_columns(["key", "f"]).to_batches()
                    continue
                parts = [names.take(pa.array(code[begin + k])) for k in range(words)]
                table = pa.table(
                    {
                        "lang": batch.column("lang").take(where),
                        "phrase": pc.binary_join_element_wise(*parts, " "),
                        "key": pa.array(key(begin, words)),
                        "f": times.take(where),
                    }
                )
                counted = table.group_by(["lang", "phrase", "key"], use_threads=False).aggregate([("f", "sum")])
                counted = counted.append_column("words", pa.array(np.full(len(counted), words, np.int32)))
                yield from counted.rename_columns(["lang", "phrase", "key", "f", "words"]).to_batches()

    return run


def _bitmap(frequent: DataFrame) -> Callable[[], np.ndarray]:
    """The bits of frequent phrases, sent to tasks as one array of 2^:data:`BITS` bits."""
    bit = F.col("key").bitwiseAND(_LOW)
    blocks = frequent.groupBy(F.shiftright(bit, 15).alias("block")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits")
    )
    bits = np.zeros((1 << BITS - 15, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    shared = frequent.sparkSession.sparkContext.broadcast(bits.ravel())
    return lambda: shared.value


def phrase_counts(docs: DataFrame, at_least: int, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to :data:`LONGEST` words that occur ``at_least`` times, and each language's words.

    The first table holds ``lang, phrase, words, f``, the second ``lang, n``.
    """
    source = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = source.mapInArrow(_chunk_rows, "lang string, chunk string, owned bigint, times bigint")
    chunks = stored(chunks.groupBy("lang", "chunk", "owned").agg(F.sum("times").alias("times")), "chunks")
    schema = "lang string, phrase string, key bigint, f bigint, words int"

    def frequent(found: DataFrame, keys: list[str], name: str) -> DataFrame:
        counted = found.groupBy(*keys).agg(F.sum("f").alias("f"), *([F.first("key").alias("key")] if "key" not in keys else []))
        return stored(counted.where(F.col("f") >= at_least), name)

    text_keys = ["lang", "phrase", "words"]
    words = frequent(chunks.mapInArrow(_phrase_rows(range(1, 2)), schema), text_keys, "words")
    pairs = chunks.mapInArrow(_phrase_rows(PAIRS, 1, _bitmap(words)), "key bigint, f bigint")
    pairs = frequent(pairs, ["key"], "pairs")
    longer = chunks.mapInArrow(_phrase_rows(range(2, LONGEST + 1), 2, _bitmap(pairs)), schema)
    phrases = words.unionByName(frequent(longer, text_keys, "phrases"))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("n"))
    return phrases.select("lang", "phrase", "words", "f"), totals


def _words(phrase: str, start: Column | int, length: Column | int) -> Column:
    """Some of the words of a phrase, from ``start`` (1 is the first)."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(
    docs: DataFrame, at_least: int = 100, top: int = 2000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of 2 to :data:`LONGEST` words in each language, by how firmly they hold together.

    A-Z is lower-cased, ``.,;:!?`` and line ends separate pieces, spaces and
    tabs separate words.  Cut into a first part and the rest, a phrase scores
    ``1000 * a * n / (l * r)``, rounded down: ``a`` counts the phrase, ``l`` and
    ``r`` its parts, ``n`` all words of the language.  Its weakest cut counts,
    the leftmost of equal ones.  Phrases that only occur inside a longer frequent
    phrase are left out.  Equal scores rank by ``a``, then by phrase.  Null
    texts are empty, a null language is ``und``; an empty table gives no rows.
    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    return ranked(*phrase_counts(docs, at_least, lang, text), top)


def ranked(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Scores and ranks the tables of :func:`phrase_counts`, as :func:`collocations` describes."""
    counts = phrases.select("lang", "phrase", "f")
    several = phrases.where("words > 1").withColumnRenamed("f", "a")
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang",
        F.col("phrase").alias("whole"),
        "a",
        "cut",
        _words("phrase", 1, F.col("cut")).alias("head"),
        _words("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).join(totals, "lang")
    weakest = scored.withColumn("score", score).groupBy("lang", F.col("whole").alias("phrase")).agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("m")
    )
    # A part of a phrase is at least as frequent as the phrase, so next longer phrases tell of all longer ones.
    parts = F.explode(F.array(_words("phrase", 1, F.col("words") - 1), _words("phrase", 2, F.col("words") - 1)))
    inside = several.where("words > 2").select("lang", parts.alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < m.a")
    order = Window.partitionBy("lang").orderBy(F.desc("m.score"), F.desc("m.a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("bigint"), "phrase", "m.a", "m.l", "m.r", "m.n", "m.score")
