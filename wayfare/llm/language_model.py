"""Scoring texts by a word frequency baseline and by prediction by partial matching.

The second model predicts each byte from the five bytes before it.  If the
byte never followed that context, it pays for an escape and tries the next
shorter context, where the symbols already ruled out are excluded.  All counts
come from one table of six-byte strings over the whole training text, which
stays in Spark however large it gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import materialize

ORDER = 5  # bytes of context
# Every task holds the words whose share of the training text is above one in COMMON_WORDS, and at
# most COMMON_STRINGS of the most used byte strings.  All others are looked up by a join.
COMMON_WORDS = 1 << 18
COMMON_STRINGS = 1 << 21
CHUNK_BYTES = 1 << 20
COUNTED_BYTES = 1 << 22  # larger chunks repeat fewer strings
_KINDS = {"word": 0, "string": 1}


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between blanks, A-Z in lower case."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the :data:`ORDER` before it as one number, and where each text starts.

    Texts are padded in front with zeros, so the first bytes have a context too.
    """
    starts = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(bytes(ORDER) + t for t in texts), np.uint8)
    codes = data.astype(np.int64)
    for i in range(1, ORDER + 1):
        codes[i:] |= data[:-i].astype(np.int64) << (8 * i)
    in_text = np.ones(len(data), bool)
    for i in range(ORDER):
        in_text[starts[:-1] + np.arange(len(texts)) * ORDER + i] = False
    return codes[in_text], starts


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` at ``wanted``, 0 where it is not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def string_scores(strings: DataFrame) -> DataFrame:
    """``strings`` plus ``score``: the log10 probability of each last byte after the bytes before it.

    ``strings`` has one row per ``key`` of :func:`byte_strings` with its training
    count ``n``, which is 0 for strings that are only to be scored.  Each level
    holds the contexts of one length and meets the next shorter one in a join
    where no key has more than 256 rows.
    """
    key, n = F.col("key"), F.col("n")
    shorter = None
    for order in range(ORDER + 1):
        level = strings
        if order < ORDER:
            level = strings.groupBy(key.bitwiseAND(256 ** (order + 1) - 1).alias("key")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("key", 8))
        level = level.withColumn("suffix", key.bitwiseAND(256**order - 1))
        if shorter is not None:
            level = level.join(shorter, "suffix")
        level = level.withColumn("total", F.sum("n").over(context)).withColumn(
            "kinds", F.sum((n > 0).cast("long")).over(context)
        )
        # What a byte that never followed this context costs in the shorter ones.
        if shorter is None:
            rest = -F.log10(256 - F.col("kinds"))
        else:
            excluded = F.sum(F.when(n > 0, F.col("shorter_n")).otherwise(0)).over(context)
            level = level.withColumn("new", F.col("shorter_kinds") - F.col("kinds")).withColumn(
                "left", F.col("shorter_total") - excluded + F.col("new")
            )
            rest = (
                F.when(F.col("shorter_n") > 0, F.log10("shorter_n") - F.log10("left"))
                .when(F.col("new") > 0, F.log10("new") - F.log10("left") + F.col("shorter_rest"))
                .otherwise(F.col("shorter_rest"))
            )
        level = level.withColumn("rest", F.when(n == 0, rest))
        shorter = level.select(
            key.alias("suffix"), *[F.col(c).alias(f"shorter_{c}") for c in ("n", "total", "kinds", "rest")]
        )
    # An escape is as likely as all symbols met for the first time in this context.
    whole = F.log10(F.col("total") + F.col("kinds"))
    score = (
        F.when(n > 0, F.log10("n") - whole)
        .when(F.col("total") > 0, F.log10("kinds") - whole + F.col("rest"))
        .otherwise(F.col("rest"))
    )
    return level.select(*strings.columns, score.alias("score"))


def _chunks(batch: pa.RecordBatch, limit: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of bounded total size with their offset; null counts as empty."""
    start, texts, size = 0, [], 0
    for i, text in enumerate(batch.column(1)):
        data = (text.as_py() or "").encode()
        if texts and size + len(data) > limit:
            yield start, texts
            start, texts, size = i, [], 0
        texts.append(data)
        size += len(data)
    if texts:
        yield start, texts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and byte strings of each chunk: ``n`` in training texts, ``uses`` in all texts."""
    for batch in batches:
        for trained in (True, False):
            for _, texts in _chunks(batch.filter(pc.equal(batch.column(2), trained)), COUNTED_BYTES):
                found = [("string", byte_strings(texts)[0])]
                if trained:
                    found.append(("word", np.concatenate([word_hashes(t) for t in texts]).view(np.int64)))
                for kind, keys in found:
                    keys, uses = np.unique(keys, return_counts=True)
                    columns = [np.full(len(keys), _KINDS[kind], np.int32), keys, uses * trained, uses]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "n", "uses"])


def _scorer(
    words: np.ndarray, word_counts: np.ndarray, strings: np.ndarray, scores: np.ndarray, log_total: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, texts in _chunks(batch, CHUNK_BYTES):
                found, starts = byte_strings(texts)
                distinct, inverse = np.unique(found, return_inverse=True)
                score = _look_up(strings, scores, distinct)[inverse]
                so_far = np.append(0, np.cumsum(score))
                # No byte is certain, so a score of 0 means that the string is not held here.
                places = np.flatnonzero(score == 0)
                rare_strings, cuts = found[places], np.searchsorted(places, starts)
                out = []
                for i, text in enumerate(texts):
                    hashes = word_hashes(text)
                    counts = _look_up(words, word_counts, hashes)
                    common = counts > 0
                    base = float((np.log10(counts[common] + 0.5) - log_total).sum())
                    rare = hashes[~common].view(np.int64)
                    own = so_far[starts[i + 1]] - so_far[starts[i]]
                    out.append((row, len(hashes) + 1, int(common.sum()), base, own, rare, rare_strings[cuts[i] : cuts[i + 1]]))
                    row += 1
                keys = pa.list_(pa.int64())
                types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), keys, keys]
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                names = ["doc", "row", "n_tokens", "n_known", "base_score", "score", "rare_words", "rare_strings"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns], names)

    return run


def _common_words(vocabulary: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with a share above one in :data:`COMMON_WORDS`, sorted, with their counts."""
    table = vocabulary.where(F.col("n") * COMMON_WORDS > total).select("key", "n").toArrow()
    keys, n = (table.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], n[order].astype(float)


def _least_uses(strings: DataFrame) -> int:
    """The smallest power of two that at most :data:`COMMON_STRINGS` strings reach with their uses."""
    digits = F.length(F.bin("uses"))
    sizes = dict(strings.groupBy(digits.alias("digits")).count().collect())
    held, least = 0, 64
    while least > 1 and held + sizes.get(least - 1, 0) <= COMMON_STRINGS:
        least -= 1
        held += sizes.get(least, 0)
    return 1 << (least - 1)


def score_texts(docs: DataFrame, trained_on: Column, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: the id, token counts, ``base_score`` and ``score``, both log10 probabilities.

    Both models learn from the rows where ``trained_on`` holds.  Tokens are words
    in lower case and one end per text; ``base_score`` adds up their smoothed
    frequencies, and ``n_known`` counts tokens seen in training.  ``score`` is
    that of the byte model.  Null and empty texts have only the end token and a
    ``score`` of 0.  Repeated rows are scored each; other columns are left out.
    """
    marked = docs.select(doc, text, F.coalesce(trained_on, F.lit(False)).alias("trained"))
    counted = marked.mapInArrow(_count, "kind int, key bigint, n bigint, uses bigint")
    counts = materialize(counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))
    texts = docs.where(trained_on).count()
    vocabulary = counts.where(F.col("kind") == _KINDS["word"])
    words, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = words + texts, kinds + bool(texts)
    log_total = float(np.log10(tokens + 0.5 * (kinds + 1)))

    strings = materialize(string_scores(counts.where(F.col("kind") == _KINDS["string"]).select("key", "n", "uses")))
    least = _least_uses(strings)
    held = strings.where(F.col("uses") >= least).select("key", "score").toArrow().sort_by("key")
    common_strings = [held.column(i).to_numpy() for i in (0, 1)]

    scorer = _scorer(*_common_words(vocabulary, words), *common_strings, log_total)
    schema = (
        f"doc {dict(docs.dtypes)[doc]}, row bigint, n_tokens bigint, n_known bigint, "
        "base_score double, score double, rare_words array<bigint>, rare_strings array<bigint>"
    )
    scored = materialize(docs.select(doc, text).mapInArrow(scorer, schema))
    n = F.coalesce("n", F.lit(0))
    rare_words = (
        scored.select("row", F.explode("rare_words").alias("key"))
        .join(vocabulary.where(F.col("n") * COMMON_WORDS <= words).select("key", "n"), "key", "left")
        .select("row", (F.log10(n + 0.5) - log_total).alias("word"), (n > 0).alias("known"), F.lit(0.0).alias("string"))
    )
    rare_strings = (
        scored.select("row", F.explode("rare_strings").alias("key"))
        .join(strings.where(F.col("uses") < least).select("key", "score"), "key")
        .select("row", F.lit(0.0).alias("word"), F.lit(False).alias("known"), F.col("score").alias("string"))
    )
    rare = (
        rare_words.union(rare_strings)
        .groupBy("row")
        .agg(F.sum("word").alias("rare_score"), F.count_if("known").alias("n_rare"), F.sum("string").alias("rare_string_score"))
    )
    end = float(np.log10(texts + 0.5)) - log_total
    return scored.join(rare, "row", "left").select(
        F.col("doc").alias(doc),
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0)) + end).alias("base_score"),
        (F.col("score") + F.coalesce("rare_string_score", F.lit(0.0))).alias("score"),
    )
