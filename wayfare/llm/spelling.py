"""Grouping spelling variants: words one edit apart, found in indexes of suffix ranks.

A word one edit away from another shares its first or its second half with it.
So each half is matched exactly and the search goes on across the other half,
where it allows one inserted, deleted or replaced character.

The vocabulary is dealt into blocks by the halves of its words, so words that
share a half meet in one block.  A block is indexed as one text with
delimiters between its words, and a match is an interval of ranks among its
sorted suffixes (an FM-index).  Such an index extends matches to the left.
Second halves are therefore looked up in blocks of words as written, first
halves in blocks of reversed words, which together make the index
bidirectional.  A half that too many words share is dealt into several blocks,
and the words that look for it go to each of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import stored
from wayfare.session import materialize

BLOCK_WORDS = 40_000
QUERIES = 20_000  # words searched at once
COUNTED = 500_000  # different words a task holds before it passes them on
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        names, n = list(counts.keys()), list(counts.values())
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > COUNTED:
                yield flush()
    yield flush()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters with A-Z in lower case, and how often they occur."""
    rows = docs.select(text).mapInArrow(_word_rows, "word string, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """An FM-index over words, for extending matches to the left.

    Character 0 delimits words.  A match is an interval of ranks among the sorted suffixes.
    """

    def __init__(self, words: list[np.ndarray]):
        self.starts = np.cumsum([0] + [len(w) + 1 for w in words])[:-1]
        text = np.concatenate([part for w in words for part in ([0], w)] + [[0]]).astype(np.int64)
        self.size, self.letters = len(text), int(text.max()) + 1
        rank, step = text, 1
        while True:
            later = np.zeros(self.size, np.int64)
            later[:-step] = rank[step:] + 1
            pairs = rank * (self.size + 2) + later
            order = np.argsort(pairs, kind="stable")
            ordered = pairs[order]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            if rank[order[-1]] == self.size - 1 or step * 2 >= self.size:
                break
            step *= 2
        self.suffixes = order
        self.before = text[order - 1]
        # Entries sorted by character and rank: how many precede one is the rank it leads to.
        self.table = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The matches with one more character on the left."""
        base = letter * self.size
        return np.searchsorted(self.table, base + low), np.searchsorted(self.table, base + high)

    def preceding(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters that may stand left of each match: numbers of matches, and characters."""
        width = high - low
        wide = np.flatnonzero(width > self.letters)
        narrow = np.flatnonzero(width <= self.letters)
        count = width[narrow]
        match = np.repeat(narrow, count)
        rank = np.arange(count.sum()) + np.repeat(low[narrow] - np.cumsum(count) + count, count)
        seen = np.unique(match * self.letters + self.before[rank])
        every = (wide[:, None] * self.letters + np.arange(self.letters)).ravel()
        both = np.concatenate([seen, every])
        both = both[both % self.letters > 0]
        return both // self.letters, both % self.letters

    def one_edit(self, words: list[np.ndarray], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which indexed words are one edit from ``words``, with their last ``exact`` characters alike.

        Returns numbers of words and of indexed words; a pair may come twice.
        """
        text = np.concatenate(words)
        ends = np.cumsum([len(w) for w in words])
        lengths = np.diff(ends, prepend=0)
        query, left = np.arange(len(words)), lengths.copy()
        low, high = self.extend(np.zeros(len(words), np.int64), np.full(len(words), self.size), np.zeros(len(words), np.int64))
        edited = np.zeros(len(words), bool)
        found = []
        while len(query):
            states = []
            whole = (left == 0) & edited
            first, last = self.extend(low[whole], high[whole], np.zeros(whole.sum(), np.int64))
            hit = last > first
            found.append((query[whole][hit], self.suffixes[first[hit]]))
            following = text[np.maximum(ends[query] - lengths[query] + left - 1, 0)]
            free = np.flatnonzero(~edited & (left <= lengths[query] - exact[query]))
            match, letter = self.preceding(low[free], high[free])
            match = free[match]
            first, last = self.extend(low[match], high[match], letter)
            states.append((match, left[match], first, last, True))  # one more character
            other = (left[match] > 0) & (letter != following[match])
            states.append((match[other], left[match][other] - 1, first[other], last[other], True))  # another one
            missing = free[left[free] > 0]
            states.append((missing, left[missing] - 1, low[missing], high[missing], True))
            more = np.flatnonzero(left > 0)
            first, last = self.extend(low[more], high[more], following[more])
            states.append((more, left[more] - 1, first, last, edited[more]))
            origin = np.concatenate([s[0] for s in states])
            edited = np.concatenate([np.broadcast_to(s[4], len(s[0])) for s in states])
            left, low, high = (np.concatenate([s[i] for s in states]) for i in (1, 2, 3))
            alive = high > low
            query, left, low, high, edited = query[origin][alive], left[alive], low[alive], high[alive], edited[alive]
        hits = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        return hits[0], np.searchsorted(self.starts, hits[1])


def _near_rows(table: pa.Table) -> pa.Table:
    """Pairs of near words within a block of ``word, n, reversed, indexed, exact``; a query has ``exact`` > 0."""
    flip = table.column("reversed")[0].as_py()
    merged = table.group_by("word").aggregate([("n", "max"), ("exact", "max"), ("indexed", "max")])
    exact, indexed = merged.column("exact_max").to_numpy(), np.flatnonzero(merged.column("indexed_max").to_numpy())
    points = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in merged.column("word").to_pylist()]
    alphabet = np.unique(np.concatenate(points))
    coded = [np.searchsorted(alphabet, p[:: -1 if flip else 1]) + 1 for p in points]
    queries = np.flatnonzero(exact > 0) if len(indexed) else []
    index = SuffixRanks([coded[i] for i in indexed]) if len(queries) else None
    word, near = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(queries), QUERIES):
        some = queries[start : start + QUERIES]
        a, b = index.one_edit([coded[i] for i in some], exact[some])
        word.append(some[a])
        near.append(indexed[b])
    a, b = pa.array(np.concatenate(word)), pa.array(np.concatenate(near))
    columns = [merged.column("word").take(a), merged.column("word").take(b), merged.column("n_max").take(b)]
    return pa.table(columns, ["word", "near", "near_n"])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pairs of words one edit apart, both ways: ``word, near, near_n``.

    ``words`` holds different words of at least two characters as ``word, n``.
    """
    length = F.char_length("word")
    sides = []
    for flip in (False, True):
        spelled = F.reverse("word") if flip else F.col("word")
        # A word looks for its own half; those one character shorter or longer look for halves of their length.
        own = F.floor(length / 2) if flip else F.ceil(length / 2)
        halves = [F.floor((length + d) / 2) if flip else F.ceil((length + d) / 2) for d in (-1, 0, 1)]
        half = F.explode(F.array_distinct(F.array(*halves))).alias("half")
        side = words.select("word", "n", F.lit(flip).alias("reversed"), spelled.alias("spelled"), own.alias("own"), half)
        sides.append(side.where("half > 0"))
    rows = sides[0].unionByName(sides[1]).select(
        "word",
        "n",
        "reversed",
        F.when(F.col("half") == F.col("own"), F.col("half")).otherwise(0).cast("long").alias("exact"),
        F.xxhash64("reversed", "half", F.expr("right(spelled, int(half))")).alias("key"),
    )
    rows = stored(rows, "halves")
    blocks = max(1, rows.count() // block_words)
    crowded = rows.groupBy("key").agg(F.ceil(F.count("*") / block_words).alias("parts")).where("parts > 1")
    dealt = rows.join(stored(crowded, "crowded"), "key", "left").fillna(1, ["parts"])
    # A crowded half has a block for each part of its indexed words with each part of those that look for it.
    own, last = F.pmod(F.xxhash64("word"), F.col("parts")), F.col("parts") - 1

    def place(index_part: Column, query_part: Column, indexed: bool, exact: Column) -> Column:
        block = F.xxhash64("key", index_part, query_part)
        return F.struct(block.alias("block"), F.lit(indexed).alias("indexed"), exact.alias("exact"))

    others = F.sequence(F.lit(0).cast("long"), last)
    indexing = F.transform(others, lambda other: place(own, other, True, F.lit(0).cast("long")))
    asking = F.transform(others, lambda other: place(other, own, False, F.col("exact")))
    shared = F.struct(F.pmod("key", F.lit(blocks)).alias("block"), F.lit(True).alias("indexed"), F.col("exact"))
    places = F.when(last == 0, F.array(shared)).when(F.col("exact") > 0, F.concat(indexing, asking)).otherwise(indexing)
    dealt = dealt.select("word", "n", "reversed", F.explode(places).alias("place")).select("word", "n", "reversed", "place.*")
    near = dealt.groupBy("block", "reversed").applyInArrow(_near_rows, "word string, near string, near_n bigint")
    return near.distinct()


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of each word of ``word, n``.

    Words are near if one inserted, deleted or replaced character makes them
    equal.  A word's form is its most frequent near word (of equal ones the
    first in code-point order) if that occurs at least ``times`` as often.
    Returns ``word, form, root`` (where following forms ends, the word itself if
    it has none), ``n, n_near, form_n``.  Null words are left out, repeated ones
    count once with their largest ``n``; an empty table gives no rows.
    """
    words = stored(words.where("word is not null").groupBy("word").agg(F.max("n").alias("n")), "words")
    # Of equally frequent near words the first: the larger counts go first as negative numbers.
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.rank") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    # Each turn doubles the way followed; a form is more frequent than its word, so no way is a circle.
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further")).where("root != further")
        ahead = materialize(roots.join(onward, "root", "left").select("word", "root", "further"))
        roots = ahead.select("word", F.coalesce("further", "root").alias("root"))
        if ahead.where("further is not null").isEmpty():
            break
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
