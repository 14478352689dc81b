"""Rule-based document filter: a table of thresholds evaluated as plain column expressions.

Every measure is a built-in expression over the text, so a document is judged
where it is read: no shuffle, no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.text import blank_separated_words, spare_names

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on", "as", "was",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "nicht", "im",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "du", "est",
    "el", "los", "las", "y", "del", "por", "con", "para", "se", "una", "su", "al",
]


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; ``None`` leaves that side open."""

    measure: str
    low: float | None
    high: float | None


# What a document must satisfy to count as prose.
DEFAULT_RULES = [
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_length", 2, 12),
    Rule("symbols_per_word", None, 0.2),
    Rule("upper_case_ratio", None, 0.5),
    Rule("dup_line_ratio", None, 0.5),
    # About one word in six of labelled prose is a stop word, and never fewer than one in twenty.
    Rule("stop_word_ratio", 0.04, None),
]


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def _three_word_windows(hashes: Column) -> Column:
    """One 64-bit hash per run of three consecutive words."""
    size = F.size(hashes)
    pairs = F.zip_with(hashes, F.slice(hashes, 2, size), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(hashes, 3, size), lambda a, b: F.xxhash64(a, b))
    return F.slice(triples, 1, F.greatest(size - 2, F.lit(0)))


def _n_repeat_words(windows: Column) -> Column:
    """Words covered by a three-word window whose hash occurs at least twice in ``windows``."""
    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def covered(entries: Column) -> Column:
        repeated = F.filter(
            entries,
            lambda e, j: F.coalesce(e["w"] == F.get(entries, j - 1)["w"], F.lit(False))
            | F.coalesce(e["w"] == F.get(entries, j + 1)["w"], F.lit(False)),
        )
        spans = F.transform(repeated, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    # The sorted array is bound once to a lambda variable instead of being recomputed per element.
    marked = F.get(F.transform(F.array(ordered), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), marked).otherwise(0)


def measure(docs: DataFrame, text: str = "text", name: str = "measures") -> DataFrame:
    """``docs`` plus one struct column called ``name`` with counts and ratios of each text.

    Null text counts as empty, and every count and ratio of an empty text is 0.
    Only an input column of that very name is replaced.
    """
    words, lines, hashes, windows, counts = spare_names(docs, "words", "lines", "hashes", "windows", "counts")
    body = F.coalesce(F.col(text), F.lit(""))
    staged = (
        docs.withColumn(words, blank_separated_words(F.col(text)))
        .withColumn(
            lines, F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        )
        .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(windows, _three_word_windows(F.col(hashes)))
        .withColumn(
            counts,
            F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _n_repeat_words(F.col(windows)).cast("long").alias("n_repeat_words"),
                (F.char_length(body) - F.char_length(F.regexp_replace(body, "[A-Z]+", ""))).alias("n_upper"),
                F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            ),
        )
    )
    c = F.col(counts)
    return staged.withColumn(
        name,
        F.struct(
            *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            _ratio(c["n_repeat_words"], c["n_words"]).alias("repeat_word_ratio"),
            _ratio(c["word_chars"], c["n_words"]).alias("mean_word_length"),
            _ratio(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            _ratio(c["n_upper"], c["word_chars"]).alias("upper_case_ratio"),
            _ratio(c["n_dup_lines"], c["n_lines"]).alias("dup_line_ratio"),
            _ratio(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"),
        ),
    ).drop(words, lines, hashes, windows, counts)


def passes(rules: list[Rule], measures: str = "measures") -> Column:
    """The threshold table as one boolean expression."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(measures)[rule.measure]
        if rule.low is not None:
            verdict &= value >= rule.low
        if rule.high is not None:
            verdict &= value <= rule.high
    return verdict


def judge(docs: DataFrame, rules: list[Rule] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """``docs`` plus ``measures`` and the boolean ``kept``, one row per input row.

    Input columns called ``measures`` or ``kept`` are replaced.  Null and empty
    texts fail the word minimum.  Repeated rows are judged alike.
    """
    return measure(docs, text).withColumn("kept", passes(rules))
