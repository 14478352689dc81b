"""Ready-to-run jobs over a folder of tables: each applies one operator to a whole table.

Texts, spans and formatted conversations are summed up as digests, so results
stay small and two runs can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import (
    chat_format,
    collocations,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    rule_ensemble,
    sentencepiece_codec,
    spelling,
    substring_dedup,
    url_reputation,
)
from wayfare.llm.url_reputation import UrlRule

URL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that also start earlier."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return found.drop("kept_text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    scored = rule_ensemble.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its url: explicit rules, then the reputation of its host."""
    pages = _table(spark, folder, "pages")
    outcomes = url_reputation.with_outcomes(pages).select(url_reputation.host_of(F.col("url")).alias("host"), "bad")
    judged = url_reputation.judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words."""
    leaks = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def key(s: Column) -> Column:
        place = F.array_position(kinds, s["kind"])
        text = F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        # Kinds that have no pattern come last.
        return F.struct(s["start"], F.when(place > 0, place).otherwise(99), text.alias("text"))

    return F.array_join(F.transform(F.sort_array(F.transform(spans, key)), lambda s: s["text"]), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or secrets."""
    found = personal_data.annotate(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which one of it to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    return sentencepiece_codec.encode(_table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (``conv_id, turn, role, text``) and sums up what reading them back gives."""
    formatted = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_part(F.col("text"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                read = chat_format.parse_turns(text)
                whole = "".join(f"{t.role}\n{t.text}\n" for t in read)
                learned = "".join(chat_format.unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, learned)]
                rows.append((row["conv_id"], len(read), digests[0], len(learned), digests[1], len(text)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "kept").select(
        "doc_id", *counts, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words hold together most firmly."""
    return collocations.collocations(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of half as many words again takes of each document."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def word_forms(docs: DataFrame) -> DataFrame:
    """The usual spelling of each word of five letters or more that occurs three times in ``docs``."""
    words = spelling.word_counts(docs)
    return spelling.spelling_variants(words.where((F.char_length("word") >= 5) & (F.col("n") >= 3)))
