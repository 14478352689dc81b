"""The ready-to-run jobs and the corpus pipeline over small tables with planted cases."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from wayfare.llm import queries


def prose(seed, n=120):
    """Made-up text that reads like prose to the rules: short words, some of them stop words."""
    rng = random.Random(seed)
    nouns = ["river", "stone", "light", "paper", "garden", "winter", "letter", "island", "window", "market", "bridge", "valley"]
    return " ".join(rng.choice(["the", "of", "and"]) if i % 4 == 0 else f"{rng.choice(nouns)}{rng.choice('abcdefgh')}" for i in range(n))


# Addresses, numbers and tokens are made up.
PRIVATE = "Mail jo@mail.example.com or x@y, host 10.0.0.1 not 300.1.1.1, card 4539 5787 6362 1486, call +1 (555) 555-0100 é "
TEXTS = {
    1: prose(1),
    2: prose(2),
    3: prose(2) + " end",  # nearly the same as 2
    4: prose(4),  # holds a benchmark passage
    5: PRIVATE + prose(5),
    6: "buy now " * 60,
    7: None,
    8: "",
    9: "%%% ### " * 80,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, "en", "web", t, len(t or "")) for i, t in TEXTS.items()]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n_chars long")
    documents.write.parquet(f"{root}/documents.parquet")
    leaked = " ".join(TEXTS[4].split()[30:60])
    items = [(11, leaked), (2, "unseen " + leaked), (3, "not in any text"), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == before, name
        kept.append({row["doc_id"] for row in docs.select("doc_id").collect()})
    assert kept == [{1, 2, 3, 4, 5}, {1, 2, 4, 5}, {1, 2, 5}, {1, 2, 5}]
    clean = {row["doc_id"]: (row["text"], row["n_chars"]) for row in docs.collect()}
    assert clean[1] == (TEXTS[1], len(TEXTS[1]))
    assert "[EMAIL]" in clean[5][0] and "jo@mail" not in clean[5][0] and clean[5][1] == len(clean[5][0])


def test_pipeline_gives_tokens_of_what_is_left(spark, folder):
    assert {row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()} == {1, 2, 5}


def test_pipeline_of_no_documents(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_leak_digests(spark, folder):
    found = {row["doc_id"]: tuple(row)[1:] for row in queries.benchmark_leaks(spark, folder).collect()}
    words = {i: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for i, t in TEXTS.items()}
    want = {i: (n, 0, 0, digest(""), False) for i, n in words.items()}
    want[4] = (words[4], 30, 2, digest("11,2"), True)
    assert found == want


def luhn(digits):
    total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def plain_patterns(text):
    """``kind:start:end`` of everything the fixed patterns match, by plain search."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = []
    for place, (kind, (pattern, fits)) in enumerate(kinds.items()):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if fits(m[0])]
    return [span for _, _, span in sorted(found)]


def test_personal_data_digests(spark, folder):
    for row in queries.personal_data_spans(spark, folder).collect():
        want = plain_patterns(TEXTS[row["doc_id"]] or "")
        counts = tuple(sum(s.startswith(k) for s in want) for k in ("email", "ip", "card", "phone"))
        assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == counts
        assert row["base_sha256"] == digest(",".join(want))
        spans = row["spans"].split(",") if row["spans"] else []
        assert set(want) <= set(spans) and spans == sorted(spans, key=lambda s: int(s.split(":")[1]))
        assert counts == ((1, 1, 1, 1) if row["doc_id"] == 5 else (0, 0, 0, 0))


def test_rule_verdicts(spark, folder):
    found = {row["doc_id"]: (row["base_failed"], row["kept"]) for row in queries.document_rules(spark, folder).collect()}
    good = dict.fromkeys((1, 2, 3, 4, 5), (False, True))
    assert found == good | dict.fromkeys((6, 7, 8, 9), (True, False))
