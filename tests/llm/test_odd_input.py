"""Inputs that operators over text must survive: huge items, long runs, repeated ids, clashing names, unseen hosts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wayfare.llm import decontamination, near_duplicates, personal_data, quality_rules, url_reputation


def test_benchmark_item_of_many_words(spark):
    """An item as long as a book is matched, and what is held of it does not grow with its length."""
    words = [f"w{i}" for i in range(100_000)]
    docs = [(1, " ".join(["x", *words[70_000:70_010], "y"])), (2, " ".join(words[5:14])), (3, " ".join(words[99_980:]))]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {tuple(map(str, row)) for row in found.collect()} == {
        ("1", "12", "10", "['7']"),
        ("2", "9", "0", "[]"),
        ("3", "20", "20", "['7']"),
    }
    held = decontamination._benchmark_keys(benchmark, "item_id", "text")
    assert held.agg(F.max(F.size("around"))).first()[0] == 2 * (decontamination.SPAN - 1) + decontamination.GRAM


def test_long_runs_are_decoded_in_bounded_groups():
    sizes = np.sort(np.array([1] * 2500 + [40] * 30 + [100_000, 300_000]))
    groups = [sizes[part] for part in personal_data._run_groups(sizes)]
    assert np.array_equal(np.concatenate(groups), sizes)
    assert all(len(g) <= personal_data.RUNS and (len(g) == 1 or len(g) * g.max() <= personal_data.CELLS) for g in groups)
    assert not list(personal_data._run_groups(sizes[:0]))


def test_runs_decode_like_whole_texts(monkeypatch):
    """Decoding only the doubtful runs, in small groups, gives the labels of decoding each whole text."""
    monkeypatch.setattr(personal_data, "CELLS", 12)
    model = personal_data.ConditionalRandomField.train(personal_data.EXAMPLES)
    # Addresses and tokens are made up.
    texts = [b"a1@b " * 40, b"plain words", b"", b"token = 9f86d081884c7d659a2feaa0c55ad015 and a@b c@d then", b"key: x"]
    for text, tagged in zip(texts, personal_data.tag_words(model, texts), strict=True):
        shapes = text.translate(personal_data.SHAPE).split()
        if not shapes:
            assert tagged == {}
            continue
        edge = personal_data.EDGE
        x = np.array([personal_data.shape_features(s) for s in [edge, *shapes, edge]], float)
        path = model.viterbi(model._emissions(x)[None], np.array([len(shapes)]))[0]
        assert tagged == {i: model.labels[label] for i, label in enumerate(path) if label}


def test_repeated_ids_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (2, "z other words than those"), (2, text), (2, text), (3, text + " end"), (4, None), (4, None), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 46, 1, True), (2, 46, 1, False), (3, 47, 1, False), (4, 0, 4, True), (None, 46, None, True)], key=str
    )


def test_columns_with_clashing_names_stay(spark):
    names = ["_words", "_lines", "_hashes", "_windows", "_counts", "_visible", "_measures", "_reputation", "measures"]
    table = spark.createDataFrame([("<b>one two</b>", "http://a.com/", *names)], ["html", "url", *names])
    outcomes = url_reputation.with_outcomes(table)
    assert outcomes.select(names).first() == tuple(names)
    judged = url_reputation.judge_urls(table, outcomes.withColumn("host", F.lit("a.com")), [])
    assert judged.select(names).first() == tuple(names)
    assert quality_rules.judge(table, text="html").select(names[:-1]).first() == tuple(names[:-1])


def test_stop_words_are_measured_against_the_text(spark):
    filler = [f"word{i}" for i in range(98)]
    docs = spark.createDataFrame([(1, " ".join(["the", "of", *filler])), (2, " ".join(["the"] * 3 + ["of", "to"] + filler[:95]))], "doc_id long, text string")
    found = {r["doc_id"]: (r["measures"]["stop_word_ratio"], r["kept"]) for r in quality_rules.judge(docs).collect()}
    assert found == {1: (0.02, False), 2: (0.05, True)}


def test_unseen_hosts_are_judged_by_their_neighbours(spark):
    """A new host under a bad domain is blocked, one under a good or unknown domain is not."""
    rows = [(f"h{i}.bad.com", True) for i in range(40) for _ in range(20)]
    rows += [(f"h{i}.good.com", False) for i in range(40) for _ in range(20)]
    rows += [("", True)] * 500 + [(None, True)] * 500
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    urls = ["http://new.bad.com/", "http://new.good.com/", "http://other.com/", "http://x.org/", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_reputation.judge_urls(pages, outcomes, []).collect()}
    assert found == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    nothing = url_reputation.judge_urls(pages, outcomes.where("false"), [])
    assert nothing.where("verdict = 'allow'").count() == len(urls)
