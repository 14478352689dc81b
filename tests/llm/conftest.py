"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, long, repeated and near-copied texts, with an extra column of a clashing name."""
    rng = random.Random(7)
    words = ["the", "of", "und", "été", "Ab", "x1", "a.b", "漢字", "river", "stone", "light", "paper"]

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(["", "s", "ly", "7"]) for _ in range(n))

    base = prose(150)
    texts = [None, "", " \n\t ", "one", "One", "a b c", base, base, base + " end", prose(60) + "\n" + base, "y" * 5000]
    texts += [prose(rng.randrange(5, 120)) for _ in range(15)] + [base[:300] * 3, "ab" * 120, prose(4000)]
    near = base.split()
    texts += [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in range(5, 140, 15)]
    rows = [(i, t, "kept by nobody") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")
