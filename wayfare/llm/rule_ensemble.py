"""Document quality classifier: a sparse logistic model over rules taken from trees.

A small forest proposes rules, each the conjunction of splits on one path from
a root.  Lasso logistic regression keeps the few that matter.  The fitted model
is a single column expression, so scoring needs no Python and no model server.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.quality_rules import measure
from wayfare.session import materialize

STATISTICS = [
    "n_words",
    "repeat_word_ratio",
    "mean_word_length",
    "symbols_per_word",
    "upper_case_ratio",
    "dup_line_ratio",
    "stop_word_ratio",
]


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Path = tuple[Condition, ...]


def tree_paths(description: str) -> set[Path]:
    """All paths from a root, given the text that Spark prints for a tree model."""
    found, path = set(), []
    for line in description.splitlines():
        split = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if split:
            depth = path_depth(len(split[1]), path)
            condition = Condition(STATISTICS[int(split[2])], split[3] == ">", float(split[4]))
            path[depth:] = [(len(split[1]), condition)]
            found.add(tuple(c for _, c in path))
    return found


def path_depth(indent: int, path: list[tuple[int, Condition]]) -> int:
    """How many conditions of ``path`` enclose a line with this indentation."""
    return sum(outer < indent for outer, _ in path)


class RuleEnsemble(NamedTuple):
    intercept: float
    weights: dict[Path, float]

    def score(self) -> Column:
        """Probability of good quality from the columns named in :data:`STATISTICS`."""
        total = F.lit(self.intercept)
        for path, weight in self.weights.items():
            total = total + F.when(_all(path), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _all(path: Path) -> Column:
    holds = F.lit(True)
    for condition in path:
        holds &= condition.column()
    return holds


def fit(examples: DataFrame, label: str, trees: int = 12, depth: int = 3, lasso: float = 0.001) -> RuleEnsemble:
    """Fit on rows that carry :data:`STATISTICS` and a 0/1 ``label`` (other labels are left out).

    With one class only, the model is a constant; without rows it is 0.5.
    """
    rows = materialize(
        examples.where(F.col(label).isin(0, 1)).select(
            F.col(label).cast("double").alias("label"), *[F.col(s).cast("double").alias(s) for s in STATISTICS]
        )
    )
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -5.0, 1.0: 5.0}[share], {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird")
    vectors = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    paths = sorted(tree_paths(forest.fit(vectors).toDebugString))
    if not paths:
        return RuleEnsemble(0.0, {})
    holds = [_all(path).cast("double") for path in paths]
    fired = materialize(rows.select("label", array_to_vector(F.array(*holds)).alias("features")))
    model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=50, standardization=False).fit(fired)
    weights = dict(zip(paths, map(float, model.coefficients), strict=True))
    return RuleEnsemble(float(model.intercept), {p: w for p, w in weights.items() if w})


def score_documents(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per input row: the id, ``held_out`` and ``score`` (higher: better quality).

    Every fifth document by checksum of its id is held out of training.  Only
    statistics of the text enter a score.  Null and empty texts are scored from
    zero counts; a null id is never held out and never labelled.
    """
    held_out = F.coalesce(F.crc32(F.col(doc).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    measured = measure(docs.select(F.col(doc), F.col(text)), text)
    table = materialize(
        measured.select(F.col(doc), held_out.alias("held_out"), *[F.col("measures")[s].alias(s) for s in STATISTICS])
    )
    known = labels.select(F.col(doc), F.col(label).alias("_label"))
    model = fit(table.where("not held_out").join(known, doc), "_label")
    return table.select(doc, "held_out", model.score().alias("score"))
