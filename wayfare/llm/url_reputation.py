"""URL filter: explicit rules first, then the reputation of the host.

Reputation is the posterior share of bad pages.  A host's own outcomes are
shrunk towards its registered domain, the domain towards its suffix, and the
suffix towards all pages, so a host seen twice is judged mostly by its
neighbours and a host seen often by itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.quality_rules import Rule, measure, passes
from wayfare.llm.text import lower_ascii, spare_names
from wayfare.session import materialize


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


# A page counts as bad when its visible text breaks one of these.
PAGE_RULES = [
    Rule("symbols_per_word", None, 0.2),
    Rule("upper_case_ratio", None, 0.5),
    Rule("repeat_word_ratio", None, 0.5),
]
# Suffixes of more than one label under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: list[UrlRule], field: str) -> Column:
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = on_host & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, field))).otherwise(chosen)
    return chosen


def with_outcomes(pages: DataFrame, html: str = "html", rules: list[Rule] = PAGE_RULES) -> DataFrame:
    """``pages`` plus the boolean ``bad``, judged on the text left without markup."""
    visible, measures = spare_names(pages, "visible", "measures")
    unmarked = F.regexp_replace(html, "(?is)<(script|style)\\b.*?</\\1>|<[^>]*>", " ")
    judged = measure(pages.withColumn(visible, unmarked), visible, measures)
    return judged.withColumn("bad", ~passes(rules, measures)).drop(visible, measures)


def _strength(groups: DataFrame, parent_share: str) -> float:
    """Pseudo-observations of a beta prior, by the method of moments over the groups' outcomes."""
    p, n = F.col(parent_share), F.col("n")
    spread = groups.where("n > 0").agg(
        F.sum(n * F.pow(F.col("n_bad") / n - p, 2)).alias("between"),
        F.sum(p * (1 - p)).alias("chance"),
        F.sum(n * p * (1 - p)).alias("within"),
        F.sum("n").alias("n"),
    ).first()
    if not spread["n"] or not spread["within"]:
        return 1.0
    excess = (spread["between"] - spread["chance"]) / spread["n"]
    variance = spread["within"] / spread["n"]
    return min(max(variance / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per host: outcomes, posterior mean and standard deviation of its share of bad pages.

    ``outcomes`` has ``host`` and a boolean ``bad``.  A host whose rows all have a
    null ``bad`` has no outcomes and is judged as its registered domain, or else
    its suffix, leads to expect.  Rows without a host are left out.  Counting is a partial aggregate, so a host with most of the pages
    costs no more than any other.
    """
    name = F.regexp_replace("host", ":[0-9]*$", "")
    suffix = F.lit(None)
    for long in LONG_SUFFIXES:
        suffix = F.when(name.endswith("." + long), F.lit(long)).otherwise(suffix)
    suffix = F.coalesce(suffix, F.substring_index(name, ".", -1))
    rest = F.expr("left(name, greatest(length(name) - length(suffix) - 1, 0))")
    hosts = materialize(
        outcomes.where("host != ''")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.count_if("bad").alias("n_bad"))
        .withColumn("name", name)
        .withColumn("suffix", suffix)
        .withColumn("domain", F.concat_ws(".", F.substring_index(rest, ".", -1), "suffix"))
        .drop("name")
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")).first()
    level, prior = hosts, F.lit((total["n_bad"] or 0) / (total["n"] or 1))
    shares = None
    for key in ("suffix", "domain"):
        keys = ["suffix"] if key == "suffix" else ["suffix", "domain"]
        groups = level.groupBy(keys).agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
        groups = groups.withColumn("parent", prior) if shares is None else groups.join(shares, "suffix")
        m = _strength(groups, "parent")
        shares = groups.select(*keys, ((F.col("n_bad") + m * F.col("parent")) / (F.col("n") + m)).alias("share"))
        if key == "suffix":
            shares = shares.withColumnRenamed("share", "parent")
    priors = hosts.join(shares.drop("suffix"), "domain")
    m = _strength(priors, "share")
    a, b = F.col("n_bad") + m * F.col("share"), F.col("n") - F.col("n_bad") + m * (1 - F.col("share"))
    return priors.select(
        "host",
        "n",
        "n_bad",
        (a / (a + b)).alias("bad_share"),
        F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))).alias("bad_share_sd"),
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[UrlRule],
    url: str = "url",
    max_bad_share: float = 0.5,
    z: float = 1.64,
) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest rule that fits decides; else a host is blocked when even the
    lower posterior bound of its bad share (``z`` standard deviations below the
    mean) exceeds ``max_bad_share``.  Hosts without outcomes are judged by those of
    their registered domain, suffix or all pages, whichever is nearest.  Urls
    without a host are allowed.  One row per input row; clashing input columns are replaced.
    """
    found = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    unseen = found.select("host", F.lit(None).cast("boolean").alias("bad"))
    known = host_reputation(outcomes.select("host", "bad").unionByName(unseen))
    (reputation,) = spare_names(found, "reputation")
    blocked = known.where(F.col("bad_share") - z * F.col("bad_share_sd") > max_bad_share)
    blocked = blocked.select("host", F.lit("block").alias(reputation))
    return (
        found.withColumn("rule", _matching_rule(rules, "name"))
        .join(blocked, "host", "left")
        .withColumn(
            "verdict", F.coalesce(_matching_rule(rules, "verdict"), F.col(reputation), F.lit("allow"))
        )
        .drop(reputation)
    )
