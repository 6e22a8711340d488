"""Judge URLs by explicit host and path rules, and by association rules mined from them.

URLs that an explicit rule decides are the labelled examples.  FP-growth finds
combinations of URL tokens that go along with one verdict; a URL without an
explicit rule takes the verdict of the strongest combination that it holds.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"
_VERDICT = "verdict="
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class Combination(NamedTuple):
    """Tokens that go along with a verdict, and how surely."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _CAPITALS, _SMALL), path


def explicit_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of its host, parts of its path, names in its query; numbers are left out."""
    def named(kind: str, values: Column) -> Column:
        worded = F.filter(values, lambda v: v.rlike(r"[^\d]"))
        return F.transform(worded, lambda v: F.concat(F.lit(kind), v))

    query = F.regexp_extract_all(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), 1)
    return F.array_distinct(F.concat(named("host:", F.split(host, r"\.")), named("path:", F.split(path, r"[/._-]+")),
                                     named("query:", query)))


def mine(examples: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[Combination]:
    """Token combinations that imply a verdict, from rows of ``tokens`` and ``verdict``.

    A combination is dropped if a part of it is as sure.  Their number is
    bounded by the least support, whatever the number of rows.
    """
    items = examples.where("verdict is not null").select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    if items.isEmpty():
        return []
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items)
    rows = model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT)).collect()
    kept: list[Combination] = []
    for r in sorted(rows, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        new = Combination(frozenset(r.antecedent), r.consequent[0][len(_VERDICT):], r.confidence, r.support)
        if not any(k.tokens < new.tokens and k.verdict == new.verdict and k.confidence >= new.confidence for k in kept):
            kept.append(new)
    return kept


def strongest_verdict(combinations: list[Combination]):
    """Column function: the verdict of the surest combination that an array of tokens holds, else null.

    An inverted index leads from each token to the combinations that it is
    part of; one whose tokens have all been counted applies.
    """
    ordered = sorted(combinations, key=lambda c: (-c.confidence, -c.support, sorted(c.tokens), c.verdict))
    index = defaultdict(list)
    for i, combination in enumerate(ordered):
        for token in combination.tokens:
            index[token].append(i)

    def judge(tokens: list[str] | None) -> str | None:
        missing: dict[int, int] = {}
        best = len(ordered)
        for token in tokens or ():
            for i in index.get(token, ()):
                missing[i] = missing.get(i, len(ordered[i].tokens)) - 1
                if not missing[i]:
                    best = min(best, i)
        return ordered[best].verdict if best < len(ordered) else None

    def run(tokens: pa.Array) -> pa.Array:
        return pa.array([judge(t) for t in tokens.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``; columns of these names are replaced."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("_rule", explicit_rule(rules, F.col("host"), F.col("path")))
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path"))
    mined = mine(parsed.select(tokens.alias("tokens"), F.col("_rule.verdict").alias("verdict")))
    verdict = F.coalesce("_rule.verdict", strongest_verdict(mined)(tokens), F.lit(DEFAULT_VERDICT))
    return parsed.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_rule")
