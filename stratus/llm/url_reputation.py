"""Filter URLs by explicit rules and by the learned reputation of their host.

Labelled page outcomes (good or bad) are counted per host.  A host with few
outcomes says little by itself, so its good rate is shrunk towards that of
its registered domain, the domain's towards its public suffix, and the
suffix's towards the overall rate.  Each step is a beta-binomial model whose
prior strength is estimated from the data (how much more the children differ
than chance alone explains).  A host is blocked only when even the upper bound
of its posterior good rate lies below the required rate.

Everything is built from DataFrame functions.  Outcomes are reduced to one
row per host before any other step, so a host with a third of all pages costs
one partial count per task.

NULL or malformed URLs have an empty host and path and get the overall
reputation.  Repeated rows are judged one by one and all columns of the input
are kept; an empty input gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import saved

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Public suffixes of two labels under which anyone can register a name; every
# other suffix is taken to be the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
    "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains and a path prefix, e.g. ``net/``."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL without query and fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as struct(pattern, verdict); NULL when none does."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        value = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(host, path), value).otherwise(chosen)
    return chosen


def _levels(host: Column) -> list[Column]:
    """Registered domain and public suffix of a host (port and user name ignored)."""
    labels = F.split(F.regexp_replace(host, r"^[^@]*@|:[0-9]*$", ""), r"\.")
    last_two = F.array_join(F.slice(labels, -2, 2), ".")
    two = (F.size(labels) > 2) & last_two.isin(*TWO_LABEL_SUFFIXES)
    is_address = host.rlike(r"^[0-9.]+(:[0-9]*)?$")

    def tail(n: int) -> Column:
        return F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")).otherwise(F.array_join(labels, "."))

    return [
        F.when(is_address, host).when(two, tail(3)).otherwise(tail(2)).alias("domain"),
        F.when(is_address, F.lit("")).when(two, last_two).otherwise(tail(1)).alias("suffix"),
    ]


def _prior_strength(groups: DataFrame, mean: Column) -> float:
    """Beta prior strength for groups (good, n) around ``mean``, by the method of moments.

    The squared deviation of a group, in units of its binomial variance, has the
    expectation 1 + (n - 1) * r, with r the correlation within groups; the
    strength is (1 - r) / r.  Without groups of two or more, r is taken as 0.1.
    """
    deviation = F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2) / (mean * (1 - mean))
    row = groups.where("n > 0").agg(F.sum(deviation - 1).alias("excess"), F.sum(F.col("n") - 1).alias("pairs")).first()
    r = row.excess / row.pairs if row.pairs else 0.1
    r = min(max(r, 0.001), 0.999)
    return (1 - r) / r


def host_reputation(hosts: DataFrame, outcomes: DataFrame, confidence_z: float = 1.645) -> DataFrame:
    """(host, outcomes, good_rate, low, high) for every distinct host.

    ``outcomes`` has ``url`` and the boolean ``good``; rows with a NULL in
    either are ignored.  ``low`` and ``high`` are the posterior mean plus and
    minus ``confidence_z`` posterior standard deviations.
    """
    known = outcomes.where("url IS NOT NULL AND good IS NOT NULL").select(url_host(F.col("url")).alias("host"), "good")
    per_host = saved(
        known.groupBy("host").agg(F.count_if("good").alias("good"), F.count(F.lit(1)).alias("n"))
        .select("*", *_levels(F.col("host"))), "host_outcomes")
    total = per_host.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)

    def summed(*keys: str) -> DataFrame:
        return per_host.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))

    def shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
        k = _prior_strength(groups, prior)
        return groups.withColumn(name, (F.col("good") + k * prior) / (F.col("n") + k)).drop("good", "n")

    suffixes = shrunk(summed("suffix"), F.lit(overall), "suffix_rate")
    domains = shrunk(summed("domain", "suffix").join(suffixes, "suffix"), F.col("suffix_rate"), "domain_rate")
    domains = domains.select("domain", "domain_rate")
    strength = _prior_strength(per_host.join(domains, "domain"), F.col("domain_rate"))

    prior = F.coalesce("domain_rate", "suffix_rate", F.lit(overall))
    good, n = F.coalesce("good", F.lit(0)), F.coalesce("n", F.lit(0))
    a, b = good + strength * prior, n - good + strength * (1 - prior)
    rate, spread = a / (a + b), F.sqrt(a * b / ((a + b + 1) * F.pow(a + b, 2)))
    return (
        hosts.select("host").distinct().select("host", *_levels(F.col("host")))
        .join(per_host.select("host", "good", "n"), "host", "left")
        .join(domains, "domain", "left")
        .join(suffixes, "suffix", "left")
        .select("host", n.alias("outcomes"), rate.alias("good_rate"), (rate - confidence_z * spread).alias("low"),
                (rate + confidence_z * spread).alias("high"))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], min_good_rate: float = 0.5,
               url: str = "url") -> DataFrame:
    """(row, judged): every row of ``pages`` with its host, path, rule, verdict, good_rate, low and high."""
    host = url_host(F.col(url))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), url_path(F.col(url)).alias("path"))
    # Saved first, so the pages of a host that holds a third of them can be split over tasks in the join.
    reputation = saved(host_reputation(pages.select(host.alias("host")), outcomes), "host_reputation")
    rule = first_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("high") < min_good_rate, "block").otherwise("allow")
    found = parts.join(reputation, "host", "left").withColumn("rule", rule)
    return found.select("row", F.struct(
        "host", "path", F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", learned).alias("verdict"),
        "good_rate", "low", "high").alias("judged"))
