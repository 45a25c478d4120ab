"""Filtering urls by rules and by the reputation of their hosts.

A host with few labelled pages says little by itself, so its rate of bad pages
is shrunk towards that of its registered domain, the domain's towards that of
its suffix, and the suffix's towards the rate of all pages. Each level is a
beta-binomial prior whose strength is estimated from how much the groups below
it differ (empirical Bayes). A host is blocked only if even the lower bound of
its posterior rate is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, packed, stored, unpacked

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the path, query or fragment, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``rule, verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _prior(level: DataFrame, rate: Column) -> Column:
    """How many pages a prior weighs, from the spread of the groups' rates around ``rate`` (moments)."""
    n, k = F.sum("pages"), F.count(F.lit(1))
    spread = F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - rate, 2))
    # A single group has no spread to learn from.
    between = F.try_divide(spread - (k - 1) * rate * (1 - rate), n - F.sum(F.col("pages") * F.col("pages")) / n)
    weight = F.try_divide(rate * (1 - rate), between) - 1
    return F.coalesce(F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1e4), weight))), F.lit(1e4))


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = (), margin: float = 1.645) -> DataFrame:
    """``host, rate, lower`` for every host of ``outcomes(host, bad)``, where ``bad`` is 1, 0 or null.

    ``suffixes`` names those of more than one part (such as ``co.uk``); all
    others are the host's last part. ``lower`` is the posterior mean less
    ``margin`` posterior standard deviations.
    """
    parts = F.split("host", r"\.")
    tail = lambda n: F.array_join(F.slice(parts, F.greatest(F.lit(1), F.size(parts) - n + 1), n), ".")
    size = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        known = tail(n).isin([suffix for suffix in suffixes if suffix.count(".") + 1 == n])
        size = F.when((F.size(parts) > n) & known, n).otherwise(size)
    hosts = stored(
        outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("suffix", tail(size)).withColumn("domain", tail(size + 1)),
        "host-outcomes",
    )
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    tops = domains.groupBy("suffix").agg(*sums)
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = F.lit((total[0] or 0) / total[1] if total[1] else 0.5)
    weights = [level.where("pages > 0").agg(_prior(level, overall)).first()[0] for level in (tops, domains, hosts)]
    shrunk = lambda prior, weight: (F.col("bad") + prior * weight) / (F.col("pages") + weight)
    tops = tops.select("suffix", shrunk(overall, weights[0]).alias("suffix_rate"))
    domains = domains.join(tops, "suffix").select("domain", shrunk(F.col("suffix_rate"), weights[1]).alias("domain_rate"))
    rate = shrunk(F.col("domain_rate"), weights[2])
    return hosts.join(domains, "domain").select("host", "pages", rate.alias("rate")).select(
        "host", "rate", (F.col("rate") - margin * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + weights[2] + 1))).alias("lower")
    )


def judge_urls(
    pages: DataFrame, rules: list[Rule], most_bad: float = 0.3, url_col: str = "url", bad_col: str = "bad", suffixes: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest fitting rule decides. Elsewhere a page is blocked if the lower
    bound of its host's rate of bad pages exceeds ``most_bad``. ``bad_col``
    holds known outcomes (1 or 0) and is null for most pages. A url that is
    null or has no ``://`` has an empty host and path, which is a host like any
    other. ``suffixes`` names the public suffixes of more than one part. Input
    columns of the new names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    pages = pages.drop(*added)
    url = column(url_col)
    parsed = pages.select(packed(pages, set()).alias("row"), column(bad_col).cast("int").alias("bad"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).join(
        host_reputation(parsed.select("host", "bad"), suffixes), "host", "left"
    )
    by_host = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return judged.select(
        *unpacked(pages, "row", {}), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict")
    )
