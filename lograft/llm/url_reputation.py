"""URL filtering by rules and by host reputation.

Pages with a known outcome give each host a share of good pages.  The share is
shrunk through beta-binomial priors: the suffix (``com``) informs the registered
domain, which informs the host.  Hosts whose share of good pages is surely low
are blocked.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "com.br", "co.in")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (like ``example.org/es/``) whose host is the URL's or a parent of it and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """Public suffix and registered domain of a host, its port left out."""
    labels = F.split(F.regexp_replace(host, r":\d*\z", ""), r"\.")
    last_two = F.array_join(F.slice(F.concat(F.array(F.lit("")), labels), -2, 2), ".")
    width = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return tail(width), tail(width + 1)


def _strength(level: DataFrame, parent_mean: Column, default: float) -> float:
    """How many pages a parent's share is worth as a prior, from how far children's shares lie apart (method of moments)."""
    expected = parent_mean * (1 - parent_mean)
    row = level.filter((F.col("n") >= 2) & (expected > 0)).agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - parent_mean) ** 2).alias("spread"),
        F.sum(expected).alias("sampling"), F.sum(F.col("n") * expected).alias("full"),
    ).first()
    if not row["full"] or row["full"] <= row["sampling"]:
        return default
    overlap = (row["spread"] - row["sampling"]) / (row["full"] - row["sampling"])
    return default if overlap <= 0 else min(max(1 / overlap - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, default_strength: float = 10.0, deviations: float = 1.645) -> dict[str, DataFrame]:
    """Upper bounds of the share of good pages by ``host``, ``domain``, ``suffix`` and, in one row, over ``all``.

    ``outcomes`` has ``host`` and ``good`` (boolean; NULL teaches nothing).  A bound lies ``deviations`` standard
    deviations above the posterior's mean.  Without any outcome the prior is even.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = outcomes.filter(F.col("good").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good")
    ).select("host", suffix.alias("suffix"), domain.alias("domain"), "n", "good")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    levels: dict[str, DataFrame] = {}
    parent: DataFrame | None = None
    above: str | None = None
    for level in ("suffix", "domain", "host"):
        keys = [level] + ([above] if above else [])
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parent is None:
            counts = counts.withColumn("prior", F.lit(mean))
        else:
            counts = counts.join(parent.select(above, F.col("mean").alias("prior")), above)
        k = _strength(counts, F.col("prior"), default_strength)
        a, n = F.col("good") + k * F.col("prior"), F.col("n") + k
        p = a / n
        parent = counts.select(level, p.alias("mean"), (p + deviations * F.sqrt(p * (1 - p) / (n + 1))).alias("bound"))
        levels[level], above = parent.select(level, "bound"), level
    bound = mean + deviations * (mean * (1 - mean) / (default_strength + 1)) ** 0.5
    levels["all"] = outcomes.sparkSession.range(1).select(F.lit(bound).alias("bound"))
    return levels


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url", least_good: float = 0.5,
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bound`` for every row.

    ``rules`` are (``allow`` or ``block``, rule); the longest fitting rule decides.  Elsewhere the host's reputation
    decides: it is blocked if even the upper bound of its share of good pages is under ``least_good``.  Hosts without
    outcomes use their domain's bound, then their suffix's, then the overall one.  ``outcomes`` (``host``, ``good``)
    are labelled pages; by default the pages that a rule decides are the labelled ones.  NULL URLs and URLs without
    ``://`` have an empty host and path and are judged by the overall share.
    """
    u = F.col("url")
    judged = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", host_of(u).alias("host"), path_of(u).alias("path")
    ).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for verdict, rule in rules:
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    judged = judged.withColumn("by_rule", by_rule)
    if outcomes is None:
        outcomes = judged.select("host", (F.col("by_rule") == "allow").alias("good"))
    levels = host_reputation(outcomes)
    suffix, domain = suffix_and_domain(F.col("host"))
    # Bounds are looked up for each distinct host, so that a host with many pages is looked up once.
    hosts = judged.filter(F.col("by_rule").isNull()).select("host").distinct().select("host", suffix.alias("suffix"), domain.alias("domain"))
    overall = levels["all"].first()["bound"]
    for level in ("host", "domain", "suffix"):
        hosts = hosts.join(levels[level].withColumnRenamed("bound", f"{level}_bound"), level, "left")
    bounds = hosts.select("host", F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(overall)).alias("bound"))
    verdict = F.coalesce("by_rule", F.when(F.col("bound") < least_good, F.lit("block")).otherwise(F.lit("allow")))
    return judged.join(bounds, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bound")
