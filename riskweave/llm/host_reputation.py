"""URL filtering by rules first and host reputation second.

A reputation is the share of a host's pages that turned out bad. Few pages say
little, so each host's share is shrunk towards its registered domain's, that
towards its suffix's, and that towards the overall share, by beta-binomial
priors whose strength is estimated from how much the groups of a level differ.
A host is blocked only when even the lower bound of its posterior is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: (verdict, host and path prefix). The longest rule that fits a URL decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Suffixes of two labels under which domains are registered.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp", "com.br", "com.mx", "com.ar", "co.in", "co.za", "com.tr", "com.cn")
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z as a-z, else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """A struct of ``verdict`` and ``rule`` of the longest rule that fits, or null.

    A rule holds for its host and all subdomains, on paths with its prefix.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, prefix = rule.partition("/")
        match = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        fits.append(F.when(match, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, rule: string>")


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    labels = F.split(host, r"\.")
    double = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").isin(*DOUBLE_SUFFIXES)
    suffix = F.when(double, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))
    return F.when(double, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)), suffix


def _strength(groups: DataFrame) -> float:
    """How many pages a prior weighs, by the moments of the groups' bad shares.

    Groups that differ no more than chance would make them get a strong prior.
    """
    share = F.col("bad") / F.col("n")
    total = groups.where("n > 0").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") ** 2).alias("squares"),
        F.sum("bad").alias("bad"), F.sum(F.col("n") * share**2).alias("spread"),
    ).first()
    if not total["n"] or total["groups"] < 2 or total["n"] == total["groups"]:
        return 10.0
    mean = total["bad"] / total["n"]
    within = mean * (1 - mean)
    between = (total["spread"] - total["n"] * mean**2 - within * (total["groups"] - 1)) / (total["n"] - total["squares"] / total["n"])
    return min(1000.0, max(1.0, within / between - 1)) if between > 0 else 1000.0


def host_reputations(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host of ``pages``: labelled pages ``n``, their posterior ``bad_share``
    and its lower bound ``bad_at_least``.

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1, null unknown). Pages are
    counted per host before anything is shuffled by host.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host")).join(outcomes.select("page_id", F.col("bad").cast("double")), "page_id", "left")
    hosts = judged.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
    domain, suffix = _levels(F.col("host"))
    hosts = hosts.select("*", domain.alias("domain"), suffix.alias("suffix")).persist()
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    prior = ((overall["bad"] or 0) + 1) / ((overall["n"] or 0) + 2)

    def shrunk(groups: DataFrame, strength: float, towards: Column, name: str) -> DataFrame:
        return groups.withColumn(name, (F.col("bad") + strength * towards) / (F.col("n") + strength))

    by_suffix = shrunk(suffixes, _strength(suffixes), F.lit(prior), "suffix_share").select("suffix", "suffix_share")
    by_domain = shrunk(domains.join(by_suffix, "suffix"), _strength(domains), F.col("suffix_share"), "domain_share").select("domain", "domain_share")
    strength = _strength(hosts)
    by_host = shrunk(hosts.join(by_domain, "domain"), strength, F.col("domain_share"), "bad_share")
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + strength + 1))
    return by_host.select("host", "n", "bad_share", F.greatest(F.lit(0.0), F.col("bad_share") - BOUND_DEVIATIONS * deviation).alias("bad_at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page row.

    The longest fitting rule decides; without one the host's reputation does. A
    null URL, or one without ``://``, has an empty host and path, and shares
    the reputation of all such pages. Repeated rows get equal verdicts.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("fit"))
    reputation = host_reputations(pages, outcomes).select("host", F.when(F.col("bad_at_least") > max_bad_share, "block").otherwise("allow").alias("reputation"))
    return parsed.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "reputation", F.lit("allow")).alias("verdict")
    )
