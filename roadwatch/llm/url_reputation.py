"""Judge pages by rules for addresses and, where none fits, by the reputation of their host.

Reputation is empirical Bayes: a host's rate of bad pages is a beta-binomial whose
prior is its registered domain's rate, whose prior is its suffix's, whose prior is
the overall rate. The registered domain is the name before the suffix; a suffix is the
last label, or the last two of hosts such as ``shop.co.uk``. How strongly each level holds to the one above is read from how
much the rates differ in the data. A host is blocked when even the lower bound of
its rate is above the limit, so a few bad pages do not condemn a small host.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
# Labels under which many countries register domains.
SECOND_LEVEL = "ac|co|com|edu|go|gov|ne|net|or|org"
SUFFIX = rf"(?:^|\.)((?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.]+)$"
DOMAIN = rf"(?:^|\.)([^.]+\.(?:(?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.]+))$"
ADDRESS = r"^[\d.]+$|^\["  # a numeric address has no domain above it
PORT = r":\d*$"
# Share of the spread that counts as difference between groups where the data cannot tell.
UNKNOWN_SPREAD = 0.1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """An address's host, A-Z lower-cased, and its path; both empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (such as ``example.com/de/``) that fits a host or its parents and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        of_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(of_host & path.startswith(slash + rule_path), F.lit(rule)).otherwise(found)
    return found


def host_reputation(pages: DataFrame) -> DataFrame:
    """The posterior of each host's rate of bad pages: ``host``, ``labelled``, ``rate``, ``deviation``.

    ``pages`` has ``host`` and ``bad`` (1, 0 or null for unlabelled). Hosts without
    labelled pages, and the empty host, have the rate of what stands above them.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    domain = F.regexp_extract("host", DOMAIN, 1)
    hosts = hosts.withColumn("domain", F.when((domain == "") | F.col("host").rlike(ADDRESS), F.col("host")).otherwise(domain))
    hosts = staged(hosts, "host-outcomes")
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    domains = domains.withColumn("suffix", F.regexp_extract("domain", SUFFIX, 1))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = ((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(overall)))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select("host", F.col("n").alias("labelled"), "rate", deviation.alias("deviation"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``rate``, drawn towards ``prior``, and ``strength``, the labelled pages that the prior is worth."""
    n, k, p = F.col("n"), F.col("k"), F.col("prior")
    spread = groups.agg(
        F.sum((k - n * p) * (k - n * p) - n * p * (1 - p)).alias("excess"), F.sum(n * (n - 1) * p * (1 - p)).alias("room")
    ).first()
    between = spread["excess"] / spread["room"] if spread["room"] else UNKNOWN_SPREAD
    strength = 1 / min(max(between, 1e-3), 0.999) - 1
    return groups.withColumn("strength", F.lit(strength)).withColumn("rate", (k + strength * p) / (n + strength))


def judged_pages(
    pages: DataFrame,
    rules: dict[str, str],
    url_col: str = "url",
    bad_col: str = "bad",
    limit: float = 0.5,
    deviations: float = 1.64,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The verdict is the rule's; without one, a host is blocked whose rate of bad
    pages exceeds ``limit`` by so many posterior deviations. Null addresses have
    an empty host, which is always allowed. A host has one reputation on all its
    ports. Columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    placed = pages.withColumns({"_bad": F.col(bad_col), "host": host, "path": path})
    placed = placed.withColumn("_site", F.regexp_replace("host", PORT, ""))
    known = host_reputation(placed.select(F.col("_site").alias("host"), F.col("_bad").alias("bad")))
    bad_hosts = known.where((F.col("rate") - deviations * F.col("deviation") > limit) & (F.col("host") != ""))
    by_host = F.when(F.col("_blocked"), BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], by_host) if rules else by_host
    return (
        placed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .join(bad_hosts.select(F.col("host").alias("_site"), F.lit(True).alias("_blocked")), "_site", "left")
        .withColumn("verdict", verdict)
        .drop("_bad", "_blocked", "_site")
    )
