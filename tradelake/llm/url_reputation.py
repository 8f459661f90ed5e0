"""Filtering of web pages by the reputation of their hosts.

The caller may label the outcomes of pages. Without labels a page counts as bad if a rule blocks it and
as good otherwise. A host's share of bad pages, whatever their paths, follows a beta-binomial model whose prior is the posterior of its registered domain, whose prior in turn
is that of its suffix, then of all pages. How strongly a level leans on the one above comes from
how much the shares below it really differ. A page without a rule is blocked only if the lower
bound of its host's posterior share lies above the limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path prefix: verdict. A rule fits the host and its subdomains; the longest wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
BLOCKED_SHARE = 0.5
#: Standard deviations from a posterior's mean to its bound.
BOUND = 1.645


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, blocked_share: float = BLOCKED_SHARE,
                outcomes: DataFrame | None = None) -> DataFrame:
    """Allow or block the url of each of ``pages`` (page_id, url).

    Returns for every row: page_id, host, path, rule (null if none fits), verdict, and bound (the
    least likely share of blocked pages of the host). A url that is null or has no "://" has an
    empty host and path and is judged by the reputation of all such pages; other columns are ignored.
    ``outcomes`` (page_id, bad) holds labelled outcomes, 1 for a bad page and 0 for a good one. If given,
    hosts are judged by these alone, so that one without labels has the reputation of its domain.
    """
    parsed = pages.select("page_id", *url_parts(F.col("url"))).withColumn("rule", longest_rule(rules))
    verdicts = [F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()]
    parsed = parsed.withColumn("by_rule", F.coalesce(*verdicts, F.lit(None).cast("string")))
    bad = F.coalesce(F.col("by_rule") == "block", F.lit(False)).cast("long").alias("bad")
    if outcomes is None:
        hosts = host_reputation(parsed.select("host", bad))
    else:
        labels = outcomes.groupBy("page_id").agg(F.max("bad").cast("long").alias("bad"))
        hosts = host_reputation(parsed.select("page_id", "host").join(labels, "page_id", "left").select("host", "bad"))
    verdict = F.coalesce("by_rule", F.when(F.col("bound") > blocked_share, "block").otherwise("allow"))
    return parsed.join(hosts, "host").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bound")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a url."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")


def longest_rule(rules: dict[str, str]) -> Column:
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, _, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found.append(F.when(own & F.col("path").startswith(f"/{path}"), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Lower bound of each host's share of bad pages, from rows of host and bad (1, 0, or null if not labelled)."""
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    total = lambda of: (F.sum("n").alias("n"), F.sum("k").alias("k"), *strength("n", "k"))
    domains = hosts.groupBy("domain", "suffix").agg(*total("host"))
    suffixes = domains.select("domain", "suffix", "n", "k").groupBy("suffix").agg(*total("domain"))
    every = suffixes.select("n", "k").agg(*total("suffix"))
    # A level's strength tells how far those below it may be shrunk to its share.
    root = every.select(((F.col("k") + 1) / (F.col("n") + 2)).alias("prior"), F.col("strength").alias("weight"))
    suffixes = suffixes.join(root, F.lit(True)).select("suffix", shrunk().alias("prior"), F.col("strength").alias("weight"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk().alias("prior"), F.col("strength").alias("weight"))
    found = hosts.join(domains, "domain").withColumn("share", shrunk()).withColumn("seen", F.col("n") + F.col("weight"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("seen") + 1))
    return found.select("host", F.greatest(F.lit(0.0), F.col("share") - BOUND * deviation).alias("bound"))


def shrunk() -> Column:
    """Posterior mean of a share with k of n outcomes under a beta prior of mean prior and weight weight."""
    return (F.col("k") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight"))


def strength(n: str, k: str) -> tuple[Column]:
    """Weight of the beta prior that the rows of a group share, by moments: low if their shares differ much."""
    size, bad = F.sum(n), F.sum(k)
    share = (bad + 0.5) / (size + 1)
    rows = F.sum(F.when(F.col(n) > 0, 1).otherwise(0))
    spread = F.sum(F.when(F.col(n) > 0, F.col(k) * F.col(k) / F.col(n)).otherwise(0)) - 2 * share * bad + share * share * size
    free = size - F.coalesce(F.sum(F.col(n) * F.col(n)) / F.nullif(size, F.lit(0)), F.lit(0)) - (rows - 1)
    alike = (spread - share * (1 - share) * (rows - 1)) / F.nullif(free * share * (1 - share), F.lit(0))
    alike = F.least(F.lit(0.9), F.greatest(F.lit(0.01), F.coalesce(alike, F.lit(0.1))))
    return ((1 / alike - 1).alias("strength"),)
