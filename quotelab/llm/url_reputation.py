"""URL filters: rules first, then the reputation of the host.

Where no rule fits, a page is judged by how many labelled pages of its host were
bad. Few pages say little about a host, so its share of bad pages is drawn
towards that of its registered domain, which is drawn towards that of its
suffix, and that towards the share of all pages. Each level has a beta prior
around the share of the level above. How strongly it draws is learned from how
much the groups of the level differ (beta-binomial moments). A page is blocked
where the bad share of its host lies above a limit for all but certain.

A null url, or one without `://`, has an empty host and path. All such pages
form one group, judged like a host. A host without labelled pages is judged by
the levels above it, with the doubt that this leaves. Without labels at all,
nothing but the rules blocks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.storage import written

#: A page is blocked if the bad share of its host is above this limit.
MOST_BAD = 0.5
#: Standard deviations between the mean and the bound. By Cantelli's inequality
#: the share lies above the bound with a probability of at least 4/5.
DEVIATIONS = 2.0
#: Likeness of the pages in one group: limits of the estimate, and the value
#: taken where no group has two labelled pages.
LEAST_ALIKE, MOST_ALIKE, UNKNOWN_ALIKE = 0.001, 0.5, 0.1
#: Suffixes of two parts under which domains are registered.
TWO_PART_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
    "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "or.jp", "org.au", "org.uk",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column | str) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def registered_domain(host: Column | str, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> Column:
    """The suffix of a host and the label before it; a numeric address is its own domain."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$|\.(?=:|$)", "")
    known = "|".join(re.escape(s) for s in suffixes)
    found = F.regexp_extract(name, rf"([^.]+\.)?({known}|[^.]+)$", 0)
    return F.when(name.rlike(r"^[0-9.]+$|\]$"), name).otherwise(found)


def suffix_of(domain: Column | str) -> Column:
    """A registered domain without its first label; a numeric address stays whole."""
    return F.regexp_replace(domain, r"^[^.]*\.(?=.*[^0-9.])", "")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the verdict and the rule that fits a page, or null.

    A rule is a verdict and a host with the start of a path, like `org/fr/`. It
    fits the host and all hosts under it. The longest rule wins; of equally long
    ones the first by name. The rules become part of the query, so this is for
    lists of up to some hundreds.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1]), reverse=True):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _drawn(groups: DataFrame) -> DataFrame:
    """Posterior share and weight of groups with `n` labelled pages, `bad` of
    them bad, and the `prior` share of the level above."""
    n, bad, prior = F.col("n"), F.col("bad"), F.col("prior")
    chance = n * prior * (1 - prior)
    excess = F.sum((bad - n * prior) ** 2 - chance)
    alike = groups.agg(F.try_divide(excess, F.sum((n - 1) * chance))).first()[0]
    alike = UNKNOWN_ALIKE if alike is None else min(max(alike, LEAST_ALIKE), MOST_ALIKE)
    weight = 1 / alike - 1
    return groups.select(
        "*", ((bad + weight * prior) / (n + weight)).alias("share"), (n + weight).alias("weight")
    )


def reputations(pages: DataFrame, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """Per `host` of `pages`: n labelled pages, bad ones among them, the
    expected `share` of bad pages and `bound`, which it hardly lies below.

    `pages` has a row for each page, with its `host` and whether it was `bad`
    (null: not labelled).
    """
    bad = F.col("bad").cast("long")
    counts = pages.groupBy("host").agg(F.count(bad).alias("n"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad"))
    counts = counts.withColumn("domain", registered_domain("host", suffixes))
    # One row for each host: every level is made from it, not from the pages.
    hosts = written(counts.withColumn("suffix", suffix_of("domain")), "hosts")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    whole = hosts.agg(*sums).first()
    overall = ((whole["bad"] or 0) + 0.5) / ((whole["n"] or 0) + 1)
    above = hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall))
    above = _drawn(above).select("suffix", F.col("share").alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(above, "suffix")
    above = _drawn(domains).select("domain", F.col("share").alias("prior"))
    found = _drawn(hosts.join(above, "domain"))
    share, weight = F.col("share"), F.col("weight")
    deviation = F.sqrt(share * (1 - share) / (weight + 1))
    return found.select("host", "n", "bad", "share", (share - DEVIATIONS * deviation).alias("bound"))


def judge(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    bad_col: str = "bad",
    most_bad: float = MOST_BAD,
) -> DataFrame:
    """One row for each page: its id, host, path, the `rule` that fits or null,
    `verdict` (allow or block) and `bound` of the host's bad share."""
    pages = pages.select(
        F.col(id_col).alias("page_id"),
        host_of(url_col).alias("host"),
        path_of(url_col).alias("path"),
        F.col(bad_col).alias("bad"),
    )
    # Small enough to broadcast, or else joined by sorting, where adaptive
    # execution splits the pages of a very common host.
    known = written(reputations(pages).select("host", "bound"), "reputations")
    judged = pages.join(known, "host", "left").withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bound") > most_bad, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"),
        "bound",
    )
