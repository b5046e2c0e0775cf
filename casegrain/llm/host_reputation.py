"""URL filter: fixed rules first, then the host's reputation from labelled pages.

The share of bad pages on a host is estimated by empirical Bayes. Few hosts have many labelled pages,
so a host's count is shrunk towards its registered domain, the domain towards its suffix, and the
suffix towards all pages. How strongly follows from how much the shares differ at each level beyond
chance. A host is blocked when even the lower bound of its posterior share is above what is tolerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import ascii_lower, free_name, settle

#: Blocked when the bound, this many standard deviations below the mean, is above the tolerated share.
DEVIATIONS, TOLERATED = 1.64, 0.3
#: Public suffixes of more than one label, below which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp", "ne.jp",
                 "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za", "com.ar", "com.tw", "com.sg", "com.hk")
#: How many labelled pages a prior may count as.
WEAKEST, STRONGEST = 1.0, 1000.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://`` or if null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is a host and the start of a path, such as ``example.org/en/``, and fits subdomains too.
    """
    rule = verdict = F.lit(None).cast("string")
    for wanted, ruling in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = wanted.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(wanted)).otherwise(rule), F.when(fits, F.lit(ruling)).otherwise(verdict)
    return rule, verdict


def levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of ``host``, without its port."""
    labels = F.split(F.regexp_replace(host, r"(^.*@)|(:[0-9]*$)", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    return F.when(long, last(3)).otherwise(last(2)), F.when(long, last(2)).otherwise(last(1))


def _strength(counts: DataFrame) -> float:
    """How many pages the prior of ``counts(pages, bad, prior)`` is worth, by the method of moments.

    Under a beta-binomial law the squared error of a share, in units of chance, is 1 + (n - 1) / (1 + strength).
    """
    m = F.col("prior")
    error = (F.col("bad") - F.col("pages") * m) ** 2 / (F.col("pages") * m * (1 - m))
    excess, most = counts.where((m > 0) & (m < 1)).agg(F.sum(error - 1), F.sum(F.col("pages") - 1)).first()
    alike = excess / most if most and excess and excess > 0 else 0.0
    return min(STRONGEST, max(WEAKEST, 1 / alike - 1)) if alike else STRONGEST


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per name: ``name``, ``mean``, ``bound``.

    ``outcomes(host, bad)`` has a row per labelled page; null hosts or outcomes are ignored. Names are
    hosts, ``domain/`` followed by a registered domain, ``suffix/`` by a suffix, and ``all/``, so a host
    without labelled pages can take the nearest level that has some.
    """
    domain, suffix = levels(F.col("host"))
    hosts = settle(outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull()).groupBy("host")
                   .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("double")).alias("bad"))
                   .withColumns({"domain": F.concat(F.lit("domain/"), domain), "suffix": F.concat(F.lit("suffix/"), suffix)}), "hosts")
    pages, bad = hosts.agg(F.sum("pages"), F.sum("bad")).first()
    share = (bad + 0.5) / (pages + 1) if pages else 0.0
    total = lambda keys: hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    every = [hosts.sparkSession.createDataFrame([("all/", share, 0.0)], "name string, mean double, bound double")]
    above = None
    for keys in (["suffix"], ["domain", "suffix"], ["host", "domain"]):
        name = keys[0]
        counts = total(keys).withColumn("prior", F.lit(share)) if above is None else total(keys).join(above, keys[1])
        counts = settle(counts, f"{name}-counts")
        strength = _strength(counts)
        mean = (F.col("bad") + strength * F.col("prior")) / (F.col("pages") + strength)
        spread = F.sqrt(mean * (1 - mean) / (F.col("pages") + strength + 1))
        every.append(counts.select(F.col(name).alias("name"), mean.alias("mean"), F.greatest(F.lit(0.0), mean - DEVIATIONS * spread).alias("bound")))
        above = every[-1].select(F.col("name").alias(name), F.col("mean").alias("prior"))
    out = every[0]
    for level in every[1:]:
        out = out.unionByName(level)
    return out


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> tuple[DataFrame, dict[str, str]]:
    """``pages`` with a verdict on each url, and the names of the added columns.

    Added are ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``bad_share`` (the posterior
    mean). A rule decides where one fits, the reputation elsewhere. Empty hosts have the share of all pages.
    """
    new = {n: free_name(pages, n) for n in ("host", "path", "rule", "verdict", "bad_share", "bound")}
    host, path = split_url(F.col(url_col))
    split = pages.withColumns({new["host"]: host, new["path"]: path})
    known = settle(reputations(outcomes), "reputations")
    domain, suffix = levels(F.col("host"))
    # Look each host up once, at all levels, and keep the nearest one found.
    wanted = split.select(F.col(new["host"]).alias("host")).distinct().select("host", F.posexplode(F.array(
        F.col("host"), F.concat(F.lit("domain/"), domain), F.concat(F.lit("suffix/"), suffix), F.lit("all/"))).alias("level", "name"))
    found = settle(wanted.join(known, "name").groupBy("host").agg(F.min(F.struct("level", "mean", "bound")).alias("nearest"))
                   .select(F.col("host").alias(new["host"]), F.col("nearest.mean").alias(new["bad_share"]), F.col("nearest.bound").alias(new["bound"])), "host-verdicts")
    rule, verdict = matching_rule(F.col(new["host"]), F.col(new["path"]), rules)
    judged = split.join(found, new["host"], "left").withColumns({new["rule"]: rule, new["verdict"]: F.coalesce(
        verdict, F.when(F.col(new["bound"]) > TOLERATED, "block").otherwise("allow"))})
    keep = ("host", "path", "rule", "verdict", "bad_share")
    return judged.select(*pages.columns, *(new[n] for n in keep)), {n: new[n] for n in keep}
