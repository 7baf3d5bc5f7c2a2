"""URL filtering by rules and by the reputation of hosts.

Pages with a known outcome (allowed or blocked) give each host a share of
blocked pages.  Few pages say little, so a host's share is shrunk towards its
registered domain's, that one towards its suffix's, and that one towards the
share of all pages, by beta-binomial priors whose strength comes from the data
at each level.  A page is blocked when even the lower bound of its host's
posterior reaches the limit.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.operators.joins import lookup_side

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Common suffixes of two labels under which names are registered; callers may give a full list.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")

# A rule: allow or block, host, start of the path.
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    in lower case; empty for a null url or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest rule
    that fits, or null.  A rule fits its host and all subdomains where the
    path starts with the rule's; of equally long ones the first listed wins."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _levels(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, its port and user left out."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    short = F.substring_index(name, ".", -2).isin(*suffixes)
    return (
        F.when(short, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)),
        F.when(short, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1)),
    )


def _shrunk(counts: DataFrame, child: str, parent: str, prior: Column) -> DataFrame:
    """Posterior mean ``{child}_mean`` and weight ``{child}_weight`` from columns
    ``n`` and ``bad``.

    The prior's weight follows from how far the children's shares spread round
    their parents', beyond what chance gives (method of moments)."""
    sums = counts.select(F.col("n"), F.col("bad"), prior.alias("m")).agg(
        F.sum((F.col("bad") - F.col("n") * F.col("m")) ** 2 / F.col("n")).alias("spread"),
        F.sum(F.col("m") * (1 - F.col("m"))).alias("chance"),
        F.sum(F.col("n") * F.col("m") * (1 - F.col("m"))).alias("most"),
    )
    # spread = chance * (1 - r) + most * r, where r = 1 / (weight + 1)
    r = (F.col("spread") - F.col("chance")) / F.nullif(F.col("most") - F.col("chance"), F.lit(0.0))
    weight = sums.select(1 / F.least(F.greatest(F.coalesce(r, F.lit(0.5)), F.lit(0.01)), F.lit(0.9)) - 1).scalar()
    return counts.withColumn("_w", weight).withColumn(f"{child}_mean", (F.col("bad") + F.col("_w") * prior) / (F.col("n") + F.col("_w"))).withColumn(
        f"{child}_weight", F.col("n") + F.col("_w")).drop("_w", "n", "bad")


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """``host``, ``n`` known outcomes and ``bad``, the blocked ones among them, from rows of
    ``host`` and ``bad`` (0 or 1; null is left out)."""
    return outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))


def host_reputation(counts: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> dict[str, DataFrame]:
    """Posteriors by ``host``, ``domain`` and ``suffix``, and ``all`` as one row,
    from outcomes counted per host, so that a host with a third of all pages is
    one row.  ``counts`` is read several times and should be a stored table."""
    domain, suffix = _levels(F.col("host"), suffixes)
    hosts = counts.select("host", "n", "bad", domain.alias("domain"), suffix.alias("suffix"))
    up = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    # One blocked and one allowed page are added to the whole, so it never is 0 or 1.
    root = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("root_mean"))
    tops = _shrunk(up(hosts, "suffix").withColumn("root_mean", root.scalar()), "suffix", "root", F.col("root_mean")).drop("root_mean")
    domains = _shrunk(up(hosts, "domain", "suffix").join(tops, "suffix"), "domain", "suffix", F.col("suffix_mean"))
    domains = domains.select("domain", "domain_mean", "domain_weight")
    out = _shrunk(hosts.join(domains, "domain"), "host", "domain", F.col("domain_mean"))
    return {"host": out.select("host", "host_mean", "host_weight"), "domain": domains, "suffix": tops, "all": root}


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", limit: float = 0.5, z: float = 1.64,
    outcomes: DataFrame | None = None, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_bound``.

    A fitting rule decides.  Every other page is blocked when the lower posterior
    bound (``z`` standard deviations under the mean) of its host's, else its
    domain's, else its suffix's blocked share is at least ``limit``.  Where
    nothing is known under a suffix, the share of all pages counts as one
    page's evidence.

    ``outcomes`` are labelled pages: rows of ``host`` and ``bad`` (0 or 1).  Without
    them, the pages that rules decide are the known outcomes, and so are, as allowed
    ones, those that no rule fits though block rules name their host: else a host
    with one blocked folder would seem all bad.  Columns of the result's names in
    ``pages`` are replaced.
    """
    names = ["host", "path", "rule", "verdict", "block_bound"]
    base = pages.select(*[c for c in pages.columns if c not in names], url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    base = base.withColumn("_r", matching_rule(F.col("host"), F.col("path"), rules))
    spared = matching_rule(F.col("host"), F.lit(""), [(v, name, "") for v, name, _ in rules if v == "block"]).isNotNull()
    bad = F.when(F.col("_r").isNotNull(), (F.col("_r.verdict") == "block").cast("int")).when(spared, 0)
    # All that is asked about pages, per host: their outcomes, and whether any is left to judge.
    hosts = stored(base.groupBy("host").agg(
        F.count(bad).alias("n"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad"), F.bool_or(F.col("_r").isNull()).alias("open")), "url-hosts")
    known = host_reputation(stored(count_outcomes(outcomes), "url-outcomes") if outcomes is not None else hosts.where("n > 0"), suffixes)
    # Judged once per host, then joined back to its pages.
    domain, suffix = _levels(F.col("host"), suffixes)
    hosts = hosts.where("open").select("host", domain.alias("_d"), suffix.alias("_s"))
    for level, key in (("suffix", "_s"), ("domain", "_d"), ("host", "host")):
        side = known[level].withColumnRenamed(level, f"_{level}")
        hosts = hosts.join(side, F.col(key) == F.col(f"_{level}"), "left")
    mean = F.coalesce("host_mean", "domain_mean", "suffix_mean", known["all"].scalar())
    weight = F.coalesce("host_weight", "domain_weight", "suffix_weight", F.lit(1.0))
    bound = F.greatest(mean - z * F.sqrt(mean * (1 - mean) / (weight + 1)), F.lit(0.0))
    judged = stored(hosts.select(F.col("host").alias("_h"), bound.alias("block_bound")), "url-judged")
    out = base.join(lookup_side(judged), F.col("host") == F.col("_h"), "left").drop("_h")
    learned = F.when(F.col("block_bound") >= limit, "block").otherwise("allow")
    return out.withColumns({
        "rule": F.col("_r.rule"), "verdict": F.coalesce("_r.verdict", learned),
        "block_bound": F.when(F.col("_r").isNull(), F.col("block_bound")),
    }).drop("_r")
