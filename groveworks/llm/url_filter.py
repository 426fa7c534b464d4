"""Allow or block URLs by explicit rules and host reputation, using only built-in functions.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on
the estimate for its registered domain. The domain's prior is centred on the estimate for its public
suffix, and the suffix's on the global rate. Prior strength is estimated from the variance of the
labelled outcomes at each level. Hosts with few or no labels therefore shrink towards their parent's
estimate, while hosts with many labels stay close to their observed rate.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.operators.joins import join_lookup
from groveworks.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = frozenset("""
    ac.uk co.uk gov.uk org.uk com.au net.au org.au co.jp ne.jp or.jp com.br com.cn com.mx com.tr
    co.in co.kr co.nz co.za blogspot.com github.io
    """.split())

# Minimum and maximum prior strength, as a pseudo-count of labelled pages.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_HIERARCHY = (("suffix", "world"), ("domain", "suffix"), ("site", "domain"))


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), F.col("host")).endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def url_host(url_col: str = "url") -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lowercasing A-Z; empty if absent."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_url_part(url_col, 1), uppercase, uppercase.lower())


def url_path(url_col: str = "url") -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url_col, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the host's reputation to every row with a `url`.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    a page is blocked when its host's bad-page rate exceeds `max_bad_rate` with the given posterior
    `confidence`. See `compute_host_reputation` for `outcomes`. A null or malformed URL gets an
    empty host and path and the global reputation. Duplicate rows are kept and each classified.
    """
    reputation = checkpoint(
        compute_host_reputation(pages, outcomes, confidence, suffixes)
    )
    with_host = pages.select(F.struct("*").alias("row"), url_host().alias("host"))
    joined = join_lookup(with_host, reputation, "host", "left", spread_by="row.url")
    row = F.col("row").withField("path", url_path("row.url"))
    for name in reputation.columns:
        row = row.withField(name, F.col(name))

    ranked = sorted(rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK))
    fallback_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    decision_cols = {
        "rule": F.coalesce(
            *(F.when(r.fits(), str(r)) for r in ranked), F.lit(None).cast("string")
        ),
        "verdict": F.coalesce(
            *(F.when(r.fits(), r.verdict) for r in ranked), fallback_verdict
        ),
    }
    return joined.select(row.alias("row")).select("row.*").withColumns(decision_cols)


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one row per `host` in `pages` or `outcomes`, with its posterior bad-page rate.

    `outcomes` has a `url` and a boolean `bad` per labelled page. Rows without a host or an outcome
    are not counted, and rows are not deduplicated. Hosts that differ only in userinfo, port or a
    trailing dot share their `n_labelled` and `n_bad`. `bad_rate` is the posterior mean and
    `bad_rate_low` is a lower bound at `confidence`. With no outcomes at all, the mean is 0.5.
    """
    is_labelled = F.col("bad").isNotNull() & (F.col("host") != "")
    observations = pages.select(url_host().alias("host")).unionByName(
        outcomes.select(url_host().alias("host"), "bad"), allowMissingColumns=True
    )
    counts = observations.groupBy("host").agg(
        F.count_if(is_labelled).alias("n"),
        F.count_if(is_labelled & F.col("bad")).alias("k"),
    )
    hosts = checkpoint(_with_host_hierarchy(counts, suffixes))

    totals = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    posteriors = (
        hosts.groupBy("world").agg(*totals).selectExpr("*", "(k + 1) / (n + 2) AS mean")
    )
    for level, parent in _HOST_HIERARCHY:
        priors = posteriors.selectExpr(
            parent, "n AS parent_n", "k AS parent_k", "mean AS prior"
        )
        nodes = hosts.groupBy(level, parent).agg(*totals)
        nodes = checkpoint(join_lookup(nodes, priors, parent, "inner", spread_by=level))
        strength = _estimate_prior_strength(nodes)
        posteriors = nodes.withColumn("weight", F.col("n") + strength).withColumn(
            "mean", (F.col("k") + strength * F.col("prior")) / F.col("weight")
        )

    return join_lookup(
        hosts.select("host", "site"), posteriors, "site", "inner", "host"
    ).select(
        "host",
        "domain",
        F.col("n").alias("n_labelled"),
        F.col("k").alias("n_bad"),
        F.col("mean").alias("bad_rate"),
        _wilson_lower_bound(F.col("mean"), F.col("weight"), confidence).alias(
            "bad_rate_low"
        ),
    )


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, group)


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the normalized hostname `site`, registered `domain`, public `suffix` and a root key."""
    site = F.regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    depth = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        known = [suffix for suffix in suffixes if suffix.count(".") + 1 == n_labels]
        depth = F.when(
            F.substring_index("site", ".", -n_labels).isin(known), n_labels
        ).otherwise(depth)
    is_ip_address = F.col("site").rlike(r"^([0-9.]+|\[.*\])\z")
    domain = F.expr("substring_index(site, '.', -depth - 1)")
    suffix = F.expr("substring_index(site, '.', -depth)")
    normalized = hosts.withColumn("site", site).withColumn("depth", depth)
    return normalized.withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site")).otherwise(domain),
            "suffix": F.when(is_ip_address | domain.rlike(r"^[0-9.]+\z"), "").otherwise(
                suffix
            ),
            "world": F.lit(0),
        }
    )


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta-binomial prior strength, in pages, by the method of moments.

    Pearson's chi-squared statistic for the nodes against their parents' rates exceeds its degrees
    of freedom in proportion to the intraclass correlation, which is 1 / (1 + strength). If no node
    has a labelled sibling, the strength cannot be estimated and the minimum is returned.
    """
    rate = F.col("parent_k") / F.col("parent_n")
    dof = 1 - F.col("n") / F.col("parent_n")
    chi_squared = (F.col("k") - F.col("n") * rate) ** 2 / (
        F.col("n") * rate * (1 - rate)
    )
    informative = nodes.filter("n > 0 AND parent_k > 0 AND parent_k < parent_n")
    excess, scale = informative.agg(
        F.sum(chi_squared - dof), F.sum((F.col("n") - 1) * dof)
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not scale:
        return min_strength
    return (
        max_strength
        if excess <= 0
        else min(max(scale / excess - 1, min_strength), max_strength)
    )


def _wilson_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score bound, which stays in [0, 1]."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(mean * (1 - mean) * weight + z * z / 4)
    return (mean * weight + z * z / 2 - margin) / (weight + z * z)
