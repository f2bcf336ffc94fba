"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical model: a host's bad-page rate has a beta prior centred on its registered
domain's rate, the domain's on its public suffix's, and the suffix's on the global rate. Each level's prior
strength is estimated from the labelled pages. A host is blocked only if its posterior lower bound is too
high, so a single bad page is insufficient, while an unseen host inherits its domain's reputation.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from ridgebeam.llm.examples import sigmoid
from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize

# Common multi-label public suffixes. For real crawls, pass the plain entries of the Public Suffix List.
LONG_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "github.io",
)

# Words that mark a page as gambling, pharmacy, adult or link spam.
SPAM_TERMS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
)

_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when it cannot be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0
_QUANTILE_CELLS = 200


class UrlRule(NamedTuple):
    """The ``verdict``, "allow" or "block", for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class HostReputation:
    """Host reputation estimated from labelled pages.

    ``levels`` has one table each for suffixes, domains and sites, with the posterior bad-page ``rate`` and
    its ``weight`` in pages. An unlabelled site inherits its nearest ancestor's rate, with ``prior_weight``.
    """

    levels: dict[str, DataFrame]
    overall_rate: float
    prior_weight: float
    long_suffixes: Collection[str]


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first "://" up to "/", "?" or "#", lowercasing A-Z. Empty if there is no match."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to "?" or "#". Empty if there is no "://"."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def label_spam(pages: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a page ``is_bad`` if its text contains any term as a whole word."""
    text = regexp_replace("html", "<[^<>]*+>", " ")
    return pages.select(
        "url",
        text.rlike(rf"(?i)\b(?:{'|'.join(rf'\Q{term}\E' for term in terms)})\b").alias(
            "is_bad"
        ),
    )


def fit_reputation(
    labelled_urls: DataFrame, long_suffixes: Collection[str] = LONG_SUFFIXES
) -> HostReputation:
    """Fit host reputation from ``url`` and ``is_bad``. Every row counts unless it has a null label or no host."""
    labelled_hosts = _with_domain_hierarchy(
        labelled_urls.select(extract_host("url").alias("host"), "is_bad"), long_suffixes
    )
    site_counts = labelled_hosts.groupBy(*_LEVELS).agg(
        F.count("is_bad").alias("pages"), count_if("is_bad").alias("bad")
    )
    level_counts = {"site": materialize(site_counts.where("pages > 0 AND site != ''"))}
    prior_strengths = {}
    # Bottom-up pass: limit each child's contribution by the prior strength, so one large site cannot dominate its domain.
    for depth, level in reversed(list(enumerate(_LEVELS))):
        prior_strengths[level] = strength = _estimate_prior_strength(
            level_counts[level], _LEVELS[:depth]
        )
        discount = (strength + 1) / (strength + col("pages"))
        discounted_sums = (
            F.sum(discount * col(name)).alias(name) for name in ("pages", "bad")
        )
        level_counts[_LEVELS[depth - 1] if depth else "all"] = (
            level_counts[level].groupBy(*_LEVELS[:depth]).agg(*discounted_sums)
        )

    total_pages, total_bad = level_counts["all"].fillna(0).first()
    overall_rate = (total_bad + 0.5) / (total_pages + 1)
    posteriors = {}
    # Top-down pass: shrink each level towards its parent's posterior rate.
    for parent, level in zip((None, *_LEVELS), _LEVELS, strict=False):
        if parent:
            with_prior = join_lookup(
                level_counts[level], posteriors[parent].select(parent, "rate"), parent
            )
        else:
            with_prior = level_counts[level].withColumn("rate", lit(overall_rate))
        weight = col("pages") + prior_strengths[level]
        rate = (col("bad") + prior_strengths[level] * col("rate")) / weight
        posteriors[level] = with_prior.select(
            level, rate.alias("rate"), weight.alias("weight")
        )
    return HostReputation(
        posteriors, overall_rate, prior_strengths["site"], long_suffixes
    )


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.9,
) -> DataFrame:
    """Add a ``verdict`` for each row's ``url`` and the columns explaining it, replacing any of the same names.

    The longest matching ``rule`` applies, with "block" winning ties. If no rule matches, the URL is blocked
    when ``bad_rate_bound``, the lower bound on the host's ``bad_rate`` at the given confidence,
    exceeds ``max_bad_rate``. A null or malformed URL gets an empty ``host`` and ``path``, and is treated
    as an unknown host. URLs may be of any length, duplicates are kept, and empty input gives empty output.
    """
    parsed_pages = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).drop("bad_rate", "bad_rate_bound")
    hosts = _with_domain_hierarchy(
        parsed_pages.select("host").distinct(), reputation.long_suffixes
    )
    for level, table in reputation.levels.items():
        hosts = join_lookup(
            hosts, table.toDF(level, f"{level}_rate", f"{level}_weight"), level, "left"
        )
    rate = coalesce(
        *(f"{level}_rate" for level in reversed(_LEVELS)), lit(reputation.overall_rate)
    )
    weight = coalesce("site_weight", lit(reputation.prior_weight))
    lower_bound = beta_quantile(rate * weight, (1 - rate) * weight, 1 - confidence)
    host_rates = materialize(
        hosts.select(
            "host", rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
        )
    )

    rule = _match_longest_rule(rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    scored_pages = parsed_pages.join(host_rates, "host", "left")
    return scored_pages.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Compute the quantile (inverse CDF) of a beta distribution, accurate to about three decimal places."""

    @arrow_udf("double")
    def compute_quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a, b = (
            np.maximum(param.to_numpy(), 1e-9)[:, None] for param in (alphas, betas)
        )
        # In log-odds space the density is smooth and unimodal, regardless of skew. Grid cells widen away from the mode.
        grid = np.arcsinh(12 * np.sqrt(1 + 1 / a + 1 / b)) * np.linspace(
            -1, 1, _QUANTILE_CELLS + 1
        )
        edges = np.log(a / b) + np.sqrt(1 / a + 1 / b) * np.sinh(grid)
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        mass = (
            np.exp(log_density - log_density.max(axis=1, keepdims=True))
            * np.diff(edges)
            + 1e-300
        )
        remaining_mass = probability * mass.sum(axis=1, keepdims=True) - (
            mass.cumsum(axis=1) - mass
        )
        return pa.array(
            sigmoid(
                edges[:, 0]
                + (remaining_mass.clip(0, mass) / mass * np.diff(edges)).sum(axis=1)
            )
        )

    return compute_quantiles(alpha, beta)


def _with_domain_hierarchy(
    hosts: DataFrame, long_suffixes: Collection[str]
) -> DataFrame:
    """Add the ``site`` (the host without user and port), its registered ``domain`` and its public ``suffix``."""
    site, n_suffix_labels = col("site"), lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        n_suffix_labels = when(
            substring_index(site, ".", -length).isin(*long_suffixes), length
        ).otherwise(n_suffix_labels)
    is_ip_address = site.rlike(r"^(?:[\d.]+|\[.*\])$")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(?::\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                get_last_labels(n_suffix_labels + 1)
            ),
            "suffix": when(is_ip_address, "address").otherwise(
                get_last_labels(n_suffix_labels)
            ),
        }
    )


def _estimate_prior_strength(
    child_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the prior strength, in pages, from the overdispersion among each parent's children (Kleinman 1973)."""
    pages, bad = F.sum("pages"), F.sum("bad")
    variance = bad / pages * (1 - bad / pages)
    dof = F.count("*") - 1
    sum_of_squares = F.sum(col("bad") ** 2 / col("pages")) - bad**2 / pages
    size_factor = pages - F.sum(col("pages") ** 2) / pages - dof
    parent_stats = child_counts.groupBy(*parent_keys).agg(
        (sum_of_squares - variance * dof).alias("excess"),
        (variance * size_factor).alias("most"),
    )
    excess, max_excess = (
        parent_stats.agg(F.sum("excess"), F.sum("most")).fillna(0).first()
    )
    if max_excess < 1:
        return _DEFAULT_PRIOR
    return (
        min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
