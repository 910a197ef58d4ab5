"""URL filtering by static rules, falling back to the host's empirical-Bayes reputation.

The bad-page rate follows a hierarchical beta model: a suffix varies around the global rate, a
registered domain around its suffix, and a host around its domain. The dispersion is estimated from
the labels. A host with few or no labels is therefore shrunk toward the rate of related hosts.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import pairwise
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from tillhouse.llm.corpus import skew_join_groups
from tillhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common second-level public suffixes under country-code TLDs, such as co.uk or com.br.
_COUNTRY_SUFFIX_PATTERN = r"(?:^|\.)(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"
_HIERARCHY_LEVELS = ("everything", "suffix", "domain", "host")
# Prior value and weight for the intraclass correlation, and the bounds its estimate is clipped to.
_ASSUMED_CORRELATION = 0.1
_WEIGHT_OF_ASSUMPTION = 1.0
_CORRELATION_BOUNDS = (0.001, 0.9)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: str
    host: str
    path: str


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased ``host`` and its ``path``, both empty without ``://``."""
    host, path = (
        coalesce(
            regexp_extract(url.cast("string"), "://([^/?#]*)([^?#]*)", group), lit("")
        )
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.4,
    confidence: float = 0.95,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, bad_share, bad_share_bound`` for each page.

    The longest rule matching the page's ``url`` applies, with ties broken by rule order. If none
    matches, the page is blocked when its host's bad-page rate exceeds ``max_bad_share`` at the
    given ``confidence``.

    ``labelled_pages`` has a ``url`` and a boolean ``bad``, where null means unlabelled. Without
    any labels, only rules block. ``suffixes`` adds two-part public suffixes, such as
    ``github.io``. Null and malformed URLs map to the empty host. Neither input is deduplicated,
    and extra columns are ignored.
    """
    parsed_urls = materialize(pages.select("page_id", *parse_host_and_path(col("url"))))
    labels = labelled_pages.select(
        parse_host_and_path(col("url"))[0], col("bad").cast("boolean")
    )
    hosts = (
        parsed_urls.select("host", lit(True).alias("asked"))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            count("asked").alias("members"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
    )
    reputations = materialize(estimate_host_reputations(hosts, confidence, suffixes))
    rule = _match_longest_rule(rules)
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return skew_join_groups(parsed_urls, reputations, "host", "members").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def estimate_host_reputations(
    hosts: DataFrame, confidence: float = 0.95, suffixes: Collection[str] = ()
) -> DataFrame:
    """Add the posterior mean ``bad_share`` and its lower credible bound ``bad_share_bound``.

    ``hosts`` has one row per ``host``, with the page counts ``labelled`` and ``bad``.
    """
    stats = {
        "host": materialize(hosts.withColumns(_host_hierarchy(col("host"), suffixes)))
    }
    for depth, (level, child_level) in reversed(
        list(enumerate(pairwise(_HIERARCHY_LEVELS), start=1))
    ):
        stats[level] = materialize(
            _aggregate_by_parent(stats[child_level], _HIERARCHY_LEVELS[:depth])
        )

    # Use the Jeffreys prior at the root of the hierarchy.
    with_priors = stats[_HIERARCHY_LEVELS[0]].withColumns(
        {"mean": lit(0.5), "strength": lit(1.0)}
    )
    concentration = col("strength") + col("labelled")
    alpha = col("strength") * col("mean") + col("bad")
    for level, child_level in pairwise(_HIERARCHY_LEVELS):
        parents = materialize(
            with_priors.select(
                level,
                "children",
                concentration.alias("all_pages"),
                alpha.alias("all_bad"),
            )
        )
        # Exclude a group's own labels from its prior so they aren't counted at every level.
        other_pages = col("all_pages") - col("labelled")
        correlation = _estimate_intraclass_correlation(stats[level])
        dispersion = correlation + (1 - correlation) / (other_pages + 1)
        prior = {
            "mean": (col("all_bad") - col("bad")) / other_pages,
            "strength": 1 / dispersion - 1,
        }
        children = skew_join_groups(stats[child_level], parents, level, "children")
        with_priors = children.withColumns(prior).drop("all_pages", "all_bad")

    posterior_mean = alpha / concentration
    lower_bound = least(
        posterior_mean, _beta_lower_bound(alpha, concentration - alpha, confidence)
    )
    return with_priors.select(
        *hosts.columns,
        F.round(posterior_mean, 6).alias("bad_share"),
        F.round(lower_bound, 6).alias("bad_share_bound"),
    )


def _host_hierarchy(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Return a host's grouping keys by level, ignoring userinfo, port and any trailing dot.

    An IP address is treated as its own domain.
    """
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")
    last_two = substring_index(hostname, ".", -2)
    is_ip_address = hostname.rlike(r"^(?:[0-9.]*|\[.*\])\z")
    has_two_part_suffix = hostname.rlike(_COUNTRY_SUFFIX_PATTERN) | last_two.isin(
        list(suffixes)
    )
    suffix = when(has_two_part_suffix, last_two).otherwise(
        substring_index(hostname, ".", -1)
    )
    domain = when(has_two_part_suffix, substring_index(hostname, ".", -3)).otherwise(
        last_two
    )
    return {
        "everything": lit(0),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "domain": when(is_ip_address, concat(lit("/"), hostname)).otherwise(domain),
    }


def _aggregate_by_parent(children: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each parent's totals and the moments needed for the variance between its children."""
    labelled = col("labelled").cast("double")
    bad = col("bad").cast("double")
    return children.groupBy(*keys).agg(
        count("*").alias("children"),
        count_if(labelled > 0).alias("labelled_children"),
        F.sum(labelled * labelled).alias("squared_sizes"),
        F.sum(try_divide(bad * bad, labelled)).alias("squared_shares"),
        F.sum("labelled").alias("labelled"),
        F.sum("bad").alias("bad"),
    )


def _estimate_intraclass_correlation(parents: DataFrame) -> float:
    """Estimate the beta-binomial correlation within a level's children by the method of moments.

    This is the variance between siblings in excess of sampling noise, divided by its maximum.
    """
    page_count = col("labelled")
    dof = col("labelled_children") - 1
    bad_share = col("bad") / page_count
    variance = bad_share * (1 - bad_share) * page_count / (page_count - 1)
    ss_between = col("squared_shares") - col("bad") * bad_share
    size_factor = page_count - col("squared_sizes") / page_count - dof
    sums = F.sum(ss_between - dof * variance), F.sum(size_factor * variance)
    excess, max_excess = (
        value or 0.0 for value in parents.filter(dof > 0).agg(*sums).first()
    )
    weighted_prior = _ASSUMED_CORRELATION * _WEIGHT_OF_ASSUMPTION
    estimate = (excess + weighted_prior) / (max_excess + _WEIGHT_OF_ASSUMPTION)
    return min(max(round(estimate, 9), _CORRELATION_BOUNDS[0]), _CORRELATION_BOUNDS[1])


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile using the Cornish-Fisher expansion of the log-odds."""

    def log_gamma_cumulants(shape: Column) -> tuple[Column, Column, Column]:
        """Approximate the first three cumulants (polygamma functions) of a log-gamma variable."""
        shifted = shape + 0.5
        return (
            log(shifted) - 1 / shape,
            1 / shifted + shape**-2,
            -(shifted**-2) - 2 * shape**-3,
        )

    z = NormalDist().inv_cdf(confidence)
    (mean_a, var_a, skew_a), (mean_b, var_b, skew_b) = log_gamma_cumulants(
        alpha
    ), log_gamma_cumulants(beta)
    variance = var_a + var_b
    skew_correction = (z * z - 1) * (skew_a - skew_b) / (6 * variance)
    return 1 / (1 + exp(mean_b - mean_a + z * sqrt(variance) - skew_correction))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a ``name, verdict`` struct for the longest matching rule, or null if none matches."""

    def add_rule_branch(acc: Column, rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("name"), verdict.alias("verdict"))
        return acc.when(host_matches & col("path").startswith(rule.path), result)

    no_match = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    return reduce(
        add_rule_branch,
        sorted(rules, key=lambda rule: -len(rule.host + rule.path)),
        no_match,
    )
