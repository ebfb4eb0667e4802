"""Allow or block URLs using explicit rules, falling back to host reputation.

Reputation is estimated with hierarchical empirical Bayes. A host's bad-page rate has a beta prior
centred on the rate of its registered domain. Domains in turn shrink towards their suffix, and
suffixes towards the global rate. Prior strength is estimated from the overdispersion among
siblings. Hosts with few labelled pages are therefore scored mostly by the prior, and hosts with
many by their observed rate.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import unique_column_name, materialize, with_struct_fields
from martflow.operators.joins import broadcast_if_small, skew_join

ALLOW, BLOCK = "allow", "block"

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95

# Common second-level labels under country-code TLDs, as in co.uk and com.br.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

# Bounds on prior strength, in pseudo-counts of pages. The default applies without siblings.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1_000.0

_HOST_LEVELS = ("everything", "suffix", "domain", "host")


class UrlRule(NamedTuple):
    """A ``verdict`` for a host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host() -> Column:
    """Extract the ASCII-lowercased ``url`` host, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the ``url`` path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(2)


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the parent levels of ``host``. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    hosts = hosts.withColumn("name", hostname)
    has_registry_label = F.col("name").rlike(
        rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"
    )
    depth = F.when(has_registry_label, 2).otherwise(1)
    for label_count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index("name", ".", -label_count).isin(list(suffixes))
        depth = F.when(is_listed, F.greatest(F.lit(label_count), depth)).otherwise(
            depth
        )
    is_ip_address = r"name RLIKE '^([0-9.]+|\\[.*\\])$'"
    return hosts.withColumn("depth", depth).selectExpr(
        "'' AS everything",
        f"IF({is_ip_address}, '', substring_index(name, '.', -depth)) AS suffix",
        f"IF({is_ip_address}, name, substring_index(name, '.', -depth - 1)) AS domain",
        "host",
        "pages",
        "bad",
    )


def _estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial concentration of children around their parents (Kleinman, 1973).

    Uses the weighted method of moments. Weights saturate, so one large child cannot dominate.
    """
    weight = F.col("pages") / (F.col("pages") + _DEFAULT_STRENGTH)
    group_stats = (
        children.filter("pages > 0")
        .withColumns({"w": weight, "share": F.col("bad") / F.col("pages")})
        .groupBy(*parent_keys)
        .agg(
            F.expr("sum(w * share) * sum(w - w * share) / pow(sum(w), 2) AS variance"),
            F.expr(
                "sum(w * share * share) - pow(sum(w * share), 2) / sum(w) AS scatter"
            ),
            F.expr("sum(w / pages) - sum(w * w / pages) / sum(w) AS noise"),
            F.expr("sum(w) - sum(w * w) / sum(w) AS size"),
        )
    )
    sum_exprs = "sum(scatter - variance * noise)", "sum(variance * (size - noise))"
    excess_var, max_excess_var = (
        group_stats.filter("size > 1e-9").selectExpr(*sum_exprs).first()
    )
    if not max_excess_var or max_excess_var < 1e-9:
        return _DEFAULT_STRENGTH
    strength = max_excess_var / excess_var - 1 if excess_var > 0 else _MAX_STRENGTH
    return round(min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH), 6)


def host_reputation(
    outcomes: DataFrame, confidence: float = CONFIDENCE, suffixes: Collection[str] = ()
) -> DataFrame:
    """Score each host in ``outcomes``, which has ``url`` and a boolean ``bad`` (null if unknown).

    Returns one row per host with its ``domain`` and ``suffix``, counts of labelled ``pages`` and
    ``bad`` pages, posterior ``alpha`` and ``beta``, posterior mean ``bad_share``, and
    ``bad_share_bound``, the one-sided Wilson lower bound at ``confidence``. ``suffixes`` lists
    additional public suffixes. Rows are not deduplicated, and URLs without a host are grouped
    under the empty host.
    """
    counts = F.count("bad").cast("double").alias("pages"), F.expr(
        "double(count_if(bad)) AS bad"
    )
    hosts = (
        outcomes.select(url_host().alias("host"), "bad").groupBy("host").agg(*counts)
    )
    nodes = materialize(_with_host_hierarchy(hosts, suffixes))
    child_levels = []
    for depth in range(len(_HOST_LEVELS) - 1, 0, -1):
        parent_keys = list(_HOST_LEVELS[:depth])
        strength = _estimate_prior_strength(nodes, parent_keys)
        child_levels.append((nodes, parent_keys, strength))
        # Pages within a child are correlated, so scale its counts to an effective sample size.
        weight = (strength + 1) / (F.col("pages") + strength)
        sum_exprs = (
            F.sum(F.col(name) * weight).alias(name) for name in ("pages", "bad")
        )
        nodes = materialize(nodes.groupBy(*parent_keys).agg(*sum_exprs))

    nodes = nodes.withColumn("bad_share", F.expr("(bad + 0.5) / (pages + 1)"))
    for children, parent_keys, strength in reversed(child_levels):
        priors = nodes.select(*parent_keys, F.col("bad_share").alias("prior"))
        nodes = (
            skew_join(children, priors, parent_keys)
            .withColumn("alpha", strength * F.col("prior") + F.col("bad"))
            .withColumn("beta", strength + F.col("pages") - F.col("alpha"))
            .withColumn("bad_share", F.expr("alpha / (alpha + beta)"))
            .drop("prior")
        )
    bad_rate = F.col("bad_share")
    z = NormalDist().inv_cdf(confidence)
    z2_over_n = z * z / (F.col("alpha") + F.col("beta"))
    margin = F.sqrt(z2_over_n * bad_rate * (1 - bad_rate) + z2_over_n * z2_over_n / 4)
    lower_bound = F.round((bad_rate + z2_over_n / 2 - margin) / (1 + z2_over_n), 9)
    return materialize(
        nodes.withColumn("bad_share_bound", lower_bound).drop("everything")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    dotted_host = F.concat(F.lit("."), "host")
    cases = []
    for verdict, host, path in ranked:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict!r}")
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        rule_struct = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(is_match, rule_struct))
    return F.coalesce(*cases, F.lit(None).cast("struct<name:string,verdict:string>"))


def with_url_verdicts(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, the ``verdict`` and ``bad_share_bound``.

    The longest matching rule applies; ties go to the longer host, then to block rules. If no rule
    matches, a page is blocked when its host's lower bound exceeds ``max_bad_rate``. Hosts missing
    from ``reputation`` are allowed, so pass unlabelled pages to ``host_reputation`` as well. A null
    URL, or one without ``://``, has an empty host and path. Identical URLs get the same verdict.
    """
    temp_col = unique_column_name(pages, "reputation")
    bounds = reputation.select(F.struct("host", "bad_share_bound").alias(temp_col))
    pages = pages.withColumns({"host": url_host(), "path": url_path()})
    pages = pages.join(
        broadcast_if_small(bounds), F.col("host") == F.col(temp_col).host, "left"
    )
    rule = _match_longest_rule(rules)
    bound = F.col(temp_col).bad_share_bound
    verdict = F.coalesce(
        rule["verdict"], F.when(bound > max_bad_rate, BLOCK).otherwise(ALLOW)
    )
    fields = (
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        bound.alias("bad_share_bound"),
    )
    return with_struct_fields(pages, F.struct(*fields)).drop(temp_col)
