"""URL filtering using explicit rules and empirical Bayes host reputation.

A host's bad-page rate has a beta prior centred on the estimate for its registered domain. Domains
are likewise shrunk toward their suffix, and suffixes toward the corpus rate. Each level's shrinkage
is estimated from its between-group variance, so a host with few labels stays close to its parent's
estimate while one with many is dominated by its own data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.runtime import materialize

LEVELS = ("suffix", "domain", "site")
# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au gov.uk net.au org.au org.uk"
).split()
# Prior strength as a page pseudo-count. The default applies when no groups can be compared.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Reputation:
    """Beta posteriors of the bad-page rate.

    `posteriors` maps each level to a DataFrame with a key column named after the level, `mean` and
    `weight` (alpha + beta). `strengths` holds each level's prior strength, and `rate` is the
    corpus-wide rate.
    """

    posteriors: dict[str, DataFrame]
    strengths: dict[str, float]
    rate: float
    long_suffixes: Sequence[str]


def url_host(url: str = "url") -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or ''."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """Extract the path (after the host, up to `?` or `#`), or '' if the URL has no `://`."""
    return _extract_url_part(url, 2)


def fit_reputation(
    outcomes: DataFrame, long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> Reputation:
    """Fit the reputation model on labelled pages with a `url` and a boolean `bad` column.

    Rows with a null label or no host are ignored, and duplicate rows are each counted. Without any
    labels, every host gets a weak prior with mean 0.5. Pages are pre-aggregated by host before any
    shuffle.
    """
    labelled = outcomes.select(url_host().alias("host"), "bad")
    labelled = labelled.filter("host != '' and bad is not null")
    counts = labelled.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("k")
    )
    counts = materialize(
        _with_host_levels(counts, long_suffixes).withColumn("corpus", F.lit(""))
    )

    def sum_counts_by(*keys: str) -> DataFrame:
        sums = (F.sum(name).cast("double").alias(name) for name in ("n", "k"))
        return materialize(counts.groupBy(*keys).agg(*sums))

    parents = sum_counts_by("corpus").withColumn(
        "mean", (F.col("k") + 0.5) / (F.col("n") + 1)
    )
    (rate,) = parents.agg(F.coalesce(F.max("mean"), F.lit(0.5))).first()
    posteriors, strengths = {}, {}
    for parent, level in zip(("corpus", *LEVELS), LEVELS):
        parent_stats = parents.select(
            parent, F.struct("n", "k", "mean").alias("parent")
        )
        group_stats = sum_counts_by(parent, level).join(parent_stats, parent)
        strength = strengths[level] = _estimate_prior_strength(group_stats)
        weight = F.col("n") + strength
        mean = (F.col("k") + strength * F.col("parent.mean")) / weight
        parents = materialize(
            group_stats.select(
                level, "n", "k", mean.alias("mean"), weight.alias("weight")
            )
        )
        posteriors[level] = parents.drop("n", "k")
    return Reputation(posteriors, strengths, rate, long_suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` for each `url`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    a page is blocked when the lower credible bound on its host's bad-page rate exceeds
    `max_bad_rate`. An unlabelled host falls back to its nearest labelled level, with a wider
    posterior. A null URL, or one without a host, uses the corpus prior. Duplicate rows get the same
    verdict. Existing columns with the output names are replaced, and empty input gives empty output.
    """
    output_cols = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")
    parsed = pages.select(
        F.struct("*").dropFields(*output_cols).alias("row"),
        url_host().alias("host"),
        url_path().alias("path"),
    )
    hosts = _compute_host_posteriors(parsed.select("host").distinct(), reputation)
    bound = _wilson_lower_bound(
        F.col("mean"), F.col("weight"), NormalDist().inv_cdf(confidence)
    )
    hosts = hosts.select(
        "host", F.col("mean").alias("bad_rate"), bound.alias("bad_rate_bound")
    )
    fallback_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    rule = _best_matching_rule(rules)
    verdict_cols = {
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], fallback_verdict),
    }
    return (
        parsed.join(materialize(hosts), "host")
        .withColumns(verdict_cols)
        .select("row.*", *output_cols)
    )


def _extract_url_part(url: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)


def _with_host_levels(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add `site` (the host without userinfo, port or trailing dot), `domain` and `suffix`.

    An IP address is its own domain, and all IP addresses share one suffix.
    """
    site = F.col("site")
    is_ip_address = F.col("site").rlike(r"^([0-9.]+|\[.*\])$")
    n_labels = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        n_labels = F.when(
            F.substring_index(site, ".", -n).isin(*long_suffixes), n
        ).otherwise(n_labels)

    def get_last_labels(n: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -n)

    normalized_host = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    return hosts.withColumn("site", normalized_host).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                get_last_labels(n_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "(address)").otherwise(
                get_last_labels(n_labels)
            ),
        }
    )


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate a level's prior strength (alpha + beta) by the beta-binomial method of moments.

    The variance of group rates around their parents' rates is compared with the expected sampling
    variance; the overdispersion gives the intraclass correlation of pages (Kleinman, 1973).
    """
    n = F.col("n")
    pooled_rate = F.col("parent.k") / F.col("parent.n")
    sampling_var = pooled_rate * (1 - pooled_rate) * (1 - n / F.col("parent.n"))
    excess_var = F.sum(n * (F.col("k") / n - pooled_rate) ** 2 - sampling_var)
    (correlation,) = group_stats.agg(
        F.try_divide(excess_var, F.sum((n - 1) * sampling_var))
    ).first()
    if correlation is None:
        return DEFAULT_STRENGTH
    return max(1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1, MIN_STRENGTH)


def _compute_host_posteriors(hosts: DataFrame, reputation: Reputation) -> DataFrame:
    """Compute host posteriors top-down, widening them by the prior variance at unlabelled levels."""
    hosts = _with_host_levels(hosts, reputation.long_suffixes)
    # The beta variance is mean * (1 - mean) * dispersion, where dispersion is 1 / (weight + 1).
    mean = F.lit(reputation.rate)
    dispersion = F.lit(0.0)
    for level in LEVELS:
        posterior = F.col(f"{level}_posterior")
        level_df = reputation.posteriors[level]
        level_df = level_df.select(
            level, F.struct("mean", "weight").alias(f"{level}_posterior")
        )
        hosts = hosts.join(level_df, level, "left")
        widened = dispersion + (1 - dispersion) / (reputation.strengths[level] + 1)
        mean = F.coalesce(posterior["mean"], mean)
        dispersion = F.coalesce(1 / (posterior["weight"] + 1), widened)
    return hosts.select(
        "host", mean.alias("mean"), (1 / dispersion - 1).alias("weight")
    )


def _wilson_lower_bound(mean: Column, weight: Column, z: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score interval, which stays in [0, 1]."""
    n = weight + 1
    margin = z * F.sqrt(mean * (1 - mean) / n + z**2 / (4 * n**2))
    return F.greatest((mean + z**2 / (2 * n) - margin) / (1 + z**2 / n), F.lit(0.0))


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.col("host")
    best = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        matches_host = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        best = F.when(
            matches_host & F.col("path").startswith(rule.path), rule_struct
        ).otherwise(best)
    return best
