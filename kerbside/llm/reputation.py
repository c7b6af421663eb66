"""Filtering URLs by the empirical-Bayes reputation of their hosts.

A host's share of bad pages has a beta prior around the share of its registered domain, that of a
domain around its suffix's, and that of a suffix around the overall share. How much each level's
members differ, and so how strong its prior is, is estimated from all the data. A host is blocked
only if even the lower bound of its posterior is bad: one bad page condemns no host, and a new host
in a domain full of bad ones is condemned without any. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import urls
from kerbside.llm.frames import broadcast_if_small
from kerbside.workspace import checkpoint

MAX_BAD_SHARE = 0.5
Z_SCORE = 1.645

# Words that mark gambling, pill, pornography and spam pages, and runs of symbols that mark junk.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "jackpot",
    "lottery",
    "pills",
    "porn",
    "spam",
    "viagra",
)
SPAM_SYMBOL_SEQUENCES = ("$$$", "%%%", "&&&", "!!!")

# The range of a prior's strength, in pages, and its strength where the data can't tell.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 200.0
DEFAULT_PRIOR = 10.0

_LEVELS = ("everything", "suffix", "domain", "site")


def looks_like_spam(html: Column) -> Column:
    """A weak label for a page that nobody has judged, from its own markup; null without markup."""
    has_word = html.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    for run in SPAM_SYMBOL_SEQUENCES:
        has_word = html.contains(run) | has_word
    return has_word


def compute_host_reputation(
    pages: DataFrame,
    suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES,
    z_score: float = Z_SCORE,
) -> DataFrame:
    """One row per ``site``, which is a host without login and port, among the pages' URLs.

    ``pages`` has a ``url`` and the outcome ``is_bad``, null where unknown. The result has the
    ``domain`` and ``suffix``, the ``labelled`` and ``bad`` pages, the posterior mean ``bad_share``,
    and ``bad_share_bound``, which lies ``z_score`` posterior deviations below it.
    """
    sites = pages.groupBy(
        urls.normalize_host(urls.extract_host(F.col("url"))).alias("site")
    ).agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
    sites = (
        sites.withColumn("everything", F.lit(""))
        .withColumn("suffix", urls.extract_public_suffix(F.col("site"), suffixes))
        .withColumn(
            "domain", urls.extract_registered_domain(F.col("site"), F.col("suffix"))
        )
    )
    deviation = F.expr("sqrt(share * (1 - share) / (evidence + 1))")
    return _add_posteriors(checkpoint(sites), _LEVELS).select(
        "site",
        "domain",
        "suffix",
        "labelled",
        "bad",
        F.col("share").alias("bad_share"),
        F.greatest(F.col("share") - z_score * deviation, F.lit(0.0)).alias(
            "bad_share_bound"
        ),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """One row per row of ``pages``, which has a ``page_id``, a ``url`` and ``is_bad``.

    The ``verdict`` is that of the longest fitting ``rule``. Without one, a page is blocked if its
    host's ``bad_share_bound`` is above ``max_bad_share``. URLs that are null or lack ``://`` share
    the empty ``host``, which is judged like any other. Repeated rows each count, and without any
    outcome every host is allowed.
    """
    reputation = compute_host_reputation(pages, suffixes).select(
        "site", "bad_share", "bad_share_bound"
    )
    reputation = broadcast_if_small(checkpoint(reputation), 32 + F.octet_length("site"))
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    by_reputation = F.when(F.col("bad_share_bound") > max_bad_share, urls.BLOCK)
    return (
        pages.select(
            "page_id",
            urls.extract_host(url).alias("host"),
            urls.extract_path(url).alias("path"),
        )
        .withColumns(
            {
                "site": urls.normalize_host(host),
                "ruling": urls.match_url_rule(host, path, rules),
            }
        )
        .join(reputation, "site", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("ruling.name").alias("rule"),
            F.coalesce("ruling.verdict", by_reputation, F.lit(urls.ALLOW)).alias(
                "verdict"
            ),
            "bad_share",
            "bad_share_bound",
        )
    )


def _add_posteriors(members: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior's mean ``share`` and its ``evidence``, in pages, to a level's counts.

    Pages of one member are correlated, so it passes on to its parent only their effective number.
    That keeps a giant host from deciding the reputation of all its neighbours.
    """
    *above, _ = levels
    if not above:
        return members.withColumn("share", F.expr("(bad + 1) / (labelled + 2)"))
    strength = _estimate_prior_strength(members, above)
    weight = (strength + 1) / (strength + F.col("labelled"))
    parents = members.groupBy(*above).agg(
        F.sum(weight * F.col("labelled")).alias("labelled"),
        F.sum(weight * F.col("bad")).alias("bad"),
    )
    priors = _add_posteriors(checkpoint(parents), above).select(
        *above, F.col("share").alias("prior")
    )
    evidence = F.col("labelled") + strength
    share = (F.col("bad") + strength * F.col("prior")) / evidence
    return members.join(priors, above).withColumns(
        {"share": share, "evidence": evidence}
    )


def _estimate_prior_strength(members: DataFrame, parent: Sequence[str]) -> float:
    """The beta-binomial concentration that explains how much siblings differ.

    Pearson's statistic of the members around their parents' shares is expected to exceed its
    degrees of freedom in proportion to the correlation between pages of one member.
    """
    families = (
        members.filter("labelled > 0")
        .groupBy(*parent)
        .agg(
            F.count("*").alias("size"),
            F.sum(F.col("labelled").cast("double")).alias("n"),
            F.expr("sum(bad) / sum(labelled) AS p"),
            F.expr("sum(pow(bad, 2) / labelled) AS bad_squares"),
            F.expr("sum(pow(labelled, 2)) AS n_squares"),
        )
        .filter("size > 1 AND p > 1e-9 AND p < 1 - 1e-9")
    )
    excess, leverage = families.selectExpr(
        "sum((bad_squares - n * p * p) / (p * (1 - p)) - (size - 1))",
        "sum(n - n_squares / n - (size - 1))",
    ).first()
    if leverage is None or leverage < 1:
        return DEFAULT_PRIOR
    if excess <= 0:
        return STRONGEST_PRIOR
    return min(max(leverage / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
