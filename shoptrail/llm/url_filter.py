"""Classify web pages by URL rules, falling back to link-based host reputation when no rule matches.

Trust propagates from good hosts along their outgoing links, as personalised PageRank (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from bad hosts to the hosts that link
to them (Krishnan and Raj, 2006). The module uses only column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from math import ceil, log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from shoptrail.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_TABLE = 4


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: str = "url") -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: str = "url") -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (`verdict`, `host`, `path`) rules. Read long lists from a file instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (`host`, `path`, `rule`, `verdict`) with the most specific rule for each URL that has a match.

    Each URL is expanded to its parent domains, then to its path prefixes of the lengths used by that
    domain's rules. Both lookups are equi-joins, so the rule table can be arbitrarily large.
    """
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    probes = urls.select("host", "path", explode(domains).alias("domain")).join(
        prefix_lengths, "domain"
    )
    matches = probes.withColumn("prefix", left("path", "length")).join(
        rules, ["domain", "prefix"]
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("host", "path")
        .agg(best_match.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (`source`, `target`) host pairs from the `<a href>` links in `html`, excluding self-links."""
    targets = explode(
        array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    )
    links = pages.select(extract_host().alias("source"), targets.alias("target"))
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def propagate_reputation(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return (`host`, `trust`, `distrust`) for the `seeds` (`host`, `verdict`) and all hosts reachable from them.

    Each seed starts with a score of 1, and every host splits `damping` times its score evenly among its
    neighbours: trust follows the distinct `links` (`source`, `target`), and distrust follows them in reverse.
    Normalising the scores to sum to 1 gives personalised PageRank. They are left unnormalised so that
    thresholds are independent of graph size. The residual mass is at most `tolerance` per seed.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    join_keys = ["verdict", "host"]
    links = materialize(links)
    forward = links.select(
        lit(ALLOW).alias("verdict"),
        col("source").alias("host"),
        col("target").alias("next"),
    )
    backward = links.select(
        lit(BLOCK).alias("verdict"),
        col("target").alias("host"),
        col("source").alias("next"),
    )
    edges = forward.unionByName(backward)
    # Materialize so both join sides are plain shuffles, which lets Spark split skewed partitions for high-degree hosts.
    weights = materialize(
        edges.groupBy(*join_keys).agg((damping / count("*")).alias("part"))
    )
    edges = materialize(edges.join(weights, join_keys))
    seeds = seeds.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    scores = seed_scores = materialize(
        seeds.select(*join_keys).distinct().withColumn("score", lit(1.0))
    )

    mass = seed_count = seed_scores.count()
    decay = damping**_STEPS_PER_TABLE
    for _ in range(
        0 if edges.isEmpty() else ceil(log(tolerance * (1 - damping), decay))
    ):
        for _ in range(_STEPS_PER_TABLE):
            contributions = scores.join(edges, join_keys).select(
                "verdict", "next", col("score") * col("part")
            )
            scores = (
                seed_scores.union(contributions)
                .groupBy(*join_keys)
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize(scores)
        previous_mass = mass
        mass = scores.agg(F.sum("score")).first()[0] or 0.0
        if (mass - previous_mass) * decay / (1 - decay) <= tolerance * seed_count:
            break

    def sum_scores(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, col("score")).otherwise(0.0))

    return scores.groupBy("host").agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


def _infer_seeds(rule_verdicts: DataFrame, blocked_words: Collection[str]) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    return rule_verdicts.groupBy("host").agg(
        when(has_blocked_word | is_majority(BLOCK), BLOCK)
        .when(is_majority(ALLOW), ALLOW)
        .alias("verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    seeds: DataFrame | None = None,
    blocked_words: Collection[str] = (),
    min_distrust: float = 0.1,
    damping: float = 0.85,
) -> DataFrame:
    """Return (`page_id`, `host`, `path`, `rule`, `verdict`, `trust`, `distrust`) for each row of `pages` (`url`, `html`).

    A rule in `rules` (`verdict`, `host`, `path`) matches pages on its host and all subdomains by path prefix.
    The longest rule takes precedence; ties prefer the longer host, then `block`. If no rule matches,
    a page is blocked when its host's distrust is at least `min_distrust` and exceeds its trust.

    A host is a trust or distrust seed if the rules allow or block a majority of its pages. It is a distrust
    seed if its name contains one of `blocked_words` as a whole word. `seeds` (`host`, `verdict`) adds more.

    A null or malformed URL has an empty host and path, and is allowed. Null HTML has no links. A rule
    without a host or verdict is ignored, and one without a path matches all paths. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    urls = pages.select(
        "page_id", extract_host().alias("host"), extract_path().alias("path")
    )
    rule_verdicts = materialize(
        urls.join(
            materialize(_find_best_matching_rules(urls, rules)),
            ["host", "path"],
            "left",
        )
    )
    all_seeds = _infer_seeds(rule_verdicts, blocked_words)
    if seeds is not None:
        all_seeds = all_seeds.unionByName(
            seeds.select(_ascii_lower(col("host")).alias("host"), "verdict")
        )
    reputation = materialize(
        propagate_reputation(extract_host_links(pages), all_seeds, damping=damping)
    )

    scored_pages = rule_verdicts.join(reputation, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
