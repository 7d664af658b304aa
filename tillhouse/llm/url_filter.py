"""URL filtering with an allow/block list and association rules, using only Spark SQL and Spark ML.

The list holds manually labelled hosts and paths. FP-growth mines the token combinations associated
with each verdict, and rules that meet the support and confidence thresholds classify the unlisted
URLs. Matching rules are ranked by highest confidence, then highest support, then fewest
tokens (Liu, Hsu and Ma, "Integrating classification and association rule mining", KDD 1998).

FP-growth enumerates every subset of a frequent itemset, which is intractable for a frequent 40-token URL.
When long URLs are frequent, the same rules are mined level-wise instead (AprioriTid: Agrawal and
Srikant, "Fast algorithms for mining association rules", VLDB 1994). Both algorithms count whole URLs.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    forall,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.session import create_local_df
from tillhouse.storage.scratch import Stage, materialize, staging_area

ALLOW = "allow"
BLOCK = "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support bigint"

# Largest frequent itemset whose subsets are cheap to enumerate. Affects the choice of algorithm, never the rules.
FP_GROWTH_TOKENS = 12


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds for rule mining.

    A rule must correctly classify a ``min_support`` fraction of the labelled URLs, and at least ``min_urls``.
    """

    min_support: float = 0.01
    min_urls: int = 3
    min_confidence: float = 0.95


def create_url_list(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a URL list from (verdict, host, path) entries. For a large list, use any DataFrame with those columns."""
    return create_local_df(spark, entries, "verdict string, host string, path string")


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)


def _extract_host() -> Column:
    return translate(_extract_url_part(1), UPPER_CASE, UPPER_CASE.lower())


def _tokenize_url() -> Column:
    """Split ``url`` into distinct tokens, such as ``host:casino`` and ``path:en``. Numbers are normalised to 0."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(_extract_url_part(group)), r"\d+", "0"),
            lit(r"\p{L}+|0"),
            0,
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_url_list(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for the URLs that match a list entry.

    An entry matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest entry takes precedence, and ties resolve to block.
    """
    entries = entries.selectExpr(
        "host AS domain", "path AS prefix", "concat(host, path) AS rule", "verdict"
    )
    max_depth = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), lit(max_depth))
    domains = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    parsed_urls = urls.select(
        "url", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    candidates = parsed_urls.select(
        "url", "path", explode(array_distinct(domains)).alias("domain")
    )
    matches = skew_join(
        candidates, entries, "domain", where=col("path").startswith(col("prefix"))
    )
    longest_match = F.max(
        struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    )
    return (
        matches.groupBy("url")
        .agg(longest_match.alias("entry"))
        .select("url", "entry.rule", "entry.verdict")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's ``tokens``.

    The inverted index stores each rule under a single token: the one shared by the fewest rules.
    """
    postings = rules.select(struct("*").alias("rule"), explode("tokens").alias("token"))
    postings = skew_join(postings, postings.groupBy("token").count(), "token")
    index = materialize(
        postings.groupBy("rule").agg(
            F.min(struct("count", "token"))["token"].alias("token")
        )
    )
    has_all_tokens = forall(
        "rule.tokens", lambda token: array_contains("tokens", token)
    )
    return skew_join(
        df.withColumn("token", explode_outer("tokens")),
        index,
        "token",
        where=has_all_tokens,
    )


def _explode_rule_subsets(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per subset (``part``) formed by removing a single token."""
    return rules.withColumn(
        "part",
        explode(transform("tokens", lambda token: array_remove("tokens", token))),
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules dominated by a rule with a proper subset of their tokens and at least the same confidence.

    An equi-join on rules with one token fewer prunes most of them. The rest are checked against all their subsets.
    """
    subrules = rules.selectExpr("tokens AS part", "confidence AS part_confidence")
    dominated = skew_join(
        _explode_rule_subsets(rules),
        subrules,
        "part",
        where=col("part_confidence") >= col("confidence"),
    )
    rules = materialize(
        rules.join(
            dominated.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
        )
    )
    dominated = _join_matching_rules(rules, rules).where(
        "size(rule.tokens) < size(tokens) AND rule.confidence >= confidence"
    )
    return rules.join(
        dominated.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _mine_rules_fp_growth(
    urls: DataFrame, n_urls: int, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine all rules that meet the thresholds, treating each URL's tokens and verdict as one basket."""
    baskets = urls.select(array_append("tokens", col("verdict")).alias("items"))
    model = FPGrowth(
        minSupport=(min_count - 0.5) / n_urls, minConfidence=min_confidence
    ).fit(baskets)
    rules = model.associationRules.select(
        sort_array("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * n_urls).cast("bigint").alias("support"),
    )
    return rules.where(col("verdict").isin(ALLOW, BLOCK))


def _find_frequent_rules(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Return the rules with support of at least ``min_count`` URLs, counting misclassified URLs as ``errors``."""
    counts = {
        verdict: F.sum(when(col("verdict") == verdict, col("n_urls")))
        for verdict in (ALLOW, BLOCK)
    }
    supports = array(
        *(
            struct(lit(verdict).alias("verdict"), n.alias("support"))
            for verdict, n in counts.items()
        )
    )
    itemset_counts = occurrences.groupBy("tokens").agg(
        F.sum("n_urls").alias("n_urls"), supports.alias("supports")
    )
    rules = itemset_counts.select("tokens", "n_urls", inline("supports")).where(
        col("support") >= min_count
    )
    return rules.selectExpr(
        "tokens", "verdict", "support", "n_urls - support AS errors"
    )


def _filter_improving_rules(rules: DataFrame, subrules: DataFrame) -> DataFrame:
    """Keep the rules for which removing any one token gives a rule in ``subrules`` with more errors."""
    subrules = subrules.selectExpr("tokens AS part", "verdict", "errors AS part_errors")
    improved = skew_join(
        _explode_rule_subsets(rules),
        subrules,
        ["part", "verdict"],
        where=col("errors") < col("part_errors"),
    )
    return (
        improved.groupBy(*rules.columns)
        .count()
        .where("count = size(tokens)")
        .drop("count")
    )


def _generate_candidate_itemsets(occurrences: DataFrame, stage: Stage) -> DataFrame:
    """Within each basket, merge every pair of sorted itemsets that differ only in their last token."""
    basket_columns = ("basket", "verdict", "n_urls")
    prefixes = occurrences.groupBy(
        *basket_columns, F.slice("tokens", 1, size("tokens") - 1).alias("stem")
    )
    prefixes = stage(
        prefixes.agg(collect_list(element_at("tokens", -1)).alias("ends")).where(
            "size(ends) > 1"
        )
    )
    pairs = (
        prefixes.withColumn("low", explode("ends"))
        .withColumn("high", explode("ends"))
        .where("low < high")
    )
    return pairs.select(
        *basket_columns, concat("stem", array("low", "high")).alias("tokens")
    )


def _mine_rules_apriori(
    urls: DataFrame, min_count: int, min_confidence: float, stage: Stage
) -> DataFrame:
    """Mine rules of any length that meet the thresholds. The result includes every non-redundant rule.

    A token that does not reduce a rule's errors cannot reduce those of its supersets, which are at least
    as confident without it. Such rules are never extended, and neither are rules with zero errors.
    """
    baskets = urls.groupBy(sort_array("tokens").alias("tokens"), "verdict").agg(
        count("*").alias("n_urls")
    )
    baskets = stage(baskets.withColumn("basket", monotonically_increasing_id()))
    occurrences = baskets.withColumn(
        "tokens", explode(transform("tokens", lambda token: array(token)))
    )
    levels = [stage(_find_frequent_rules(occurrences, min_count))]
    while not (frontier := levels[-1].where("errors > 0")).isEmpty():
        occurrences = _generate_candidate_itemsets(
            skew_join(occurrences, frontier.select("tokens"), "tokens", "left_semi"),
            stage,
        )
        levels.append(
            stage(
                _filter_improving_rules(
                    _find_frequent_rules(occurrences, min_count), frontier
                )
            )
        )
    rules = reduce(DataFrame.union, levels)
    rules = rules.selectExpr(
        "tokens", "verdict", "support / (support + errors) AS confidence", "support"
    )
    return rules.where(col("confidence") >= min_confidence)


def mine_rules(
    labelled_urls: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules from the distinct (``url``, ``verdict``) pairs, ignoring rows where either is null.

    ``support`` counts the URLs with all of a rule's ``tokens`` and its ``verdict``. ``confidence`` is
    their fraction of all URLs with those tokens. The result is empty if there are no labels.
    """
    urls = (
        labelled_urls.select("url", "verdict")
        .dropna()
        .distinct()
        .select(_tokenize_url().alias("tokens"), "verdict")
    )
    with staging_area(labelled_urls.sparkSession) as stage:
        urls = stage(urls)
        n_urls, n_long = urls.agg(
            count("*"), count_if(size("tokens") > FP_GROWTH_TOKENS)
        ).first()
        min_count = max(math.ceil(mining.min_support * n_urls), mining.min_urls, 1)
        if n_urls < min_count:
            return create_local_df(labelled_urls.sparkSession, [], RULES_SCHEMA)
        if n_long < min_count:
            rules = materialize(
                _mine_rules_fp_growth(urls, n_urls, min_count, mining.min_confidence)
            )
        else:
            rules = materialize(
                _mine_rules_apriori(urls, min_count, mining.min_confidence, stage)
            )
    return materialize(_drop_redundant_rules(rules))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matching ``url`` with the columns of its top-ranked rule. Ties resolve to block."""
    precedence = struct(
        "rule.confidence",
        "rule.support",
        -size("rule.tokens"),
        col("rule.verdict") == BLOCK,
        "rule",
    )
    matches = _join_matching_rules(
        urls.select("url", _tokenize_url().alias("tokens")), rules
    )
    return (
        matches.groupBy("url")
        .agg(F.max(precedence)["rule"].alias("rule"))
        .select("url", "rule.*")
    )


def classify_urls(
    pages: DataFrame,
    entries: DataFrame,
    labelled_urls: DataFrame | None = None,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Add ``host``, ``path`` and ``verdict`` to every row, replacing existing columns with those names.

    The verdict comes from the matching list entry (reported as ``rule``), falls back to the best
    mined rule (reported as ``mined_rule`` and ``confidence``), and defaults to allow.
    Rules are mined from the listed URLs in ``pages``, plus ``labelled_urls`` if provided.

    The host follows the first ``://``, with only ASCII letters lower-cased. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Each distinct URL is classified once.
    """
    url_column = coalesce(col("url").cast("string"), lit(""))
    urls = materialize(pages.select(url_column.alias("url")).distinct())
    list_matches = materialize(match_url_list(urls, entries))
    training_urls = list_matches.drop("rule")
    if labelled_urls is not None:
        training_urls = training_urls.unionByName(
            labelled_urls.select("url", "verdict")
        )
    # Force a sort-merge join: URLs compress so well that Spark would underestimate a large list and broadcast it.
    unlisted_urls = urls.join(list_matches.hint("merge"), "url", "left_anti")
    rule_matches = match_rules(unlisted_urls, mine_rules(training_urls, mining))
    rule_matches = rule_matches.select(
        "url", "verdict", array_join("tokens", " ").alias("mined_rule"), "confidence"
    )
    verdicts = list_matches.unionByName(rule_matches, allowMissingColumns=True)

    added_columns = ("host", "path", "rule", "verdict", "mined_rule", "confidence")
    keyed_pages = pages.drop(*added_columns).select(
        struct("*").alias("page"), url_column.alias("url")
    )
    classified_df = skew_join(keyed_pages, verdicts, "url", "left").fillna(
        {"verdict": ALLOW}
    )
    return classified_df.withColumns(
        {"host": _extract_host(), "path": _extract_url_part(2)}
    ).select("page.*", *added_columns)
