"""Test URL list matching and rule mining against pure-Python references. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import has_python_udf
from tests.support.compare import as_dicts, assert_same_rows, to_dict_by_key
from tillhouse.llm.queries import URL_LIST
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    MiningConfig,
    classify_urls,
    match_rules,
    mine_rules,
    create_url_list,
)
from tillhouse.session import create_local_df

MINING_CONFIG = MiningConfig(min_support=0.02, min_confidence=0.9)


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def create_labelled_urls_df(spark, pairs):
    return create_local_df(spark, pairs, "url string, verdict string")


def make_random_urls(rng, count):
    hosts = ["news", "shop", "free", "wiki"]
    paths = ["bets", "maps", "cars", "food"]
    return [
        f"http://{rng.choice(hosts)}.test/{'/'.join(rng.sample(paths, 2))}/{n}"
        for n in range(count)
    ]


def tokenize_url(url):
    host, _, path = re.sub(r"\d+", "0", url).removeprefix("http://").partition("/")
    return sorted(
        {f"host:{word}" for word in host.split(".")}
        | {f"path:{word}" for word in path.split("/")}
    )


def subsets(tokens):
    return [
        subset
        for size in range(1, len(tokens) + 1)
        for subset in combinations(tokens, size)
    ]


@pytest.fixture(scope="module")
def examples():
    """Return URLs labelled as blocked when they contain both "free" and "bets", with 2% label noise."""
    rng = Random(0)
    blocked_by_url = {
        url: ("free" in url and "bets" in url) != (rng.random() < 0.02)
        for url in make_random_urls(rng, 400)
    }
    return [
        (url, BLOCK if is_blocked else ALLOW)
        for url, is_blocked in blocked_by_url.items()
    ]


@pytest.fixture(scope="module")
def rules(spark, examples):
    return mine_rules(create_labelled_urls_df(spark, examples), MINING_CONFIG)


def test_mines_non_redundant_rules_meeting_min_support_and_confidence(rules, examples):
    support = Counter(
        (subset, verdict)
        for url, verdict in examples
        for subset in subsets(tokenize_url(url))
    )
    confidence = {
        rule: count / (support[rule[0], ALLOW] + support[rule[0], BLOCK])
        for rule, count in support.items()
    }
    candidates = {
        rule: value
        for rule, value in confidence.items()
        if support[rule] >= 8 and value >= 0.9
    }
    expected = {
        (tokens, verdict): (value, support[tokens, verdict])
        for (tokens, verdict), value in candidates.items()
        if not any(
            candidates.get((subset, v), 0) >= value
            for subset in subsets(tokens)[:-1]
            for v in (ALLOW, BLOCK)
        )
    }
    actual = {
        (tuple(row["tokens"]), row["verdict"]): (row["confidence"], row["support"])
        for row in as_dicts(rules)
    }
    assert actual == expected
    assert (("host:free", "path:bets"), BLOCK) in actual


def test_indexed_rule_lookup_matches_brute_force(spark, rules):
    urls = make_random_urls(Random(1), 100)
    rule_rows = as_dicts(rules)

    def precedence(rule):
        return (
            rule["confidence"],
            rule["support"],
            -len(rule["tokens"]),
            rule["verdict"] == BLOCK,
            rule["tokens"],
        )

    matches_by_url = {
        url: [
            rule for rule in rule_rows if set(rule["tokens"]) <= set(tokenize_url(url))
        ]
        for url in urls
    }
    actual = as_dicts(match_rules(pages(spark, urls), rules))
    expected = {
        url: max(matches, key=precedence)["tokens"]
        for url, matches in matches_by_url.items()
        if matches
    }
    assert to_dict_by_key(actual, "url", "tokens") == expected
    assert all(
        (row["verdict"] == BLOCK) == ("free" in row["url"] and "bets" in row["url"])
        for row in actual
    )


def test_longest_match_takes_precedence_and_malformed_urls_are_allowed(spark):
    long_host = "a." * 50_000 + "example.com"
    cases = [
        (
            "https://WWW.Example.NET/en/a?b=/c#d",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://a.org/fr/x://b.net/", "a.org", "/fr/x://b.net/", "org/fr/", ALLOW),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://internet/\nline", "internet", "/\nline", None, ALLOW),
        ("http://ÉX.net:80/", "Éx.net:80", "/", None, ALLOW),
        (f"http://{long_host}/de/", long_host, "/de/", "example.com/de/", BLOCK),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = pages(spark, [case[0] for case in cases]).withColumns(
        dict.fromkeys(["verdict", "tokens", "page"], lit(1))
    )
    classified_df = classify_urls(
        pages_df, create_url_list(spark, URL_LIST), mining=MiningConfig(min_urls=100)
    )
    ordered_df = classified_df.orderBy("page_id").select(
        "url", "host", "path", "rule", "verdict", "tokens", "page"
    )
    assert [tuple(row) for row in ordered_df.collect()] == [
        (*case, 1, 1) for case in cases
    ]
    assert not has_python_udf(classified_df)


def test_rules_mined_from_list_and_labels_classify_unlisted_urls(spark):
    urls = [
        f"http://{host}/{path}/{n}"
        for n in range(5)
        for host, path in [("a.bad", "pills"), ("a.good", "maps")]
    ]
    url_list = create_url_list(spark, [(BLOCK, "bad", "/"), (ALLOW, "good", "/")])
    casino_labels = [(f"http://a.example/casino/{n}", BLOCK) for n in range(5)]
    labels_df = create_labelled_urls_df(
        spark, [*casino_labels, (None, BLOCK), ("x", None)]
    )
    unlisted = [
        "http://b.test/pills",
        "http://b.test/casino",
        "http://b.test/maps",
        "http://b.test/other",
    ]
    classified_rows = as_dicts(
        classify_urls(pages(spark, urls + unlisted), url_list, labels_df).where(
            "rule IS NULL"
        )
    )
    assert to_dict_by_key(classified_rows, "url", "verdict") == dict(
        zip(unlisted, [BLOCK, BLOCK, ALLOW, ALLOW])
    )
    assert to_dict_by_key(classified_rows, "url", "mined_rule") == dict(
        zip(unlisted, ["path:pills", "path:casino", "path:maps", None])
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_path = "/".join(a + b for a in "abcdef" for b in "abcdefg")
    rules = mine_rules(
        create_labelled_urls_df(
            spark, [(f"http://a.test/{long_path}/{n}", BLOCK) for n in range(5)]
        )
    )
    assert ["path:fg"] in [row["tokens"] for row in as_dicts(rules)]


def make_filler_words(count):
    return [a + b for a in "abcdef" for b in "abcdefg"][:count]


@pytest.mark.parametrize("between", [9, 40])
def test_mines_predictive_token_pair_regardless_of_distance(spark, between):
    def make_url(host, page, fragment=""):
        return f"http://{host}.test/{'/'.join(make_filler_words(between))}/{page}#{fragment}"

    verdicts = {
        ("free", "bets"): BLOCK,
        ("free", "maps"): ALLOW,
        ("news", "bets"): ALLOW,
    }
    labels_df = create_labelled_urls_df(
        spark,
        [
            (make_url(*pair, n), verdict)
            for pair, verdict in verdicts.items()
            for n in range(5)
        ],
    )
    assert sorted(map(tuple, mine_rules(labels_df).collect())) == [
        (["host:free", "path:bets"], BLOCK, 1.0, 5),
        (["host:news"], ALLOW, 1.0, 5),
        (["path:maps"], ALLOW, 1.0, 5),
    ]
    classified_row = classify_urls(
        pages(spark, [make_url("free", "bets")]), create_url_list(spark, []), labels_df
    ).first()
    assert (classified_row.verdict, classified_row.mined_rule) == (
        BLOCK,
        "host:free path:bets",
    )


def test_mines_all_pairs_of_frequent_long_url_when_tokens_also_occur_alone(spark):
    words = make_filler_words(40)
    long_url_labels = [
        (f"http://a.test/{'/'.join(words)}#{n}", BLOCK) for n in range(5)
    ]
    rules = mine_rules(
        create_labelled_urls_df(
            spark,
            [*long_url_labels, *((f"http://a.test/{word}", ALLOW) for word in words)],
        )
    )
    expected = [
        ([f"path:{a}", f"path:{b}"], BLOCK, 1.0, 5) for a, b in combinations(words, 2)
    ]
    assert sorted(map(tuple, rules.collect())) == expected


def test_levelwise_mining_matches_fp_growth(spark, rules, examples, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.url_filter.FP_GROWTH_TOKENS", 0)
    assert_same_rows(
        mine_rules(create_labelled_urls_df(spark, examples), MINING_CONFIG), rules
    )


def test_empty_inputs_block_nothing(spark):
    assert classify_urls(pages(spark, []), create_url_list(spark, URL_LIST)).isEmpty()
    assert (
        classify_urls(pages(spark, ["http://a.net/"]), create_url_list(spark, []))
        .first()
        .verdict
        == ALLOW
    )
