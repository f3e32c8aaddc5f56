import random
from collections import Counter
from itertools import combinations, product

import pytest

from stormcell.llm.jobs import URL_RULES
from stormcell.llm.url_filter import classify_urls, mine_rules
from stormcell.workspace import materialize, create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, verdict string"
URL_LIST_SCHEMA = "verdict string, host string, path string"
# Synthetic URLs, each with its expected host, path, matching allowlist/blocklist rule and verdict.
CASES = [
    (
        "https://A.Example.COM/en/1?x=/y#z",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?to=ftp://a.net/es/", "example.com", "", None, "allow"),
    ("x://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://free.example.com/bets/", "free.example.com", "/bets/", "com/", "allow"),
    (
        "http://free.example.org/big-BETS",
        "free.example.org",
        "/big-BETS",
        None,
        "block",
    ),
    ("http://free.example.org/books", "free.example.org", "/books", None, "allow"),
    ("http://city.example.org/bets", "city.example.org", "/bets", None, "allow"),
    (
        "http://" + "a." * 20_000 + "net/es/",
        "a." * 20_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_urls_with_explicit_and_mined_rules(spark, any_join):
    labelled_urls = [
        (
            f"http://{host}.example.org/{topic}/{n}",
            "block" if (host, topic) == ("free", "bets") and n else "allow",
        )
        for host, topic, n in product(
            ("free", "city", "news"), ("bets", "books", "maps"), range(20)
        )
    ]
    long_url = "http://long.test/" + "/".join("x" * n for n in range(1, 40))
    labelled_urls += [(f"{long_url}/{n}", "block") for n in range(12)]
    labelled_urls += [("http://city.example.org/bets", "block")] * 500 + [
        (None, "block"),
        ("http://free.org/", None),
    ]
    mined_rules_df = materialize(
        mine_rules(create_small_df(spark, labelled_urls, LABELLED_URLS_SCHEMA)), "rules"
    )
    block_rules = {
        tuple(rule.tokens): rule.confidence
        for rule in collect_rows(mined_rules_df)
        if rule.verdict == "block"
    }
    assert {
        tokens: confidence
        for tokens, confidence in block_rules.items()
        if len(tokens) > 1
    } == {("host:free", "path:bets"): 0.95}

    pages_df = with_clashing_columns(
        spark,
        [(page_id, case[0]) for page_id in (None, 1, 1) for case in CASES],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, create_small_df(spark, URL_RULES, URL_LIST_SCHEMA), mined_rules_df
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES * 3
    )


def mine_rules_from_baskets(spark, baskets):
    """Mine association rules from synthetic URLs, using each basket's words as one URL path."""
    labelled_urls = [
        (f"http://1/{'/'.join(words)}/{n}", verdict)
        for n, (words, verdict) in enumerate(baskets)
    ]
    mined_rules = collect_rows(
        mine_rules(create_small_df(spark, labelled_urls, LABELLED_URLS_SCHEMA))
    )
    return [
        (
            " ".join(rule.tokens),
            rule.verdict,
            rule.confidence,
            rule.support,
            rule.rarest,
        )
        for rule in mined_rules
    ]


def brute_force(baskets, max_itemset_size):
    itemset_counts, rule_counts = Counter(), Counter()
    for words, verdict in baskets:
        tokens = sorted(f"path:{word}" for word in words)
        itemsets = [
            itemset
            for size in range(1, max_itemset_size + 1)
            for itemset in combinations(tokens, size)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    confidences = {
        rule: n / itemset_counts[rule[0]] for rule, n in rule_counts.items() if n >= 10
    }
    for (tokens, verdict), confidence in confidences.items():
        max_subset_confidence = max(
            confidences.get((subset, verdict), 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
        if confidence >= 0.8 and confidence > max_subset_confidence:
            rarest_token = min(tokens, key=lambda token: itemset_counts[(token,)])
            yield " ".join(tokens), verdict, confidence, rule_counts[
                tokens, verdict
            ] / len(baskets), rarest_token


def test_long_url_template_does_not_flip_rule_verdict(spark):
    baskets = (
        [([*"abcdefghij", "casino"], "block")] * 90
        + [(["casino"], "allow")] * 10
        + [(["news"], "allow")] * 400
    )
    mined_rules = mine_rules_from_baskets(spark, baskets)
    assert ("path:casino", "block", 0.9, 0.18, "path:casino") in mined_rules
    assert_rows(mined_rules, brute_force(baskets, 11))


@pytest.mark.parametrize("letters", ["abcdefg", "abcdefghijkl"])
def test_rule_mining_considers_all_tokens(spark, any_join, letters):
    rng, baskets = random.Random(letters), []
    for _ in range(200):
        words = [letter for letter in letters if rng.random() < 0.75]
        is_blocked = (("a" in words) != ("b" in words)) != (rng.random() < 0.1)
        baskets.append(
            (
                words + [word * 2 for word in words if word in "ac"],
                "block" if is_blocked else "allow",
            )
        )
    assert_rows(
        mine_rules_from_baskets(spark, baskets), brute_force(baskets, len(letters) + 2)
    )


def test_long_urls_whose_tokens_also_occur_individually(spark):
    words = ["x" * n for n in range(1, 41)]
    baskets = [(words, "block")] * 12 + [([word], "allow") for word in words]
    assert_rows(mine_rules_from_baskets(spark, baskets), brute_force(baskets, 3))


def test_uninformative_long_urls_yield_no_rules(spark):
    words = ["x" * n for n in range(1, 41)]
    baskets = [
        (items, verdict)
        for items in [words] * 12 + [[word] for word in words]
        for verdict in ("allow", "block")
    ]
    assert mine_rules_from_baskets(spark, baskets) == []


def test_urls_without_frequent_tokens_yield_no_rules(spark):
    assert (
        mine_rules_from_baskets(spark, [(["x" * n], "block") for n in range(1, 20)])
        == []
    )


def test_empty_input(spark):
    mined_rules_df = mine_rules(create_small_df(spark, [], LABELLED_URLS_SCHEMA))
    url_list_df = create_small_df(spark, [], URL_LIST_SCHEMA)
    assert classify_urls(
        create_small_df(spark, [], PAGES_SCHEMA), url_list_df, mined_rules_df
    ).isEmpty()
    assert (
        classify_urls(
            create_small_df(spark, [(1, "http://a.org/")], PAGES_SCHEMA),
            url_list_df,
            mined_rules_df,
        )
        .first()
        .verdict
        == "allow"
    )
