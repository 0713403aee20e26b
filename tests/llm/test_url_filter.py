"""Tests that matching site rules take precedence and mined rules match a brute-force search. URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from quietdesk.llm.corpus import SITE_RULES
from quietdesk.llm.queries import url_verdicts
from quietdesk.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
)
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support import get_physical_plan


def table(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string")


@pytest.fixture(scope="module")
def labelled():
    """Return labelled URLs in which casino hosts and paths containing both "free" and "prize" are blocked."""
    rng, rows = random.Random(5), []
    for number in range(600):
        host = rng.choice(["news", "shop", "wiki", "blog", "casino"])
        path = rng.sample(["free", "prize", "maps", "books", "music"], 2)
        is_blocked = host == "casino" or set(path) == {"free", "prize"}
        rows.append(
            (
                f"https://{host}.test/{'-'.join(path)}/{number}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    return rows


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?q=1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?next=/es/": ("example.org", "", None, None),
        "://com/de/a://b\n": ("com", "/de/a://b\n", "com/de/", BLOCK),
        "http://É.com:80/fr/": ("É.com:80", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_site_rules(
        table(spark, [(url, "stale") for url in expected]), SITE_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_mined_rules_match_brute_force(spark, labelled):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, verdict in labelled:
        parts = zip(("host", "path"), url.removeprefix("https://").split("/", 1))
        tokens = [
            f"{kind}:{word}"
            for kind, part in parts
            for word in re.findall(r"\w+", part)
        ]
        itemsets = [
            frozenset(items)
            for size in (1, 2, 3)
            for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if verdict == BLOCK else [])
    confident_rules = [
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 3 and count >= 0.95 * total_counts[tokens]
    ]
    expected = {
        tokens: blocked_counts[tokens] / len(labelled)
        for tokens in confident_rules
        if not any(other < tokens for other in confident_rules)
    }

    actual = {
        frozenset(rule.tokens): rule.support
        for rule in mine_rules(table(spark, labelled)).collect()
    }
    assert actual == pytest.approx(expected)
    assert set(actual) == {
        frozenset(["host:casino"]),
        frozenset(["path:free", "path:prize"]),
    }


def test_mined_rules_classify_unseen_and_edge_case_urls(spark, labelled):
    long_path = "/".join(f"part{number}" for number in range(2000))
    edge_case_labels = [
        (None, BLOCK),
        ("https://maps.test/", None),
        *[(f"https://long.test/{long_path}", BLOCK)] * 5,
    ]
    rules_df = mine_rules(table(spark, labelled + edge_case_labels))
    expected = [
        ("http://my-CASINO.example/", BLOCK),
        ("http://my-CASINO.example/", BLOCK),
        ("http://casino.museum/", ALLOW),
        ("http://new.example/casino", ALLOW),
        (f"http://new.example/prize/{'x/y' * 20_000}/free", BLOCK),
        ("http://new.example/free", ALLOW),
        ("", ALLOW),
        (None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(url, "stale") for url, _ in expected])
    )
    actual = classify_urls(pages_df, rules_df, [SiteRule(ALLOW, "museum")]).collect()
    assert Counter((row.url, row.verdict) for row in actual) == Counter(
        expected
    ) and preserves_conflicting_columns(actual)


def test_allows_all_urls_without_training_labels(spark):
    rules_df = mine_rules(table(spark, []))
    assert [
        row.verdict
        for row in classify_urls(
            table(spark, [("http://a.test/", None)]), rules_df
        ).collect()
    ] == [ALLOW]
    assert classify_urls(table(spark, []), rules_df).collect() == []


def test_url_verdicts_applies_site_and_mined_rules_without_python_udfs(
    spark, large_sample
):
    verdicts_df = url_verdicts(spark, large_sample)
    actual = verdicts_df.collect()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    assert all(
        row.verdict == verdict_by_rule.get(row.rule, BLOCK if row.mined_rule else ALLOW)
        for row in actual
    )
    assert {row.verdict for row in actual if row.rule is None} == {
        ALLOW,
        BLOCK,
    } and "Python" not in get_physical_plan(verdicts_df)
